from contextlib import ExitStack

from portalworks.llm.scratch import freeing_shuffles

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_overlapping_writes_restore_session_config(spark, setting):
    setting(SHUFFLE_CLEANUP_KEY, "false")
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(freeing_shuffles(spark))
    first.close()
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    second.close()
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
