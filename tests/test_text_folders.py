"""Tests for writing and reading text files directly from Spark tasks."""

from portalworks.files import Folder
from portalworks.sinks.text_folders import BATCH_BYTES, read_folders, write_folders
from tests.support import make_df, values


def test_file_spans_arrow_batches_and_task_retry_is_idempotent(
    spark, tmp_path, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    lines_df = spark.range(0, 4, 1, 1).selectExpr(
        "string(id DIV 3) AS kind", "concat('é', id) AS line"
    )
    for _ in range(2):
        write_folders(lines_df, "kind", Folder(spark, str(tmp_path)), "out")
    written_files = sorted(
        (path.parent.name, path.read_text("utf-8")) for path in tmp_path.glob("out/*/*")
    )
    assert written_files == [("kind=0", "é0\né1\né2\n"), ("kind=1", "é3\n")]


def test_reads_each_non_hidden_file_once_regardless_of_size(spark, tmp_path):
    sizes = [0, 1, BATCH_BYTES, *range(2, 30), BATCH_BYTES + 1]
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / ".unfinished.draft").write_text("half")
    for size in sizes:
        (tmp_path / "a" / f"part-{size}").write_text("x" * size)
    files_df = read_folders(
        make_df(spark, "folder STRING", ("a",), ("absent",)),
        Folder(spark, str(tmp_path)),
    )
    size_from_path_expr = "int(substring_index(path, '-', -1))"
    assert values(files_df, "folder", size_from_path_expr, "length(text)") == [
        ("a", size, size) for size in sorted(sizes)
    ]


def test_only_small_folders_are_read_in_single_partition(spark, tmp_path):
    sizes = {"small": 1, "large": 2, "unknown": None}
    for name in sizes:
        (tmp_path / name).mkdir()
        for index in range(20):
            (tmp_path / name / f"part-{index}").write_text(str(index))
    folders_df = make_df(
        spark, "folder STRING, size INT", *sizes.items(), ("absent", 1)
    )
    files_df = read_folders(
        folders_df, Folder(spark, str(tmp_path)), is_small="size = 1"
    )
    assert values(files_df, "folder", "int(text)") == [
        (name, index) for name in sorted(sizes) for index in range(20)
    ]
    partition_folders = [
        name for name, _ in set(values(files_df, "folder", "spark_partition_id()"))
    ]
    assert (
        partition_folders.count("small")
        == 1
        < min(partition_folders.count("large"), partition_folders.count("unknown"))
    )
