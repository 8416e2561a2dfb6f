import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from portalworks import Store, build_session
from tests.odd_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the jobs on this folder under TEST_DATA_DIR, not on the odd tables",
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    # Use all cores and retry a failed task once, to mimic a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, samples, tmp_path_factory):
    """Return a directory of sample tables with nulls, duplicates and edge cases injected at every nesting level."""
    if tables_option := request.config.getoption("--tables"):
        return str(samples / tables_option)
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(samples / "sf0.01", edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def written_rows(monkeypatch):
    """Capture table writes in a dict that maps each output path to its DataFrame."""
    dfs_by_path = {}
    original_save = DataFrameWriter.save

    def save_spy(writer, path, *args, **kwargs):
        dfs_by_path[path] = writer._df
        original_save(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return dfs_by_path


@pytest.fixture
def checkpoint_plans(spark, monkeypatch):
    """Capture the final physical plan of each checkpointed DataFrame in a list."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
