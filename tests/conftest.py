import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyard.session import (
    CHECKPOINT_DIR_SETTING,
    build_session,
    discarding_intermediates,
    session_settings,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables

# The tests run thousands of tiny jobs in one JVM.
_SMALL_JOB_CONFIG = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-Xms3g -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    # Without Hadoop's native library, the default manager starts several processes for every local file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Exercise large-table execution paths: no automatic broadcast joins, and groups span partitions.
LARGE_JOB_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    # Results must not depend on the session time zone. This zone changed its UTC offset on 2024-03-01.
    "spark.sql.session.timeZone": "Asia/Almaty",
}


def get_sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", _SMALL_JOB_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    with discarding_intermediates(session):
        yield session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that plans queries as if the tables were too large to broadcast."""
    session = spark.newSession()
    for key, value in LARGE_JOB_CONFIG.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written or collected during a test, with untruncated paths."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = dataframe_cls.collect

    def record_plan(df):
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
        ):
            plans.append(df._jdf.queryExecution().executedPlan().toString())

    def recording_write(writer, path):
        record_plan(writer._df)
        original_write(writer, path)

    def recording_collect(df):
        record_plan(df)
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    monkeypatch.setattr(dataframe_cls, "collect", recording_collect)
    return plans


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **generate_edge_case_tables(seed=1, users=60)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
