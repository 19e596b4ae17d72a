"""SparkSession helpers and the shared checkpoint directory for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.files import hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs many small plans, which share generated code and need no detailed explain output.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Paths materialized so far in this thread's innermost ``discarding_intermediates`` block.
_intermediate_paths: ContextVar[list[str]] = ContextVar("intermediates")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("tallyard").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session on the same SparkContext with a copy of the current runtime settings."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        # Filesystem options, such as credentials, are unknown to Spark and so are not reported as modifiable.
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            cloned_session.conf.set(key, value)
    return cloned_session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a DataFrame's plan to another session on the same SparkContext."""
    view_name = f"tallyard_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_task_count(spark: SparkSession) -> int:
    """Return the minimum shuffle parallelism: one task per core, capped at the number of shuffle partitions."""
    return min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def max_partition_bytes(spark: SparkSession) -> int:
    """The most bytes of files that one task is given, by ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For stored tables, it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def plan_hash(df: DataFrame) -> int:
    """Return the optimized plan's semantic hash, which is the same for equal plans however they were built."""
    return df._jdf.queryExecution().optimizedPlan().semanticHash()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set; only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyard-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tallyard-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to the checkpoint directory as Parquet and reading it back.

    The copy survives executor loss and truncates the lineage. Its actual size is known, so Spark can decide
    whether to broadcast it before shuffling the other side of a join.
    """
    path = new_checkpoint_path(df.sparkSession, "intermediate")
    df.write.parquet(path)
    _intermediate_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compute_with_parallelism(df: DataFrame, num_tasks: int) -> DataFrame:
    """Run an aggregation's shuffles with ``num_tasks`` tasks, materializing it eagerly if the session might use fewer.

    Unlike a repartition, this preserves partial (map-side) aggregation before each shuffle.
    """
    spark = df.sparkSession
    if num_tasks <= min_task_count(spark):
        return df
    cloned_session = clone_session(spark)
    cloned_session.conf.set("spark.sql.shuffle.partitions", num_tasks)
    cloned_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return rebind_to_session(materialize(rebind_to_session(df, cloned_session)), spark)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results that :func:`materialize` wrote inside the ``with`` block."""
    written_paths: list[str] = []
    token = _intermediate_paths.set(written_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for written_path in written_paths:
            filesystem, path = hadoop_path(spark, written_path)
            filesystem.delete(path, True)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
