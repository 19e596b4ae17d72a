"""Erasure of deleted accounts from the stored logs."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from tallyard.operators.joins import enrich
from tallyard.operators.reshape import union_all
from tallyard.session import discarding_intermediates, fits_broadcast, materialize
from tallyard.sources.files import list_files, escape_glob, read_parquet, verify_schema
from tallyard.sources.rewrites import PartitionRewriter, partition_columns
from tallyard.sources.schemas import TABLES
from tallyard.sources.sinks import collect_distinct_days
from tallyard.sources.warehouse import Warehouse

# The columns of each log that contain account IDs.
ACCOUNT_COLUMNS = {
    "feed_actions": ("user_id",),
    "message_actions": ("user_id", "receiver_id"),
}

_ACCOUNTS_SCHEMA = "user_id bigint"
_AUDIT_SCHEMA = "log_name string, event_date date, rows_before bigint, rows_erased bigint, receivers_blanked bigint"


class ErasureError(RuntimeError):
    """Raised when continuing could cause data loss or an incomplete erasure. The affected partitions are unchanged."""


def deleted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``user_id`` of every account referenced in the logs but missing from ``app_users``."""
    warehouse = Warehouse(spark, data_dir, verify=True)
    account_ids = union_all(
        _explode_account_ids(warehouse.table(log_name), log_name)
        for log_name in ACCOUNT_COLUMNS
    )
    return (
        account_ids.dropna()
        .distinct()
        .join(warehouse.table("app_users"), "user_id", "anti")
    )


def erase_accounts(
    spark: SparkSession,
    logs_dir: str,
    accounts: str,
    days_per_step: int = 31,
    max_steps: int | None = None,
) -> DataFrame:
    """Permanently erase the accounts in a ``user_id`` table from both logs and return the full audit trail.

    Deletes each account's own rows and nulls the receiver on messages sent to it. Nothing else changes, and only
    partitions that reference these accounts are rewritten; the logs must be partitioned by ``event_date``. If a run
    stops after ``max_steps`` or is interrupted at any point, the next run resumes it. The audit trail is stored in
    ``erasures`` and contains no account IDs.
    """
    if days_per_step < 1:
        raise ValueError("days_per_step must be positive")
    verify_schema(spark, accounts, _ACCOUNTS_SCHEMA)
    paths = {name: Warehouse(spark, logs_dir).path(name) for name in ACCOUNT_COLUMNS}
    rewriters = {
        name: PartitionRewriter(spark, path, f"{logs_dir}/erasures/{name}")
        for name, path in paths.items()
    }
    with discarding_intermediates(spark):
        ids_to_erase = materialize(
            read_parquet(spark, accounts, _ACCOUNTS_SCHEMA).select("user_id").distinct()
        )
        logs = {}
        for log_name, rewriter in rewriters.items():
            rewriter.finish()
            logs[log_name] = _read_log(rewriter, log_name)
        for log_name, days, audit_counts in islice(
            _iter_erasure_steps(logs, ids_to_erase, days_per_step), max_steps
        ):
            _stage_erasure(
                rewriters[log_name], log_name, days, ids_to_erase, audit_counts
            )
            rewriters[log_name].finish()
    return union_all(rewriter.reports(_AUDIT_SCHEMA) for rewriter in rewriters.values())


def _explode_account_ids(
    rows: DataFrame, log_name: str, *extra_columns: str
) -> DataFrame:
    return rows.select(
        *extra_columns, explode(array(*ACCOUNT_COLUMNS[log_name])).alias("user_id")
    )


def _read_log(table: PartitionRewriter, log_name: str) -> DataFrame:
    files = list_files(table.spark, escape_glob(table.path))
    if unpartitioned_file := files.filter(
        ~col("path").contains("/event_date=")
    ).first():
        raise ErasureError(
            f"{unpartitioned_file.path} lies in no folder of an event_date"
        )
    return read_parquet(
        table.spark, table.path, f"{TABLES[log_name].schema}, event_date date"
    )


def _iter_erasure_steps(
    logs: Mapping[str, DataFrame], accounts: DataFrame, days_per_step: int
) -> Iterator[tuple[str, list[date], DataFrame]]:
    """Yield each step's log name, days and :func:`_compute_audit_counts` rows. Logs are scanned lazily, one by one."""
    for log_name, df in logs.items():
        audit_counts = materialize(_compute_audit_counts(df, log_name, accounts))
        affected_days = collect_distinct_days(
            audit_counts.filter("rows_erased + receivers_blanked > 0"), "event_date"
        )
        for start in range(0, len(affected_days), days_per_step):
            days = affected_days[start : start + days_per_step]
            yield log_name, days, audit_counts.filter(
                col("event_date").cast("string").isin(list(map(str, days)))
            )


def _flag_rows_for_erasure(
    rows: DataFrame, log_name: str, accounts: DataFrame, raw_df: DataFrame
) -> DataFrame:
    for column in ACCOUNT_COLUMNS[log_name]:
        deletion_flags = accounts.toDF(column).withColumn(
            f"_{column}_deleted", lit(True)
        )
        rows = enrich(rows, deletion_flags, [column], raw_facts=raw_df)
    return rows


def _compute_audit_counts(
    raw_df: DataFrame, log_name: str, accounts: DataFrame
) -> DataFrame:
    """Compute a log's audit counts per partition. These also identify the days and partitions an erasure affects."""
    owner_column, *receiver_columns = ACCOUNT_COLUMNS[log_name]
    partition_keys = partition_columns(raw_df)
    count = col("count")
    is_erased = col(f"_{owner_column}_deleted").isNotNull()
    ids = raw_df.select(*partition_keys, owner_column, *receiver_columns)
    # If the join needs a shuffle, pre-aggregate to counts so that high-volume accounts do not cause skew.
    id_counts = (
        ids.withColumn("count", lit(1))
        if fits_broadcast(accounts)
        else ids.groupBy(ids.columns).count()
    )
    nulled_count = sum(
        (
            when(col(f"_{column}_deleted"), count).otherwise(0)
            for column in receiver_columns
        ),
        lit(0),
    )
    return (
        _flag_rows_for_erasure(id_counts, log_name, accounts, raw_df)
        .groupBy(*partition_keys)
        .agg(
            F.sum(count).alias("rows_before"),
            F.sum(when(is_erased, count).otherwise(0)).alias("rows_erased"),
            F.sum(when(is_erased, 0).otherwise(nulled_count)).alias(
                "receivers_blanked"
            ),
        )
    )


def _stage_erasure(
    table: PartitionRewriter,
    log_name: str,
    days: Sequence[date],
    accounts: DataFrame,
    audit_counts: DataFrame,
) -> None:
    owner_column, *receiver_columns = ACCOUNT_COLUMNS[log_name]
    df = table.read(days)
    is_erased = col(f"_{owner_column}_deleted").isNotNull()
    partitions = audit_counts.collect()
    redactions = {
        column: when(col(f"_{column}_deleted").isNull(), col(column))
        for column in receiver_columns
    }
    retained_df = (
        _flag_rows_for_erasure(df, log_name, accounts, df)
        .filter(~is_erased)
        .withColumns(redactions)
        .select(*df.columns)
    )

    def validate_and_build_audit(staged_partitions: Sequence[Row]) -> DataFrame:
        row_count_diffs = Counter()
        for partition in partitions:
            row_count_diffs[str(partition.event_date)] += (
                partition.rows_before - partition.rows_erased
            )
        for partition in staged_partitions:
            row_count_diffs[str(partition.event_date)] -= partition["count"]
        if mismatched_days := [day for day, diff in row_count_diffs.items() if diff]:
            raise ErasureError(
                f"the rows kept and erased of {log_name} on {min(mismatched_days)} do not add up"
            )
        totals = [
            F.sum(name).alias(name)
            for name in ("rows_before", "rows_erased", "receivers_blanked")
        ]
        return audit_counts.groupBy(lit(log_name).alias("log_name"), "event_date").agg(
            *totals
        )

    table.stage(partitions, retained_df, validate_and_build_audit)
