"""Data quality audits for the raw tables."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyard.functions.columns import alias_columns
from tallyard.functions.time import HOUR, day_of, interval, seconds_between
from tallyard.operators import prepare
from tallyard.operators.engagement import union_logs
from tallyard.operators.joins import enrich
from tallyard.operators.quantiles import quantile, rank_distinct_values
from tallyard.operators.reshape import union_all
from tallyard.sources.warehouse import Warehouse


def profile_columns(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("feed_actions", "app_users", "game_titles"),
) -> DataFrame:
    """Return row, duplicate, null and exact distinct counts for every column of the given tables."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        prepare.profile_columns(warehouse.table(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )


def log_quality_audit(
    spark: SparkSession, data_dir: str, late_after: timedelta = HOUR
) -> DataFrame:
    """Audit both logs by arrival date for duplicates, unknown users, clock skew and late-arriving rows.

    ``stored_rows`` includes duplicates; all other metrics are computed over the deduplicated ``events``.
    """
    warehouse = Warehouse(spark, data_dir)
    raw_df = union_logs(*warehouse.logs())
    events = raw_df.groupBy("is_message", "row_id", "user_id", "ts", "received_at").agg(
        count("*").alias("copies")
    )
    users = warehouse.table("app_users").select(
        "user_id", "signed_up_at", lit(True).alias("is_known")
    )
    enriched = enrich(
        events.drop("row_id"), users, ["user_id"], raw_facts=raw_df
    ).withColumns(
        {
            "log_name": when(col("is_message"), "message_actions").otherwise(
                "feed_actions"
            ),
            "received_date": day_of("received_at"),
        }
    )
    ts = col("ts")
    received_at = col("received_at")
    counts = {
        "stored_rows": F.sum("copies"),
        "events": count("*"),
        "anonymous": count_if(col("user_id").isNull()),
        "unknown_user": count_if(col("user_id").isNotNull() & col("is_known").isNull()),
        "before_signup": count_if(ts < col("signed_up_at")),
        "clock_ahead": count_if(ts > received_at),
        "late": count_if(received_at > ts + interval(late_after)),
    }
    group_keys = ["log_name", "received_date"]
    # Aggregate the counts per distinct delay, so a single pass yields both the totals and the exact median.
    delays = rank_distinct_values(
        enriched, seconds_between(ts, received_at), group_keys, counts
    )
    totals = {name: F.sum(name) for name in counts}
    return delays.groupBy(*group_keys).agg(
        *alias_columns(totals), quantile(0.5).alias("median_delay_s")
    )
