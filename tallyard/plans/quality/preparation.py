"""Deduplicated and enriched versions of the logs, with one row per logical event."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallyard.functions.text import url_parameter_pattern
from tallyard.operators.engagement import deduplicate_and_enrich_events
from tallyard.operators.prepare import deduplicate, extract_patterns
from tallyard.sources.warehouse import Warehouse

CAMPAIGN_TAGS = ("utm_source", "utm_medium", "utm_campaign")


def deduplicate_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried and redelivered shop events, recording the number of ``copies`` of each.

    A retry has a new ``event_id`` but the same user, event name and timestamp; the lowest ID is kept. Anonymous
    events may come from different users, so only their exact duplicates are removed.
    """
    anonymous_id = when(col("user_id").isNull(), col("event_id"))
    events = Warehouse(spark, data_dir).table("shop_events")
    return deduplicate(
        events, ["ts", "user_id", "event_name", anonymous_id], order_by=["event_id"]
    )


def enrich_feed_actions(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("gender", "age", "country", "os", "traffic_source"),
) -> DataFrame:
    """Return deduplicated feed actions with user attributes and a ``user_status`` of known, unknown or anonymous."""
    warehouse = Warehouse(spark, data_dir)
    event_columns = ["event_id", "user_id", "post_id", "action_type", "ts"]
    users = warehouse.table("app_users").select(
        "user_id", *attributes, lit("known").alias("user_status")
    )
    joined = deduplicate_and_enrich_events(
        warehouse.by_user("feed_actions", *event_columns),
        "event_id",
        users,
        [*attributes, "user_status"],
    )
    unmatched_status = when(col("user_id").isNull(), "anonymous").otherwise("unknown")
    return joined.select(
        *event_columns,
        *attributes,
        coalesce("user_status", unmatched_status).alias("user_status")
    )


def extract_campaign_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw UTM parameters from each visit's landing URL, and the wave number from the campaign suffix."""
    visits = Warehouse(spark, data_dir).table("visits")
    tagged = extract_patterns(
        visits,
        "landing_url",
        {tag: url_parameter_pattern(tag) for tag in CAMPAIGN_TAGS},
    )
    # URLs can be very long, so deduplicate only after reducing them to their tags.
    tags = tagged.select("visit_id", *CAMPAIGN_TAGS).distinct()
    waves = extract_patterns(
        tags, "utm_campaign", {"campaign_wave": r"_([0-9]{1,9})\z"}
    )
    return waves.withColumn("campaign_wave", col("campaign_wave").cast("int"))
