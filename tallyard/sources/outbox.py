"""Outbox table of chat messages queued for an external sender. This module does not send them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyard.session import materialize
from tallyard.sources.files import read_if_present
from tallyard.sources.sinks import (
    rebalance_by_day,
    collect_distinct_days,
    read_day_partitions,
)

REQUIRED_COLUMNS = ("message_id", "kind", "chat", "queued_at", "message", "about_date")


def queue_messages(
    messages: DataFrame, path: str, about_date: date | None = None
) -> None:
    """Append the messages whose ``message_id`` is not yet in the outbox. If there are none, no file is added.

    The outbox is partitioned by the date a message refers to, and only the matching partitions are checked. Stored
    messages are immutable, so reruns and replays are idempotent. Extra columns are stored with the message.
    Concurrent writers are not supported. Passing ``about_date`` assigns all messages to that partition, which
    avoids materializing them to collect their dates.
    """
    missing = [name for name in REQUIRED_COLUMNS if name not in messages.columns]
    if missing:
        raise ValueError(f"outbox messages need the columns {', '.join(missing)}")
    messages = messages.dropDuplicates(["message_id"])
    if about_date:
        messages, days = messages.withColumn("about_date", lit(about_date)), [
            about_date
        ]
    else:
        messages = materialize(messages)
        days = collect_distinct_days(messages, "about_date")
    if days:
        new_messages = messages.join(
            read_outbox(messages, path, days), "message_id", "anti"
        )
        rebalance_by_day(new_messages, "about_date").write.mode("append").partitionBy(
            "about_date"
        ).parquet(path)


def read_outbox(
    template_df: DataFrame, path: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read queued messages using the schema of ``template_df``. If ``days`` is given, read only those partitions."""
    if days is not None:
        return read_day_partitions(
            template_df.sparkSession, path, template_df.schema, days, "about_date"
        )
    return read_if_present(template_df.sparkSession, path, template_df.schema)
