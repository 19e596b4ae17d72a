"""Build chat message rows for :mod:`tallyard.sources.outbox`.

Message IDs are derived from the kind, chat and subject keys, never from the text or the current time, so
reruns cannot enqueue duplicates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    current_timestamp,
    lit,
    sort_array,
    url_encode,
)

from tallyard.functions.columns import ColumnOrName
from tallyard.functions.hashing import stable_id
from tallyard.functions.text import (
    format_plain_number,
    render_template,
    format_signed_percent,
)
from tallyard.functions.time import day_of, from_instant, format_minute

_ALERT_TEMPLATE = (
    "Alert: {metric} is unusually {side} from {time} UTC: {value} "
    "({deviation} against the recent median; usual range {lower} to {upper}). {link}"
)
_SUMMARY_LINE_TEMPLATE = (
    "{metric}: {value} (day {day_change}, week {week_change}, 7-day mean {mean_change})"
)


def with_outbox_columns(
    df: DataFrame,
    chat: Column,
    text: Column,
    kind: str,
    subject_keys: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the outbox message columns. ``kind``, ``chat`` and ``subject_keys`` together form the idempotency key.

    The last element of ``subject_keys`` must be the date or timestamp that the message refers to.
    """
    return df.withColumns(
        {
            "message_id": stable_id(lit(kind), chat, *subject_keys),
            "kind": lit(kind),
            "chat": chat,
            "queued_at": from_instant(current_timestamp()),
            "message": text,
            "about_date": day_of(subject_keys[-1]),
        }
    )


def dashboard_link(
    dashboard_url: str, panel: ColumnOrName, timestamp: ColumnOrName
) -> Column:
    """Build the URL that opens a dashboard panel at the given timestamp."""
    return concat(
        lit(f"{dashboard_url.rstrip('/')}/"),
        url_encode(panel),
        lit("?at="),
        url_encode(format_minute(timestamp)),
    )


def build_alert_messages(
    incidents: DataFrame, chat: str, dashboard_url: str
) -> DataFrame:
    """Build one alert per row of :func:`tallyard.operators.anomalies.detect_incidents`, with a ``link`` to its metric."""
    text = render_template(
        _ALERT_TEMPLATE,
        time=format_minute("bucket_start"),
        deviation=format_signed_percent("deviation"),
        **{name: format_plain_number(name) for name in ("value", "lower", "upper")},
    )
    with_link = incidents.withColumn(
        "link", dashboard_link(dashboard_url, "metric", "bucket_start")
    )
    return with_outbox_columns(
        with_link, lit(chat), text, "alert", ["metric", "bucket_start"]
    )


def build_summary_message(
    summary: DataFrame, report_date: date, chat: str
) -> DataFrame:
    """Build a single message with one line per metric from :func:`tallyard.operators.series.summarize_metrics`."""
    changes = {
        name: format_signed_percent(name)
        for name in ("day_change", "week_change", "mean_change")
    }
    line = render_template(
        _SUMMARY_LINE_TEMPLATE, value=format_plain_number("value"), **changes
    )
    lines = array_join(sort_array(collect_list(line)), "\n")
    report = summary.agg(lit(report_date).alias("report_date"), lines.alias("lines"))
    text = render_template("Key metrics for {report_date}\n{lines}")
    return with_outbox_columns(
        report, lit(chat), text, "summary", ["report_date"]
    ).drop("lines")
