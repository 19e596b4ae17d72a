"""Chat reports, queued in an outbox for delivery by an external sender."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyard.functions.columns import alias_columns
from tallyard.functions.metrics import LIKES, VIEWS
from tallyard.functions.numbers import zero_if_null
from tallyard.functions.text import UNKNOWN, render_template
from tallyard.functions.time import DAY, WEEK, Period
from tallyard.operators.counting import count_distinct_ids
from tallyard.operators.joins import scalar
from tallyard.operators.messages import with_outbox_columns, build_summary_message
from tallyard.operators.series import build_key_metric_series, summarize_metrics
from tallyard.plans.defaults import AS_OF, REPORT_RUNS, TEAM_CHAT
from tallyard.sources.outbox import queue_messages, read_outbox
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse

SEGMENT_TEMPLATE = "{report_date} {chat}: {users} users, {views} views, {likes} likes"


def daily_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = AS_OF,
    chat: str = TEAM_CHAT,
    outbox: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Compare the previous day's key metrics with earlier days and idempotently queue the summary for a chat.

    Writes the underlying eight-day series to ``charts``, partitioned by ``report_date``. Returns the metrics
    along with the ``message`` stored in the outbox.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    output = OutputDirectory(spark, target, "daily_report")
    report_date = run_date - DAY
    period = Period.days_from(report_date, 1).with_history(WEEK)
    series = build_key_metric_series(*warehouse.logs(period), period, DAY)
    summary = summarize_metrics(
        output.write(f"charts/report_date={report_date}", series), report_date
    )

    report = build_summary_message(summary, report_date, chat)
    outbox = outbox or output.path("outbox")
    queue_messages(report, outbox, report_date)
    queued = read_outbox(report, outbox, [report_date]).filter(
        (col("kind") == "summary") & (col("chat") == chat)
    )
    return summary.select(
        lit(report_date).alias("report_date"),
        "*",
        scalar(queued, col("message")).alias("message"),
    )


def segment_report_outbox(
    spark: SparkSession,
    data_dir: str,
    report_dates: Sequence[date] = REPORT_RUNS,
    template: str = SEGMENT_TEMPLATE,
    segment: str = "country",
    outbox: str | None = None,
) -> DataFrame:
    """Queue a daily feed report for each user segment's chat and return all segment reports in the outbox.

    The template can use ``report_date``, ``chat``, ``users``, ``views`` and ``likes``. Inactive segments are
    included. Rerunning a date that has already been reported adds no messages.
    """
    if not report_dates:
        raise ValueError("name at least one date to report on")
    warehouse = Warehouse(spark, data_dir, verify=True)
    outbox = outbox or OutputDirectory(spark, None, "segment_report_outbox").path(
        "outbox"
    )
    for report_date in report_dates:
        metrics = _compute_segment_metrics(warehouse, segment, report_date)
        reports = with_outbox_columns(
            metrics, col("chat"), render_template(template), "segment", ["report_date"]
        )
        queue_messages(reports, outbox, report_date)
    queued = read_outbox(reports, outbox)
    return queued.filter(col("kind") == "segment").select(
        "report_date", "chat", "message", "message_id"
    )


def _compute_segment_metrics(
    warehouse: Warehouse, segment: str, day: date
) -> DataFrame:
    actions = warehouse.table("feed_actions", Period.days_from(day, 1))
    user_activity = count_distinct_ids(
        actions, ["user_id"], {"views": VIEWS, "likes": LIKES}
    )
    chat = coalesce(col(segment).cast("string"), lit(UNKNOWN))
    return (
        warehouse.table("app_users")
        .join(user_activity, "user_id", "left")
        .groupBy(lit(day).alias("report_date"), chat.alias("chat"))
        .agg(
            count("views").alias("users"),
            *alias_columns(
                {name: zero_if_null(F.sum(name)) for name in ("views", "likes")}
            ),
        )
    )
