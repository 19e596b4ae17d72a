"""Engagement metrics for the feed and the messenger. Inputs are raw logs; duplicate rows are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
)

from tallyard.functions.columns import build_struct, rows
from tallyard.functions.metrics import (
    FEED_COUNTS,
    HAS_USER,
    IS_LIKE,
    IS_VIEW,
    LIKES,
    USERS,
    VIEWS,
    DistinctCount,
)
from tallyard.functions.numbers import zero_if_null, safe_divide
from tallyard.functions.time import Grain, day_of, period_start
from tallyard.operators.counting import MergeableCounts, count_distinct_ids
from tallyard.operators.joins import (
    SaltedLayout,
    join_group_stats,
    enrich,
    repartition_with_salt,
    estimate_task_count,
)
from tallyard.operators.reshape import expand_filter_cube, top_k, union_all
from tallyard.session import compute_with_parallelism, fits_broadcast, materialize

USER_DAY_COUNTERS = (
    "views",
    "likes",
    "messages_sent",
    "messages_received",
    "users_sent",
    "users_received",
)

# Distinct counts over the output of :func:`union_logs`.
JOINT_LOG_COUNTS = {
    "views": DistinctCount("row_id", IS_VIEW),
    "likes": DistinctCount("row_id", IS_LIKE),
    "messages": DistinctCount("row_id", "is_message"),
}
_POSTS_VIEWED = DistinctCount("post_id", IS_VIEW)


def with_user_attributes(
    log: DataFrame, users: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Join user attributes to a log on ``user_id``. They are null if the user is missing or unknown."""
    return enrich(log, users.select("user_id", *attributes), ["user_id"])


def deduplicate_and_enrich_events(
    log: DataFrame, id_col: str, users: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Deduplicate a log and add user attributes. Pass only the columns that are needed.

    Both steps reuse a single repartition by user, with hot keys salted.
    """
    return with_user_attributes(
        repartition_with_salt(log, "user_id", id_col).distinct(), users, attributes
    )


def count_by_attributes(
    log: DataFrame,
    aggregator: MergeableCounts,
    period_col: str,
    users: DataFrame,
    attributes: Sequence[str],
) -> DataFrame:
    """Compute counts by ``period_col`` and user attributes. Events are not shuffled if the attributes can be broadcast."""
    if fits_broadcast(users.select("user_id", *attributes)):
        return count_distinct_ids(
            with_user_attributes(log, users, attributes),
            [period_col, *attributes],
            aggregator.counts,
        )
    counts = aggregator.count(
        deduplicate_and_enrich_events(log, aggregator.identity, users, attributes),
        [period_col, *attributes],
    )
    return _match_log_parallelism(log, counts)


def union_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the feed and message logs. Rows with the same ``is_message`` and ``row_id`` are duplicates."""
    return union_all(
        [
            feed.withColumnRenamed("event_id", "row_id").withColumn(
                "is_message", lit(False)
            ),
            messages.withColumnRenamed("message_id", "row_id").withColumn(
                "is_message", lit(True)
            ),
        ]
    )


def compute_feed_metrics(
    feed: DataFrame, users: DataFrame, grain: Grain, by: Sequence[str] = ()
) -> DataFrame:
    """Compute actions, views, likes, ``ctr``, posts seen, users and actions per user, by period and user attributes."""
    counts = {
        **FEED_COUNTS,
        "actions": DistinctCount("event_id"),
        "posts_seen": _POSTS_VIEWED,
    }
    counts["user_actions"] = DistinctCount("event_id", HAS_USER)
    dated_feed = _dated(feed, "period_start", grain)
    return count_by_attributes(
        dated_feed, MergeableCounts(counts, "event_id"), "period_start", users, by
    ).select(
        "period_start",
        *by,
        "actions",
        "views",
        "likes",
        safe_divide("likes", "views").alias("ctr"),
        "posts_seen",
        "users",
        safe_divide("user_actions", "users").alias("actions_per_user"),
    )


def compute_messenger_metrics(
    messages: DataFrame, users: DataFrame, grain: Grain, by: Sequence[str] = ()
) -> DataFrame:
    """Compute messages, senders, receivers, conversations and messages per sender, by period and sender attributes."""
    dated_messages = _dated(messages, "period_start", grain)
    enriched = deduplicate_and_enrich_events(dated_messages, "message_id", users, by)
    conversation_key = struct(
        least("user_id", "receiver_id"), greatest("user_id", "receiver_id")
    )
    metrics = enriched.groupBy("period_start", *by).agg(
        count("*").alias("messages"),
        count_distinct("user_id").alias("senders"),
        count_distinct("receiver_id").alias("receivers"),
        count_distinct(
            when(col("user_id") != col("receiver_id"), conversation_key)
        ).alias("conversations"),
        safe_divide(count("user_id"), count_distinct("user_id")).alias(
            "messages_per_sender"
        ),
    )
    return _match_log_parallelism(dated_messages, metrics)


def get_top_posts(feed: DataFrame, grain: Grain, k: int) -> DataFrame:
    """Return each period's ``k`` most viewed posts, with their likes and ``reach`` (distinct viewers).

    A post's raw row count is a cheap upper bound on its views. The lowest exact view count among the top ``k`` posts
    by row count is used as a threshold: posts with fewer rows are pruned, and only the rest are counted exactly.
    """
    post_keys = ["period_start", "post_id"]
    actions = feed.dropna(subset="post_id").withColumn(
        "period_start", period_start("ts", grain)
    )
    actions = actions.select(*post_keys, "event_id", "user_id", "action_type")
    raw_counts = materialize(actions.filter(IS_VIEW).groupBy(*post_keys).count())

    def compute_exact_counts(posts: DataFrame) -> DataFrame:
        post_actions = enrich(
            actions, materialize(posts.select(*post_keys)), post_keys, "semi"
        )
        return count_distinct_ids(
            post_actions,
            post_keys,
            {
                "views": VIEWS,
                "likes": LIKES,
                "reach": DistinctCount("user_id", IS_VIEW),
            },
        )

    initial_top_k = compute_exact_counts(
        top_k(raw_counts, k, [desc("count"), "post_id"], ["period_start"])
    )
    thresholds = initial_top_k.groupBy("period_start").agg(F.min("views").alias("bar"))
    candidates = compute_exact_counts(
        join_group_stats(raw_counts, thresholds, ["period_start"]).filter(
            col("count") >= col("bar")
        )
    )
    return top_k(candidates, k, [desc("views"), "post_id"], ["period_start"]).select(
        "period_start",
        "position",
        "post_id",
        "views",
        "likes",
        "reach",
        safe_divide("likes", "views").alias("ctr"),
    )


def build_user_day_facts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build one row per user and ``event_date`` with a feed action or a sent or received message.

    The output has ``USER_DAY_COUNTERS`` plus ``contacts``, the number of distinct partners in either direction.
    Messages missing a sender or receiver are dropped; a message to oneself counts as both sent and received.
    """
    event_date = day_of("ts").alias("event_date")
    actions = feed.filter(HAS_USER).select(
        "event_id", "user_id", event_date, "action_type"
    )
    feed_counts = count_distinct_ids(
        actions, ["user_id", "event_date"], {"views": VIEWS, "likes": LIKES}
    )
    valid_messages = messages.dropna(subset=["user_id", "receiver_id"]).select(
        "message_id", "user_id", "receiver_id", event_date
    )
    participant_rows = rows(
        build_struct(user_id="user_id", partner="receiver_id", sends=lit(True)),
        build_struct(user_id="receiver_id", partner="user_id", sends=lit(False)),
    )
    message_counts = (
        valid_messages.distinct()
        .select("event_date", participant_rows)
        .groupBy("user_id", "event_date", "partner")
        .agg(count_if("sends").alias("sent"), count_if(~col("sends")).alias("received"))
        .groupBy("user_id", "event_date")
        .agg(
            F.sum("sent").alias("messages_sent"),
            F.sum("received").alias("messages_received"),
            count_if(col("sent") > 0).alias("users_sent"),
            count_if(col("received") > 0).alias("users_received"),
            count("*").alias("contacts"),
        )
    )
    facts = feed_counts.join(message_counts, ["user_id", "event_date"], "full")
    return facts.withColumns(
        {name: zero_if_null(name) for name in (*USER_DAY_COUNTERS, "contacts")}
    )


def build_dashboard_table(
    feed: DataFrame, messages: DataFrame, users: DataFrame, filters: Sequence[str]
) -> DataFrame:
    """Build daily feed and messenger metrics for every combination of user filters, with exact distinct counts.

    A user and their events belong to a single cell at the finest grain, so their counts are additive and the cube is
    built from pre-aggregated cells rather than events. Only posts span cells, so their bitmaps are merged. Cells are
    partitioned by day and bitmap word, which lets the expanded cube rows be merged without a shuffle.
    """
    events = _dated(union_logs(feed, messages), "event_date", "day")
    user_counts = {
        "active_users": USERS,
        "feed_users": DistinctCount("user_id", "NOT is_message"),
        "messenger_users": DistinctCount("user_id", "is_message"),
    }
    counts = user_counts | JOINT_LOG_COUNTS | {"posts": _POSTS_VIEWED}
    aggregator = MergeableCounts(counts, "row_id")
    group_keys = ["event_date", "rolled_up", *filters]
    cells = aggregator.of(
        deduplicate_and_enrich_events(events, "row_id", users, filters),
        ["event_date", *filters],
    )
    num_tasks = estimate_task_count(events, "user_id")
    cells = cells.withColumn(
        "_task", pmod(F.hash("event_date", "id_word"), num_tasks)
    ).repartitionById(num_tasks, "_task")
    aggregator, cells = aggregator.settled(cells, "user_id")
    totals = aggregator.totals(
        aggregator.merged(expand_filter_cube(cells, filters), [*group_keys, "_task"]),
        group_keys,
    )
    ctr = safe_divide("likes", "views").alias("ctr")
    return compute_with_parallelism(
        totals.select(
            *group_keys, *user_counts, "views", "likes", ctr, "posts", "messages"
        ),
        num_tasks,
    )


def _match_log_parallelism(log: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute a summary with the same task count as its log. Skipped for bucketed logs to avoid sampling them."""
    return (
        summary
        if SaltedLayout.of(log)
        else compute_with_parallelism(summary, estimate_task_count(log, "user_id"))
    )


def _dated(log: DataFrame, period_col: str, grain: Grain) -> DataFrame:
    return log.withColumn(period_col, period_start("ts", grain)).drop(
        "ts", "received_at"
    )
