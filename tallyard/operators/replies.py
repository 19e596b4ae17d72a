"""Turn detection and reply time metrics for one-to-one conversations."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from tallyard.functions.numbers import safe_divide
from tallyard.functions.time import day_of, interval, seconds_between
from tallyard.operators.ordering import SortedBlocks
from tallyard.operators.quantiles import compute_quantiles
from tallyard.session import materialize

_USER_PAIR_KEYS = ["low_id", "high_id"]


def build_conversation_turns(messages: DataFrame) -> DataFrame:
    """Group consecutive ``messages`` from the same sender in a conversation into one row per turn.

    ``last_ts`` is the end of the turn and ``reply_ts`` is the start of the next. Only messages between two different
    users are included; they are deduplicated and ordered by timestamp, then ID. Very long conversations are
    split across tasks.
    """
    user_pair = least("user_id", "receiver_id").alias("low_id"), greatest(
        "user_id", "receiver_id"
    ).alias("high_id")
    deduplicated = (
        messages.filter("user_id != receiver_id")
        .select(*user_pair, "ts", "message_id", "user_id")
        .distinct()
    )
    blocks = SortedBlocks.of(
        deduplicated, _USER_PAIR_KEYS, ["ts", "message_id"]
    ).with_previous("last_sender", col("user_id"))
    is_turn_start = ~col("user_id").eqNullSafe(col("last_sender"))
    numbered = blocks.with_sums(lit(1), "place", "total").stored()
    turns = materialize(
        numbered.with_max_so_far("turn", when(is_turn_start, col("place")))
        .frame.groupBy(*_USER_PAIR_KEYS, "turn")
        .agg(
            count("*").alias("messages"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    # A turn's ID is the index of its first message, so adding its message count gives the next turn's ID.
    replies = turns.select(
        *_USER_PAIR_KEYS,
        col("turn").alias("next_turn"),
        col("first_ts").alias("reply_ts")
    )
    with_next_turn = turns.withColumn("next_turn", col("turn") + col("messages"))
    return with_next_turn.join(replies, [*_USER_PAIR_KEYS, "next_turn"], "left").select(
        *_USER_PAIR_KEYS, "messages", "last_ts", "reply_ts"
    )


def summarize_replies(turns: DataFrame, patience: timedelta) -> DataFrame:
    """Compute turn counts, reply rate and exact reply time quantiles by turn end date.

    Only replies within the ``patience`` timeout are counted.
    """
    is_answered = col("reply_ts") <= col("last_ts") + interval(patience)
    reply_seconds = when(is_answered, seconds_between("last_ts", "reply_ts"))
    reply_times = materialize(
        turns.select(
            day_of("last_ts").alias("event_date"),
            "messages",
            reply_seconds.alias("wait"),
        )
    )
    counts = reply_times.groupBy("event_date").agg(
        count("*").alias("turns"),
        F.sum("messages").alias("messages"),
        count("wait").alias("answered"),
        safe_divide(count("wait"), count("*")).alias("reply_rate"),
    )
    levels = {"median_reply_s": 0.5, "p90_reply_s": 0.9}
    return counts.join(
        compute_quantiles(reply_times, "wait", levels, ["event_date"]),
        "event_date",
        "left",
    )
