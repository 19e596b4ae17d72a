"""Chat formatting by prefix-target expansion: each assistant turn becomes a separate training example.

A turn is rendered as ``<turn ROLE>TEXT</turn>`` followed by a newline. In roles and texts, ``&``, ``<`` and ``>`` are
XML-escaped, so message content cannot inject turn delimiters and the original can be parsed back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    inline,
    length,
    lit,
    max_by,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from tallyard.functions.columns import build_struct
from tallyard.llm.expressions import let, empty_if_null, running_totals

TURN_OPEN = "<turn "
ROLE_CLOSE = ">"
TURN_CLOSE = "</turn>\n"

# Reserved template characters and their escape sequences, in the order they are applied.
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def build_prefix_examples(
    turns: DataFrame,
    *,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``trained_role`` turn: ``conv_id``, ``n_turns``, ``text``, ``loss_start``, ``loss_end``.

    ``text`` contains the conversation's first ``n_turns`` turns, ending with the reply. The loss mask covers only that
    reply's text, as a zero-based, end-exclusive range of code points. With ``keep_unanswered``, a conversation that
    does not end in a reply also yields an example of all its turns with an empty mask, so no turn is dropped.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows become duplicate turns. Rows with a null key form one conversation. Other columns are ignored, and
    empty input yields no examples. Nothing is truncated: like its last example, a conversation must fit in one value.
    """
    turn = build_struct(
        unnumbered=col(order).isNull(),
        number=order,
        role=empty_if_null(role),
        text=empty_if_null(text),
    )
    conversations = (
        turns.select(col(key).alias("conv_id"), turn.alias("turn"))
        .groupBy("conv_id")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )

    def render_turn(turn: Column) -> Column:
        header = concat(lit(TURN_OPEN), escape(turn["role"]), lit(ROLE_CLOSE))
        turn_text = concat(header, escape(turn["text"]), lit(TURN_CLOSE))
        return build_struct(
            text=turn_text,
            head_chars=length(header),
            is_reply=turn["role"] == trained_role,
        )

    rendered = conversations.select(
        "conv_id", transform("turns", render_turn).alias("turns")
    )
    targets = rendered.select(
        "conv_id",
        col("turns.text").alias("texts"),
        inline(_build_training_targets(col("turns"), keep_unanswered)),
    )
    prefix = concat_ws("", F.slice("texts", 1, col("n_turns")))
    return targets.select(
        "conv_id", "n_turns", prefix.alias("text"), "loss_start", "loss_end"
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Aggregate examples into one row of counts and SHA-256 digests per conversation, to reconcile with the source.

    ``n_turns`` and ``turns_sha256`` describe the turns in the longest example, each serialised as role, newline, text,
    newline. ``loss_chars`` and ``loss_sha256`` describe all masked text in order. ``formatted_chars`` is the total
    length of all ``n_examples`` examples.

    Examples with a null id form one conversation. Duplicate examples are all counted, so they show up in the audit.
    Empty and very long replies are read in full, other columns are ignored, and empty input yields no rows.
    """
    with_masked_text = examples.select(
        "conv_id", "n_turns", "text", masked_text().alias("masked")
    )
    aggregated = with_masked_text.groupBy("conv_id").agg(
        max_by("text", "n_turns").alias("longest"),
        sort_array(collect_list(struct("n_turns", "masked"))).alias("replies"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    parsed = aggregated.withColumns(
        {"turns": parse_turns(col("longest")), "loss": concat_ws("", "replies.masked")}
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def masked_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start")
    end = col("loss_end")
    return unescape(substring("text", start + 1, end - start))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, ROLE_CLOSE, 1)
        body = substring_index(turn, ROLE_CLOSE, -1)
        return build_struct(
            role=unescape(substr(header, lit(len(TURN_OPEN) + 1))), text=unescape(body)
        )

    return transform(array_remove(split(formatted, TURN_CLOSE), ""), parse_turn)


def escape(text: Column) -> Column:
    """Escape the characters reserved by the chat template."""
    for char, escaped in _ESCAPES:
        text = replace(text, lit(char), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Restore the characters replaced by :func:`escape`."""
    for char, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(char))
    return text


def _build_training_targets(turns: Column, keep_unanswered: bool) -> Column:
    """Compute the turn count and loss mask offsets for each example of a rendered conversation."""

    def build_target(turn: Column, i: Column, ends: Column) -> Column:
        loss_end = ends[i] - len(TURN_CLOSE)
        reply_start = ends[i] - length(turn["text"]) + turn["head_chars"]
        loss_start = when(turn["is_reply"], reply_start).otherwise(loss_end)
        is_target = turn["is_reply"] | ((i + 1 == size(ends)) & keep_unanswered)
        return when(
            is_target,
            build_struct(n_turns=i + 1, loss_start=loss_start, loss_end=loss_end),
        )

    turn_ends = running_totals(transform(turns, lambda turn: length(turn["text"])))
    return array_compact(
        let(
            turn_ends,
            lambda ends: transform(turns, lambda turn, i: build_target(turn, i, ends)),
        )
    )
