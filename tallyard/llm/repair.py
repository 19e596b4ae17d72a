"""Repair conversation structure with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. Roles are identified
by their first letter. A row can be kept (K), relabelled with the expected role (R) or deleted (D), and an empty turn
can be inserted (I). Each row is assigned the first of these faults that applies:

- ``blank``: it contains only ASCII whitespace and must be deleted.
- ``duplicate``: it has the same role and text as an earlier row and must be deleted.
- ``truncated``: its last non-whitespace character is not one of ``.!?``, and keeping it incurs a penalty.

Texts are grouped into bounded-size blocks, so a very long conversation is distributed across many tasks. Only its
symbol sequence is aggregated into one row; like the audit string, it has one letter per input row.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    nullifzero,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    rtrim,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_subtract,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.functions.columns import alias_columns, build_struct
from tallyard.functions.numbers import zero_if_null
from tallyard.llm.batches import map_batches, map_texts, iter_batch_slices
from tallyard.llm.edit_grammar import (
    BLOCK_SEPARATOR,
    DELETE,
    INSERT,
    KEEP,
    ROLES,
    SYMBOLS,
    EditCosts,
    find_min_cost_edits,
)
from tallyard.llm.expressions import empty_if_null, sha256
from tallyard.operators.joins import enrich
from tallyard.operators.ordering import SortedBlocks
from tallyard.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_COSTS = EditCosts()
REPORT_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# A block is split when its row count exceeds this multiple of block_turns.
_BLOCK_OVERFLOW_FACTOR = 4

# Matches one row's edits: preceding insertions, its own edit, and any insertions at the end of the conversation.
_ROW_EDITS_PATTERN = "I*[DKR](?:I+$)?"
_PLAN_SCHEMA = (
    "cost bigint, audit string, parts array<struct<edits: string, first_turn: bigint>>"
)


class RepairResult(NamedTuple):
    """The per-conversation fault report and the repaired turns.

    ``report`` has one row per ``conv_id``: the count of missing turn numbers (``gaps``), row counts by fault, the
    count of invalid role transitions (``illegal``), the minimum ``cost``, and the sequence of edit codes (``audit``).
    Ties on cost are broken by taking the alphabetically first audit string.

    ``turns`` has ``conv_id``, ``turn`` renumbered from 0, ``role``, ``text``, the ``edit`` that produced the row, and
    its ``original_turn``, which is null for inserted rows.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    block_turns: int = 1024,
) -> RepairResult:
    """Detect and repair the faults in each conversation.

    Rows are ordered by turn (nulls first), then role, then text. A null role or text is treated as empty, and rows
    with a null id form one conversation. Repeated rows count as duplicates. A conversation whose rows are all deleted
    has a report row but no turns. Other columns are ignored, and an empty input produces two empty results.
    """
    if min(costs) < 0 or min(costs.insert, block_turns) < 1:
        raise ValueError(
            "costs must not be negative, and that of an insertion and block_turns must be positive"
        )
    columns = {
        "conv_id": key,
        "turn": col(turn).cast("bigint"),
        "role": empty_if_null(role),
        "text": empty_if_null(text),
    }
    rows = _with_blocks(turns.select(*alias_columns(columns)), block_turns)
    blocks = rows.groupBy("block").agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("rows")
    )
    plans = materialize(
        _plan_edits(
            _build_symbol_sequences(
                blocks.join(_find_duplicate_turns(rows), "block", "left")
            ),
            costs,
        )
    )
    return RepairResult(
        plans.select("conv_id", *REPORT_COUNT_COLUMNS, "audit"),
        _apply_edits(blocks, plans),
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return the hex ``sha256`` of each repaired conversation, serialized as ``role:text`` lines.

    Partial digests cannot be merged, so turns are streamed through the hash in order. This avoids holding a whole
    conversation in memory.
    """
    line = concat(
        when(col("turn") > 0, "\n").otherwise(""), "role", lit(":"), "text"
    ).cast("binary")
    lines = turns.select("conv_id", "turn", line.alias("text"))
    schema = StructType([lines.schema["conv_id"], *StructType.fromDDL("sha256 string")])
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(digests: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                [key for key, _ in digests],
                [hasher.hexdigest() for _, hasher in digests],
            ],
            arrow_schema,
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = []
        for rows in iter_batch_slices(batches):
            is_first_turn = rows["turn"].to_numpy() == 0
            offsets = np.union1d(np.flatnonzero(is_first_turn), [0, len(rows)])
            segments = pc.binary_join(
                pa.ListArray.from_arrays(offsets, rows["text"]), b""
            )
            for start, segment in zip(offsets, segments, strict=False):
                if is_first_turn[start]:
                    digests.append((rows["conv_id"][start].as_py(), hashlib.sha256()))
                digests[-1][1].update(segment.as_buffer())
            yield to_record_batch(digests[:-1])
            del digests[:-1]
        yield to_record_batch(digests)

    return map_batches(
        lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn"),
        hash_partition,
        schema,
    )


def _with_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Replace ``conv_id`` with a ``block`` key spanning ``size`` turn numbers.

    Blocks that are oversized because of duplicate turn numbers are split by row rank.
    """
    # A struct works as a regular join key even when its fields are null. All fields must be nullable, as they are in
    # a materialized copy, or Spark would cast the key and shuffle the texts again.
    block_number = call_function("div", col("turn"), lit(size))
    block = build_struct(
        conv_id="conv_id", number=block_number, part=lit(None).cast("int")
    )
    rows = rows.withColumn("block", block).drop("conv_id")
    oversized = materialize(
        rows.groupBy("block")
        .count()
        .where(col("count") > _BLOCK_OVERFLOW_FACTOR * size)
        .select("block")
    )
    if oversized.isEmpty():
        return rows
    skewed_rows = materialize(
        enrich(rows, oversized, ["block"], "semi").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    ranked = SortedBlocks.of(
        skewed_rows, ["block"], ["turn", "role", "text", "copy"]
    ).with_sums(lit(1), "rank", "all")
    split_rows = ranked.frame.withColumn(
        "block", col("block").withField("part", (col("rank") / size).cast("int"))
    )
    return enrich(rows, oversized, ["block"], "anti").unionByName(
        materialize(split_rows.select(*rows.columns))
    )


def _find_duplicate_turns(rows: DataFrame) -> DataFrame:
    """Collect into ``copies`` each block's rows whose role and text occur at an earlier turn or in an earlier block."""
    dedup_key = build_struct(
        conv_id="block.conv_id", role="role", digest=sha256(col("text"))
    )
    digests = materialize(rows.select("block", "turn", dedup_key.alias("content")))
    # Inside a struct, a null turn sorts first instead of being ignored by min and max.
    position = struct("turn", "block.part")
    spans = digests.groupBy("content").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    duplicate_keys = materialize(spans.where("first != last"))
    duplicates = enrich(digests, duplicate_keys, ["content"], "inner").where(
        position != col("first")
    )
    return duplicates.groupBy("block").agg(
        collect_set(struct("turn", "content.role", "content.digest")).alias("copies")
    )


def _encode_turn_symbol(row: Column, place: Column) -> Column:
    lookup_key = build_struct(
        turn=row["turn"], role=row["role"], digest=sha256(row["text"])
    )
    is_duplicate = (row == get("rows", place - 1)) | array_contains(
        "copies", lookup_key
    )
    last_char = right(rtrim(row["text"], lit(" \t\n\x0b\x0c\r")), lit(1))
    symbols = (
        when(last_char == "", SYMBOLS["blank"])
        .when(is_duplicate, SYMBOLS["duplicate"])
        .when(~last_char.isin(*".!?"), SYMBOLS["truncated"])
        .otherwise(SYMBOLS[None])
    )
    role = nullifzero(array_position(lit(list(ROLES)), left(row["role"], lit(1))))
    return substring(symbols, coalesce(role, lit(len(ROLES))).cast("int"), 1)


def _build_symbol_sequences(blocks: DataFrame) -> DataFrame:
    """Return each conversation's fault counts, block keys (``blocks``) and symbol sequence (``text``)."""
    turn_numbers = array_distinct(array_compact("rows.turn"))
    min_turn = array_min(turn_numbers)
    max_turn = array_max(turn_numbers)
    block_summary = build_struct(
        block="block",
        shape=array_join(transform("rows", _encode_turn_symbol), ""),
        low=min_turn,
        high=max_turn,
    )
    conversations = blocks.groupBy(col("block.conv_id").alias("conv_id")).agg(
        sort_array(collect_list(block_summary)).alias("described"),
        (
            try_subtract(F.max(max_turn), F.min(min_turn))
            - (F.sum(F.size(turn_numbers)) - 1)
        ).alias("skipped"),
    )
    overlapping_blocks = F.filter(
        "described", lambda block, i: block["low"] == get("described", i - 1)["high"]
    )
    sequence = array_join("described.shape", BLOCK_SEPARATOR)
    roles = translate(
        sequence, "".join(SYMBOLS.values()) + BLOCK_SEPARATOR, ROLES * len(SYMBOLS)
    )
    counts = {
        fault: F.length(regexp_replace(sequence, f"[^{symbols}]+", ""))
        for fault, symbols in SYMBOLS.items()
        if fault
    }
    counts["illegal"] = F.length(regexp_replace(roles, "[sa](?=u)|u(?=a)", "")) - 1
    return conversations.select(
        "conv_id",
        zero_if_null(col("skipped") + F.size(overlapping_blocks)).alias("gaps"),
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
        col("described.block").alias("blocks"),
        sequence.alias("text"),
    )


def _plan_edits(sequences: DataFrame, costs: EditCosts) -> DataFrame:
    """Replace each symbol sequence with its repair cost, audit string and per-block edits."""
    plan_type = pa.struct(to_arrow_schema(StructType.fromDDL(_PLAN_SCHEMA)))

    def split_edits_by_block(sequence: str, audit: str) -> Iterator[tuple[str, int]]:
        row_edits = re.finditer(_ROW_EDITS_PATTERN, audit)
        first_turn = 0
        for block_symbols in sequence.split(BLOCK_SEPARATOR):
            edits = "".join(match[0] for match in islice(row_edits, len(block_symbols)))
            yield edits, first_turn
            first_turn += len(edits) - edits.count(DELETE)

    def compute_plans(batch: list[str]) -> list[pa.Array]:
        encoded = pa.array(batch).dictionary_encode()
        distinct_sequences = encoded.dictionary.to_pylist()
        solutions = zip(
            distinct_sequences,
            find_min_cost_edits(distinct_sequences, costs),
            strict=True,
        )
        plans = [
            (cost, audit, list(split_edits_by_block(sequence, audit)))
            for sequence, (cost, audit) in solutions
        ]
        return pa.array(plans, plan_type).take(encoded.indices).flatten()

    return map_texts(sequences, lambda: compute_plans, _PLAN_SCHEMA)


def _apply_edits(blocks: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply the planned edits to each block and return the repaired turns."""

    def expand_row_edits(edits: Column, row: Column) -> Column:
        return transform(
            split(edits, ""),
            lambda edit: build_struct(edit=edit, row=when(edit != INSERT, row)),
        )

    length = F.length(translate("audit", DELETE, "")).alias("length")
    zipped = plans.select(
        length, arrays_zip(col("blocks").alias("block"), "parts").alias("zipped")
    )
    row_edits = regexp_extract_all("parts.edits", lit(_ROW_EDITS_PATTERN), 0)
    output_rows = F.filter(
        flatten(zip_with(row_edits, "rows", expand_row_edits)),
        lambda entry: entry["edit"] != DELETE,
    )
    blocks_with_edits = blocks.join(zipped.select("length", inline("zipped")), "block")
    turn = col("first_turn") + col("pos")
    # A valid conversation ends with an assistant turn, so the distance from the end determines the expected role.
    expected_role = when((col("length") - turn) % 2 == 0, "user").otherwise("assistant")
    return blocks_with_edits.select(
        "block.conv_id", "length", "parts.first_turn", posexplode(output_rows)
    ).select(
        "conv_id",
        turn.alias("turn"),
        when(col("col.edit") == KEEP, col("col.row.role"))
        .otherwise(expected_role)
        .alias("role"),
        empty_if_null("col.row.text").alias("text"),
        "col.edit",
        col("col.row.turn").alias("original_turn"),
    )
