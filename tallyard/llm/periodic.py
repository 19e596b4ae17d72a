"""Detect and collapse periodic runs of words, such as repetition loops from a text generator or a crawler.

Short periods are found by comparing a text with itself at each lag. Longer periods are found one range at a time using
minimizers (Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004). A run contains
two identical windows of n-grams one period apart, so their minimizers are also equal and one period apart. The n-gram
size equals the maximum period of the range, so an n-gram cannot recur sooner within the run. Each pair of consecutive
equal minimizers is therefore a seed, which is extended word by word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    expr,
    format_string,
    get,
    sha2,
    size,
    transform,
    when,
)

from tallyard.llm.batches import map_texts, encode_utf8
from tallyard.llm.sketching import mix64
from tallyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Periods up to this value are checked directly: a window would have too few n-grams for minimizers to save any work.
_MAX_LAG = 8

_RUN_FIELDS = ("start", "length", "period")
_OUTPUT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


@dataclass(frozen=True)
class RunRule:
    """Detection thresholds: a run must span at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(
                "min_repeats must be at least 3, for a run to hold two equal windows"
            )

    def least_length(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)


DEFAULT_RULE = RunRule()


def find_periodic_runs(
    docs: DataFrame,
    rule: RunRule = DEFAULT_RULE,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``runs`` sorted by start and then period, and the ``collapsed`` text for each input row.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, a ``length`` and its smallest
    ``period``, and is maximal: it cannot be extended in either direction. Runs may overlap or be nested. ``collapsed``
    omits the words of each run after its first period, and joins the remaining words with single spaces.

    A null or empty text has no runs and collapses to an empty string. There is no limit on period length. Null ids and
    duplicate rows pass through, other columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    texts = docs.select(col(key).alias("doc_id"), encode_utf8(text))
    return map_texts(texts, lambda: partial(_scan_texts, rule=rule), _OUTPUT_SCHEMA)


def summarize_runs(doc_runs: DataFrame) -> DataFrame:
    """Summarize :func:`find_periodic_runs` as ``n_runs``, the run with the most repeats, and run and text digests.

    Ties go to the earliest run. ``start``, ``length``, ``period`` and ``exponent_milli`` are null if there are no runs.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = transform(
        "runs",
        lambda run: format_string("%s,%s,%s\n", *[run[field] for field in _RUN_FIELDS]),
    )
    return doc_runs.withColumn(
        "best", aggregate("runs", get("runs", 0), max_by_repeats)
    ).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_runs(
    word_ids: np.ndarray, text_lengths: np.ndarray, rule: RunRule
) -> np.ndarray:
    """Return the start, length and period of every run in concatenated texts. The texts must not share word ids."""
    periods: dict[tuple[int, int], int] = {}
    # Periods arrive in ascending order, so the first one seen for a span is its smallest.
    for start, end, period in (
        *_find_short_period_runs(word_ids, rule),
        *_find_seeded_runs(word_ids, text_lengths, rule),
    ):
        periods.setdefault((start, end), period)
    runs = np.array(
        [(start, end - start, period) for (start, end), period in periods.items()],
        np.int64,
    ).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_minimizers(values: np.ndarray, window: int) -> np.ndarray:
    """Return the indices of values that are the minimum of any sliding window of size ``window``, including ties."""
    window_mins = _sliding_reduce(np.minimum, values, window)
    return np.flatnonzero(
        values == _sliding_reduce(np.maximum, np.pad(window_mins, window - 1), window)
    )


def _find_short_period_runs(
    word_ids: np.ndarray, rule: RunRule
) -> Iterator[tuple[int, int, int]]:
    for lag in range(1, _MAX_LAG + 1):
        spans = np.flatnonzero(
            np.diff(word_ids[:-lag] == word_ids[lag:], prepend=False, append=False)
        ).reshape(-1, 2)
        meets_min_length = spans[:, 1] + lag - spans[:, 0] >= rule.least_length(lag)
        yield from (
            (start, end + lag, lag) for start, end in spans[meets_min_length].tolist()
        )


def _find_seeded_runs(
    word_ids: np.ndarray, text_lengths: np.ndarray, rule: RunRule
) -> Iterator[tuple[int, int, int]]:
    scanned_until = (0, 0)
    for period, position in _iter_seeds(word_ids, text_lengths, rule):
        if (period, position) >= scanned_until:
            start = position - _common_prefix_length(
                word_ids[:position][::-1], word_ids[: position + period][::-1]
            )
            end = (
                position
                + period
                + _common_prefix_length(
                    word_ids[position + period :], word_ids[position:]
                )
            )
            scanned_until = (period, end - period)
            if end - start >= rule.least_length(period):
                yield start, end, period


def _iter_seeds(
    word_ids: np.ndarray, text_lengths: np.ndarray, rule: RunRule
) -> Iterator[tuple[int, int]]:
    """Yield the distance and start position of each pair of consecutive equal minimizers, in ascending order."""
    positions = np.arange(len(word_ids), dtype=np.int32)
    text_length_by_word = np.repeat(text_lengths, text_lengths)
    hashes = mix64(word_ids.view(np.uint64))
    ngram_size = 1
    min_period = _MAX_LAG + 1
    while (can_fit_run := text_length_by_word >= rule.least_length(min_period)).any():
        positions = positions[can_fit_run]
        text_length_by_word = text_length_by_word[can_fit_run]
        hashes = hashes[can_fit_run]
        max_period = 3 * min_period // 2
        while ngram_size < max_period:
            step = min(ngram_size, max_period - ngram_size)
            hashes = mix64(hashes + ngram_size) + np.roll(hashes, -step)
            ngram_size = ngram_size + step
        minimizers = find_minimizers(hashes, window=2 * min_period - ngram_size + 1)
        minimizers = minimizers[hashes[minimizers].argsort(kind="stable")]
        pairs = np.flatnonzero(np.diff(hashes[minimizers]) == 0)
        starts = positions[minimizers[pairs]]
        distances = positions[minimizers[pairs + 1]] - starts
        in_range = (min_period <= distances) & (distances <= max_period)
        yield from sorted(
            zip(distances[in_range].tolist(), starts[in_range].tolist(), strict=True)
        )
        min_period = max_period + 1


def _sliding_reduce(combine: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    width = 1
    while width < window:
        step = min(width, window - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    offset = 0
    while offset < len(shorter):
        end = min(4 * offset + 64, len(shorter))
        mismatches = shorter[offset:end] != longer[offset:end]
        if mismatches.any():
            return offset + int(mismatches.argmax())
        offset = end
    return offset


def _scan_texts(texts: Sequence[bytes], rule: RunRule) -> list[pa.Array]:
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    )
    text_offsets = words.offsets.to_numpy()
    text_lengths = np.diff(text_offsets)
    text_ids = np.repeat(np.arange(1, len(texts) + 1), text_lengths)
    word_ids = text_ids << 32 | words.values.dictionary_encode().indices.to_numpy()
    start, length, period = find_runs(word_ids, text_lengths, rule).T

    coverage_deltas = np.zeros(len(word_ids) + 1, np.int32)
    np.add.at(coverage_deltas, start + period, 1)
    np.add.at(coverage_deltas, start + length, -1)
    keep_indices = np.flatnonzero(coverage_deltas[:-1].cumsum() == 0)
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            keep_indices.searchsorted(text_offsets), words.values.take(keep_indices)
        ),
        " ",
    )

    relative_start = start - text_offsets[text_offsets.searchsorted(start, "right") - 1]
    runs = pa.StructArray.from_arrays([relative_start, length, period], _RUN_FIELDS)
    return [pa.ListArray.from_arrays(start.searchsorted(text_offsets), runs), collapsed]
