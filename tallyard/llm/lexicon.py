"""Lexicons for toxicity scoring: a short static word list, plus words and stems learned from labelled texts."""

import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, log, transform, try_divide, when

from tallyard.functions.columns import build_struct
from tallyard.llm.batches import BoundedCache, iter_text_slices
from tallyard.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Common English insults and profanity.
INSULTS = frozenset(
    "asshole bastard bitch cretin dumb dumbass fuck fucking idiot imbecile jerk loser moron scum shit stupid".split()
)

# Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi ton vous votre tú usted vosotros".split()
)

# Maps digits and symbols used to evade filters back to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_STRIP_CHARS = string.punctuation + "¡¿«»“”„‘’…"

_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Cap each text's contribution to a term's count, so that no single text can add a term to a lexicon.
_MAX_TERM_COUNT_PER_TEXT = 3

# Thresholds per confidence level: (minimum log-likelihood ratio, minimum fraction of occurrences in toxic texts).
_LIKELY, _SURE = (7.0, 0.6), (18.0, 0.8)


class Lexicon(NamedTuple):
    """Learned terms, each a whole word or a stem followed by ``*``. ``sure`` is a subset of ``likely``."""

    likely: frozenset[str] = frozenset()
    sure: frozenset[str] = frozenset()


def normalize_word(word: str) -> str:
    """Strip surrounding punctuation from a word and lowercase it."""
    return word.strip(_STRIP_CHARS).lower()


def deobfuscate_word(word: str) -> str:
    """Undo obfuscation in a normalised word: ``1d10t``, ``i.d.i.o.t`` and ``idiooot`` all become ``idiot``."""
    if not word.isalpha():
        if not any(map(str.isalpha, word)):
            return word
        word = word.translate(_LEETSPEAK_TABLE)
    return _REPEATED_CHAR_PATTERN.sub(r"\1", word)


def get_stems(word: str) -> list[str]:
    """Return the prefixes of a word that are used as terms to match its inflections and compounds."""
    return [word[:length] + "*" for length in _STEM_LENGTHS if length < len(word)]


def learn_lexicons(examples: DataFrame, folds: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all rows.

    ``examples`` has ``fold``, a ``label`` of 0 or 1 and ``text`` as bytes. Every term that meets the thresholds is
    included, so lexicon size is bounded only by the sample size.
    """
    counts = examples.mapInArrow(
        _count_terms, "term string, fold bigint, label bigint, uses bigint"
    )

    def count_out_of_fold(fold: int) -> Column:
        train_count = when(col("fold") != fold, col("uses")).otherwise(0)
        return build_struct(
            toxic=F.sum(train_count * col("label")), all=F.sum(train_count)
        )

    terms = counts.groupBy("term").agg(
        array(*map(count_out_of_fold, range(folds + 1))).alias("uses")
    )
    terms = materialize(
        terms.filter(col("uses")[folds]["all"] > _MAX_TERM_COUNT_PER_TEXT)
    )
    totals = col("uses")[folds]
    base_rate = terms.agg(
        try_divide(F.sum(totals["toxic"]), F.sum(totals["all"]))
    ).first()[0]
    if not base_rate or base_rate == 1:
        return [Lexicon()] * (folds + 1)

    def compute_llr(stats: Column) -> Column:
        def compute_class_llr(count: Column, expected_rate: float) -> Column:
            return when(
                count > 0, count * log(count / (stats["all"] * expected_rate))
            ).otherwise(0.0)

        return compute_class_llr(stats["toxic"], base_rate) + compute_class_llr(
            stats["all"] - stats["toxic"], 1 - base_rate
        )

    def meets_thresholds(stats: Column, min_llr: float, min_rate: float) -> Column:
        is_mostly_toxic = (stats["toxic"] > _MAX_TERM_COUNT_PER_TEXT) & (
            stats["toxic"] >= max(min_rate, base_rate) * stats["all"]
        )
        return is_mostly_toxic & (compute_llr(stats) >= min_llr)

    selected_terms = terms.filter(
        exists("uses", lambda stats: meets_thresholds(stats, *_LIKELY))
    )
    likely_flags = transform(
        "uses", lambda stats: meets_thresholds(stats, *_LIKELY)
    ).alias("likely")
    sure_flags = transform("uses", lambda stats: meets_thresholds(stats, *_SURE)).alias(
        "sure"
    )
    term_rows = selected_terms.select("term", likely_flags, sure_flags).collect()
    return [
        Lexicon(
            *[
                frozenset(row.term for row in term_rows if row[level][fold])
                for level in Lexicon._fields
            ]
        )
        for fold in range(folds + 1)
    ]


def _extract_word_terms(written: bytes) -> tuple[str, ...]:
    word = deobfuscate_word(normalize_word(written.decode(errors="replace")))
    return (word, *get_stems(word)) if word else ()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for metadata, texts in iter_text_slices(batches):
        term_cache = BoundedCache(_extract_word_terms)
        term_counts = [
            Counter([term for word in text.split() for term in term_cache[word]])
            for text in texts
        ]
        source_rows = metadata.take(
            pa.array(
                [i for i, counts in enumerate(term_counts) for _ in counts], pa.int64()
            )
        )
        yield pa.record_batch(
            {
                "term": pa.array(
                    [term for counts in term_counts for term in counts], pa.string()
                ),
                "fold": source_rows["fold"].cast(pa.int64()),
                "label": source_rows["label"].cast(pa.int64()),
                "uses": pa.array(
                    [
                        min(n, _MAX_TERM_COUNT_PER_TEXT)
                        for counts in term_counts
                        for n in counts.values()
                    ],
                    pa.int64(),
                ),
            }
        )
