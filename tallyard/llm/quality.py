"""Text quality rules, evaluated as a cascade that short-circuits on the first rejection.

Each rule's runtime and rejection rate are measured on a sample. Rules then run in descending order of rejections per
unit of time, so most low-quality texts are filtered out before the expensive rules run. The sample affects only the
rule order, not which texts are kept.

A word is a run of characters other than ASCII whitespace. Null text is treated as an empty string.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    col,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    posexplode,
    reflect,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tallyard.functions.columns import first_matching_reason, build_struct, rows
from tallyard.llm.expressions import let, empty_if_null

TextMetrics = Mapping[str, Column]

REPEAT_WINDOW = 8
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate over :func:`compute_text_metrics`. Only the metrics it references are computed."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean runtime per text, measured on a sample."""

    rule: QualityRule
    rejected_share: float
    nanoseconds: float


BASE_RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 20),
    QualityRule(
        "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
    ),
)

RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 20 * m["n_words"]),
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    QualityRule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 14 * m["n_words"]),
    ),
    QualityRule("shouting", lambda m: 100 * m["n_capitals"] > 50 * m["n_chars"]),
    QualityRule("numbers", lambda m: 100 * m["n_digits"] > 40 * m["n_chars"]),
)


def compute_text_metrics(text: Column, words: Column) -> TextMetrics:
    """Return the metrics available to quality rules. Blank lines are not counted."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_chars": length(text),
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit(r"\d")),
        "n_lines": size(lines),
        "n_dup_lines": let(
            lines, lambda values: size(values) - size(array_distinct(values))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {name: metric.cast("bigint") for name, metric in metrics.items()}


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_rows`` texts and sort them by descending rejections per unit of time.

    Each rule is timed on the executors. Rules that reject nothing come last, fastest first.
    """
    sample = docs.select(empty_if_null(text).alias("text")).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )

    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def time_rules(metrics: TextMetrics) -> Column:
        timings = [
            build_struct(
                began=nano_time(), rejects=rule.rejects(metrics), ended=nano_time()
            )
            for rule in rules
        ]
        return array(*timings)

    trials = sample.select(
        posexplode(_evaluate_with_metrics("text", time_rules)).alias("rule", "trial")
    ).select("rule", "trial.*")
    means = trials.groupBy("rule").agg(
        count_if("rejects") / F.count("*"), avg(col("ended") - col("began"))
    )
    rule_stats = {
        index: (rejection_rate, max(cost, 1.0))
        for index, rejection_rate, cost in means.collect()
    }
    estimates = [
        RuleEstimate(rule, *rule_stats.get(index, (0.0, 1.0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejected_share / estimate.nanoseconds,
            estimate.nanoseconds,
        ),
    )


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    report: Sequence[str] = ("n_words",),
    key: str = "doc_id",
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the metrics named in ``report``, ``rejected_by`` and ``kept`` for each input row.

    Reported metrics are computed once per text; the others only when the cascade reaches them. If a text fails several
    rules, ``rejected_by`` is the first in this run's rule order. Null ids and duplicate rows are evaluated like any
    other row, other columns are ignored, and an empty input produces an empty result.
    """
    cascade = _build_rule_cascade(docs, rules, text, sample_rows)

    def evaluate_rules(metrics: TextMetrics) -> Column:
        def build_result(values: Column) -> Column:
            reported = {name: values[index] for index, name in enumerate(report)}
            return build_struct(
                **reported, rejected_by=cascade({**metrics, **reported})
            )

        return let(array(*[metrics[name] for name in report]), build_result)

    evaluated = docs.select(
        col(key).alias("doc_id"), rows(_evaluate_with_metrics(text, evaluate_rules))
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving duplicates and all columns. The rows are not shuffled."""
    return docs.filter(
        _evaluate_with_metrics(
            text, _build_rule_cascade(docs, rules, text, sample_rows)
        ).isNull()
    )


def _build_rule_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], text: str, sample_rows: int
) -> Callable[[TextMetrics], Column]:
    """Build a function that returns the name of the first rule to reject a text. Spark skips the remaining rules."""
    ordered_rules = [
        estimate.rule
        for estimate in estimate_rules(docs, rules, text=text, sample_rows=sample_rows)
    ]
    return lambda metrics: first_matching_reason(
        {rule.name: rule.rejects(metrics) for rule in ordered_rules}
    )


def _evaluate_with_metrics(
    text: str, build_expr: Callable[[TextMetrics], Column]
) -> Column:
    """Apply ``build_expr`` to a text's metrics, splitting the text into words only once."""
    text_col = empty_if_null(text)
    return let(
        regexp_extract_all(text_col, lit(r"\S+"), 0),
        lambda words: build_expr(compute_text_metrics(text_col, words)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length ``REPEAT_WINDOW`` that occur more than once in the text."""
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    all_ngrams = transform(
        starts, lambda start: array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == get(sorted_ngrams, i - 1)["text"]) | (
                ngram["text"] == get(sorted_ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        increments = transform(
            sorted_starts,
            lambda start, i: least(
                start - get(sorted_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(ngrams, lambda ngram, i: build_struct(text=ngram, start=i))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW, let(all_ngrams, count_from_ngrams)
    ).otherwise(0)
