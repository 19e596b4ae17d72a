"""Detect credentials and distinguish live secrets from examples by their number of distinct owners.

Regex patterns extract candidates. Their values are hashed, and the distinct repositories and owners of each hash are
counted across the corpus. A value shared by many unrelated owners was copied from documentation or a test; a value
confined to one owner is likely live, regardless of how many repositories contain it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyard.functions.columns import build_struct
from tallyard.llm.expressions import let, empty_if_null, running_totals, sha256
from tallyard.operators.joins import enrich
from tallyard.session import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
LOOKALIKE = "lookalike"


@dataclass(frozen=True)
class SecretDetector:
    """Detection rule for one credential type. Group ``value_group`` of ``pattern`` is the value and must end the match.

    Matches are leftmost and non-overlapping; those with a value shorter than ``min_chars`` are dropped afterwards. If
    ``hints`` are given, the pattern is only evaluated on texts that contain at least one of them.

    A match is a lookalike (false positive) if ``harmless`` is found in the match plus its next character, or if
    ``context`` is not found shortly before it.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    value_group: int = 0
    min_chars: int = 1
    harmless: str | None = None
    context: str | None = None


# An unquoted identifier that is called or indexed, or a dotted name that ends in a credential keyword.
_CODE_EXPRESSION_PATTERN = r"""(?i)^[^:=]*[:=]\x20*[a-z_][\w.]*([(\[]|\.\w*(password|passwd|secret|token|key)\W?)\z"""

# A credential keyword shortly before a value on the same line.
_SECRET_CONTEXT_PATTERN = r"(?i)(key|secret|token|passw(or)?d|pwd|credentials?|auth|authorization|bearer)(?![a-z]).{0,24}\z"
_CONTEXT_CHARS = 64

BASE_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hints=(":", "="),
        value_group=2,
        min_chars=12,
        harmless=_CODE_EXPRESSION_PATTERN,
    ),
    SecretDetector("access", "AKIA[A-Z0-9]+", hints=("AKIA",), min_chars=18),
    SecretDetector(
        "hex",
        "[0-9a-f]{16,}",
        harmless=r"^\d+[^a-f]?\z",
        context=_SECRET_CONTEXT_PATTERN,
    ),
)

# Published formats of common service tokens, and of credentials in headers, URLs and key files.
SERVICE_DETECTORS = (
    SecretDetector(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,})", hints=("_",)
    ),
    SecretDetector("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}", hints=("k_live_",)),
    SecretDetector("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", hints=("xox",)),
    SecretDetector("google", r"\bAIza[\w-]{35}", hints=("AIza",)),
    SecretDetector(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", hints=(".eyJ",)
    ),
    SecretDetector(
        "bearer", r"\bBearer ([\w.~+/-]{20,}=*)", hints=("Bearer ",), value_group=1
    ),
    SecretDetector(
        "url",
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        hints=("://",),
        value_group=1,
        min_chars=6,
    ),
    SecretDetector(
        "private_key",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{40,}+)",
        hints=("PRIVATE KEY",),
        value_group=1,
    ),
)

DETECTORS = BASE_DETECTORS + SERVICE_DETECTORS

# A value made up entirely of these words and punctuation is a placeholder.
_PLACEHOLDER_WORDS = (
    "access api auth change dummy example goes here insert key me my password placeholder please replace sample secret "
    "this token value with x your 0"
)
_PLACEHOLDER_PATTERN = rf"(?i)^(?:{'|'.join(_PLACEHOLDER_WORDS.split())}|[\W_])++\z"


def scan_secrets(
    docs: DataFrame,
    *,
    repository: str,
    owner: str,
    text: str = "text",
    detectors: Sequence[SecretDetector] = DETECTORS,
    example_owners: int = 5,
    example_repositories: int = 10,
) -> DataFrame:
    """Add a ``secrets`` column with each text's findings, sorted by start offset and then by detector order.

    Each finding has a ``kind``; the ``start``, ``value_start`` and exclusive ``end`` of the match, as zero-based code
    point offsets; the number of ``repositories`` and ``owners`` that contain its value; and a ``verdict``. The verdict
    is ``example`` if both counts reach their thresholds. Otherwise it is ``live``, unless the whole value is a
    ``placeholder`` such as ``your_key_here``, or a ``lookalike``: code, a number, or hex digits with no preceding
    credential keyword.

    Each input row is returned once, including duplicates, which do not affect the counts. Null or empty text has no
    findings. Null counts as a single owner or repository, so unknown origins never make a secret look like an example.
    An existing ``secrets`` column is replaced and all others pass through. Only rows with a match are materialized and
    shuffled.
    """
    has_any_match = reduce(
        or_, [_has_match(empty_if_null(text), detector) for detector in detectors]
    )
    matched_docs = materialize(
        docs.filter(has_any_match).select(
            monotonically_increasing_id().alias("suspect"),
            struct("*").alias("row"),
            col(owner).alias("owner"),
            col(repository).alias("repository"),
            concat(
                *[
                    _extract_candidates(empty_if_null(text), detector, rank)
                    for rank, detector in enumerate(detectors)
                ]
            ).alias("found"),
        )
    )
    candidates = matched_docs.select("suspect", "owner", "repository", inline("found"))
    is_example = (col("owners") >= example_owners) & (
        col("repositories") >= example_repositories
    )
    verdict = when(is_example, EXAMPLE).otherwise(col("looks"))
    finding = struct(
        "kind",
        "start",
        "value_start",
        "end",
        "repositories",
        "owners",
        verdict.alias("verdict"),
    )
    findings = (
        enrich(
            candidates,
            materialize(count_repositories_and_owners(candidates)),
            ["fingerprint"],
            "inner",
        )
        .groupBy("suspect")
        .agg(
            sort_array(
                collect_list(build_struct(start="start", rank="rank", finding=finding))
            ).alias("in_order")
        )
        .select("suspect", col("in_order.finding").alias("secrets"))
    )

    empty_findings = array().cast(findings.schema["secrets"].dataType)
    with_findings = col("row").withField("secrets", coalesce("secrets", empty_findings))
    scanned = (
        matched_docs.join(findings, "suspect", "left")
        .select(with_findings.alias("row"))
        .select("row.*")
    )
    return (
        docs.filter(~has_any_match).withColumn("secrets", empty_findings).union(scanned)
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct ``repositories`` and ``owners`` per ``fingerprint``, with map-side aggregation at every step."""
    occurrences = candidates.select("fingerprint", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("fingerprint", "owner").count()
    return per_owner.groupBy("fingerprint").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def redact_secrets(
    docs: DataFrame, *, text: str = "text", mark: str = "[SECRET]", **scan_options
) -> DataFrame:
    """Replace each value that :func:`scan_secrets` classifies as live with ``mark``, preserving all rows and columns.

    Overlapping values are replaced by a single ``mark``. Texts with no live value, including nulls, are unchanged.
    """
    scan_columns = {
        "text": text,
        "repository": scan_options.pop("repository"),
        "owner": scan_options.pop("owner"),
    }
    packed = docs.select(
        struct("*").withField(text, lit("")).alias("row"),
        build_struct(**scan_columns).alias("roles"),
    )
    scanned = scan_secrets(
        packed.select("row", "roles.*"),
        repository="repository",
        owner="owner",
        **scan_options,
    )
    live_findings = F.filter("secrets", lambda finding: finding["verdict"] == LIVE)
    redacted = when(
        size(live_findings) > 0, _redact_values(col("text"), live_findings, mark)
    ).otherwise(col("text"))
    return scanned.select(col("row").withField(text, redacted).alias("row")).select(
        "row.*"
    )


def _has_match(text: Column, detector: SecretDetector) -> Column:
    has_hint = reduce(
        or_, [text.contains(hint) for hint in detector.hints], lit(not detector.hints)
    )
    return has_hint & text.rlike(detector.pattern)


def _extract_candidates(text: Column, detector: SecretDetector, rank: int) -> Column:
    """Extract one detector's matches, deriving offsets from the cumulative lengths of matches and preceding gaps."""
    pattern = lit(detector.pattern)
    matches = arrays_zip(
        split(text, detector.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, detector.value_group).alias("value"),
    )

    def classify_match(match: Column, next_match: Column) -> Column:
        is_lookalike = lit(False)
        if detector.harmless:
            is_lookalike |= concat(
                match["whole"], left(next_match["gap"], lit(1))
            ).rlike(detector.harmless)
        if detector.context:
            is_lookalike |= ~right(match["gap"], lit(_CONTEXT_CHARS)).rlike(
                detector.context
            )
        return (
            when(match["value"].rlike(_PLACEHOLDER_PATTERN), PLACEHOLDER)
            .when(is_lookalike, LOOKALIKE)
            .otherwise(LIVE)
        )

    def build_candidate(match: Column, next_match: Column, end: Column) -> Column:
        return build_struct(
            kind=lit(detector.kind),
            rank=lit(rank),
            start=end - length(match["whole"]),
            value_start=end - length(match["value"]),
            end=end,
            fingerprint=sha256(match["value"]),
            looks=classify_match(match, next_match),
        )

    def locate_matches(match_array: Column) -> Column:
        ends = running_totals(
            transform(
                match_array, lambda match: length(match["gap"]) + length(match["whole"])
            )
        )
        return transform(
            ends,
            lambda end, i: build_candidate(
                match_array[i], get(match_array, i + 1), end
            ),
        )

    # The gap after the last match has a null value, so the minimum length filter drops it too.
    candidates = F.filter(
        let(matches, locate_matches),
        lambda candidate: candidate["end"] - candidate["value_start"]
        >= detector.min_chars,
    )
    return when(_has_match(text, detector), candidates).otherwise(array())


def _redact_values(text: Column, findings: Column, mark: str) -> Column:
    """Replace the findings' values with ``mark``, using a sweep line over their start and end offsets."""

    def get_endpoints(finding: Column) -> Column:
        return array(
            build_struct(at=finding["value_start"], closes=lit(-1)),
            build_struct(at=finding["end"], closes=lit(1)),
        )

    def get_unredacted_segments(endpoints: Column, characters: Column) -> Column:
        def slice_text(start: Column, endpoint: Column) -> Column:
            end = coalesce(endpoint["at"], size(characters))
            return concat_ws("", F.slice(characters, start + 1, end - start))

        def get_segment_after(balance: Column, i: Column) -> Column:
            return when(
                balance == 0, slice_text(endpoints[i]["at"], get(endpoints, i + 1))
            )

        return array_prepend(
            transform(running_totals(endpoints["closes"]), get_segment_after),
            slice_text(lit(0), endpoints[0]),
        )

    sorted_endpoints = sort_array(flatten(transform(findings, get_endpoints)))
    # A character array has constant-time offset access, whereas substring would rescan the text for every value.
    segments = let(
        sorted_endpoints,
        lambda endpoints: let(
            split(text, ""),
            lambda characters: get_unredacted_segments(endpoints, characters),
        ),
    )
    return array_join(segments, mark)
