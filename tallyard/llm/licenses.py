"""Licence scanning: notices are matched to templates, and files without one inherit from the nearest licence file."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    when,
)

from tallyard.functions.columns import alias_columns, build_struct
from tallyard.llm.batches import TextFunction, map_texts, encode_utf8
from tallyard.llm.expressions import empty_if_null
from tallyard.llm.license_templates import TEMPLATES
from tallyard.llm.notices import LICENSE_KEYWORDS, UNKNOWN, TemplateIndex
from tallyard.operators.joins import enrich
from tallyard.session import materialize

# Matches files that declare their directory's licence, such as LICENSE, COPYING.txt or LICENSE-MIT.
LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser|apache|bsd|mit))?$"


def scan_licenses(
    files: DataFrame,
    *,
    key: str = "doc_id",
    repository: str = "repository",
    path: str = "path",
    text: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``repository``, ``path`` and the detected ``license`` with its evidence for each input row.

    ``basis`` is ``notice`` if the file declares a licence anywhere in its text, ``license_file`` if it is a licence
    file, ``inherited`` if it uses the nearest licence file in its own or an ancestor directory, or ``none``.
    ``stated_in`` is the path of the declaring file, and ``similarity`` is its cosine similarity. The first declaration
    in a text takes precedence. A notice or licence file that matches no template yields ``unknown`` and still overrides
    any inherited licence. Multiple licence files in one directory are ranked by highest similarity, then by path.

    Paths are split on ``/``. A null path belongs to the root directory, null repositories are grouped together, and
    null text is treated as empty. Null ids and duplicate rows pass through, other columns are ignored, and empty input
    yields an empty result. Texts are read once and never shuffled.
    """

    def build_matcher() -> TextFunction:
        index = TemplateIndex(templates, min_similarity)

        def match_batch(texts: Sequence[bytes]) -> list[pa.Array]:
            has_keyword = pc.match_substring_regex(
                pa.array(texts, pa.binary()), LICENSE_KEYWORDS
            ).to_pylist()
            decoded = [
                raw.decode(errors="replace") if hit else ""
                for raw, hit in zip(texts, has_keyword, strict=True)
            ]
            license_ids, similarities = zip(*map(index.identify, decoded), strict=True)
            return [
                pa.array(license_ids, pa.string()),
                pa.array(similarities, pa.float64()),
            ]

        return match_batch

    texts = files.select(
        *alias_columns({"doc_id": key, "repository": repository, "path": path}),
        encode_utf8(text),
    )
    segments = array_remove(split(empty_if_null("path"), "/"), "")
    directory = build_struct(
        repository="repository",
        steps=F.slice(segments, 1, greatest(size(segments) - 1, lit(0))),
    )
    identified = map_texts(texts, build_matcher, "license string, similarity double")
    matched = materialize(identified.withColumn("directory", directory))

    declaration = build_struct(
        license=coalesce("license", lit(UNKNOWN)),
        similarity="similarity",
        stated_in="path",
    )
    basis = (
        when(_is_license_file(), "license_file")
        .when(col("license").isNotNull(), "notice")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    classified = enrich(
        matched, _resolve_inherited_licenses(matched, declaration), ["directory"]
    ).withColumn("basis", basis)
    effective_license = when(col("basis") == "inherited", col("inherited")).when(
        col("basis") != "none", declaration
    )
    return classified.withColumn("found", effective_license).select(
        "doc_id",
        "repository",
        "path",
        "found.license",
        "found.similarity",
        "basis",
        "found.stated_in",
    )


def _is_license_file() -> Column:
    return empty_if_null("path").rlike(LICENSE_FILE_PATTERN)


def _resolve_inherited_licenses(matched: DataFrame, declaration: Column) -> DataFrame:
    """Return the nearest licence file's declaration for each ``directory`` with one in itself or an ancestor."""
    precedence = struct(-coalesce("similarity", lit(0.0)), "path")
    dir_licenses = matched.filter(_is_license_file()).groupBy(
        col("directory").alias("ancestor")
    )
    dir_licenses = materialize(
        dir_licenses.agg(min_by(declaration, precedence).alias("statement"))
    )

    segments = col("directory.steps")
    depths = (
        matched.select("directory")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size(segments))))
    )
    ancestor = build_struct(
        repository="directory.repository", steps=F.slice(segments, 1, col("depth"))
    )
    ancestor_licenses = enrich(
        materialize(depths.withColumn("ancestor", ancestor)),
        dir_licenses,
        ["ancestor"],
        "inner",
    )
    return materialize(
        ancestor_licenses.groupBy("directory").agg(
            max_by("statement", "depth").alias("inherited")
        )
    )
