import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tallyard.llm.queries import document_shards
from tallyard.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    sha256,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import index_by_key, collect_rows


def record_size_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 8


def optimal_max_shard_size(texts: list[str | None], num_shards: int) -> int:
    """Minimize the largest shard over all contiguous splits of the digest-ordered groups, by dynamic programming."""
    group_sizes = Counter()
    for text in texts:
        group_sizes[sha256(text or "")] += record_size_bytes(text)
    prefix_sums = [0, *accumulate(size for _, size in sorted(group_sizes.items()))]
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(max(best[j], end - prefix_sums[j]) for j in range(i + 1))
            for i, end in enumerate(prefix_sums)
        ]
    return best[-1]


def validate_shard_sizes(manifest: list[dict], texts: list[str | None]) -> list[int]:
    """Validate the manifest against the input texts and return the size of each shard in bytes."""
    assert sorted(row["doc_id"] for row in manifest) == list(range(len(texts)))
    sizes_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sorted(manifest, key=lambda row: (row["shard"], row["slot"])):
        text = texts[row["doc_id"]] or ""
        assert (row["size"], row["text_crc32"]) == (
            record_size_bytes(text),
            zlib.crc32(text.encode()),
        )
        assert row["slot"] == len(sizes_by_shard[row["shard"]])
        sizes_by_shard[row["shard"]].append(row["size"])
        shards_by_text[text].add(row["shard"])
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
    assert list(sizes_by_shard) == list(range(len(sizes_by_shard)))
    assert list(shards_by_text) == sorted(shards_by_text, key=sha256)
    return [sum(sizes) for sizes in sizes_by_shard.values()]


@pytest.mark.parametrize(("shards", "probes"), [(1, 1024), (5, 2), (7, 4), (24, 1024)])
def test_minimizes_max_shard_size(large_spark, shards, probes):
    rng = random.Random(shards)
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{i}" + "x" * int(20 * rng.paretovariate(1.2)) for i in range(200)],
    ]
    texts += rng.choices(texts, k=60)
    manifest = collect_rows(
        assign_shards(make_documents_df(large_spark, texts), shards, probes=probes)
    )
    shard_sizes = validate_shard_sizes(manifest, texts)
    assert len(shard_sizes) <= shards
    assert max(shard_sizes) == optimal_max_shard_size(texts, shards)


def test_isolates_oversized_groups_and_balances_remaining_shards(large_spark):
    texts = (
        ["a copied text"] * 1000
        + [f"text {i:04}" for i in range(2000)]
        + ["long " * 400_000]
    )
    shard_sizes = sorted(
        validate_shard_sizes(
            collect_rows(
                assign_shards(make_documents_df(large_spark, texts), 24, probes=16)
            ),
            texts,
        )
    )
    assert shard_sizes[-2:] == [21_000, 2_000_008]
    assert len(shard_sizes) >= 23
    assert shard_sizes[-3] <= 2000 * 17 / 20


def test_group_column_null_ids_duplicate_rows_and_conflicting_columns(spark, tmp_path):
    rows = [
        (1, "a", 1),
        (1, "a", 1),
        (None, "b", 1),
        (2, None, None),
        (2, "c", None),
        (3, "d", 2),
    ]
    docs_df = add_conflicting_columns(
        frame(spark, rows, "doc_id bigint, text string, site int"),
        "size",
        "shard",
        "slot",
        "digest",
    )
    manifest_df = assign_shards(docs_df, 8, group="site")
    assert sorted(Counter(row.shard for row in manifest_df.collect()).values()) == [
        1,
        2,
        3,
    ]

    write_shards(docs_df, manifest_df, str(tmp_path / "shards"))
    written = index_by_key(
        spark.read.parquet(str(tmp_path / "shards")), "shard", "slot"
    )
    assert set(written) == set(index_by_key(manifest_df, "shard", "slot"))
    assert sorted(row["text"] for row in written.values()) == [
        "",
        "a",
        "a",
        "b",
        "c",
        "d",
    ]


def test_empty_table(spark):
    assert assign_shards(make_documents_df(spark, []), 24).isEmpty()


def test_empty_table_writes_no_shards(spark, tmp_path):
    write_shards(
        make_documents_df(spark, []),
        assign_shards(make_documents_df(spark, []), 3),
        str(tmp_path / "shards"),
    )
    assert [path.name for path in (tmp_path / "shards").glob("[!.]*")] == ["_SUCCESS"]


def test_sample_corpus_is_balanced_across_all_shards(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    manifest = collect_rows(document_shards(spark, sample_dir))
    shard_sizes = validate_shard_sizes(manifest, texts)
    assert len(shard_sizes) == 24
    assert max(shard_sizes) == optimal_max_shard_size(texts, 24)
    assert {(row["law"], row["grown_shard"]) for row in manifest} == {("bytes", None)}
