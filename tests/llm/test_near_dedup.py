import random
import re
from collections import Counter
from contextvars import ContextVar
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import near_dedup
from tallyard.llm.blocks import BLOCK_SIZE, connect, tile_links
from tallyard.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_shared_buckets,
)
from tallyard.llm.queries import near_duplicate_documents
from tallyard.llm.sketching import intersection_sizes, similarity_sketch
from tallyard.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_selected_test_params,
    collect_rows,
    run_concurrently,
)
from tests.test_skew import largest_partition_share


def brute_force_dedup(texts: dict[int, str | None], width: int) -> list[dict]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    component = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            left
            and 5 * len(left) >= 4 * len(right)
            and 9 * len(left & right) >= 4 * (len(left) + len(right))
        ):
            low, high = sorted([component[left_id], component[right_id]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        {"doc_id": i, "n_shingles": len(shingles[i]), "component_id": c, "kept": i == c}
        for i, c in component.items()
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def form_letters(count: int, blanks: int = 30) -> list[str]:
    """Generate texts from a template in which every fourth word takes one of two values, so no shingle is rare."""
    rng = random.Random(count)
    return [
        " ".join(f"a{i} b{i} c{i}{rng.choice('xy')} d{i}" for i in range(blanks))
        for _ in range(count)
    ]


def edge_cases(width: int) -> list[str | None]:
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\twords",
        "two WORDS ",
        "É",
        "é",
    ]
    texts += [
        generate_text(1, 100_000),
        apply_random_edits(generate_text(1, 100_000), 0, 500),
    ]
    texts += [
        make_numbered_words(1000, 79 + width),
        make_numbered_words(1000, 99 + width),
    ]
    texts += [
        make_numbered_words(2000, 78 + width),
        make_numbered_words(2000, 99 + width),
    ]
    texts += [
        make_numbered_words(10 * step, 100)
        for step in random.Random(2).sample(range(12), 12)
    ]
    return texts + [
        apply_random_edits(generate_text(3, 50 * width), seed, seed % 7)
        for seed in range(120)
    ]


def huge_groups() -> list[str]:
    near_duplicates = [
        apply_random_edits(generate_text(4, 200), seed, 1) for seed in range(1500)
    ]
    templated = [
        f"{generate_text(5, 70)} {generate_text(100 + seed, 30)}"
        for seed in range(1500)
    ]
    return [*near_duplicates, *[generate_text(6, 50)] * 1500, *templated]


def around_the_threshold() -> list[str]:
    rng = random.Random(9)
    original = generate_text(9, 150).split()
    texts = []
    for _ in range(1000):
        edit_rate = rng.uniform(0, 0.12)
        texts.append(
            " ".join(
                rng.choice("abcdefgh") if rng.random() < edit_rate else word
                for word in original
            )
        )
    return texts


def many_blocks() -> list[str]:
    return [
        *form_letters(940, blanks=14),
        *[apply_random_edits(text, 1, 2) for text in form_letters(20, blanks=14)],
    ]


# Corpus name -> (text factory, whether to plan it as a large table, similarity config, block size).
CORPORA = {
    "usual": (partial(edge_cases, 2), True, SimilarityConfig(2), BLOCK_SIZE),
    "crowded": (
        partial(edge_cases, 5),
        True,
        SimilarityConfig(5, bands=12, band_size=1),
        BLOCK_SIZE,
    ),
    "many blocks": (many_blocks, True, SimilarityConfig(2), 16),
    "threshold": (around_the_threshold, False, SimilarityConfig(2), BLOCK_SIZE),
    "500 letters": (partial(form_letters, 500), False, SimilarityConfig(2), BLOCK_SIZE),
    "1000 letters": (
        partial(form_letters, 1000),
        False,
        SimilarityConfig(2),
        BLOCK_SIZE,
    ),
    "huge groups": (huge_groups, False, SimilarityConfig(), BLOCK_SIZE),
}


class DedupRun(NamedTuple):
    """Deduplication output rows, with the number of text pairs and block pairs compared at each step."""

    rows: list[dict]
    comparisons: list[int]
    tiles: list[int]


@pytest.fixture(scope="module")
def runs(request, spark, large_spark):
    current_run = ContextVar("current")
    block_size = ContextVar("block_size")
    original_links = near_dedup._links

    def spy_links(pairs, *args):
        pairs = materialize(pairs)
        current_run.get().comparisons.append(pairs.distinct().count())
        return original_links(pairs, *args)

    def spy_tile_links(tiles, is_link):
        current_run.get().tiles.append(
            tiles.select("bucket", "asking", "answering").distinct().count()
        )
        return tile_links(tiles, is_link)

    def run_dedup(
        make_texts, is_large: bool, similarity: SimilarityConfig, size: int
    ) -> DedupRun:
        current_run.set(DedupRun([], [], []))
        block_size.set(size)
        result_df = find_near_duplicates(
            make_documents_df(large_spark if is_large else spark, make_texts()),
            similarity,
        )
        return current_run.get()._replace(rows=collect_rows(result_df))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(near_dedup, "_links", spy_links)
        patch.setattr(near_dedup, "tile_links", spy_tile_links)
        patch.setattr(
            near_dedup, "connect", lambda *args: connect(*args[:-1], block_size.get())
        )
        selected_corpora = [
            case["corpus"] for case in get_selected_test_params(request, "runs")
        ]
        return run_concurrently(
            {
                corpus: partial(run_dedup, *CORPORA[corpus])
                for corpus in selected_corpora
            }
        )


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(60):
        elements = rng.integers(2**63, size=size, dtype=np.uint64)
        left = similarity_sketch(elements[: 2 * size // 3], 252)
        right = similarity_sketch(elements[size // 3 :], 252)
        assert (np.minimum(left, right) == similarity_sketch(elements, 252)).all()
        assert (left >> 48).max() < 2 * 252
        estimates.append((left == right).mean())
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.015)
    assert np.std(estimates) < 1.3 * np.sqrt(2 / 9 / 252)


@pytest.mark.parametrize(
    "corpus", [corpus for corpus in CORPORA if corpus != "huge groups"]
)
def test_components_match_brute_force(runs, corpus):
    make_texts, _, similarity, _ = CORPORA[corpus]
    assert_same_rows(
        runs[corpus].result().rows,
        brute_force_dedup(dict(enumerate(make_texts())), similarity.shingle_words),
    )


def test_hot_bucket_pivot_is_assigned_without_partition_skew(large_spark):
    nodes = large_spark.range(1, 6001, numPartitions=20).toDF("node")
    members = find_shared_buckets(
        nodes.selectExpr(
            "node", "array(0, node, if(node > 5990, -1, -1 - node)) AS buckets"
        )
    )
    expected = [(node, 0, 1) for node in range(1, 6001)] + [
        (node, -1, 5991) for node in range(5991, 6001)
    ]
    assert sorted(members.collect()) == sorted(expected)
    assert largest_partition_share(members) < 0.1


@pytest.mark.parametrize("corpus", ["huge groups"])
def test_clusters_large_duplicate_groups_but_not_shared_boilerplate(runs, corpus):
    component_sizes = Counter(row["component_id"] for row in runs[corpus].result().rows)
    assert (component_sizes[0], component_sizes[1500], len(component_sizes)) == (
        1500,
        1500,
        1502,
    )


@pytest.mark.parametrize(
    ("corpus", "limit"),
    [
        ("huge groups", 3 * 4500),
        ("threshold", 0.1 * 1000 * 999 / 2),
        ("500 letters", 1000),
        ("1000 letters", 2000),
    ],
)
def test_text_comparison_count_is_subquadratic(runs, corpus, limit):
    assert sum(runs[corpus].result().comparisons) < limit


@pytest.mark.parametrize("corpus", ["many blocks"])
def test_skips_most_block_pairs_in_large_cluster(runs, corpus):
    tile_counts = runs[corpus].result().tiles
    assert len(tile_counts) > 1 and sum(tile_counts) < 60**2 / 4


def test_intersection_sizes_match_python_sets():
    rng = random.Random(5)
    sets = [
        {int(rng.gauss(0, 900)) for _ in range(rng.randint(1, 4000))} for _ in range(90)
    ]
    actual = intersection_sizes(
        pa.array(map(list, sets)), np.arange(90) < 10, np.arange(90) >= 10
    )
    assert actual.tolist() == [
        [len(left & right) for right in sets[10:]] for left in sets[:10]
    ]


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text_a = generate_text(7, 100)
    text_b = generate_text(8, 100)
    rows = [
        (3, text_a),
        (3, text_a),
        (None, apply_random_edits(text_a, 1, 1)),
        (4, apply_random_edits(text_a, 2, 1)),
    ]
    rows += [(4, text_b), (None, "alone"), (5, None)]
    docs = add_conflicting_columns(
        frame(spark, rows, "id bigint, body string"),
        "doc_id",
        "text",
        "digest",
        "maybe",
        "word",
    )
    deduplicated_df = drop_near_duplicates(docs, key="id", text="body")
    assert deduplicated_df.columns == docs.columns
    assert Counter((row.id, row.body) for row in deduplicated_df.collect()) == Counter(
        [*rows[:2], *rows[4:]]
    )


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        {
            doc["doc_id"]: doc["text"]
            for doc in read_table_rows(sample_dir, "documents")
        },
        width=2,
    )
    assert_same_rows(near_duplicate_documents(spark, sample_dir), expected)
