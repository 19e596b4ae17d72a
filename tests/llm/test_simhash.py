import random
import re
from collections import Counter
from functools import partial
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyard.llm import blocks
from tallyard.llm.blocks import spanning_forest
from tallyard.llm.pigeonhole import (
    allocate_thresholds,
    bit_correlations,
    choose_partition_count,
    find_hamming_components,
    group_bits,
    assign_buckets,
)
from tallyard.llm.queries import simhash_documents
from tallyard.llm.simhash import find_simhash_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)
from tests.llm.test_near_dedup import apply_random_edits
from tests.support import assert_same_rows, get_selected_test_params, run_concurrently


def reference_fingerprint(text: str | None, width: int = 4) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hash_bits = "".join(
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return sum(
        (2 * hash_bits[pos::64].count("1") > len(shingles)) << 63 - pos
        for pos in range(64)
    )


def reference_connected_components(nodes, edges) -> dict:
    neighbours = {node: [] for node in nodes}
    component_ids = {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def find_hamming_pairs(values: dict, distance: int) -> set[tuple]:
    return {
        (a, b)
        for a, b in combinations(values, 2)
        if ((values[a] ^ values[b]) % 2**64).bit_count() <= distance
    }


def brute_force_dedup(texts: dict[int, str | None]) -> list[dict]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    component_ids = reference_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, 4)
    )
    return [
        {
            "doc_id": i,
            "fingerprint": f"{fingerprints[i]:016x}",
            "component_id": component_id,
            "kept": i == component_id,
        }
        for i, component_id in component_ids.items()
    ]


def flip_bits(value: int, bits: list[int]) -> int:
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def make_fingerprints_df(spark, values):
    return frame(spark, [(value,) for value in values], "fingerprint bigint")


def test_thresholds_cover_distance_at_minimum_cost():
    costs = np.random.default_rng(1).exponential(size=(200, 3, 5)).cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for cost_table, actual in zip(
        np.pad(costs, ((0, 0), (0, 0), (0, 1))),
        allocate_thresholds(costs).tolist(),
        strict=True,
    ):
        assert tuple(actual) == min(
            valid_allocations,
            key=lambda thresholds: cost_table[range(3), thresholds].sum(),
        )


def test_larger_corpora_get_wider_partitions():
    assert [
        choose_partition_count(count, 4) for count in (0, 10**5, 10**8, 10**11)
    ] == [5, 5, 3, 2]


def test_correlated_bits_share_a_partition(spark):
    rng = random.Random(2)
    correlated_bits = list(range(1, 64, 4))
    mask = sum(1 << bit for bit in correlated_bits)
    values = [
        flip_bits(rng.getrandbits(64) & ~mask, correlated_bits * rng.randrange(2))
        for _ in range(2000)
    ]
    count, correlations = bit_correlations(make_fingerprints_df(spark, values))
    assert count == 2000 and correlated_bits in map(sorted, group_bits(correlations, 4))


def test_spanning_forest_preserves_connected_components():
    edges = np.random.default_rng(3).integers(-200, 200, size=(2, 330))
    nodes = set(edges.ravel().tolist())
    forest = edges[:, spanning_forest(edges)].T.tolist()
    expected = reference_connected_components(nodes, edges.T.tolist())
    assert reference_connected_components(nodes, forest) == expected and len(
        forest
    ) == len(nodes) - len(set(expected.values()))


def check_layout(large_spark, distance: int, partitions: int | None) -> None:
    rng, values = random.Random(distance), {0, -1, -(2**63)}
    for _ in range(200):
        base_value = flip_bits(rng.getrandbits(rng.choice([64, 64, 40])), [])
        values |= {
            base_value,
            flip_bits(base_value, rng.sample(range(64), distance + rng.randrange(2))),
        }
    values |= {
        flip_bits(12345, rng.sample(range(0, 64, 2), rng.randrange(8)))
        for _ in range(300)
    }
    expected = find_hamming_pairs({value: value for value in values}, distance)
    labels = find_hamming_components(
        make_fingerprints_df(large_spark, values), distance, partitions, block_size=40
    ).collect()
    assert reference_connected_components(
        values, labels
    ) == reference_connected_components(values, expected)


@pytest.fixture(scope="module")
def searches(request, large_spark):
    cases = get_selected_test_params(request, "searches")
    return run_concurrently(
        {
            tuple(case.values()): partial(check_layout, large_spark, **case)
            for case in cases
        }
    )


@pytest.mark.parametrize(
    ("distance", "partitions"), [(4, None), (4, 3), (4, 2), (1, 1), (7, 6), (0, None)]
)
def test_components_match_brute_force_for_each_layout(searches, distance, partitions):
    searches[distance, partitions].result()


def test_skewed_bit_partition_is_not_probed(spark):
    rng = random.Random(4)
    assignments = assign_buckets(
        make_fingerprints_df(spark, {rng.getrandbits(52) for _ in range(5000)}), 4
    ).collect()
    bucket_sizes = Counter(row.bucket for row in assignments if row.answers)
    assert max(bucket_sizes.values()) > 2000
    assert (
        sum(bucket_sizes[row.bucket] for row in assignments if row.asks)
        < 0.01 * 5000**2
    )


def test_dense_cluster_cost_is_linear_in_size(spark, monkeypatch):
    tile_dfs, assign_tiles = [], blocks._dealt
    monkeypatch.setattr(
        blocks,
        "_dealt",
        lambda *args: tile_dfs.append(assign_tiles(*args)) or tile_dfs[-1],
    )
    values = [
        flip_bits(0, [4 * bit for bit in range(14) if number >> bit & 1])
        for number in range(1 << 14)
    ]
    fingerprints_df = make_fingerprints_df(spark, values)
    assert set(
        reference_connected_components(
            values, find_hamming_components(fingerprints_df, 4, block_size=64).collect()
        ).values()
    ) == {0}
    assert (
        sum(df.count() for df in tile_dfs)
        < 5 * assign_buckets(fingerprints_df, 4).count()
    )


def test_edge_cases_and_near_duplicate_clusters_match_brute_force(large_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b\tc",
        "A B C ",
        "É",
        "é",
        "a b c d e",
        "la " * 50 + generate_text(1, 20),
    ]
    texts += [
        generate_text(2, 100_000),
        apply_random_edits(generate_text(2, 100_000), 0, 50),
        *[generate_text(3, 30)] * 600,
    ]
    texts += [
        apply_random_edits(generate_text(4, 300), seed, seed % 6) for seed in range(300)
    ]
    actual_df = find_simhash_duplicates(
        make_documents_df(large_spark, texts), shingle_words=4
    )
    assert_same_rows(actual_df, brute_force_dedup(dict(enumerate(texts))))


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        ("b", generate_text(5, 50)),
        ("b", generate_text(5, 50)),
        (None, generate_text(5, 50).upper()),
        (None, "alone"),
        ("c", None),
    ]
    docs_df = add_conflicting_columns(
        frame(spark, rows, "id string, body string"),
        "doc_id",
        "text",
        "fingerprint",
        "component",
    )
    actual = (
        find_simhash_duplicates(docs_df, key="id", text="body")
        .drop("fingerprint")
        .collect()
    )
    assert Counter(actual) == {
        ("b", "b", True): 2,
        (None, "b", False): 1,
        (None, None, True): 1,
        ("c", "c", True): 1,
    }


def test_empty_table(spark):
    assert find_simhash_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        {doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")}
    )
    assert_same_rows(simhash_documents(spark, sample_dir), expected)
