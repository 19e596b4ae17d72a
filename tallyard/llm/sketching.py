"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, FOCS 2017).

Text is ASCII-lowercased and split into words on ASCII whitespace. A text with fewer words than the shingle width
produces a single shingle of all its words, and a text with no words produces none.
"""

import math

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

_EMPTY_BIN = np.iinfo(np.uint64).max
_FEW_SETS, _COLUMNS_PER_PRODUCT = 32, 1024

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of a text as tuples of words."""
    words = text.lower().split()
    return set(
        zip(*[words[offset:] for offset in range(min(width, len(words)))], strict=False)
    )


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the distinct shingles of a text as 64-bit hashes."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    num_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = mix64(hashes) + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Sketch a non-empty set into ``size`` bins. Two sets match in a bin with probability equal to their Jaccard index.

    Each round hashes every element to a bin, which keeps its minimum value; earlier rounds take precedence. Iteration
    stops when no bin is empty. After ``size`` rounds, each further round assigns all elements to a single bin, so at
    most ``2 * size`` rounds are needed. Rounds are computed in batches, which does not affect the result.
    """
    sketch = np.full(size, _EMPTY_BIN)
    rounds_per_batch = math.ceil(size * (math.log(size) + 1) / len(elements))
    for start in range(0, 2 * size, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + rounds * _INCREMENT)
        bins = np.where(rounds < size, (hashes & 0xFFFF) * size >> 16, rounds - size)
        np.minimum.at(
            sketch, bins.view(np.int64).ravel(), (rounds << 48 | hashes >> 16).ravel()
        )
        if sketch.max() != _EMPTY_BIN:
            break
    return sketch


def band_keys(elements: np.ndarray, num_bands: int, band_size: int) -> np.ndarray:
    """Return one LSH key per band of a set's sketch, salted to differ between bands. An empty set has no keys."""
    if not len(elements):
        return np.empty(0, np.int64)
    sketch = similarity_sketch(elements, num_bands * band_size)
    salted_hashes = mix64(sketch + np.arange(len(sketch), dtype=np.uint64) * _INCREMENT)
    return salted_hashes.reshape(num_bands, band_size).sum(axis=1).view(np.int64)


def intersection_sizes(
    sets: pa.ListArray, row_mask: np.ndarray, column_mask: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each set in ``row_mask`` with every other set in ``column_mask``.

    Frequent elements are counted by multiplying incidence matrices. Rare elements are cheaper to count pair by pair.
    """
    elements = sets.flatten().to_numpy()
    order = elements.argsort()
    set_ids, (_, counts) = sets.value_parent_indices().to_numpy()[order], np.unique(
        elements[order], return_counts=True
    )

    def select_entries(element_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return set_ids[np.repeat(element_mask, counts)], np.repeat(
            np.arange(element_mask.sum()), counts[element_mask]
        )

    (rare_set_ids, element_ids), pair_counts = select_entries(
        (counts > 1) & (counts <= _FEW_SETS)
    ), np.zeros(len(sets) ** 2, np.int32)
    for offset in range(1, _FEW_SETS):
        pair_starts = np.flatnonzero(element_ids[:-offset] == element_ids[offset:])
        np.add.at(
            pair_counts,
            rare_set_ids[pair_starts] * len(sets) + rare_set_ids[pair_starts + offset],
            np.int32(1),
        )
    pair_counts = pair_counts.reshape(len(sets), -1)
    sizes = (
        pair_counts[row_mask][:, column_mask].astype(np.int64)
        + pair_counts[column_mask][:, row_mask].T
    )

    (frequent_set_ids, element_ids), num_frequent = select_entries(
        counts > _FEW_SETS
    ), np.count_nonzero(counts > _FEW_SETS)
    for start in range(0, num_frequent, _COLUMNS_PER_PRODUCT):
        batch = slice(*element_ids.searchsorted([start, start + _COLUMNS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_PRODUCT, num_frequent - start)), np.float32
        )
        incidence[frequent_set_ids[batch], element_ids[batch] - start] = 1
        sizes += (incidence[row_mask] @ incidence[column_mask].T).astype(np.int32)
    return sizes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _FIRST_MULTIPLIER
    values = (values ^ values >> 27) * _SECOND_MULTIPLIER
    return values ^ values >> 31
