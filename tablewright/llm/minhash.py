"""Shingling, circulant MinHash signatures and exact Jaccard comparison of small groups of sets."""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

# Shingle hashes are truncated to this many bits, which defines the domain of both permutations.
UNIVERSE_BITS = 22
SEED = 0

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 256
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Texts match when their word shingle sets have a Jaccard similarity of at least ``percent``.
    Each band has ``band_rows`` signature coordinates. The band count is chosen so that a pair at
    the threshold shares no band with probability ``miss_rate``; the false negative rate is much
    lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 7
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not 0 < self.percent < 100:
            raise ValueError("percent must be from 1 to 99")

    @property
    def bands(self) -> int:
        return ceil(
            log(self.miss_rate) / log(1 - (self.percent / 100) ** self.band_rows)
        )


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles, ignoring ASCII case.

    Words are split on ASCII whitespace. Text with fewer than ``shingle_words`` words yields a
    single shingle, and text with no words yields an empty array.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(shingle_words, len(words))
    shingles = np.sort(
        _combine_hashes([hashes[i : len(words) - width + 1 + i] for i in range(width)])
    )
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


class CirculantMinHash:
    """Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (ICML 2022).

    An initial permutation randomizes the set. Signature coordinate k is its minimum under a second
    permutation circularly shifted by k, so a shingle's values for all coordinates are contiguous.
    """

    def __init__(self, config: SimilarityConfig):
        self.shape = (config.bands, config.band_rows)
        signature_length = config.bands * config.band_rows
        rng = np.random.default_rng(SEED)
        universe_size = 1 << UNIVERSE_BITS
        self.scattered = np.arange(universe_size, dtype=np.int32)
        second_permutation = np.arange(
            universe_size + signature_length - 1, dtype=np.int32
        )
        rng.shuffle(self.scattered)
        rng.shuffle(second_permutation[:universe_size])
        second_permutation[universe_size:] = second_permutation[: signature_length - 1]
        self.shifted = sliding_window_view(second_permutation, signature_length)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        permuted = self.scattered[shingles >> np.uint64(64 - UNIVERSE_BITS)]
        starts = range(0, len(permuted), _SHINGLES_PER_BATCH)
        minima = [
            self.shifted[permuted[i : i + _SHINGLES_PER_BATCH]].min(axis=0)
            for i in starts
        ]
        return np.minimum.reduce(minima)

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band. ``shingles`` must be non-empty."""
        rows = self.signature(shingles).astype(np.uint64).reshape(self.shape).T
        return _combine_hashes(
            [np.arange(1, self.shape[0] + 1, dtype=np.uint64), *rows]
        ).view(np.int64)


def label_connected_components(
    sets: list[np.ndarray], threshold_percent: int
) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets share an edge when their exact Jaccard similarity is at least ``threshold_percent``.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(sets, sizes)
    labels = np.full(len(sets), -1)
    for root in range(len(sets)):
        if labels[root] >= 0:
            continue
        labels[root], stack = root, [root]
        while stack:
            node = stack.pop()
            overlap = intersections[node].astype(np.int64)
            is_neighbor = 100 * overlap >= threshold_percent * (
                sizes[node] + sizes - overlap
            )
            unvisited = np.flatnonzero(is_neighbor & (labels < 0))
            labels[unvisited] = root
            stack.extend(unvisited.tolist())
    return labels


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets.

    Multiplies the incidence matrix of shared shingles by its transpose, in batches of columns.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.concatenate(([False], shingles[1:] == shingles[:-1], [False]))
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int32)
    n_columns = columns.max(initial=-1) + 1
    batch_size = max(1, _MATRIX_CELLS // len(sets))
    for offset in range(0, n_columns, batch_size):
        start, end = np.searchsorted(columns, (offset, offset + batch_size))
        incidence = np.zeros(
            (len(sets), min(batch_size, n_columns - offset)), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _combine_hashes(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays element-wise with an order-sensitive hash."""
    hashes = np.zeros(len(arrays[0]), np.uint64)
    for array in arrays:
        hashes += array
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)
    return hashes
