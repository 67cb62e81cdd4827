"""Weighted word shingles, their probability Jaccard similarity, and the ProbMinHash signatures that estimate it.

See Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability distributions", and Ertl,
"ProbMinHash". With equal weights the similarity is the ordinary Jaccard index.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from shoptrail.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    count_hashes_per_row,
    mix64,
    owners,
    ranges,
    split_words,
)

_MAX_MATRIX_CELLS = 1 << 21
_FLOAT64_TOLERANCE = 1e-9
_FLOAT32_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Shingles:
    """Weighted shingles for a batch of texts.

    Text `i` has the distinct, sorted `hashes[bounds[i]:bounds[i + 1]]`. `weights` is aligned with `hashes`.
    """

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of one text."""
        text_slice = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def weighted_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Compute weighted shingles of `shingle_size` words for a batch of `texts`.

    A shorter text with at least one word produces a single shingle. Each weight is `1 + ln(occurrences)`, so
    repetition counts but a repeated phrase cannot dominate the text.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    text_starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    padded_hashes = np.zeros(
        len(words.hashes) + shingle_size * (len(texts) + 1), np.uint64
    )
    padded_hashes[ranges(text_starts, n_words)] = words.hashes
    window_hashes = np.zeros(len(padded_hashes) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded_hashes[offset : offset + len(window_hashes)]
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    text_idx, hashes, counts = count_hashes_per_row(
        owners(lengths_to_offsets(n_shingles)),
        mix64(window_hashes[ranges(text_starts, n_shingles)]),
    )
    return Shingles(
        hashes, 1 + np.log(counts), np.searchsorted(text_idx, np.arange(len(texts) + 1))
    )


def signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute the ProbMinHash signature of each text. A text without shingles gets all zeros.

    Each shingle is a Poisson process with its weight as the rate. Its exponential inter-arrival times and the random
    register of each arrival are derived from its hash, and each register keeps the hash of the earliest shingle. Two
    texts match in a register with probability equal to their similarity. Sampling stops for a shingle once its arrival
    time passes the largest register minimum of its text, as it can no longer update any register; in a long text most
    shingles stop after their first arrival.
    """
    min_times = np.full((len(shingles), n_registers), np.inf)
    signature_rows = np.zeros(min_times.shape, np.uint64)
    text_idx = owners(shingles.bounds)
    sizes = np.diff(shingles.bounds)
    # Short texts need many arrivals per shingle, so sample them in batches.
    batch_sizes = 2 ** np.ceil(
        np.log2(np.maximum(n_registers / np.maximum(sizes, 1), 1))
    ).astype(np.int64)
    for batch_size in np.unique(batch_sizes).tolist():
        active = np.flatnonzero(batch_sizes[text_idx] == batch_size)
        last_times = np.zeros(len(active))
        steps = np.arange(1, batch_size + 1, dtype=np.uint64)
        while len(active):
            hashes = shingles.hashes[active]
            random_bits = mix64(hashes + (steps * GOLDEN_RATIO_64)[:, None])
            wait_times = -np.log(
                ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
            )
            arrival_times = (
                last_times + np.cumsum(wait_times, axis=0) / shingles.weights[active]
            )
            flat_idx = text_idx[active] * n_registers + (
                (random_bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24
            )
            np.minimum.at(min_times.ravel(), flat_idx.ravel(), arrival_times.ravel())
            is_min = min_times.ravel()[flat_idx] == arrival_times
            signature_rows.ravel()[flat_idx[is_min]] = np.broadcast_to(
                hashes, is_min.shape
            )[is_min]
            can_update = arrival_times[-1] < min_times.max(axis=1)[text_idx[active]]
            active = active[can_update]
            last_times = arrival_times[-1, can_update]
            steps = steps + np.uint64(batch_size)
    return signature_rows


def band_keys(signature_rows: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per band for each signature. Keys are seeded by band, so they differ across bands."""
    keys = np.tile(
        np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64,
        (len(signature_rows), 1),
    )
    for registers in np.split(
        signature_rows, signature_rows.shape[1] // n_bands, axis=1
    ):
        keys = mix64(keys + registers)
    return keys.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the sum over shared shingles `i` of `1 / sum(max(x[j] / x[i], y[j] / y[i]) for all j)`.

    After sorting by `x / y`, the first term is the maximum for all later `j`, so the inner sums reduce to prefix sums.
    """
    _, left_idx, right_idx = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(left[1][left_idx] / right[1][right_idx])
    x = left[1][left_idx[order]]
    y = right[1][right_idx[order]]
    return float(
        np.sum(
            1
            / (
                (left[1].sum() - np.cumsum(x)) / x
                + (right[1].sum() - y.sum() + np.cumsum(y)) / y
            )
        )
    )


def is_similar(
    shingles: Shingles, left_idx: int, right_idx: int, threshold: float
) -> bool:
    """Return whether the similarity of two texts is at least `threshold`."""
    return (
        probability_jaccard(shingles.of(left_idx), shingles.of(right_idx))
        >= threshold - _FLOAT64_TOLERANCE
    )


def merge_similar_groups(
    shingles: Shingles, groups: np.ndarray, eligible: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the `groups` of every `eligible` pair of similar texts. A merged group takes the lower label.

    Exact similarity is computed only for pairs that are still in different groups and not pruned by the upper bound.
    """
    groups = groups.copy()
    is_candidate = np.triu(
        eligible
        & (_similarity_upper_bounds(shingles) >= threshold - _FLOAT32_TOLERANCE),
        1,
    )
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (groups != groups[i])):
            if groups[j] != groups[i] and is_similar(shingles, i, j, threshold):
                lower, higher = sorted((groups[i], groups[j]))
                groups[groups == higher] = lower
    return groups


def _similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """Return an upper bound on the similarity of each pair of texts.

    If shared shingles make up fractions `a` and `b` of the two texts' weights, the bound is `ab / (a + b - ab)`.
    """
    text_idx, (codes, _) = owners(shingles.bounds), pd.factorize(shingles.hashes)
    normalized_weights = (
        shingles.weights / np.bincount(text_idx, shingles.weights)[text_idx]
    )
    is_shared = np.bincount(codes) > 1
    shared_idx = np.flatnonzero(is_shared[codes])
    chunk_width = max(1, min(_MAX_MATRIX_CELLS // len(shingles), is_shared.sum()))
    chunk_ids, column_idx = np.divmod(
        np.cumsum(is_shared)[codes[shared_idx]] - 1, chunk_width
    )
    overlap = np.zeros((len(shingles), len(shingles)), np.float32)
    for chunk_id in range(math.ceil(is_shared.sum() / chunk_width)):
        matrix = np.zeros((len(shingles), chunk_width), np.float32)
        in_chunk = chunk_ids == chunk_id
        matrix[text_idx[shared_idx[in_chunk]], column_idx[in_chunk]] = (
            normalized_weights[shared_idx[in_chunk]]
        )
        overlap += matrix @ np.sign(matrix).T
    overlap_product = overlap * overlap.T
    return overlap_product / np.maximum(
        overlap + overlap.T - overlap_product, _FLOAT64_TOLERANCE
    )
