"""Weighted shingles, probability Jaccard similarity, and the ProbMinHash signatures that estimate it.

The similarity follows Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions" (2018); without repeated shingles it equals the standard Jaccard index. Signatures use the interleaved
variant from Ertl, "ProbMinHash" (2020).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from spokeflow.llm.texts import Texts, lengths_to_bounds, bounds_to_parent_indices
from spokeflow.llm.words import GOLDEN_RATIO_64, Bags, Words, mix64

Bag = tuple[np.ndarray, np.ndarray]

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)
# Scales 31 random bits to a float32 strictly less than 1.
_UNIFORM_STEP = np.nextafter(np.float32(2**-31), np.float32(0))
_SHINGLES_PER_MATMUL = 4096
# Exceeds the worst-case float32 rounding error when summing `_SHINGLES_PER_MATMUL` terms.
_MATMUL_TOLERANCE = 1e-3


def weighted_shingles(texts: Texts, shingle_size: int) -> Bags:
    """Return hashed shingles of `shingle_size` words, weighted by count. A shorter text becomes a single shingle."""
    words = Words.of(texts)
    hashes = words.hashes()
    text_indices = bounds_to_parent_indices(words.bounds)
    positions = np.arange(len(hashes))
    remaining = words.bounds[1:][text_indices] - positions
    padded = np.append(hashes, np.zeros(shingle_size, np.uint64))
    shingles = hashes
    for offset in range(1, shingle_size):
        shingles = shingles * np.uint64(GOLDEN_RATIO_64) + padded[
            offset : offset + len(hashes)
        ] * (remaining > offset)
    is_shingle = (remaining >= shingle_size) | (positions == words.bounds[text_indices])
    return Bags.count(
        mix64(shingles[is_shingle]), lengths_to_bounds(is_shingle)[words.bounds]
    )


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Compute `size` 16-bit values per bag. Two signatures match at a position with probability equal to their similarity.

    Each shingle generates a Poisson process with its weight as the rate. Arrivals are assigned to random positions,
    and each position keeps the shingle that arrives first. A shingle is pruned once its arrival time exceeds every
    stored time for its bag, as it can no longer update any. A bag of n shingles takes about n + size log(size) arrivals.
    """
    # Positive floats sort like their bit patterns, so one integer packs the arrival time and the shingle's hash.
    min_arrivals = np.full((len(bags), size), np.iinfo(np.uint64).max)
    keys = bags.keys
    rates = bags.counts.astype(np.float32)
    bag_indices = bounds_to_parent_indices(bags.bounds)
    elapsed = np.zeros(len(keys), np.float32)
    num_draws = 0
    while len(keys):
        draw_indices = np.arange(
            num_draws, num_draws + max(num_draws // 2, 1), dtype=np.uint64
        )
        random_bits = mix64(keys + (draw_indices * np.uint64(GOLDEN_RATIO_64))[:, None])
        exp_samples = -np.log1p(
            (random_bits >> np.uint64(33)).astype(np.int32).astype(np.float32)
            * -_UNIFORM_STEP
        )
        arrivals = exp_samples / rates
        for arrival in arrivals:
            elapsed = np.add(arrival, elapsed, out=arrival)
        packed_arrivals = (
            arrivals.view(np.uint32).astype(np.uint64) << _HALF_BITS
            | keys & _LOW_HALF_MASK
        )
        positions = bag_indices * size + (
            (random_bits & _LOW_HALF_MASK) * np.uint64(size) >> _HALF_BITS
        ).view(np.int64)
        np.minimum.at(min_arrivals.ravel(), positions.ravel(), packed_arrivals.ravel())
        active = np.flatnonzero(
            packed_arrivals[-1] < min_arrivals.max(axis=1)[bag_indices]
        )
        keys = keys[active]
        rates = rates[active]
        bag_indices = bag_indices[active]
        elapsed = elapsed[active]
        num_draws += len(draw_indices)
    return min_arrivals.astype("<u2")


def probability_jaccard(left: Bag, right: Bag) -> float:
    """Compute the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i), using a single sort by x / y."""
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_remaining = left[1].sum() - np.cumsum(x)
    y_cumulative = right[1].sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_remaining / x + y_cumulative / y)))


def similarity_upper_bounds(rows: Sequence[Bag], columns: Sequence[Bag]) -> np.ndarray:
    """Return an upper bound on the similarity of each (row, column) pair. The bound is tight if no shingle repeats.

    Merging shingles never lowers the similarity. If all shared shingles are merged and make up fractions a and b of
    the two bags' weights, it is 1 / (1 / a + 1 / b - 1). Both fractions come from matrix products over shared shingles.
    """
    shared_shingles = np.intersect1d(
        *(np.concatenate([keys for keys, _ in side]) for side in (rows, columns))
    )
    a, b = np.zeros((2, len(rows), len(columns)))
    for x, y in zip(
        _weight_matrices(rows, shared_shingles),
        _weight_matrices(columns, shared_shingles),
        strict=True,
    ):
        a += x @ np.sign(y).T
        b += np.sign(x) @ y.T
    return (
        np.divide(a * b, a + b - a * b, out=np.zeros_like(a), where=a > 0)
        + _MATMUL_TOLERANCE
    )


def _weight_matrices(bags: Sequence[Bag], shingles: np.ndarray) -> Iterator[np.ndarray]:
    """Yield bag-by-shingle matrices of normalized weights, one per chunk of the sorted `shingles`."""
    keys = np.concatenate([keys for keys, _ in bags])
    weights = np.concatenate([counts / counts.sum() for _, counts in bags])
    bag_indices = bounds_to_parent_indices(
        lengths_to_bounds([len(keys) for keys, _ in bags])
    )
    positions = np.searchsorted(shingles, keys)
    is_present = np.searchsorted(shingles, keys, "right") > positions
    for start in range(0, len(shingles), _SHINGLES_PER_MATMUL):
        matrix = np.zeros(
            (len(bags), min(_SHINGLES_PER_MATMUL, len(shingles) - start)), np.float32
        )
        in_chunk = (
            is_present
            & (positions >= start)
            & (positions < start + _SHINGLES_PER_MATMUL)
        )
        matrix[bag_indices[in_chunk], positions[in_chunk] - start] = weights[in_chunk]
        yield matrix
