"""Word splitting, hashing and counting for a block of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from spokeflow.llm.texts import Texts, lengths_to_bounds

# Maps word bytes to their case-folded values and separator bytes to 0.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Words:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Word `j` is `folded[starts[j]:ends[j]]`, at the same offsets as in the original bytes. Text `i` has words
    `bounds[i]:bounds[i + 1]`.
    """

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, translation_table: bytes = _CASE_FOLD_TABLE) -> "Words":
        """Split texts into words, treating bytes that `translation_table` maps to 0 as separators."""
        folded = np.frombuffer(
            texts.data.tobytes().translate(translation_table), np.uint8
        )
        in_word = folded != 0
        continues_word = np.zeros(len(folded) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            folded,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, texts.bounds),
        )

    def hashes(self) -> np.ndarray:
        return span_hashes(self.folded, self.starts, self.ends)

    def spellings(self) -> pa.Array:
        """Return the case-folded bytes of each word."""
        offsets = lengths_to_bounds(self.ends - self.starts)
        data = self.folded.tobytes().translate(None, b"\0")
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self.starts),
            [None, *map(pa.py_buffer, (offsets, data))],
        )


@dataclass(frozen=True)
class Bags:
    """One multiset per text, stored as sorted distinct `keys` and their `counts`, delimited by `bounds`."""

    keys: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def count(cls, values: np.ndarray, bounds: np.ndarray) -> "Bags":
        values = values.copy()
        for start, end in pairwise(bounds.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            values[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, bounds),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        bag_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.keys[bag_slice], self.counts[bag_slice]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each `data[start:end]` that depends only on its content.

    Hashes are differences of polynomial prefix sums, so the cost does not grow with span length or overlap.
    """
    size = len(data)
    powers = np.cumprod(np.full(size + 1, GOLDEN_RATIO_64, np.uint64))
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(data * powers[:-1], out=prefix_sums[1:])
    aligned_sums = (prefix_sums[ends] - prefix_sums[starts]) * powers[size - starts]
    return mix64(
        aligned_sums * np.uint64(pow(GOLDEN_RATIO_64, -size, 1 << 64))
        + (ends - starts).astype(np.uint64)
    )
