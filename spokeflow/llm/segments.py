"""Segment-level caching to avoid tokenizing the same word repeatedly.

A text can be split at any boundary that no token can span, and its tokens are the concatenation of the segments' tokens.
Most segments are common words, so cache lookups replace nearly all of the tokenizer's work.
"""

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from spokeflow.llm.texts import Texts

# Larger than the default block size, because larger blocks have a higher share of repeated words.
SEGMENT_BLOCK_BYTES = 1 << 21
_MAX_CACHE_ENTRIES = 170_000
_MAX_CACHED_SEGMENT_LENGTH = 48


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


class SegmentCache:
    """Bounded cache of `compute` results for short segments. Cache contents never affect the output.

    A segment is cached only if it occurs at least twice in a block, so rare words cannot pollute the cache.
    """

    def __init__(
        self,
        spark: SparkSession,
        compute: Callable[[list[str]], Iterable],
        value_type: pa.DataType,
    ):
        self._compute = compute
        self._value_type = value_type
        # Each Python worker gets its own copy of a broadcast value and reuses it across tasks.
        self._known = spark.sparkContext.broadcast({})

    def values(
        self, texts: Texts, is_segment_start: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each segment's value and each text's bounds in that array. `is_segment_start` is a per-byte mask."""
        is_segment_start = np.append(is_segment_start, True)
        is_segment_start[texts.bounds] = True
        offsets = np.flatnonzero(is_segment_start)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        is_repeated = np.bincount(segments.indices.to_numpy()) > 1
        values = self._look_up(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist(),
            is_repeated.tolist(),
        )
        return pa.array(values, self._value_type).take(
            segments.indices
        ), np.searchsorted(offsets, texts.bounds)

    def _look_up(self, segments: list[bytes], is_repeated: list[bool]) -> list:
        cache = self._known.value
        if len(cache) > _MAX_CACHE_ENTRIES:
            cache.clear()
        values = list(map(cache.get, segments))
        misses = [index for index, value in enumerate(values) if value is None]
        for index, value in zip(
            misses,
            self._compute([segments[index].decode() for index in misses]),
            strict=True,
        ):
            values[index] = value
            if (
                is_repeated[index]
                and len(segments[index]) <= _MAX_CACHED_SEGMENT_LENGTH
            ):
                cache[segments[index]] = value
        return values
