"""Cross-document passage deduplication using content-defined chunking.

A gear rolling hash is sampled at the start of every word, and a chunk boundary is placed at the minimum hash in each
window of words. Boundaries depend only on nearby text, so an insertion affects only the surrounding chunks. Each chunk
digest is owned by the document with the smallest key; long runs of those chunks are removed from the other documents.
Only digests are shuffled to find the owners. The results are then joined back and each text is chunked again.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from spokeflow.llm.columns import temp_column_name, with_struct_fields
from spokeflow.llm.groups import join_verdicts, with_summaries
from spokeflow.llm.texts import Texts, map_texts, bounds_to_parent_indices
from spokeflow.llm.words import Bags, Words, mix64, span_hashes
from spokeflow.operators.hot_keys import HotKeys
from spokeflow.sinks.scratch import materialize

# With a shift of two bits per byte, a 32-bit gear hash depends only on the last 16 bytes.
_GEAR_BYTES = 16
_GEAR_SHIFT = 2
_VISIBLE_BYTE_MASK = bytes(byte > 0x20 for byte in range(256))
# UTF-8 lead bytes of kana and ideographs. These are written without spaces, so each character counts as a word.
_FIRST_IDEOGRAPH_LEAD = 0xE3
_LAST_IDEOGRAPH_LEAD = 0xE9

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_CLEANED_SCHEMA = f"struct<n_chunks: long, repeated_spans: {_SPANS_SCHEMA}, removed_spans: {_SPANS_SCHEMA}, kept_text: string>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    Shared passages of at least `passage_words` words are always detected; those shorter than `run_words` never are.
    A chunk has at most `window_words` words, and about half as many on average. Words before a passage's first chunk
    boundary and after its last are not removed.
    """

    passage_words: int = 51
    window_words: int = 10

    @property
    def run_words(self) -> int:
        """The number of words in a `passage_words` passage guaranteed to fall in whole chunks, regardless of context."""
        return max(self.passage_words - _GEAR_BYTES // 2 - 2 * self.window_words + 1, 1)


@dataclass(frozen=True)
class Chunks:
    """Chunk digests, byte spans and word offsets for a block of texts. Text `i` has chunks `bounds[i]:bounds[i + 1]`."""

    digests: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words_before: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, chunking: ChunkingConfig) -> "Chunks":
        is_word_start = (texts.data >= _FIRST_IDEOGRAPH_LEAD) & (
            texts.data <= _LAST_IDEOGRAPH_LEAD
        )
        is_word_start[Words.of(texts, _VISIBLE_BYTE_MASK).starts] = True
        word_starts = np.flatnonzero(is_word_start)
        word_bounds = np.searchsorted(word_starts, texts.bounds)
        text_indices = bounds_to_parent_indices(word_bounds)
        hashes = _gear_hashes(texts, word_starts, text_indices)

        is_cut_point = np.zeros(len(hashes) + 1, bool)
        is_cut_point[word_bounds] = True
        is_cut_point[_window_minima(hashes, text_indices, chunking.window_words)] = True
        words_before = np.flatnonzero(is_cut_point)
        cut_points = words_before[:-1]
        starts = word_starts[cut_points]
        ends = np.minimum(
            np.append(word_starts, len(texts.data))[words_before[1:]],
            texts.bounds[1:][text_indices[cut_points]],
        )
        # Include the rolling hash at the cut point in the digest; otherwise one- or two-word chunks would match by chance.
        chunk_hashes = span_hashes(texts.data, starts, ends) ^ hashes[cut_points]
        digests = _number_consecutive_repeats(
            chunk_hashes, text_indices[cut_points], chunking.run_words
        )
        return cls(
            digests,
            starts,
            ends,
            words_before,
            np.searchsorted(cut_points, word_bounds),
        )

    def runs(self, row: int, digests: np.ndarray, min_words: int) -> np.ndarray:
        """Return the byte spans of chunk runs in text `row` that match `digests` and have at least `min_words` words."""
        first_chunk = self.bounds[row]
        is_match = np.isin(self.digests[first_chunk : self.bounds[row + 1]], digests)
        run_starts, run_ends = (
            first_chunk
            + np.flatnonzero(np.diff(is_match, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        has_min_words = (
            self.words_before[run_ends] - self.words_before[run_starts] >= min_words
        )
        return np.stack(
            [
                self.starts[run_starts[has_min_words]],
                self.ends[run_ends[has_min_words] - 1],
            ],
            axis=1,
        )


def without_repeated_passages(
    documents: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate passages across documents, adding `kept_text`, `removed_spans`, `repeated_spans` and `n_chunks`.

    A span is repeated if it occurs in another document, and is removed from `kept_text` if that document has a smaller
    key. Spans are end-exclusive code point offsets. Passages must match byte for byte, and repeats within a single
    document are kept.

    Null text is treated as empty and has no chunks, and long text is never truncated. Rows with the same key count as
    one document, but all are returned. Rows with a null key are not compared and keep their text. Empty input gives
    empty output. Existing columns with the four output names are overwritten; all others pass through unchanged.
    """

    def compute_distinct_digests(texts: Texts) -> pa.Array:
        chunks = Chunks.of(texts, chunking)
        bags = Bags.count(chunks.digests, chunks.bounds)
        return pa.ListArray.from_arrays(bags.bounds, bags.keys)

    doc_key_col, salt_col, owned_col, duplicate_col = (
        temp_column_name() for _ in range(4)
    )
    hot_keys = HotKeys.measure(documents, key)
    join_keys = {doc_key_col: col(key)}
    if hot_keys.rows:
        # Salt hot keys by text hash so that the collected digest sets do not grow with the number of texts per key.
        join_keys[salt_col] = when(hot_keys.include(), xxhash64(text)).otherwise(0)

    keyed = documents.filter(col(key).isNotNull()).withColumns(join_keys)
    digests = map_texts(compute_distinct_digests, "array<long>", text).alias("digests")
    doc_digests = materialize(
        keyed.select(*join_keys, spark_partition_id().alias("split"), digests)
    )
    chunks = doc_digests.select(*join_keys, "split", explode("digests").alias("digest"))
    chunks_with_owner = with_summaries(
        chunks,
        "digest",
        struct(doc_key_col, "split"),
        owner=F.min(doc_key_col),
        last=F.max(doc_key_col),
    )

    is_owner = col(doc_key_col) == col("owner")
    shared_chunks = chunks_with_owner.filter("owner < last")
    shared_digests = shared_chunks.groupBy(*join_keys).agg(
        collect_set(when(is_owner, col("digest"))).alias(owned_col),
        collect_set(when(~is_owner, col("digest"))).alias(duplicate_col),
    )
    joined = join_verdicts(
        documents, shared_digests, join_keys, col(doc_key_col), hot_keys
    )
    cleaned = map_texts(
        lambda *block: _remove_repeated_spans(*block, chunking),
        _CLEANED_SCHEMA,
        text,
        owned_col,
        duplicate_col,
    )
    return with_struct_fields(joined, cleaned).drop(owned_col, duplicate_col)


def _gear_hashes(
    texts: Texts, offsets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the value of `hash = (hash << 2) + gear[byte]` before each offset, vectorised by recursive doubling."""
    gear = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
    # Pad before each text so that its first hashes do not depend on the end of the previous text.
    padding = np.zeros(_GEAR_BYTES, np.uint8)
    hashes = gear.take(
        np.concatenate(
            [part for row in range(len(texts)) for part in (padding, texts[row])]
        )
    )
    window_bytes = 1
    while window_bytes < _GEAR_BYTES:
        hashes[window_bytes:] += hashes[:-window_bytes] << np.uint32(
            _GEAR_SHIFT * window_bytes
        )
        window_bytes *= 2
    return hashes[offsets + (text_indices + 1) * _GEAR_BYTES - 1].astype(np.uint64)


def _window_minima(
    hashes: np.ndarray, text_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the index of the minimum hash (leftmost on ties) in each sliding window that lies within one text."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    sort_keys = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    minima = np.minimum.reduce(
        [sort_keys[offset : offset + n_windows] for offset in range(window_size)]
    )
    return minima[text_indices[:n_windows] == text_indices[window_size - 1 :]].astype(
        np.uint32
    )


def _number_consecutive_repeats(
    digests: np.ndarray, text_indices: np.ndarray, max_repeat_index: int
) -> np.ndarray:
    """XOR a repeat index into consecutive equal digests, so a word repeated 100 times does not match it repeated 10 times.

    The index is capped at `max_repeat_index`, by which point there are enough repeats to form a run.
    """
    positions = np.arange(len(digests))
    is_repeat = np.zeros(len(digests), bool)
    is_repeat[1:] = (digests[1:] == digests[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return digests.view(np.int64) ^ np.minimum(
        positions - np.maximum.accumulate(positions * ~is_repeat), max_repeat_index
    )


def _remove_repeated_spans(
    texts: Texts,
    owned_digests: pa.Array,
    duplicate_digests: pa.Array,
    chunking: ChunkingConfig,
) -> list[tuple]:
    chunks = Chunks.of(texts, chunking)
    rows = []
    for row, (text, n_chunks) in enumerate(
        zip(texts.strings(), np.diff(chunks.bounds).tolist(), strict=True)
    ):
        repeated_spans, removed_spans = [], []
        if owned_digests[row].is_valid:
            owned, duplicates = (
                owned_digests[row].values.to_numpy(),
                duplicate_digests[row].values.to_numpy(),
            )
            runs = (
                chunks.runs(row, digests, chunking.run_words)
                for digests in (np.append(owned, duplicates), duplicates)
            )
            repeated_spans, removed_spans = (
                texts.code_point_offsets(row, spans).tolist() if len(spans) else []
                for spans in runs
            )
        offsets = [0, *(offset for span in removed_spans for offset in span), len(text)]
        kept_text = "".join(
            text[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )
        rows.append(
            (
                n_chunks,
                list(map(tuple, repeated_spans)),
                list(map(tuple, removed_spans)),
                kept_text,
            )
        )
    return rows
