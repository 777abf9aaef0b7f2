"""Tokenization of documents into pieces that fit in a training sequence."""

import json
from collections.abc import Iterator
from itertools import compress, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spokeflow.llm.columns import text_or_empty
from spokeflow.llm.segments import SEGMENT_BLOCK_BYTES, SegmentCache
from spokeflow.llm.texts import (
    Texts,
    lengths_to_bounds,
    bounds_to_parent_indices,
    iter_text_blocks,
)

ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_SEGMENTS_PER_CALL = 500

_LETTER, _STOP, _SPACE, _VISIBLE = 1, 2, 4, 8
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BYTE_CLASSES = bytes(
    _LETTER * (chr(byte) in ascii_letters)
    + _STOP * (chr(byte) in ".,;:!?\n")
    + _SPACE * (byte == 0x20)
    + _VISIBLE * (byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES)
    for byte in range(256)
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per piece with the key, zero-based `piece` index, `start` token offset, `length` and `ids`.

    Documents are encoded with a `tokenizers` file without adding special tokens, then `eos_id` is appended. Ids are
    stored as little-endian unsigned 32-bit integers. Only documents longer than `max_tokens` are split, and every
    piece except the first has exactly `max_tokens` tokens.

    Texts are never truncated, and null or empty texts encode to just `eos_id`. Rows are processed independently, so
    null keys and duplicates are preserved and empty input produces empty output. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_lengths = (
        _token_byte_lengths(tokenizer) if _is_plain_byte_level(tokenizer) else None
    )
    tokenizer_broadcast = spark.sparkContext.broadcast((tokenizer, token_lengths))
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    cache = SegmentCache(
        spark,
        lambda segments: _encode_segments(segments, *tokenizer_broadcast.value),
        pa.large_binary(),
    )
    find_boundaries = (
        (lambda texts: np.zeros(len(texts.data), bool))
        if token_lengths is None
        else _find_word_boundaries
    )

    def encode_block(keys: pa.Array, texts: Texts) -> pa.RecordBatch:
        segments, bounds = cache.values(texts, find_boundaries(texts))
        _, offsets, data = segments.buffers()
        offsets = np.frombuffer(offsets, np.int64)[bounds].tolist()
        data = memoryview(data or b"")
        pieces, piece_bounds = [], [0]
        for row in range(len(texts)):
            pieces += _split_into_pieces(
                b"".join((data[offsets[row] : offsets[row + 1]], eos_bytes)), max_tokens
            )
            piece_bounds.append(len(pieces))
        types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
        columns = [
            keys.take(bounds_to_parent_indices(np.array(piece_bounds))),
            *map(pa.array, zip(*pieces), types),
        ]
        return pa.record_batch(columns, schema.names)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_blocks(batch.column(1), SEGMENT_BLOCK_BYTES):
                yield encode_block(batch.column(0)[rows], texts)

    schema = StructType([documents.schema[key], *StructType.fromDDL(_PIECE_SCHEMA)])
    texts = documents.select(col(key).alias("key"), text_or_empty(text).alias("text"))
    return texts.mapInArrow(encode_batches, schema)


def _split_into_pieces(
    ids: bytes, max_tokens: int
) -> Iterator[tuple[int, int, int, bytes]]:
    num_tokens = len(ids) // ID_TYPE.itemsize
    for piece_index, end in enumerate(
        range((num_tokens - 1) % max_tokens + 1, num_tokens + 1, max_tokens)
    ):
        start = max(end - max_tokens, 0)
        yield piece_index, start, end - start, ids[
            start * ID_TYPE.itemsize : end * ID_TYPE.itemsize
        ]


def _encode_segments(
    segments: list[str], tokenizer: Tokenizer, token_lengths: np.ndarray | None
) -> Iterator[bytes]:
    """Yield each segment's ids. Tokens never span words, so words are encoded together and split by byte length."""
    for start in range(0, len(segments), _SEGMENTS_PER_CALL):
        batch = segments[start : start + _SEGMENTS_PER_CALL]
        word_mask = [
            token_lengths is not None and segment[0] == " " and segment[1:2].isalpha()
            for segment in batch
        ]
        if words := list(compress(batch, word_mask)):
            ids = np.array(
                tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[
                    0
                ].ids,
                ID_TYPE,
            )
            bounds = np.searchsorted(
                lengths_to_bounds(token_lengths[ids]),
                lengths_to_bounds([len(word.encode()) for word in words]),
            )
            encoded_words = ids.tobytes()
            spans = pairwise((bounds * ID_TYPE.itemsize).tolist())
        for segment, is_word in zip(batch, word_mask, strict=True):
            if is_word:
                yield encoded_words[slice(*next(spans))]
            else:
                yield np.array(
                    tokenizer.encode(segment, add_special_tokens=False).ids, ID_TYPE
                ).tobytes()


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE tokenizer that covers all bytes and splits wherever `_find_word_boundaries` does."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model["type"] == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            _find_word_boundaries(Texts.of([f"{token['content']}a"]))[1:].any()
            for token in added_tokens
        )
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. The vocabulary represents each byte as one character."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Mark where `ByteLevel` always splits: punctuation or newline after a letter, or space before a visible character."""
    byte_classes = np.frombuffer(
        texts.data.tobytes().translate(_BYTE_CLASSES), np.uint8
    )
    is_boundary = np.zeros(len(byte_classes), bool)
    is_boundary[:-1] = (byte_classes[:-1] == _SPACE) & (
        byte_classes[1:] & _VISIBLE != 0
    )
    is_boundary[texts.bounds[texts.bounds > 0] - 1] = False
    is_boundary[1:] |= (byte_classes[:-1] & _LETTER != 0) & (
        byte_classes[1:] & _STOP != 0
    )
    return is_boundary
