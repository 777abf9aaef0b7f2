"""Count tokens for a SentencePiece byte-pair encoding (BPE) model without materialising them.

A segment's symbols are stored in a linked list, and mergeable adjacent pairs in a heap. The lowest-ranked pair is
merged until none remain; the token count is the number of initial symbols minus the number of merges. Counting takes
a single pass with no shuffle.
"""

from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when
from sentencepiece import SentencePieceProcessor

from spokeflow.llm.columns import text_or_empty
from spokeflow.llm.segments import SEGMENT_BLOCK_BYTES, SegmentCache
from spokeflow.llm.texts import Texts, lengths_to_bounds, map_texts

_SPACE_MARK = "▁"
# Any normalisation of case, width, Unicode composition or whitespace would change this text.
_PROBE_TEXT = " Unmerged  Ａﬁ e\u0301\t\n\U0001f9ff "


def with_token_counts(
    documents: DataFrame, model_path: str, *, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the number of tokens in the encoded text, excluding BOS and EOS tokens.

    Null or empty text has zero tokens, and long text is never truncated. Special token strings are treated as
    ordinary text. Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    An existing `n_tokens` column is overwritten; all others pass through unchanged, including nulls.
    """
    merges = Merges.read(model_path)
    cache = SegmentCache(
        documents.sparkSession, lambda segments: map(merges.count, segments), pa.int64()
    )

    def count_tokens(texts: Texts) -> np.ndarray:
        counts, bounds = cache.values(texts, merges.cuts(texts.data))
        return np.diff(lengths_to_bounds(counts.to_numpy())[bounds])

    text_with_spaces = replace(text_or_empty(text), lit(_SPACE_MARK), lit(" "))
    normalised = when(col(text) != "", concat(lit(" "), text_with_spaces))
    return documents.withColumn(
        "n_tokens",
        map_texts(count_tokens, "long", normalised, block_bytes=SEGMENT_BLOCK_BYTES),
    )


@dataclass(frozen=True)
class Merges:
    """BPE merge `ranks` by piece, and a `separable` lookup table of the byte pairs between which a text can be split."""

    ranks: dict[str, float]
    separable: np.ndarray

    @classmethod
    def read(cls, model_path: str) -> "Merges":
        """Load a BPE model. It must use byte fallback and apply no normalisation other than adding a leading space."""
        model = SentencePieceProcessor(model_file=model_path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ranks = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): -model.get_score(
                piece_id
            )
            for piece_id in range(len(model))
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for piece in map(str.encode, ranks):
            for left, right in zip(piece, piece[1:]):
                separable[left, right] = False
        merges = cls(ranks, separable.ravel())
        preserves_text = (
            model.normalize(_PROBE_TEXT).replace(_SPACE_MARK, " ") == f" {_PROBE_TEXT}"
        )
        if not preserves_text or merges.count(f" {_PROBE_TEXT}") != len(
            model.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                f"{model_path} is not a byte-pair model with byte fallback and identity normalisation"
            )
        return merges

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a per-byte mask of segment starts: character boundaries that no piece can span."""
        is_segment_start = np.ones(len(data), bool)
        is_segment_start[1:] = self.separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_segment_start

    def count(self, segment: str) -> int:
        """Count a segment's tokens. Rank ties merge leftmost first, and unknown characters count as one token per byte."""
        ranks, size = self.ranks, len(segment)
        n_symbols = sum(
            1 if character in ranks else len(character.encode())
            for character in segment
        )
        # Symbols are indexed by start offset and end where the next one starts; -1 marks a symbol removed by a merge.
        next_start = [*range(1, size + 1), -1]
        prev_start = list(range(-1, size))
        heap = [
            (ranks[pair], i, i + 1, i + 2)
            for i in range(size - 1)
            if (pair := segment[i : i + 2]) in ranks
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            _, left, right, end = heappop(heap)
            if next_start[left] != right or next_start[right] != end:
                continue
            n_merges += 1
            next_start[left], next_start[right], prev_start[end] = end, -1, left
            before, after = prev_start[left], next_start[end]
            if before >= 0 and (pair := segment[before:end]) in ranks:
                heappush(heap, (ranks[pair], before, left, end))
            if after >= 0 and (pair := segment[left:after]) in ranks:
                heappush(heap, (ranks[pair], left, end, after))
        return n_symbols - n_merges
