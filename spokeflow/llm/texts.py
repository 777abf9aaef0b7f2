"""Process texts with NumPy in fixed-size blocks, so that task memory does not depend on input size."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spokeflow.llm.columns import text_or_empty

# Working arrays take up to eight bytes per byte of text; at this size they fit in the CPU cache.
BLOCK_BYTES = 1 << 18
_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Texts:
    """Texts in a contiguous UTF-8 buffer: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[str]) -> "Texts":
        encoded = [string.encode() for string in strings]
        return cls(
            np.frombuffer(b"".join(encoded), np.uint8),
            lengths_to_bounds([len(text) for text in encoded]),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.data[self.bounds[index] : self.bounds[index + 1]]

    def strings(self) -> Iterator[str]:
        return (
            str(self.data[start:end], "utf-8")
            for start, end in pairwise(self.bounds.tolist())
        )

    def code_point_offsets(self, index: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets into `data` that lie within text `index` to code point offsets relative to that text."""
        return lengths_to_bounds((self[index] & 0xC0) != 0x80)[
            byte_offsets - self.bounds[index]
        ]


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`: each item's start offset, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the `bounds` range that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def iter_text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split a non-null column into blocks of whole texts, yielding each block's row slice and texts.

    A text larger than `block_bytes` gets its own block.
    """
    column = column.cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset :][: len(column) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    start = 0
    while start < len(column):
        end_by_size = (
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        )
        end = min(max(end_by_size, start + 1), start + _BLOCK_ROWS)
        yield slice(start, end), Texts(
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        start = end


def map_texts(
    func: Callable,
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str,
    block_bytes: int = BLOCK_BYTES
) -> Column:
    """Apply `func(texts, *extra_arrays)` to each block in an Arrow UDF. `func` must return one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_blocks(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts, *(column[rows] for column in columns[1:])), arrow_type)
            for rows, texts in iter_text_blocks(columns[0], block_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(map_blocks, spark_type)(text_or_empty(text), *extra_cols)
