"""Detect evaluation benchmark contamination in a corpus.

The benchmark's word n-grams (windows) are compiled into an Aho-Corasick automaton. Each document is normalised in
the same way and scanned once, and matches are mapped back to offsets in the original. No text is shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    try_element_at,
    when,
    zeroifnull,
)

from spokeflow.llm.automaton import UNKNOWN_SYMBOL, Automaton
from spokeflow.llm.columns import temp_column_name, text_or_empty, with_struct_fields
from spokeflow.llm.texts import (
    Texts,
    lengths_to_bounds,
    map_texts,
    bounds_to_parent_indices,
)
from spokeflow.llm.words import Words
from spokeflow.sinks.scratch import materialize

_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_SCAN_RESULT_SCHEMA = (
    f"struct<n_words: long, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
)
# Larger blocks amortise the fixed per-block cost of the vocabulary lookup and the automaton steps.
_SCAN_BLOCK_BYTES = 1 << 21

# Maps a text column name to a struct column of scan results.
Scanner = Callable[[str], Column]


@dataclass(frozen=True)
class WindowIndex:
    """Index of benchmark windows: an `automaton` over their `vocabulary`, with each state's item ids in `holders`."""

    vocabulary: pa.Array
    automaton: Automaton
    holders: pa.ListArray

    @classmethod
    def of(cls, items: Sequence[Row], window_words: int) -> "WindowIndex":
        words = Words.of(Texts.of([item.text for item in items]))
        encoded = words.spellings().dictionary_encode()
        item_indices = bounds_to_parent_indices(words.bounds)
        widths = np.minimum(np.diff(words.bounds), window_words)[item_indices]
        starts = np.flatnonzero(
            np.arange(len(item_indices)) + widths <= words.bounds[1:][item_indices]
        )
        automaton, states = Automaton.of(
            encoded.indices.to_numpy(), starts, widths[starts]
        )

        ids = pa.array([item.id for item in items], pa.string())
        ids_by_state = pa.DictionaryArray.from_arrays(
            item_indices[starts][np.argsort(states)].astype(np.int32), ids
        )
        id_lists = pa.ListArray.from_arrays(
            lengths_to_bounds(np.bincount(states, minlength=len(automaton.edges))),
            ids_by_state,
        )
        return cls(encoded.dictionary, automaton, id_lists)

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, end word index and automaton state of each match, ordered by end."""
        symbols = pc.index_in(words.spellings(), self.vocabulary).fill_null(
            UNKNOWN_SYMBOL
        )
        ends, states = self.automaton.matches(symbols.to_numpy())
        return ends - self.automaton.depths[states], ends, states

    def item_ids(self, states: np.ndarray) -> list[str]:
        """Return the sorted, distinct ids of the items containing a window matched by any of `states`."""
        ids = self.holders.take(np.unique(states)).flatten().dictionary_decode()
        return sorted(ids.unique().drop_null().to_pylist())


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    item_key: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    automaton_bytes: int = 1 << 23,
    text: str = "text",
) -> DataFrame:
    """Add the word count `n_words`, contaminated `spans`, contaminated word count `n_hit` and matching `item_ids`.

    Text is tokenised with `Words`. A window is `window_words` consecutive words in one of an item's `item_texts`,
    such as its question or answer; a shorter text is a single window. Each span holds word offsets and code point
    offsets into the original text, with exclusive ends. Overlapping windows are merged into one span. Item ids are
    returned as sorted, distinct strings.

    The benchmark's size is checked before it is broadcast. An automaton takes about 30 bytes per byte of text, so a
    benchmark larger than `automaton_bytes` is matched in multiple passes, with the same result.

    Null and empty texts have no words in either input, and long texts are never truncated. An item with a null id
    still matches but is omitted from `item_ids`, and duplicate items count once. Every document row is returned,
    including duplicates, and an empty benchmark matches nothing. Other columns pass through unless they share a name
    with one of the four output columns.
    """
    items = benchmark.select(
        col(item_key).cast("string").alias("id"),
        explode(array(*item_texts)).alias("text"),
    )
    items = items.select("id", text_or_empty("text").alias("text")).distinct()
    indexes = (
        WindowIndex.of(chunk, window_words)
        for chunk in _chunk_by_size(items, automaton_bytes)
    )
    first_scanner, *other_scanners = [
        _build_scanner(documents.sparkSession, index) for index in indexes
    ]

    scanned = with_struct_fields(documents, first_scanner(text))
    if other_scanners:
        scanned = _run_additional_scans(
            scanned, documents.select(col(text).alias("text")), other_scanners, text
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return scanned.withColumn("n_hit", n_hit)


def _chunk_by_size(items: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield at least one chunk of items. A chunk exceeds `max_bytes` only if a single item does."""
    chunk, chunk_bytes = [], 0
    for item in (
        items.toLocalIterator()
        if _count_text_bytes(items) > max_bytes
        else items.collect()
    ):
        item_bytes = len(item.text.encode())
        if chunk and chunk_bytes + item_bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(item)
        chunk_bytes += item_bytes
    yield chunk


def _count_text_bytes(items: DataFrame) -> int:
    return items.agg(zeroifnull(F.sum(octet_length("text") + 1))).first()[0]


def _build_scanner(spark: SparkSession, index: WindowIndex) -> Scanner:
    """Build a scanner, broadcasting only the index's arrays so that executors do not need this package installed."""
    broadcast = spark.sparkContext.broadcast(
        (index.vocabulary, vars(index.automaton), index.holders)
    )

    def scan_block(texts: Texts) -> list[tuple]:
        vocabulary, automaton_fields, id_lists = broadcast.value
        return _scan(
            texts, WindowIndex(vocabulary, Automaton(**automaton_fields), id_lists)
        )

    return lambda text_col: map_texts(
        scan_block, _SCAN_RESULT_SCHEMA, text_col, block_bytes=_SCAN_BLOCK_BYTES
    )


def _scan(texts: Texts, index: WindowIndex) -> list[tuple]:
    words = Words.of(texts)
    results = [(n_words, [], []) for n_words in np.diff(words.bounds).tolist()]
    starts, ends, states = index.matches(words)
    rows = np.searchsorted(words.bounds, ends) - 1
    for row in np.unique(rows).tolist():
        row_matches = np.arange(*np.searchsorted(rows, [row, row + 1]))
        # The block is scanned as one sequence, so drop matches that start in an earlier text.
        row_matches = row_matches[starts[row_matches] >= words.bounds[row]]
        if len(row_matches):
            span_starts, span_ends = _merge_intervals(
                starts[row_matches], ends[row_matches]
            )
            offsets = texts.code_point_offsets(
                row, np.stack([words.starts[span_starts], words.ends[span_ends - 1]])
            )
            spans = np.vstack(
                [
                    span_starts - words.bounds[row],
                    span_ends - words.bounds[row],
                    offsets,
                ]
            ).T.tolist()
            results[row] = (
                results[row][0],
                list(map(tuple, spans)),
                index.item_ids(states[row_matches]),
            )
    return results


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    breaks = starts[1:] >= max_ends[:-1]
    return starts[np.append(True, breaks)], max_ends[np.append(breaks, True)]


def _run_additional_scans(
    scanned: DataFrame, texts: DataFrame, scanners: list[Scanner], text: str
) -> DataFrame:
    """Merge in the remaining scanners' matches. Each runs as its own job so a worker holds one automaton at a time."""
    digest_col = temp_column_name()
    spans_col = temp_column_name()
    ids_col = temp_column_name()
    passes = (
        with_struct_fields(texts, scanner("text")).select(
            sha2("text", 256).alias(digest_col), "spans", "item_ids"
        )
        for scanner in scanners
    )
    hits = (
        materialize(df.select(digest_col, "item_ids", explode("spans").alias("span")))
        for df in passes
    )
    by_text = reduce(DataFrame.unionByName, hits).groupBy(digest_col)
    new_hits = by_text.agg(
        collect_set("span").alias(spans_col),
        flatten(collect_set("item_ids")).alias(ids_col),
    )
    merged_columns = {
        "spans": _merge_sorted_spans(
            sort_array(concat("spans", coalesce(spans_col, array())))
        ),
        "item_ids": sort_array(array_union("item_ids", coalesce(ids_col, array()))),
    }
    joined = scanned.join(new_hits, sha2(text, 256) == col(digest_col), "left")
    return joined.withColumns(merged_columns).drop(digest_col, spans_col, ids_col)


def _merge_sorted_spans(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.first_word < last.end_word, merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(sorted_spans, array().cast(_SPANS_SCHEMA), merge_span)
