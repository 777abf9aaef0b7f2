"""Tests for passage-level deduplication across documents."""

import random

import numpy as np
from pyspark.sql.functions import lit

from spokeflow.llm import queries
from spokeflow.llm.recipe import read_table
from spokeflow.llm.repeated_passages import (
    ChunkingConfig,
    Chunks,
    without_repeated_passages,
)
from spokeflow.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words


def run_passage_dedup(spark, rows):
    return sorted(
        without_repeated_passages(documents(spark, rows)).collect(),
        key=lambda row: row.doc_id or 0,
    )


def find_docs_with_shared_ngrams(texts, ngram_size):
    doc_ids_by_ngram = {}
    for doc_id, text in texts.items():
        words = text.split()
        for start in range(len(words) - ngram_size + 1):
            doc_ids_by_ngram.setdefault(
                hash(tuple(words[start : start + ngram_size])), set()
            ).add(doc_id)
    return set().union(
        *(doc_ids for doc_ids in doc_ids_by_ngram.values() if len(doc_ids) > 1)
    )


def test_chunks_cover_text_contiguously_and_are_stable_under_insertion():
    words = generate_words(1, 2000)
    texts = Texts.of(
        [" ".join(words), " ".join([*words[:700], "inserted", *words[700:]])]
    )
    chunks = Chunks.of(texts, ChunkingConfig())
    np.testing.assert_array_equal(
        np.append(chunks.starts, len(texts.data)), np.append(0, chunks.ends)
    )
    assert np.diff(chunks.words_before).max() <= 10
    original_digests, edited_digests = (
        set(digests) for digests in np.split(chunks.digests, [chunks.bounds[1]])
    )
    assert (
        len(original_digests) > 300 and 1 <= len(original_digests - edited_digests) <= 4
    )
    assert (
        set(
            Chunks.of(
                Texts.of([*EDGE_CASE_TEXTS[1:], " ".join(words)]), ChunkingConfig()
            ).digests
        )
        >= original_digests
    )


def test_detects_long_passages_and_ignores_short_ones(spark):
    rows = []
    for case in range(200):
        n_words = (
            ChunkingConfig().passage_words
            if case % 2
            else ChunkingConfig().run_words - 1
        )
        passage = (
            random.Random(case).choices("abcdefghij", k=n_words)
            if case % 4 == 1
            else generate_words(case, n_words)
        )
        for doc_id in (2 * case, 2 * case + 1):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            *generate_words(1000 + doc_id, doc_id % 37),
                            *passage,
                            *generate_words(2000 + doc_id, doc_id % 23),
                        ]
                    ),
                )
            )
    for row in run_passage_dedup(spark, rows):
        is_long = row.doc_id // 2 % 2 == 1
        is_second_occurrence = row.doc_id % 2 == 1
        assert (len(row.repeated_spans), len(row.removed_spans)) == (
            is_long,
            is_long and is_second_occurrence,
        )
        start, end = row.removed_spans[0] if row.removed_spans else (0, 0)
        assert row.kept_text == row.text[:start] + row.text[end:]
        assert row.text[start:end] in rows[row.doc_id - 1][1]


def test_report_is_consistent_with_brute_force_ngram_search(spark, medium):
    texts = dict(
        read_table(spark, medium, "documents").select("doc_id", "text").collect()
    )
    report = queries.passage_dedup(spark, medium).collect()
    flagged_ids = {row.doc_id for row in report if row.has_repeat}
    assert len(report) == len(texts)
    assert (
        set()
        < find_docs_with_shared_ngrams(texts, 51)
        <= flagged_ids
        <= find_docs_with_shared_ngrams(texts, ChunkingConfig().run_words)
    )


def test_repeated_word_run_is_removed_only_when_both_runs_are_long(spark):
    result = run_passage_dedup(
        spark,
        [(1, "the " * 20), (2, "the " * 500), (3, "and " * 60), (4, "and " * 500)],
    )
    assert [len(row.removed_spans) for row in result] == [0, 0, 0, 1]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(1, 200_000))
    repetitive_text = " ".join(generate_words(2, 100) * 3)
    cjk_text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x9000), k=200)))
    rows = [
        (None, long_text),
        (1, long_text),
        (2, long_text),
        (3, repetitive_text),
        (3, repetitive_text),
        (4, cjk_text),
        (5, cjk_text),
    ]
    result = run_passage_dedup(spark, [*rows, *enumerate(EDGE_CASE_TEXTS * 2, 6)])
    short_texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    assert [row.kept_text for row in result] == [
        long_text,
        long_text,
        "",
        repetitive_text,
        repetitive_text,
        cjk_text,
        "",
        *short_texts,
    ]


def test_handles_column_conflicts_and_empty_input(spark):
    conflicting_columns = {
        name: lit(name) for name in ("id", "digest", "owner", "n_chunks")
    }
    (row,) = without_repeated_passages(
        documents(spark, [(1, "one")]).withColumns(conflicting_columns)
    ).collect()
    assert row == (1, "one", "id", "digest", "owner", 1, [], [], "one")
    assert run_passage_dedup(spark, []) == []
