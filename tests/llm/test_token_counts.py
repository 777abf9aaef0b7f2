"""Tests that token counts match the SentencePiece library."""

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from spokeflow.llm import queries
from spokeflow.llm.recipe import read_table
from spokeflow.llm.segments import resolve_tokenizer_path
from spokeflow.llm.token_counts import with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_strings,
    generate_words,
)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library_count(model_path):
    tokenizer = SentencePieceProcessor(model_file=model_path)
    return lambda text: len(tokenizer.encode(text or ""))


def test_counts_match_library_on_edge_case_random_and_long_texts(
    spark, model_path, library_count
):
    fragments = [
        *" ▁\n\r\t;{}()0123aeht.é語🙂",
        "    ",
        " the",
        "ing",
        "====",
        "\u0301",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(1, fragments, 2000),
        " " * 1000,
        "ab" * 20_000,
        " ".join(generate_words(2, 5000) * 80),
    ]
    counts_df = with_token_counts(documents(spark, enumerate(texts)), model_path)
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == dict(
        enumerate(map(library_count, texts))
    )


def test_handles_duplicates_null_keys_column_conflicts_and_empty_input(
    spark, model_path
):
    docs_df = documents(spark, [(None, "the cat"), (None, "the cat")]).withColumn(
        "n_tokens", lit("old")
    )
    assert (
        with_token_counts(docs_df, model_path).collect() == [(None, "the cat", 2)] * 2
    )
    assert with_token_counts(documents(spark, []), model_path).collect() == []


def test_report_covers_every_document(spark, small, library_count):
    rows = read_table(spark, small, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, len(text.encode()), library_count(text), library_count(text) > 4096)
        for doc_id, text in rows
    ]
    assert sorted(queries.token_counts(spark, small).collect()) == sorted(expected)


def test_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.model")
