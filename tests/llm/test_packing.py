"""Tests for tokenizing documents into pieces and packing the pieces into sequences."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spokeflow.llm import queries
from spokeflow.llm.island import Island
from spokeflow.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from spokeflow.llm.pieces import ID_TYPE, tokenize_into_pieces
from spokeflow.llm.recipe import read_table
from spokeflow.llm.segments import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_strings,
    generate_words,
)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], ID_TYPE) for encoding in encodings]


def check_sequence_fills(rows, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    fragments = [
        *"  \n\t.,!'sa1é語\u00a0\u2003\u0085\x1c",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(1, fragments, 3000),
        " ".join(generate_words(1, 30_000)),
    ]
    pieces_by_doc = defaultdict(list)
    for row in sorted(
        tokenize_into_pieces(
            documents(spark, enumerate(texts)), resolve_tokenizer_path(name), 16, 0
        ).collect()
    ):
        pieces_by_doc[row.doc_id].append(row)
    for doc_id, expected_ids in enumerate(reference_token_ids(name, texts)):
        pieces = pieces_by_doc[doc_id]
        assert b"".join(piece.ids for piece in pieces) == expected_ids.tobytes(), texts[
            doc_id
        ]
        assert [piece.piece for piece in pieces] == list(
            range(-(-len(expected_ids) // 16))
        )
        assert all(
            piece.ids
            == expected_ids[piece.start : piece.start + piece.length].tobytes()
            for piece in pieces
        )
        assert all(piece.length == 16 for piece in pieces[1:])


def test_report_packs_all_tokens_into_near_minimal_sequence_count(spark, medium):
    texts = dict(
        read_table(spark, medium, "documents").select("doc_id", "text").collect()
    )
    token_ids = dict(
        zip(texts, reference_token_ids("byte_bpe_50k.json", texts.values()))
    )
    rows = queries.packed_sequences(spark, medium).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    sequence_lengths = check_sequence_fills(rows, 2048)
    assert sum(sequence_lengths) == sum(map(len, token_ids.values()))
    assert len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 2


def test_evolution_beats_best_fit_decreasing():
    """The optimal packing has 44, 32 and 24 in each bin, but best-fit decreasing pairs the 44s."""
    island = Island(np.repeat([44, 32, 24], 12), 100, np.random.default_rng(0))
    initial_population = island.founders(4)
    best = island.evolve(initial_population, 4, 400)[0]
    assert np.bincount(best, island.lengths).max() <= 100
    assert (island.cost(initial_population[0])[0], island.cost(best)[0]) == (13, 12)


def test_sharded_packing_round_trips_and_is_deterministic(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "the same row")] * 150]
    rows += [(doc_id, " ".join(generate_words(doc_id, doc_id))) for doc_id in range(40)]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path("byte_bpe_50k.json"), 32, 0
    )
    pieces_df = pieces_df.withColumns(
        {name: lit(name) for name in ("shard", "island", "offset")}
    )
    packed_df, rerun_df = (
        pack_pieces(pieces_df, 32, EvolutionConfig(shard_pieces=50, epochs=2))
        for _ in range(2)
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(packed_rows) == pieces_df.count()
    assert set(packed_rows) == set(rerun_df.collect())
    assert sorted(check_sequence_fills(packed_rows, 32)) == sorted(
        row.length for row in sequences.values()
    )
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert {(row.shard, row.island) for row in packed_rows} == {("shard", "island")}


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"), 8, 0
            ),
            8,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(None,), (0,), (8,), (9,)], "length long"), 8
        )
