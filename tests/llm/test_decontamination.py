"""Tests for detecting benchmark contamination in documents. The benchmark items are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spokeflow.llm import queries
from spokeflow.llm.automaton import UNKNOWN_SYMBOL, Automaton
from spokeflow.llm.decontamination import with_contamination
from tests.llm.corpus import assert_matches_sql, documents, generate_words

BENCHMARK_ITEMS = [
    (9, "one two three four five", "Été"),
    (9, "one two three four five", "Été"),
    (10, "THREE, four; five: six!", None),
    (None, "no id", ""),
    (11, "?!", None),
]


def benchmark(spark, items):
    return spark.createDataFrame(
        items, "item_id long, text string, answer string"
    ).coalesce(1)


def test_report_matches_sql_definition(spark, small):
    assert_matches_sql(spark, queries.benchmark_contamination, small)


@pytest.mark.parametrize("automaton_bytes", [1000, 26])
def test_detects_contamination_in_single_or_multiple_passes(spark, automaton_bytes):
    cases = {
        "🙂 é One--TWO\nthree four five six seven": (
            9,
            6,
            ["One--TWO\nthree four five six"],
            ["10", "9"],
        ),
        "one two three x four five six": (
            7,
            6,
            ["one two three", "four five six"],
            ["10", "9"],
        ),
        "alone two three, ends with one two": (7, 0, [], []),
        "three starts this text": (4, 0, [], []),
        "L'Été, pas l'été ni Étés": (7, 1, ["Été"], ["9"]),
        "no_id": (2, 2, ["no_id"], []),
        "?!": (0, 0, [], []),
        "": (0, 0, [], []),
        None: (0, 0, [], []),
    }
    options = {
        "window_words": 3,
        "item_texts": ("text", "answer"),
        "automaton_bytes": automaton_bytes,
    }
    single_partition_df = documents(spark, enumerate(cases)).coalesce(1)
    rows = with_contamination(
        single_partition_df, benchmark(spark, BENCHMARK_ITEMS), **options
    ).collect()
    assert len(rows) == len(cases)
    for row in rows:
        passages = [row.text[span.start : span.end] for span in row.spans]
        assert (row.n_words, row.n_hit, passages, row.item_ids) == cases[row.text]


@pytest.mark.parametrize(
    ("patterns", "longest", "size"),
    [(0, 1, 9), (5, 3, 0), (60, 7, 640), (20, 90, 1001)],
)
def test_automaton_finds_all_occurrences_of_nested_patterns(patterns, longest, size):
    rng = np.random.default_rng(size)
    source = rng.integers(3, size=300)
    starts = rng.integers(200, size=patterns)
    lengths = rng.integers(1, longest + 1, size=patterns)
    text = np.concatenate([rng.integers(UNKNOWN_SYMBOL, 3, size=400), *[source] * 3])[
        :size
    ]
    automaton, final_states = Automaton.of(source, starts, lengths)
    expected = {
        (end, final_state)
        for start, length, final_state in zip(starts, lengths, final_states)
        for end in range(length, size + 1)
        if np.array_equal(text[end - length : end], source[start : start + length])
    }
    assert sorted(zip(*automaton.matches(text))) == sorted(expected)
    np.testing.assert_array_equal(automaton.depths[final_states], lengths)


@pytest.mark.parametrize("automaton_bytes", [1000, 10])
def test_span_word_offsets_are_relative_to_each_document(spark, automaton_bytes):
    duplicates_df = documents(
        spark, enumerate(["so one two and three four"] * 3)
    ).coalesce(1)
    benchmark_df = benchmark(spark, [(1, "one two", None), (2, "three four", None)])
    result_df = with_contamination(
        duplicates_df, benchmark_df, automaton_bytes=automaton_bytes
    )
    assert (
        result_df.select("n_hit", "spans").collect()
        == [(4, [(1, 3, 3, 10), (4, 6, 15, 25)])] * 3
    )


def test_detects_passage_at_end_of_long_document(spark):
    item = generate_words(1, 12)
    text = " ".join(generate_words(2, 1000) * 300 + item[1:])
    (row,) = with_contamination(
        documents(spark, [(1, text)]), benchmark(spark, [(5, " ".join(item), None)])
    ).collect()
    assert (row.n_words, row.n_hit, row.spans[0].end) == (300_011, 11, len(text))


def test_handles_duplicates_null_keys_column_collisions_and_empty_input(spark):
    df = documents(spark, [(None, "no id")] * 2).withColumns(
        {"spans": lit(1), "id": lit("kept")}
    )
    assert (
        with_contamination(df, benchmark(spark, BENCHMARK_ITEMS))
        .select("id", "n_hit")
        .collect()
        == [("kept", 2)] * 2
    )
    assert (
        with_contamination(df, benchmark(spark, []))
        .select("n_words", "n_hit")
        .collect()
        == [(2, 0)] * 2
    )
    assert (
        with_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
