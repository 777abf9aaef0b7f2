"""Tests for line-level deduplication across documents."""

from collections import Counter

from pyspark.sql.functions import lit

from spokeflow.llm import queries
from spokeflow.llm.repeated_lines import without_repeated_lines
from tests.llm.corpus import assert_matches_sql, documents


def run_line_dedup(spark, rows, **options):
    result_df = without_repeated_lines(documents(spark, rows), **options)
    return Counter(
        map(
            tuple,
            result_df.select("doc_id", "n_lines", "n_dropped", "kept_text").collect(),
        )
    )


def test_report_matches_sql_definition(spark, medium):
    assert_matches_sql(spark, queries.line_dedup, medium)


def test_deduplicates_lines_in_edge_case_rows(spark):
    cases = [
        ((1, "Share this page\nshare this page\nshort\nÉté à la plage"), (4, 0, None)),
        (
            (2, "own\n \tSHARE THIS PAGE\r\nshort\nété à la plage\n"),
            (5, 1, "own\nshort\nété à la plage\n"),
        ),
        ((3, "share this page"), (1, 1, "")),
        ((3, "share this page"), (1, 1, "")),
        ((3, "same key, other text\nshare this page"), (2, 1, "same key, other text")),
        (
            (4, "\u00a0share this page\nonly here, twice\nonly here, twice"),
            (3, 0, None),
        ),
        ((5, "ééééééééé\n🙂🙂🙂🙂🙂🙂🙂🙂🙂🙂"), (2, 0, None)),
        ((6, "ééééééééé\n🙂🙂🙂🙂🙂🙂🙂🙂🙂🙂"), (2, 1, "ééééééééé")),
        ((7, None), (1, 0, "")),
        ((8, ""), (1, 0, "")),
        ((None, "share this page"), (1, 0, None)),
    ]
    expected = [
        (doc_id, n_lines, n_dropped, text if kept_text is None else kept_text)
        for (doc_id, text), (n_lines, n_dropped, kept_text) in cases
    ]
    assert run_line_dedup(spark, [row for row, _ in cases]) == Counter(expected)


def test_threshold_counts_distinct_documents_not_rows(spark):
    rows = [
        (1, "in two documents\nin three documents"),
        *[(2, "in two documents\nin three documents")] * 2,
    ]
    result = run_line_dedup(spark, [*rows, (3, "in three documents")], min_documents=3)
    assert result == {
        (1, 2, 0, rows[0][1]): 1,
        (2, 2, 1, "in two documents"): 2,
        (3, 1, 1, ""): 1,
    }


def test_handles_very_long_text(spark):
    lines = [f"this is line {i}" for i in range(100_000)]
    result = run_line_dedup(spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))])
    assert (2, 100_000, 50_000, "\n".join(lines[1::2])) in result


def test_handles_column_conflicts_and_empty_input(spark):
    conflicting_columns = {
        name: lit(name)
        for name in ("row", "digest", "position", "col", "_salt", "n_lines")
    }
    (row,) = without_repeated_lines(
        documents(spark, [(1, "a single line")]).withColumns(conflicting_columns)
    ).collect()
    assert row == (
        1,
        "a single line",
        "row",
        "digest",
        "position",
        "col",
        "_salt",
        1,
        0,
        "a single line",
    )
    assert not run_line_dedup(spark, [])
