"""Tests for the ordinal quality classifier."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, lit

from spokeflow.llm import queries
from spokeflow.llm.ordinal import SparseRows, fit_cumulative_link, log_count_ratios
from spokeflow.llm.quality import fit_quality_model, is_selected, with_quality
from spokeflow.llm.recipe import CLEAN, JUNK, TOXIC, labels_to_ratings, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words


def make_grades_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int").coalesce(1)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.5, 0.0, 2.0])
    values = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = SparseRows(
        np.tile(np.arange(3), len(values)),
        values.ravel(),
        np.arange(len(values) + 1) * 3,
    )
    np.testing.assert_allclose(
        fit_cumulative_link(features, levels, 3, 0.01), [weights, thresholds], atol=0.07
    )


def test_model_ranks_and_selects_held_out_documents(spark, medium):
    corpus_df = read_table(spark, medium, "documents")
    grades_df = labels_to_ratings(read_table(spark, medium, "labels"))
    model = fit_quality_model(corpus_df, grades_df.filter("doc_id % 3 != 0"))
    held_out_df = with_quality(corpus_df, model, CLEAN).join(
        grades_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    grade_stats_df = held_out_df.groupBy("grade").agg(
        avg("expected_grade"), avg(is_selected().cast("int"))
    )
    _, mean_predictions, selection_rates = zip(*sorted(grade_stats_df.collect()))
    assert (
        mean_predictions[TOXIC] < 0.5 < mean_predictions[JUNK] < mean_predictions[CLEAN]
    )
    assert (
        selection_rates[JUNK] == 0
        and selection_rates[TOXIC] < 0.15
        and selection_rates[CLEAN] > 0.97
    )


def test_toxic_label_overrides_quality_label(spark):
    flags = [
        (1, 1),
        (0, 1),
        (None, 1),
        (0, 0),
        (0, None),
        (1, 0),
        (1, None),
        (None, 0),
        (None, None),
    ]
    labels_df = spark.createDataFrame(
        [(0, *pair) for pair in flags], "doc_id long, quality int, toxic int"
    )
    assert [row.grade for row in labels_to_ratings(labels_df).collect()] == [
        *[TOXIC] * 3,
        JUNK,
        JUNK,
        CLEAN,
        CLEAN,
        None,
        None,
    ]


def test_log_count_ratio_is_nonzero_when_feature_frequency_differs_by_level():
    features = SparseRows(
        np.array([0, 1, 0, 1, 2, 0, 2, 0]), np.ones(8), np.array([0, 2, 5, 7, 8])
    )
    np.testing.assert_allclose(
        log_count_ratios(features, np.array([0, 0, 1, 1]), 4), [0, np.log(3), 0, 0]
    )


def test_report_covers_every_document(spark, small):
    report = queries.quality_grades(spark, small).collect()
    assert len(report) == read_table(spark, small, "documents").count()
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade + 1e-9 <= 2 + 1e-6
        for row in report
    )


def test_handles_edge_case_rows_and_arbitrary_grade_scales(spark):
    examples = [
        (doc_id, (" " if doc_id % 2 else "!!! ").join(generate_words(doc_id, 50)))
        for doc_id in range(40)
    ]
    grades = [
        *((doc_id, 50 if doc_id % 2 else 10) for doc_id in range(40)),
        (0, 50),
        (1, None),
        (None, 30),
        (999, 30),
    ]
    train_df = documents(spark, [*examples, *examples[:5], (None, "x")])
    model = fit_quality_model(train_df, make_grades_df(spark, grades), sample_rows=30)
    assert model.grades == (10, 50)
    texts = [
        " ".join(generate_words(50, 2000) * 100),
        "!!! ".join(generate_words(51, 200_000)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    test_df = documents(spark, ((None, text) for text in texts)).withColumn(
        "expected_grade", lit("old")
    )
    predictions = [
        row.expected_grade
        for row in with_quality(test_df, model, 50).drop("text").collect()
    ]
    assert predictions[0] > 30 > predictions[1] and predictions[2] == predictions[3]
    assert (
        predictions[2 : 2 + len(EDGE_CASE_TEXTS)]
        == predictions[2 + len(EDGE_CASE_TEXTS) :]
    )
    assert with_quality(documents(spark, []), model, 50).collect() == []


@pytest.mark.parametrize(
    ("grades", "verdict"),
    [([], (None, None, True)), ([(1, 2)], (2, 1, True)), ([(1, 1)], (1, 0, False))],
)
def test_handles_fewer_than_two_grades(spark, grades, verdict):
    docs_df = documents(spark, [(1, "some text")])
    scored_df = with_quality(
        docs_df, fit_quality_model(docs_df, make_grades_df(spark, grades)), 2
    )
    assert scored_df.select(
        "expected_grade", "tail_probability", is_selected()
    ).collect() == [verdict]
