"""Tests for language identification."""

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from spokeflow.llm import queries
from spokeflow.llm.languages import fit_language_model, with_language
from spokeflow.llm.recipe import read_table
from tests.llm.corpus import documents, generate_random_strings

# Two synthetic languages; the first uses two scripts.
ALPHABETS = [("aa", "abcde  "), ("aa", "αβγδε  "), ("bb", "vwxyz  ")]


def make_examples_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


def test_held_out_accuracy_without_label_leakage(spark, medium, tmp_path):
    corpus_df = read_table(spark, medium, "documents")
    masked_label = when(
        crc32(col("doc_id").cast("string")) % 3 != 1, col("lang")
    ).otherwise("leaked")
    corpus_df.withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = (
        queries.document_languages(spark, str(tmp_path))
        .join(corpus_df, "doc_id")
        .drop("text")
        .collect()
    )
    held_out = [row for row in report if row.held_out]
    assert len(report) == corpus_df.count() and all(
        0 <= row.score <= 1 for row in report
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.05


def test_handles_multiple_scripts_unknown_language_and_edge_case_rows(spark):
    rows = [
        (lang, text)
        for lang, letters in ALPHABETS
        for text in generate_random_strings(1, letters, 60, 400)
        if len(text) > 100
    ]
    rows += [(None, "ignored"), ("cc", None), ("cc", "123"), *[rows[0]] * 300]
    model = fit_language_model(make_examples_df(spark, rows), sample_rows=70)
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("aa") > 1

    alphabets = ("ABCDE  ", "αβγδε  ", "vwxyz  ", "жщюяф ")
    aa_latin, aa_greek, bb_latin, unknown = (
        " ".join(generate_random_strings(2, letters, 10)) for letters in alphabets
    )
    cases = {
        aa_latin: ("aa", False),
        aa_greek: ("aa", False),
        bb_latin * 10_000: ("bb", False),
        None: ("und", True),
    }
    cases |= {"": ("und", True), "12 ?! ² 🙂\x00": ("und", True)}
    df = documents(
        spark, ((None, text) for text in [unknown, *cases, *cases])
    ).withColumn("score", lit("old"))
    unknown_row, *case_rows = with_language(df, model).collect()
    assert unknown_row.rejected and unknown_row.lang_pred in model.languages
    assert [(row.lang_pred, row.rejected) for row in case_rows] == [*cases.values()] * 2
    assert with_language(documents(spark, []), model).collect() == []


def test_handles_ties_empty_training_set_and_too_many_languages(spark):
    def fit_and_predict(rows):
        model = fit_language_model(make_examples_df(spark, rows))
        return with_language(documents(spark, [(1, "same")]), model).first().lang_pred

    assert fit_and_predict([("zz", "same"), ("aa", "same")]) == "aa"
    assert fit_and_predict([]) == "und"
    with pytest.raises(ValueError, match="more than 1000"):
        fit_and_predict([(str(index), "text") for index in range(1001)])
