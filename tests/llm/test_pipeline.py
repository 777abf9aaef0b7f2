"""End-to-end tests that run the corpus pipeline stages in order."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from spokeflow.llm.recipe import read_table
from spokeflow.sinks.scratch import materialize
from tests.llm.corpus import replace_random_words, generate_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "document",
    "kept_text",
    "n_dropped",
    "n_hit",
    "spans",
    "tail_probability",
    "class_id",
    "length",
    "a.b",
)


def write_corpus(spark, corpus_dir, texts, labels=(), benchmark_items=()):
    tables = {
        "documents": (
            [
                (doc_id, text, None, None, text and len(text) or None)
                for doc_id, text in texts
            ],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark_items, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def collect_stage_results(spark, corpus_dir):
    """Return each stage's rows, asserting that stages before packing preserve all columns, even conflicting ones."""
    docs_df = read_table(spark, corpus_dir, "documents").withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
    expected_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        results.append(docs_df.collect())
    assert all(row[5:] == CONFLICTING_COLUMNS for rows in results[:-1] for row in rows)
    return results


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {
        doc_id: (" " if doc_id < 20 else "### ").join(generate_words(doc_id, 200))
        for doc_id in range(30)
    }
    benchmark_text = " ".join(generate_words(100, 15))
    footer = "\nthe same footer"
    texts |= {1: texts[1] + footer, 2: texts[2] + footer}
    texts |= {
        4: " ".join(replace_random_words(generate_words(3, 200), 1, 1)),
        5: f"{texts[5]} {benchmark_text}",
    }
    labels = [(doc_id, int(doc_id < 20), 0) for doc_id in range(6, 27)]
    corpus_dir = write_corpus(
        spark, tmp_path, texts.items(), labels, [(1, benchmark_text)]
    )

    results = collect_stage_results(spark, corpus_dir)
    clean_ids = set(range(20))
    ids_by_stage = [{row.doc_id for row in rows} for rows in results]
    assert ids_by_stage == [
        clean_ids,
        clean_ids,
        clean_ids - {4},
        clean_ids - {4, 5},
        clean_ids - {4, 5},
    ]
    changed_texts = {
        row.doc_id: row.text for row in results[1] if row.text != texts[row.doc_id]
    }
    assert changed_texts == {2: texts[2].removesuffix(footer)}
    assert all(row.n_chars == len(row.text) for row in results[1])
    assert {row[:6] for row in corpus_pipeline.run(spark, corpus_dir).collect()} == {
        row[:6] for row in results[-1]
    }


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    *[(3, "a repeated row")] * 2,
    (None, "no key"),
    (4, "long " * 300_000),
]


@pytest.mark.parametrize(
    ("texts", "survivors"),
    [([], []), (EDGE_CASE_ROWS, [1, 3, None, 4])],
    ids=["no rows", "odd rows"],
)
def test_pipeline_runs_without_labels_or_benchmark_items(
    spark, tmp_path, texts, survivors
):
    filtered, line_deduped, doc_deduped, decontaminated, packed = collect_stage_results(
        spark, write_corpus(spark, tmp_path, texts)
    )
    assert (
        Counter(row[:2] for row in filtered)
        == Counter(row[:2] for row in line_deduped)
        == Counter(texts)
    )
    assert (
        Counter(row.doc_id for row in doc_deduped)
        == Counter(row.doc_id for row in decontaminated)
        == Counter(survivors)
    )
    assert {row.doc_id for row in packed} == set(survivors)
