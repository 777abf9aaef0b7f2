"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. Its output is
materialized in the shared checkpoint directory, so losing an executor never recomputes an earlier stage.
See each stage's operator for how it handles null or empty text, duplicate rows and empty tables. Extra columns pass
through the first four stages unchanged, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from spokeflow.llm.decontamination import with_contamination
from spokeflow.llm.near_duplicates import drop_near_duplicates
from spokeflow.llm.packing import pack_pieces
from spokeflow.llm.quality import is_selected
from spokeflow.llm.recipe import (
    SEQUENCE_TOKENS,
    grade_documents,
    read_table,
    build_training_pieces,
)
from spokeflow.llm.repeated_lines import without_repeated_lines
from spokeflow.sinks.scratch import materialize


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely junk or toxic than clean. Keep all if there are no labels."""
    return (
        grade_documents(_wrap_documents(docs), read_table(spark, sf_dir, "labels"))
        .filter(is_selected())
        .select("document.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document.

    No documents are dropped, and those without duplicate lines are unchanged.
    """
    deduped_doc = col("document").withField("text", col("kept_text"))
    deduped_doc = deduped_doc.withField(
        "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
    )
    document = when(col("n_dropped") > 0, deduped_doc).otherwise(col("document"))
    return (
        without_repeated_lines(_wrap_documents(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    contamination = with_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.filter(col("n_hit") == 0).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in the packed sequences.

    Use `assemble_sequences` to concatenate the pieces into training rows.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a `document` struct so operators cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("document"))
