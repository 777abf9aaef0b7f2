"""Queries that run each corpus operator, with production parameters, on a full table from a folder of Parquet tables.

The results are compact reports: texts, spans and token ids are summarised as counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from spokeflow.llm.decontamination import with_contamination
from spokeflow.llm.embedding_duplicates import find_embedding_components
from spokeflow.llm.languages import fit_language_model, with_language
from spokeflow.llm.near_duplicates import find_near_duplicate_classes
from spokeflow.llm.packing import pack_pieces
from spokeflow.llm.personal_data import with_personal_data
from spokeflow.llm.quality import is_selected
from spokeflow.llm.recipe import (
    SEQUENCE_TOKENS,
    grade_documents,
    read_table,
    build_training_pieces,
)
from spokeflow.llm.repeated_lines import without_repeated_lines
from spokeflow.llm.repeated_passages import without_repeated_passages
from spokeflow.llm.segments import resolve_tokenizer_path
from spokeflow.llm.token_counts import with_token_counts

_CONTEXT_TOKENS = 4096
_BASE_KINDS = ("email", "ip", "card", "phone")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class (similarity 0.8 on five-word shingles) and whether it is kept."""
    classes = find_near_duplicate_classes(read_table(spark, folder, "documents"))
    return classes.withColumn("kept", col("doc_id") == col("class_id"))


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's token id checksum and its position in a packed 2,048-token sequence."""
    pieces = build_training_pieces(
        read_table(spark, folder, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    contamination = with_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's links at cosine similarity 0.9, its connected component, and whether it is kept."""
    components = find_embedding_components(read_table(spark, folder, "embeddings"))
    return components.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade (0 toxic, 1 junk, 2 clean), probability of being clean, and `kept` flag."""
    graded = grade_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    return graded.select(
        "doc_id", "expected_grade", "tail_probability", is_selected().alias("kept")
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return with_token_counts(read_table(spark, folder, "documents"), model_path).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > _CONTEXT_TOKENS).alias("over_limit"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans of each document, with counts and a digest of its email, IP, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*_BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = with_language(
        documents, fit_language_model(documents.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines that duplicate an earlier document, and return a digest of the remaining text."""
    deduplicated = without_repeated_lines(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's characters in repeated and removed passages, and return a digest of the remaining text.

    A repeated passage is removed if it also occurs in an earlier document.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return aggregate(
            spans_col,
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )

    return without_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_chunks",
        (size("repeated_spans") > 0).alias("has_repeat"),
        sum_span_lengths("repeated_spans").alias("n_repeated_chars"),
        sum_span_lengths("removed_spans").alias("n_removed_chars"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )
