"""Settings and helpers shared by the queries and the pipeline. A corpus folder contains these tables:

- `documents`: doc_id, text, lang, source, n_chars
- `labels`: doc_id, quality (0 or 1) and toxic (0 or 1), for a subset of the documents
- `benchmark`: item_id, text
- `embeddings`: vec_id, embedding
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from spokeflow.llm.pieces import tokenize_into_pieces
from spokeflow.llm.quality import fit_quality_model, with_quality
from spokeflow.llm.segments import resolve_tokenizer_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOXIC, JUNK, CLEAN = 0, 1, 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Combine the `quality` and `toxic` flags into an ordinal `grade`. Toxic text is harmful, so it ranks below junk.

    Unknown toxicity is treated as non-toxic. Unknown quality gives a null grade unless the text is toxic.
    """
    non_toxic_grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, CLEAN)
    return labels.select(
        "doc_id",
        when(col("toxic") == 1, TOXIC).otherwise(non_toxic_grade).alias("grade"),
    )


def grade_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade all documents with a model fitted on the labelled ones. `tail_probability` is P(clean)."""
    return with_quality(
        documents, fit_quality_model(documents, labels_to_ratings(labels)), CLEAN
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of byte-level BPE token ids, and add each piece's checksum as `ids_crc32`."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).withColumn("ids_crc32", crc32("ids"))
