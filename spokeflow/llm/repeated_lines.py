"""Cross-document line deduplication with built-in Spark functions, for boilerplate such as menus and licence notices.

Lines are counted by a 128-bit digest to avoid shuffling text. The positions to drop are then collected per
document, and each text is reassembled from its remaining lines.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    sequence,
    sha2,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from spokeflow.llm.columns import (
    evaluate_once,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from spokeflow.llm.groups import join_summaries, join_verdicts, aggregate_salts
from spokeflow.operators.hot_keys import HotKeys
from spokeflow.sinks.scratch import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_repeated_lines(
    documents: DataFrame,
    *,
    min_documents: int = 2,
    min_chars: int = 10,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Deduplicate lines across documents, adding `kept_text`, `n_lines` (the original count) and `n_dropped`.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line
    of at least `min_chars` code points that appears in at least `min_documents` documents is kept only in the document
    with the smallest key, which retains all its occurrences.

    Null or empty text counts as one empty line, and long text is never truncated. Rows with the same key count as
    one document, but all are returned. Rows with a null key are not counted and keep their lines. Empty input gives
    empty output. Existing columns with the three output names are overwritten; all others pass through unchanged.
    """
    # The text hash distinguishes rows with the same key, where the same position can refer to different lines.
    row_key = struct(col(key).alias("id"), xxhash64(text).alias("version"))
    lines = materialize(
        _line_digests(
            documents.select(row_key.alias("row"), _split_lines(text).alias("lines")),
            min_chars,
        )
    )
    salt_key = struct("row", "split")
    line_stats = lines.groupBy("digest").agg(
        count_distinct("row.id").alias("documents"),
        F.min("row.id").alias("keeper"),
        aggregate_salts(salt_key),
    )
    repeated_lines = join_summaries(
        lines, line_stats.filter(col("documents") >= min_documents), "digest", salt_key
    )

    row_col = temp_column_name()
    dropped_col = temp_column_name()
    duplicates = repeated_lines.filter(col("row.id") != col("keeper"))
    drops_by_row = duplicates.groupBy(col("row").alias(row_col)).agg(
        collect_set("position").alias(dropped_col)
    )
    positions = coalesce(dropped_col, array())
    joined = join_verdicts(
        documents,
        drops_by_row,
        {row_col: row_key},
        col(row_col).id,
        HotKeys.measure(documents, key),
    )
    return with_struct_fields(
        joined,
        evaluate_once(
            _split_lines(text), lambda doc_lines: _reassemble_text(doc_lines, positions)
        ),
    ).drop(dropped_col)


def _split_lines(text: str) -> Column:
    return split(text_or_empty(text), "\n")


def _line_digests(documents: DataFrame, min_chars: int) -> DataFrame:
    """The `split` that a line was read in tells apart the copies of a repeated row."""
    exploded = documents.filter(col("row.id").isNotNull()).select(
        "row", posexplode_outer("lines")
    )
    line = btrim("col", lit(_WHITE_SPACE))
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = octet_length("col") == length("col")
    lowercased = when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    digest = unhex(substring(sha2(lowercased, 256), 1, 32))
    eligible_lines = exploded.filter(length(line) >= min_chars).withColumn(
        "split", spark_partition_id()
    )
    return eligible_lines.select(
        "row", "split", col("pos").alias("position"), digest.alias("digest")
    )


def _reassemble_text(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    return struct(
        size(lines).cast("long").alias("n_lines"),
        size(dropped_positions).cast("long").alias("n_dropped"),
        array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        ).alias("kept_text"),
    )
