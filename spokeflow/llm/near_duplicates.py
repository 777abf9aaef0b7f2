"""Near-duplicate document clustering on weighted word shingles, using ProbMinHash, LSH banding and exact verification.

1. Deduplicate documents with identical shingles, keeping the smallest id as the representative.
2. Split signatures into bands. Documents that match on a band share a bucket.
3. Verify each bucket member against the bucket's pivot, its most central member. This takes a few comparisons per
   document regardless of cluster size, and usually connects the whole cluster.
4. Split buckets that still span multiple classes into tiles of bounded size. Each tile compares signatures across
   classes, and the resulting candidates are verified together.

Bucket sizes are not capped, and candidate pairs are never materialized as rows. Every edge is verified on full texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from spokeflow import settings
from spokeflow.llm.columns import temp_column_name, text_or_empty
from spokeflow.llm.components import find_connected_components
from spokeflow.llm.groups import SALTS_COLUMN, join_summaries, aggregate_salts
from spokeflow.llm.probminhash import (
    Bag,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    weighted_shingles,
)
from spokeflow.llm.texts import Texts, map_texts, iter_text_blocks
from spokeflow.sinks.scratch import materialize

# Margin in standard deviations. A pair at the threshold is underestimated by this much about once in 100,000 times.
_ESTIMATE_MARGIN = 4.5
_ROUNDING_TOLERANCE = 1e-9
# Block sizes are measured in shingles, and each document counts as at least this many.
_MIN_DOCUMENT_LOAD = 2048
# A comparison job checks its `is_row` documents against its `is_column` documents.
_JOB_COLUMNS = ("job", "id", "class_id", "is_row", "is_column")
_DOCUMENTS_PER_FILE = 200_000
# Larger text blocks amortize the fixed cost of each ProbMinHash sampling round.
_SKETCH_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With 32 bands of 5 positions, a pair with similarity 0.8 shares no bucket with probability 3e-6. `block_documents`
    is the approximate number of documents per tile side (fewer for long documents); it does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_places: int = 5
    block_documents: int = 512

    @property
    def places(self) -> int:
        return self.bands * self.band_places

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching signature positions for a pair in a tile to be verified."""
        expected = self.places * self.threshold
        return expected - _ESTIMATE_MARGIN * math.sqrt(expected * (1 - self.threshold))

    def blocks_for(self, load: Column) -> Column:
        return ceil(load / (self.block_documents * _MIN_DOCUMENT_LOAD))


def find_near_duplicate_classes(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per integer key with `class_id`, the smallest key in its connected component of near duplicates.

    Texts are compared in full, ignoring case and ASCII punctuation, and the threshold is inclusive. A text without
    words only matches the same text, and null is treated as empty. If multiple rows share a key, one text is chosen
    deterministically. Rows with a null key are dropped, other columns are ignored, and empty input produces empty
    output.
    """
    texts = documents.select(
        col(key).cast("long").alias("id"),
        xxhash64(text).alias("version"),
        lower(text_or_empty(text)).alias("text"),
    ).filter(col("id").isNotNull())
    sketches = materialize(_compute_sketches(texts, config))
    num_rows, num_keys = sketches.agg(count("*"), count_distinct("id")).first()
    if num_keys < num_rows:
        sketches = materialize(_deduplicate_by_key(sketches, "id", "version"))
    unique_sketches = sketches.groupBy("digest", "signature", "load").agg(
        F.min("id").alias("id")
    )

    # Few documents collide, so coalesce to avoid the overhead of one small file per shuffle partition.
    num_files = max(
        num_keys // _DOCUMENTS_PER_FILE,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    members = materialize(
        _find_bucket_members(unique_sketches, config).coalesce(num_files)
    )
    # The id set grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    colliding_texts = texts.join(
        members.select("id").distinct().hint("shuffle_hash"), "id", "left_semi"
    )
    candidate_texts = materialize(
        _deduplicate_by_key(colliding_texts, "id", "version").drop("version")
    )
    classes = find_connected_components(
        _verify_candidates(_build_pivot_jobs(members, config), candidate_texts, config),
        num_keys,
    )
    tile_jobs = _filter_candidate_members(
        _assign_tiles(members.drop("standing"), classes, sketches, config), config
    )
    classes = find_connected_components(
        classes.union(_verify_candidates(tile_jobs, candidate_texts, config)), num_keys
    )

    digest_classes = (
        sketches.groupBy("digest")
        .agg(F.min("id").alias("node"), aggregate_salts("id"))
        .join(classes, "node", "left")
    )
    classified = join_summaries(
        sketches.select("id", "digest"), digest_classes, "digest", "id"
    )
    return classified.select(
        col("id").alias(key), coalesce("parent", "node").alias("class_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the smallest key in each class from `find_near_duplicate_classes`, preserving all columns.

    Rows with a null key belong to no class and are always kept.
    """
    join_key = temp_column_name()
    classes = find_near_duplicate_classes(
        documents.select(col(key).alias(join_key), text),
        config,
        key=join_key,
        text=text,
    )
    canonical_keys = classes.filter(col(join_key) == col("class_id")).select(join_key)
    deduplicated = _deduplicate_by_key(
        documents.filter(col(key).isNotNull()), key, xxhash64(text)
    )
    return deduplicated.join(
        canonical_keys, col(key) == col(join_key), "left_semi"
    ).union(documents.filter(col(key).isNull()))


def _deduplicate_by_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Keep the first row per key. Spark also applies this limit before the shuffle, so hot keys do not cause skew."""
    rank_col = temp_column_name()
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's weighted shingle `digest`, `signature` (null without shingles) and `load` for block sizing."""

    def sketch_block(block: Texts) -> list[tuple]:
        bags = weighted_shingles(block, config.shingle_words)
        rows = []
        for row, signature in enumerate(compute_signatures(bags, config.places)):
            keys, counts = bags[row]
            digest = xxh3_128_digest(
                keys.tobytes() + counts.tobytes() or block[row].tobytes()
            )
            rows.append(
                (
                    digest,
                    signature.tobytes() if len(keys) else None,
                    max(len(keys), _MIN_DOCUMENT_LOAD),
                )
            )
        return rows

    schema = "struct<digest: binary, signature: binary, load: long>"
    sketch = map_texts(sketch_block, schema, "text", block_bytes=_SKETCH_BLOCK_BYTES)
    return texts.select("id", "version", sketch.alias("sketch")).select(
        "id", "version", "sketch.*"
    )


def _find_bucket_members(
    unique_sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members of LSH buckets with multiple documents, each with a `standing` for pivot selection.

    Members rank by the total size of their buckets. Among variants of a text, the closest to it ranks highest.
    """
    band_bytes = 2 * config.band_places
    bands = (
        substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(config.bands)
    )
    buckets = array(*(xxhash64(lit(band), values) for band, values in enumerate(bands)))
    entries = unique_sketches.dropna(subset="signature").select(
        "id", "load", posexplode(buckets).alias("band", "bucket")
    )
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), aggregate_salts("id"))
        .filter("size > 1")
    )

    window = Window.partitionBy("id")
    pivot_priority = struct(
        F.sum("size").over(window).alias("centrality"),
        "id",
        (F.max("size").over(window) * col("load")).alias("load"),
    )
    return (
        join_summaries(entries, bucket_sizes, "bucket", "id")
        .withColumn("standing", pivot_priority)
        .drop("size")
    )


def _build_pivot_jobs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build jobs comparing members with their bucket's pivot (highest `standing`). Hot pivots are split across jobs."""
    pivots = members.groupBy("bucket").agg(
        F.max("standing").alias("pivot"), aggregate_salts("id")
    )
    job_id = xxhash64(
        "pivot.id", pmod(xxhash64("id"), config.blocks_for(col("pivot.load")))
    )
    non_pivots = join_summaries(members, pivots, "bucket", "id").filter(
        col("id") != col("pivot.id")
    )
    job_members = non_pivots.select(
        job_id.alias("job"), posexplode(array("pivot.id", "id")).alias("side", "id")
    ).distinct()
    return job_members.selectExpr(
        "job", "id", "id AS class_id", "side = 0 AS is_row", "side = 1 AS is_column"
    )


def _assign_tiles(
    members: DataFrame,
    classes: DataFrame,
    sketches: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Replicate the members of multi-class buckets to every tile in which they must be compared.

    A bucket's largest class gets its own blocks, which are only paired with the blocks of the minority classes. A few
    minority members in a huge bucket therefore cost one comparison each per bucket member.
    """
    labelled = members.join(classes.withColumnRenamed("node", "id"), "id", "left")
    labelled = labelled.withColumn("class_id", coalesce("parent", "id")).drop("parent")
    class_loads = labelled.groupBy("bucket", "class_id").agg(
        F.sum("load").alias("load"), aggregate_salts("id")
    )
    layouts = class_loads.groupBy("bucket").agg(
        F.max(struct("load", "class_id")).class_id.alias("largest"),
        config.blocks_for(F.max("load")).alias("largest_blocks"),
        config.blocks_for(F.sum("load") - F.max("load")).alias("stray_blocks"),
        bit_or(SALTS_COLUMN).alias(SALTS_COLUMN),
    )
    multi_class_members = join_summaries(
        labelled, layouts.filter("stray_blocks > 0"), "bucket", "id"
    )

    is_minority = col("class_id") != col("largest")
    minority_blocks = col("stray_blocks")
    largest_blocks = col("largest_blocks")
    block = when(is_minority, pmod(F.hash("id"), minority_blocks)).otherwise(
        minority_blocks + pmod(F.hash("id"), largest_blocks)
    )
    paired_blocks = sequence(
        lit(0).cast("long"),
        when(is_minority, minority_blocks + largest_blocks).otherwise(minority_blocks)
        - 1,
    )
    block_members = multi_class_members.join(
        sketches.select("id", "signature"), "id"
    ).withColumn("block", block)
    return block_members.withColumn("facing", explode(paired_blocks)).select(
        xxhash64("bucket", least("block", "facing"), greatest("block", "facing")).alias(
            "job"
        ),
        "id",
        "class_id",
        (col("block") <= col("facing")).alias("is_row"),
        (col("block") >= col("facing")).alias("is_column"),
        "band",
        "signature",
    )


def _filter_candidate_members(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep tile members with a similar signature in another class. A pair only counts in its first matching band."""

    def compare_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for entry in zip(*batch.to_pydict().values(), strict=True)
        )
        for _, tile in groupby(entries, itemgetter(0)):
            *job_columns, (band, *_), signature_bytes = zip(*tile, strict=True)
            _, ids, class_ids, is_row, is_column = job_columns = list(
                map(np.array, job_columns)
            )
            signatures = np.frombuffer(b"".join(signature_bytes), "<u2").reshape(
                len(ids), config.bands, -1
            )
            is_candidate = np.zeros(len(ids), bool)
            for row in np.flatnonzero(is_row):
                other_indices = np.flatnonzero(
                    is_column & (class_ids != class_ids[row])
                )
                matches = signatures[other_indices] == signatures[row]
                is_similar = matches.sum(axis=(1, 2)) >= config.least_agreement
                neighbors = other_indices[is_similar][
                    matches[is_similar].all(axis=2).argmax(axis=1) == band
                ]
                is_candidate[neighbors] = True
                is_candidate[row] |= len(neighbors) > 0
            if is_candidate.any():
                yield pa.record_batch(
                    [column[is_candidate] for column in job_columns], list(_JOB_COLUMNS)
                )

    return _partition_by_job(tiles).mapInArrow(
        compare_signatures, tiles.select(*_JOB_COLUMNS).schema
    )


def _verify_candidates(
    jobs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough edges between classes to connect every pair in a job whose exact similarity meets the threshold."""

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for rows, block in iter_text_blocks(batch["text"]):
                bags = weighted_shingles(block, config.shingle_words)
                job_columns = batch[rows].select(_JOB_COLUMNS).to_pydict().values()
                yield from zip(
                    *job_columns, (bags[row] for row in range(len(bags))), strict=True
                )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, job in groupby(iter_shingled_rows(batches), itemgetter(0)):
            _, _, class_ids, is_row, is_column, bags = zip(*job, strict=True)
            sides = (
                list(compress(zip(class_ids, bags), mask))
                for mask in (is_row, is_column)
            )
            if edges := list(_find_spanning_links(*sides, config.threshold)):
                yield pa.record_batch(
                    list(np.array(edges, np.int64).T), ["one", "other"]
                )

    return _partition_by_job(jobs.join(texts, "id")).mapInArrow(
        verify_batches, "one long, other long"
    )


def _find_spanning_links(
    rows: list[tuple[int, Bag]], columns: list[tuple[int, Bag]], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield verified edges, skipping pairs that are already connected or whose upper bound is below the threshold."""
    components = {class_id: {class_id} for class_id, _ in rows + columns}
    upper_bounds = similarity_upper_bounds(
        [bag for _, bag in rows], [bag for _, bag in columns]
    )
    for row, column in np.argwhere(upper_bounds >= threshold).tolist():
        (left_id, left_bag), (right_id, right_bag) = rows[row], columns[column]
        if (
            right_id not in components[left_id]
            and probability_jaccard(left_bag, right_bag)
            >= threshold - _ROUNDING_TOLERANCE
        ):
            smaller, larger = sorted(
                (components[left_id], components[right_id]), key=len
            )
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
            yield left_id, right_id


def _partition_by_job(df: DataFrame) -> DataFrame:
    """Repartition by job and sort within partitions, so that task retries produce the same edges.

    The partition count is fixed because even small partitions can be compute-intensive.
    """
    return df.repartition(
        settings.shuffle_partitions(df.sparkSession), "job"
    ).sortWithinPartitions("job", "id")
