"""Group embeddings by cosine similarity using an exact epsilon grid order join.

1. Identical vectors are deduplicated and counted.
2. The distinct vectors are sorted by grid cell on the leading principal axes and split into blocks of bounded size.
3. Block intervals are paired top-down, starting from the whole sequence. A pair whose bounding boxes are further
   apart than the distance threshold is pruned, along with all pairs of its subintervals.
4. Each remaining block pair is processed as one group in a task, which recurses in the same way. It returns link
   counts and a spanning forest, so the output stays linear even if a third of all vectors are close together.

Pruning depends on the data: vectors without dominant directions fall into adjacent cells on every axis, in which
case nearly all block pairs are compared.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from spokeflow import settings
from spokeflow.llm.components import find_connected_components
from spokeflow.llm.grid_order import (
    Grid,
    IntervalJoin,
    cosine_to_distance,
    to_unit_vectors,
)
from spokeflow.llm.groups import SALTS_COLUMN, join_summaries, aggregate_salts
from spokeflow.llm.texts import lengths_to_bounds
from spokeflow.operators.rows import empty_dataframe
from spokeflow.sinks.scratch import materialize

_PARTS_PER_INTERVAL = 16
_PAIRS_PER_CORE = 4
# `monotonically_increasing_id` stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33
_LINK_RESULT_SCHEMA = "id long, n_links long, root long"


def find_embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    *,
    grid_axes: int = 8,
    block_values: int = 1 << 21,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each row's integer key, link count `n_links` and `component_id`, its connected component's smallest key.

    Two rows are linked if their double-precision cosine similarity is greater than or equal to `min_cosine`.
    `grid_axes` and `block_values` (the maximum number of vector elements per block) affect performance but not the
    result. A task holds two blocks.

    A vector has no links if it is null, empty or zero, or contains a null or non-finite element. A row with a null
    key has no links and a null `component_id`. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other and all returned. Empty input produces empty output, and other columns are ignored.
    """
    is_valid = col(key).isNotNull() & _is_finite_nonzero(col(vector))
    df = embeddings.select(
        col(key).cast("long").alias("id"), when(is_valid, col(vector)).alias("vector")
    )
    digest = when(
        col("vector").isNotNull(),
        struct(xxhash64("vector"), xxhash64(lit(1), "vector")),
    )
    df = df.withColumn("digest", digest)
    by_vector = df.dropna().groupBy("digest", "vector")
    deduped = materialize(
        by_vector.agg(
            F.min("id").alias("node"), count("*").alias("copies"), aggregate_salts("id")
        )
    )

    links = [empty_dataframe(embeddings.sparkSession, _LINK_RESULT_SCHEMA)]
    counts_by_dim = dict(deduped.groupBy(size("vector")).count().collect())
    for dim, n_vectors in counts_by_dim.items():
        vectors = deduped.filter(size("vector") == dim).select(
            col("node").alias("id"), "copies", "vector"
        )
        grid = _fit_pca_grid(vectors, dim, grid_axes, min_cosine)
        blocks, n_blocks = _assign_blocks(
            vectors,
            grid,
            min(block_values // dim, _choose_block_size(vectors, n_vectors)),
        )
        links.append(
            _find_links(
                blocks, _find_candidate_block_pairs(blocks, n_blocks, grid), grid
            )
        )
    links = materialize(reduce(DataFrame.union, links))

    link_counts = links.groupBy(col("id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = find_connected_components(
        links.select("id", "root"), sum(counts_by_dim.values())
    )
    summaries = deduped.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    n_links = zeroifnull("n_links") + col("copies") - 1
    summaries = summaries.select(
        "digest",
        SALTS_COLUMN,
        n_links.alias("n_links"),
        coalesce("parent", "node").alias("root"),
    )
    return join_summaries(df.drop("vector"), summaries, "digest", "id", "left").select(
        col("id").alias(key),
        zeroifnull("n_links").alias("n_links"),
        coalesce("root", "id").alias("component_id"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is finite and nonzero. Spark orders NaN above infinity, so `< inf` rejects both."""
    return forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )


def _choose_block_size(vectors: DataFrame, n_vectors: int) -> int:
    """Return the largest block size that leaves a few pairs per core, since a block is replicated once per pair."""
    target_pairs = (
        _PAIRS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism
    )
    return math.ceil(n_vectors / math.sqrt(2 * target_pairs))


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dim)


def _fit_pca_grid(vectors: DataFrame, dim: int, n_axes: int, min_cosine: float) -> Grid:
    """Fit a grid to the leading principal axes of the unit vectors.

    Only second moments are collected to the driver. Appending a 1 to each vector also gives their sum and count.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [to_unit_vectors(_to_matrix(batch["vector"], dim)), np.ones(len(batch))]
            )
            moments += augmented.T @ augmented
        flat_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            [flat_indices, moments.ravel()[flat_indices]], ["cell", "moment"]
        )

    partial_moments = vectors.select("vector").mapInArrow(
        compute_moments, "cell long, moment double"
    )
    flat_indices, sums = partial_moments.groupBy("cell").sum("moment").toArrow().columns
    moments = np.bincount(flat_indices, sums).reshape(dim + 1, dim + 1)
    centre = moments[-1, :-1] / moments[-1, -1]
    _, eigenvectors = np.linalg.eigh(
        moments[:-1, :-1] / moments[-1, -1] - np.outer(centre, centre)
    )
    return Grid(centre, eigenvectors[:, ::-1][:, :n_axes].copy(), min_cosine)


def _assign_blocks(
    vectors: DataFrame, grid: Grid, block_size: int
) -> tuple[DataFrame, int]:
    """Return the vectors with `coordinates`, grid order `rank` and `block` columns, and the number of blocks."""

    @arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        coordinates = grid.coordinates(
            to_unit_vectors(_to_matrix(column, len(grid.centre)))
        )
        return pa.ListArray.from_arrays(
            np.arange(len(column) + 1) * coordinates.shape[1], coordinates.ravel()
        )

    cells = transform(
        "coordinates", lambda value: floor(value / cosine_to_distance(grid.min_cosine))
    )
    projected = vectors.withColumn("coordinates", project("vector")).withColumn(
        "cells", cells
    )
    ordered = materialize(
        projected.orderBy("cells", "id").withColumn(
            "place", monotonically_increasing_id()
        )
    )
    partition_id = shiftright("place", _ROW_BITS).cast("int")
    partition_ids, partition_sizes = (
        ordered.groupBy(partition_id).count().toArrow().columns
    )
    partition_offsets = lengths_to_bounds(
        np.bincount(partition_ids, partition_sizes).astype(np.int64)
    )
    rank = lit(partition_offsets)[partition_id] + col("place") % (1 << _ROW_BITS)
    blocks = ordered.withColumn("rank", rank).withColumn(
        "block", floor(col("rank") / block_size)
    )
    return blocks, -(-int(partition_offsets[-1]) // block_size)


def _find_candidate_block_pairs(
    blocks: DataFrame, n_blocks: int, grid: Grid
) -> DataFrame:
    """Return the block pairs (`left` <= `right`) that may contain a link."""
    axes = range(grid.axes.shape[1])

    def compute_bounding_boxes(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy(interval.alias("block")).agg(
            array(*(F.min(col(low_col)[axis]) for axis in axes)).alias("low"),
            array(*(F.max(col(high_col)[axis]) for axis in axes)).alias("high"),
        )

    def compute_gap(axis: int) -> Column:
        left_above = col("left_low")[axis] - col("right_high")[axis]
        return greatest(
            left_above, col("right_low")[axis] - col("left_high")[axis], lit(0.0)
        )

    block_boxes = materialize(
        compute_bounding_boxes(blocks, col("block"), "coordinates", "coordinates")
    )
    widths = [1]
    while widths[0] * _PARTS_PER_INTERVAL < n_blocks:
        widths.insert(0, widths[0] * _PARTS_PER_INTERVAL)
    pairs = blocks.sparkSession.range(1).select(
        col("id").alias("left"), col("id").alias("right")
    )
    for width in widths:
        boxes = compute_bounding_boxes(
            block_boxes, floor(col("block") / width), "low", "high"
        )
        for side in ("left", "right"):
            children = sequence(
                col(side) * _PARTS_PER_INTERVAL,
                (col(side) + 1) * _PARTS_PER_INTERVAL - 1,
            )
            pairs = pairs.withColumn(side, explode(children)).join(
                boxes.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        within_threshold = sqrt(
            sum(compute_gap(axis) ** 2 for axis in axes)
        ) <= cosine_to_distance(grid.min_cosine)
        pairs = pairs.filter((col("left") <= col("right")) & within_threshold).select(
            "left", "right"
        )
    return pairs


def _find_links(blocks: DataFrame, pairs: DataFrame, grid: Grid) -> DataFrame:
    """Return the link count and component `root` of each linked vector within each block pair."""

    def join_block_pair(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        vectors = _to_matrix(group["vector"].combine_chunks(), len(grid.centre))
        joiner = IntervalJoin(vectors, group["copies"].to_numpy(), grid)
        right_start = int(np.searchsorted(group["block"], group["right"][0].as_py()))
        joiner.join(slice(0, right_start or len(group)), slice(right_start, len(group)))
        ids = group["id"].to_numpy()
        linked = np.flatnonzero(joiner.links)
        return pa.table(
            {
                "id": ids[linked],
                "n_links": joiner.links[linked],
                "root": ids[joiner.roots[linked]],
            }
        )

    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    pair_vectors = blocks.select("block", "rank", "id", "copies", "vector").join(
        pair_blocks, "block"
    )
    # Set the partition count explicitly, because this stage is compute-heavy relative to its input size.
    repartitioned = pair_vectors.repartition(
        settings.shuffle_partitions(blocks.sparkSession), "left", "right"
    )
    return repartitioned.groupBy("left", "right").applyInArrow(
        join_block_pair, _LINK_RESULT_SCHEMA
    )
