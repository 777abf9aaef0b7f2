"""Bin packing of document pieces into as few training sequences as possible, using an island-model genetic algorithm.

Pieces are hash-partitioned into shards of a few thousand. Each shard has the length distribution of the whole corpus
and packs almost as well. Several islands evolve packings for each shard as separate Spark groups. Between epochs, a
shuffle migrates each island's best packing to the next island in a ring. The search only uses lengths; the pieces
themselves are shuffled once, to be cogrouped with their shard's final packings.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from spokeflow import settings
from spokeflow.llm.columns import temp_column_name
from spokeflow.llm.island import Island
from spokeflow.llm.texts import lengths_to_bounds
from spokeflow.sinks.scratch import materialize

_ISLAND_SCHEMA = "shard long, island int, lengths array<int>, packings array<binary>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for each shard of about `shard_pieces` pieces. `generations` is per island and epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 60
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within a sequence of at most `capacity` tokens.

    Sequences are filled contiguously from offset 0, and no shard uses more sequences than best-fit decreasing would.
    Raises ValueError if a `length` is null or outside 1 to `capacity`; `tokenize_into_pieces` produces valid lengths.

    Duplicate rows are placed separately, and empty input produces empty output. Pieces of equal length are
    interchangeable; the packing is deterministic for a given input and seed. Existing `sequence_id` and `offset`
    columns are overwritten. All other columns pass through unchanged, including nulls.
    """
    row_id_col = temp_column_name()
    shard_col = temp_column_name()
    # Materialize the row ids so that task retries assign the same pieces to the same shards.
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    num_pieces, num_valid = indexed.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces do not have a length from 1 to {capacity}"
        )
    num_shards = max(math.ceil(num_pieces / config.shard_pieces), 1)
    sharded = indexed.withColumn(shard_col, pmod(xxhash64(row_id_col), lit(num_shards)))

    lengths = sort_array(collect_list(col("length").cast("int")))
    islands = sharded.groupBy(col(shard_col).alias("shard")).agg(
        lengths.alias("lengths")
    )
    island_ids = explode(sequence(lit(0), lit(config.islands - 1)))
    islands = islands.withColumn("island", island_ids).withColumn(
        "packings", array().cast("array<binary>")
    )
    # Fix the partition count, because this stage is compute-intensive despite its small input.
    num_partitions = min(
        num_shards * config.islands, settings.shuffle_partitions(pieces.sparkSession)
    )
    for epoch in range(config.epochs):
        islands = _run_epoch(
            islands.repartition(num_partitions, "shard", "island"),
            epoch,
            capacity,
            config,
        )

    def apply_best_packing(shard_rows: pa.Table, island_rows: pa.Table) -> pa.Table:
        order = np.lexsort(
            (shard_rows[row_id_col].to_numpy(), shard_rows["length"].to_numpy())
        )
        island = Island(
            shard_rows["length"].to_numpy()[order],
            capacity,
            np.random.default_rng(config.seed),
        )
        best_packing = min(_decode_population(island_rows), key=island.cost)
        inverse_order = np.argsort(order)
        sequence_ids = (
            best_packing.astype(np.int64) * num_shards
            + shard_rows[shard_col][0].as_py()
        )
        packed = shard_rows.drop_columns([row_id_col, shard_col]).append_column(
            "sequence_id", pa.array(sequence_ids[inverse_order])
        )
        return packed.append_column(
            "offset",
            pa.array(_sequence_offsets(island.lengths, best_packing)[inverse_order]),
        )

    schema = StructType(
        [
            *indexed.drop(row_id_col).schema,
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )
    return (
        sharded.groupBy(shard_col)
        .cogroup(islands.drop("lengths").groupBy("shard"))
        .applyInArrow(apply_best_packing, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id` with its concatenated `ids`, piece `offsets` and total `length`."""
    by_sequence = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return by_sequence.select(
        "sequence_id", "length", col("pieces.offset").alias("offsets"), ids.alias("ids")
    )


def _run_epoch(
    islands: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve each island for one epoch, keeping its survivors and copying its best packing to the next island."""

    def evolve_island(rows: pa.Table) -> pa.Table:
        shard_id = rows["shard"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = rows["lengths"].drop_null()[0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, shard_id, island_id, epoch]),
        )
        population = _decode_population(rows) or island.founders(config.population)
        population = island.evolve(population, config.population, config.generations)
        survivors = [packing.tobytes() for packing in population]
        return pa.table(
            {
                "shard": pa.array([shard_id, shard_id], pa.int64()),
                "island": pa.array(
                    [island_id, (island_id + 1) % config.islands], pa.int32()
                ),
                "lengths": pa.array([lengths, None], pa.list_(pa.int32())),
                "packings": pa.array([survivors, survivors[:1]], pa.list_(pa.binary())),
            }
        )

    return islands.groupBy("shard", "island").applyInArrow(
        evolve_island, _ISLAND_SCHEMA
    )


def _decode_population(rows: pa.Table) -> list[np.ndarray]:
    """Deserialize a group's packings, sorted so that the result does not depend on input row order."""
    return [
        np.frombuffer(packing, np.int32)
        for packing in sorted(sum(rows["packings"].to_pylist(), []))
    ]


def _sequence_offsets(lengths: np.ndarray, packing: np.ndarray) -> np.ndarray:
    order = np.argsort(packing, kind="stable")
    global_offsets = np.empty(len(order), np.int64)
    global_offsets[order] = lengths_to_bounds(lengths[order])[:-1]
    return (
        global_offsets
        - lengths_to_bounds(np.bincount(packing, lengths).astype(np.int64))[packing]
    )
