"""Exact nearest-neighbour search on the sphere, avoiding all-pairs comparisons in dense areas.

Points are indexed in a cubic grid over Earth-centred coordinates. The cell size equals the search diameter,
so a query touches at most eight cells. Sparse cells are joined directly. A dense cell is summarised by its
bounding box and subdivided into octants for the queries whose nearest neighbour could still be inside it.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
)

from spokeflow import settings
from spokeflow.functions.geo import to_cartesian_m, great_circle_m, may_be_within
from spokeflow.operators.components import connected_components
from spokeflow.operators.joins import lookup_join, salted_join
from spokeflow.operators.rows import keep_first, union_all
from spokeflow.sinks.scratch import materialize

_AXES = ("x", "y", "z")
_CELL_COLUMNS = tuple(f"cell_{axis}" for axis in _AXES)

# Pad bounds by a millimetre, well above the floating-point error at Earth scale.
_TOLERANCE_M = 0.001


def find_nearest_within(
    queries: DataFrame,
    targets: DataFrame,
    *,
    radius_m: float,
    same: Sequence[str],
    sites: DataFrame,
) -> DataFrame:
    """Return each query point's nearest target within the radius, matching on the `same` columns.

    `queries` must contain distinct rows with `lat` and `lon`. `targets` has `target_id` (the lowest wins
    ties), `lat` and `lon`. `sites` lists each possible target's position once and is used to detect dense
    cells. If it has none, neither does any subset, and the search is a single join. The result has the query
    columns, `distance_m`, and the remaining target columns. Unmatched query points are dropped.
    """
    cell_size = 2 * (radius_m + _TOLERANCE_M)
    probes = _explode_neighbour_cells(_with_coordinates(queries), cell_size)
    indexed_targets = _assign_cells(_with_coordinates(targets), cell_size)
    sites_per_cell = (
        _assign_cells(_with_coordinates(sites), cell_size)
        .groupBy(*_CELL_COLUMNS)
        .count()
    )
    dense_cells = sites_per_cell.filter(
        col("count") > settings.max_cell_points(sites.sparkSession)
    )
    if dense_cells.isEmpty():
        pairs = _join_candidates(probes, indexed_targets, same)
    else:
        dense_targets, sparse_targets = (
            lookup_join(indexed_targets, dense_cells, _CELL_COLUMNS, how)
            for how in ("left_semi", "left_anti")
        )
        deduped_targets = materialize(
            keep_first(
                dense_targets.drop(*_CELL_COLUMNS), [*same, "lat", "lon"], ["target_id"]
            )
        )
        dense_probes = lookup_join(probes, dense_cells, _CELL_COLUMNS, "left_semi")
        dense_pairs = _join_candidates_adaptively(
            dense_probes, deduped_targets, queries.columns, same, cell_size
        )
        pairs = _join_candidates(probes, sparse_targets, same).unionByName(dense_pairs)
    coordinates = [col(name) for name in ("lat", "lon", "target.lat", "target.lon")]
    target_columns = [
        f"target.{name}"
        for name in targets.columns
        if name not in ("lat", "lon", *same)
    ]
    candidates = pairs.filter(may_be_within(*coordinates, cell_size / 2))
    distances = candidates.select(
        *queries.columns,
        great_circle_m(*coordinates).alias("distance_m"),
        *target_columns,
    )
    return keep_first(
        distances.filter(col("distance_m") <= radius_m),
        queries.columns,
        ["distance_m", "target_id"],
    )


def cluster_by_distance(
    points: DataFrame, id_column: str, radius_m: float
) -> DataFrame:
    """Add `group_id`: the lowest id in each point's connected component, linking points within the radius.

    Points are first grouped into patches, grid cells small enough that all their points are linked. Two
    patches are linked if any point in one is within the radius of a point in the other, so a dense area
    produces a few edges between patches instead of one edge per pair of points.
    """
    cell_size = 2 * (radius_m + _TOLERANCE_M)
    indexed_points = _assign_cells(_with_coordinates(points), cell_size / 4)
    patches = indexed_points.groupBy(*_CELL_COLUMNS).agg(
        F.min(id_column).alias("patch"), *_bounding_box()
    )
    members = materialize(
        lookup_join(
            indexed_points, patches.select(*_CELL_COLUMNS, "patch"), _CELL_COLUMNS
        ).select(*points.columns, "patch")
    )

    sites = members.select("patch", "lat", "lon").distinct()
    probes = _explode_neighbour_cells(
        _with_coordinates(sites.withColumnRenamed("patch", "own_patch")), cell_size
    )
    nearby_patches = lookup_join(
        probes,
        patches.withColumns({name: shiftright(name, 2) for name in _CELL_COLUMNS}),
        _CELL_COLUMNS,
        "inner",
    )
    queries = nearby_patches.filter(
        (col("own_patch") < col("patch")) & (_distance_to_box() <= cell_size / 2)
    )
    edges = find_nearest_within(
        queries.select("own_patch", "patch", "lat", "lon"),
        sites.withColumn("target_id", col("patch")),
        radius_m=radius_m,
        same=["patch"],
        sites=sites,
    )
    components = connected_components(edges.select("own_patch", "patch")).toDF(
        "patch", "group_id"
    )
    labelled = lookup_join(members, components, "patch")
    return labelled.select(
        *points.columns, coalesce("group_id", "patch").alias("group_id")
    )


def _join_candidates(
    probes: DataFrame, targets: DataFrame, same: Sequence[str]
) -> DataFrame:
    """Join each probe to every target in its cell, returning the target as the struct `target`.

    Coordinates and cell indices would dominate the shuffle size, so they are replaced by a hash of the cell. Hash
    collisions only add candidate pairs, which go through the same distance filter as the rest.
    """
    join_keys = ["_cell", *same]
    probes, targets = (
        df.withColumn("_cell", F.hash(*_CELL_COLUMNS)).drop(*_AXES, *_CELL_COLUMNS)
        for df in (probes, targets)
    )
    return _probe_cells(
        probes,
        targets.select(
            *join_keys, struct(*targets.drop(*join_keys).columns).alias("target")
        ),
        join_keys,
    )


def _probe_cells(
    probes: DataFrame, cells: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join probes to cells without broadcasting, since the planner is unaware of the eightfold fan-out per query."""
    return salted_join(probes, cells, join_keys)


def _join_candidates_adaptively(
    probes: DataFrame,
    targets: DataFrame,
    query_columns: Sequence[str],
    same: Sequence[str],
    cell_size: float,
) -> DataFrame:
    """Join probes to the targets in sparse cells, subdividing dense cells until none remain.

    The distance to the far corner of any probed bounding box is an upper bound on a query's nearest-neighbour
    distance, so boxes beyond the tightest such bound are pruned.
    """
    join_keys = [*same, *_CELL_COLUMNS]
    search_radius = cell_size / 2
    pairs = []
    split_threshold = settings.max_cell_points(targets.sparkSession) // 8 + 1
    upper_bound = least(
        F.min(_distance_to_far_corner()).over(Window.partitionBy(*query_columns))
        + _TOLERANCE_M,
        lit(search_radius),
    )
    while True:
        indexed_targets = _assign_cells(targets, cell_size)
        is_dense = (count("*") > split_threshold) & lit(cell_size > _TOLERANCE_M)
        cells = materialize(
            indexed_targets.groupBy(*join_keys).agg(
                is_dense.alias("crowded"), *_bounding_box()
            )
        )
        boxes = _probe_cells(probes, cells, join_keys).withColumn(
            "promising", _distance_to_box() <= upper_bound
        )
        candidate_probes = materialize(
            boxes.filter("promising").select(*probes.columns, "crowded")
        )
        sparse_targets = indexed_targets.join(
            cells.filter("crowded"), join_keys, "left_anti"
        )
        pairs.append(
            _join_candidates(
                candidate_probes.filter("not crowded").drop("crowded"),
                sparse_targets,
                same,
            )
        )
        dense_probes = candidate_probes.filter("crowded").drop("crowded")
        if dense_probes.isEmpty():
            return union_all(pairs)
        targets = materialize(
            indexed_targets.join(
                cells.filter("crowded"), join_keys, "left_semi"
            ).select(*targets.columns)
        )
        probes = _explode_cell_block(
            dense_probes, [col(name) * 2 for name in _CELL_COLUMNS]
        )
        cell_size = cell_size / 2


def _with_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(
        dict(zip(_AXES, to_cartesian_m(col("lat"), col("lon")), strict=True))
    )


def _assign_cells(points: DataFrame, cell_size: float) -> DataFrame:
    return points.withColumns(
        {f"cell_{axis}": floor(col(axis) / cell_size) for axis in _AXES}
    )


def _explode_neighbour_cells(points: DataFrame, cell_size: float) -> DataFrame:
    return _explode_cell_block(
        points, [floor(col(axis) / cell_size - 0.5) for axis in _AXES]
    )


def _explode_cell_block(df: DataFrame, min_cell: Sequence[Column]) -> DataFrame:
    """Explode each row into one row per cell of the 2x2x2 block starting at `min_cell`."""
    cells = {
        name: min_cell[bit] + bit_get("_corner", lit(bit))
        for bit, name in enumerate(_CELL_COLUMNS)
    }
    return (
        df.withColumn("_corner", explode(sequence(lit(0), lit(7))))
        .withColumns(cells)
        .drop("_corner")
    )


def _bounding_box() -> list[Column]:
    return [
        agg_func(axis).alias(f"{name}_{axis}")
        for axis in _AXES
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]


def _distance_to_box() -> Column:
    return _euclidean_norm(
        [
            expr(f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)")
            for axis in _AXES
        ]
    )


def _distance_to_far_corner() -> Column:
    return _euclidean_norm(
        [expr(f"greatest({axis} - low_{axis}, high_{axis} - {axis})") for axis in _AXES]
    )


def _euclidean_norm(vector: Sequence[Column]) -> Column:
    return sqrt(reduce(add, (component * component for component in vector)))
