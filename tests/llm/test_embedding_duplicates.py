"""Tests for near-duplicate embedding detection, checked against a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spokeflow.llm import queries
from spokeflow.llm.embedding_duplicates import find_embedding_components
from spokeflow.llm.grid_order import (
    Grid,
    IntervalJoin,
    cosine_to_distance,
    to_unit_vectors,
)
from tests.llm.corpus import assert_matches_sql, reference_connected_components


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


def brute_force_adjacency(vectors, min_cosine):
    unit_vectors = to_unit_vectors(vectors)
    return (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_report_matches_sql_definition(spark, small):
    assert_matches_sql(spark, queries.near_duplicate_embeddings, small)


@pytest.mark.parametrize(
    ("length", "min_cosine", "block_vectors"), [(32, 0.9, 700), (3, 0.998, 40)]
)
def test_clusters_chains_and_duplicates_match_brute_force(
    spark, length, min_cosine, block_vectors
):
    rng = np.random.default_rng(length)
    centres = rng.normal(size=(40, length))
    scattered = centres[rng.integers(40, size=900)] + 0.35 * rng.normal(
        size=(900, length)
    )
    dense_cluster = centres[0] + 0.02 * rng.normal(size=(400, length))
    vectors = rng.permutation(
        np.vstack(
            [
                scattered * rng.uniform(0.1, 9, (900, 1)),
                dense_cluster,
                *[scattered[:3]] * 60,
            ]
        )
    )
    adjacency = brute_force_adjacency(vectors, min_cosine)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    result = find_embedding_components(
        df, min_cosine, block_values=block_vectors * length
    ).collect()
    assert sorted(result) == [
        (key, adjacency[key].sum(), components[key]) for key in range(len(vectors))
    ]


def test_distant_intervals_are_skipped():
    unit_vectors = to_unit_vectors(np.random.default_rng(1).normal(size=(8000, 3)))
    unit_vectors = unit_vectors[
        np.lexsort(np.floor(unit_vectors / cosine_to_distance(0.999)).T[::-1])
    ]
    interval_join = IntervalJoin(
        unit_vectors,
        np.ones(len(unit_vectors), np.int64),
        Grid(np.zeros(3), np.eye(3), 0.999),
    )
    interval_join.join(slice(0, len(unit_vectors)), slice(0, len(unit_vectors)))
    np.testing.assert_array_equal(
        interval_join.links[::10],
        (unit_vectors[::10] @ unit_vectors.T >= 0.999).sum(axis=1) - 1,
    )
    assert interval_join.compared < len(unit_vectors) ** 2 / 5


def test_handles_edge_case_rows(spark):
    cases = [
        ((1, None), (0, 1)),
        ((2, []), (0, 2)),
        ((3, [0.0, -0.0]), (0, 3)),
        ((4, [0.0, 0.0]), (0, 4)),
        ((5, [1.0, None]), (0, 5)),
        ((6, [1.0, float("nan")]), (0, 6)),
        ((7, [float("inf"), 0.0]), (0, 7)),
        ((8, [1e300, 0.0]), (3, 8)),
        ((9, [1e-300, -0.0]), (3, 8)),
        ((9, [1e-300, -0.0]), (3, 8)),
        ((10, [1e-300, 0.0]), (3, 8)),
        ((None, [1.0, 0.0]), (0, None)),
        ((11, [-1.0, 0.0]), (0, 11)),
        ((12, [1.0, 0.0, 0.0, 0.0]), (1, 12)),
        ((13, [9.0, 3.0, 3.0, 1.0]), (1, 12)),
        ((14, [9.0, -3.0, -3.0, -1.000001]), (0, 14)),
    ]
    colliding_columns = {name: lit(1) for name in ("id", "vector", "n_links")}
    df = embeddings(spark, [row for row, _ in cases]).withColumns(colliding_columns)
    assert Counter(find_embedding_components(df).collect()) == Counter(
        (key, *expected) for (key, _), expected in cases
    )


def test_handles_empty_input(spark):
    assert find_embedding_components(embeddings(spark, [])).collect() == []
