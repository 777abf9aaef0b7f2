"""Test the skew-safe operators against brute-force results under each execution plan."""

from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise
from math import asin, cos, radians, sin, sqrt
from random import Random

import pytest
from pyspark.sql.functions import col, repeat, spark_partition_id

from spokeflow import settings
from spokeflow.functions.clock import utc
from spokeflow.history.versions import apply_loads
from spokeflow.operators.components import connected_components
from spokeflow.operators.joins import join_intervals, lookup_join
from spokeflow.operators.proximity import cluster_by_distance, find_nearest_within
from spokeflow.operators.rows import count_copies, expand_copies
from spokeflow.operators.timeline import Timeline
from tests.frames import make_df, get_query_plan, collect_sorted_rows

EVENTS_SCHEMA = "key int, at timestamp, value int"
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def minute(offset):
    return utc("2026-11-01") + timedelta(minutes=offset)


def make_skewed_events(extra_rows):
    """Build events with duplicates and timestamp ties for a hot key, a hot null key and a few sparse keys."""
    rng = Random(1)
    keys = [*[1] * 300, *[None] * 100, *range(2, 8), *range(2, 8), 9]
    return [
        (key, minute(rng.randrange(150)), rng.choice([0, 0, 0, 1, 5])) for key in keys
    ] + extra_rows


def group_events_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or 0, *row[1:]))
    return [
        list(history) for _, history in groupby(sorted_rows, key=lambda row: row[0])
    ]


def first_per_timestamp(history):
    return [next(rows) for _, rows in groupby(history, key=lambda row: row[1])]


def max_partition_fraction(df):
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def haversine_metres(a, b):
    lat_term, lon_term = (sin(radians(b[axis] - a[axis]) / 2) ** 2 for axis in (1, 2))
    return (
        2
        * 6_371_000
        * asin(sqrt(lat_term + cos(radians(a[1])) * cos(radians(b[1])) * lon_term))
    )


def places(seed):
    """Generate (id, lat, lon) points: sparse, dense, coincident, near the antimeridian and near a pole."""
    rng = Random(seed)
    clusters = [(48.85, 2.35, 0.04, 60), (48.86, 2.36, 0.001, 40), (0.0, 0.0, 0.0, 20)]
    coords = [
        (lat + rng.random() * spread, lon + rng.random() * spread)
        for lat, lon, spread, count in clusters
        for _ in range(count)
    ]
    coords += [
        (10.0, rng.choice([-1, 1]) * (180 - rng.random() / 300)) for _ in range(6)
    ]
    coords += [(90 - rng.random() / 300, rng.uniform(-180, 180)) for _ in range(6)]
    return [
        (point_id, *coord)
        for point_id, coord in enumerate(rng.sample(coords, len(coords)))
    ]


@pytest.fixture(params=[[], [(1, minute(70), 1)] * 400], ids=["spread", "flood"])
def rows(request):
    return make_skewed_events(request.param)


def test_with_previous_handles_ties_and_duplicates(spark, either_plan, rows):
    df = make_df(spark, EVENTS_SCHEMA, rows)
    result = Timeline.measure(df, "key", "at").with_previous(
        df, ["value"], ties=["value"]
    )
    expected = [
        (*row, prev_row[2])
        for history in group_events_by_key(rows)
        for prev_row, row in pairwise([[None] * 3, *history])
    ]
    assert Counter(
        collect_sorted_rows(result, "key", "at", "value", "previous.value")
    ) == Counter(expected)


def test_with_next_time_uses_first_row_per_timestamp(spark, either_plan, rows):
    df = make_df(spark, EVENTS_SCHEMA, rows)
    result = (
        Timeline.measure(df, "key", "at")
        .keeping_first_by("value")
        .with_next_time(df, "next_at")
    )
    pairs_by_key = (
        pairwise([*first_per_timestamp(history), [None] * 3])
        for history in group_events_by_key(rows)
    )
    assert Counter(collect_sorted_rows(result)) == Counter(
        (*row, next_row[1]) for pairs in pairs_by_key for row, next_row in pairs
    )


def test_spells_span_slice_boundaries(spark, either_plan, rows):
    df = make_df(spark, EVENTS_SCHEMA, rows)
    result = (
        Timeline.measure(df, "key", "at").keeping_first_by("value").spells(df, "value")
    )
    expected = []
    for history in group_events_by_key(rows):
        spells = [
            list(spell)
            for _, spell in groupby(
                first_per_timestamp(history), key=lambda row: row[2]
            )
        ]
        for spell, next_spell in pairwise([*spells, [[None] * 3]]):
            (key, started_at, value), last_at = spell[0], spell[-1][1]
            expected.append(
                (key, value, started_at, last_at, next_spell[0][1], len(spell))
            )
    assert Counter(collect_sorted_rows(result)) == Counter(expected)


def test_with_earlier_max_returns_max_of_preceding_rows(spark, either_plan, rows):
    trending_rows = [(key, at, value + at.hour * 3) for key, at, value in rows if key]
    df = make_df(spark, EVENTS_SCHEMA, trending_rows)
    result = Timeline.measure(df, "key", "at").with_earlier_max(
        df, "value", "peak", ties=["value"]
    )
    expected = [
        (*row, max((prev_row[2] for prev_row in history[:index]), default=None))
        for history in group_events_by_key(trending_rows)
        for index, row in enumerate(history)
    ]
    assert Counter(collect_sorted_rows(result)) == Counter(expected)


@pytest.mark.parametrize("hot_time", ["id", "0"], ids=["busy key", "copies"])
def test_hot_key_is_distributed_across_partitions(spark, hot_time):
    df = spark.range(400_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS key",
        f"timestamp_seconds(if(id % 2 = 0, {hot_time}, id)) AS at",
        "1 AS value",
    )
    with settings.overridden(
        spark, MANY_PARTITIONS_CONF | {settings.BROADCAST_THRESHOLD: "-1"}
    ):
        lagged_df = Timeline.measure(df, "key", "at").with_previous(
            df, ["at"], ties=["value"]
        )
        assert max_partition_fraction(lagged_df.filter("previous is not null")) < 0.2
        assert (
            max_partition_fraction(
                lookup_join(df, spark.range(999).toDF("key"), "key", "inner")
            )
            < 0.25
        )


def test_long_history_does_not_flag_regular_keys_as_hot(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, 1 + id % 16) AS key", "timestamp_seconds(id) AS at"
    )
    assert Timeline.measure(df, "key", "at").hot_keys.rows == 200_000


def test_aqe_does_not_coalesce_hot_key_slices(spark):
    df = spark.range(100_000).selectExpr(
        "hash(id < 0) AS key", "timestamp_seconds(id) AS at"
    )
    lagged_df = Timeline.measure(df, "key", "at").with_previous(df, ["at"])
    assert max_partition_fraction(lagged_df.filter("previous is not null")) < 0.5


def test_lookup_join_preserves_all_rows_and_matches(spark, either_plan, rows):
    lookup_rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (2**40, "e")]
    result = lookup_join(
        make_df(spark, EVENTS_SCHEMA, rows),
        make_df(spark, "key bigint, name string", lookup_rows),
        "key",
    )
    names_by_key = {1: "ab", 2: "c"}
    assert Counter(collect_sorted_rows(result)) == Counter(
        (*row, name) for row in rows for name in names_by_key.get(row[0], [None])
    )


def test_lookup_join_broadcasts_only_when_measured_size_is_within_threshold(
    spark, capsys
):
    df = spark.range(10).toDF("key")
    small_df, large_df = (
        df.withColumn("text", repeat(col("key").cast("string"), n)) for n in (1, 1_000)
    )
    with settings.overridden(spark, {settings.BROADCAST_THRESHOLD: "2k"}):
        assert "BroadcastHashJoin" in get_query_plan(
            lookup_join(df, small_df, "key"), capsys
        )
        assert "Broadcast" not in get_query_plan(
            lookup_join(df, large_df, "key"), capsys
        )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_interval_join_handles_gaps_overlaps_and_skew(spark, either_plan, how):
    rng, rows = Random(2), make_skewed_events([])
    intervals = [
        (1, minute(n), minute(n + rng.choice([-1, 0, 1, 1, 4]))) for n in range(20, 130)
    ]
    intervals += [
        (1, utc("1900-01-01"), minute(10)),
        (1, minute(140), None),
        *[(2, minute(0), None)] * 2,
    ]
    result = join_intervals(
        make_df(spark, EVENTS_SCHEMA, rows),
        make_df(spark, "key int, start timestamp, end timestamp", intervals),
        key="key",
        at="at",
        start="start",
        end="end",
        how=how,
    )
    expected = []
    for key, at, value in rows:
        matches = [
            (start, end)
            for interval_key, start, end in intervals
            if interval_key == key and start <= at and (not end or at < end)
        ]
        right_rows = (
            (matches or [(None, None)]) if how == "left" else [()] * (not matches)
        )
        expected += [(key, at, value, *right_row) for right_row in right_rows]
    assert Counter(collect_sorted_rows(result)) == Counter(expected)


def test_count_and_expand_copies_preserves_duplicates(spark):
    df = spark.range(25_003).selectExpr("nullif(least(id, 2), 0) AS value")
    counts_df = expand_copies(count_copies(df)).groupBy("value", "is_repeat").count()
    assert collect_sorted_rows(counts_df) == [
        (None, False, 1),
        (1, False, 1),
        (2, False, 1),
        (2, True, 25_000),
    ]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(3).sample(range(40), 40)
    edges = [*pairwise(chain), *((99, leaf) for leaf in range(60, 90)), (200, 200)]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 60) for node in [*range(61, 90), 99]
    ]
    assert (
        collect_sorted_rows(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )


def test_finds_nearest_target_within_radius(spark, either_plan):
    origins, targets = places(4), places(5)
    targets_df = make_df(spark, "target_id int, lat double, lon double", targets)
    origins_df = make_df(spark, "id int, lat double, lon double", origins)
    result = collect_sorted_rows(
        find_nearest_within(
            origins_df, targets_df, radius_m=300, same=[], sites=targets_df
        ),
        "id",
        "distance_m",
        "target_id",
    )
    nearest = (
        (
            origin[0],
            *min((haversine_metres(origin, target), target[0]) for target in targets),
        )
        for origin in origins
    )
    assert result == [pytest.approx(row) for row in nearest if row[1] <= 300]


def test_cluster_by_distance_groups_points_transitively(spark, either_plan):
    points = places(6)
    labels = {point[0]: point[0] for point in points}
    edges = [
        (a[0], b[0]) for a in points for b in points if haversine_metres(a, b) <= 400
    ]
    while updates := {a: labels[b] for a, b in edges if labels[b] < labels[a]}:
        labels |= updates
    result = cluster_by_distance(
        make_df(spark, "id int, lat double, lon double", points), "id", 400
    )
    assert collect_sorted_rows(result, "id", "group_id") == sorted(labels.items())
