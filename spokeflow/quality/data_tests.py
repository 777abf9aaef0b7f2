"""Data tests that run on every build of the models.

Each test is evaluated from the value counts of its column. A model is scanned at most twice: once to count its
unique key, and once to count all its other tested columns together.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from spokeflow import settings
from spokeflow.functions.aggregates import sum_or_zero
from spokeflow.maintenance.verification import fingerprint
from spokeflow.operators.rows import count_copies, create_report_dataframe
from spokeflow.operators.tallies import Members
from spokeflow.quality.checks import outside_capacity
from spokeflow.quality.outcomes import Outcome, Severity, record
from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import temporary_scratch
from spokeflow.sinks.store import Snapshot, Store
from spokeflow.sinks.table import Table

TESTS_PASSED = "data_tests_passed"

_FAILURES_BY_DAY = "failures_by_day"
_SNAPSHOT_KEY = "station_snapshot_id"
# These tests depend only on whether a value is null and how often it occurs.
_KEY_TESTS = {"not_null", "unique"}


@dataclass(frozen=True)
class DailyModel:
    """A stored model whose day partitions can be tested independently because its keys include the timestamp."""

    snapshot: Snapshot
    table: Table


Models = Mapping[str, DataFrame | DailyModel]


@dataclass(frozen=True)
class DataTest:
    """An assertion about one column of one model.

    Rows are grouped by `column` and the `beside` columns, with each group's row count in `copies`. `failures` builds
    the failure count for a group and receives the value looked up in `parent`. `parent` builds that lookup DataFrame
    from the other models, with one column of distinct join keys and one value column.
    """

    model: str
    column: str
    kind: str
    failures: Callable[[Column], Column]
    severity: Severity = Severity.ERROR
    beside: tuple[str, ...] = ()
    parent: Callable[[Models], DataFrame] | None = None

    @property
    def name(self) -> str:
        return f"{self.model}.{self.column}:{self.kind}"

    @property
    def counted(self) -> tuple[str, ...]:
        return self.column, *self.beside


@dataclass(frozen=True)
class SuiteResult:
    """The tests of one run and their outcomes, in the same order."""

    tests: Sequence[DataTest]
    outcomes: Sequence[Outcome]

    @property
    def passed(self) -> bool:
        return not any(outcome.fails_run for outcome in self.outcomes)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return a report with one row per test."""
        rows = [
            (
                test.model,
                test.column,
                test.kind,
                str(test.severity),
                outcome.failures,
                outcome.status,
            )
            for test, outcome in zip(self.tests, self.outcomes, strict=True)
        ]
        schema = "model string, column_name string, test string, severity string, failures bigint, status string"
        return create_report_dataframe(spark, rows, schema)


def not_null(model: str, column: str) -> DataTest:
    """Build a test that counts one failure per row with a null value."""
    return DataTest(
        model, column, "not_null", lambda _: when(isnull(column), col("copies"))
    )


def unique(model: str, column: str) -> DataTest:
    """Build a test that counts one failure per duplicated non-null value."""
    return DataTest(
        model,
        column,
        "unique",
        lambda _: when(isnotnull(column) & (col("copies") > 1), 1),
    )


def relationships(model: str, column: str, parent: str, parent_column: str) -> DataTest:
    """Build a test that counts one failure per row whose non-null foreign key is missing from the parent."""

    def select_parent_keys(models: Models) -> DataFrame:
        return (
            models[parent]
            .select(col(parent_column).alias(column), lit(True).alias("is_known"))
            .distinct()
        )

    def count_unmatched(is_known: Column) -> Column:
        return when(isnotnull(column) & is_known.isNull(), col("copies"))

    return DataTest(
        model, column, "relationships", count_unmatched, parent=select_parent_keys
    )


def primary_key_tests(model: str, column: str) -> list[DataTest]:
    """Build the `not_null` and `unique` tests for a primary key column."""
    return [not_null(model, column), unique(model, column)]


def _open_version_failures(_: Column) -> Column:
    return when(isnull("valid_to") & (col("copies") > 1), 1)


def _listed_capacities(models: Models) -> DataFrame:
    listed = count_copies(
        models["stg_station_information"].select("station_id", "capacity")
    )
    return listed.groupBy("station_id").agg(
        sort_array(collect_list(struct("capacity", "copies"))).alias("own")
    )


def _count_pairs_outside_capacity(listed: Column) -> Column:
    """Count violating (status row, station row) pairs by multiplying row counts, avoiding join fan-out."""
    violations = F.filter(listed, lambda entry: outside_capacity(entry["capacity"]))
    return col("copies") * aggregate(
        violations["copies"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )


DATA_TESTS = (
    *primary_key_tests("weather_usage_mart", "station_snapshot_id"),
    *primary_key_tests("usage_by_run", "ingested_at"),
    *primary_key_tests("dim_hour", "datetime"),
    *primary_key_tests("dim_station", "scd_id"),
    not_null("dim_station", "station_id"),
    DataTest(
        "dim_station",
        "station_id",
        "one_open_version",
        _open_version_failures,
        beside=("valid_to",),
    ),
    *primary_key_tests("fct_station_snapshot", "station_snapshot_id"),
    not_null("fct_station_snapshot", "station_scd_id"),
    not_null("fct_station_snapshot", "temps_id"),
    relationships("fct_station_snapshot", "station_scd_id", "dim_station", "scd_id"),
    relationships("fct_station_snapshot", "temps_id", "dim_hour", "datetime"),
    relationships(
        "station_availability", "station_id", "stg_station_information", "station_id"
    ),
    # Warn only: riders do leave bikes at full stations, so exceeding capacity is not a data error.
    DataTest(
        "stg_station_status",
        "num_bikes_available",
        "within_capacity",
        _count_pairs_outside_capacity,
        Severity.WARN,
        beside=("station_id",),
        parent=_listed_capacities,
    ),
)


def run_tests(
    store: Store, models: Models, tests: Sequence[DataTest] = DATA_TESTS
) -> SuiteResult:
    """Run all tests without stopping on failure, and record their outcomes and the overall result.

    Failure counts always cover the entire model. For a `DailyModel` they are cached per day, and a partition is
    rescanned only if it or its parent lookups have changed. A test that raises an exception is also recorded as an
    error; the exceptions are raised as a group after the other tests finish.
    """
    errors: list[Exception] = []
    outcomes = {
        test: Outcome(test.name, Severity.ERROR, failures=None) for test in tests
    }

    def run_group(group: list[DataTest], cache: dict) -> None:
        try:
            for test, failures in zip(
                group, _count_failures(group, models, cache), strict=True
            ):
                outcomes[test] = Outcome(test.name, test.severity, failures)
        except Exception as error:
            errors.append(error)

    cache = store.snapshot().notes.get(_FAILURES_BY_DAY, {})
    with settings.tuned(store.spark), temporary_scratch(store.spark):
        run_concurrently(
            store.spark,
            *(
                partial(run_group, group, cache)
                for group in _group_tests_by_scan(tests)
            ),
        )
    result = SuiteResult(tests, [outcomes[test] for test in tests])
    with store.change() as txn:
        for outcome in result.outcomes:
            record(txn, outcome)
        txn.notes |= {TESTS_PASSED: result.passed, _FAILURES_BY_DAY: cache}
    if errors:
        raise ExceptionGroup("some data tests could not be run", errors)
    return result


def _group_tests_by_scan(tests: Sequence[DataTest]) -> list[list[DataTest]]:
    """Group tests by model, scanning high-cardinality unique keys separately from the other columns' joins."""
    unique_keys = {(test.model, test.column) for test in tests if test.kind == "unique"}
    groups = defaultdict(list)
    for test in tests:
        groups[test.model, (test.model, test.column) in unique_keys].append(test)
    return list(groups.values())


def _count_failures(tests: list[DataTest], models: Models, cache: dict) -> list[int]:
    model = models[tests[0].model]
    parents = {test: test.parent(models) for test in tests if test.parent}
    if isinstance(model, DailyModel):
        cache_key = " ".join(test.name for test in tests)
        parent_fingerprints = [*map(fingerprint, parents.values())]
        tokens = {
            day: f"{stamp} {parent_fingerprints}"
            for day, stamp in model.snapshot.day_stamps(model.table).items()
        }
        by_day = {
            day: entry
            for day, entry in cache.get(cache_key, {}).items()
            if entry["stamp"] == tokens.get(day)
        }
        if stale_days := tokens.keys() - by_day.keys():
            df = model.snapshot.read(
                model.table, set(map(date.fromisoformat, stale_days))
            )
            failures = _count_failures_by(
                col(model.table.day_column).cast("string"), df, tests, parents, models
            )
            by_day |= {
                day: {"stamp": tokens[day], "failures": failures[day]}
                for day in stale_days
            }
        cache[cache_key], partition_counts = by_day, [
            entry["failures"] for entry in by_day.values()
        ]
    else:
        partition_counts = _count_failures_by(
            lit(0), model, tests, parents, models
        ).values()
    return [
        sum(counts[index] for counts in partition_counts) for index in range(len(tests))
    ]


def _count_failures_by(
    partition_key: Column,
    df: DataFrame,
    tests: list[DataTest],
    parents: dict[DataTest, DataFrame],
    models: Models,
) -> dict:
    """Count each test's failures per value of `partition_key` in a single scan."""
    grouping_sets = list(dict.fromkeys(test.counted for test in tests))
    columns = list(
        dict.fromkeys(name for group_cols in grouping_sets for name in group_cols)
    )
    keyed_df = df.withColumn("_part", partition_key)
    row_count = count("*").alias("copies")
    if (
        grouping_sets == [(_SNAPSHOT_KEY,)]
        and "dim_station" in models
        and {test.kind for test in tests} <= _KEY_TESTS
    ):
        counts = _count_snapshot_keys(keyed_df, models["dim_station"]).withColumn(
            "_set", lit(0)
        )
    elif len(grouping_sets) == 1:
        counts = keyed_df.groupBy("_part", *columns).agg(
            row_count, lit(0).alias("_set")
        )
    else:
        grouped = keyed_df.groupingSets(
            [["_part", *group_cols] for group_cols in grouping_sets], "_part", *columns
        )
        counts = grouped.agg(row_count, F.grouping_id().alias("_set"))

    sums = []
    for index, test in enumerate(tests):
        if test in parents:
            join_key = parents[test].columns[0]
            counts = counts.join(
                parents[test].toDF(join_key, f"_parent{index}"), join_key, "left"
            )
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in test.counted
        )
        sums.append(
            sum_or_zero(
                when(col("_set") == grouping_id, test.failures(col(f"_parent{index}")))
            )
        )
    return {
        row[0]: list(row[1:]) for row in counts.groupBy("_part").agg(*sums).collect()
    }


def _count_snapshot_keys(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per distinct snapshot key, with the station prefix stripped and its row count in `copies`.

    The key is split losslessly, so the counts are correct for any string. Keys of known stations are cheap to count.
    """
    known_stations = Members.of(
        stations.select(col("station_id").cast("string").alias("_station")), "_station"
    )
    keys = df.select(
        "_part", _SNAPSHOT_KEY, substring_index(_SNAPSHOT_KEY, "_", 1).alias("_station")
    )
    split_keys = keys.withColumn(
        _SNAPSHOT_KEY, substr(_SNAPSHOT_KEY, length("_station") + 1)
    )
    return known_stations.copies(split_keys, ["_part", _SNAPSHOT_KEY])
