"""Test the outcomes that data tests and quality checks record, and which of them fail a run."""

import pytest
from pyspark.sql.functions import col, when

from spokeflow.quality import data_tests, queries
from spokeflow.quality.data_tests import (
    DataTest,
    not_null,
    relationships,
    run_tests,
    unique,
)
from spokeflow.quality.outcomes import Severity, read_outcomes
from tests.frames import with_scan_counter, make_df

WARNING_DATA_TEST = DataTest(
    "child",
    "id",
    "plausible",
    lambda _: when(col("id") == 1, col("copies")),
    Severity.WARN,
)


@pytest.fixture
def models(spark):
    ids_by_model = {"child": [1, 1, 1, 2, 7, 7, None, None], "parent": [1, 2, 2, None]}
    return {
        name: make_df(spark, "id int", [(value,) for value in ids])
        for name, ids in ids_by_model.items()
    }


def test_all_generic_tests_run_and_count_failing_rows_or_values(warehouse, models):
    tests = [
        not_null("child", "id"),
        unique("child", "id"),
        relationships("child", "id", "parent", "id"),
        WARNING_DATA_TEST,
    ]
    result = run_tests(warehouse.quality, models, tests)
    assert [(outcome.failures, outcome.status) for outcome in result.outcomes] == [
        *[(2, "error")] * 3,
        (3, "warn"),
    ]
    assert warehouse.quality.snapshot().notes[data_tests.TESTS_PASSED] is False


def test_model_is_scanned_twice_regardless_of_test_count(spark, warehouse, models):
    df = make_df(
        spark,
        "id int, a int, b int",
        [(1, 1, None), (1, 7, 7), (None, None, 8), (None, 2, None)],
    )
    instrumented_df, get_scan_count = with_scan_counter(df)
    tests = [*(not_null("wide", column) for column in df.columns), unique("wide", "id")]
    tests += [relationships("wide", column, "parent", "id") for column in "ab"]
    result = run_tests(warehouse.quality, models | {"wide": instrumented_df}, tests)
    assert [outcome.failures for outcome in result.outcomes] == [2, 1, 2, 1, 1, 2]
    assert get_scan_count() == 2


def test_warning_does_not_fail_run(warehouse, models):
    assert run_tests(
        warehouse.quality,
        models,
        [relationships("parent", "id", "child", "id"), WARNING_DATA_TEST],
    ).passed


def test_broken_data_test_is_recorded_as_error_without_blocking_others(
    warehouse, models
):
    broken_test = not_null("absent", "id")
    with pytest.raises(ExceptionGroup):
        run_tests(warehouse.quality, models, [broken_test, WARNING_DATA_TEST])
    statuses = {
        name: outcome.status
        for name, outcome in read_outcomes(warehouse.quality).items()
    }
    assert statuses == {broken_test.name: "error", WARNING_DATA_TEST.name: "warn"}


@pytest.mark.parametrize(
    ("check", "status"),
    [
        (queries.check_capacity, "warn"),
        (queries.check_capacity_as_of, "warn"),
        (queries.check_one_open_version, "error"),
        (queries.check_duplicate_snapshots, "error"),
        (queries.check_orphan_stations, "error"),
        (queries.check_fact_keys, "error"),
    ],
)
def test_check_returns_failing_rows_and_records_severity(
    spark, awkward, warehouse, check, status
):
    failure_count = check(spark, awkward, warehouse.path).count()
    outcome = read_outcomes(warehouse.quality)[check.__name__]
    assert (outcome.failures, outcome.status) == (failure_count, status)
