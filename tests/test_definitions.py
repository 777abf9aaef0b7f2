"""Tests that every query with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from spokeflow import settings
from spokeflow.named_queries import named_queries, sql_definition
from spokeflow.session import submit
from spokeflow.sinks.scratch import temporary_scratch
from tests.comparison import assert_matches_sql_definition
from tests.conftest import LARGE_SCALE_PLAN_CONF
from tests.frames import write_source_tables

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]


def run_selected_queries(spark, request, source_dir):
    """Run the queries selected for the requesting test class and return their futures by name.

    Planning dominates the runtime on tables this small, so the queries run concurrently.
    """

    def run_query(name):
        with temporary_scratch(spark):
            return QUERIES[name](spark, source_dir).toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: submit(pool, spark, partial(run_query, name)) for name in query_names
        }


class TestOrdinaryTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, spark, request, medium):
        return run_selected_queries(spark, request, medium)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql_definition(self, outcomes, medium, name):
        assert_matches_sql_definition(outcomes[name].result(), QUERIES[name], medium)


class TestAwkwardTablesWithLargeScalePlans:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, spark, request, awkward):
        with settings.overridden(spark, LARGE_SCALE_PLAN_CONF):
            return run_selected_queries(spark, request, awkward)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql_definition(self, outcomes, awkward, name):
        assert_matches_sql_definition(outcomes[name].result(), QUERIES[name], awkward)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def empty(cls, spark, tmp_path_factory):
        return write_source_tables(tmp_path_factory.mktemp("empty"))

    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, spark, request, empty):
        return run_selected_queries(spark, request, empty)

    @pytest.mark.parametrize("name", QUERIES)
    def test_handles_empty_input(self, outcomes, empty, name):
        if name in QUERIES_WITH_SQL:
            assert_matches_sql_definition(outcomes[name].result(), QUERIES[name], empty)
        elif name == "reclaim_warehouse_storage":
            assert outcomes[name].result()["rows_on_disk"].to_pylist() == [0] * 6
        else:
            assert outcomes[name].result().drop_null().num_rows == 0
