"""Helpers for comparing Spark results with DuckDB results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeflow.named_queries import Query, sql_definition
from spokeflow.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each source table present in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql_definition(
    result: DataFrame | pa.Table, query: Query, data_dir: str
) -> None:
    """Assert that the result has the same schema and rows as the query's SQL definition run on `data_dir`."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert_same_rows(
        actual, connect_duckdb(data_dir).sql(sql_definition(query)).to_arrow_table()
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables are equal, ignoring row order. Floats use a tolerance to allow for summation order."""
    connection = duckdb.connect()
    relations = [connection.from_arrow(table) for table in (actual, expected)]
    assert relations[0].columns == relations[1].columns
    assert relations[0].types == relations[1].types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        f'"{name}"' for name in actual.column_names if name not in float_columns
    ]
    order_by = ", ".join(
        [*exact_columns, *(f'round("{name}", 6)' for name in float_columns)]
    )
    actual, expected = (
        relation.order(order_by).to_arrow_table() for relation in relations
    )
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-8, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                (left, right) for left, right in row_pairs if left[name] != right[name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )
