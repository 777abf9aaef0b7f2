"""Column expressions shared by the operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, transform


def text_or_empty(text: Column | str) -> Column:
    """Normalize operator input by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it in a loop over an array."""
    return transform(array(value), lambda x: func(x))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
