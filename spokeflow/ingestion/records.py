"""Lossless storage of nested records in parent and child tables.

Each row retains its original JSON in `raw_record`. Every field outside an array is also flattened into a column, and
every array is exploded into a child table with one row per element. Parent and child rows are always written in the
same transaction. Externally collected rows have no raw JSON, so their child rows come from their typed array columns.
"""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    inline,
    inline_outer,
    isnull,
    lit,
    posexplode,
)
from pyspark.sql.types import ArrayType, StructType

from spokeflow.functions.json_values import as_list, mark_string_values, get_json_field
from spokeflow.ingestion import fields
from spokeflow.ingestion.fields import COLUMN_TYPES, Field, Path
from spokeflow.ingestion.layout import PARENT_KEY, POSITION_COLUMNS, Layout
from spokeflow.operators.rows import empty_dataframe, union_all
from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, Snapshot
from spokeflow.sinks.table import Table
from spokeflow.sources.schemas import declared_columns

RAW_RECORD = "raw_record"

_KIND_BY_SPARK_TYPE = {
    "int": "integer",
    "bigint": "integer",
    "double": "float",
    "boolean": "boolean",
    "string": "string",
}


def append_records(
    change: Transaction, table: Table, rows: DataFrame, days: Collection[date] = ()
) -> None:
    """Append rows with their flattened fields and child rows, overwriting the date partitions in `days`."""
    layout = Layout(change, table)
    output_rows = rows = rows.drop(*layout.columns().values())
    if RAW_RECORD in rows.columns:
        rows, _ = run_concurrently(
            change.spark,
            partial(materialize, rows),
            partial(_extend_layout, layout, rows),
        )
        output_rows = fields.with_field_columns(
            rows, mark_string_values(RAW_RECORD), layout.columns()
        )
    else:
        _extend_layout(layout, rows)
    writers = [
        partial(change.replace_days, table, output_rows, days),
        *_build_child_writers(change, layout, rows, days),
    ]
    run_concurrently(change.spark, *writers)


def replace_records(change: Transaction, table: Table, rows: DataFrame) -> None:
    """Overwrite the table and all its child tables from the given rows."""
    change.drop(*list_table_and_children(change, table))
    append_records(change, table, rows)


def rebuild_child_tables(
    change: Transaction, table: Table, rows: DataFrame, days: Collection[date]
) -> None:
    """Overwrite the given date partitions of the child tables with child rows derived from `rows`."""
    layout = Layout(change, table)
    _extend_layout(layout, rows)
    run_concurrently(
        change.spark, *_build_child_writers(change, layout, table.in_spans(rows), days)
    )


def list_table_and_children(snapshot: Snapshot, table: Table) -> list[Table]:
    """Return the table and all its child tables."""
    return [table, *Layout(snapshot, table).children().values()]


def read_original_records(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read the table without its partition and flattened columns, ready to be written to another destination."""
    return snapshot.read(table).drop(
        table.day_column, *Layout(snapshot, table).columns().values()
    )


def read_field_values(snapshot: Snapshot, table: Table) -> DataFrame:
    """Unpivot the columns added by schema evolution into one row per value."""
    values = fields.field_values(Layout(snapshot, table).columns())
    return snapshot.read(table).select(
        lit(table.name).alias("feed"), "doc_id", "record_index", inline(values)
    )


def read_element_values(snapshot: Snapshot, table: Table) -> DataFrame:
    """Unpivot the child tables into one row per value. An element with no values yields one row with null values."""
    layout = Layout(snapshot, table)
    schema = f"child_table string, doc_id bigint, record_index int, element string, {fields.VALUE_SCHEMA}"
    child_dfs = (
        snapshot.read(child).select(
            lit(layout.child_name(element_path)).alias("child_table"),
            *("doc_id", "record_index", "element"),
            inline_outer(fields.field_values(layout.columns(element_path))),
        )
        for element_path, child in layout.children().items()
    )
    return union_all([empty_dataframe(snapshot.spark, schema), *child_dfs])


def _extend_layout(layout: Layout, rows: DataFrame) -> None:
    inferred_fields = _get_typed_list_fields(rows)
    if RAW_RECORD in rows.columns:
        inferred_fields += fields.infer_fields(rows, mark_string_values(RAW_RECORD))
    layout.add(inferred_fields, declared_columns(layout.table.name), rows.columns)


def _get_typed_list_fields(rows: DataFrame) -> list[Field]:
    """Return a `Field` for each array column and for each field of its elements."""
    array_fields = []
    for column in (
        column for column in rows.schema if isinstance(column.dataType, ArrayType)
    ):
        element_type = column.dataType.elementType
        types_by_path = (
            {(field.name,): field.dataType for field in element_type}
            if isinstance(element_type, StructType)
            else {(): element_type}
        )
        array_fields.append(Field((column.name,), "array"))
        array_fields += [
            Field((column.name, None, *path), _KIND_BY_SPARK_TYPE[dtype.simpleString()])
            for path, dtype in types_by_path.items()
        ]
    return array_fields


def _build_child_writers(
    change: Transaction, layout: Layout, rows: DataFrame, days: Collection[date]
) -> list[Callable[[], None]]:
    key = [
        name
        for name in PARENT_KEY
        if name in rows.columns and name not in layout.columns().values()
    ]
    has_json = RAW_RECORD in rows.columns
    typed_fields = _get_typed_list_fields(rows)

    def write_child_table(element_path: Path, child: Table) -> None:
        columns = layout.columns(element_path)
        child_dfs = []
        if has_json:
            child_dfs.append(
                fields.with_field_columns(
                    _explode_json_elements(rows, key, element_path),
                    col("_json"),
                    columns,
                )
            )
        if Field(element_path[:-1], "array") in typed_fields:
            typed_columns = {
                field: name
                for field, name in columns.items()
                if (element_path + field.path, field.kind) in typed_fields
            }
            child_dfs.append(
                _explode_typed_elements(
                    rows.filter(isnull(RAW_RECORD)) if has_json else rows,
                    key,
                    element_path,
                    typed_columns,
                )
            )
        if child_dfs:
            change.replace_days(child, union_all(child_dfs).drop("_json"), days)

    return [
        partial(write_child_table, element_path, child)
        for element_path, child in layout.children().items()
    ]


def _explode_json_elements(
    parent_rows: DataFrame, key: list[str], element_path: Path
) -> DataFrame:
    """Return one row per array element at `element_path`, with its `_json` in `mark_string_values` format."""
    rows = parent_rows.select(
        *key, lit("").alias("element"), mark_string_values(RAW_RECORD).alias("_json")
    )
    for segment in element_path:
        if segment is None:
            rows = rows.select(
                *key,
                "element",
                posexplode(as_list(col("_json"))).alias("list_index", "_json"),
            )
            rows = rows.withColumn("element", concat_ws("/", "element", "list_index"))
        else:
            child_pointer = concat("element", lit(fields.to_json_pointer((segment,))))
            rows = rows.withColumns(
                {
                    "element": child_pointer,
                    "_json": get_json_field(col("_json"), segment),
                }
            )
    return rows


def _explode_typed_elements(
    parent_rows: DataFrame,
    key: list[str],
    element_path: Path,
    columns: dict[Field, str],
) -> DataFrame:
    def extract_value(field: Field) -> Column:
        return reduce(
            lambda value, name: value[name], field.path, col("_element")
        ).cast(COLUMN_TYPES[field.kind])

    rows = parent_rows.select(
        *key, posexplode(element_path[0]).alias("list_index", "_element")
    )
    with_pointer = rows.withColumn(
        "element",
        concat_ws("/", lit(fields.to_json_pointer(element_path[:1])), "list_index"),
    )
    return with_pointer.select(
        *key,
        *POSITION_COLUMNS,
        *(extract_value(field).alias(name) for field, name in columns.items()),
    )
