"""Finding the fields that JSON records deliver, at any depth, and turning them into columns and back."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    octet_length,
    struct,
    transform,
    when,
)

from spokeflow.functions.json_values import (
    as_json,
    as_list,
    as_number,
    as_text,
    json_type,
    object_fields,
    outline,
    parse_fields,
    evaluate_once,
)
from spokeflow.operators.rows import with_columns_once
from spokeflow.sinks.scratch import materialize

# The names that lead to a value. None stands for every element of a list.
Path = tuple[str | None, ...]

# The column type of each kind of value. An integer beyond 64 bits keeps its digits, and a list its JSON.
COLUMN_TYPES = {
    "integer": "bigint",
    "long_integer": "string",
    "float": "double",
    "boolean": "boolean",
    "string": "string",
    "array": "string",
}
VALUE_SCHEMA = "field string, json_type string, text_value string, float_value double"

_LEVELS_PER_PASS = 3


class Field(NamedTuple):
    """The values of one kind at one place in the records."""

    path: Path
    kind: str


def infer_fields(records: DataFrame, record: Column) -> list[Field]:
    """The fields that have a value in any of the marked records, the commonest first.

    Only distinct outlines are taken apart, a few levels in each pass, for as long as there are deeper ones.
    """
    outlines = (
        records.groupBy(outline(record).alias("text"))
        .count()
        .filter(col("text").startswith("{"))
    )
    path, text = col("path"), col("text")
    members = transform(
        object_fields(text),
        lambda own: _build_node(array_append(path, own["key"]), own["value"]),
    )
    elements = transform(
        as_list(text),
        lambda own: _build_node(array_append(path, lit(None).cast("string")), own),
    )
    finished = array(struct(path, col("kind"), lit(None).cast("string").alias("text")))
    next_level = inline(concat(finished, coalesce(members, elements, array())))

    nodes = outlines.select(
        "count", inline(array(_build_node(array().cast("array<string>"), text)))
    )
    counts: Counter[Field] = Counter()
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.select("count", next_level)
        found = (
            nodes.groupBy("path", "kind")
            .agg(F.sum("count").alias("n"), count(text).alias("unopened"))
            .collect()
        )
        counts |= Counter(
            {
                Field(tuple(row.path), row.kind): row.n
                for row in found
                if row.kind in COLUMN_TYPES
            }
        )
        if not any(row.unopened for row in found):
            return sorted(counts, key=lambda field: (-counts[field], repr(field)))
        nodes = materialize(nodes.filter(text.isNotNull()))


def with_field_columns(
    rows: DataFrame, value: Column, columns: Mapping[Field, str]
) -> DataFrame:
    """Add the named column for each field of a marked value, outside its lists. Each object is parsed once."""
    parsed, texts = with_columns_once(rows, _value=value), {(): col("_value")}
    for depth in range(max((len(field.path) for field in columns), default=0)):
        wanted = defaultdict(set)
        for path in (field.path for field in columns if len(field.path) > depth):
            wanted[path[:depth]].add(path[depth])
        objects = {}
        for parent, names in wanted.items():
            alias = f"_object_{depth}_{len(objects)}"
            objects[alias] = _extract_fields(texts[parent], sorted(names))
            texts |= {
                (*parent, name): col(alias)[number]
                for number, name in enumerate(sorted(names))
            }
        parsed = with_columns_once(parsed, **objects)
    added = (
        _cast_to_kind(texts[field.path], field.kind).alias(name)
        for field, name in columns.items()
    )
    return parsed.select(*rows.columns, *added) if columns else rows


def field_values(columns: Mapping[Field, str]) -> Column:
    """An array with a `VALUE` for each of these columns that holds a string, number or boolean in the row."""

    def described(field: Field, value: Column) -> Column:
        text, number = (
            (lit(None), value) if field.kind == "float" else (value, lit(None))
        )
        parts = struct(
            lit(to_json_pointer(field.path)),
            lit(field.kind.removeprefix("long_")),
            text,
            number,
        )
        return when(value.isNotNull(), parts.cast(f"struct<{VALUE_SCHEMA}>"))

    values = (
        described(field, col(name))
        for field, name in columns.items()
        if field.kind != "array"
    )
    return array_compact(array(*values).cast(f"array<struct<{VALUE_SCHEMA}>>"))


def to_json_pointer(names: tuple[str, ...]) -> str:
    """The JSON Pointer that leads through these names."""
    return "".join("/" + name.replace("~", "~0").replace("/", "~1") for name in names)


def _extract_fields(value: Column, names: list[str]) -> Column:
    """The named fields of an object as an array. They are picked by number, as names may differ only in case."""
    numbers = [f"n{number}" for number in range(len(names))]
    numbered = parse_fields(value, *names).cast(
        f"struct<{', '.join(f'{number}: string' for number in numbers)}>"
    )
    return evaluate_once(
        numbered, lambda members: array(*(members[number] for number in numbers))
    )


def _infer_kind(value: Column) -> Column:
    is_long = (
        (octet_length(value) > 18)
        & value.rlike(r"\A-?[0-9]+\z")
        & value.try_cast("bigint").isNull()
    )
    return when(is_long, "long_integer").otherwise(json_type(value))


def _build_node(path: Column, value: Column) -> Column:
    """Only objects and lists keep their `text`, until they have been opened."""
    unopened = when(value.startswith("{") | value.startswith("["), value)
    return struct(
        path.alias("path"), _infer_kind(value).alias("kind"), unopened.alias("text")
    )


def _cast_to_kind(value: Column, kind: str) -> Column:
    decode = {"string": as_text, "array": as_json, "float": as_number}.get(kind)
    return when(
        _infer_kind(value) == kind,
        decode(value) if decode else value.try_cast(COLUMN_TYPES[kind]),
    )
