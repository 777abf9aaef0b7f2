"""Parsing helpers for JSON with inconsistent field types.

With a string schema, Spark's parser returns any value as text but strips the quotes from JSON strings, so `7` and
`"7"` are indistinguishable. Documents are therefore *marked* first: every string value is prefixed with an apostrophe,
so the JSON type can be inferred from the text at any depth. The `as_*` functions take this marked text, accept the
formats that feeds are known to use, and return null for anything else; they never raise.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    map_entries,
    regexp_replace,
    reverse,
    size,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

# By default the parser rejects strings longer than 20 million characters and numbers longer than 1,000.
UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}

# Randomly generated per process, so it cannot collide with document content.
_END_SENTINEL = uuid4().hex
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _END_SENTINEL,
}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_UP_TO_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_CONTENT}"\s*+:)*+")'
_UP_TO_NEXT_DIGITS = rf'\G((?:[^"\d]++|"{_STRING_CONTENT}")*+)\d{{1,18}}+(?!\d)'
# Matches the parser's serialization of a number that overflows a double.
_OVERFLOW_PATTERN = r'"(?<![^:,\[]")(-?)Infinity"(?!:)'


def mark_string_values(json: Column | str) -> Column:
    """Prefix the content of every JSON string value with an apostrophe."""
    return regexp_replace(
        json, f'{_UP_TO_NEXT_STRING_VALUE}({_STRING_CONTENT}")', "$1'$2"
    )


def as_json(value: Column) -> Column:
    """Convert a marked value back to plain JSON."""
    finite = when(
        value.contains("Infinity"),
        regexp_replace(value, _OVERFLOW_PATTERN, r"$1\1e999"),
    ).otherwise(value)
    unmarked = regexp_replace(
        finite, f"""{_UP_TO_NEXT_STRING_VALUE}'({_STRING_CONTENT}")""", "$1$2"
    )
    quoted = regexp_replace(to_json(array(as_text(value))), r"\A.|.\z", "")
    return (
        when(value.startswith("'"), quoted)
        .when(value.contains("'"), unmarked)
        .otherwise(finite)
    )


def parse(text: Column | str, schema: StructType | str) -> Column:
    """Parse standard JSON with an explicit schema. Values that do not match the schema become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS | UNLIMITED_LENGTH_OPTIONS)


def parse_fields(value: Column, *names: str) -> Column:
    """Extract the named fields of a JSON object as strings. Duplicate keys resolve to the last value."""
    return parse(
        when(value.startswith("{"), value),
        StructType([StructField(name, StringType()) for name in names]),
    )


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is wrapped
    in an array with a sentinel, which must parse as the second and last element.
    """
    elements = parse(
        concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')), "array<string>"
    )
    return F.slice(elements, 2, 2).eqNullSafe(array(lit(_END_SENTINEL)))


def parse_document(text: Column | str, fields: str) -> Column:
    """Parse the declared `fields` as marked values. Return null unless the text is exactly one JSON object."""
    wrapped = concat(
        lit("["), mark_string_values(text), lit(f',{{"end_mark": "{_END_SENTINEL}"}}]')
    )
    elements = parse(wrapped, f"array<struct<{fields}, end_mark: string>>")
    return evaluate_once(
        elements, lambda pair: when(get(pair, 1)["end_mark"] == _END_SENTINEL, pair[0])
    )


def outline(text: Column | str) -> Column:
    """Mask JSON values, preserving keys and types: `{"a": 12.5, "b": "'x"}` becomes `{"a": 0.0, "b": "'"}`.

    The result has low cardinality, so records can be aggregated by it before their structure is inspected.
    """
    masked = regexp_replace(
        text, f"""{_UP_TO_NEXT_STRING_VALUE}('?){_STRING_CONTENT}(")""", "$1$2$3"
    )
    return regexp_replace(masked, _UP_TO_NEXT_DIGITS, r"$1\0")


def object_fields(value: Column) -> Column:
    """Return the fields of a JSON object as an array of (`key`, `value`) structs, or null for non-objects.

    Duplicate keys resolve to the last value.
    """
    fields = map_entries(
        parse(when(value.startswith("{"), value), "map<string, string>")
    )
    return evaluate_once(fields, _deduplicate_fields)


def json_type(value: Column) -> Column:
    """Infer the JSON type: null, string, boolean, array, object, integer (no fraction or exponent) or float."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith("'"), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("float")
    )


def as_integer(value: Column, data_type: str = "int") -> Column:
    """Cast a JSON integer or string of digits to `data_type`, returning null on overflow."""
    return when(
        value.rlike(r"\A[-']?[0-9]+\z"), ltrim(value, lit("'")).try_cast(data_type)
    )


def as_flag(value: Column) -> Column:
    """Convert true/false or 1/0 to a boolean."""
    return when(value.isin("true", "1"), True).when(value.isin("false", "0"), False)


def as_number(value: Column) -> Column:
    """Cast any JSON number to a double."""
    return btrim(value, lit('"')).try_cast("double")


def as_text(value: Column) -> Column:
    """Return the unescaped content of a JSON string, or the text of any other scalar."""
    is_scalar = ~value.startswith("[") & ~value.startswith("{")
    return when(value.startswith("'"), substr(value, lit(2))).when(is_scalar, value)


def as_list(value: Column) -> Column:
    """Parse a JSON array into an array of strings."""
    return parse(when(value.startswith("["), value), "array<string>")


def get_json_field(value: Column, name: str) -> Column:
    """Extract one field of a JSON object as a string."""
    return parse_fields(value, name)[name]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` through a Spark lambda so that `value` is evaluated once, however often it is referenced."""
    return transform(array(value), func)[0]


def _deduplicate_fields(fields: Column) -> Column:
    reversed_keys = reverse(fields["key"])
    return F.filter(
        fields,
        lambda field, i: array_position(reversed_keys, field["key"])
        == size(fields) - i,
    )
