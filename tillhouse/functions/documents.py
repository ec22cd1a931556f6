"""Strict parsing of JSON documents of any size, independent of the session configuration.

A *value* is a string column. Spark's JSON parser returns objects, arrays, numbers and booleans as JSON text, but
unquotes strings, making ``"7"`` and ``7`` indistinguishable. Every string is therefore prefixed with a marker before
parsing. Objects and arrays are parsed one level at a time, so a type mismatch in one value never affects its siblings.
For duplicate keys, the last occurrence is kept.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    substr,
    transform,
    when,
)

from tillhouse.functions.columns import ColumnOrName, as_column, bind

STRING_MARKER = "'"
JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
END_SENTINEL = "end of document"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
FALSY_PATTERN = (
    rf"^(?:false|-?0(?:\.0+)?(?:[eE][+-]?\d+)?|{STRING_MARKER}|\[\s*\]|\{{\s*\}})\z"
)


def parse_json_document(text: ColumnOrName) -> Column:
    """Parse a JSON document, returning null unless the text is exactly one valid JSON value.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in an array and followed by
    a sentinel, which is parsed as the second element only if there is nothing in between.
    """
    marked_json = regexp_replace(text, JSON_STRING_PATTERN, f'"{STRING_MARKER}$1')
    parsed = from_json(
        concat(lit("["), marked_json, lit(f',"{END_SENTINEL}"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return bind(
        parsed,
        lambda items: when(
            get(items, 1) == END_SENTINEL, coalesce(get(items, 0), lit("null"))
        ),
    )


def json_elements(value: ColumnOrName) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return _parse_container(value, "[", "array<string>")


def json_fields(value: ColumnOrName, names: Iterable[str]) -> Column:
    """Extract the named fields of a JSON object as a struct. Missing fields are null; non-objects return null."""
    marked_schema, output_schema = (
        f"struct<{', '.join(f'`{prefix}{name}`: string' for name in names)}>"
        for prefix in (STRING_MARKER, "")
    )
    return _parse_container(value, "{", marked_schema).cast(output_schema)


def json_members(value: ColumnOrName) -> Column:
    """Return a JSON object's entries as an array of ``key``/``value`` structs, or null for any other type."""

    def deduplicate_keys(entries: Column) -> Column:
        reversed_entries = reverse(entries)
        unique_entries = F.filter(
            reversed_entries,
            lambda entry, i: array_position(reversed_entries["key"], entry["key"])
            == i + 1,
        )
        return transform(
            unique_entries,
            lambda entry: entry.withField("key", json_text(entry["key"])),
        )

    return bind(
        map_entries(_parse_container(value, "{", "map<string, string>")),
        deduplicate_keys,
    )


def json_text(value: Column) -> Column:
    """Strip the marker from a string value. Other values are returned as JSON text."""
    return when(value.startswith(STRING_MARKER), substr(value, lit(2))).otherwise(value)


def json_integer(value: Column) -> Column:
    """Cast an integer literal to bigint. Other values, such as ``"7"``, ``7.5`` or ``true``, become null."""
    return when(value.rlike(r"^-?\d+\z"), value.try_cast("bigint"))


def json_flag(value: Column) -> Column:
    """Convert a value to a boolean: false for false, zero and empty values, null for null, and true otherwise."""
    return ~value.rlike(FALSY_PATTERN)


def _parse_container(value: ColumnOrName, bracket: str, sql_type: str) -> Column:
    return bind(
        as_column(value),
        lambda text: when(
            text.startswith(bracket), from_json(text, sql_type, STRICT_JSON_OPTIONS)
        ),
    )
