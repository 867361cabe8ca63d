"""Strict JSON parsing. Input that is not exactly one well-formed value parses to null."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    concat,
    forall,
    from_json,
    get,
    lit,
    ltrim,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    transform,
    transform_values,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from callblotter.functions.conditions import first_matching_case

JSON_OBJECT_TYPE = MapType(StringType(), StringType())

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# Randomized so that input data cannot spoof the marker.
_NUMBER_MARKER = secrets.token_hex(8)

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING_LITERAL = f'"({_STRING_CONTENT})"'

# The parser reformats -0 and numbers with a fraction or exponent. The first pattern is a cheap pre-check for
# these numbers. The second matches them exactly by skipping the strings and integers between them.
_REFORMATTABLE_NUMBER_HINT = r"[-.eE](?:(?<=-)0|(?<=\d[.eE])[-+\deE]++)\s*+[,\]}]"
_NEXT_REFORMATTABLE_NUMBER = (
    rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}"|(?:0|-?[1-9]\d*+)(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,\]}])"
)


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(raw)


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if any part is malformed or does not match the schema.

    `from_json` alone returns partial results for corrupt input and ignores anything after the first value.
    The input is therefore wrapped in an envelope and accepted only if the parser reports no corrupt record and
    finds the envelope's sentinel key directly after the value. String fields accept any value as JSON text.
    If all leaf types are strings, numbers are parsed as marked strings to preserve their original formatting.
    """
    wrapped = concat(
        lit('{"frame":{"value":'), text, lit(f',"{_NUMBER_MARKER}":null}}}}')
    )
    schema = (
        StructType()
        .add("frame", MapType(StringType(), data_type))
        .add("damage", StringType())
    )
    preserve_numbers = set(_get_leaf_types(data_type)) == {StringType()}

    def parse(has_numbers: Column) -> Column:
        def unwrap(result: Column) -> Column:
            value = map_values(result["frame"])[0]
            if preserve_numbers:
                value = when(has_numbers, _unmark_numbers(value, data_type)).otherwise(
                    value
                )
            return when(
                result["damage"].isNull()
                & (map_keys(result["frame"]) == lit(["value", _NUMBER_MARKER])),
                value,
            )

        marked = when(
            has_numbers,
            regexp_replace(
                wrapped, _NEXT_REFORMATTABLE_NUMBER, f'$1"{_NUMBER_MARKER}($2)"'
            ),
        ).otherwise(wrapped)
        parsed = from_json(
            marked,
            schema,
            {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"},
        )
        return transform(array(parsed), unwrap)[0]

    return (
        transform(array(wrapped.rlike(_REFORMATTABLE_NUMBER_HINT)), parse)[0]
        if preserve_numbers
        else parse(lit(False))
    )


def _get_leaf_types(data_type: DataType) -> list[DataType]:
    match data_type:
        case StructType():
            return [
                leaf for field in data_type for leaf in _get_leaf_types(field.dataType)
            ]
        case ArrayType(elementType=inner_type) | MapType(valueType=inner_type):
            return _get_leaf_types(inner_type)
    return [data_type]


def _unmark_numbers(value: Column, data_type: DataType) -> Column:
    """Restore marked strings to their original numeric literals, including inside nested JSON text."""
    match data_type:
        case StructType():
            fields = (
                _unmark_numbers(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return when(value.isNotNull(), struct(*fields))
        case ArrayType(elementType=inner_type):
            return transform(
                value, lambda element: _unmark_numbers(element, inner_type)
            )
        case MapType(valueType=inner_type):
            return transform_values(
                value, lambda _, map_value: _unmark_numbers(map_value, inner_type)
            )
    return regexp_replace(value, rf'"?{_NUMBER_MARKER}\(([^)]*)\)"?', "$1")


def parse_records(text: Column, record_type: DataType) -> Column:
    """Parse `text` as a single JSON array of objects, returning null if it is not one."""
    parsed = array(parse_json(text, ArrayType(record_type)))
    return get(
        F.filter(
            parsed, lambda records: forall(records, lambda record: record.isNotNull())
        ),
        0,
    )


def is_json_object(text: Column) -> Column:
    """Return true if `text` is exactly one JSON object."""
    return parse_json(text, StructType()).isNotNull()


def json_type(text: Column) -> Column:
    """Return the type of a well-formed JSON value: object, array, string, number, boolean or null."""
    first_char = substring(ltrim(text, lit(" \t\r\n")), 1, 1)
    return first_matching_case(
        null=text.isNull() | (first_char == "n"),
        string=first_char == '"',
        object=first_char == "{",
        array=first_char == "[",
        boolean=first_char.isin("t", "f"),
    ).otherwise("number")


def key_count(record: Column) -> Column:
    """Count the distinct keys in a record parsed as `JSON_OBJECT_TYPE`."""
    return array_size(array_distinct(map_keys(record)))


def deduplicate_keys(record: Column) -> Column:
    """Keep the last value for each key in a `JSON_OBJECT_TYPE` record, since the parser retains duplicate keys."""
    keys = map_keys(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    deduplicated_entries = F.filter(map_entries(record), is_last_occurrence)
    return when(key_count(record) == size(keys), record).otherwise(
        map_from_entries(deduplicated_entries)
    )


def keep_opening_quotes(text: Column) -> Column:
    """Rewrite JSON so that each key and string value retains its opening quote after parsing.

    When parsed as `JSON_OBJECT_TYPE`, the number 1 and the string "1" produce the same text. The opening quote
    lets `json_type` distinguish them. Use `strip_opening_quote` to restore a key.
    """
    return regexp_replace(text, _STRING_LITERAL, r'"\\"$1"')


def strip_opening_quote(text: Column) -> Column:
    """Undo `keep_opening_quotes` on a parsed key or string."""
    return substr(text, lit(2))


def may_contain_text(raw: Column, *values: str) -> Column:
    """Build a cheap prefilter on raw JSON bytes that is false only if no field can equal any of `values`.

    Selective jobs use this to skip parsing most messages, since strings without escapes appear verbatim in the
    bytes. A value that does not start with a letter disables the filter: it could be a number or nested JSON,
    both of which have multiple representations.
    """
    if not all(value[:1].isalpha() for value in values):
        return lit(True)
    text = raw.cast("string")
    may_match = text.contains("\\")
    for value in values:
        may_match = text.contains(value) | may_match
    return may_match
