"""JSON encoding and decoding of calls in messages and files. Supports both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct, to_json

from callblotter.functions.conditions import all_present
from callblotter.functions.json_text import (
    KEEP_NULLS_OPTIONS,
    may_contain_text,
    parse_json,
    parse_records,
    decode_utf8,
)
from callblotter.functions.times import parse_time
from callblotter.plans.evaluation import with_columns_once
from callblotter.schemas import (
    CALL_FIELDS,
    CODE_SCHEMA,
    CRIME_TYPE,
    build_string_schema,
)


def encode_calls(calls: DataFrame) -> DataFrame:
    """Serialise each call to `msg_value`: a UTF-8 JSON object with all call fields, including explicit nulls."""
    return calls.select(
        to_json(struct(*CALL_FIELDS), KEEP_NULLS_OPTIONS)
        .cast("binary")
        .alias("msg_value")
    )


def decode_calls(messages: DataFrame, fields: Sequence[str] = CALL_FIELDS) -> DataFrame:
    """Add the call fields parsed from each message's `msg_value`; all are null if it is not a JSON object.

    Spark does not prune unused fields from the JSON schema, so each job passes the `fields` it needs. The
    parser still validates the others, so the values are the same as with the full call schema.
    """
    return messages.select(
        "*",
        inline(
            array(parse_json(decode_utf8("msg_value"), build_string_schema(fields)))
        ),
    )


def decode_files(files: DataFrame, fields: Sequence[str] = CALL_FIELDS) -> DataFrame:
    """Explode each file's `content` into one row per record. Unparseable files produce no rows."""
    return files.select(
        "*", inline(parse_records(col("content"), build_string_schema(fields)))
    ).drop("content")


def decode_code_versions(files: DataFrame) -> DataFrame:
    """Parse each version of the code list into an `entries` array, dropping unparseable versions."""
    parsed = with_columns_once(
        files, entries=parse_records(col("content"), CODE_SCHEMA)
    )
    return parsed.filter(col("entries").isNotNull()).select(
        "delivered_at", "file_id", "entries"
    )


def with_event_time(calls: DataFrame) -> DataFrame:
    """Add `event_time`: the call's `call_date_time` parsed as a timestamp, or null if parsing fails."""
    return with_columns_once(calls, event_time=parse_time(col("call_date_time")))


def filter_timed_calls(calls: DataFrame, *required_fields: str) -> DataFrame:
    """Add `event_time` and keep the calls that have it and all `required_fields`."""
    return with_event_time(calls).filter(all_present("event_time", *required_fields))


def decode_timed_calls(messages: DataFrame, *fields: str) -> DataFrame:
    """Add `event_time` and the given call fields, dropping messages without an event time."""
    return filter_timed_calls(decode_calls(messages, [*fields, "call_date_time"]))


def decode_calls_of_types(
    messages: DataFrame, crime_types: Sequence[str], *fields: str
) -> DataFrame:
    """Like `decode_timed_calls`, but only for `crime_types`. A prefilter avoids parsing most other messages."""
    candidates = messages.filter(may_contain_text(col("msg_value"), *crime_types))
    return decode_timed_calls(candidates, CRIME_TYPE, *fields).filter(
        col(CRIME_TYPE).isin(*crime_types)
    )
