"""Raw message ingestion: inspection, validation and deduplication."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_size,
    coalesce,
    col,
    concat,
    inline,
    lit,
    map_filter,
    map_keys,
    octet_length,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from callblotter.functions import json_text
from callblotter.functions.conditions import first_matching_case
from callblotter.functions.digests import row_digest
from callblotter.functions.json_text import (
    JSON_OBJECT_TYPE,
    json_type,
    parse_json,
    decode_utf8,
)
from callblotter.functions.times import utc_day
from callblotter.operators.codec import decode_calls, with_event_time
from callblotter.plans.evaluation import with_columns_once
from callblotter.schemas import CALL_FIELDS, CALL_SCHEMA, CRIME_TYPE
from callblotter.sources.topics import OFFSET_ORDER
from callblotter.streaming.runner import StreamJob

MESSAGE_ID = ("msg_partition", "msg_offset")


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Return each message's JSON type, key count (for objects) and full text, without applying a schema.

    `kind` is `missing` for a null value and `invalid` for anything but a single UTF-8 JSON value.
    """
    text = col("text")
    inferred_type = json_type(text)
    parsed_as_array = parse_json(
        concat(lit("["), text, lit("]")), ArrayType(StringType())
    )
    parsed = with_columns_once(
        with_columns_once(messages, text=decode_utf8("msg_value")),
        key_count=when(
            inferred_type == "object",
            json_text.key_count(parse_json(text, JSON_OBJECT_TYPE)),
        ),
        is_other_value=when(
            inferred_type != "object", array_size(parsed_as_array) == 1
        ),
    )
    is_valid = coalesce("is_other_value", col("key_count").isNotNull())
    kind = first_matching_case(
        missing=col("msg_value").isNull(), invalid=~is_valid
    ).otherwise(inferred_type)
    return parsed.select(
        *MESSAGE_ID,
        kind.alias("kind"),
        "key_count",
        when(is_valid, text).alias("content"),
    )


def build_landing_rows(messages: DataFrame) -> DataFrame:
    """Return one row per message, with all raw call fields, the event time and its day."""
    calls = with_event_time(decode_calls(messages))
    return calls.select(
        *MESSAGE_ID, *CALL_FIELDS, "event_time", utc_day("event_time").alias("call_day")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message with its `verdict`. Rejected messages include the `reason` and their raw bytes."""
    parsed = with_columns_once(
        messages, call=parse_json(decode_utf8("msg_value"), CALL_SCHEMA)
    )
    reason = first_matching_case(
        no_value=col("msg_value").isNull(),
        not_object=col("call").isNull(),
        no_type=col(CRIME_TYPE).isNull(),
        no_disposition=col("disposition").isNull(),
        no_time=col("call_date_time").isNull(),
        bad_time=col("event_time").isNull(),
    )
    is_rejected = col("reason").isNotNull()
    return (
        with_event_time(parsed.select("*", "call.*"))
        .withColumn("reason", reason)
        .select(
            *MESSAGE_ID,
            *CALL_FIELDS,
            "event_time",
            "reason",
            when(is_rejected, col("msg_value")).alias("msg_value"),
            when(is_rejected, "rejected").otherwise("accepted").alias("verdict"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count unknown, missing and non-string fields per arrival day, relative to the call schema."""

    def build_issues(names: Column, issue: str) -> Column:
        return transform(
            names, lambda name: struct(name.alias("key"), lit(issue).alias("issue"))
        )

    expected_keys = lit([f'"{name}' for name in CALL_FIELDS])
    actual_keys = map_keys("record")
    non_string_fields = map_filter(
        json_text.deduplicate_keys(col("record")),
        lambda _, value: ~value.startswith('"'),
    )
    issues = concat(
        build_issues(array_except(actual_keys, expected_keys), "unknown"),
        build_issues(array_except(expected_keys, actual_keys), "absent"),
        build_issues(
            array_intersect(map_keys(non_string_fields), expected_keys), "not_text"
        ),
    )
    quoted = json_text.keep_opening_quotes(decode_utf8("msg_value"))
    return (
        with_columns_once(messages, record=parse_json(quoted, JSON_OBJECT_TYPE))
        .select(utc_day("msg_timestamp").alias("arrival_day"), inline(issues))
        .groupBy(
            "arrival_day",
            json_text.strip_opening_quote(col("key")).alias("field_name"),
            "issue",
        )
        .count()
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Emit each version of a call once, however late its duplicates arrive.

    The state store holds digests rather than calls. Streaming deduplication has no map-side step before its
    shuffle, so each Arrow batch is first deduplicated statelessly to reduce bursts of duplicates.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["version"].unique(), batch["version"]))

    calls = decode_calls(messages).filter(col("crime_id").isNotNull())
    keyed = calls.select(*CALL_FIELDS, row_digest(*CALL_FIELDS).alias("version"))
    return (
        keyed.mapInArrow(deduplicate_within_batches, keyed.schema)
        .dropDuplicates(["version"])
        .select(*CALL_FIELDS)
    )


def value_bytes() -> Column:
    """Return the size of a message's value in bytes, or null if the value is null."""
    return octet_length("msg_value").cast("bigint").alias("value_bytes")


def record_batches(job: StreamJob) -> DataFrame:
    """Store each message's size and the ID of the micro-batch that delivered it."""
    output = job.table(
        "output",
        "msg_partition int, msg_offset bigint, value_bytes bigint, batch_id bigint",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        output.add(batch.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id)

    sizes = job.messages(
        OFFSET_ORDER, lambda messages: messages.select(*MESSAGE_ID, value_bytes())
    )
    job.for_each_batch(sizes, write_batch, output.last_written)
    return output.read()
