"""Repair and redrive calls rejected by the count queries, using only data from the message itself."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat,
    lit,
    map_entries,
    struct,
    transform,
    translate,
    when,
)

from callblotter.functions.conditions import all_present
from callblotter.functions.json_text import (
    JSON_OBJECT_TYPE,
    parse_json,
    decode_utf8,
    deduplicate_keys,
)
from callblotter.functions.times import parse_time, utc_day
from callblotter.operators.calls import parse_call_events
from callblotter.operators.codec import encode_calls, with_event_time
from callblotter.plans.evaluation import cached, with_columns_once
from callblotter.schemas import CALL_FIELDS, CRIME_TYPE
from callblotter.sources.topics import Topic
from callblotter.streaming.intake import MESSAGE_ID
from callblotter.streaming.runner import StreamJob

_REQUIRED_FIELDS = (CRIME_TYPE, "disposition", "event_time")
_CLOCK_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"


def repair_rejected(messages: DataFrame) -> DataFrame:
    """Apply two repairs to each rejected message and return its call with a `repaired` success flag.

    Missing fields fall back to a case-insensitive key match. An unparseable `call_date_time` is then rebuilt
    from `call_date` and `call_time`. Only rejected messages are fully parsed.
    """
    rejected = parse_call_events(messages).filter(~all_present(*_REQUIRED_FIELDS))
    parsed = with_columns_once(
        rejected, record=parse_json(decode_utf8("msg_value"), JSON_OBJECT_TYPE)
    )
    records = with_columns_once(
        parsed, entries=map_entries(deduplicate_keys(col("record")))
    )
    fields = {name: _get_case_insensitive(name) for name in CALL_FIELDS}
    calls = with_columns_once(records.select(*MESSAGE_ID, "entries"), **fields)

    call_day = utc_day(parse_time(col("call_date")))
    call_time = col("call_time")
    raw_ts = col("call_date_time")
    rebuilt_ts = concat(call_day.cast("string"), lit("T"), call_time, lit(":00.000"))
    call_ts = coalesce(
        when(
            parse_time(raw_ts).isNull() & call_time.rlike(_CLOCK_TIME_PATTERN),
            rebuilt_ts,
        ),
        raw_ts,
    )
    events = with_event_time(
        calls.drop("entries").withColumn("call_date_time", call_ts)
    )
    return events.withColumn("repaired", all_present(*_REQUIRED_FIELDS))


def redrive(job: StreamJob, retry_topic: Topic) -> DataFrame:
    """Publish repaired calls to `retry_topic` and record every rejected message.

    A batch is recorded after it is published, so duplicates occur only on a failure between the two steps.
    """
    calls = repair_rejected(job.messages())
    output_cols = [*MESSAGE_ID, *_REQUIRED_FIELDS, "repaired"]
    attempts = job.table("output", calls.select(output_cols).schema)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if attempts.version < batch_id:
            with cached(batch):
                retry_topic.publish(encode_calls(batch.filter("repaired")))
                attempts.add(batch.select(output_cols), batch_id)

    job.for_each_batch(calls, publish_batch, attempts.last_written)
    return attempts.read()


def _get_case_insensitive(field: str) -> Column:
    """Return the value for key `field`, falling back to the smallest key that differs only in ASCII case."""

    def matches_field(entry: Column) -> Column:
        return (
            translate(entry["key"], string.ascii_uppercase, string.ascii_lowercase)
            == field
        )

    matches = F.filter("entries", matches_field)
    ranked = transform(
        matches, lambda entry: struct(entry["key"] != field, entry.alias("entry"))
    )
    return array_min(ranked)["entry"]["value"]
