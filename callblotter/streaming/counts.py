"""Call counts by outcome and time. Functions that take a DataFrame support both batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, window

from callblotter.functions.times import utc_hour
from callblotter.operators.calls import (
    parse_call_events,
    count_by_type,
    filter_valid_calls,
)
from callblotter.operators.codec import decode_calls_of_types, decode_timed_calls
from callblotter.operators.joins import lookup_join
from callblotter.operators.ranking import greatest_per_key, top_per_group
from callblotter.plans.pruning import in_any_zone
from callblotter.schemas import CRIME_TYPE
from callblotter.sources.topics import SENDING_ORDER
from callblotter.streaming.runner import StreamJob


def count_by_canonical_type(messages: DataFrame, spellings: DataFrame) -> DataFrame:
    """Count calls per crime type, normalized to its `main_spelling`. Types missing from `spellings` are unchanged."""
    joined = lookup_join(
        parse_call_events(messages),
        spellings.select(CRIME_TYPE, "main_spelling"),
        [CRIME_TYPE],
    )
    return count_by_type(
        joined.withColumn(CRIME_TYPE, coalesce("main_spelling", CRIME_TYPE))
    )


def outcomes_per_day(
    messages: DataFrame, crime_type: str, outcomes: Sequence[str]
) -> DataFrame:
    """Count calls of one crime type per day and outcome, for the given outcomes."""
    calls = decode_calls_of_types(messages, [crime_type], "disposition")
    return (
        calls.filter(col("disposition").isin(list(outcomes)))
        .groupBy(window("event_time", "1 day"), "disposition")
        .count()
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "disposition",
            "count",
        )
    )


def outcomes_per_hour_of_day(messages: DataFrame, crime_type: str) -> DataFrame:
    """Count calls of one crime type per hour of the day and outcome, across all days."""
    calls = filter_valid_calls(
        decode_calls_of_types(messages, [crime_type], "disposition")
    )
    return calls.groupBy(
        utc_hour("event_time").alias("hour_of_day"), "disposition"
    ).count()


def count_per_window(
    events: DataFrame, window_duration: str, *keys: str, slide: str | None = None
) -> DataFrame:
    """Count rows per event-time window and `keys`. Rows with a null event time are dropped."""
    counts = events.groupBy(window("event_time", window_duration, slide), *keys).count()
    return counts.select(col("window.start").alias("window_start"), *keys, "count")


def timed_types(messages: DataFrame) -> DataFrame:
    """Select the send order columns, crime type and event time of messages that have an event time."""
    return decode_timed_calls(messages, CRIME_TYPE).select(
        *SENDING_ORDER, CRIME_TYPE, "event_time"
    )


def count_finalized_hours(events: DataFrame, watermark: str) -> DataFrame:
    """Count calls per hour and crime type for append mode: a window is emitted and evicted from state once it closes."""
    return count_per_window(
        events.withWatermark("event_time", watermark), "1 hour", CRIME_TYPE
    )


def count_from_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Count calls per partition and crime type from each partition's `start_offset`. Scans skip earlier offsets."""
    pruning_filter = in_any_zone(
        start_offsets.select("msg_partition", "start_offset"),
        lambda partition, start: (col("msg_partition") == partition)
        & (col("msg_offset") >= start),
    )
    with_start_offset = lookup_join(
        messages.filter(pruning_filter), start_offsets, ["msg_partition"]
    )
    replayed = with_start_offset.filter(col("msg_offset") >= col("start_offset"))
    return (
        filter_valid_calls(parse_call_events(replayed))
        .groupBy("msg_partition", CRIME_TYPE, "start_offset")
        .count()
    )


def maintain_top_types_per_window(
    job: StreamJob, window_duration: str, slide: str, top_n: int
) -> DataFrame:
    """Maintain the `top_n` most frequent crime types of each sliding window.

    Counts only increase, so a window's top N always come from its previous top N and the types that have
    just changed. Each trigger therefore ranks only its own updates, however old their windows are.
    """

    def rank_top_types(counts: DataFrame) -> DataFrame:
        ranked = top_per_group(
            counts, ["window_start"], [desc("count"), CRIME_TYPE], top_n, "window_rank"
        )
        return ranked.select("window_start", "window_rank", CRIME_TYPE, "count")

    rankings = job.table(
        "board",
        f"window_start timestamp, window_rank int, {CRIME_TYPE} string, count bigint",
        merge=lambda df: rank_top_types(
            greatest_per_key(df, ["window_start", CRIME_TYPE], ["count"])
        ),
    )

    def read_updated_rankings() -> DataFrame:
        return rankings.read(
            matching=rankings.last_written().select("window_start")
        ).orderBy("window_start", "window_rank")

    events = parse_call_events(job.messages(), job.settings.window_watermark)
    counts = count_per_window(
        filter_valid_calls(events), window_duration, CRIME_TYPE, slide=slide
    )
    job.for_each_batch(
        counts,
        lambda updates, _: rankings.add(rank_top_types(updates)),
        read_updated_rankings,
        "update",
        large_state=True,
    )
    return rankings.read()
