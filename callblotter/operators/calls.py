"""The two core transformations: counting calls by crime type and enriching calls with disposition descriptions.

Both accept batch and streaming DataFrames, so the archive and the topic are processed by the same code.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from callblotter.functions.conditions import all_present
from callblotter.operators.codec import decode_calls, with_event_time
from callblotter.operators.joins import lookup_join
from callblotter.schemas import COUNTED_FIELDS, CRIME_TYPE


def parse_call_events(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Parse each message's crime type, disposition and `event_time`, keeping duplicate and malformed messages.

    A watermark takes effect only where calls are grouped by a time window. Elsewhere it drops nothing
    and only exposes event-time progress in the query progress reports.
    """
    events = with_event_time(decode_calls(messages, COUNTED_FIELDS))
    return events.withWatermark("event_time", watermark) if watermark else events


def filter_valid_calls(events: DataFrame) -> DataFrame:
    """Keep the calls that are valid for counting: those with a crime type, a disposition and an event time."""
    return events.filter(all_present(CRIME_TYPE, "disposition", "event_time"))


def count_by_type(events: DataFrame, ordered: bool = True) -> DataFrame:
    """Count calls per crime type, most frequent first if `ordered`. Counts that are only stored need no sort."""
    counts = filter_valid_calls(events).groupBy(CRIME_TYPE).count()
    return most_frequent_first(counts) if ordered else counts


def most_frequent_first(counts: DataFrame) -> DataFrame:
    """Sort by count in descending order, breaking ties by crime type.

    A sort reads its input twice, so streams are repartitioned first. Otherwise each trigger would load and
    save its state twice, and report double the state size.
    """
    sort_input = (
        counts.repartition("count", CRIME_TYPE) if counts.isStreaming else counts
    )
    return sort_input.orderBy(desc("count"), CRIME_TYPE)


def with_description(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """Add `description`, null for unknown codes. A call that matches several code entries yields one row per match."""
    lookup = codes.select(col("disposition_code").alias("disposition"), "description")
    return lookup_join(calls, lookup, ["disposition"])


def enrich_calls(events: DataFrame, codes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return any `extra_cols`, followed by each call's event time, crime type and disposition description."""
    enriched = with_description(
        events.select(*extra_cols, "event_time", CRIME_TYPE, "disposition"), codes
    )
    return enriched.select(
        *extra_cols,
        col("event_time").alias("call_date_time"),
        CRIME_TYPE,
        "description"
    )
