"""Incremental sessionization of streaming calls into episodes per address.

Spark's session windows are unsuitable: they can emit open sessions only by rewriting all sessions at every
trigger, and they shuffle all calls of an address to one task. Here episodes are stored in a table, one row
per episode and crime type. Each trigger retracts the episodes its calls affect and writes the merged result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from callblotter.functions.conditions import is_non_empty
from callblotter.functions.times import DAY, MICROS_PER_SECOND, slot_number
from callblotter.operators.codec import decode_timed_calls
from callblotter.operators.joins import join_group_summary
from callblotter.operators.ordered import with_session
from callblotter.plans.evaluation import cached
from callblotter.plans.pruning import in_any_zone
from callblotter.schemas import CRIME_TYPE
from callblotter.sources.versioned import VersionedTable
from callblotter.streaming.runner import StreamJob

# `first` and `last` are epoch microseconds. Unlike Spark's stored timestamps, these let a scan skip old rows.
_EPISODE_KEYS = ("address", "first", "last")
_SCHEMA = (
    f"address string, first bigint, last bigint, {CRIME_TYPE} string, messages bigint"
)


def maintain_episodes(job: StreamJob, gap_seconds: int) -> DataFrame:
    """Maintain all episodes. A late call may extend one or merge two, however old they are."""
    episodes = job.table(
        "episodes", _SCHEMA, merge=_sum_message_deltas, sort_by=["last"]
    )
    gap_micros = gap_seconds * MICROS_PER_SECOND

    def update_episodes(calls: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_to_spans(calls, gap_seconds)) as new_spans, cached(
            find_affected_episodes(new_spans, episodes, gap_micros)
        ) as affected:
            retractions = affected.withColumn("messages", -col("messages"))
            merged = _merge_spans(new_spans.unionByName(affected), gap_seconds)
            episodes.add(_sum_message_deltas(merged.unionByName(retractions)), batch_id)

    calls = decode_timed_calls(job.messages(), "address", CRIME_TYPE).filter(
        is_non_empty("address")
    )
    job.for_each_batch(
        calls.select("address", CRIME_TYPE, "event_time"),
        update_episodes,
        lambda: _aggregate_episodes(
            episodes.read(matching=episodes.last_written().select(*_EPISODE_KEYS))
        ),
    )
    return _aggregate_episodes(episodes.read())


def find_affected_episodes(
    spans: DataFrame, episodes: VersionedTable, gap_micros: int
) -> DataFrame:
    """Return the rows of episodes within `gap_micros` of a span at the same address. Other days are not scanned."""
    if episodes.version < 0:
        return episodes.read()

    def explode_days(first: Column, last: Column) -> Column:
        return explode(
            sequence(
                *(floor(bound / (DAY * MICROS_PER_SECOND)) for bound in (first, last))
            )
        ).alias("day")

    def overlaps(earliest: Column | int, latest: Column | int) -> Column:
        return (col("last") >= earliest) & (col("first") <= latest)

    search_range = struct(
        (F.min("first") - gap_micros).alias("earliest"),
        (F.max("last") + gap_micros).alias("latest"),
    ).alias("reach")
    buckets = spans.groupBy("address", floor(col("first") / gap_micros)).agg(
        search_range
    )
    search_ranges = buckets.select(
        "address", "reach", explode_days(col("reach.earliest"), col("reach.latest"))
    )
    scan_ranges = (
        search_ranges.groupBy("day")
        .agg(F.min("reach.earliest"), F.max("reach.latest"))
        .drop("day")
    )
    candidates = episodes.read(matching=spans.select("address").distinct()).filter(
        in_any_zone(scan_ranges, overlaps)
    )
    daily_ranges = search_ranges.groupBy("address", "day").agg(
        collect_list("reach").alias("reaches")
    )
    return (
        join_group_summary(
            candidates.select("*", explode_days(col("first"), col("last"))),
            daily_ranges,
            ["address", "day"],
        )
        .filter(
            exists(
                "reaches", lambda bounds: overlaps(bounds["earliest"], bounds["latest"])
            )
        )
        .select(spans.columns)
        .distinct()
    )


def _aggregate_episodes(episodes: DataFrame) -> DataFrame:
    bounds = [
        timestamp_micros(bound).alias(f"{bound}_call") for bound in ("first", "last")
    ]
    totals = [F.sum("messages").alias("messages"), count(CRIME_TYPE).alias("types")]
    return episodes.groupBy("address", *bounds).agg(*totals)


def _aggregate_to_spans(calls: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate calls into gap-sized time buckets. An address's calls in one bucket always share an episode."""
    event_micros = unix_micros("event_time")
    return (
        calls.groupBy(
            "address", CRIME_TYPE, slot_number("event_time", gap_seconds).alias("slot")
        )
        .agg(
            F.min(event_micros).alias("first"),
            F.max(event_micros).alias("last"),
            count("*").alias("messages"),
        )
        .drop("slot")
    )


def _merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Extend each span to its episode's bounds. An address's task processes one row per time bucket, not per call."""
    bucketed = spans.withColumn(
        "slot", slot_number(timestamp_micros("first"), gap_seconds)
    )
    buckets = bucketed.groupBy("address", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    sessionized = with_session(
        buckets, ["address"], col("first"), col("last"), gap_seconds * MICROS_PER_SECOND
    )
    episode_window = Window.partitionBy("address", "session")
    bounds = sessionized.select(
        "address",
        "slot",
        F.min("first").over(episode_window).alias("first"),
        F.max("last").over(episode_window).alias("last"),
    )
    return join_group_summary(
        bucketed.drop("first", "last"), bounds, ["address", "slot"]
    ).drop("slot")


def _sum_message_deltas(rows: DataFrame) -> DataFrame:
    """Sum insertions and retractions. An episode merged into a larger one nets to zero and is dropped."""
    net_counts = rows.groupBy(*_EPISODE_KEYS, CRIME_TYPE).agg(
        F.sum("messages").alias("messages")
    )
    return net_counts.filter(col("messages") != 0)
