"""Detect calls of one crime type that follow calls of another type at the same address.

A stream-stream join would emit every matching pair, which is quadratic at a high-volume address. This uses
a sweep line instead: each earlier call increments a counter when it occurs and decrements it when it
expires, and each later call looks up the running total, so the cost is a single sort.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from callblotter.functions.conditions import is_non_empty
from callblotter.functions.times import DAY, MICROS_PER_SECOND, slot_number
from callblotter.operators.codec import decode_calls_of_types
from callblotter.operators.joins import join_group_summary
from callblotter.operators.ranking import greatest_per_key
from callblotter.plans.evaluation import cached
from callblotter.plans.pruning import near_values
from callblotter.schemas import CRIME_TYPE
from callblotter.sources.versioned import VersionedTable
from callblotter.streaming.intake import MESSAGE_ID
from callblotter.streaming.runner import StreamJob

_FLAG_SCHEMA = """
    msg_partition int, msg_offset bigint, address string, event_time timestamp,
    earlier_calls bigint, last_earlier_time timestamp
"""


def find_follow_up_calls(
    calls: DataFrame, earlier_type: str, later_type: str, within_seconds: int
) -> DataFrame:
    """Return `later_type` calls preceded by `earlier_type` calls, with the count and latest time of those calls.

    The lookback window is inclusive at both ends. Time is bucketed into slots of `within_seconds`, processed in
    parallel: a call counts from its event time to the end of its slot, and in the next slot until it expires.
    """
    slot = slot_number("event_time", within_seconds)
    micros = unix_micros("event_time")
    lookback = within_seconds * MICROS_PER_SECOND

    def delta(target_slot: Column, time_micros: Column, change: int) -> Column:
        return struct(
            target_slot.alias("slot"),
            time_micros.alias("moment"),
            lit(change).alias("change"),
        )

    later_calls = calls.filter(col(CRIME_TYPE) == later_type)
    lookups = later_calls.select(
        "address", "event_time", inline(array(delta(slot, micros, 0)))
    )
    deltas = array(
        delta(slot, micros, 1),
        delta(slot + 1, micros, 1),
        delta(slot + 1, micros + lookback + 1, -1),
    )
    changes = calls.filter(col(CRIME_TYPE) == earlier_type).select(
        "address", "event_time", inline(deltas)
    )
    timeline = (
        changes.unionByName(lookups)
        .groupBy("address", "slot", "moment")
        .agg(
            F.sum("change").alias("net"),
            F.max(when(col("change") > 0, col("event_time"))).alias("raised_at"),
            bool_or(col("change") == 0).alias("is_read"),
        )
    )
    window = Window.partitionBy("address", "slot").orderBy("moment")
    counts = (
        timeline.withColumns(
            {
                "earlier_calls": F.sum("net").over(window),
                "last_earlier_time": F.max("raised_at").over(window),
            }
        )
        .filter(col("is_read") & (col("earlier_calls") > 0))
        .select(
            "address",
            timestamp_micros("moment").alias("event_time"),
            "earlier_calls",
            "last_earlier_time",
        )
    )
    return join_group_summary(
        later_calls.select(*MESSAGE_ID, "address", "event_time"),
        counts,
        ["address", "event_time"],
    )


def flag_follow_up_calls(
    job: StreamJob, earlier_type: str, later_type: str, within_seconds: int
) -> DataFrame:
    """Run `find_follow_up_calls` incrementally over the topic, regardless of arrival order or batch boundaries.

    Calls of both types are stored in a table. Each trigger recomputes only the slots around its own calls.
    A flagged call's count never decreases, so the highest count seen is the current one.
    """
    calls = (
        decode_calls_of_types(job.messages(), [earlier_type, later_type], "address")
        .filter(is_non_empty("address"))
        .select(*MESSAGE_ID, "address", CRIME_TYPE, "event_time")
        .withColumn("slot", slot_number("event_time", within_seconds))
    )
    history = job.table("calls", calls.schema, sort_by=["slot"])
    flags = job.table(
        "output",
        _FLAG_SCHEMA,
        partial(greatest_per_key, keys=MESSAGE_ID, order=["earlier_calls"]),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            history.add(batch, batch_id)
            candidates = (
                find_calls_in_nearby_slots(batch, history, within_seconds)
                if batch_id
                else batch
            )
            flags.add(
                find_follow_up_calls(
                    candidates, earlier_type, later_type, within_seconds
                )
            )

    job.for_each_batch(calls, process_batch, flags.last_written)
    return flags.read()


def find_calls_in_nearby_slots(
    new_calls: DataFrame, history: VersionedTable, slot_seconds: int
) -> DataFrame:
    """Return stored calls at a new call's address in the same or an adjacent slot. Other days are not scanned."""
    join_keys = new_calls.select(
        "address", explode(sequence(col("slot") - 1, col("slot") + 1)).alias("slot")
    )
    pruning_filter = near_values(
        join_keys, "slot", floor(col("slot") * slot_seconds / DAY)
    )
    return history.read(matching=join_keys.distinct()).filter(pruning_filter)
