"""Call outcome distributions and repeat-call rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from callblotter.functions.conditions import all_present, is_non_empty
from callblotter.functions.times import MICROS_PER_SECOND, MINUTE, slot_number
from callblotter.operators.codec import filter_timed_calls
from callblotter.operators.joins import join_group_summary
from callblotter.schemas import CRIME_TYPE

# With N periods per slot, 1/N of calls are shuffled twice. Longer slots save little more and worsen skew on hot addresses.
_PERIODS_PER_SLOT = 4


def compute_outcome_shares(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute each outcome's `share` within a crime type, and its `lift` over the outcome's overall share."""
    pair_counts = calls.filter(all_present(CRIME_TYPE, "disposition")).groupBy(
        CRIME_TYPE, "disposition"
    )
    pair_counts = pair_counts.agg(count("*").alias("calls"))
    type_totals = pair_counts.groupBy(CRIME_TYPE).agg(
        F.sum("calls").alias("type_calls")
    )
    outcome_totals = pair_counts.groupBy("disposition").agg(
        F.sum("calls").alias("outcome_calls")
    )
    descriptions = codes.groupBy(col("disposition_code").alias("disposition")).agg(
        F.min("description").alias("description")
    )
    enriched_outcomes = join_group_summary(
        outcome_totals, descriptions, ["disposition"], "left"
    )
    share = col("calls") / col("type_calls")
    overall_share = col("outcome_calls") / pair_counts.agg(F.sum("calls")).scalar()
    return join_group_summary(
        join_group_summary(pair_counts, type_totals, [CRIME_TYPE]),
        enriched_outcomes,
        ["disposition"],
    ).select(
        CRIME_TYPE,
        "disposition",
        "description",
        "calls",
        share.alias("share"),
        (share / overall_share).alias("lift"),
    )


def compute_repeat_call_stats(calls: DataFrame, within_seconds: int) -> DataFrame:
    """Compute the rate and mean delay of repeat calls (same crime type and address) per outcome.

    Calls are bucketed into time slots of a few periods, and those in a slot's first period are replicated to
    the previous slot. This lets the slots of a hot address be processed in parallel. Identical calls are
    pre-aggregated, so a burst of duplicates never lands on a single task.
    """
    period = slot_number(timestamp_micros("moment"), within_seconds)
    current_slot = floor(period / _PERIODS_PER_SLOT)
    previous_period_slot = floor((period - 1) / _PERIODS_PER_SLOT)
    bucketed_counts = (
        filter_timed_calls(calls.filter(is_non_empty("address")), CRIME_TYPE)
        .groupBy(
            "disposition",
            CRIME_TYPE,
            "address",
            unix_micros("event_time").alias("moment"),
        )
        .count()
        .withColumn("slot", explode(sequence(previous_period_slot, current_slot)))
    )
    later_calls_window = (
        Window.partitionBy("address", CRIME_TYPE, "slot")
        .orderBy(desc("moment"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seconds_to_next_call = (
        F.min("moment").over(later_calls_window) - col("moment")
    ) / MICROS_PER_SECOND
    repeat_count = when(col("wait") <= within_seconds, col("count")).otherwise(0)
    return (
        bucketed_counts.withColumn("wait", seconds_to_next_call)
        .filter(col("slot") == current_slot)
        .groupBy("disposition")
        .agg(
            F.sum("count").alias("calls"),
            F.sum(repeat_count).alias("called_back"),
            (F.sum(repeat_count) / F.sum("count")).alias("callback_rate"),
            try_divide(
                F.sum(repeat_count * col("wait")) / MINUTE, F.sum(repeat_count)
            ).alias("mean_wait_minutes"),
        )
    )
