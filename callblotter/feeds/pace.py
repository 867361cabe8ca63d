"""Message throughput and latency metrics for tuning the rate limit, trigger interval and watermark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from callblotter.functions.digests import row_digest
from callblotter.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    slot_number,
    slot_start,
    utc_day,
)
from callblotter.operators.codec import decode_calls, decode_timed_calls
from callblotter.operators.joins import join_group_summary
from callblotter.operators.ordered import (
    ROWS_PER_BLOCK,
    assign_ordered_blocks,
    filter_with_previous_row,
    with_running_aggregate,
)
from callblotter.plans.workspace import checkpoint
from callblotter.schemas import CALL_FIELDS

_QUANTILE_ACCURACY = 1000


def count_messages_per_slot(messages: DataFrame, slot_seconds: int) -> DataFrame:
    """Count the messages in each non-empty `slot`, a tumbling window of `slot_seconds`."""
    return messages.groupBy(
        slot_start("msg_timestamp", slot_seconds).alias("slot")
    ).agg(count("*").alias("messages"))


def compute_arrival_rate(
    messages: DataFrame, cap: int, trigger_seconds: int
) -> DataFrame:
    """Compute daily arrival metrics: non-empty trigger intervals, intervals exceeding `cap`, and the peak interval."""
    message_count = col("messages")
    return (
        count_messages_per_slot(messages, trigger_seconds)
        .groupBy(utc_day("slot").alias("arrival_day"))
        .agg(
            F.sum(message_count).alias("messages"),
            count("*").alias("busy_slots"),
            count_if(message_count > cap).alias("slots_over_cap"),
            F.min(struct(-message_count, "slot"))["slot"].alias("peak_start"),
            F.max(message_count).alias("peak_messages"),
            (F.max(message_count) / trigger_seconds).alias("peak_per_second"),
        )
    )


def find_message_gaps(messages: DataFrame, min_minutes: int) -> DataFrame:
    """Find gaps of at least `min_minutes` clock minutes, with the message count for the minute after each gap."""
    gap_start = timestamp_seconds(unix_seconds("previous.slot") + MINUTE)
    gap_minutes = slot_number("slot", MINUTE) - slot_number(gap_start, MINUTE)
    gap_ends = filter_with_previous_row(
        count_messages_per_slot(messages, MINUTE),
        gap_minutes >= min_minutes,
        order=["slot"],
        block=utc_day("slot"),
    )
    return gap_ends.select(
        gap_start.alias("silent_from"),
        col("slot").alias("silent_until"),
        gap_minutes.alias("minutes"),
        col("messages").alias("messages_after"),
    )


def simulate_backlog(
    messages: DataFrame, caps: Sequence[int], trigger_seconds: int
) -> DataFrame:
    """Simulate the backlog per day and `cap` for a consumer limited to `cap` messages per trigger.

    The surplus is cumulative arrivals minus cumulative capacity. The backlog after a trigger is the amount by
    which the surplus exceeds its running minimum (Lindley, 1952), so two running aggregates are sufficient.
    """
    message_count = col("messages")
    cap = col("cap")
    day = utc_day("slot")
    slot_counts = checkpoint(count_messages_per_slot(messages, trigger_seconds))
    surpluses = (
        with_running_aggregate(
            slot_counts, "sent_so_far", F.sum, "messages", order=["slot"], block=day
        )
        .withColumn("cap", _explode_candidates(caps, "bigint"))
        .withColumn(
            "surplus", col("sent_so_far") - cap * slot_number("slot", trigger_seconds)
        )
        .withColumn("surplus_before", col("surplus") - message_count + cap)
    )
    backlog = greatest(col("surplus") - col("lowest"), lit(0))
    return (
        with_running_aggregate(
            surpluses,
            "lowest",
            F.min,
            "surplus_before",
            keys=["cap"],
            order=["slot"],
            block=day,
        )
        .groupBy(day.alias("arrival_day"), "cap")
        .agg(
            F.sum(message_count).alias("messages"),
            F.sum(least(message_count, backlog)).alias("delayed_messages"),
            F.max(backlog).alias("peak_backlog"),
        )
        .withColumn(
            "peak_wait_seconds", ceil(col("peak_backlog") / cap) * trigger_seconds
        )
    )


def count_late_calls(
    messages: DataFrame,
    delays_in_minutes: Sequence[int],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Count late calls per day and watermark delay.

    A call is late if it lags the maximum event time seen so far by more than the delay. Calls with the same
    message timestamp are ordered by event time, so they cannot make each other late.
    """
    sort_cols = ["msg_timestamp", "event_time"]
    arrivals = checkpoint(
        assign_ordered_blocks(
            decode_timed_calls(messages).groupBy(*sort_cols).count(),
            sort_cols,
            rows_per_block,
        )
    )
    with_max_event_time = with_running_aggregate(
        arrivals,
        "frontier",
        F.max,
        "event_time",
        order=["position"],
        block=col("block"),
        section=col("section"),
    )
    lag_micros = unix_micros("frontier") - unix_micros("event_time")
    is_late = lag_micros > _minutes_to_micros("delay_minutes")
    return (
        with_max_event_time.withColumn(
            "delay_minutes", _explode_candidates(delays_in_minutes)
        )
        .groupBy(utc_day("msg_timestamp").alias("arrival_day"), "delay_minutes")
        .agg(
            F.sum("count").alias("messages"),
            F.sum(when(is_late, col("count")).otherwise(0)).alias("late"),
        )
        .withColumn("late_share", col("late") / col("messages"))
    )


def count_resends_by_horizon(
    messages: DataFrame, horizons_in_minutes: Sequence[int]
) -> DataFrame:
    """Count all `resends` of identical call versions and those `caught` within each horizon of the first send."""
    send_counts = checkpoint(
        decode_calls(messages)
        .filter(col("crime_id").isNotNull())
        .groupBy(
            row_digest(*CALL_FIELDS).alias("version"),
            unix_micros("msg_timestamp").alias("sent"),
        )
        .count()
    )
    duplicated_versions = (
        send_counts.groupBy("version")
        .agg(F.min("sent").alias("first_sent"), F.sum("count").alias("copies"))
        .filter(col("copies") > 1)
    )
    delay_micros = col("sent") - col("first_sent")
    resend_count = col("count") - when(delay_micros == 0, 1).otherwise(0)
    resends_within_horizon = when(
        delay_micros <= _minutes_to_micros("horizon_minutes"), resend_count
    ).otherwise(0)
    return (
        join_group_summary(send_counts, duplicated_versions, ["version"])
        .withColumn("horizon_minutes", _explode_candidates(horizons_in_minutes))
        .groupBy("horizon_minutes")
        .agg(
            F.sum(resend_count).alias("resends"),
            F.sum(resends_within_horizon).alias("caught"),
        )
        .withColumn("caught_share", col("caught") / col("resends"))
    )


def compute_delivery_delay_quantiles(
    messages: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute daily quantiles of event-to-message latency in seconds, with a rank error of at most 0.1%."""
    delay_seconds = (
        unix_micros("msg_timestamp") - unix_micros("event_time")
    ) / MICROS_PER_SECOND
    quantiles = percentile_approx(
        delay_seconds,
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        decode_timed_calls(messages)
        .groupBy(utc_day("msg_timestamp").alias("arrival_day"))
        .agg(
            count("*").alias("messages"),
            *(
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def _explode_candidates(candidates: Sequence[int], data_type: str = "int") -> Column:
    return explode(lit(sorted(set(candidates))).cast(f"array<{data_type}>"))


def _minutes_to_micros(minutes_col: str) -> Column:
    return col(minutes_col).cast("bigint") * MINUTE * MICROS_PER_SECOND
