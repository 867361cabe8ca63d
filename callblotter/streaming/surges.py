"""Detect hours in which a crime type's call volume far exceeds its historical baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sqrt, try_divide

from callblotter.functions.times import utc_day, utc_hour
from callblotter.operators.codec import filter_timed_calls
from callblotter.operators.joins import lookup_join
from callblotter.plans.workspace import checkpoint
from callblotter.schemas import CRIME_TYPE
from callblotter.streaming.counts import count_per_window


def compute_hourly_baseline(archive: DataFrame) -> DataFrame:
    """Compute the `expected` calls per crime type and hour of day, averaged over days with at least one call.

    A single pass yields both the counts and the days, and is checkpointed to avoid recomputing it on each trigger.
    """
    calls = filter_timed_calls(archive, CRIME_TYPE).select(
        CRIME_TYPE,
        utc_hour("event_time").alias("hour_of_day"),
        utc_day("event_time").alias("call_day"),
    )
    counts = checkpoint(
        calls.groupingSets(
            [[CRIME_TYPE, "hour_of_day"], ["call_day"]], *calls.columns
        ).count()
    )
    num_days = counts.filter(col("call_day").isNotNull()).count()
    hourly_counts = counts.filter(col("call_day").isNull())
    return hourly_counts.select(
        CRIME_TYPE, "hour_of_day", try_divide("count", lit(num_days)).alias("expected")
    )


def detect_surges(
    events: DataFrame, baseline: DataFrame, min_calls: int, deviations: float
) -> DataFrame:
    """Return hourly counts per crime type more than `deviations` Poisson standard deviations above the baseline."""
    calls = events.filter(col(CRIME_TYPE).isNotNull())
    candidates = count_per_window(calls, "1 hour", CRIME_TYPE).filter(
        col("count") >= min_calls
    )
    hourly_counts = candidates.withColumn("hour_of_day", utc_hour("window_start"))
    return (
        lookup_join(hourly_counts, baseline, [CRIME_TYPE, "hour_of_day"], salts=1)
        .select(
            "window_start",
            CRIME_TYPE,
            "count",
            coalesce("expected", lit(0.0)).alias("expected"),
        )
        .filter(col("count") > col("expected") + deviations * sqrt("expected"))
    )
