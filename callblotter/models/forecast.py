"""Hourly call forecasts for one week ahead.

A crime type's forecast is its recent weekly volume, distributed over the 168 hours by its long-term seasonal
profile. Where data is sparse, an hour's share is smoothed towards the product of its day-of-week and hour-of-day
shares, which are far less noisy. All calls count towards the volume. Surges are capped only in the seasonal
profile, since the timing of a surge says nothing about next week.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    when,
    zeroifnull,
)

from callblotter.functions.times import HOUR, HOURS_PER_WEEK, utc_hour_of_week
from callblotter.operators.codec import filter_timed_calls
from callblotter.plans.workspace import checkpoint
from callblotter.schemas import CRIME_TYPE

RECENT_WEEKS = 4

# If the last week deviates significantly from the recent mean, the volume moves towards it by up to this fraction.
_MAX_TREND = 0.2
_NOISE_STDDEVS = 3

# An hourly count is a surge if it exceeds this multiple of its baseline, plus a noise margin. The baseline is the
# greater of the hour's median over all weeks and its second-highest count in the recent weeks.
_SURGE_FACTOR = 2
_SURGE_MARGIN = 10

# Weight of the smoothing prior, as a pseudo-count of calls for each hour of the week.
_PRIOR_CALLS_PER_HOUR = 50


def forecast_next_week(
    calls: DataFrame, start: datetime, min_percent: float
) -> DataFrame:
    """Forecast the week from `start` for each crime type with at least `min_percent` of the earlier calls.

    Only calls before `start` are used for training. Calls in the forecast week are counted as `actual` for comparison.
    """
    start_epoch = int(start.timestamp())
    type_stats = checkpoint(
        _count_by_hour_of_week(calls, start_epoch)
        .groupBy(CRIME_TYPE)
        .agg(
            map_from_entries(
                collect_list(struct("hour", struct("usual", "actual")))
            ).alias("week"),
            F.sum("past").alias("past"),
            F.sum("usual").alias("total"),
            _forecast_weekly_volume(
                F.sum("recent") / RECENT_WEEKS, F.sum("last_week")
            ).alias("volume"),
        )
    )
    past = col("past")
    common_types = type_stats.filter(
        (past > 0) & (past * 100 >= type_stats.agg(F.sum(past)).scalar() * min_percent)
    )
    hour_counts = try_element_at("week", "hour")
    hourly = common_types.withColumn(
        "hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).select(
        CRIME_TYPE,
        "total",
        "volume",
        timestamp_seconds(col("hour").cast("bigint") * HOUR + start_epoch).alias(
            "hour_start"
        ),
        zeroifnull(hour_counts["usual"]).alias("usual"),
        zeroifnull(hour_counts["actual"]).alias("actual"),
    )
    return hourly.select(
        CRIME_TYPE,
        "hour_start",
        "actual",
        (col("volume") * _share_of_week()).alias("forecast"),
    )


def _forecast_weekly_volume(mean: Column, last_week: Column) -> Column:
    is_trend = F.abs(last_week - mean) > _NOISE_STDDEVS * sqrt(mean)
    clamped = least(
        greatest(last_week, mean * (1 - _MAX_TREND)), mean * (1 + _MAX_TREND)
    )
    return when(is_trend, clamped).otherwise(mean)


def _count_by_hour_of_week(calls: DataFrame, start_epoch: int) -> DataFrame:
    """Count the `actual` and `past` calls per crime type and `hour` of the forecast week.

    `usual` is the historical count with surges capped. `recent` and `last_week` are uncapped subtotals of `past`.
    """
    hours_ahead = col("hours_ahead")
    count = col("count")
    hourly = (
        filter_timed_calls(calls, CRIME_TYPE)
        .groupBy(
            CRIME_TYPE,
            floor((unix_seconds("event_time") - start_epoch) / HOUR).alias(
                "hours_ahead"
            ),
        )
        .count()
        .filter(hours_ahead < HOURS_PER_WEEK)
        .withColumns(
            {
                "hour": pmod(hours_ahead, HOURS_PER_WEEK).cast("int"),
                "past": when(hours_ahead < 0, count),
            }
        )
    )

    def count_in_last(weeks: int) -> Column:
        return when(hours_ahead.between(-weeks * HOURS_PER_WEEK, -1), count)

    hour_window = Window.partitionBy(CRIME_TYPE, "hour")
    second_highest = get(
        sort_array(
            collect_list(count_in_last(RECENT_WEEKS)).over(hour_window), asc=False
        ),
        1,
    )
    surge_threshold = (
        greatest(median("past").over(hour_window), second_highest) * _SURGE_FACTOR
        + _SURGE_MARGIN
    )
    return (
        hourly.withColumn(
            "usual", when(hours_ahead < 0, least(count, surge_threshold)).otherwise(0)
        )
        .groupBy(CRIME_TYPE, "hour")
        .agg(
            F.sum(when(hours_ahead >= 0, count)).alias("actual"),
            F.sum("past").alias("past"),
            F.sum("usual").alias("usual"),
            zeroifnull(F.sum(count_in_last(RECENT_WEEKS))).alias("recent"),
            zeroifnull(F.sum(count_in_last(1))).alias("last_week"),
        )
    )


def _share_of_week() -> Column:
    def share_of(period: Column) -> Column:
        return F.sum("usual").over(Window.partitionBy(CRIME_TYPE, period)) / col(
            "total"
        )

    hour = utc_hour_of_week("hour_start")
    prior_share = share_of(floor(hour / 24)) * share_of(hour % 24)
    prior_calls = _PRIOR_CALLS_PER_HOUR * HOURS_PER_WEEK
    return (col("usual") + prior_calls * prior_share) / (col("total") + prior_calls)
