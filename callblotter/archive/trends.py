"""Call volume trends over time.

Calls are pre-aggregated by day or hour before window functions run, so the number of rows per crime type
is bounded by the date range, regardless of call volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    desc,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from callblotter.functions.times import (
    HOURS_PER_WEEK,
    parse_time,
    utc_day,
    utc_hour_of_week,
    utc_month,
)
from callblotter.operators.codec import filter_timed_calls
from callblotter.operators.joins import join_group_summary
from callblotter.operators.quantiles import compute_distribution, percentile
from callblotter.operators.ranking import top_per_group
from callblotter.plans.evaluation import with_columns_once
from callblotter.schemas import ARREST, CRIME_TYPE


def get_top_types_per_day(calls: DataFrame, top_n: int) -> DataFrame:
    """Return each day's `top_n` most frequent crime types, with their share of the day's calls."""
    daily_counts = _count_types_by_period(
        calls, utc_day("event_time").alias("call_day")
    )
    top_types = top_per_group(
        daily_counts, ["call_day"], [desc("calls"), CRIME_TYPE], top_n, "day_rank"
    )
    totals = daily_counts.groupBy("call_day").agg(F.sum("calls").alias("total"))
    return join_group_summary(top_types, totals, ["call_day"]).select(
        "call_day",
        "day_rank",
        CRIME_TYPE,
        "calls",
        (col("calls") / col("total")).alias("share"),
    )


def compute_daily_trend(calls: DataFrame) -> DataFrame:
    """Compute the call count, seven-day moving average and running total per crime type and day with calls."""
    day_window = Window.partitionBy(CRIME_TYPE).orderBy(unix_date("call_day"))
    return _count_types_by_period(
        calls, utc_day("event_time").alias("call_day")
    ).select(
        CRIME_TYPE,
        "call_day",
        "calls",
        (F.sum("calls").over(day_window.rangeBetween(-6, 0)) / 7).alias("mean_7_days"),
        F.sum("calls").over(day_window).alias("running_total"),
    )


def compute_monthly_change(calls: DataFrame) -> DataFrame:
    """Compute each crime type's month-over-month change in calls, for months with at least one call."""
    monthly_counts = _count_types_by_period(
        calls, utc_month("event_time").alias("call_month")
    )

    def sum_calls_at_lag(lag_months: int) -> Column:
        return F.sum(when(col("months_later") == lag_months, col("calls")).otherwise(0))

    month_over_month = (
        monthly_counts.withColumn("months_later", explode(lit([0, 1])))
        .groupBy(
            add_months("call_month", "months_later").alias("call_month"), CRIME_TYPE
        )
        .agg(
            sum_calls_at_lag(0).alias("calls"),
            sum_calls_at_lag(1).alias("previous_calls"),
        )
    )
    totals = month_over_month.groupBy("call_month").agg(F.sum("calls").alias("total"))
    change = col("calls") - col("previous_calls")
    return join_group_summary(
        month_over_month, totals.filter(col("total") > 0).drop("total"), ["call_month"]
    ).withColumns({"change": change, "growth": try_divide(change, "previous_calls")})


def compute_hour_of_week_load(calls: DataFrame) -> DataFrame:
    """Count each agency's calls and arrests for all 168 hours of the week, zero-filling hours with no calls."""
    counts = struct(
        count("*").alias("calls"),
        count_if(col("disposition") == ARREST).alias("arrests"),
    )
    by_hour = filter_timed_calls(calls).groupBy(
        "agency_id", utc_hour_of_week("event_time").alias("hour")
    )
    hourly_counts = by_hour.agg(counts.alias("load"))
    agency_loads = hourly_counts.groupBy("agency_id").agg(
        map_from_entries(collect_list(struct("hour", "load"))).alias("week"),
        F.sum("load.calls").alias("total"),
    )
    hour = col("hour")
    load = try_element_at("week", "hour")
    return agency_loads.withColumn(
        "hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).select(
        "agency_id",
        (floor(hour / 24) + 1).cast("int").alias("weekday"),
        (hour % 24).alias("hour_of_day"),
        zeroifnull(load["calls"]).alias("calls"),
        zeroifnull(load["arrests"]).alias("arrests"),
        (zeroifnull(load["calls"]) / col("total")).alias("share"),
    )


def compute_reporting_delay_stats(calls: DataFrame) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum days from offense to report, per crime type."""
    report_day, offense_day = (
        utc_day(parse_time(col(name))) for name in ("report_date", "offense_date")
    )
    delays = with_columns_once(calls, days=date_diff(report_day, offense_day))
    valid_delays = delays.filter(col(CRIME_TYPE).isNotNull() & (col("days") >= 0))
    return (
        compute_distribution(valid_delays, [CRIME_TYPE], "days")
        .groupBy(CRIME_TYPE)
        .agg(
            F.sum("frequency").alias("calls"),
            (F.sum(col("days") * col("frequency")) / F.sum("frequency")).alias(
                "mean_days"
            ),
            percentile("days", 50).alias("median_days"),
            percentile("days", 90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def _count_types_by_period(calls: DataFrame, period: Column) -> DataFrame:
    return (
        filter_timed_calls(calls, CRIME_TYPE)
        .groupBy(period, CRIME_TYPE)
        .agg(count("*").alias("calls"))
    )
