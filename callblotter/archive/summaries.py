"""Materialized daily aggregates that serve charts and estimates without rescanning calls."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from callblotter.functions.conditions import is_non_empty
from callblotter.functions.sketches import distinct_sketch
from callblotter.functions.times import utc_day
from callblotter.operators.codec import filter_timed_calls
from callblotter.operators.joins import join_group_summary
from callblotter.schemas import CRIME_TYPE
from callblotter.sources.versioned import VersionedTable


class DailySummary:
    """Call counts per day, crime type and outcome. Reads return the latest build of each day."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._table = VersionedTable(
            spark,
            f"{base_dir}/daily_summary",
            f"call_day date, {CRIME_TYPE} string, disposition string, count bigint, distinct_calls bigint, build int",
            _filter_latest_builds,
        )

    def rebuild(
        self, calls: DataFrame, days: Sequence[date | str] | None = None
    ) -> None:
        """Run a full refresh, or recompute only the specified `days` and leave the others unchanged."""
        dated_calls = filter_timed_calls(calls, CRIME_TYPE, "disposition").withColumn(
            "call_day", utc_day("event_time")
        )
        build_number = lit(self._table.version + 1)
        if days is None:
            self._table.replace(
                _aggregate_daily_calls(dated_calls).withColumn("build", build_number)
            )
            return
        target_days = lit([str(day) for day in days]).cast("array<date>")
        # A marker row with a null count flags each day as rebuilt, so days that no longer have calls are cleared.
        markers = calls.sparkSession.range(1).select(
            explode(target_days).alias("call_day")
        )
        daily_counts = _aggregate_daily_calls(
            dated_calls.filter(array_contains(target_days, col("call_day")))
        )
        self._table.add(
            daily_counts.unionByName(markers, allowMissingColumns=True).withColumn(
                "build", build_number
            )
        )

    def read(self) -> DataFrame:
        """Return the call count and distinct call ID count per day, crime type and outcome."""
        return self._table.read().filter(col("count").isNotNull()).drop("build")


def _aggregate_daily_calls(calls: DataFrame) -> DataFrame:
    return calls.groupBy("call_day", CRIME_TYPE, "disposition").agg(
        count("*").alias("count"), count_distinct("crime_id").alias("distinct_calls")
    )


def _filter_latest_builds(rows: DataFrame) -> DataFrame:
    return join_group_summary(
        rows,
        rows.groupBy("call_day").agg(F.max("build").alias("build")),
        ["call_day", "build"],
    )


def build_address_sketches(calls: DataFrame) -> DataFrame:
    """Return each day's count of calls with an address and an HLL `sketch` of its distinct addresses."""
    return (
        filter_timed_calls(calls.filter(is_non_empty("address")))
        .groupBy(utc_day("event_time").alias("call_day"))
        .agg(count("*").alias("calls"), distinct_sketch("address").alias("sketch"))
    )


def estimate_rolling_distinct_addresses(
    sketches: DataFrame, window_days: int
) -> DataFrame:
    """Estimate distinct addresses for each day and for the `window_days` calendar days ending on that day."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("call_day", "age").alias("call_day"))
        .agg(
            F.max(when(is_current_day, col("calls"))).alias("calls"),
            F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                "approx_day"
            ),
            _union_estimate().alias(f"approx_{window_days}_days"),
        )
        .filter(col("calls").isNotNull())
    )


def estimate_addresses_between(
    sketches: DataFrame, start_date: date | str, end_date: date | str
) -> DataFrame:
    """Estimate the number of distinct `addresses` in an inclusive date range."""
    return sketches.filter(col("call_day").between(start_date, end_date)).agg(
        _union_estimate().alias("addresses")
    )


def _union_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
