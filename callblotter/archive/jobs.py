"""Entry points for the batch jobs over the archive table, `service_calls`.

Each job takes a Spark session and a data directory. Jobs that write tables store them under `output_dir`,
overwriting the previous run's rows. If `output_dir` is omitted, they use a new directory.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callblotter.archive import outcomes, places, profile, quality, summaries, trends
from callblotter.functions.times import HOUR, utc_month
from callblotter.operators.calls import count_by_type, enrich_calls
from callblotter.operators.codec import with_event_time
from callblotter.plans.workspace import new_scratch_path
from callblotter.schemas import CRIME_TYPE
from callblotter.sources.tables import read_table
from callblotter.sources.versioned import overwrite_table


def profile_archive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column: non-null count, distinct count, minimum and maximum."""
    return profile.profile_columns(_read_calls(spark, data_dir))


def estimate_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column, for when exact counts are too expensive."""
    return profile.estimate_cardinality(_read_calls(spark, data_dir))


def crime_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the crime types by frequency, with their cumulative share of call volume."""
    return profile.compute_type_frequency(_read_calls(spark, data_dir))


def list_distinct_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every crime type and address type, with the first and last call date on which it was used."""
    return profile.get_distinct_values(
        _read_calls(spark, data_dir), [CRIME_TYPE, "address_type"]
    )


def preview_first_calls(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Show the earliest calls in a deterministic order."""
    return profile.get_earliest_calls(_read_calls(spark, data_dir), count)


def validate_call_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate IDs, dates and times, write the invalid rows and count validation failures per agency."""
    calls = _read_calls(spark, data_dir)
    return quality.count_faults_per_agency(
        calls,
        overwrite_table(quality.find_invalid_calls(calls), output_dir, "faulty_calls"),
    )


def find_duplicate_call_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate call IDs, distinguishing exact duplicates from conflicting versions."""
    return quality.find_duplicate_ids(_read_calls(spark, data_dir))


def check_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outcome codes that are unknown, unused or duplicated in the lookup table, before joining on them."""
    return quality.compute_code_usage(
        _read_calls(spark, data_dir), read_table(spark, data_dir, "radio_codes")
    )


def count_archive_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived calls per crime type using the streaming count's logic, so the results are comparable."""
    return count_by_type(with_event_time(_read_calls(spark, data_dir)))


def enrich_archive_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich every call with its outcome description and write the result, partitioned by month."""
    events = with_event_time(_read_calls(spark, data_dir)).withColumn(
        "call_month", utc_month("event_time")
    )
    enriched = enrich_calls(
        events, read_table(spark, data_dir, "radio_codes"), "crime_id", "call_month"
    )
    return overwrite_table(
        enriched, output_dir, "described_calls", partition_by=["call_month"]
    )


def rebuild_daily_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date | str] | None = None,
) -> DataFrame:
    """Write call counts per day, crime type and outcome, for all days or only the specified ones."""
    summary = summaries.DailySummary(
        spark, output_dir or new_scratch_path(spark, "daily_summary")
    )
    summary.rebuild(_read_calls(spark, data_dir), days)
    return summary.read()


def estimate_rolling_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Write daily HLL sketches of addresses and estimate distinct addresses over a rolling window of `days`."""
    sketches = overwrite_table(
        summaries.build_address_sketches(_read_calls(spark, data_dir)),
        output_dir,
        "address_sketches",
    )
    return summaries.estimate_rolling_distinct_addresses(sketches, days)


def top_types_per_day(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """List the most frequent crime types of every day."""
    return trends.get_top_types_per_day(_read_calls(spark, data_dir), size)


def daily_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily call count, seven-day moving average and running total for each crime type."""
    return trends.compute_daily_trend(_read_calls(spark, data_dir))


def monthly_type_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change per crime type, including types that appear or disappear."""
    return trends.compute_monthly_change(_read_calls(spark, data_dir))


def weekday_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's call volume by weekday and hour, for shift planning."""
    return trends.compute_hour_of_week_load(_read_calls(spark, data_dir))


def measure_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay in days between an offense and its report, per crime type."""
    return trends.compute_reporting_delay_stats(_read_calls(spark, data_dir))


def report_type_outcome_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crime type's outcome distribution with the overall distribution."""
    return outcomes.compute_outcome_shares(
        _read_calls(spark, data_dir), read_table(spark, data_dir, "radio_codes")
    )


def callback_rates(
    spark: SparkSession, data_dir: str, within_hours: int = 24
) -> DataFrame:
    """Compute the rate of repeat calls (same crime type and address, within `within_hours`) per outcome."""
    return outcomes.compute_repeat_call_stats(
        _read_calls(spark, data_dir), within_hours * HOUR
    )


def find_address_hot_spots(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Find each city's top addresses by call count, with their most frequent crime type and arrest count."""
    return places.get_top_addresses(_read_calls(spark, data_dir), size)


def roll_up_calls_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up calls by state, city and address type, with subtotals at each level."""
    return places.compute_location_totals(_read_calls(spark, data_dir))


def type_pairs_at_address(
    spark: SparkSession, data_dir: str, min_baskets: int = 2, one_in: int = 10_000
) -> DataFrame:
    """Find pairs of crime types that frequently co-occur at the same address on the same day."""
    return places.find_frequent_type_pairs(
        _read_calls(spark, data_dir), min_baskets, one_in
    )


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_calls")
