from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, when

from callblotter.archive import jobs
from callblotter.archive.profile import estimate_cardinality
from callblotter.archive.summaries import estimate_addresses_between
from callblotter.schemas import CALL_FIELDS
from callblotter.sources.versioned import VersionedTable
from tests import plain
from tests.comparison import collect_rows


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_column_cardinality_estimates_are_within_tolerance(spark, data_dir):
    calls = plain.read_archive_calls(data_dir)
    assert collect_rows(jobs.estimate_column_cardinality(spark, data_dir)) == [
        (
            column,
            sum(row[column] is not None for row in calls),
            approx_count(len({row[column] for row in calls})),
        )
        for column in CALL_FIELDS
    ]


def test_estimates_are_within_tolerance_beyond_sketch_exact_mode(spark):
    df = spark.range(500_000).select(
        col("id").cast("string"), when(col("id") < 9, "").alias("blank")
    )
    assert collect_rows(estimate_cardinality(df)) == [
        ("id", 500_000, approx_count(500_000)),
        ("blank", 9, 2),
    ]


def test_stored_daily_sketches_estimate_any_date_range(spark, data_dir, output_dir):
    valid_calls = (
        row
        for row in plain.read_archive_calls(data_dir)
        if row["event_time"] and row["address"]
    )
    by_day = plain.group_by(valid_calls, lambda row: row["event_time"].date())

    def approx_address_count(start: date, end: date):
        return approx_count(
            len(
                {
                    row["address"]
                    for day, rows in by_day.items()
                    if start <= day <= end
                    for row in rows
                }
            )
        )

    assert sorted(
        collect_rows(jobs.estimate_rolling_addresses(spark, data_dir, output_dir))
    ) == [
        (
            day,
            len(by_day[day]),
            approx_address_count(day, day),
            approx_address_count(day - timedelta(days=29), day),
        )
        for day in sorted(by_day)
    ]
    sketches_df = VersionedTable(spark, f"{output_dir}/address_sketches").read()
    date_range = (date(2024, 6, 1), date(2024, 8, 31))
    assert collect_rows(estimate_addresses_between(sketches_df, *date_range)) == [
        (approx_address_count(*date_range),)
    ]
