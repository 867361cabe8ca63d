from collections import Counter
from datetime import datetime, timedelta

import pytest

from callblotter.models import jobs
from callblotter.schemas import CRIME_TYPE
from tests import plain
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import START, call

FIRST_HOUR = datetime(2024, 8, 1)
HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)


def test_forecast_beats_seasonal_naive_baseline_on_held_out_week(spark, data_dir):
    hourly_counts = Counter(
        (row[CRIME_TYPE], row["event_time"].replace(minute=0, second=0, microsecond=0))
        for row in plain.read_archive_calls(data_dir)
        if row["event_time"] and row[CRIME_TYPE] is not None
    )
    historical_counts = Counter(
        crime_type for crime_type, hour in hourly_counts.elements() if hour < FIRST_HOUR
    )
    common_types = {
        crime_type
        for crime_type in historical_counts
        if historical_counts[crime_type] * 100 >= historical_counts.total()
    }
    recent_count = sum(
        crime_type in common_types and FIRST_HOUR - 4 * WEEK <= hour < FIRST_HOUR
        for crime_type, hour in hourly_counts.elements()
    )
    forecast_hours = [FIRST_HOUR + offset * HOUR for offset in range(168)]

    forecast_df = jobs.forecast_hourly_calls(spark, data_dir)

    assert_same_rows(
        forecast_df.drop("forecast"),
        [
            (crime_type, hour, hourly_counts[crime_type, hour])
            for crime_type in common_types
            for hour in forecast_hours
        ],
    )
    rows = collect_rows(forecast_df)
    squared_error = sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
    assert squared_error <= sum(
        (actual - hourly_counts[crime_type, hour - WEEK]) ** 2
        for crime_type, hour, actual, _ in rows
    )
    assert min(row[3] for row in rows) >= 0
    assert sum(row[3] for row in rows) == pytest.approx(recent_count / 4, rel=0.25)


def test_spike_affects_volume_but_not_seasonality(spark, folder):
    def collect_forecasts() -> list[float]:
        return [
            row.forecast
            for row in jobs.forecast_hourly_calls(spark, folder.path, START).collect()
        ]

    folder.add(
        "service_calls",
        [call(minute=-60 * hours_ago) for hours_ago in range(1, 5 * 168 + 1)],
    )
    assert collect_forecasts() == pytest.approx([1] * 168)
    folder.add("service_calls", [call(minute=-9000)] * 5000)
    forecasts_after_spike = collect_forecasts()
    assert sum(forecasts_after_spike) == pytest.approx(168 + 5000 / 4, rel=0.25)
    assert max(forecasts_after_spike) < 2 * min(forecasts_after_spike)


def test_forecast_follows_sustained_level_shift(spark, folder):
    hourly_counts = {
        hour: 10 if hour < -6 * 168 else 60 for hour in range(-30 * 168, 168)
    }
    folder.add(
        "service_calls",
        [
            row
            for hour, n_calls in hourly_counts.items()
            for row in [call(minute=60 * hour)] * n_calls
        ],
    )
    forecast_df = jobs.forecast_hourly_calls(spark, folder.path, START)
    assert_same_rows(forecast_df.select("actual", "forecast"), [(60, 60.0)] * 168)


def test_held_out_calls_do_not_leak_into_forecast(spark, folder):
    folder.add("service_calls", [call(minute=-100 * i) for i in range(1, 300)])
    original_forecast = collect_rows(
        jobs.forecast_hourly_calls(spark, folder.path, START).drop("actual")
    )
    folder.add("service_calls", [call(), call("Theft", 500)] * 200)
    assert_same_rows(
        jobs.forecast_hourly_calls(spark, folder.path, START).drop("actual"),
        original_forecast,
    )
