from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from callblotter.functions import times
from tests.comparison import assert_same_rows
from tests.samples import make_df

VALID_TIMESTAMPS = {
    "2024-03-07T22:42:00.000": datetime(2024, 3, 7, 22, 42),
    "2024-03-07 22:42:00.000": datetime(2024, 3, 7, 22, 42),
    "2024-03-10T02:30:00.000": datetime(2024, 3, 10, 2, 30),
    "2024-03-07T22:42:05.250": datetime(2024, 3, 7, 22, 42, 5, 250_000),
    "2024-03-07T22:42:05.123456789": datetime(2024, 3, 7, 22, 42, 5, 123_456),
    "2024-03-07 22:42": datetime(2024, 3, 7, 22, 42),
    "2024-03-07T22:42Z": datetime(2024, 3, 7, 22, 42),
    "2024-03-07T22:42:00.000-07:00": datetime(2024, 3, 8, 5, 42),
    "2024-03-07T22:42:00+0530": datetime(2024, 3, 7, 17, 12),
    "2024-03-07T22:42+01": datetime(2024, 3, 7, 21, 42),
    " \t2024-02-29\r\n": datetime(2024, 2, 29),
    "1969-12-31T23:59:59.500": datetime(1969, 12, 31, 23, 59, 59, 500_000),
    "0999-01-01T00:00:00.000": datetime(999, 1, 1),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2024",
    "2024-03",
    "12:30",
    "03/07/2024 22:42",
    "2024-3-7",
    "2024-02-30T10:00:00.000",
    "2024-03-07T27:00:00.000",
    "2024-03-07T22:42:00 UTC",
    "2024-03-07Z",
    "0000-01-01T00:00:00.000",
    "12024-3-07T22:42:00.000",
    "           22:42:00.000",
    "\u00a02024-03-07",
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
@pytest.mark.parametrize("ansi", [True, False])
def test_parses_only_iso_timestamps_and_normalizes_to_utc(
    spark, session_settings, zone, ansi
):
    session_settings(
        {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    )
    expected = [
        *VALID_TIMESTAMPS.items(),
        *((text, None) for text in INVALID_TIMESTAMPS),
    ]
    input_df = make_df(spark, expected, "text string")
    assert_same_rows(input_df.select("text", times.parse_time(col("text"))), expected)


def test_date_parts_use_utc_including_before_epoch(spark):
    timestamps = list(VALID_TIMESTAMPS.values())
    extractors = [
        times.utc_day,
        times.utc_month,
        times.utc_hour,
        times.utc_hour_of_week,
        times.utc_clock,
    ]
    assert_same_rows(
        make_df(spark, zip(timestamps), "time timestamp").select(
            [extract("time") for extract in extractors]
        ),
        [
            (
                t.date(),
                date(t.year, t.month, 1),
                t.hour,
                t.weekday() * 24 + t.hour,
                f"{t:%H:%M}",
            )
            for t in timestamps
        ],
    )


def test_time_bucket_includes_start_and_excludes_end(spark):
    timestamps = [
        datetime(2024, 1, 1, 0, 0, 29, 999_999),
        datetime(2024, 1, 1, 0, 0, 30),
    ]
    bucket_starts_df = make_df(spark, zip(timestamps), "time timestamp").select(
        times.slot_start("time", 30)
    )
    assert_same_rows(bucket_starts_df, [(datetime(2024, 1, 1),), (timestamps[1],)])


def test_naive_timestamp_parameter_defaults_to_utc():
    noon = datetime(2024, 1, 1, 12, tzinfo=UTC)
    assert (
        times.as_utc("2024-01-01 12:00")
        == times.as_utc("2024-01-01T14:00+02:00")
        == noon
    )
