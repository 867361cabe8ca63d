import itertools
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from callblotter.schemas import CRIME_TYPE
from callblotter.streaming import jobs
from tests import plain
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import timestamp_at, call

HOUR = timedelta(hours=1)


def test_finalized_hours_include_all_on_time_calls(spark, data_dir):
    calls = sorted(
        (row for row in plain.read_topic_calls(data_dir) if row["event_time"]),
        key=itemgetter("msg_timestamp"),
    )
    on_time_counts, total_counts, max_event_time = Counter(), Counter(), datetime.min
    for _, timestamp_group in itertools.groupby(calls, itemgetter("msg_timestamp")):
        arrivals = list(timestamp_group)
        max_event_time = max(max_event_time, *(row["event_time"] for row in arrivals))
        for row in arrivals:
            key = (
                row["event_time"].replace(minute=0, second=0, microsecond=0),
                row[CRIME_TYPE],
            )
            total_counts[key] += 1
            on_time_counts[key] += max_event_time - row["event_time"] < HOUR
    finalized_keys = {
        key for key in total_counts if key[0] + 2 * HOUR <= max_event_time
    }

    rows = collect_rows(jobs.stream_closed_hour_counts(spark, data_dir))
    emitted_counts = {(start, crime_type): count for start, crime_type, count in rows}

    assert len(emitted_counts) == len(rows)
    assert emitted_counts.keys() <= finalized_keys
    assert all(
        on_time_counts[key] <= emitted_counts.get(key, 0) <= total_counts[key]
        for key in finalized_keys
    )


def test_finalized_hour_is_emitted_once_and_evicted_from_state(
    spark, folder, resumable
):
    settings = replace(resumable, cap=10)
    folder.send(call(minute=5), call(minute=59), call(minute=119))
    assert (
        collect_rows(jobs.stream_closed_hour_counts(spark, folder.path, settings)) == []
    )
    folder.send(call(minute=10), call(minute=120))
    assert collect_rows(
        jobs.stream_closed_hour_counts(spark, folder.path, settings)
    ) == [(timestamp_at(0), "Noise", 3)]
    folder.send(call(minute=15))
    assert collect_rows(
        jobs.stream_closed_hour_counts(spark, folder.path, settings)
    ) == [(timestamp_at(0), "Noise", 3)]
    state_df = spark.read.format("statestore").load(
        f"{settings.state_dir}/closed_hour_counts/checkpoint"
    )
    assert_same_rows(
        state_df.select("key.window.start"), [(timestamp_at(60),), (timestamp_at(120),)]
    )


@pytest.mark.parametrize(
    "job, query_name",
    [
        (jobs.stream_windowed_described_counts, "described_counts"),
        (jobs.stream_trending_types, "trending_types"),
        (jobs.stream_surge_alerts, "surge_alerts"),
    ],
)
def test_close_windows_evicts_expired_state_but_preserves_output(
    spark, folder, resumable, job, query_name
):
    settings = replace(resumable, close_windows=True)
    folder.send(*[call(minute=0), call(minute=600)] * 3)
    job(spark, folder.path, settings)
    folder.send(call(minute=0), call(minute=600))
    counts = dict(
        collect_rows(job(spark, folder.path, settings).select("window_start", "count"))
    )
    state_df = spark.read.format("statestore").load(
        f"{settings.state_dir}/{query_name}/checkpoint"
    )
    assert (counts[timestamp_at(0)], counts[timestamp_at(600)]) == (3, 4)
    assert min(collect_rows(state_df.select("key.window.start"))) > (timestamp_at(500),)


def test_closed_hour_counts_reads_backlog_in_bounded_batches(
    spark, folder, resumable, monkeypatch
):
    monkeypatch.setattr(jobs, "MAX_WINDOWED_BATCH", 2)
    folder.send(*[call()] * 10)
    jobs.stream_closed_hour_counts(spark, folder.path, resumable)
    assert (
        len(list(Path(resumable.state_dir).glob("*/checkpoint/sources/0/[0-9]*"))) == 5
    )


def test_late_calls_update_earlier_window_ranking(spark, folder, resumable):
    def run_trending_job():
        return jobs.stream_trending_types(
            spark, folder.path, resumable, "1 hour", "1 hour", size=1
        )

    folder.send(call("Noise"), call("Noise"), call("Theft"), call("Fight", 6000))
    assert_same_rows(
        run_trending_job(),
        [(timestamp_at(0), 1, "Noise", 2), (timestamp_at(6000), 1, "Fight", 1)],
    )
    folder.send(call("Theft"), call("Theft"))
    assert_same_rows(
        run_trending_job(),
        [(timestamp_at(0), 1, "Theft", 3), (timestamp_at(6000), 1, "Fight", 1)],
    )


def test_alert_is_upserted_without_duplicates_when_archive_grows(
    spark, folder, resumable
):
    folder.send(*[call()] * 3, *[call("Theft")] * 2)
    assert_same_rows(
        jobs.stream_surge_alerts(spark, folder.path, resumable),
        [(timestamp_at(0), "Noise", 3, 0.0)],
    )
    folder.add("service_calls", [call(minute=-24 * 60)])
    folder.send(*[call()] * 3)
    assert_same_rows(
        jobs.stream_surge_alerts(spark, folder.path, resumable),
        [(timestamp_at(0), "Noise", 6, 1.0)],
    )


def test_crime_type_outcomes_and_window_are_configurable(spark, folder):
    folder.send(
        call("911", 70, disposition="GOA"),
        call("911", 80),
        call("Burglary", 80, disposition="GOA"),
    )
    daily_df = jobs.stream_daily_trespasser_outcomes(
        spark, folder.path, crime_type="911", outcomes=["GOA"]
    )
    hourly_df = jobs.stream_burglary_by_hour(spark, folder.path, crime_type="911")
    windowed_df = jobs.stream_windowed_described_counts(
        spark, folder.path, window="15 minutes"
    )
    assert_same_rows(daily_df, [(timestamp_at(0), timestamp_at(24 * 60), "GOA", 1)])
    assert_same_rows(hourly_df, [(1, "GOA", 1), (1, "HAN", 1)])
    assert_same_rows(
        windowed_df,
        [
            (timestamp_at(60), "911", None, 1),
            (timestamp_at(75), "911", None, 1),
            (timestamp_at(75), "Burglary", None, 1),
        ],
    )


def test_known_misspellings_are_counted_under_canonical_spelling(spark, folder):
    folder.add(
        "service_calls",
        map(call, ["Burglary", "Burglary", "burglery", " BURGLARY", "Noise", None]),
    )
    folder.send(
        *map(
            call,
            ["burglery", " BURGLARY", "Burglary", "Noise", "Noise", "Burglar", None],
        ),
        b"",
    )
    folder.send(call("burglery", disposition=None))
    counts = collect_rows(jobs.stream_folded_type_counts(spark, folder.path))
    assert counts == [("Burglary", 3), ("Noise", 2), ("Burglar", 1)]
