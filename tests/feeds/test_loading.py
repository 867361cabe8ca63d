import json
from datetime import date
from pathlib import Path

import pytest

from callblotter.feeds import jobs
from callblotter.feeds.loading import CallLoader
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.samples import call, make_delivery

MONDAY = date(2024, 9, 2)
TUESDAY = date(2024, 9, 3)


def test_rerun_loads_only_new_files_and_records_malformed_files_once(
    spark, folder, output_dir, crash_after_write
):
    # File 2 is intentionally truncated.
    folder.add(
        "call_files",
        [
            make_delivery(1, [call()] * 2),
            make_delivery(2, '[{"crime_id": "9"}'),
            make_delivery(3, []),
        ],
    )
    with crash_after_write("records"):
        jobs.load_call_files(spark, folder.path, output_dir)
    jobs.load_call_files(spark, folder.path, output_dir)
    folder.add(
        "call_files", [make_delivery(4, [call(crime_id=4)]), make_delivery(5, None)]
    )
    loaded_df = jobs.load_call_files(spark, folder.path, output_dir)
    assert_same_rows(
        loaded_df.select("file_id", "crime_id"), [(1, "1"), (1, "1"), (4, "4")]
    )
    assert_same_rows(
        CallLoader(spark, output_dir).unreadable.read().select("file_id"), [(2,), (5,)]
    )


def test_loads_partially_uploaded_file_after_upload_completes(
    spark, tmp_path, output_dir
):
    export_path = tmp_path / "calls.json"
    content = json.dumps([call()])
    for uploaded_content, expected_count in [
        (content[:20], 0),
        (content, 1),
        (content, 1),
    ]:
        export_path.write_text(uploaded_content)
        assert (
            jobs.load_call_files(
                spark, ".", output_dir, json_path=str(export_path)
            ).count()
            == expected_count
        )


@pytest.mark.parametrize("table", ["counted_files", "daily_counts"])
def test_counts_file_content_exactly_once_regardless_of_failure_point(
    spark, folder, output_dir, crash_after_write, table
):
    initial_calls = [call(), call()]
    folder.add("call_files", [make_delivery(7, initial_calls, minute=10)])
    with crash_after_write(table):
        jobs.merge_daily_counts(spark, folder.path, output_dir)
    calls_with_late_record = [call(), call(minute=24 * 60), call(disposition=None)]
    folder.add(
        "call_files",
        [
            make_delivery(1, initial_calls, minute=20),
            make_delivery(2, calls_with_late_record, minute=10),
        ],
    )
    counts_df = jobs.merge_daily_counts(spark, folder.path, output_dir)
    assert_same_rows(counts_df, [(MONDAY, "Noise", 3), (TUESDAY, "Noise", 1)])


def test_run_without_new_files_writes_nothing(spark, folder, output_dir):
    folder.add("call_files", [make_delivery(1, [call()])])
    jobs.merge_daily_counts(spark, folder.path, output_dir)
    existing_paths = set(Path(output_dir).rglob("*"))
    assert_same_rows(
        jobs.merge_daily_counts(spark, folder.path, output_dir), [(MONDAY, "Noise", 1)]
    )
    assert set(Path(output_dir).rglob("*")) == existing_paths


@pytest.mark.parametrize("runs", [1, 4])
def test_daily_counts_are_independent_of_run_count(spark, odd_data, runs):
    assert_matches_definition(
        jobs.merge_daily_counts(spark, odd_data, runs=runs),
        "merge_daily_counts",
        odd_data,
    )
