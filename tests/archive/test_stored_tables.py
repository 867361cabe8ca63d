from datetime import date
from pathlib import Path

from callblotter.archive import jobs
from callblotter.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows
from tests.samples import DataFolder, call

MINUTES_PER_DAY = 24 * 60


def test_enriched_calls_are_partitioned_by_month_and_overwritten_on_rerun(
    spark, folder, output_dir
):
    folder.add("service_calls", [call(), call(call_date_time=None)])
    jobs.enrich_archive_calls(spark, folder.path, output_dir)
    rerun_df = jobs.enrich_archive_calls(spark, folder.path, output_dir)
    partition_dirs = {path.name for path in Path(output_dir).rglob("call_month=*")}
    assert_same_rows(rerun_df.select("call_month"), [(date(2024, 9, 1),), (None,)])
    assert partition_dirs == {
        "call_month=2024-09-01",
        "call_month=__HIVE_DEFAULT_PARTITION__",
    }


def test_rebuild_overwrites_only_selected_days(spark, folder, output_dir, tmp_path):
    folder.add(
        "service_calls", [call("Old", day * MINUTES_PER_DAY) for day in range(3)]
    )
    jobs.rebuild_daily_summary(spark, folder.path, output_dir)
    corrected = DataFolder(tmp_path / "corrected")
    corrected.add(
        "service_calls",
        [call("New", 0), call("New", MINUTES_PER_DAY), call("New", MINUTES_PER_DAY)],
    )
    for _ in range(2):
        summary_df = jobs.rebuild_daily_summary(
            spark, corrected.path, output_dir, days=["2024-09-03", date(2024, 9, 4)]
        )
        assert_same_rows(
            summary_df,
            [
                (date(2024, 9, 2), "Old", "HAN", 1, 1),
                (date(2024, 9, 3), "New", "HAN", 2, 1),
            ],
        )


def test_stores_invalid_rows_with_all_validation_errors(spark, folder, output_dir):
    calls = [
        call(crime_id="sound", call_date="unknown", call_time=None),
        call(crime_id="", call_date_time="soon"),
        call(
            crime_id="dates",
            call_date="2024-09-03",
            report_date="2024-09-01",
            offense_date="2024-09-03",
        ),
        call(crime_id="clock", call_time="0:00"),
    ]
    folder.add("service_calls", calls)
    jobs.validate_call_fields(spark, folder.path, output_dir)
    assert_same_rows(
        VersionedTable(spark, f"{output_dir}/faulty_calls")
        .read()
        .select("crime_id", "faults"),
        [
            ("", ["no_id", "no_time"]),
            ("dates", ["day_mismatch", "early_report", "future_offense"]),
            ("clock", ["clock_mismatch"]),
        ],
    )
