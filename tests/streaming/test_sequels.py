from callblotter.sources.versioned import VersionedTable
from callblotter.streaming import jobs
from callblotter.streaming.sequels import find_calls_in_nearby_slots
from tests.comparison import assert_same_rows, count_scanned_rows
from tests.samples import timestamp_at, call


def test_calls_match_in_any_arrival_order_with_inclusive_time_bounds(
    spark, folder, resumable
):
    def get_matches():
        matches_df = jobs.stream_burglary_after_trespasser(
            spark, folder.path, resumable, "Alarm", "Theft"
        )
        return matches_df.select(
            "burglary_time", "trespasser_calls", "last_trespasser_time"
        )

    folder.send(call("Theft", 10), call("Alarm", 500))
    assert_same_rows(get_matches(), [])
    folder.send(
        call("Alarm", -50),
        call("Alarm", -50.5),
        call("Alarm", 10.5),
        call("Alarm", 0, address="2 Oak St"),
    )
    assert_same_rows(get_matches(), [(timestamp_at(10), 1, timestamp_at(-50))])
    folder.send(call("Alarm", 10), call("Theft", 560), call("Theft", 560.5))
    assert_same_rows(
        get_matches(),
        [
            (timestamp_at(10), 2, timestamp_at(10)),
            (timestamp_at(560), 1, timestamp_at(500)),
        ],
    )


def test_lookup_for_distant_calls_scans_only_nearby_slots(spark, output_dir):
    hourly_df = spark.range(500_000).selectExpr("'1 Elm St' AS address", "id AS slot")
    history_table = VersionedTable(
        spark, output_dir, hourly_df.schema, sort_by=["slot"]
    )
    history_table.add(hourly_df)
    nearby_df = find_calls_in_nearby_slots(
        hourly_df.filter("slot IN (5, 499000)"), history_table, 3600
    )
    assert count_scanned_rows(nearby_df) < 50_000
    assert_same_rows(
        nearby_df.select("slot"), list(zip([4, 5, 6, 498_999, 499_000, 499_001]))
    )
