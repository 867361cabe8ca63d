from collections import Counter
from datetime import datetime
from operator import itemgetter
from statistics import mean

from callblotter.models import jobs
from callblotter.models.outcome import apply_rules
from callblotter.schemas import CRIME_TYPE
from callblotter.sources.versioned import VersionedTable
from tests import plain
from tests.comparison import assert_same_rows, collect_records
from tests.samples import timestamp_at, call, make_df


def most_common_outcome(calls: list[dict]) -> str:
    counts = Counter(row["disposition"] for row in calls)
    return min(counts, key=lambda outcome: (-counts[outcome], outcome))


def test_holdout_accuracy_is_comparable_to_per_type_majority_baseline(spark, data_dir):
    columns = ("crime_id", "event_time", CRIME_TYPE, "disposition")
    calls = [
        row
        for row in plain.read_archive_calls(data_dir)
        if None not in itemgetter(*columns[1:])(row)
    ]
    splits = plain.group_by(calls, lambda row: row["event_time"] < datetime(2024, 7, 1))
    train, holdout = splits[True], splits[False]
    mode_by_type = {
        crime_type: most_common_outcome(rows)
        for crime_type, rows in plain.group_by(train, itemgetter(CRIME_TYPE)).items()
    }
    global_mode = most_common_outcome(train)
    baseline = mean(
        row["disposition"] == mode_by_type.get(row[CRIME_TYPE], global_mode)
        for row in holdout
    )

    result_df = jobs.predict_call_outcome(spark, data_dir)

    assert_same_rows(
        result_df.select(*columns), list(map(itemgetter(*columns), holdout))
    )
    predictions = collect_records(result_df)
    assert {row["predicted"] for row in predictions} <= {
        row["disposition"] for row in train
    }
    assert all(0 < row["confidence"] < 1 for row in predictions)
    assert (
        mean(row["predicted"] == row["disposition"] for row in predictions)
        >= baseline - 0.05
    )


def test_saved_model_uses_time_of_day_and_excludes_holdout_outcomes(
    spark, folder, output_dir
):
    night_call = call("Noise", 60, disposition="ARR")
    noon_call = call("Noise", 720, disposition="HAN")
    folder.add(
        "service_calls",
        [night_call] * 60 + [noon_call] * 90 + [call("Fight", disposition="GOA")],
    )
    folder.add("service_calls", [call("Noise", 3000, disposition="NEW")] * 500)
    jobs.predict_call_outcome(
        spark, folder.path, output_dir, learn_before=timestamp_at(1440)
    )

    expected = [
        ("Noise", timestamp_at(9), "ARR"),
        ("Noise", timestamp_at(1200), "HAN"),
        ("Fight", timestamp_at(9), "GOA"),
        ("Unseen", timestamp_at(9), "HAN"),
    ]
    schema = f"{CRIME_TYPE} string, event_time timestamp, agency_id string"
    new_calls_df = make_df(
        spark,
        [(crime_type, event_time, None) for crime_type, event_time, _ in expected],
        schema,
    )
    scored_df = apply_rules(
        new_calls_df, VersionedTable(spark, f"{output_dir}/outcome_rules").read()
    )
    assert_same_rows(scored_df.select(CRIME_TYPE, "event_time", "predicted"), expected)
