import pytest

from callblotter.archive import jobs, places
from callblotter.plans.workspace import checkpoint
from tests.comparison import assert_matches_definition, assert_same_rows, final_plan
from tests.samples import call


def make_calls_on_two_days(*crime_types, **fields):
    return [
        call(crime_type, minute, **fields)
        for crime_type in crime_types
        for minute in (0, 1440)
    ]


def test_shuffles_calls_only_to_deduplicate_and_build_baskets(
    spark, folder, session_settings, monkeypatch
):
    plans = []

    def capture_plan_and_checkpoint(df):
        plans.append(final_plan(df))
        return checkpoint(df)

    session_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(places, "checkpoint", capture_plan_and_checkpoint)
    folder.add("service_calls", make_calls_on_two_days("Fight", "Noise"))
    plans.append(final_plan(jobs.type_pairs_at_address(spark, folder.path)))
    assert sum(plan.count("Exchange hashpartitioning(address") for plan in plans) == 2
    assert not any("SortMergeJoin" in plan for plan in plans)


def test_incomplete_and_duplicate_calls_do_not_affect_pairs(spark, folder):
    crime_types = ("ärger", "Noise", "")
    folder.add(
        "service_calls", make_calls_on_two_days(*crime_types, *crime_types, None)
    )
    for overrides in (
        {"address": None},
        {"address": ""},
        {"call_date_time": None},
        {"call_date_time": "noon"},
    ):
        folder.add("service_calls", make_calls_on_two_days(*crime_types, **overrides))
    folder.add(
        "service_calls",
        [call(None, address="2 Oak St"), call("Rare", address="3 Ash St")],
    )
    assert_same_rows(
        jobs.type_pairs_at_address(spark, folder.path),
        [
            ("", "Noise", 2, 2, 2, 1.5),
            ("", "ärger", 2, 2, 2, 1.5),
            ("Noise", "ärger", 2, 2, 2, 1.5),
        ],
    )


@pytest.mark.parametrize(
    "calls", [[], [call("Fight"), call("Noise")]], ids=["no calls", "rare types"]
)
def test_returns_no_pairs_without_frequent_types(spark, folder, calls):
    folder.add("service_calls", calls)
    assert_same_rows(jobs.type_pairs_at_address(spark, folder.path), [])


@pytest.mark.parametrize("estimate", [0, 7, 10**9])
def test_support_threshold_is_exact_regardless_of_basket_estimate(
    spark, folder, monkeypatch, estimate
):
    monkeypatch.setattr(places, "_low_basket_estimate", lambda items: estimate)
    folder.add("service_calls", make_calls_on_two_days("Alarm", "Fight", "Noise"))
    folder.add(
        "service_calls",
        [call(crime_type, address="2 Oak St") for crime_type in ("Fight", "Noise")],
    )
    folder.add(
        "service_calls", [call(f"note {i}", address=f"{i} Ash St") for i in range(3)]
    )
    assert_same_rows(
        jobs.type_pairs_at_address(spark, folder.path, one_in=2),
        [("Fight", "Noise", 3, 3, 3, 2.0)],
    )


def test_pairs_are_unchanged_when_types_exceed_broadcast_limit(
    spark, odd_data, session_settings, monkeypatch
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr("callblotter.plans.sizing.BROADCAST_LIMIT_BYTES", 0)
    assert_matches_definition(
        jobs.type_pairs_at_address(spark, odd_data), "type_pairs_at_address", odd_data
    )
