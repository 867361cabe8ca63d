"""Tests for the physical plan properties that jobs need in order to scale to large inputs."""

import re

import pytest

from callblotter.catalog import JOBS
from callblotter.operators.calls import parse_call_events, count_by_type, enrich_calls
from callblotter.plans.sizing import repartition_for_parsing
from callblotter.schemas import CRIME_TYPE
from callblotter.sources.tables import read_table
from callblotter.streaming.counts import count_from_offsets
from tests.comparison import final_plan
from tests.samples import make_df

EXPECTED_SCAN_COLUMNS = {
    "crime_type_frequency": {CRIME_TYPE},
    "top_types_per_day": {CRIME_TYPE, "call_date_time"},
    "monthly_type_change": {CRIME_TYPE, "call_date_time"},
    "weekday_hour_load": {"agency_id", "call_date_time", "disposition"},
    "callback_rates": {CRIME_TYPE, "call_date_time", "disposition", "address"},
    "topic_arrival_rate": {"msg_timestamp"},
}


@pytest.fixture
def events(spark, sample_data):
    return parse_call_events(read_table(spark, sample_data, "call_messages"))


def test_count_parses_each_message_once_and_uses_partial_aggregation(events):
    plan = final_plan(count_by_type(events))
    assert plan.count("from_json") == 1
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert "partial_count" in plan
    assert "Python" not in plan


def test_enrichment_join_does_not_shuffle_calls(spark, sample_data, events):
    plan = final_plan(
        enrich_calls(events, read_table(spark, sample_data, "radio_codes"))
    )
    assert plan.count("from_json") == 1
    assert "ShuffleQueryStage" not in plan


@pytest.mark.parametrize("name", EXPECTED_SCAN_COLUMNS)
def test_report_uses_single_scan_with_column_pruning(
    spark, session_settings, sample_data, name
):
    session_settings({"spark.sql.maxMetadataStringLength": 1000})
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", final_plan(JOBS[name](spark, sample_data))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == EXPECTED_SCAN_COLUMNS[name]


def test_not_null_filters_are_pushed_down(spark, sample_data):
    assert f"PushedFilters: [IsNotNull({CRIME_TYPE})]" in final_plan(
        JOBS["daily_type_trend"](spark, sample_data)
    )


def test_replay_offset_filters_are_pushed_down(spark, session_settings, sample_data):
    session_settings({"spark.sql.maxMetadataStringLength": 1000})
    start_offsets_df = make_df(
        spark, [(0, 700), (1, 900)], "msg_partition int, start_offset bigint"
    )
    plan = final_plan(
        count_from_offsets(
            read_table(spark, sample_data, "call_messages"), start_offsets_df
        )
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(msg_partition,1\),GreaterThanOrEqual\(msg_offset,900\)",
        plan,
    )


def test_scoring_uses_single_join(spark, sample_data):
    assert (
        len(
            re.findall(
                r"\wJoin ", final_plan(JOBS["predict_call_outcome"](spark, sample_data))
            )
        )
        == 1
    )


def test_large_input_is_not_repartitioned_for_parsing(spark):
    df = spark.range(10)
    assert repartition_for_parsing(df, 10**14, "id") is df
