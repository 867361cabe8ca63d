import math
from collections import Counter
from dataclasses import replace
from operator import itemgetter
from pathlib import Path

import pytest

from callblotter.streaming import jobs
from callblotter.streaming.settings import CATCH_UP
from tests import plain
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import call, read_stored_rows

# Synthetic payloads, some of them intentionally malformed.
EXPECTED_JSON_KINDS = {
    None: ("missing", None),
    b"": ("invalid", None),
    b"1, 2": ("invalid", None),
    b"1] [2": ("invalid", None),
    b"NaN": ("invalid", None),
    b"nothing": ("invalid", None),
    b'"\xff"': ("invalid", None),
    b'{"a": 1} {}': ("invalid", None),
    b' {"a": 1, "A": null, "a": {"b": 2}}\n': ("object", 2),
    b"{}": ("object", 0),
    b"[]": ("array", None),
    b'"{}"': ("string", None),
    b"-1.5e3": ("number", None),
    b"false": ("boolean", None),
    b" null": ("null", None),
}


def test_messages_are_classified_by_json_type_and_not_truncated(spark, folder):
    folder.send(*EXPECTED_JSON_KINDS)
    assert_same_rows(
        jobs.consume_topic_messages(spark, folder.path),
        [
            (
                0,
                offset,
                kind,
                key_count,
                None if kind in ("missing", "invalid") else value.decode(),
            )
            for offset, (value, (kind, key_count)) in enumerate(
                EXPECTED_JSON_KINDS.items()
            )
        ],
    )


def test_each_message_is_accepted_or_quarantined_with_raw_payload(
    spark, odd_data, resumable
):
    rejected_offsets = collect_rows(
        jobs.quarantine_bad_messages(spark, odd_data, resumable).select("msg_offset")
    )
    stored_df = spark.read.parquet(f"{resumable.state_dir}/validated_messages/output")
    assert_same_rows(
        stored_df.select("msg_offset", "verdict", "msg_value"),
        [
            (
                (row["msg_offset"], "rejected", row["msg_value"])
                if (row["msg_offset"],) in rejected_offsets
                else (row["msg_offset"], "accepted", None)
            )
            for row in read_stored_rows(odd_data, "call_messages")
        ],
    )


def test_landed_calls_are_partitioned_by_day_with_default_partition_for_nulls(
    spark, folder, resumable
):
    folder.send(call(minute=0), call(minute=-1), None)
    jobs.land_topic_calls(spark, folder.path, resumable)
    partition_dirs = {
        path.name
        for path in Path(resumable.state_dir).glob("landed_calls/output/call_day=*")
    }
    assert partition_dirs == {
        "call_day=2024-09-01",
        "call_day=2024-09-02",
        "call_day=__HIVE_DEFAULT_PARTITION__",
    }


def test_deduplicates_across_runs_but_keeps_amendments(spark, folder, resumable):
    folder.send(*[call()] * 50, call(crime_id=None))
    jobs.stream_drop_resent_messages(spark, folder.path, resumable)
    folder.send(
        dict(reversed(call(unit="7").items())),
        call(disposition="ARR"),
        minute=10**6,
        partition=3,
    )
    deduplicated_df = jobs.stream_drop_resent_messages(spark, folder.path, resumable)
    assert_same_rows(
        deduplicated_df,
        [tuple(call().values()), tuple(call(disposition="ARR").values())],
    )


@pytest.mark.parametrize(
    "data, cap", [("sample_data", None), ("sample_data", 6000), ("odd_data", 37)]
)
def test_drain_delivers_each_message_once_in_order_within_batch_cap(
    spark, request, data, cap
):
    data_dir = request.getfixturevalue(data)
    messages = read_stored_rows(data_dir, "call_messages")
    drained_df = jobs.drain_topic_in_capped_batches(
        spark, data_dir, replace(CATCH_UP, cap=cap)
    )
    sent_messages = map(
        itemgetter("msg_partition", "msg_offset", "msg_value"), messages
    )
    assert_same_rows(
        drained_df.drop("batch_id"),
        [
            (*key, None if value is None else len(value))
            for *key, value in sent_messages
        ],
    )
    rows = sorted(collect_rows(drained_df.drop("value_bytes")))
    batch_sizes = Counter(batch_id for _, _, batch_id in rows)
    assert sorted(batch_sizes) == list(range(len(batch_sizes)))
    assert max(batch_sizes.values()) <= (cap or 2000)
    assert len(batch_sizes) <= 2 * math.ceil(len(messages) / (cap or 2000))
    for partition_rows in plain.group_by(rows, lambda row: row[0]).values():
        assert partition_rows == sorted(partition_rows, key=lambda row: row[2])


def test_deduplication_uses_single_stateful_operator(spark, folder, resumable):
    folder.send(call(), call())
    jobs.stream_drop_resent_messages(spark, folder.path, resumable)
    operators_df = spark.read.format("state-metadata").load(
        f"{resumable.state_dir}/first_sightings/checkpoint"
    )
    assert collect_rows(operators_df.select("operatorName")) == [("dedupe",)]
