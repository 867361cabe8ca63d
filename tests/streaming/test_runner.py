import json
import threading
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit

from callblotter.catalog import JOBS
from callblotter.schemas import CRIME_TYPE
from callblotter.sources.topics import FolderTopic
from callblotter.streaming import jobs
from callblotter.streaming.runner import StreamJob
from callblotter.streaming.settings import CATCH_UP, StreamSettings
from callblotter.streaming.sinks import console_sink, topic_sink
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    collect_records,
    collect_rows,
)
from tests.samples import timestamp_at, call, make_code


class UnboundedTopic:
    """Fake live topic that emits the same call indefinitely, without requiring a broker."""

    bounded = False

    def __init__(self, spark):
        self.spark = spark

    def stream(self, read_options):
        rate_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", read_options.cap)
            .load()
        )
        return rate_df.select(lit(json.dumps(call()).encode()).alias("msg_value"))


@pytest.mark.parametrize(
    "setting", [{"cap": 0}, {"trigger_seconds": -1}, {"time_limit_seconds": 0}]
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        StreamSettings(**setting)


def test_topic_sink_publishes_rows_to_target_topic(spark, folder, output_dir):
    folder.send(call("Noise", 90, disposition="ZZZ"))
    target = FolderTopic(spark, output_dir)
    jobs.stream_described_calls(
        spark, folder.path, replace(CATCH_UP, sink=topic_sink(target))
    )
    assert [
        json.loads(message["msg_value"]) for message in collect_records(target.read())
    ] == [
        {
            "call_date_time": "2024-09-02T01:30:00.000000Z",
            CRIME_TYPE: "Noise",
            "description": None,
        }
    ]


def test_console_sink_prints_both_queries_without_changing_report(
    spark, folder, capsys
):
    folder.add("radio_codes", [make_code("HAN", "Handled")])
    folder.send(call("Theft"), call("Noise"), call("Theft"))
    report_df = jobs.run_call_stream_app(
        spark, folder.path, replace(CATCH_UP, cap=2, sink=console_sink)
    )
    stdout = capsys.readouterr().out
    assert_matches_definition(report_df, "run_call_stream_app", folder.path)
    assert "Theft | 2 Noise | 1" in " ".join(stdout.split())
    assert stdout.count("Handled") == 3


def test_console_sink_requires_batch_cap():
    with pytest.raises(ValueError, match="needs a cap"):
        replace(CATCH_UP, sink=console_sink)


def test_sink_receives_full_ranking_for_each_updated_window(spark, folder):
    rankings = []
    folder.send(call("Noise"), call("Noise"), call("Fight", 600), call("Theft"))
    settings = replace(
        CATCH_UP,
        cap=3,
        sink=lambda ranking_df, _: rankings.append(collect_rows(ranking_df)),
    )
    jobs.stream_trending_types(spark, folder.path, settings, "1 hour", "1 hour")
    assert rankings[-1] == [
        (timestamp_at(0), 1, "Noise", 2),
        (timestamp_at(0), 2, "Theft", 1),
    ]


def test_live_query_runs_until_stop_is_requested(spark):
    stop_event, batch_ids = threading.Event(), []

    def stop_on_third_batch(_batch_df, batch_id):
        batch_ids.append(batch_id)
        if batch_id == 2:
            stop_event.set()

    job = StreamJob(
        UnboundedTopic(spark),
        "live",
        StreamSettings(trigger_seconds=0.2, stop_request=stop_event),
    )
    job.for_each_batch(job.messages(), stop_on_third_batch, lambda: spark.range(0))
    assert batch_ids[:3] == [0, 1, 2]
    assert not spark.streams.active


def test_stop_mid_batch_exits_cleanly_and_batch_is_reprocessed_on_restart(
    spark, folder, resumable
):
    stop_event = threading.Event()

    def slow_sink(batch_df, _batch_id):
        threading.Timer(3, stop_event.set).start()
        batch_df.sparkSession.range(10**15).agg(bit_xor(F.hash("id"))).collect()

    folder.send(call())
    jobs.consume_topic_messages(
        spark, folder.path, replace(resumable, sink=slow_sink, stop_request=stop_event)
    )
    assert not spark.streams.active
    assert jobs.consume_topic_messages(spark, folder.path, resumable).count() == 1


def test_sink_failure_propagates_and_session_is_restored(spark, folder):
    def failing_sink(_batch_df, _batch_id):
        raise RuntimeError("sink is down")

    folder.send(call())
    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match="sink is down"):
        jobs.stream_schema_drift(
            spark,
            folder.path,
            replace(CATCH_UP, sink=failing_sink, shuffle_partitions=3),
        )
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def test_sink_failure_terminates_live_append_query(spark):
    def failing_sink(_batch_df, _batch_id):
        raise RuntimeError("sink is down")

    job = StreamJob(
        UnboundedTopic(spark),
        "live",
        StreamSettings(trigger_seconds=0.2, sink=failing_sink),
    )
    with pytest.raises(Exception, match="sink is down"):
        job.append_rows(job.messages())
    assert not spark.streams.active


@pytest.mark.parametrize(
    "name", ["land_topic_calls", "stream_address_episodes", "stream_amended_counts"]
)
def test_sink_receives_rows_stored_by_job(spark, folder, name):
    sink_rows = []
    folder.send(call(crime_id="1"), call("Theft", 5000, crime_id="2"))
    settings = replace(
        CATCH_UP, sink=lambda batch_df, _: sink_rows.extend(collect_rows(batch_df))
    )
    assert_same_rows(JOBS[name](spark, folder.path, settings), sink_rows)
    assert len(sink_rows) == 2
