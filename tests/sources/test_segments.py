"""Tests for the micro-batch size limit on folder-backed topics."""

import os
import threading
import time
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callblotter.sources.segments import SegmentFeed
from callblotter.streaming import jobs
from callblotter.streaming.settings import CATCH_UP
from tests.comparison import collect_rows
from tests.samples import call


@pytest.fixture
def capped(output_dir):
    return replace(CATCH_UP, cap=7, state_dir=output_dir)


def batch_ids_by_offset(consumed_df):
    return [
        batch_id
        for _, batch_id in sorted(
            collect_rows(consumed_df.select("msg_offset", "batch_id"))
        )
    ]


def test_batches_are_full_and_ordered_regardless_of_file_mtimes(
    spark, folder, capped, monkeypatch
):
    original_cut_arrivals = SegmentFeed.cut_arrivals

    def write_segments_with_reversed_mtimes(feed):
        original_cut_arrivals(feed)
        for age, path in enumerate(
            sorted(Path(capped.state_dir).rglob("segment=*/part-*"))
        ):
            os.utime(path, (0, time.time() - age * 10**6))

    monkeypatch.setattr(
        SegmentFeed, "cut_arrivals", write_segments_with_reversed_mtimes
    )
    folder.send(*[call()] * 90)
    consumed_df = jobs.drain_topic_in_capped_batches(spark, folder.path, capped)
    assert batch_ids_by_offset(consumed_df) == [offset // 7 for offset in range(90)]


def test_segments_store_only_required_columns_and_are_deleted_once_consumed(
    spark, folder, capped
):
    folder.send(*[call()] * 22)
    jobs.drain_topic_in_capped_batches(spark, folder.path, capped)
    (remaining_file,) = Path(capped.state_dir, "drained_messages", "input").rglob(
        "part-*"
    )
    assert pq.read_schema(remaining_file).names == [
        "msg_partition",
        "msg_offset",
        "value_bytes",
    ]


def test_resumed_run_processes_pending_segments_before_new_ones(spark, folder, capped):
    stop_event = threading.Event()
    folder.send(*[call()] * 70)
    early_stop_settings = replace(
        capped,
        stop_request=stop_event,
        sink=lambda _df, batch_id: batch_id == 1 and stop_event.set(),
    )
    assert (
        jobs.drain_topic_in_capped_batches(
            spark, folder.path, early_stop_settings
        ).count()
        < 70
    )
    folder.send(*[call()] * 8)
    batch_ids = batch_ids_by_offset(
        jobs.drain_topic_in_capped_batches(spark, folder.path, capped)
    )
    assert batch_ids == sorted(batch_ids)
    assert list(Counter(batch_ids).values()) == [7] * 11 + [1]
