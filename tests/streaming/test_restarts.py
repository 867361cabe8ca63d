"""Test that results are independent of micro-batch boundaries, restarts and failures."""

import os
import random
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from callblotter.catalog import JOBS
from callblotter.sources.tables import table_path
from callblotter.sources.versioned import VersionedTable
from callblotter.streaming import jobs
from tests.comparison import assert_matches_definition, assert_same_rows, collect_rows
from tests.samples import DataFolder, call, read_stored_rows

RESUMABLE_JOBS = [
    "stream_type_counts",
    "stream_described_calls",
    "stream_daily_trespasser_outcomes",
    "stream_burglary_by_hour",
    "stream_windowed_described_counts",
    "stream_trending_types",
    "stream_surge_alerts",
    "land_topic_calls",
    "quarantine_bad_messages",
    "stream_schema_drift",
    "stream_drop_resent_messages",
    "upsert_current_calls",
    "stream_amended_counts",
    "redrive_rejected_messages",
    "stream_disposition_changes",
    "stream_address_episodes",
    "stream_burglary_after_trespasser",
    "stream_code_refresh",
]


def delete_last_commit(state_dir: str) -> None:
    """Simulate a crash between writing and committing a micro-batch, so that it is reprocessed on restart."""
    commit = max(
        Path(state_dir).glob("*/checkpoint/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_results_are_unaffected_by_small_batches_compaction_restart_and_batch_replay(
    spark, odd_data, folder, resumable, monkeypatch, name
):
    monkeypatch.setattr(
        "callblotter.streaming.runner.VersionedTable",
        partial(VersionedTable, max_parts=2),
    )
    messages = read_stored_rows(odd_data, "call_messages")
    random.Random(0).shuffle(messages)
    settings = replace(
        resumable, cap=180, source=table_path(folder.path, "call_messages")
    )

    folder.add("call_messages", messages[:300])
    JOBS[name](spark, odd_data, settings)
    delete_last_commit(settings.state_dir)
    folder.add("call_messages", messages[300:])

    assert_matches_definition(JOBS[name](spark, odd_data, settings), name, odd_data)


def test_restart_reads_only_new_messages_and_fresh_start_reads_all(
    spark, folder, resumable
):
    batch_sizes = []
    settings = replace(
        resumable, sink=lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    folder.send(call(), call())
    jobs.consume_topic_messages(spark, folder.path, settings)
    folder.send(call())
    jobs.consume_topic_messages(spark, folder.path, settings)
    jobs.consume_topic_messages(spark, folder.path, settings)
    jobs.consume_topic_messages(spark, folder.path, replace(settings, state_dir=None))
    assert batch_sizes == [2, 1, 3]


def test_batch_cap_can_be_changed_or_removed_between_runs(spark, folder, resumable):
    for run_count, cap in enumerate([2, None, 5], start=1):
        folder.send(*[call()] * 3)
        counts_df = jobs.stream_type_counts(
            spark, folder.path, replace(resumable, cap=cap)
        )
        assert collect_rows(counts_df) == [("Noise", 3 * run_count)]


def test_catch_up_run_can_resume_with_batch_cap(spark, tmp_path, resumable):
    folder = DataFolder(tmp_path / "calls of 100% é")
    folder.send(*[call()] * 3)
    jobs.stream_type_counts(spark, folder.path, resumable)
    delete_last_commit(resumable.state_dir)
    for total in (6, 9):
        folder.send(*[call()] * 3)
        assert collect_rows(
            jobs.stream_type_counts(spark, folder.path, replace(resumable, cap=2))
        ) == [("Noise", total)]


@pytest.mark.parametrize("cap", [None, 2])
def test_resumed_run_reads_new_file_regardless_of_modification_time(
    spark, folder, resumable, cap
):
    folder.send(call(), call())
    jobs.stream_type_counts(spark, folder.path, replace(resumable, cap=cap))
    folder.send(call(), call(), call())
    os.utime(
        max(Path(table_path(folder.path, "call_messages")).iterdir()),
        (0, time.time() - 8 * 24 * 3600),
    )
    assert collect_rows(
        jobs.stream_type_counts(spark, folder.path, replace(resumable, cap=cap))
    ) == [("Noise", 5)]


def test_replay_starts_with_empty_state_and_preserves_running_counts(
    spark, folder, resumable
):
    folder.send(call("Before"), minute=0)
    folder.send(call("After"), minute=10)
    folder.send(call("Stamped earlier"), minute=1)
    folder.send(call("Quiet partition"), minute=2, partition=1)
    counts = collect_rows(jobs.stream_type_counts(spark, folder.path, resumable))
    replayed_df = jobs.replay_topic_from_time(
        spark, folder.path, resumable, start="2024-09-02 00:10"
    )
    assert_same_rows(replayed_df, [(0, "After", 1, 1), (0, "Stamped earlier", 1, 1)])
    assert (
        collect_rows(jobs.stream_type_counts(spark, folder.path, resumable)) == counts
    )
