import math
import random
from collections import Counter, deque

from callblotter.feeds import jobs, pace, topic_health
from callblotter.sources.tables import read_table
from tests import plain
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.samples import timestamp_at, call, make_delivery


def test_partition_audit_matches_definition_with_small_blocks(spark, odd_data):
    audit_df = topic_health.audit_partitions(
        read_table(spark, odd_data, "call_messages"), offsets_per_block=7
    )
    assert_matches_definition(audit_df, "topic_partition_audit", odd_data)


def test_late_call_counts_match_definition_with_small_blocks(spark, odd_data):
    late_counts_df = pace.count_late_calls(
        read_table(spark, odd_data, "call_messages"), [1, 10, 60], rows_per_block=3
    )
    assert_matches_definition(late_counts_df, "watermark_lateness_study", odd_data)


def test_reconciliation_classifies_each_mismatch_type(spark, folder):
    lost, unexpected, changed, repeated, same = (
        call(crime_id=status)
        for status in ("lost", "unexpected", "changed", "repeated", "same")
    )
    folder.add("call_files", [make_delivery(1, [lost, changed, repeated, same])])
    folder.send(
        unexpected,
        changed | {"common_location": ""},
        repeated,
        repeated,
        same | {"unit": 4},
    )
    statuses = (
        jobs.reconcile_files_with_topic(spark, folder.path)
        .select("crime_id", "status")
        .collect()
    )
    assert len(statuses) == 5
    assert all(crime_id == status for crime_id, status in statuses)


def test_backlog_matches_per_trigger_queue_simulation(spark, folder):
    arrivals_by_minute = Counter(
        random.Random(4).choices([-9, -8, -3, -1, 0, 1, 4, 30, 31, 200], k=120)
    )
    folder.add(
        "call_messages",
        [
            folder.message(None, minute + 0.5)
            for minute in arrivals_by_minute.elements()
        ],
    )
    trigger_stats = []
    for cap in (2, 15, 200):
        queue = deque()
        for minute in range(min(arrivals_by_minute), max(arrivals_by_minute) + 1):
            queue.extend([minute] * arrivals_by_minute[minute])
            for _ in range(min(cap, len(queue))):
                queue.popleft()
            if arrivals_by_minute[minute]:
                trigger_stats.append(
                    (
                        timestamp_at(minute).date(),
                        cap,
                        arrivals_by_minute[minute],
                        queue.count(minute),
                        len(queue),
                    )
                )
    expected = []
    for (day, cap), rows in plain.group_by(trigger_stats, lambda row: row[:2]).items():
        _, _, message_counts, delayed_counts, backlogs = zip(*rows)
        expected.append(
            (
                day,
                cap,
                sum(message_counts),
                sum(delayed_counts),
                max(backlogs),
                math.ceil(max(backlogs) / cap) * 60,
            )
        )
    assert_same_rows(
        jobs.simulate_topic_backlog(
            spark, folder.path, caps=[2, 15, 200], trigger_seconds=60
        ),
        expected,
    )


def test_gaps_can_span_days_and_count_only_full_idle_minutes(spark, folder):
    for minute, message_count in {-0.5: 1, 59.9: 1, 120: 2, 5000.5: 7}.items():
        folder.send(*[None] * message_count, minute=minute)
    assert_same_rows(
        jobs.find_topic_gaps(spark, folder.path),
        [
            (timestamp_at(60), timestamp_at(120), 60, 2),
            (timestamp_at(121), timestamp_at(5000), 4879, 7),
        ],
    )


def test_resend_delays_are_measured_from_first_send_and_exclude_updates(spark, folder):
    folder.send(call(), call(), call(disposition="ARR"), b"", b"")
    for minute in (40, 80, 2000):
        folder.send(call(), minute=minute)
    profile_df = jobs.profile_resend_delays(spark, folder.path)
    assert_same_rows(profile_df, [(1, 4, 1, 0.25), (60, 4, 2, 0.5), (1440, 4, 3, 0.75)])


def test_delay_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    timestamped_calls = (
        row for row in plain.read_topic_calls(data_dir) if row["event_time"]
    )
    by_day = plain.group_by(timestamped_calls, lambda row: row["msg_timestamp"].date())
    actual_rows = jobs.estimate_delivery_delay_quantiles(spark, data_dir).collect()
    assert sorted(row.arrival_day for row in actual_rows) == sorted(by_day)
    for day, count, *estimates in actual_rows:
        delays = sorted(
            (row["msg_timestamp"] - row["event_time"]).total_seconds()
            for row in by_day[day]
        )
        assert count == len(delays)
        assert estimates == sorted(estimates)
        for percentile, estimate in zip((50, 90, 99), estimates, strict=True):
            min_rank = max(1, (percentile - 1) * count // 100)
            max_rank = min(count, math.ceil((percentile + 1) * count / 100))
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]
