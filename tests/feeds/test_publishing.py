import json
from dataclasses import replace

from callblotter.feeds import jobs
from callblotter.sources.topics import FolderTopic
from callblotter.streaming import jobs as streaming
from callblotter.streaming.settings import CATCH_UP
from tests import plain
from tests.comparison import assert_same_rows, collect_records, collect_rows
from tests.samples import call, make_delivery, read_stored_rows


def test_publishes_one_matching_message_per_record_of_parseable_files(
    spark, data_dir, output_dir
):
    expected = {
        (file["file_id"], index): record
        for file in read_stored_rows(data_dir, "call_files")
        for index, record in enumerate(plain.parse_file_records(file["content"]))
    }
    published_rows = collect_rows(
        jobs.publish_call_files(spark, data_dir, topic=output_dir)
    )
    assert sorted(row[:2] for row in published_rows) == sorted(expected)
    for file_id, index, message, crime_id, key_count in published_rows:
        record = expected[file_id, index]
        assert json.loads(message) == record
        assert (crime_id, key_count) == (
            plain.decode_call(message.encode())["crime_id"],
            len(record),
        )
    assert_same_rows(
        FolderTopic(spark, output_dir).read().groupBy("msg_key").count(),
        [(None, len(expected))],
    )


def test_publishes_edge_case_values_unchanged(spark, folder):
    record = {
        "crime_id": 10**30,
        "ratio": 0.1,
        "unit": {"crew": [None, "é😀\u0000\n"]},
        "": None,
        "a.b": "\\",
    }
    folder.add("call_files", [make_delivery(1, [record])])
    (published_row,) = collect_records(jobs.publish_call_files(spark, folder.path))
    assert json.loads(published_row["message"]) == record
    assert (published_row["crime_id"], published_row["key_count"]) == (str(10**30), 5)


def test_distributes_large_file_across_partitions(spark, folder, output_dir):
    folder.add("call_files", [make_delivery(1, [{"crime_id": "7"}] * 900)])
    jobs.publish_call_files(spark, folder.path, topic=output_dir, partitions=3)
    partition_sizes = dict(
        collect_rows(
            FolderTopic(spark, output_dir).read().groupBy("msg_partition").count()
        )
    )
    assert sum(partition_sizes.values()) == 900
    assert all(partition_sizes[partition] > 200 for partition in range(3))


def test_archive_rows_round_trip_through_topic(spark, data_dir):
    published_df = jobs.publish_archive_calls(spark, data_dir)
    assert_same_rows(
        published_df.drop("message"),
        [tuple(row.values()) for row in read_stored_rows(data_dir, "service_calls")],
    )
    assert all(
        json.loads(row.pop("message")) == row for row in collect_records(published_df)
    )


def test_preserves_numeric_literals_through_loading_publishing_landing_and_deduplication(
    spark, folder, output_dir
):
    numeric_literals = [
        "242150001.0",
        "1.50",
        "1.5",
        "1e3",
        "1e400",
        "12345678901234567890.5",
    ]
    records = [f'{{"crime_id":{literal}}}' for literal in numeric_literals]
    folder.add("call_files", [make_delivery(1, f"[{', '.join(records)}]")])
    published_df = jobs.publish_call_files(spark, folder.path, topic=output_dir)
    assert_same_rows(
        published_df.select("message", "crime_id"), list(zip(records, numeric_literals))
    )
    stream_settings = replace(CATCH_UP, source=output_dir)
    for calls_df in (
        jobs.load_call_files(spark, folder.path),
        streaming.land_topic_calls(spark, folder.path, stream_settings),
        streaming.stream_drop_resent_messages(spark, folder.path, stream_settings),
    ):
        assert_same_rows(calls_df.select("crime_id"), list(zip(numeric_literals)))


def test_publishing_to_non_empty_topic_returns_only_new_messages(
    spark, folder, output_dir
):
    folder.add("service_calls", [call(), call()])
    folder.add("call_files", [make_delivery(1, [call()] * 3)])
    results = [
        job(spark, folder.path, output_dir)
        for job in [jobs.publish_call_files, jobs.publish_archive_calls] * 2
    ]
    assert [published_df.count() for published_df in results] == [3, 2, 3, 2]


def test_skips_files_with_non_object_elements(spark, folder):
    invalid_contents = [
        '[{}, "{}"]',
        '[{}, "\\u007B}"]',
        "[{}, 1]",
        "[{}, null]",
        "[[{}]]",
    ]
    folder.add(
        "call_files",
        [
            make_delivery(*file)
            for file in enumerate(['[{"note": "{}"}]', *invalid_contents])
        ],
    )
    assert collect_rows(
        jobs.publish_call_files(spark, folder.path).select("message")
    ) == [('{"note":"{}"}',)]
