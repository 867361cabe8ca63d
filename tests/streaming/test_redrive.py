import json

from callblotter.schemas import CRIME_TYPE
from callblotter.sources.topics import FolderTopic
from callblotter.streaming import jobs
from callblotter.streaming.settings import StreamSettings
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    collect_records,
    collect_rows,
)
from tests.samples import timestamp_at, call


def drop_key(record: dict, key: str) -> dict:
    return {name: value for name, value in record.items() if name != key}


def test_repaired_calls_are_republished_once_and_counted(
    spark, folder, resumable, tmp_path
):
    folder.send(
        call(),
        drop_key(
            call(minute=5, Disposition="second", DISPOSITION="ARR"), "disposition"
        ),
        call(minute=7, call_date_time="yesterday"),
        call(disposition=None, DISPOSITION="ARR"),
        call(call_date_time=None, call_time="24:00"),
        b"{",
    )
    retry_topic = str(tmp_path / "retry")
    for _ in range(2):
        report_df = jobs.redrive_rejected_messages(
            spark, folder.path, resumable, retry_topic
        )

    assert_matches_definition(report_df, "redrive_rejected_messages", folder.path)
    assert_same_rows(
        report_df.drop("msg_partition", CRIME_TYPE),
        [
            (1, "ARR", timestamp_at(5), True),
            (2, "HAN", timestamp_at(7), True),
            (3, None, timestamp_at(0), False),
            (4, "HAN", None, False),
            (5, None, None, False),
        ],
    )
    republished_calls = [
        json.loads(message["msg_value"])
        for message in collect_records(FolderTopic(spark, retry_topic).read())
    ]
    assert republished_calls == [call(minute=5, disposition="ARR"), call(minute=7)]
    counts_df = jobs.stream_type_counts(
        spark,
        folder.path,
        StreamSettings(cap=None, trigger_seconds=None, source=retry_topic),
    )
    assert collect_rows(counts_df) == [("Noise", 2)]
