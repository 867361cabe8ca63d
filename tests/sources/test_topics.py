import pytest
from pyspark.sql.types import StructType

from callblotter.functions.times import as_utc
from callblotter.schemas import MESSAGE_SCHEMA
from callblotter.sources.topics import (
    FolderTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.comparison import collect_records
from tests.samples import make_df

# The schema of Spark's Kafka source.
KAFKA_RECORD_SCHEMA = """
    key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
    timestampType int, headers array<struct<key: string, value: binary>>
"""


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_topic(
        spark, "kafka://one.example:9092,two.example:9092/calls?minPartitions=64"
    )
    common_options = {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "minPartitions": "64",
    }
    reader_options = {
        **common_options,
        "subscribe": "calls",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    assert topic.reader_options() == reader_options
    assert topic.reader_options(cap=2000) == {
        **reader_options,
        "maxOffsetsPerTrigger": "2000",
    }
    assert topic.writer_options() == {**common_options, "topic": "calls"}


def test_skipping_to_sets_kafka_starting_timestamp(spark):
    options = (
        open_topic(spark, "kafka://one.example:9092/calls")
        .skipping_to(as_utc("1970-01-02"))
        .reader_options()
    )
    assert (
        options["startingTimestamp"],
        options["startingOffsetsByTimestampStrategy"],
    ) == ("86400000", "latest")


@pytest.mark.parametrize("address", ["kafka://one.example:9092", "kafka:///calls"])
def test_kafka_url_requires_servers_and_topic(spark, address):
    with pytest.raises(ValueError, match="servers and a topic"):
        open_topic(spark, address)


def test_kafka_records_map_to_messages_and_back_without_key(spark):
    messages_df = from_kafka_records(make_df(spark, [], KAFKA_RECORD_SCHEMA))
    assert messages_df.schema == StructType.fromDDL(MESSAGE_SCHEMA)
    assert to_kafka_records(messages_df).columns == ["value", "headers"]


def test_folder_topic_assigns_increasing_offsets(spark, output_dir):
    topic = open_topic(spark, output_dir)
    assert isinstance(topic, FolderTopic)
    for value in (b"first", b"second"):
        topic.publish(
            make_df(spark, [(value,)] * 20, "msg_value binary").repartition(3)
        )
    messages = collect_records(topic.read().orderBy("msg_offset"))
    assert [message["msg_value"] for message in messages] == [b"first"] * 20 + [
        b"second"
    ] * 20
    assert (
        len({(message["msg_partition"], message["msg_offset"]) for message in messages})
        == 40
    )
    assert {(message["topic"], message["msg_key"]) for message in messages} == {
        ("output", None)
    }
