"""Topics of JSON messages, backed by Kafka or by a Parquet directory that emulates it.

Both return messages in `MESSAGE_SCHEMA`, so every job runs unchanged on either.
"""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from typing import ClassVar, Self
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from callblotter.plans.sizing import repartition_for_parsing
from callblotter.schemas import MESSAGE_SCHEMA
from callblotter.sources.filesystem import Location
from callblotter.sources.segments import ANY_FILE_AGE, SegmentFeed

ANY_ORDER = ()
OFFSET_ORDER = ("msg_offset", "msg_partition")
SENDING_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")

# Per-core micro-batch limits for runs that have no explicit cap but must commit incrementally.
STEP_MESSAGES_PER_CORE = 500_000
STEP_BYTES_PER_CORE = 16 * 1024 * 1024

_MAX_CLOCK_SKEW = timedelta(hours=1)
_KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "topic": "topic",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
    "headers": "msg_headers",
}


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading a topic as a stream.

    Attributes:
        feed: Manages the segments of a rate-limited `FolderTopic`.
        cap: Maximum number of messages per micro-batch.
        order: Sort order across the micro-batches of a rate-limited `FolderTopic`. `ANY_ORDER`
            skips the sort.
        narrow: Filters and projects messages to the rows and columns the query needs, which must include `order`.
        in_steps: Whether to limit the micro-batch size even if `cap` is not set.
    """

    feed: SegmentFeed
    cap: int | None
    order: Sequence[str]
    narrow: Callable[[DataFrame], DataFrame]
    in_steps: bool = False


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package.

    `options` are passed through to the connector, for example `minPartitions` or security settings.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    bounded: ClassVar[bool] = False

    def reader_options(self, cap: int | None = None) -> dict[str, str]:
        """Return connector options for reading from the earliest offset, at most `cap` messages per trigger."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **({} if cap is None else {"maxOffsetsPerTrigger": str(cap)}),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return connector options for writing to the topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def skipping_to(self, start_time: datetime) -> Self:
        """Return a copy that reads each partition from its first message timestamped at or after `start_time`."""
        start_ms = str(int(start_time.timestamp() * 1000))
        start_options = {
            "startingTimestamp": start_ms,
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return replace(self, options={**self.options, **start_options})

    def skipping_history(self) -> Self:
        """Return a copy that reads from now on, with a clock skew margin that may include some existing messages."""
        return self.skipping_to(datetime.now(UTC) - _MAX_CLOCK_SKEW)

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self, read_options: ReadOptions) -> DataFrame:
        """Read the topic as a stream. Brokers always serve messages in offset order."""
        default_cap = (
            STEP_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
            if read_options.in_steps
            else None
        )
        records_df = (
            self.spark.readStream.format("kafka")
            .options(**self.reader_options(read_options.cap or default_cap))
            .load()
        )
        return read_options.narrow(from_kafka_records(records_df))

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each row's `msg_value`, and `msg_headers` if present, as a message without a key."""
        to_kafka_records(payloads_df).write.format("kafka").options(
            **self.writer_options()
        ).save()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to `MESSAGE_SCHEMA`."""
    return records_df.select(
        [col(source).alias(target) for source, target in _KAFKA_COLUMNS.items()]
    )


def to_kafka_records(payloads_df: DataFrame) -> DataFrame:
    """Select the payload columns and rename them for Spark's Kafka sink."""
    return _select_payload_columns(payloads_df).withColumnsRenamed(
        {"msg_value": "value", "msg_headers": "headers"}
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or directory.

    This is a bounded source: a run reads the available files and terminates, and the next run with the
    same checkpoint reads the files added since.
    """

    spark: SparkSession
    path: str
    first_offset: int | None = None
    bounded: ClassVar[bool] = True

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def skipping_to(self, start_time: datetime) -> Self:
        """Return the topic unchanged, since files have no timestamp index to seek with."""
        return self

    def skipping_history(self) -> Self:
        """Return a copy whose `read` skips all existing messages."""
        return replace(self, first_offset=self._next_offset())

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch, starting at `first_offset` if set."""
        df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
        return (
            df
            if self.first_offset is None
            else df.filter(col("msg_offset") >= self.first_offset)
        )

    def stream(self, read_options: ReadOptions) -> DataFrame:
        """Read the topic as a stream. The rate limit can be set, changed or removed between runs."""
        location = Location(self.spark, self.path)
        # The file source rejects the path of a single file but accepts a glob that matches it.
        path = f"{self.path[:-1]}[{self.path[-1]}]" if location.is_file() else self.path
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(**ANY_FILE_AGE)
        if read_options.cap is None and read_options.in_steps:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", STEP_BYTES_PER_CORE * num_cores
            )
        messages_df = reader.parquet(path)
        if read_options.cap is None and not read_options.feed.was_used:
            return read_options.narrow(
                repartition_for_parsing(
                    messages_df, location.total_bytes(), *OFFSET_ORDER
                )
            )
        return read_options.feed.serve(
            messages_df, read_options.cap, read_options.order, read_options.narrow
        )

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each row's `msg_value`, and `msg_headers` if present, as a message without a key.

        Each task writes one topic partition, with offsets greater than any already in the topic.
        """
        row_index = monotonically_increasing_id() % 2**33
        metadata_cols = {
            "msg_offset": row_index + self._next_offset(),
            "msg_partition": spark_partition_id(),
            "topic": lit(self.name),
            "msg_key": lit(None).cast("binary"),
            "msg_timestamp": current_timestamp(),
            "timestamp_type": lit(0),
        }
        self.append(_select_payload_columns(payloads_df).withColumns(metadata_cols))

    def append(self, messages_df: DataFrame) -> None:
        """Append messages that already have a partition, offset and timestamp."""
        messages_df.write.mode("append").parquet(self.path)

    def _next_offset(self) -> int:
        path_exists = Location(self.spark, self.path).exists()
        last_offset = (
            self.read().agg(F.max("msg_offset")).first()[0] if path_exists else None
        )
        return (self.first_offset or 0) if last_offset is None else last_offset + 1


Topic = KafkaTopic | FolderTopic


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at `kafka://host:port[,host:port]/name[?option=value]` or at a Parquet path."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri)
    parsed_uri = urlsplit(uri)
    name = parsed_uri.path.strip("/")
    if not parsed_uri.netloc or not name:
        raise ValueError(
            "A Kafka address needs servers and a topic, as in kafka://host:9092/calls."
        )
    return KafkaTopic(spark, parsed_uri.netloc, name, dict(parse_qsl(parsed_uri.query)))


def publish_and_read_back(topic: Topic, payloads_df: DataFrame) -> DataFrame:
    """Publish the payloads and read back only those messages, identified by a unique correlation ID header."""
    id_header = struct(
        lit("publication").alias("key"), lit(uuid.uuid4().bytes).alias("value")
    )
    headers = (
        array_append("msg_headers", id_header)
        if "msg_headers" in payloads_df.columns
        else array(id_header)
    )
    topic_tail = topic.skipping_history()
    topic_tail.publish(payloads_df.withColumn("msg_headers", headers))
    return topic_tail.read().filter(array_contains("msg_headers", id_header))


def cap_for_batches(topic: Topic, num_batches: int) -> int:
    """Return the per-batch message limit that splits the topic into about `num_batches` micro-batches."""
    return max(1, math.ceil(topic.read().count() / num_batches))


def _select_payload_columns(payloads_df: DataFrame) -> DataFrame:
    return payloads_df.select(
        "msg_value", *(["msg_headers"] if "msg_headers" in payloads_df.columns else [])
    )
