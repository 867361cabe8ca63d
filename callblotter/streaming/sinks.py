"""Sinks that receive a stream's rows in addition to the job's own table.

A sink is a callable that takes a trigger's rows and batch id. The latest rows may be redelivered after a failure.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from callblotter.functions.json_text import KEEP_NULLS_OPTIONS
from callblotter.sources.console import print_table
from callblotter.sources.topics import Topic

Sink = Callable[[DataFrame, int], None]


def console_sink(rows: DataFrame, batch_id: int) -> None:
    """Print every row of each trigger without truncation."""
    print_table(rows, f"Batch {batch_id}")


def topic_sink(topic: Topic) -> Sink:
    """Return a sink that publishes each row as a JSON message, with at-least-once delivery."""
    options = {
        **KEEP_NULLS_OPTIONS,
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }

    def publish(rows: DataFrame, _batch_id: int) -> None:
        topic.publish(
            rows.select(to_json(struct("*"), options).cast("binary").alias("msg_value"))
        )

    return publish
