"""Rate limiting (maximum messages per micro-batch) for file-backed topics.

Spark's file source limits files rather than rows, and orders them only by modification time. New messages are
therefore split into numbered segments of exactly the batch size, which are moved one at a time into a directory
that the query watches. Like Spark's own checkpoints, this requires atomic renames.
"""

import math
import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamWriter

from callblotter.plans.evaluation import cached
from callblotter.plans.workspace import checkpoint
from callblotter.sources.filesystem import Location

MIN_FILE_ROWS = 3000

# By default the file source ignores new files modified more than a week before the newest file it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


class SegmentFeed:
    """Manages one query's segments under `base_dir`. A segment is identified by (source batch ID, segment index)."""

    def __init__(self, spark: SparkSession, base_dir: str, query_checkpoint: str):
        self._spark, self._folder = spark, base_dir
        # The metadata log of the query's file source: one numbered entry per micro-batch, listing its files.
        self._read_log = f"{query_checkpoint}/sources/0"
        self._home, self._entries = Location(spark, base_dir), Location(
            spark, self._read_log
        )
        self._cutter: DataStreamWriter | None = None
        self._own_cuts: set[int] = set()
        self._released: list[tuple[int, int]] = []
        self._entries_due = 0

    @property
    def is_serving(self) -> bool:
        return self._cutter is not None

    @property
    def was_used(self) -> bool:
        """Whether a previous run read from segments, in which case this run must too."""
        return self._at("released").exists()

    def serve(
        self,
        messages_df: DataFrame,
        max_rows: int | None,
        order: Sequence[str],
        preprocess: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Convert a file stream into a stream of segments sorted by `order`. `preprocess` runs before the sort.

        Skips files that a previous run already segmented or read without a rate limit.
        """

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == 0 and self._entries.exists():
                batch_df = checkpoint(
                    batch_df.join(self._files_read(), "file", "left_anti")
                )
            if not self._at(f"waiting/{batch_id}").exists():
                temp_dir = f"waiting/draft-{uuid.uuid4().hex}"
                _write_segments(
                    preprocess(batch_df.drop("file")),
                    max_rows,
                    order,
                    f"{self._folder}/{temp_dir}",
                )
                self._at(temp_dir).rename(f"{self._folder}/waiting/{batch_id}")
                self._own_cuts.add(batch_id)

        writer = messages_df.select(
            "*", _normalize_file_uri("_metadata.file_path")
        ).writeStream.foreachBatch(stage_batch)
        self._cutter = writer.trigger(availableNow=True).option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        self._at("released").make_folder()
        self.cut_arrivals()

        log_entries = _list_file_numbers(self._entries)
        self._entries_due = log_entries[-1][0] + 1 if log_entries else 0
        self._released = _list_file_numbers(self._at("released"))[-1:]
        if self._released:
            in_last_segment = col("file").contains(f"/{_released(self._released[0])}/")
            self._entries_due += self._files_read().filter(in_last_segment).isEmpty()
        reader = self._spark.readStream.schema(preprocess(messages_df).schema)
        return reader.options(recursiveFileLookup=True, **ANY_FILE_AGE).parquet(
            f"{self._folder}/released/*"
        )

    def cut_arrivals(self) -> None:
        """Split newly arrived files into segments."""
        query = self._cutter.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def advance(self) -> bool:
        """Release the next segment if the query has picked up the latest one. Return False once all are picked up.

        A query picks up a segment only after committing the previous one, which is then safe to delete.
        """
        log_entry = str(self._entries_due - 1)
        if self._entries_due and not any(
            self._entries.child(log_entry + suffix).exists()
            for suffix in ("", ".compact")
        ):
            return True
        for committed_segment in self._released[:-1]:
            if committed_segment[0] in self._own_cuts:
                self._at(_released(committed_segment)).remove()
        self._released = self._released[-1:]
        next_segment = self._following(
            *self._released[0] if self._released else (0, -1)
        )
        if next_segment:
            self._at(_pending_segment_path(next_segment)).rename(
                f"{self._folder}/{_released(next_segment)}"
            )
            self._released.append(next_segment)
            self._entries_due += 1
        return next_segment is not None

    def _following(self, batch_id: int, segment_index: int) -> tuple[int, int] | None:
        while self._at(f"waiting/{batch_id}").exists():
            if self._at(_pending_segment_path((batch_id, segment_index + 1))).exists():
                return batch_id, segment_index + 1
            batch_id, segment_index = batch_id + 1, -1
        return None

    def _files_read(self) -> DataFrame:
        self._entries.make_folder()
        return (
            self._spark.read.schema("path string")
            .json(self._read_log)
            .select(_normalize_file_uri("path"))
        )

    def _at(self, path: str) -> Location:
        return self._home.child(path)


def _normalize_file_uri(uri_col: str) -> Column:
    """Normalize a file URI, since Spark writes both `file:/a` and `file:///a`."""
    return regexp_replace(uri_col, ":///", ":/").alias("file")


def _pending_segment_path(segment: tuple[int, int]) -> str:
    return "waiting/{}/segment={}".format(*segment)


def _released(segment: tuple[int, int]) -> str:
    return "released/{}-{}".format(*segment)


def _list_file_numbers(directory: Location) -> list[tuple[int, ...]]:
    """Parse file names like `7`, `9.compact` and `2-15` into integer tuples, sorted ascending."""
    names = (
        path.rpartition("/")[2].partition(".")[0] for path in directory.find("[0-9]*")
    )
    return sorted(tuple(map(int, name.split("-"))) for name in names)


def _write_segments(
    df: DataFrame, max_rows: int | None, order: Sequence[str], path: str
) -> None:
    """Write one subdirectory per segment; all but the last hold `max_rows` rows. Large ones get a file per core.

    If `order` is empty, rows are split in storage order with no shuffle. `df` is then read twice, so it must
    come directly from a file scan.
    """
    if max_rows is None:
        df.withColumn("segment", lit(0)).write.partitionBy("segment").parquet(path)
        return
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if order:
        num_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions", None) or num_cores
        )
        df = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
    indexed_df = df.withColumns(
        {"_task": spark_partition_id(), "_row": monotonically_increasing_id() % 2**33}
    )
    with cached(indexed_df) if order else nullcontext():
        partition_offset = F.sum("count").over(Window.orderBy("_task")) - col("count")
        offsets_df = (
            indexed_df.groupBy("_task")
            .count()
            .select("_task", partition_offset.alias("_before"))
        )
        segment = floor((col("_before") + col("_row")) / max_rows).alias("segment")
        segmented_df = indexed_df.join(broadcast(offsets_df), "_task").select(
            *df.columns, segment
        )
        rows_per_file = max(MIN_FILE_ROWS, math.ceil(max_rows / num_cores))
        segmented_df.write.partitionBy("segment").option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(path)
