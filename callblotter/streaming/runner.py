"""Start, await and stop a named streaming query."""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from functools import partial
from threading import Lock
from time import monotonic, sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from callblotter.operators.ranking import greatest_per_key
from callblotter.plans.workspace import new_scratch_path
from callblotter.sources.filesystem import Location
from callblotter.sources.segments import ANY_FILE_AGE, SegmentFeed
from callblotter.sources.topics import SENDING_ORDER, ReadOptions, Topic
from callblotter.sources.versioned import Merge, VersionedTable
from callblotter.streaming.settings import StreamSettings

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk or a mounted share, the default checkpoint file manager spawns shell processes for every
# rename, and Hadoop already writes a checksum next to each file.
_MOUNTED_DISK_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_DISABLE_AQE_CONF = {"spark.sql.adaptive.streaming.stateless.enabled": "false"}
_BYTES_PER_FILE = 8 * 1024 * 1024
_NEW_ROWS_PER_FILE = 250_000
_POLL_SECONDS = 0.1
_FEED_POLL_SECONDS = 0.02
_ARRIVALS_POLL_SECONDS = 2
_session_settings_lock = Lock()
_log = logging.getLogger(__name__)


class StreamJob:
    """A named streaming query over a topic, with one directory for its offsets, state and tables.

    Its methods block until bounded input ends, the time limit expires or a stop is requested, and leave no query
    running. `large_state` stores state that grows with the data in RocksDB instead of on the heap.
    """

    def __init__(self, topic: Topic, name: str, settings: StreamSettings):
        self.spark = topic.spark
        self.topic = topic
        self.name = name
        self.settings = settings
        self.folder = (
            f"{settings.state_dir}/{name}"
            if settings.state_dir
            else new_scratch_path(self.spark, name)
        )
        self._feed = SegmentFeed(
            self.spark, f"{self.folder}/input", f"{self.folder}/checkpoint"
        )

    def messages(
        self,
        order: Sequence[str] = SENDING_ORDER,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Stream the topic from the checkpointed offsets, or else from the earliest offset; see `ReadOptions`."""
        incremental = self.settings.time_limit_seconds is not None
        return self.topic.stream(
            ReadOptions(self._feed, self.settings.cap, order, narrow, incremental)
        )

    def table(
        self,
        name: str,
        schema: StructType | str,
        merge: Merge | None = None,
        sort_by: Sequence[str] = (),
    ) -> VersionedTable:
        """Return a versioned table that is stored and resumed along with the job's checkpoint."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, merge, sort_by
        )

    def append_rows(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        large_state: bool = False,
        fixed_plan: bool = False,
    ) -> DataFrame:
        """Run in append mode and return all rows written so far.

        `fixed_plan` disables adaptive query execution, for queries that gain nothing from replanning after each stage.
        """
        path = f"{self.folder}/output"
        Location(self.spark, path).make_folder()
        writer = (
            df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", path)
        )
        with self._passing_on(path, df.schema) as sink_queries:
            self._run(writer, large_state, *sink_queries, fixed_plan=fixed_plan)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def replace_table(
        self,
        df: DataFrame,
        sort_output: Callable[[DataFrame], DataFrame] = lambda result: result,
    ) -> DataFrame:
        """Run in complete mode, emitting the full result on each trigger, and return the final result.

        Stored tables are unordered, so `sort_output` is applied before the result goes to the sink or the caller.
        """
        output = self.table("output", df.schema)
        output_dir = Location(self.spark, output.path)
        cap = self.settings.cap

        def write_batch(batch: DataFrame, _batch_id: int) -> None:
            # With a cap the table grows little per batch, so its current size predicts how many files it needs.
            if cap and output_dir.exists():
                num_files = (
                    1
                    + output_dir.total_bytes() // _BYTES_PER_FILE
                    + cap // _NEW_ROWS_PER_FILE
                )
                batch = batch.repartition(num_files, *batch.columns)
            output.replace(batch)

        self.for_each_batch(
            df, write_batch, lambda: sort_output(output.read()), "complete"
        )
        return sort_output(output.read())

    def update_counts(
        self, df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Run in update mode, emitting only changed rows on each trigger, and return all current rows.

        The `count` column must never decrease, so the row with the highest count is the latest for its key and
        updates are idempotent. `keys` defaults to all other columns.
        """
        keys = keys or [name for name in df.columns if name != "count"]
        output = self.table(
            "output", df.schema, partial(greatest_per_key, keys=keys, order=["count"])
        )
        self.for_each_batch(
            df,
            lambda batch, _: output.add(batch),
            output.last_written,
            "update",
            large_state=True,
        )
        return output.read()

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        get_sink_rows: Callable[[], DataFrame],
        mode: str = "append",
        large_state: bool = False,
    ) -> None:
        """Run a job that writes its own tables. After each micro-batch, send `get_sink_rows()` to the sink, if any."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, batch_id)
            if self.settings.sink:
                self.settings.sink(get_sink_rows(), batch_id)

        self._run(
            df.writeStream.outputMode(mode).foreachBatch(process_batch), large_state
        )

    @contextmanager
    def _passing_on(
        self, path: str, schema: StructType
    ) -> Iterator[list[StreamingQuery]]:
        """Forward new output files to the sink in a separate query, as Spark's file sink has only one destination."""
        if not self.settings.sink:
            yield []
            return
        stream = (
            self.spark.readStream.schema(schema).options(**ANY_FILE_AGE).parquet(path)
        )
        writer = stream.writeStream.foreachBatch(self.settings.sink).trigger(
            processingTime=f"{_POLL_SECONDS} seconds"
        )
        query = writer.option(
            "checkpointLocation", f"{self.folder}/sink_checkpoint"
        ).start()
        try:
            yield [query]
            self._await(query, query.processAllAvailable, math.inf)
        finally:
            query.stop()

    def _run(
        self,
        writer: DataStreamWriter,
        large_state: bool,
        *sink_queries: StreamingQuery,
        fixed_plan: bool = False,
    ) -> None:
        settings = self.settings
        writer = writer.queryName(self.name).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        use_available_now = settings.trigger_seconds is None and not (
            self._feed.is_serving or settings.input_complete
        )
        if use_available_now:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int((settings.trigger_seconds or 0) * 1000)} milliseconds"
            )
        with self._query_settings(large_state, fixed_plan):
            query = writer.start()
            # Sources are initialised after start() returns, using the original session's config.
            while query.isActive and query.status["message"].startswith("Initializing"):
                sleep(_FEED_POLL_SECONDS)
        _log.info("Started %s in %s.", self.name, self.folder)
        stop_when_idle = not use_available_now and (
            self.topic.bounded or settings.input_complete
        )
        wait_for_end = (
            partial(self._read_to_end, query)
            if stop_when_idle
            else query.awaitTermination
        )
        if self._await(
            query, wait_for_end, settings.time_limit_seconds or math.inf, *sink_queries
        ):
            _log.info("Finished %s.", self.name)
        else:
            _log.warning(
                "Stopped %s early. Its output covers only the micro-batches that were finished.",
                self.name,
            )

    @contextmanager
    def _query_settings(self, large_state: bool, fixed_plan: bool) -> Iterator[None]:
        """Override the session config only during query startup, which is when the query copies it."""
        conf = self.spark.conf
        defaults = {
            _SHUFFLE_PARTITIONS: str(self.spark.sparkContext.defaultParallelism)
        }
        if large_state:
            defaults |= _ROCKSDB_STATE_CONF
        if fixed_plan:
            defaults |= _DISABLE_AQE_CONF
        if Location(self.spark, self.folder).is_mounted():
            defaults |= _MOUNTED_DISK_CONF
        with _session_settings_lock:
            original_conf = {key: conf.get(key, None) for key in defaults}
            query_conf = {
                key: original_conf[key] or default for key, default in defaults.items()
            }
            if self.settings.shuffle_partitions:
                query_conf[_SHUFFLE_PARTITIONS] = str(self.settings.shuffle_partitions)
            try:
                _apply_conf(self.spark, query_conf)
                yield
            finally:
                _apply_conf(self.spark, original_conf)

    def _read_to_end(self, query: StreamingQuery) -> None:
        input_complete = self.settings.input_complete
        is_complete = False
        while query.isActive and not is_complete:
            is_complete = input_complete is None or input_complete.wait(
                _ARRIVALS_POLL_SECONDS
            )
            if input_complete and self._feed.is_serving:
                self._feed.cut_arrivals()
            while self._feed.is_serving and query.isActive and self._feed.advance():
                sleep(_FEED_POLL_SECONDS)
        query.processAllAvailable()

    def _await(
        self,
        query: StreamingQuery,
        wait_for_end: Callable[[], object],
        timeout: float,
        *sink_queries: StreamingQuery,
    ) -> bool:
        """Stop the query on completion, timeout, stop request or sink query failure. Return True if it completed."""
        deadline = monotonic() + timeout

        def should_continue() -> bool:
            keep_running = not self.settings.stop_requested and monotonic() < deadline
            return keep_running and all(
                sink_query.isActive for sink_query in sink_queries
            )

        with ThreadPoolExecutor(max_workers=1) as pool:
            future = pool.submit(wait_for_end)
            try:
                while not future.done() and should_continue():
                    wait([future], _POLL_SECONDS)
                completed = future.done()
            finally:
                query.stop()
            future.result()
        return completed


def _apply_conf(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
