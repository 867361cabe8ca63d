"""Idempotent incremental loads of export files. Rerunning a load, even after a failure, never duplicates rows."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    posexplode_outer,
    unix_micros,
)
from pyspark.sql.types import StructType

from callblotter.functions.digests import text_digest
from callblotter.functions.json_text import parse_records
from callblotter.functions.times import utc_day
from callblotter.operators.calls import filter_valid_calls
from callblotter.operators.codec import decode_files, with_event_time
from callblotter.operators.joins import join_group_summary
from callblotter.plans.evaluation import cached, with_columns_once
from callblotter.schemas import CALL_FIELDS, CALL_SCHEMA, COUNTED_FIELDS, CRIME_TYPE
from callblotter.sources.versioned import VersionedTable

_FILE_COLUMNS = ("file_id", "file_name", "delivered_at")
_LINEAGE_SCHEMA = "file_id bigint, file_name string, delivered_at timestamp, readable boolean, record_index int"


class CallLoader:
    """Loads export file records into a table and tracks unparseable files in a separate `unreadable` table.

    A file with no records gets one placeholder row with a null `record_index`. The table therefore tracks
    every processed file, and a single write both loads a run's files and marks them as processed.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = StructType([*StructType.fromDDL(_LINEAGE_SCHEMA), *CALL_SCHEMA])
        self._records = VersionedTable(spark, f"{output_dir}/records", schema)
        self.unreadable = VersionedTable(spark, f"{output_dir}/unreadable_files")

    def load(self, files: DataFrame) -> None:
        """Load the files that have not been processed yet."""
        existing_records = self._records.read()
        for batch_filter in _build_delivery_time_filters(
            _filter_new_files(files, existing_records), 1
        ):
            new_files = _filter_new_files(
                files.filter(batch_filter), existing_records.filter(batch_filter)
            )
            parsed = with_columns_once(
                new_files, calls=parse_records(col("content"), CALL_SCHEMA)
            )
            records = parsed.withColumn("readable", col("calls").isNotNull()).select(
                *_FILE_COLUMNS,
                "readable",
                posexplode_outer("calls").alias("record_index", "call"),
            )
            self._records.add(
                records.select(*_FILE_COLUMNS, "readable", "record_index", "call.*")
            )
        self.unreadable.replace(
            self._records.read().filter(~col("readable")).select(*_FILE_COLUMNS)
        )

    def calls(self) -> DataFrame:
        """Return all loaded calls with their `file_id`."""
        return (
            self._records.read()
            .filter(col("record_index").isNotNull())
            .select("file_id", *CALL_FIELDS)
        )


class DailyCounts:
    """Maintains call counts per day and crime type, processing each new export file exactly once.

    A run first registers its files in a ledger under a run number, then commits their counts using that number
    as the table version. If it fails between the two writes, the next run completes it.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.ledger = VersionedTable(
            spark,
            f"{output_dir}/counted_files",
            "file_id bigint, delivered_at timestamp, digest binary, is_original boolean, run bigint",
        )
        self.counts = VersionedTable(
            spark,
            f"{output_dir}/daily_counts",
            f"call_day date, {CRIME_TYPE} string, count bigint",
            _sum_counts,
        )

    def update(self, files: DataFrame, max_batches: int = 1) -> None:
        """Add the counts from unprocessed files, in up to `max_batches` batches split by delivery time.

        Files are deduplicated by content across all runs.
        """
        if self.counts.version < self.ledger.version:
            pending_files = self.ledger.read().filter(col("run") == self.ledger.version)
            self._count_last_run(
                files.filter(_build_delivery_time_filters(pending_files, 1)[0])
            )
        for batch_filter in _build_delivery_time_filters(
            _filter_new_files(files, self.ledger.read()), max_batches
        ):
            self._enter_unseen(files.filter(batch_filter))
            self._count_last_run(files.filter(batch_filter))

    def _enter_unseen(self, files: DataFrame) -> None:
        ledger = self.ledger.read()
        with cached(
            files.select(
                "file_id", "delivered_at", text_digest("content").alias("digest")
            )
        ) as digests:
            new_files = _filter_new_files(digests, ledger)
            originals = (
                new_files.groupBy("digest")
                .agg(F.min("file_id").alias("original"))
                .join(ledger.filter("is_original"), "digest", "left_anti")
            )
            entries = join_group_summary(
                new_files, originals, ["digest"], "left"
            ).select(
                *digests.columns,
                col("file_id").eqNullSafe(col("original")).alias("is_original"),
                lit(self.ledger.version + 1).cast("bigint").alias("run"),
            )
            self.ledger.add(entries)

    def _count_last_run(self, files: DataFrame) -> None:
        """Commit the counts for the latest run in the ledger.

        Duplicate files are dropped after parsing, so the join shuffles three small columns instead of file contents.
        """
        run_id = self.ledger.version
        originals = (
            self.ledger.read()
            .filter((col("run") == run_id) & col("is_original"))
            .select("file_id")
        )
        calls = filter_valid_calls(with_event_time(decode_files(files, COUNTED_FIELDS)))
        calls_with_day = calls.select(
            "file_id", utc_day("event_time").alias("call_day"), CRIME_TYPE
        )
        self.counts.add(
            calls_with_day.join(originals, "file_id")
            .groupBy("call_day", CRIME_TYPE)
            .count(),
            run_id,
        )


def _filter_new_files(files: DataFrame, processed: DataFrame) -> DataFrame:
    return files.join(processed.select("file_id").distinct(), "file_id", "left_anti")


def _build_delivery_time_filters(files: DataFrame, max_batches: int) -> list[Column]:
    """Build filters that split `files` by delivery time into up to `max_batches` non-empty batches, oldest first.

    Each filter includes the overall `file_id` range so that predicate pushdown skips the content of other
    deliveries. Spark cannot push down filters on timestamps stored without a time zone.
    """
    probabilities = [i / max_batches for i in range(max_batches + 1)]
    quantiles, min_id, max_id = files.agg(
        percentile_approx(unix_micros("delivered_at"), probabilities),
        F.min("file_id"),
        F.max("file_id"),
    ).first()
    if quantiles is None:
        return []
    delivery_micros = unix_micros("delivered_at")
    in_id_range = col("file_id").between(min_id, max_id)
    bounds = sorted({quantiles[0] - 1, *quantiles[1:]})
    return [
        in_id_range & (delivery_micros > lower) & (delivery_micros <= upper)
        for lower, upper in pairwise(bounds)
    ]


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("call_day", CRIME_TYPE).agg(F.sum("count").alias("count"))
