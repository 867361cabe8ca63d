"""Entry points for the jobs that load, publish and validate the input data.

Each job takes a Spark session and a data directory. Input files are read from the `call_files` and `code_files`
tables in that directory, or from the JSON files at `json_path` if provided. Jobs that write tables store them
under `output_dir` and resume from any existing state there. If it is omitted, they use a new scratch directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callblotter.feeds import pace, publishing, records, topic_health
from callblotter.feeds.code_lists import MergedCodeLookup
from callblotter.feeds.loading import CallLoader, DailyCounts
from callblotter.functions.json_text import decode_utf8
from callblotter.operators.codec import decode_calls, decode_files, encode_calls
from callblotter.plans.workspace import new_scratch_path
from callblotter.schemas import CALL_FIELDS, CODE_FIELDS
from callblotter.sources.json_files import read_deliveries
from callblotter.sources.tables import open_call_topic, read_for_json, read_table
from callblotter.sources.topics import open_topic, publish_and_read_back
from callblotter.streaming.settings import DEFAULT_CAP, DEFAULT_TRIGGER_SECONDS


def publish_call_files(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    json_path: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Publish each export file record to `topic` as a keyless JSON message and return the published messages.

    By default, each task publishes the files it read. If `partitions` is set, the records are repartitioned
    across that many producer tasks, each of which writes one partition of a directory-backed topic.
    """
    target_topic = open_topic(spark, topic or new_scratch_path(spark, "exported_calls"))
    payloads = publishing.build_file_payloads(
        _read_call_files(spark, data_dir, json_path)
    )
    messages = publish_and_read_back(
        target_topic,
        payloads.repartition(partitions, "msg_headers") if partitions else payloads,
    )
    return publishing.parse_published_records(messages)


def publish_archive_calls(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Publish all archived calls to `topic` and return the decoded messages for round-trip verification."""
    target_topic = open_topic(spark, topic or new_scratch_path(spark, "archived_calls"))
    messages = publish_and_read_back(
        target_topic, encode_calls(read_for_json(spark, data_dir, "service_calls"))
    )
    return decode_calls(messages).select(
        *CALL_FIELDS, decode_utf8("msg_value").alias("message")
    )


def load_call_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_path: str | None = None,
) -> DataFrame:
    """Load the export files into a table with the call schema, tracking unreadable files separately."""
    loader = CallLoader(spark, output_dir or new_scratch_path(spark, "loaded_calls"))
    loader.load(_read_call_files(spark, data_dir, json_path))
    return loader.calls()


def load_code_files(
    spark: SparkSession, data_dir: str, json_path: str | None = None
) -> DataFrame:
    """Load the code list entries, renaming the code column to match the `disposition` join key in calls."""
    entries = decode_files(_read_code_files(spark, data_dir, json_path), CODE_FIELDS)
    return entries.select(
        "file_id", col("disposition_code").alias("disposition"), "description"
    )


def merge_daily_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_path: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Incrementally update the stored counts per day and crime type from the export files.

    New files are processed in delivery order, in up to `runs` separately committed batches, so a
    failure during a long backfill loses only the current batch.
    """
    daily_counts = DailyCounts(
        spark, output_dir or new_scratch_path(spark, "daily_counts")
    )
    daily_counts.update(_read_call_files(spark, data_dir, json_path), runs)
    return daily_counts.counts.read()


def merge_code_editions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_path: str | None = None,
) -> DataFrame:
    """Merge all versions of the code list into one lookup table, retaining retired codes."""
    lookup = MergedCodeLookup(
        spark, output_dir or new_scratch_path(spark, "merged_codes")
    )
    lookup.apply_base(read_table(spark, data_dir, "radio_codes"))
    lookup.apply_files(_read_code_files(spark, data_dir, json_path))
    return lookup.read()


def preview_file_records(
    spark: SparkSession, data_dir: str, calls: int = 5, codes: int = 100
) -> DataFrame:
    """Print and return the first calls and code entries in the input files, with one column per field."""

    def preview_table(
        source: str, table_name: str, limit: int, fields: Sequence[str]
    ) -> DataFrame:
        first_records = records.show_first_records(
            read_table(spark, data_dir, table_name), limit, fields
        )
        return first_records.select(lit(source).alias("source"), "*")

    first_calls = preview_table("calls", "call_files", calls, CALL_FIELDS)
    return first_calls.unionByName(
        preview_table("codes", "code_files", codes, CODE_FIELDS),
        allowMissingColumns=True,
    )


def profile_call_files(
    spark: SparkSession, data_dir: str, json_path: str | None = None, preview: int = 5
) -> DataFrame:
    """Print the first records of the export files and profile their fields, dates and types."""
    files = _read_call_files(spark, data_dir, json_path)
    if preview:
        records.show_first_records(files, preview)
    return records.profile_export(files)


def profile_code_files(
    spark: SparkSession, data_dir: str, json_path: str | None = None, preview: int = 100
) -> DataFrame:
    """Print the first entries of the code files and count entries and non-null values per file and field."""
    files = _read_code_files(spark, data_dir, json_path)
    if preview:
        records.show_first_records(files, preview)
    return records.count_non_null_per_file(files)


def infer_call_file_schema(
    spark: SparkSession, data_dir: str, json_path: str | None = None
) -> DataFrame:
    """Infer the export file schema from all records and compare it with the call schema."""
    return records.profile_field_types(_read_call_files(spark, data_dir, json_path))


def audit_call_deliveries(
    spark: SparkSession, data_dir: str, json_path: str | None = None
) -> DataFrame:
    """Classify each export file as new, duplicate, empty or unreadable to identify files that need redelivery."""
    return records.classify_deliveries(_read_call_files(spark, data_dir, json_path))


def reconcile_files_with_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    json_path: str | None = None,
) -> DataFrame:
    """Reconcile the topic against the export files to find missing, unexpected, changed or duplicated calls."""
    return topic_health.reconcile(
        _read_call_files(spark, data_dir, json_path),
        _read_messages_for_parsing(spark, data_dir, topic),
    )


def topic_partition_audit(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Check the topic's partitions for skew, offset gaps and out-of-order timestamps."""
    return topic_health.audit_partitions(open_call_topic(spark, data_dir, topic).read())


def topic_arrival_rate(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    cap: int = DEFAULT_CAP,
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
) -> DataFrame:
    """Compare each day's message arrival rate with the per-trigger rate limit `cap`."""
    return pace.compute_arrival_rate(
        open_call_topic(spark, data_dir, topic).read(), cap, trigger_seconds
    )


def find_topic_gaps(
    spark: SparkSession, data_dir: str, topic: str | None = None, min_minutes: int = 60
) -> DataFrame:
    """Find periods with no messages. A gap followed by a burst indicates a producer outage."""
    return pace.find_message_gaps(
        open_call_topic(spark, data_dir, topic).read(), min_minutes
    )


def profile_resend_delays(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    horizons_in_minutes: Sequence[int] = (1, 60, 1440),
) -> DataFrame:
    """Count the resends within each horizon to determine how long to retain deduplication state."""
    return pace.count_resends_by_horizon(
        _read_messages_for_parsing(spark, data_dir, topic), horizons_in_minutes
    )


def simulate_topic_backlog(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    caps: Sequence[int] = (10, 200, DEFAULT_CAP, 5000),
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
) -> DataFrame:
    """Simulate the daily backlog and wait time under each candidate rate limit in `caps`."""
    return pace.simulate_backlog(
        open_call_topic(spark, data_dir, topic).read(), caps, trigger_seconds
    )


def watermark_lateness_study(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    delays_in_minutes: Sequence[int] = (1, 10, 60),
) -> DataFrame:
    """Count the calls per day that would be late under each candidate watermark delay."""
    return pace.count_late_calls(
        _read_messages_for_parsing(spark, data_dir, topic), delays_in_minutes
    )


def estimate_delivery_delay_quantiles(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate the daily median and tail latency between a call and its arrival on the topic."""
    return pace.compute_delivery_delay_quantiles(
        _read_messages_for_parsing(spark, data_dir, topic), percents
    )


def _read_messages_for_parsing(
    spark: SparkSession, data_dir: str, topic: str | None
) -> DataFrame:
    return (
        open_topic(spark, topic).read()
        if topic
        else read_for_json(spark, data_dir, "call_messages")
    )


def _read_call_files(
    spark: SparkSession, data_dir: str, json_path: str | None
) -> DataFrame:
    return (
        read_deliveries(spark, json_path)
        if json_path
        else read_for_json(spark, data_dir, "call_files")
    )


def _read_code_files(
    spark: SparkSession, data_dir: str, json_path: str | None
) -> DataFrame:
    return (
        read_deliveries(spark, json_path)
        if json_path
        else read_table(spark, data_dir, "code_files")
    )
