"""Entry points for the streaming jobs.

Each takes a session, a data directory and `StreamSettings`, runs its query and returns the stored
output. By default a job processes the data directory's `call_messages` and terminates; other settings run
the same job on a live topic, with a batch size cap, a trigger interval and state that persists across runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, inline, lit

from callblotter.feeds.publishing import build_file_payloads
from callblotter.functions.times import MINUTE, as_utc
from callblotter.linking.spellings import cluster_spellings
from callblotter.operators.calls import (
    parse_call_events,
    enrich_calls,
    most_frequent_first,
    with_description,
)
from callblotter.operators.codec import decode_code_versions
from callblotter.operators.joins import join_group_summary
from callblotter.plans.workspace import checkpoint, new_scratch_path, scratch_folder
from callblotter.schemas import ARREST, CRIME_TYPE, HANDLED
from callblotter.sources.filesystem import Location
from callblotter.sources.json_files import read_code_list, write_json_arrays
from callblotter.sources.tables import open_call_topic, read_for_json, read_table
from callblotter.sources.topics import FolderTopic, cap_for_batches, open_topic
from callblotter.streaming import (
    amendments,
    app,
    code_refresh,
    counts,
    episodes,
    frequent_values,
    intake,
    redrive,
    sequels,
    surges,
)
from callblotter.streaming.intake import MESSAGE_ID
from callblotter.streaming.runner import StreamJob
from callblotter.streaming.settings import CATCH_UP, DEFAULT_CAP, StreamSettings

# Default timestamp at which the restart simulations stop their first run.
DEFAULT_RESTART_TIME = "2024-09-16 00:00"

# Limits state size, since all windows of a micro-batch are held in state at once.
MAX_WINDOWED_BATCH = 250_000


def stream_type_counts(
    spark: SparkSession, data_dir: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Maintain a running count of calls per crime type, most frequent first."""
    return app.run_counting(_build_job(spark, data_dir, app.COUNTING_QUERY, settings))


def stream_described_calls(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    code_list: str | None = None,
) -> DataFrame:
    """Enrich each call with the description of its outcome code from the JSON file `code_list`."""
    codes = read_code_list(spark, code_list or _export_code_list(spark, data_dir))
    return app.run_join(_build_job(spark, data_dir, app.JOIN_QUERY, settings), codes)


def run_call_stream_app(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    code_list: str | None = None,
    counting_seconds: float = app.COUNTING_SECONDS,
) -> DataFrame:
    """Run the count query, then the join query, on the same topic and summarise both outputs per crime type."""
    topic = open_call_topic(spark, data_dir, settings.source)
    return app.run_app(
        topic,
        code_list or _export_code_list(spark, data_dir),
        settings,
        counting_seconds,
    )


def run_feed_end_to_end(
    spark: SparkSession, data_dir: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Publish the export files while the count and join queries consume the topic, and summarise both outputs.

    The topic is a new directory, unless the settings specify an empty one. The join uses the latest readable code list.
    """
    topic = open_topic(spark, settings.source or new_scratch_path(spark, "feed"))
    if isinstance(topic, FolderTopic):
        Location(spark, topic.path).make_folder()
    versions = decode_code_versions(read_table(spark, data_dir, "code_files"))
    codes = checkpoint(
        versions.orderBy(desc("delivered_at"), desc("file_id"))
        .limit(1)
        .select(inline("entries"))
    )
    payloads = build_file_payloads(read_for_json(spark, data_dir, "call_files"))
    return app.run_side_by_side(topic, lambda: topic.publish(payloads), codes, settings)


def stream_folded_type_counts(
    spark: SparkSession, data_dir: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Maintain a running count per crime type, normalising misspellings with a mapping derived from the archive."""
    job = _build_job(spark, data_dir, "folded_type_counts", settings)
    clusters = cluster_spellings(read_table(spark, data_dir, "service_calls"))
    misspellings = checkpoint(clusters.filter(col(CRIME_TYPE) != col("main_spelling")))
    return job.replace_table(
        counts.count_by_canonical_type(job.messages(), misspellings),
        most_frequent_first,
    )


def stream_daily_trespasser_outcomes(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    crime_type: str = "Trespasser",
    outcomes: Sequence[str] = (HANDLED, ARREST),
) -> DataFrame:
    """Maintain daily counts of trespasser calls that were handled or ended in an arrest."""
    job = _build_job(spark, data_dir, "outcomes_per_day", settings)
    return job.replace_table(
        counts.outcomes_per_day(job.messages(), crime_type, outcomes)
    )


def stream_burglary_by_hour(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    crime_type: str = "Burglary",
) -> DataFrame:
    """Count burglary calls by hour of day and outcome."""
    job = _build_job(spark, data_dir, "outcomes_per_hour_of_day", settings)
    return job.replace_table(
        counts.outcomes_per_hour_of_day(job.messages(), crime_type)
    )


def stream_windowed_described_counts(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    window: str = "1 hour",
) -> DataFrame:
    """Count calls per time window, crime type and outcome description. Late calls update past windows."""
    job = _build_job(spark, data_dir, "described_counts", settings)
    codes = read_table(spark, data_dir, "radio_codes")
    enriched = with_description(
        parse_call_events(job.messages(), settings.window_watermark), codes
    )
    return job.update_counts(
        counts.count_per_window(enriched, window, CRIME_TYPE, "description")
    )


def stream_closed_hour_counts(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    backlog_batches: int = 3,
) -> DataFrame:
    """Emit each hour's counts once, when the watermark closes the window, and drop calls that arrive later.

    The watermark only advances between micro-batches, so without a cap the backlog is split into
    `backlog_batches` batches, or more if they would exceed `MAX_WINDOWED_BATCH` messages.
    """
    topic = open_call_topic(spark, data_dir, settings.source)
    cap = settings.cap or min(
        MAX_WINDOWED_BATCH, cap_for_batches(topic, backlog_batches)
    )
    job = StreamJob(topic, "closed_hour_counts", replace(settings, cap=cap))
    return job.append_rows(
        counts.count_finalized_hours(
            job.messages(narrow=counts.timed_types), settings.watermark
        )
    )


def stream_trending_types(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    window: str = "60 minutes",
    slide: str = "10 minutes",
    size: int = 3,
) -> DataFrame:
    """Maintain the top `size` crime types per sliding window."""
    return counts.maintain_top_types_per_window(
        _build_job(spark, data_dir, "trending_types", settings), window, slide, size
    )


def stream_surge_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    min_calls: int = 3,
    deviations: float = 4,
) -> DataFrame:
    """Alert when a crime type's hourly call count far exceeds its historical baseline for that hour of day."""
    job = _build_job(spark, data_dir, "surge_alerts", settings)
    baseline = surges.compute_hourly_baseline(
        read_table(spark, data_dir, "service_calls")
    )
    events = parse_call_events(job.messages(), settings.window_watermark)
    return job.update_counts(
        surges.detect_surges(events, baseline, min_calls, deviations),
        ["window_start", CRIME_TYPE],
    )


def stream_approx_frequent_values(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    fields: Sequence[str] = (CRIME_TYPE, "address"),
    min_share: float = 0.005,
    max_error: float = 0.0005,
) -> DataFrame:
    """Track the most frequent crime types and addresses with a fixed number of counters."""
    job = _build_job(spark, data_dir, "frequent_values", settings)
    return frequent_values.track_frequent_values(job, fields, min_share, max_error)


def consume_topic_messages(
    spark: SparkSession, data_dir: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Consume the topic without a schema and report the contents of each message."""
    job = _build_job(spark, data_dir, "message_contents", settings)
    return job.append_rows(intake.inspect_messages(job.messages()))


def land_topic_calls(
    spark: SparkSession, data_dir: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Decode every message exactly once into a calls table partitioned by day."""
    job = _build_job(spark, data_dir, "landed_calls", settings)
    calls = intake.build_landing_rows(job.messages())
    return job.append_rows(
        calls.hint("rebalance", "call_day"), partition_by=["call_day"]
    )


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Validate messages, quarantine the invalid ones and return them with their rejection reason.

    Accepted and rejected rows are partitions of one output, so a single commit writes each message to exactly one.
    """
    job = _build_job(spark, data_dir, "validated_messages", settings)
    validated = job.append_rows(
        intake.validate_messages(job.messages()), partition_by=["verdict"]
    )
    return validated.filter(col("verdict") == "rejected").select(
        *MESSAGE_ID, "reason", intake.value_bytes()
    )


def redrive_rejected_messages(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    retry_topic: str | None = None,
) -> DataFrame:
    """Repair the key casing and event time of calls rejected by the count queries, and publish them to `retry_topic`.

    The topic defaults to the `retry_topic` directory next to the job's output. The result lists all rejected messages.
    """
    job = _build_job(spark, data_dir, "redriven_messages", settings)
    return redrive.redrive(
        job, open_topic(spark, retry_topic or f"{job.folder}/retry_topic")
    )


def stream_schema_drift(
    spark: SparkSession, data_dir: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Count messages per day that drift from the call schema: unknown keys, missing keys or coercion to string."""
    job = _build_job(spark, data_dir, "schema_drift", settings)
    return job.update_counts(
        intake.detect_schema_drift(job.messages())
    ).withColumnRenamed("count", "messages")


def stream_drop_resent_messages(
    spark: SparkSession, data_dir: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Deduplicate messages to one per call version, so that producer retries don't inflate counts."""
    job = _build_job(spark, data_dir, "first_sightings", settings)
    return job.append_rows(
        intake.deduplicate_messages(job.messages()), large_state=True
    )


def upsert_current_calls(
    spark: SparkSession, data_dir: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Maintain the latest row per call, bootstrapping from the archive and upserting from the topic."""
    job = _build_job(spark, data_dir, "current_calls", settings)
    return amendments.keep_current_calls(
        job, read_table(spark, data_dir, "service_calls")
    )


def stream_amended_counts(
    spark: SparkSession, data_dir: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Maintain daily counts per crime type and outcome, counting only the latest version of each call."""
    return amendments.maintain_amended_counts(
        _build_job(spark, data_dir, "amended_counts", settings)
    )


def stream_disposition_changes(
    spark: SparkSession, data_dir: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Record every message that changes the outcome of a call."""
    return amendments.record_outcome_changes(
        _build_job(spark, data_dir, "outcome_changes", settings)
    )


def stream_address_episodes(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionise calls by address into episodes, which end after `gap_minutes` of inactivity."""
    return episodes.maintain_episodes(
        _build_job(spark, data_dir, "address_episodes", settings), gap_minutes * MINUTE
    )


def stream_burglary_after_trespasser(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    earlier_type: str = "Trespasser",
    later_type: str = "Burglary",
    within_minutes: int = 60,
) -> DataFrame:
    """Flag burglary calls that follow a trespasser call at the same address by at most `within_minutes`."""
    job = _build_job(spark, data_dir, "sequels", settings)
    return sequels.flag_follow_up_calls(
        job, earlier_type, later_type, within_minutes * MINUTE
    ).withColumnsRenamed(
        {
            "event_time": "burglary_time",
            "earlier_calls": "trespasser_calls",
            "last_earlier_time": "last_trespasser_time",
        }
    )


def stream_code_refresh(
    spark: SparkSession, data_dir: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Enrich each call using the code list version in effect when the call was sent."""
    return code_refresh.describe_with_refresh(
        _build_job(spark, data_dir, "described_by_edition", settings),
        read_table(spark, data_dir, "radio_codes"),
        lambda: read_table(spark, data_dir, "code_files"),
    )


def drain_topic_in_capped_batches(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    backlog_batches: int = 20,
) -> DataFrame:
    """Drain the backlog in capped micro-batches and record which batch delivered each message.

    If the settings have no cap, the default cap is used, increased if needed so that the backlog fits in
    about `backlog_batches` batches.
    """
    topic = open_call_topic(spark, data_dir, settings.source)
    cap = settings.cap or max(DEFAULT_CAP, cap_for_batches(topic, backlog_batches))
    job = StreamJob(
        topic, "drained_messages", replace(settings, cap=cap, trigger_seconds=None)
    )
    return intake.record_batches(job)


def replay_topic_from_time(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = CATCH_UP,
    start: datetime | str = "2024-10-12 14:00:30",
) -> DataFrame:
    """Recompute counts by replaying each partition from its first message with a timestamp at or after `start`.

    The query name includes the start time, so it shares no checkpointed state with other count queries.
    """
    start_time = as_utc(start)
    topic = open_call_topic(spark, data_dir, settings.source).skipping_to(start_time)
    job = StreamJob(topic, f"replay_from_{start_time:%Y%m%dT%H%M%S_%f}", settings)
    messages = topic.read().filter(col("msg_timestamp") >= lit(start_time))
    start_offsets = checkpoint(
        messages.groupBy("msg_partition").agg(F.min("msg_offset").alias("start_offset"))
    )
    return job.update_counts(counts.count_from_offsets(job.messages(), start_offsets))


def resume_type_counts(
    spark: SparkSession, data_dir: str, stop_at: datetime | str = DEFAULT_RESTART_TIME
) -> DataFrame:
    """Stop the count query at `stop_at`, resume it, and return the counts after each run."""
    at_stop, final = _run_with_restart(
        spark,
        data_dir,
        app.COUNTING_QUERY,
        stop_at,
        lambda job, _run_number: app.run_counting(job),
    )
    joined = join_group_summary(
        final, at_stop.withColumnRenamed("count", "count_at_stop"), [CRIME_TYPE], "left"
    )
    return joined.select(
        CRIME_TYPE, coalesce("count_at_stop", lit(0)).alias("count_at_stop"), "count"
    )


def resume_described_calls(
    spark: SparkSession, data_dir: str, stop_at: datetime | str = DEFAULT_RESTART_TIME
) -> DataFrame:
    """Stop the join query at `stop_at`, resume it into the same directory, and tag each row with its run number."""
    codes = read_table(spark, data_dir, "radio_codes")

    def run(job: StreamJob, run_number: int) -> DataFrame:
        events = parse_call_events(job.messages()).withColumn(
            "run_number", lit(run_number)
        )
        return job.append_rows(enrich_calls(events, codes, *MESSAGE_ID, "run_number"))

    return _run_with_restart(spark, data_dir, app.JOIN_QUERY, stop_at, run)[-1]


def _build_job(
    spark: SparkSession, data_dir: str, name: str, settings: StreamSettings
) -> StreamJob:
    return StreamJob(open_call_topic(spark, data_dir, settings.source), name, settings)


def _export_code_list(spark: SparkSession, data_dir: str) -> str:
    """Export `radio_codes` in the JSON format that the join query expects, and return the path."""
    path = new_scratch_path(spark, "code_list")
    write_json_arrays(read_table(spark, data_dir, "radio_codes"), path)
    return path


def _run_with_restart(
    spark: SparkSession,
    data_dir: str,
    name: str,
    stop_at: datetime | str,
    run: Callable[[StreamJob, int], DataFrame],
) -> list[DataFrame]:
    """Run a job on the messages sent before `stop_at`, append the remaining messages, and run it again.

    The two runs share only their state directory.
    """
    state_dir = new_scratch_path(spark, f"restart_{name}")
    messages = read_table(spark, data_dir, "call_messages")
    before_stop = col("msg_timestamp") < lit(as_utc(stop_at))
    outputs = []
    with scratch_folder(spark, "restart_topic") as path:
        topic = FolderTopic(spark, path)
        for run_number, condition in enumerate([before_stop, ~before_stop], start=1):
            topic.append(messages.filter(condition))
            outputs.append(
                run(
                    StreamJob(topic, name, replace(CATCH_UP, state_dir=state_dir)),
                    run_number,
                )
            )
    return outputs
