"""Track call amendments: each call's latest version, counts over those versions, and outcome changes.

Messages have no key, so those of one call may arrive out of order. Send order determines precedence.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, substring, when

from callblotter.functions.conditions import all_present, is_non_empty
from callblotter.functions.times import utc_day
from callblotter.operators.codec import decode_calls, with_event_time
from callblotter.operators.joins import join_group_summary
from callblotter.operators.ordered import (
    assign_ordered_blocks,
    same_as_previous,
    filter_with_previous_row,
)
from callblotter.operators.ranking import greatest_per_key
from callblotter.plans.evaluation import cached
from callblotter.plans.pruning import near_values
from callblotter.plans.sizing import count_rows_from_footers
from callblotter.schemas import CALL_FIELDS, COUNTED_FIELDS, CRIME_TYPE
from callblotter.sources.topics import SENDING_ORDER
from callblotter.sources.versioned import VersionedTable
from callblotter.streaming.intake import MESSAGE_ID
from callblotter.streaming.runner import StreamJob

_CHANGE_SCHEMA = """
    msg_partition int, msg_offset bigint, crime_id string, changed_at timestamp,
    old_disposition string, new_disposition string, revision bigint
"""
_COUNT_KEYS = ("call_day", CRIME_TYPE, "disposition")

# Call IDs begin with their year and day, so IDs sharing a prefix of this length are clustered together.
_ZONE_DIGITS = 5

_latest_per_call = partial(greatest_per_key, keys=["crime_id"], order=SENDING_ORDER)


def get_latest_versions(
    versions: DataFrame, total_if_even: int | None = None
) -> DataFrame:
    """Return the last sent version of each call. Archive rows have no send timestamp, so any message supersedes them."""
    versions_with_id = versions.filter(is_non_empty("crime_id"))
    return greatest_per_key(
        versions_with_id, ["crime_id"], [*SENDING_ORDER, "report_date"], total_if_even
    )


def keep_current_calls(job: StreamJob, archive: DataFrame) -> DataFrame:
    """Bootstrap a table from the archive on the first run, then upsert every micro-batch of the topic.

    The latest version depends only on row values, so upserts are idempotent and independent of batch order.
    """
    versions = decode_calls(job.messages()).select(*CALL_FIELDS, *SENDING_ORDER)
    current_calls = job.table("output", versions.schema, _merge_writes)
    if current_calls.version < 0:
        null_metadata = {
            name: lit(None).cast(versions.schema[name].dataType)
            for name in SENDING_ORDER
        }
        current_calls.replace(
            get_latest_versions(archive.select(*CALL_FIELDS).withColumns(null_metadata))
        )

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch):
            current_calls.add(get_latest_versions(batch))

    job.for_each_batch(versions, upsert, current_calls.last_written)
    origin = when(col("msg_offset").isNull(), "archive").otherwise("topic")
    return current_calls.read().select(*CALL_FIELDS, origin.alias("origin"))


def lookup_calls(table: VersionedTable, calls: DataFrame) -> DataFrame:
    """Look up `calls` in a table sorted by `crime_id`. The scan skips ID ranges that contain none of them."""
    if table.version < 0:
        return table.read()
    pruning_filter = near_values(
        calls, "crime_id", substring("crime_id", 1, _ZONE_DIGITS)
    )
    return table.read(
        matching=calls.select("crime_id").distinct(), where=pruning_filter
    )


def maintain_amended_counts(job: StreamJob) -> DataFrame:
    """Maintain the number of `calls` per day, crime type and outcome, using each call's last sent message.

    Each trigger decrements its calls' old groups and increments their new ones. These deltas are written
    before the calls' new state, so a batch that is retried after a failure is counted exactly once.
    """
    events = with_event_time(
        decode_calls(job.messages(), ["crime_id", *COUNTED_FIELDS]).filter(
            is_non_empty("crime_id")
        )
    )
    versions = events.withColumn("call_day", utc_day("event_time")).select(
        "crime_id", *SENDING_ORDER, *_COUNT_KEYS
    )
    current_calls = job.table(
        "current_calls", versions.schema, _latest_per_call, sort_by=["crime_id"]
    )
    counts = job.table(
        "output",
        f"call_day date, {CRIME_TYPE} string, disposition string, calls bigint",
        _sum_call_deltas,
    )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(_latest_per_call(batch)) as updates, cached(
            lookup_calls(current_calls, updates)
        ) as before:
            after = _latest_per_call(before.unionByName(updates))
            deltas = after.withColumn("calls", lit(1)).unionByName(
                before.withColumn("calls", lit(-1))
            )
            counts.add(
                _sum_call_deltas(deltas.filter(all_present(*_COUNT_KEYS))), batch_id
            )
            current_calls.add(updates, batch_id)

    job.for_each_batch(
        versions,
        update_counts,
        lambda: counts.read(matching=counts.last_written().select("call_day")),
    )
    return counts.read()


def find_outcome_changes(messages: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the outcome transitions created by inserting `messages` into each call's `existing` messages.

    The result covers new messages that change the outcome, and existing messages that directly follow a new one.
    """
    combined = messages.withColumn("is_new", lit(True)).unionByName(
        existing.withColumn("is_new", lit(False))
    )
    should_emit = when(col("is_new"), ~same_as_previous("disposition")).otherwise(
        col("previous.is_new")
    )
    transitions = filter_with_previous_row(
        assign_ordered_blocks(combined, ["crime_id", *SENDING_ORDER, "is_new"]),
        same_as_previous("crime_id") & should_emit,
        order=["position"],
        block=col("block"),
        section=col("section"),
    )
    return transitions.select(
        *MESSAGE_ID,
        "crime_id",
        col("msg_timestamp").alias("changed_at"),
        col("previous.disposition").alias("old_disposition"),
        col("disposition").alias("new_disposition"),
    )


def record_outcome_changes(job: StreamJob) -> DataFrame:
    """Append a record for each change of a call's outcome, regardless of message arrival order.

    A message is normally compared with its call's latest outcome. A late message, sent before that, is inserted
    into the call's history in send order, and the next message gets a record with a higher `revision`. If its old
    and new outcomes are equal, that record retracts the change. A batch's change records are written first, so a
    retry after a failure never compares messages with themselves.
    """
    calls = decode_calls(job.messages(), ["crime_id", "disposition"]).filter(
        is_non_empty("crime_id")
    )
    outcomes = calls.select("crime_id", "disposition", *SENDING_ORDER)
    changes = job.table(
        "output",
        _CHANGE_SCHEMA,
        partial(greatest_per_key, keys=MESSAGE_ID, order=["revision"]),
    )
    history = job.table("history", outcomes.schema, sort_by=["crime_id"])
    last_outcomes = job.table(
        "last_outcomes", outcomes.schema, _latest_per_call, sort_by=["crime_id"]
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(lookup_calls(last_outcomes, batch)) as latest:
            existing = (
                latest
                if history.version < 0
                else latest.union(
                    _get_history_for_late_messages(history, batch, latest)
                ).distinct()
            )
            changes.add(
                find_outcome_changes(batch, existing).withColumn(
                    "revision", lit(batch_id).cast("bigint")
                ),
                batch_id,
            )
            history.add(batch, batch_id)
            last_outcomes.add(_latest_per_call(batch), batch_id)

    job.for_each_batch(outcomes, write_changes, changes.last_written)
    return (
        changes.read()
        .filter(~col("old_disposition").eqNullSafe(col("new_disposition")))
        .drop("revision")
    )


def _merge_writes(stored: DataFrame) -> DataFrame:
    """Deduplicate across writes. Calls are unique per write, so there is no skew and footer row counts can size the merge."""
    return get_latest_versions(stored, total_if_even=count_rows_from_footers(stored))


def _get_history_for_late_messages(
    history: VersionedTable, messages: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return the history of each call with late `messages`, starting at the predecessor of its earliest late message."""
    send_order = struct(*SENDING_ORDER)
    earliest = messages.groupBy("crime_id").agg(F.min(send_order).alias("earliest"))
    late_calls = (
        earliest.join(latest, "crime_id")
        .filter(col("earliest") < send_order)
        .select("crime_id", "earliest")
    )
    call_history = join_group_summary(
        lookup_calls(history, late_calls), late_calls, ["crime_id"]
    )
    is_before = send_order < col("earliest")
    return (
        _latest_per_call(call_history.filter(is_before))
        .unionByName(call_history.filter(~is_before))
        .select(latest.columns)
    )


def _sum_call_deltas(moves: DataFrame) -> DataFrame:
    return (
        moves.groupBy(*_COUNT_KEYS)
        .agg(F.sum("calls").alias("calls"))
        .filter(col("calls") != 0)
    )
