"""Enrich calls with outcome descriptions from a slowly changing code list."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from callblotter.functions.times import DAY, slot_number
from callblotter.operators.codec import decode_calls, decode_code_versions
from callblotter.operators.joins import lookup_join
from callblotter.plans.evaluation import cached
from callblotter.schemas import CODE_FIELDS
from callblotter.streaming.runner import StreamJob

_PERIOD_SECONDS = 7 * DAY


def describe_by_code_version(
    calls: DataFrame, base_codes: DataFrame, code_versions: DataFrame
) -> DataFrame:
    """Add the `file_id` and `description` from the code list version in effect at each call's `msg_timestamp`.

    Calls before the first version fall back to `base_codes`, with a null `file_id`.
    """
    entries = code_versions.select("file_id", inline("entries")).unionByName(
        base_codes.select(*CODE_FIELDS), allowMissingColumns=True
    )
    # Wrapping the join key in a struct makes it null-safe, since the base list has a null `file_id`.
    version_key = struct("file_id").alias("edition")
    return lookup_join(
        _with_effective_version(calls, code_versions).select("*", version_key),
        entries.select(
            version_key, col("disposition_code").alias("disposition"), "description"
        ),
        ["edition", "disposition"],
    ).drop("edition")


def _with_effective_version(calls: DataFrame, code_versions: DataFrame) -> DataFrame:
    """Run an as-of join as an equi-join by exploding each version into the weeks in which it is in effect.

    Calls after the latest version's week are clamped to that week. Only the versions' dates are
    sorted in a single task; the calls are not shuffled.
    """
    next_delivered_at = lead("delivered_at").over(
        Window.orderBy("delivered_at", "file_id")
    )
    validity_periods = code_versions.select(
        "file_id", "delivered_at", next_delivered_at.alias("replaced_at")
    )
    first_week, last_week = (
        slot_number(name, _PERIOD_SECONDS) for name in ("delivered_at", "replaced_at")
    )
    versions_by_week = (
        validity_periods.select(
            "*",
            explode(sequence(first_week, coalesce(last_week, first_week))).alias(
                "week"
            ),
        )
        .groupBy("week")
        .agg(collect_list(struct("delivered_at", "file_id")).alias("candidates"))
    )
    max_week = code_versions.agg(F.max(first_week)).first()[0]
    calls_with_week = calls.withColumn(
        "week", least(slot_number("msg_timestamp", _PERIOD_SECONDS), lit(max_week))
    )
    effective_version = array_max(
        F.filter(
            "candidates",
            lambda version: version["delivered_at"] <= col("msg_timestamp"),
        )
    )
    return lookup_join(calls_with_week, versions_by_week, ["week"]).select(
        *calls.columns, effective_version["file_id"].alias("file_id")
    )


def describe_with_refresh(
    job: StreamJob, base_codes: DataFrame, read_files: Callable[[], DataFrame]
) -> DataFrame:
    """Add outcome descriptions to the stream, calling `read_files` at every trigger to refresh the code list."""
    output = job.table(
        "output",
        "msg_partition int, msg_offset bigint, disposition string, file_id bigint, description string",
    )

    def enrich_batch(calls: DataFrame, batch_id: int) -> None:
        with cached(decode_code_versions(read_files())) as code_versions:
            output.add(
                describe_by_code_version(calls, base_codes, code_versions).drop(
                    "msg_timestamp"
                ),
                batch_id,
            )

    calls = decode_calls(job.messages(), ["disposition"])
    outcomes = calls.select(
        "msg_partition", "msg_offset", "msg_timestamp", "disposition"
    )
    job.for_each_batch(outcomes, enrich_batch, output.last_written)
    return output.read()
