"""Group separate calls about the same event into incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros

from callblotter.functions.conditions import is_non_empty
from callblotter.functions.times import MICROS_PER_SECOND
from callblotter.operators.codec import filter_timed_calls
from callblotter.operators.components import find_connected_components
from callblotter.operators.joins import join_group_summary
from callblotter.operators.ordered import (
    assign_ordered_blocks,
    same_as_previous,
    filter_with_previous_row,
)
from callblotter.schemas import CRIME_TYPE

_INCIDENT_KEYS = ("place", CRIME_TYPE, "place_kind")


def build_incident_links(calls: DataFrame, within_seconds: int) -> DataFrame:
    """Return edges between calls with the same type and address or landmark, at most `within_seconds` apart.

    Each call is linked only to its predecessor, since any two calls within the time limit are transitively
    connected through the calls between them.
    """
    call_locations = (
        filter_timed_calls(calls.filter(is_non_empty("crime_id")), CRIME_TYPE)
        .withColumn("moment", unix_micros("event_time"))
        .unpivot(
            ["crime_id", CRIME_TYPE, "moment"],
            ["address", "common_location"],
            "place_kind",
            "place",
        )
        .filter(is_non_empty("place"))
    )
    is_within_gap = (
        col("moment") - col("previous.moment") <= within_seconds * MICROS_PER_SECOND
    )
    consecutive_calls = filter_with_previous_row(
        assign_ordered_blocks(call_locations, [*_INCIDENT_KEYS, "moment", "crime_id"]),
        same_as_previous(*_INCIDENT_KEYS) & is_within_gap,
        order=["position"],
        block=col("block"),
        section=col("section"),
    )
    return consecutive_calls.select(
        "crime_id", col("previous.crime_id").alias("earlier_id")
    )


def assign_incidents(calls: DataFrame, within_seconds: int) -> DataFrame:
    """Return each `crime_id` with its incident's ID (the minimum `crime_id`) and call count."""
    components = find_connected_components(
        build_incident_links(calls, within_seconds)
    ).toDF("crime_id", "component")
    incidents = components.groupBy("component").agg(
        F.min("crime_id").alias("least_id"), count("*").alias("size")
    )
    crime_ids = calls.filter(is_non_empty("crime_id")).select("crime_id").distinct()
    return crime_ids.join(
        join_group_summary(components, incidents, ["component"]), "crime_id", "left"
    ).select(
        "crime_id",
        coalesce("least_id", "crime_id").alias("incident_id"),
        coalesce("size", lit(1)).alias("incident_calls"),
    )
