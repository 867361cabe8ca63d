"""Data quality checks for archive issues that would distort counts and joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from callblotter.functions.conditions import first_matching_case, is_non_empty
from callblotter.functions.times import parse_time, utc_clock, utc_day
from callblotter.operators.codec import with_event_time
from callblotter.operators.joins import join_group_summary
from callblotter.plans.evaluation import with_columns_once
from callblotter.schemas import CALL_FIELDS

FAULT_TYPES = (
    "no_id",
    "no_time",
    "day_mismatch",
    "clock_mismatch",
    "early_report",
    "future_offense",
)


def find_invalid_calls(calls: DataFrame) -> DataFrame:
    """Return calls with a missing ID or event time, or inconsistent dates and times, with their `faults`.

    A comparison with a null or unparseable value does not count as a failure.
    """

    def parse_day(field: str) -> Column:
        return utc_day(parse_time(col(field)))

    event_day = utc_day("event_time")
    checks = {
        "no_id": ~is_non_empty("crime_id"),
        "no_time": col("event_time").isNull(),
        "day_mismatch": parse_day("call_date") != event_day,
        "clock_mismatch": col("call_time") != utc_clock("event_time"),
        "early_report": parse_day("report_date") < event_day,
        "future_offense": parse_day("offense_date") > event_day,
    }
    invalid_calls = with_columns_once(with_event_time(calls), **checks).filter(
        greatest(*FAULT_TYPES)
    )
    faults = array_compact(array(*(when(col(fault), fault) for fault in FAULT_TYPES)))
    return invalid_calls.select(*CALL_FIELDS, faults.alias("faults"))


def count_faults_per_agency(calls: DataFrame, invalid_calls: DataFrame) -> DataFrame:
    """Count each agency's total calls and its calls per fault type, given the output of `find_invalid_calls`."""
    return (
        calls.select("agency_id")
        .unionByName(
            invalid_calls.select("agency_id", "faults"), allowMissingColumns=True
        )
        .groupBy("agency_id")
        .agg(
            count_if(col("faults").isNull()).alias("calls"),
            *(
                count_if(array_contains("faults", fault)).alias(fault)
                for fault in FAULT_TYPES
            ),
        )
    )


def find_duplicate_ids(calls: DataFrame) -> DataFrame:
    """Return duplicate call IDs with their row count, distinct version count and differing columns.

    Most IDs are unique, so they are filtered out using only the ID column before full rows are compared.
    """

    def has_conflicting_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    duplicate_ids = (
        calls.groupBy("crime_id").count().filter(col("count") > 1).select("crime_id")
    )
    versions = (
        join_group_summary(
            calls.filter(col("crime_id").isNotNull()), duplicate_ids, ["crime_id"]
        )
        .groupBy(*CALL_FIELDS)
        .count()
    )
    differing_columns = concat_ws(
        ",",
        *(
            when(has_conflicting_values(name), name)
            for name in CALL_FIELDS
            if name != "crime_id"
        ),
    )
    return versions.groupBy("crime_id").agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        differing_columns.alias("differing_columns"),
    )


def compute_code_usage(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """Count each code's rows in the calls and in the lookup table, and the rows a left join would produce."""
    usage_counts = calls.groupBy(col("disposition").alias("code")).agg(
        count("*").alias("calls")
    )
    lookup_counts = codes.groupBy(col("disposition_code").alias("code")).agg(
        count("*").alias("code_rows"),
        count_distinct("description").alias("descriptions"),
    )
    call_count = col("calls")
    code_rows = col("code_rows")
    status = first_matching_case(
        unknown=code_rows == 0, unused=call_count == 0, multiplied=code_rows > 1
    )
    return (
        usage_counts.join(lookup_counts, "code", "full")
        .filter(col("code").isNotNull())
        .fillna(0)
        .withColumns(
            {
                "joined_rows": call_count * greatest(code_rows, lit(1)),
                "status": status.otherwise("ok"),
            }
        )
    )
