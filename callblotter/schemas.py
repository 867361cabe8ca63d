"""Field names, disposition codes and table schemas shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType

# The fields of a call record, in the order of the dispatch system's export. All are strings.
CALL_FIELDS = (
    "crime_id",
    "original_crime_type_name",
    "report_date",
    "call_date",
    "offense_date",
    "call_time",
    "call_date_time",
    "disposition",
    "address",
    "city",
    "state",
    "agency_id",
    "address_type",
    "common_location",
)
CRIME_TYPE = "original_crime_type_name"

# The fields required for a call to be counted.
COUNTED_FIELDS = (CRIME_TYPE, "disposition", "call_date_time")

# The fields of the disposition code lookup table, and the two codes that are reported separately.
CODE_FIELDS = ("disposition_code", "description")
HANDLED = "HAN"
ARREST = "ARR"


def build_string_schema(field_names: Iterable[str]) -> StructType:
    """Build a schema of nullable string fields with the given names."""
    return StructType([StructField(name, StringType()) for name in field_names])


CALL_SCHEMA = build_string_schema(CALL_FIELDS)
CODE_SCHEMA = build_string_schema(CODE_FIELDS)

# Timestamps are stored as UTC without a time zone. Declaring them `timestamp` makes Spark read the stored
# microseconds as instants, so no result depends on the session's time zone.
MESSAGE_SCHEMA = """
    msg_offset bigint, msg_partition int, topic string, msg_key binary, msg_value binary,
    msg_timestamp timestamp, timestamp_type int, msg_headers array<struct<key: string, value: binary>>
"""
DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp, content string"
)
PROGRESS_LOG_SCHEMA = "run_id bigint, logged_at timestamp, report string"
TUNING_RUN_SCHEMA = """
    run_id bigint, query_name string, param string, param_value string, max_offsets_per_trigger bigint,
    trigger_seconds int, shuffle_partitions int, topic_partitions int, producer_rate double
"""
