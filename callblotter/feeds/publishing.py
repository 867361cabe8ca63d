"""Conversion of export files to topic messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from callblotter.feeds.records import explode_records_as_json
from callblotter.functions.json_text import (
    JSON_OBJECT_TYPE,
    key_count,
    parse_json,
    decode_utf8,
    deduplicate_keys,
)
from callblotter.plans.evaluation import with_columns_once

_LINEAGE_HEADERS = {"file_id": "bigint", "record_index": "int"}


def build_file_payloads(files: DataFrame) -> DataFrame:
    """Build one payload per record, preserving all JSON keys and adding `file_id` and `record_index` headers."""

    def build_header(name: str) -> Column:
        return struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )

    return explode_records_as_json(files).select(
        col("text").cast("binary").alias("msg_value"),
        array(*map(build_header, _LINEAGE_HEADERS)).alias("msg_headers"),
    )


def parse_published_records(messages: DataFrame) -> DataFrame:
    """Return the lineage, JSON text, `crime_id` and key count of each message published from an export file."""
    headers = map_from_entries(
        F.filter("msg_headers", lambda header: header["key"].isin(*_LINEAGE_HEADERS))
    )
    lineage_cols = [
        headers[name].cast("string").try_cast(dtype).alias(name)
        for name, dtype in _LINEAGE_HEADERS.items()
    ]
    decoded = messages.select(
        *lineage_cols, decode_utf8("msg_value").alias("message")
    ).filter(col("file_id").isNotNull())
    record = col("record")
    crime_id = try_element_at(deduplicate_keys(record), lit("crime_id"))
    return with_columns_once(
        decoded, record=parse_json(col("message"), JSON_OBJECT_TYPE)
    ).select(
        *decoded.columns,
        crime_id.alias("crime_id"),
        key_count(record).alias("key_count")
    )
