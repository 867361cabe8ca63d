"""Readers for the input tables in a data directory. Each is a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from callblotter import schemas
from callblotter.plans.sizing import repartition_for_parsing
from callblotter.sources.filesystem import Location
from callblotter.sources.topics import Topic, open_topic

TABLE_SCHEMAS = {
    "service_calls": schemas.CALL_SCHEMA,
    "call_messages": schemas.MESSAGE_SCHEMA,
    "call_files": schemas.DELIVERY_SCHEMA,
    "radio_codes": schemas.CODE_SCHEMA,
    "code_files": schemas.DELIVERY_SCHEMA,
    "tuning_runs": schemas.TUNING_RUN_SCHEMA,
    "progress_reports": schemas.PROGRESS_LOG_SCHEMA,
}
_REPARTITION_KEYS = {
    "service_calls": ("crime_id", "call_date_time"),
    "call_messages": ("msg_partition", "msg_offset"),
    "call_files": ("file_id",),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with the schema declared in `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_for_json(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table for JSON parsing or serialization, repartitioning if needed to use the available cores."""
    df = read_table(spark, data_dir, table)
    input_bytes = Location(spark, table_path(data_dir, table)).total_bytes()
    return repartition_for_parsing(df, input_bytes, *_REPARTITION_KEYS[table])


def open_call_topic(
    spark: SparkSession, data_dir: str, uri: str | None = None
) -> Topic:
    """Open the topic at `uri`, defaulting to the `call_messages` table in `data_dir`."""
    return open_topic(spark, uri or table_path(data_dir, "call_messages"))
