"""Readers and writers for JSON array files: call exports and code lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    substring_index,
    to_json,
    try_validate_utf8,
    xxhash64,
)
from pyspark.sql.types import StructType

from callblotter.functions.json_text import KEEP_NULLS_OPTIONS, STRICT_JSON_OPTIONS
from callblotter.schemas import CODE_SCHEMA


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at `path` as one `DELIVERY_SCHEMA` row, for jobs that ingest delivered files.

    `file_id` is a hash of the path and size, so a file first seen partially uploaded is treated as new once it is
    complete. `content` is null if the file is not valid UTF-8.
    """
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        xxhash64("path", "length").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("delivered_at"),
        try_validate_utf8("content").alias("content"),
    )


def read_json_arrays(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read records from JSON array files, inferring the schema if none is given. Fails on malformed files."""
    reader = spark.read.options(multiLine=True, mode="FAILFAST", **STRICT_JSON_OPTIONS)
    return reader.json(path, schema)


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read disposition codes from a JSON array file or a directory of such files."""
    return read_json_arrays(spark, path, CODE_SCHEMA)


def write_json_arrays(df: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Export `df` to a new directory of multi-line JSON array files."""
    records_df = df.select(
        floor(monotonically_increasing_id() / records_per_file).alias("file"),
        to_json(struct("*"), KEEP_NULLS_OPTIONS).alias("record"),
    )
    json_array = concat(
        lit("[\n"), array_join(collect_list("record"), ",\n"), lit("\n]")
    )
    records_df.groupBy("file").agg(json_array).drop("file").write.option(
        "maxRecordsPerFile", 1
    ).text(path)
