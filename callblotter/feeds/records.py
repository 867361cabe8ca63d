"""Schemaless parsing and profiling of input files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    forall,
    get,
    lit,
    map_keys,
    nullif,
    posexplode,
    posexplode_outer,
    row_number,
    struct,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from callblotter.functions import json_text
from callblotter.functions.conditions import first_matching_case
from callblotter.functions.digests import text_digest
from callblotter.functions.json_text import JSON_OBJECT_TYPE, parse_records
from callblotter.operators.joins import join_group_summary
from callblotter.plans.workspace import checkpoint
from callblotter.schemas import CALL_FIELDS, CRIME_TYPE

_RANGE_FIELD = "call_date"
_LISTED_FIELDS = (CRIME_TYPE, "address_type")

# Number of files a preview reads first, and the factor by which that limit grows if there are too few records.
_INITIAL_FILE_LIMIT = 8


def record_count(content: Column) -> Column:
    """Return the number of records in `content`, or null if it is not a single JSON array of objects."""
    return array_size(parse_records(content, StructType())).cast("bigint")


def explode_records_as_json(files: DataFrame) -> DataFrame:
    """Return one row per record with its JSON `text`, `file_id` and `record_index` within the file.

    When parsed as text, an object is indistinguishable from a string that starts with a brace. Only files that
    may contain such a string are parsed twice.
    """
    content = col("content")
    may_be_ambiguous = content.contains('"{') | content.contains('"\\u007')

    def are_objects(elements: Column) -> Column:
        return forall(elements, lambda text: text.startswith("{")) & (
            ~may_be_ambiguous | record_count(content).isNotNull()
        )

    json_records = get(
        F.filter(array(parse_records(content, StringType())), are_objects), 0
    )
    return files.select(
        "file_id", posexplode(json_records).alias("record_index", "text")
    )


def explode_records_as_maps(files: DataFrame) -> DataFrame:
    """Explode each file's `content` into one row per `record`, a string-to-string map."""
    records = files.withColumn(
        "record", explode(parse_records(col("content"), JSON_OBJECT_TYPE))
    ).drop("content")
    return records.withColumn("record", json_text.deduplicate_keys(col("record")))


def get_first_records(files: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` records by `file_id` and `record_index`, as `record` maps with a `row_position`.

    The number of files parsed grows only until there are enough records. The scan skips the remaining files.
    """
    sort_cols = ["file_id", "record_index"]
    file_limit = _INITIAL_FILE_LIMIT
    while True:
        file_ids = files.select("file_id").orderBy("file_id").limit(file_limit)
        file_count, max_file_id = file_ids.agg(count("*"), F.max("file_id")).first()
        records = posexplode(parse_records(col("content"), JSON_OBJECT_TYPE)).alias(
            "record_index", "record"
        )
        parsed = files.filter(col("file_id") <= max_file_id).select("file_id", records)
        first_records = checkpoint(parsed.orderBy(sort_cols).limit(limit))
        if file_count < file_limit or first_records.count() == limit:
            position = (
                row_number().over(Window.orderBy(*sort_cols)).alias("row_position")
            )
            return first_records.select(
                position,
                *sort_cols,
                json_text.deduplicate_keys(col("record")).alias("record")
            )
        file_limit *= _INITIAL_FILE_LIMIT


def expand_record_fields(
    records: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Flatten the `record` map from `get_first_records` into one column per field, using all keys by default."""
    if fields is None:
        key_rows = records.orderBy("row_position").select(map_keys("record")).collect()
        fields = list(
            dict.fromkeys(key for (record_keys,) in key_rows for key in record_keys)
        )
    columns = [try_element_at("record", lit(name)).alias(name) for name in fields]
    return records.orderBy("row_position").select(
        "row_position", "file_id", "record_index", *columns
    )


def show_first_records(
    files: DataFrame, limit: int, fields: Sequence[str] | None = None
) -> DataFrame:
    """Print and return the first `limit` records, with one column per field."""
    preview = expand_record_fields(get_first_records(files, limit), fields)
    preview.show(limit, truncate=False)
    return preview


def classify_deliveries(files: DataFrame) -> DataFrame:
    """Return each file's record count and `status`: unreadable, empty, repeat (a duplicate of `repeat_of`) or new."""
    summary_cols = {
        "records": record_count(col("content")),
        "digest": text_digest("content"),
    }
    file_summaries = checkpoint(files.withColumns(summary_cols).drop("content"))
    originals = (
        file_summaries.filter(col("records") > 0)
        .groupBy("digest")
        .agg(F.min(struct("delivered_at", "file_id"))["file_id"].alias("first_id"))
    )
    duplicate_of = nullif("first_id", "file_id")
    status = first_matching_case(
        unreadable=col("records").isNull(),
        empty=col("records") == 0,
        repeat=duplicate_of.isNotNull(),
    ).otherwise("new")
    return join_group_summary(file_summaries, originals, ["digest"], "left").select(
        "file_id",
        "file_name",
        "delivered_at",
        status.alias("status"),
        "records",
        duplicate_of.alias("repeat_of"),
    )


def count_non_null_per_file(files: DataFrame) -> DataFrame:
    """Return the non-null count for each key in each file, along with the file's total record count."""
    return (
        explode_records_as_maps(
            files.withColumn("records", record_count(col("content")))
        )
        .select("file_id", "records", explode("record"))
        .groupBy("file_id", col("key").alias("column_name"), "records")
        .agg(count("value").alias("non_null"))
    )


def profile_field_types(files: DataFrame) -> DataFrame:
    """Count records and files per key and JSON type, and flag whether each key is in the call schema."""
    quoted_files = files.withColumn(
        "content", json_text.keep_opening_quotes(col("content"))
    )
    counts_per_file = (
        explode_records_as_maps(quoted_files)
        .select("file_id", explode("record"))
        .groupBy("key", json_text.json_type(col("value")).alias("kind"), "file_id")
        .count()
    )
    return (
        counts_per_file.groupBy(
            json_text.strip_opening_quote(col("key")).alias("field_name"), "kind"
        )
        .agg(F.sum("count").alias("records"), count("*").alias("files"))
        .withColumn("in_schema", col("field_name").isin(*CALL_FIELDS))
    )


def profile_export(files: DataFrame) -> DataFrame:
    """Profile a call export in a single pass, returning rows of `metric`, `column_name`, `item` and `n`.

    The metrics are `non_null` for every key, `min` and `max` of the call date, each `value` and the
    `distinct` count of crime and address types, and the `frequency` of crime types in descending order.
    """
    counts, n = _count_field_values(files), col("n")

    def filter_counts(*fields: str) -> DataFrame:
        return counts.filter(col("column_name").isin(*fields))

    def aggregate_field(field: str, agg_expr: Column) -> DataFrame:
        return filter_counts(field).agg(lit(field).alias("column_name"), agg_expr)

    metrics = [
        (
            "non_null",
            counts.filter(n.isNotNull())
            .groupBy("column_name")
            .agg(F.sum(n).alias("n")),
        ),
        ("min", aggregate_field(_RANGE_FIELD, F.min("item").alias("item"))),
        ("max", aggregate_field(_RANGE_FIELD, F.max("item").alias("item"))),
        ("value", filter_counts(*_LISTED_FIELDS).select("column_name", "item")),
        *(
            ("distinct", aggregate_field(field, count("*").alias("n")))
            for field in _LISTED_FIELDS
        ),
        ("frequency", filter_counts(CRIME_TYPE).filter(col("item").isNotNull())),
    ]
    metric_dfs = (df.withColumn("metric", lit(metric)) for metric, df in metrics)
    profile = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return profile.select("metric", "column_name", "item", "n").orderBy(
        "metric", "column_name", n.desc(), "item"
    )


def _count_field_values(files: DataFrame) -> DataFrame:
    """Count non-null values (`n`) per key, and per `item` for the fields whose values are profiled.

    A field in `_LISTED_FIELDS` that is missing from any record gets a null `item`. Its `n` is also null unless
    some record has an explicit null for that field.
    """
    item = when(col("key").isin(_RANGE_FIELD, *_LISTED_FIELDS), col("value"))
    value_counts = checkpoint(
        explode_records_as_maps(files)
        .select(posexplode_outer("record"))
        .groupBy(col("key").alias("column_name"), item.alias("item"))
        .agg(
            count("value").alias("n"), count_if(zeroifnull("pos") == 0).alias("records")
        )
    )

    def get_name_if_has_nulls(field: str) -> Column:
        non_null_count = F.sum(when(col("column_name") == field, col("n")).otherwise(0))
        return when(non_null_count < F.sum("records"), field)

    fields_with_nulls = value_counts.agg(
        array(*map(get_name_if_has_nulls, _LISTED_FIELDS)).alias("fields")
    )
    return (
        value_counts.unionByName(
            fields_with_nulls.select(explode("fields").alias("column_name")),
            allowMissingColumns=True,
        )
        .filter(col("column_name").isNotNull())
        .groupBy("column_name", "item")
        .agg(F.sum("n").alias("n"))
    )
