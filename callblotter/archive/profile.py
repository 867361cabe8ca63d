"""Column profiling for the call archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    hll_sketch_estimate,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from callblotter.functions.sketches import distinct_sketch
from callblotter.operators.codec import with_event_time
from callblotter.operators.joins import join_group_summary
from callblotter.schemas import CRIME_TYPE


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each string column's row count, non-null count, distinct count (including null), min and max.

    Value counts for all columns are computed in a single pass, and every statistic is derived from them.
    """
    item, count = col("item"), col("count")
    value_counts = (
        df.unpivot([], df.columns, "column_name", "item")
        .groupBy("column_name", "item")
        .count()
    )
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("total_rows"),
            F.sum(when(item.isNotNull(), count).otherwise(0)).alias("non_null"),
            count_if(count > 0).alias("distinct_values"),
            F.min(item).alias("min_value"),
            F.max(item).alias("max_value"),
        )
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Compute each column's non-null count and approximate distinct count. Only sketches are shuffled."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            F.count(name).alias("non_null"),
            hll_sketch_estimate(distinct_sketch(name)).alias("approx_distinct"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))


def compute_type_frequency(calls: DataFrame) -> DataFrame:
    """Return crime types by descending count, with their share, rank and cumulative share.

    Ranks are computed over the distinct counts (at most about sqrt(2n) for n calls) and then joined back to
    the types, so no single task has to process all types.
    """
    type_counts = calls.filter(col(CRIME_TYPE).isNotNull()).groupBy(CRIME_TYPE).count()
    count_histogram = type_counts.groupBy("count").agg(F.count("*").alias("types"))
    rank_window = Window.orderBy(desc("count"))
    call_volume = F.sum(col("count") * col("types"))
    total = call_volume.over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranks = count_histogram.select(
        "count",
        (col("count") / total).alias("share"),
        (F.sum("types").over(rank_window) - col("types") + 1).alias("type_rank"),
        (call_volume.over(rank_window) / total).alias("cumulative_share"),
    )
    return join_group_summary(type_counts, ranks, ["count"]).orderBy(
        desc("count"), CRIME_TYPE
    )


def get_distinct_values(calls: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct value of `columns`, including null, with its min and max `call_date` string."""
    return (
        calls.unpivot("call_date", list(columns), "column_name", "item")
        .groupBy("column_name", "item")
        .agg(
            F.min("call_date").alias("first_call_date"),
            F.max("call_date").alias("last_call_date"),
        )
    )


def get_earliest_calls(calls: DataFrame, limit: int) -> DataFrame:
    """Return the earliest `limit` calls in a deterministic order, independent of the table's physical layout."""
    columns = ["event_time", "crime_id", CRIME_TYPE, "disposition", "address"]
    sort_order = [asc_nulls_last(name) for name in columns]
    earliest_calls = (
        with_event_time(calls).select(columns).orderBy(sort_order).limit(limit)
    )
    return earliest_calls.select(
        row_number().over(Window.orderBy(sort_order)).alias("row_position"), *columns
    )
