"""Track the most frequent values (heavy hitters) of free-text fields in constant space.

Each field has a Misra-Gries summary, merged with the exact counts of every micro-batch as in Agarwal et
al., "Mergeable Summaries" (PODS 2012). With k counters a count is underestimated by at most total / (k + 1).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, when

from callblotter.operators.codec import decode_calls
from callblotter.operators.ranking import WINDOW_GROUP_LIMIT_SETTING, top_per_group
from callblotter.streaming.runner import StreamJob

# Besides its counters, a field has one row with a null item that holds its exact total.
SUMMARY_SCHEMA = "column_name string, item string, count bigint"


def merge_into_summary(
    summary: DataFrame, df: DataFrame, num_counters: int
) -> DataFrame:
    """Merge the value counts of all columns of `df` into `summary`, keeping the top `num_counters` per column.

    Each retained count is decremented by the largest evicted count.
    """
    values = df.unpivot([], df.columns, "column_name", "item").filter(
        col("item").isNotNull()
    )
    counter_keys = values.select(
        "column_name", explode(array("item", lit(None))).alias("item")
    )
    merged = (
        counter_keys.withColumn("count", lit(1))
        .unionByName(summary)
        .groupBy("column_name", "item")
        .agg(F.sum("count").alias("count"))
    )
    group_keys = ["column_name", "is_total"]
    top_counts = top_per_group(
        merged.withColumn("is_total", col("item").isNull()),
        group_keys,
        [desc("count"), "item"],
        num_counters + 1,
        "rank",
    )
    decrement = F.max(when(col("rank") > num_counters, col("count")).otherwise(0)).over(
        Window.partitionBy(*group_keys)
    )
    return top_counts.select(
        "column_name", "item", (col("count") - decrement).alias("count")
    ).filter(col("count") > 0)


def track_frequent_values(
    job: StreamJob, fields: Sequence[str], min_share: float, max_error: float
) -> DataFrame:
    """Return every value with at least `min_share` of its field's total, and none below `min_share - max_error`.

    Counts are underestimated by at most `max_error` of the field's total, and never overestimated.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must be positive and less than min_share.")
    num_counters = math.ceil(1 / max_error)
    summary = job.table("summary", SUMMARY_SCHEMA)

    def update_summary(calls: DataFrame, batch_id: int) -> None:
        # Each streaming query has its own session, so this setting does not affect other jobs.
        calls.sparkSession.conf.set(WINDOW_GROUP_LIMIT_SETTING, num_counters + 1)
        summary.replace(
            merge_into_summary(summary.read(), calls, num_counters), batch_id
        )

    def read_frequent_values() -> DataFrame:
        total = F.max(when(col("item").isNull(), col("count"))).over(
            Window.partitionBy("column_name")
        )
        return (
            summary.read()
            .select(
                "column_name",
                "item",
                total.alias("total"),
                col("count").alias("approx_count"),
            )
            .filter(
                col("item").isNotNull()
                & (col("approx_count") >= (min_share - max_error) * col("total"))
            )
        )

    job.for_each_batch(
        decode_calls(job.messages(), fields).select(*fields),
        update_summary,
        read_frequent_values,
    )
    return read_frequent_values()
