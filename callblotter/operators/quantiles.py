"""Exact quantiles from value counts, without holding a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from callblotter.operators.joins import join_group_summary
from callblotter.operators.ordered import with_running_aggregate


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, block: Column | None = None
) -> DataFrame:
    """Return one row per group and value, with its `frequency`, `cumulative` frequency and the group's `total`.

    For high-cardinality values, pass a `block` expression that is non-decreasing in the value,
    so that each group is processed in parallel blocks.
    """
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    if block is None:
        window = Window.partitionBy(*keys)
        freq_sum = F.sum("frequency")
        return counts_df.withColumns(
            {
                "cumulative": freq_sum.over(window.orderBy(value_col)),
                "total": freq_sum.over(window),
            }
        )
    cumulative_df = with_running_aggregate(
        counts_df,
        "cumulative",
        F.sum,
        "frequency",
        keys=keys,
        order=[value_col],
        block=block,
    )
    return join_group_summary(
        cumulative_df,
        counts_df.groupBy(*keys).agg(F.sum("frequency").alias("total")),
        keys,
    )


def percentile(value_col: str, percent: int) -> Column:
    """Build an aggregate expression for the nearest-rank percentile of a `compute_distribution` result."""
    return F.min(
        when(col("cumulative") * 100 >= col("total") * percent, col(value_col))
    )
