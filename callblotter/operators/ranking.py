"""Top-N ranking and deduplication by key."""

import itertools
import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, row_number, spark_partition_id, struct

# Sets the largest `size` (1000 by default) for which Spark applies the group limit before the shuffle.
WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

ROWS_PER_SORT = 250_000
MAX_ROWS_PER_SORT = 1_000_000

# Up to this many partitions, a shuffle writes rows directly. Above it, rows are first buffered in memory.
_MAX_UNBUFFERED_TASKS = 200

# Number of hash buckets for counting rows by key. Tasks get whole buckets, so it needs many divisors.
_BUCKETS = 3600


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    size: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `size` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(col(rank_col) <= size)


def greatest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    total_if_even: int | None = None,
) -> DataFrame:
    """Deduplicate by `keys`, keeping the greatest row by `order`, then by the other columns. Nulls sort lowest.

    This is idempotent. Spark uses a sort-based aggregation, and one highly compressed file can hold gigabytes of
    rows, so the rows are counted first and a large input is split into bounded partitions before sorting.
    Counting scans the keys again, so cache inputs that are expensive to compute. If the keys cannot be skewed
    and the row count is known, pass it as `total_if_even` to skip the count.
    """
    bucket = pmod(F.hash(*keys), _BUCKETS)
    bucket_sizes = (
        dict(rows.groupBy(bucket).count().collect()) if total_if_even is None else {}
    )
    total = total_if_even or sum(bucket_sizes.values())
    if total <= ROWS_PER_SORT:
        return _greatest(rows, keys, order)
    num_tasks = _num_sort_tasks(
        total, rows.sparkSession.sparkContext.defaultParallelism
    )
    num_groups = min(num_tasks, _BUCKETS)
    group_sizes = Counter()
    for bucket_id, size in bucket_sizes.items():
        group_sizes[bucket_id % num_groups] += size
    skewed_groups = [
        group
        for group, size in group_sizes.items()
        if size > total / num_groups + 0.5 * total / num_tasks
    ]
    if not skewed_groups:
        return _greatest(rows.repartition(num_tasks, *keys), keys, order)
    # Spread bucket groups with a hot key across all tasks, each of which pre-aggregates to one row per key.
    is_skewed = (bucket % num_groups).isin(skewed_groups)
    skewed_df = rows.filter(is_skewed).repartition(
        num_tasks, spark_partition_id(), *rows.columns
    )
    unskewed_df = rows.filter(~is_skewed).repartition(num_tasks, *keys)
    return _greatest(unskewed_df, keys, order).union(_greatest(skewed_df, keys, order))


def _num_sort_tasks(total: int, num_cores: int) -> int:
    """Return the task count for sorting `total` rows, rounded up to a divisor or multiple of the bucket count."""
    min_tasks = max(
        num_cores,
        min(math.ceil(total / ROWS_PER_SORT), _MAX_UNBUFFERED_TASKS),
        math.ceil(total / MAX_ROWS_PER_SORT),
    )
    return next(
        n for n in itertools.count(min_tasks) if _BUCKETS % n == 0 or n % _BUCKETS == 0
    )


def _greatest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    other_cols = [
        name for name in rows.columns if name not in keys and name not in order
    ]
    max_df = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_winner")
    )
    return max_df.select(*keys, "_winner.*").select(rows.columns)
