"""Order-dependent calculations that avoid sorting all rows of a key in a single task.

Rows are partitioned into blocks by an expression that is non-decreasing in the sort order. Blocks are
processed in parallel, and only one or two rows per block need to be combined afterwards. If no column
yields blocks of bounded size, use `assign_ordered_blocks`. If the number of blocks grows with the data,
they are first combined within a `section`, a coarser partitioning of the same kind.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

ROWS_PER_BLOCK = 50_000

_POSITIONS_PER_TASK = 2**33


def assign_ordered_blocks(
    rows: DataFrame, order: Sequence[str], rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Add a `position` that increases with `order`, and a `block` ID for up to `rows_per_block` consecutive rows.

    Blocks sorted by the same task share a `section` ID.

    Rows that tie in `order` must be exact duplicates. Ties are broken by source partition ID to limit skew.
    The sort samples its input, so the numbering may differ between evaluations: checkpoint the result
    if it is read twice.
    """
    sorted_df = (
        rows.withColumn("_task", spark_partition_id())
        .orderBy(*order, "_task")
        .drop("_task")
    )
    indexed_df = sorted_df.withColumn("position", monotonically_increasing_id())
    blocks_df = indexed_df.withColumn("block", floor(col("position") / rows_per_block))
    return blocks_df.withColumn(
        "section", floor((col("block") + 1) * rows_per_block / _POSITIONS_PER_TASK)
    )


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    value: str,
    *,
    keys: Sequence[str] = (),
    order: Sequence[str],
    block: Column,
    section: Column | None = None,
) -> DataFrame:
    """Add the running `F.sum`, `F.max` or `F.min` of `value`, up to and including each row.

    `rows` is read twice, so checkpoint it if it is expensive to compute.
    """
    level_exprs = (
        {"_block": block} if section is None else {"_section": section, "_block": block}
    )

    def accumulate(
        df: DataFrame, levels: list[str], order_cols: Sequence[str], frame_end: int
    ) -> DataFrame:
        """Add `_running`, seeding each finest-level partition with a row holding the aggregate of earlier ones."""
        seeded_df = df.withColumn("_is_own", lit(True))
        if levels:
            totals_df = df.groupBy(*keys, *levels).agg(aggregate(value).alias(value))
            preceding_df = accumulate(totals_df, levels[:-1], levels[-1:], -1)
            carryover_df = preceding_df.drop(value).withColumnRenamed("_running", value)
            seeded_df = seeded_df.unionByName(carryover_df, allowMissingColumns=True)
        window = Window.partitionBy(*keys, *levels).orderBy("_is_own", *order_cols)
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return (
            seeded_df.withColumn("_running", aggregate(value).over(frame))
            .filter("_is_own")
            .drop("_is_own")
        )

    return (
        accumulate(rows.withColumns(level_exprs), list(level_exprs), order, 0)
        .withColumnRenamed("_running", name)
        .drop(*level_exprs)
    )


def filter_with_previous_row(
    rows: DataFrame,
    condition: Column,
    *,
    order: Sequence[str],
    block: Column,
    section: Column | None = None,
) -> DataFrame:
    """Filter by `condition`, which can reference the preceding row in `order` as the struct column `previous`.

    The result includes `previous`. The first row overall has no predecessor and is always excluded. Within a
    block, `previous` is a plain lag. The boundary rows of the blocks are then shuffled together to pair each
    block's first row with the last row of the preceding block; likewise for sections. `rows` is read only once.
    """
    row_struct = struct(*rows.columns)
    previous = col("previous")
    is_last = col("_is_last")
    is_boundary = previous.isNull() | is_last

    def build_window_columns(*partition_cols: Column) -> tuple[Column, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return lag(row_struct).over(window), lead(lit(True)).over(window).isNull()

    lagged_df = rows.withColumns(
        dict(zip(["previous", "_is_last"], build_window_columns(block)))
    )
    for level in [[]] if section is None else [[section], []]:
        previous_in_level, is_last_in_level = build_window_columns(
            *level, when(~is_boundary, block)
        )
        updates = {
            "previous": coalesce(previous, previous_in_level),
            "_is_last": is_last & is_last_in_level,
        }
        lagged_df = lagged_df.filter(is_boundary | condition).withColumns(updates)
    return lagged_df.filter(previous.isNotNull() & condition).drop("_is_last")


def same_as_previous(*columns: str) -> Column:
    """Build a null-safe condition for `filter_with_previous_row` that `columns` match the previous row."""
    return struct(*columns) == struct(
        *(col("previous")[name].alias(name) for name in columns)
    )


def with_session(
    intervals_df: DataFrame,
    keys: Sequence[str | Column],
    start: Column,
    end: Column,
    gap: int,
) -> DataFrame:
    """Sessionize intervals per key, adding a `session` number shared by intervals chained at most `gap` apart.

    `start` and `end` are an interval's integer bounds. All intervals of a key are processed in one task, so callers
    should pre-aggregate rows that must share a session, such as the calls in one time bucket of length `gap`.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "_opens", coalesce(start - max_previous_end > gap, lit(True))
    )
    return flagged_df.withColumn("session", count_if("_opens").over(window)).drop(
        "_opens"
    )
