import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from callblotter.operators.ordered import (
    assign_ordered_blocks,
    same_as_previous,
    filter_with_previous_row,
    with_running_aggregate,
    with_session,
)
from tests import plain
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_df

RNG = random.Random(11)
ROWS = [
    (key, step, RNG.choice([None, 1, 2, 3]))
    for key, count in [(None, 9), ("hot", 120), ("single", 1)]
    for step in sorted(RNG.sample(range(-200, 200), count))
]


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, "key string, step int, value int").repartition(3)


def test_blocks_preserve_sort_order_and_split_hot_key(rows):
    indexed_rows = sorted(
        collect_rows(assign_ordered_blocks(rows, ["key", "step"], rows_per_block=10)),
        key=lambda row: row[3],
    )
    block_ids = [row[4] for row in indexed_rows]
    assert [row[:3] for row in indexed_rows] == ROWS
    assert block_ids == sorted(block_ids)
    assert max(map(block_ids.count, block_ids)) <= 10


def test_duplicate_rows_are_distributed_across_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    duplicates_df = spark.range(0, 8000, numPartitions=8).select(
        (col("id") % 1).alias("value")
    )
    partition_sizes = collect_rows(
        assign_ordered_blocks(duplicates_df, ["value"], rows_per_block=2**33)
        .groupBy("block")
        .count()
        .select("count")
    )
    assert max(partition_sizes) <= (2000,)


@pytest.mark.parametrize("rows_per_block", [1, 2, 7, 1000])
@pytest.mark.parametrize("section", [None, "section", "block DIV 3"])
def test_detects_value_changes_across_blocks_and_partitions(
    rows, session_settings, rows_per_block, section
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    changes_df = filter_with_previous_row(
        assign_ordered_blocks(rows, ["key", "step"], rows_per_block),
        same_as_previous("key") & ~same_as_previous("value"),
        order=["position"],
        block=col("block"),
        section=section and expr(section),
    )
    assert_same_rows(
        changes_df.select("key", "step", "previous.step"),
        [
            (curr[0], curr[1], prev[1])
            for prev, curr in itertools.pairwise(ROWS)
            if prev[0] == curr[0] and prev[2] != curr[2]
        ],
    )


@pytest.mark.parametrize("aggregate, fold", [(F.sum, sum), (F.max, max), (F.min, min)])
@pytest.mark.parametrize("section", [None, "floor(step / 50)"])
def test_running_aggregates_include_preceding_blocks(rows, aggregate, fold, section):
    def compute_expected(key: str | None, step: int) -> int | None:
        values = [
            row[2]
            for row in ROWS
            if row[0] == key and row[1] <= step and row[2] is not None
        ]
        return fold(values) if values else None

    partitioning = {
        "block": floor(col("step") / 10),
        "section": section and expr(section),
    }
    running_df = with_running_aggregate(
        rows,
        "running",
        aggregate,
        "value",
        keys=["key"],
        order=["step"],
        **partitioning
    )
    assert_same_rows(
        running_df,
        [(key, step, value, compute_expected(key, step)) for key, step, value in ROWS],
    )


def test_long_interval_keeps_session_open_past_nested_intervals(spark):
    intervals_df = make_df(
        spark,
        [("a", 0, 50), ("a", 10, 11), ("a", 55, 55), ("a", 61, 62)],
        "key string, low int, high int",
    )
    sessionized_rows = sorted(
        collect_rows(
            with_session(intervals_df, ["key"], col("low"), col("high"), gap=5)
        )
    )
    sessions = plain.group_by(sessionized_rows, lambda row: row[3]).values()
    assert [[row[1] for row in session] for session in sessions] == [[0, 10, 55], [61]]
