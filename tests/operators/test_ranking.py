import re

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, udf

from callblotter.operators import ranking
from callblotter.operators.ranking import greatest_per_key, top_per_group
from tests.comparison import assert_same_rows, final_plan, collect_rows
from tests.samples import make_df


def test_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(1000).withColumn("parity", col("id") % 2)
    top_df = top_per_group(df, ["parity"], [desc("id")], 2, "rank")
    assert_same_rows(top_df, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])
    assert re.search(r"WindowGroupLimit .*Partial", final_plan(top_df))


def test_greatest_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        [
            ("a", "z", 1),
            ("a", None, 2),
            ("b", "x", None),
            ("b", "y", None),
            (None, "n", 0),
        ],
        "key string, note string, version int",
    )
    assert_same_rows(
        greatest_per_key(df, ["key"], ["version"]),
        [("a", None, 2), ("b", "y", None), (None, "n", 0)],
    )


def test_large_input_is_repartitioned_before_sorting(spark):
    df = spark.range(0, 300_000, numPartitions=1).selectExpr(
        "id % 5000 AS key", "id AS version"
    )
    result_df = greatest_per_key(df, ["key"], ["version"])
    assert_same_rows(result_df, [(key, 295_000 + key) for key in range(5000)])
    assert "Sort" not in final_plan(result_df).partition("Exchange")[2]


@pytest.mark.parametrize(
    "key, version",
    [
        ("id % 5000", "id"),
        ("IF(id % 2 = 0, NULL, id)", "id"),
        ("IF(id % 2 = 0, 0, id)", "id % 2"),
    ],
    ids=["even keys", "a frequent null key", "copies of one row"],
)
def test_sort_partitions_are_balanced(spark, monkeypatch, key, version):
    df = spark.range(0, 20_000, numPartitions=20).selectExpr(
        f"{key} AS key", f"{version} AS version"
    )
    original_greatest = ranking._greatest
    partition_sizes = []

    def record_partition_sizes(partitioned_df, *args):
        partition_sizes.extend(
            size
            for _, size in collect_rows(
                partitioned_df.groupBy(spark_partition_id()).count()
            )
        )
        return original_greatest(partitioned_df, *args)

    monkeypatch.setattr(ranking, "ROWS_PER_SORT", 1000)
    monkeypatch.setattr(ranking, "_greatest", record_partition_sizes)
    assert_same_rows(
        greatest_per_key(df, ["key"], ["version"]),
        collect_rows(df.groupBy("key").max("version")),
    )
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 3000


@pytest.mark.parametrize(
    "known, passes",
    [({}, 1), ({"total_if_even": 600}, 0)],
    ids=["unknown size", "known size"],
)
def test_partition_sizing_scans_input_at_most_once(spark, monkeypatch, known, passes):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def record_read(_id):
        rows_read.add(1)
        return True

    monkeypatch.setattr(ranking, "ROWS_PER_SORT", 50)
    df = spark.range(600).filter(record_read("id")).selectExpr("id % 200 AS key", "id")
    result_df = greatest_per_key(df, ["key"], **known)
    assert rows_read.value == passes * 600
    assert_same_rows(result_df, [(key, 400 + key) for key in range(200)])
    assert result_df.rdd.getNumPartitions() >= 12


@pytest.mark.parametrize(
    "key, is_spread", [("id", False), ("IF(id % 5 = 0, NULL, id)", True)]
)
def test_detects_hot_key_with_more_partitions_than_buckets(
    spark, monkeypatch, key, is_spread
):
    monkeypatch.setattr(ranking, "ROWS_PER_SORT", 1000)
    monkeypatch.setattr(ranking, "_BUCKETS", 6)
    df = spark.range(20_000).selectExpr(f"{key} AS key", "id")
    result_df = greatest_per_key(df, ["key"])
    assert_same_rows(result_df, collect_rows(df.groupBy("key").max("id")))
    assert ("Union" in final_plan(result_df)) == is_spread


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(
        greatest_per_key(make_df(spark, [], "key string, version int"), ["key"]), []
    )
