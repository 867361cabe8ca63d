import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from callblotter.operators.joins import join_group_summary, lookup_join
from tests.comparison import assert_same_rows, final_plan, collect_rows
from tests.samples import make_df


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have the key `hot`."""
    key = when(col("id") % 2 == 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(0, 20_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize(
    "limit, strategy", [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_limit(spark, limit, strategy):
    df = make_df(spark, [("a", 1), ("b", 2), (None, 3)], "key string, id int")
    lookup_df = make_df(
        spark,
        [("a", "x"), ("a", "x"), (None, "y"), ("c", "z")],
        "key string, name string",
    )
    joined_df = lookup_join(df, lookup_df, ["key"], broadcast_limit=limit)
    assert_same_rows(
        joined_df, [("a", 1, "x"), ("a", 1, "x"), ("b", 2, None), (None, 3, None)]
    )
    assert strategy in final_plan(joined_df)


def test_non_broadcast_lookup_distributes_hot_key_without_aqe(
    spark, session_settings, skewed
):
    session_settings({"spark.sql.adaptive.enabled": False})
    joined_df = lookup_join(
        skewed,
        make_df(spark, [("hot", "x")], "key string, name string"),
        ["key"],
        broadcast_limit=0,
    )
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 5_000


def test_group_summary_join_allows_aqe_skew_optimization(session_settings, skewed):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    assert "skew=true" in final_plan(
        join_group_summary(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_group_summary_join_is_null_safe(spark):
    df = make_df(spark, [(None,), (None,), ("",)], "key string")
    assert_same_rows(
        join_group_summary(df, df.groupBy("key").count(), ["key"]),
        [(None, 2), (None, 2), ("", 1)],
    )
