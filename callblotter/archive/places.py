"""Call analytics by location: top addresses, rollups and co-occurring crime types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from callblotter.functions.conditions import is_non_empty
from callblotter.functions.times import utc_day
from callblotter.operators.codec import filter_timed_calls
from callblotter.operators.joins import join_group_summary
from callblotter.operators.ranking import top_per_group
from callblotter.plans.sizing import broadcast_if_small
from callblotter.plans.workspace import checkpoint
from callblotter.schemas import ARREST, CRIME_TYPE

_LOCATION_LEVELS = ("state", "city", "address_type")

# The approximate count has a 5% standard error, so after scaling by this factor it rarely exceeds the true count.
_ESTIMATE_SAFETY_FACTOR = 0.8


def get_top_addresses(calls: DataFrame, size: int) -> DataFrame:
    """Return each city's top `size` addresses by call count, with arrest counts and most frequent crime type."""
    type_counts = (
        calls.filter(is_non_empty("address"))
        .groupBy("state", "city", "address", CRIME_TYPE)
        .agg(*_call_and_arrest_counts())
    )
    top_type = F.min(
        when(
            col(CRIME_TYPE).isNotNull(),
            struct((-col("calls")).alias("negated_calls"), CRIME_TYPE),
        )
    )
    address_stats = type_counts.groupBy("state", "city", "address").agg(
        F.sum("calls").alias("calls"),
        F.sum("arrests").alias("arrests"),
        top_type[CRIME_TYPE].alias("main_type"),
        zeroifnull(-top_type["negated_calls"]).alias("main_type_calls"),
    )
    top_addresses = top_per_group(
        address_stats, ["state", "city"], [desc("calls"), "address"], size, "city_rank"
    )
    return top_addresses.select(
        "state",
        "city",
        "city_rank",
        "address",
        "calls",
        "arrests",
        "main_type",
        "main_type_calls",
    )


def compute_location_totals(calls: DataFrame) -> DataFrame:
    """Roll up call count, distinct addresses and arrest share at each `depth` of state, city and address type.

    Calls are pre-aggregated to one row per address because the rollup replicates its input for each level.
    """
    address_counts = calls.groupBy(*_LOCATION_LEVELS, "address").agg(
        *_call_and_arrest_counts()
    )
    totals = address_counts.rollup(*_LOCATION_LEVELS).agg(
        (len(_LOCATION_LEVELS) - bit_count(grouping_id())).alias("depth"),
        F.sum("calls").alias("calls"),
        count_distinct("address").alias("addresses"),
        (F.sum("arrests") / F.sum("calls")).alias("arrest_share"),
    )
    return totals.select(
        "depth", *_LOCATION_LEVELS, "calls", "addresses", "arrest_share"
    )


def find_frequent_type_pairs(
    calls: DataFrame, min_baskets: int, one_in: int
) -> DataFrame:
    """Find crime type pairs that co-occur in at least `min_baskets` baskets and at least 1/`one_in` of all baskets.

    A basket is the set of types at one address on one day. As in Apriori, types below the minimum support
    are pruned first. This limits a basket to about `one_in` times the mean basket size, regardless of how
    many type spellings a hot address has. Pruning only needs a lower bound on the basket count, so baskets
    are built and counted exactly in one shuffle, and rebuilt only if the estimated bound was too high.
    Rows are then grouped by type and basket suffix (the types after it), so identical suffixes are exploded
    once and the work for a large basket is distributed across tasks.
    """

    def meets_min_support(basket_count: int) -> Column:
        return (col("baskets") >= min_baskets) & (
            col("baskets") * one_in >= basket_count
        )

    items = checkpoint(
        filter_timed_calls(calls.filter(is_non_empty("address")), CRIME_TYPE)
        .select(
            "address",
            utc_day("event_time").alias("call_day"),
            col(CRIME_TYPE).alias("type"),
        )
        .distinct()
    )
    estimated_baskets = _low_basket_estimate(items)
    frequent_types, baskets = _build_baskets(
        items, meets_min_support(estimated_baskets)
    )
    total_baskets = baskets.count()
    if total_baskets < estimated_baskets:
        frequent_types, baskets = _build_baskets(
            items, meets_min_support(total_baskets)
        )
    suffix_counts = (
        baskets.filter(F.size("ids") > 1)
        .select(
            "ids",
            posexplode(F.slice("ids", 1, F.size("ids") - 1)).alias("index", "id_a"),
        )
        .groupBy(
            "id_a", F.slice("ids", col("index") + 2, F.size("ids")).alias("remainder")
        )
        .count()
    )
    pairs = checkpoint(
        suffix_counts.select("id_a", explode("remainder").alias("id_b"), "count")
        .groupBy("id_a", "id_b")
        .agg(F.sum("count").alias("baskets"))
        .filter(meets_min_support(total_baskets))
    )
    for side in "ab":
        pairs = join_group_summary(
            pairs,
            frequent_types.toDF(f"type_{side}", f"baskets_{side}", f"id_{side}"),
            [f"id_{side}"],
        )
    lift = col("baskets") / col("baskets_a") * total_baskets / col("baskets_b")
    return pairs.select(
        "type_a", "type_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _low_basket_estimate(items: DataFrame) -> int:
    estimate = items.agg(
        approx_count_distinct(xxhash64("address", "call_day"))
    ).first()[0]
    return int(estimate * _ESTIMATE_SAFETY_FACTOR)


def _build_baskets(
    items: DataFrame, support_filter: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent types, each with an `id` assigned in name order, and every basket's sorted `ids`.

    Baskets with no frequent type are retained as empty arrays. The support threshold scales with the data,
    which bounds the number of frequent types and allows them to be broadcast.
    """
    type_counts = (
        items.groupBy("type").agg(count("*").alias("baskets")).filter(support_filter)
    )
    frequent_types = broadcast_if_small(
        checkpoint(
            type_counts.orderBy("type").withColumn("id", monotonically_increasing_id())
        )
    )
    baskets = (
        join_group_summary(items, frequent_types.select("type", "id"), ["type"], "left")
        .groupBy("address", "call_day")
        .agg(sort_array(collect_list("id")).alias("ids"))
    )
    return frequent_types, checkpoint(baskets.select("ids"))


def _call_and_arrest_counts() -> list[Column]:
    return [
        count("*").alias("calls"),
        count_if(col("disposition") == ARREST).alias("arrests"),
    ]
