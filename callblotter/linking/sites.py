"""Group addresses that share landmark names into sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from callblotter.functions.conditions import is_non_empty
from callblotter.operators.components import with_component
from callblotter.operators.joins import join_group_summary
from callblotter.plans.workspace import checkpoint


def assign_address_sites(calls: DataFrame) -> DataFrame:
    """Return each address with its `site`: the minimum address transitively linked to it by shared landmark names."""
    pair_counts = checkpoint(
        calls.filter(is_non_empty("address"))
        .groupBy("address", "common_location")
        .count()
    )
    landmark_pairs = pair_counts.filter(is_non_empty("common_location"))
    min_addresses = landmark_pairs.groupBy("common_location").agg(
        F.min("address").alias("anchor")
    )
    edges = join_group_summary(
        landmark_pairs, min_addresses, ["common_location"]
    ).select("address", "anchor")
    addresses = with_component(
        pair_counts.groupBy("address").agg(F.sum("count").alias("calls")),
        "address",
        edges,
    )
    sites = addresses.groupBy("component").agg(
        F.min("address").alias("site"),
        count("*").alias("site_addresses"),
        F.sum("calls").alias("site_calls"),
    )
    return join_group_summary(addresses, sites, ["component"]).drop("component")
