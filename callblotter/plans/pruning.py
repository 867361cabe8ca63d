"""Pushdown predicates that prune the scan of a large, sorted table to the ranges a small batch can match."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

MAX_ZONES = 256


def in_any_zone(zones_df: DataFrame, predicate: Callable[..., Column]) -> Column:
    """Build a filter that ORs `predicate` over the rows of `zones_df`, passing each row's values as literals.

    Unlike a join, the filter is pushed down to the Parquet scan. It is only a prefilter for the exact join, so
    above `MAX_ZONES` zones, where little could be pruned, it falls back to a literal true.
    """
    zones = zones_df.limit(MAX_ZONES + 1).collect()
    return (
        _balanced_or([predicate(*zone) for zone in zones])
        if len(zones) <= MAX_ZONES
        else lit(True)
    )


def near_values(df: DataFrame, column: str, zone: Column) -> Column:
    """Build a filter covering all values of `column` in `df`, using their min/max range within each `zone`."""
    ranges_df = (
        df.groupBy(zone.alias("_zone")).agg(F.min(column), F.max(column)).drop("_zone")
    )
    return in_any_zone(ranges_df, col(column).between)


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree, since a long chain would overflow the optimizer's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
