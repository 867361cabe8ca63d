"""Joins that keep partitions balanced when join keys are skewed."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    create_map,
    explode,
    inline_outer,
    lit,
    pmod,
    sequence,
    struct,
    try_element_at,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from callblotter.plans.sizing import BROADCAST_LIMIT_BYTES, measure_size_bytes

NUM_SALTS = 64
LITERAL_MAP_LIMIT_BYTES = 4096


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Left join a batch or streaming DataFrame to a static lookup table. Null keys never match.

    The lookup's size is measured first. If it fits within `broadcast_limit`, it is broadcast and `df` is not
    shuffled. Otherwise each key is salted across `salts` tasks, since adaptive query execution does not apply
    to stateful streams. Salting replicates the lookup `salts` times, so use one salt if there can be no hot
    keys. The salt is a hash of the row, so partitioning is deterministic across task retries.

    A stream rereads and rebroadcasts its lookup for every micro-batch, so a small all-string lookup is
    inlined as a map literal instead.
    """
    size = measure_size_bytes(lookup)
    if (
        df.isStreaming
        and size <= min(LITERAL_MAP_LIMIT_BYTES, broadcast_limit)
        and _is_string_lookup(df, lookup, keys)
    ):
        return _join_literal_map(df, lookup, *keys)
    if size <= broadcast_limit:
        return df.join(broadcast(lookup), list(keys), "left")
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], "left").drop(
        "_salt"
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-group `summary` to the rows of each group, using null-safe key equality.

    This replaces a window over the group, which would send all rows with a hot key to one task.
    Adaptive query execution splits a skewed join, but only if both sides come directly from a shuffle. The
    null-safe condition ensures this by preventing the join from reusing the summary's partitioning.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(summary.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _is_string_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> bool:
    dtypes = {dtype for _, dtype in df.select(*keys).dtypes + lookup.dtypes}
    return len(keys) == 1 < len(lookup.columns) and dtypes == {"string"}


def _join_literal_map(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join using a map literal. Strings are collected as bytes to preserve invalid UTF-8 exactly."""
    value_schema = lookup.drop(key).schema.toNullable()
    rows_by_key = defaultdict(list)
    for raw_key, *fields in lookup.select(
        [col(name).cast("binary") for name in (key, *value_schema.names)]
    ).collect():
        if raw_key is not None:
            rows_by_key[bytes(raw_key)].append(
                struct(*(lit(field).cast("string") for field in fields))
            )
    lookup_map = create_map(
        [
            expr
            for raw_key, rows in rows_by_key.items()
            for expr in (lit(raw_key), array(rows))
        ]
    )
    matches = try_element_at(
        lookup_map.cast(MapType(StringType(), ArrayType(value_schema))), col(key)
    )
    return df.select(key, *df.drop(key).columns, inline_outer(matches))
