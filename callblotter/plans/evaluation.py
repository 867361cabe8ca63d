"""Helpers that avoid recomputing expensive expressions and DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    The optimizer inlines a projected expression into every filter on it, which would parse the same
    text several times. It does not inline a generator's output, and still pushes other predicates past it.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(fields)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
