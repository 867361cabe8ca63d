"""Helpers for filter predicates and CASE WHEN expressions."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def all_present(*columns: str) -> Column:
    """Return true if all columns are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def is_non_empty(column: str) -> Column:
    """Return true if the string column is neither null nor empty."""
    return col(column).isNotNull() & (col(column) != "")


def first_matching_case(**cases: Column) -> Column:
    """Return the name of the first true condition, or null if none matches and no `otherwise` is chained."""
    (name, condition), *remaining_cases = cases.items()
    return reduce(
        lambda acc, case: acc.when(case[1], case[0]),
        remaining_cases,
        when(condition, name),
    )
