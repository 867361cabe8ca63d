"""Call outcome prediction.

The model is a table of rules, each mapping a context to its most frequent outcome and that outcome's smoothed
frequency. A call is scored with the rule for its most specific context that has enough training calls. Training
is a single counting pass, and the rules are easy to inspect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, floor, grouping_id, struct

from callblotter.functions.times import utc_hour
from callblotter.operators.joins import join_group_summary, lookup_join
from callblotter.plans.workspace import checkpoint
from callblotter.schemas import CRIME_TYPE

# The context at level n is the first n of these columns; level 0 is the global fallback rule.
CONTEXT_COLUMNS = (CRIME_TYPE, "day_quarter", "agency_id")

# With fewer training calls than this, a more specific context is too noisy to override the crime type's rule.
MIN_CONTEXT_CALLS = 50


def train_rules(calls: DataFrame) -> DataFrame:
    """Train the rules on calls with an `event_time`, a crime type and a disposition."""
    counts = _with_context(calls).groupBy("disposition", *CONTEXT_COLUMNS).count()
    grouping_sets = [
        ["disposition", *CONTEXT_COLUMNS[:level]]
        for level in range(len(CONTEXT_COLUMNS) + 1)
    ]
    outcome_counts = counts.groupingSets(
        grouping_sets, "disposition", *CONTEXT_COLUMNS
    ).agg(
        (len(CONTEXT_COLUMNS) - bit_count(grouping_id())).alias("level"),
        F.sum("count").alias("calls"),
    )
    rules = outcome_counts.groupBy("level", *CONTEXT_COLUMNS).agg(
        F.min(struct(-col("calls"), "disposition"))["disposition"].alias("predicted"),
        ((F.max("calls") + 1) / (F.sum("calls") + 2)).alias("confidence"),
        F.sum("calls").alias("calls"),
    )
    return rules.filter((col("level") <= 1) | (col("calls") >= MIN_CONTEXT_CALLS))


def apply_rules(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the `predicted` outcome and its `confidence` to calls with an `event_time`.

    The rules are resolved for the distinct contexts, so the calls themselves are joined only once.
    """
    prediction = struct("predicted", "confidence")
    context = struct(*CONTEXT_COLUMNS).alias("_context")
    contexts = _with_context(calls).select(*CONTEXT_COLUMNS).distinct()
    best_prediction = rules.filter(col("level") == 0).select(prediction).scalar()
    for level in range(1, len(CONTEXT_COLUMNS) + 1):
        join_keys = CONTEXT_COLUMNS[:level]
        prediction_col = f"verdict_{level}"
        level_rules = rules.filter(col("level") == level).select(
            *join_keys, prediction.alias(prediction_col)
        )
        contexts = join_group_summary(contexts, level_rules, join_keys, "left")
        best_prediction = coalesce(prediction_col, best_prediction)
    resolved = checkpoint(contexts.select(context, best_prediction.alias("_best")))
    scored = lookup_join(
        _with_context(calls).select(*calls.columns, context), resolved, ["_context"]
    )
    return scored.select(*calls.columns, "_best.*")


def _with_context(calls: DataFrame) -> DataFrame:
    return calls.withColumn("day_quarter", floor(utc_hour("event_time") / 6))
