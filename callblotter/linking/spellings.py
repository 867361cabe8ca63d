"""Cluster spelling variants of manually entered crime types."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    regexp_replace,
    struct,
    translate,
    trim,
)

from callblotter.operators.components import with_component
from callblotter.operators.joins import join_group_summary
from callblotter.operators.near_texts import find_one_edit_edges
from callblotter.plans.workspace import checkpoint
from callblotter.schemas import CRIME_TYPE

# Shorter values are mostly numeric codes, where a one-character difference means a different type, not a typo.
MIN_TYPO_LENGTH = 5


def normalise_text(text: Column) -> Column:
    """Lowercase ASCII letters, collapse whitespace to single spaces and trim."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return trim(regexp_replace(lowered, r"[ \t\r\n]+", " "))


def cluster_spellings(calls: DataFrame) -> DataFrame:
    """Map each spelling to the most frequent one transitively linked by equal normalised forms or single edits."""
    spellings = checkpoint(
        calls.filter(col(CRIME_TYPE).isNotNull())
        .groupBy(CRIME_TYPE)
        .agg(count("*").alias("calls"))
        .withColumn("form", normalise_text(col(CRIME_TYPE)))
    )
    typo_edges = find_one_edit_edges(
        spellings.select("form").filter(length("form") >= MIN_TYPO_LENGTH).distinct()
    )
    clustered = with_component(spellings, "form", typo_edges)
    cluster_summary = clustered.groupBy("component").agg(
        F.min(struct(-col("calls"), CRIME_TYPE))[CRIME_TYPE].alias("main_spelling"),
        F.sum("calls").alias("group_calls"),
    )
    return join_group_summary(clustered, cluster_summary, ["component"]).drop(
        "form", "component"
    )
