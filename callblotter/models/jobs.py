"""Entry points for the model jobs. Each takes a Spark session and a data directory containing `service_calls`.

Model artifacts are written under `output_dir`, overwriting those of earlier runs, or to a new directory if unset.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callblotter.functions.times import as_utc
from callblotter.models import forecast, outcome, rhythms
from callblotter.operators.codec import filter_timed_calls
from callblotter.schemas import CRIME_TYPE
from callblotter.sources.tables import read_table
from callblotter.sources.versioned import overwrite_table


def predict_call_outcome(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_before: datetime | str = "2024-07-01",
) -> DataFrame:
    """Train on calls before `learn_before`, save the model as `outcome_rules` and score the remaining calls."""
    calls = filter_timed_calls(
        read_table(spark, data_dir, "service_calls"), CRIME_TYPE, "disposition"
    )
    is_training = col("event_time") < lit(as_utc(learn_before))
    rules = overwrite_table(
        outcome.train_rules(calls.filter(is_training)), output_dir, "outcome_rules"
    )
    scored = outcome.apply_rules(calls.filter(~is_training), rules)
    return scored.select(
        "crime_id", "event_time", CRIME_TYPE, "disposition", "predicted", "confidence"
    )


def forecast_hourly_calls(
    spark: SparkSession,
    data_dir: str,
    start: datetime | str = "2024-08-01",
    min_percent: float = 1,
) -> DataFrame:
    """Forecast a week of hourly call counts for each common crime type, alongside the actual counts."""
    return forecast.forecast_next_week(
        read_table(spark, data_dir, "service_calls"), as_utc(start), min_percent
    )


def cluster_addresses_by_hour(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 4,
    min_calls: int = 10,
) -> DataFrame:
    """Cluster addresses by hourly call profile for patrol planning, and save the cluster centroids."""
    profiles = rhythms.build_hourly_profiles(
        read_table(spark, data_dir, "service_calls"), min_calls
    )
    clustered = rhythms.with_cluster(profiles, clusters)
    overwrite_table(
        rhythms.compute_cluster_centroids(clustered), output_dir, "cluster_centres"
    )
    return clustered.select("address", "calls", "peak_hour", "cluster_id")
