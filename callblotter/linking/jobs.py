"""Record linkage job entry points. Each takes a SparkSession and a data directory containing `service_calls`."""

from pyspark.sql import DataFrame, SparkSession

from callblotter.functions.times import MINUTE
from callblotter.linking import incidents, sites, spellings
from callblotter.sources.tables import read_table


def cluster_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map crime type spelling variants to a canonical spelling, so that counts per type are meaningful."""
    return spellings.cluster_spellings(read_table(spark, data_dir, "service_calls"))


def group_place_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses that share landmark names into sites, so that a place with several entrances counts once."""
    return sites.assign_address_sites(read_table(spark, data_dir, "service_calls"))


def link_calls_into_incidents(
    spark: SparkSession, data_dir: str, within_minutes: int = 30
) -> DataFrame:
    """Link calls about the same event, so that incidents can be counted instead of calls."""
    return incidents.assign_incidents(
        read_table(spark, data_dir, "service_calls"), within_minutes * MINUTE
    )
