"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "callblotter",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Configure the master, memory and cores through spark-submit or `conf`."""
    return SparkSession.builder.config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    ).getOrCreate()
