"""Shared storage for intermediate results that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from callblotter.sources.filesystem import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="callblotter-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for a run with no configured path of its own."""
    return f"{get_shared_folder(spark)}/callblotter/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete it on exit. Results must not depend on its contents."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        Location(spark, path).remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def trigger_spark_cleanup(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark drops the broadcasts and shuffle files of finished jobs.

    Spark's cleanup relies on garbage collection, which it otherwise requests only every 30 minutes.
    """
    spark._jvm.System.gc()
