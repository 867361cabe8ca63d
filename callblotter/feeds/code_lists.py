"""Merge versions of the outcome code list into a lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, lit, struct

from callblotter.operators.codec import decode_code_versions
from callblotter.operators.ranking import greatest_per_key
from callblotter.schemas import CODE_FIELDS
from callblotter.sources.versioned import VersionedTable

EDITION_ORDER = ("delivered_at", "file_id")


class MergedCodeLookup:
    """A lookup table with one row per code across all code list versions, so joins never fan out.

    Each code keeps its entry from the latest version that contains it, so upserts are idempotent and
    order-independent. The base list has no delivery time and sorts before all files.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._table = VersionedTable(
            spark,
            f"{base_dir}/merged_codes",
            "disposition_code string, delivered_at timestamp, file_id bigint, description string",
            _get_latest_entries,
        )

    def apply_base(self, codes: DataFrame) -> None:
        """Upsert the base code list, which predates all delivered versions."""
        null_version_columns = {
            "delivered_at": lit(None).cast("timestamp"),
            "file_id": lit(None).cast("bigint"),
        }
        self._upsert(codes.select(*CODE_FIELDS).withColumns(null_version_columns))

    def apply_files(self, files: DataFrame) -> None:
        """Upsert the valid versions. An empty version retires every code, so it is recorded as a null-code entry."""
        self._upsert(
            decode_code_versions(files).select(*EDITION_ORDER, inline_outer("entries"))
        )

    def read(self) -> DataFrame:
        """Return each code with its description and version, flagged `retired` if absent from the latest version."""
        entries = self._table.read()
        version = struct(*EDITION_ORDER)
        latest_version = entries.agg(F.max(version)).scalar()
        return entries.filter(col("disposition_code").isNotNull()).select(
            "disposition_code",
            "description",
            "file_id",
            (version != latest_version).alias("retired"),
        )

    def _upsert(self, entries: DataFrame) -> None:
        deduplicated = entries.groupBy("disposition_code", *EDITION_ORDER).agg(
            F.min("description").alias("description")
        )
        self._table.add(_get_latest_entries(deduplicated))


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return greatest_per_key(entries, ["disposition_code"], EDITION_ORDER)
