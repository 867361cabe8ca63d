"""Versioned Parquet tables with atomic writes and support for idempotent retries.

Spark's `overwrite` deletes the old rows before the new ones exist, and its `append` duplicates rows on a
retry. Here every write goes to a new subdirectory (a part), named after the version range it covers, which is
committed once Spark writes `_SUCCESS`. So `v7-7-<id>` appends to the table, and `v0-8-<id>` supersedes all earlier parts.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit
from pyspark.sql.types import StructType

from callblotter.plans.workspace import new_scratch_path
from callblotter.sources.filesystem import Location

Merge = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


class _Part(NamedTuple):
    first: int
    last: int
    path: str


@dataclass
class VersionedTable:
    """A single-writer, merge-on-read Parquet table.

    A write may specify its `version`, such as a micro-batch ID, which makes retrying it idempotent.

    Attributes:
        schema: The table schema. Required to read the table before its first write.
        merge: Merges the rows of any sequence of consecutive writes, for example by summing counts or keeping
            the latest row per key. Each individual write must already be merged. The cost of an upsert
            therefore depends only on its own rows.
        sort_by: Columns by which each file is sorted, to enable data skipping when filtering on them.
        max_parts: The number of parts above which the newer ones are compacted into one.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    merge: Merge | None = None
    sort_by: Sequence[str] = ()
    max_parts: int = 30
    _made_here: set[_Part] = field(default_factory=set, init=False, repr=False)

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first write."""
        return max((part.last for part in self._parts()), default=-1)

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the table, optionally semi-joined with `matching` on all of that DataFrame's columns.

        `where` is a predicate on the key columns, applied to the scan before merging.
        """
        return self._fold(self._parts(), matching, where)

    def last_written(self) -> DataFrame:
        """Return the rows written by the last `add` or `replace`."""
        oldest_first = sorted(
            self._complete(), key=lambda part: (part.last, part.first)
        )
        return self._scan([part.path for part in oldest_first[-1:]])

    def set_aside_superseded(self) -> None:
        """Move superseded parts to `_superseded`, which Parquet readers ignore."""
        for part in set(self._complete()).difference(self._parts()):
            Location(self.spark, f"{self.path}/_superseded").make_folder()
            Location(self.spark, part.path).rename(
                f"{self.path}/_superseded/{part.path.rpartition('/')[2]}"
            )

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows, to be merged with the existing ones on read."""
        if (write_version := self._unwritten(version)) is not None:
            self._write(df, write_version, write_version)
        if len(parts := self._parts()) > self.max_parts:
            self._compact(parts)

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        if (write_version := self._unwritten(version)) is not None:
            self._write(df, 0, write_version, partition_by)

    def _unwritten(self, version: int | None) -> int | None:
        """Return the version to write, or None if this is a retry of the last write."""
        latest_version = self.version
        if version is None:
            return latest_version + 1
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version}, so version {version} is from another history."
            )
        return None if version == latest_version else version

    def _complete(self) -> list[_Part]:
        committed_parts = []
        for marker in Location(self.spark, self.path).find("v[0-9]*-*-*/_SUCCESS"):
            name = marker.split("/")[-2]
            first, last, _ = name.removeprefix("v").split("-")
            committed_parts.append(_Part(int(first), int(last), f"{self.path}/{name}"))
        return committed_parts

    def _parts(self) -> list[_Part]:
        """Return the table's active parts, oldest first."""
        active_parts: list[_Part] = []
        for part in sorted(self._complete(), key=lambda part: (part.first, -part.last)):
            if not active_parts or part.first > active_parts[-1].last:
                active_parts.append(part)
        return active_parts

    def _fold(
        self,
        parts: list[_Part],
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        df = self._scan([part.path for part in parts])
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(df.columns)
        return (
            self.merge(df).select(df.columns) if self.merge and len(parts) > 1 else df
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if self.schema is None:
            if not paths:
                raise FileNotFoundError(f"No table has been written to {self.path}.")
            return self.spark.read.parquet(*paths)
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        if not paths:
            return (
                self.spark.range(1)
                .select(inline(array(lit(None).cast(schema.toNullable()))))
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)

    def _compact(self, parts: list[_Part]) -> None:
        """Compact parts, skipping leading ones larger than all later parts combined to limit write amplification."""
        sizes = [Location(self.spark, part.path).total_bytes() for part in parts]
        start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            -2,
        )
        self._write(
            self._fold(parts[start:]).hint("rebalance"),
            parts[start].first,
            parts[-1].last,
        )

    def _write(
        self, df: DataFrame, first: int, last: int, partition_by: Sequence[str] = ()
    ) -> None:
        stale_parts = self._made_here.difference(self._parts())
        part = _Part(
            first, last, f"{self.path}/v{first}-{last}-{uuid.uuid4().hex[:12]}"
        )
        writer = (
            df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
        ).write.partitionBy(*partition_by)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(part.path)
        _log.info("Wrote %s.", part.path)
        # A long-running writer deletes its own stale parts. Parts that were active until this write
        # are retained for in-flight readers, and parts from earlier runs are never deleted.
        for stale_part in stale_parts:
            Location(self.spark, stale_part.path).remove()
        self._made_here = (self._made_here - stale_parts) | {part}


def overwrite_table(
    df: DataFrame, base_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite table `name` with `df` under `base_dir`, or a new scratch directory, and read it back.

    Afterwards the glob `name/v*` matches only these rows, for any Parquet reader.
    """
    spark = df.sparkSession
    table = VersionedTable(
        spark, f"{base_dir or new_scratch_path(spark, name)}/{name}", df.schema
    )
    table.replace(
        df.hint("rebalance", *partition_by) if partition_by else df,
        partition_by=partition_by,
    )
    table.set_aside_superseded()
    return table.read()
