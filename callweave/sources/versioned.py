"""Versioned Parquet tables with exactly-once appends and upserts.

Each write goes to a new folder named after a caller-supplied version (a snapshot day, a delivery,
a micro-batch) and is committed by a completion marker written last. Readers ignore uncommitted folders
and writers skip committed versions, so a job can safely be rerun after stopping at any point.
Existing files are never overwritten or deleted.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from callweave.sources import folders

_WHOLE, _CHANGES = "whole", "changes"


class _Write(NamedTuple):
    version: str
    kind: str
    path: str

    @property
    def level(self) -> float:
        """The compaction level. A commit supersedes all lower-level commits immediately preceding it."""
        return (
            math.inf
            if self.kind == _WHOLE
            else int(self.kind.removeprefix(_CHANGES) or 0)
        )


@dataclass(frozen=True)
class VersionedTable:
    """A table with lexicographically ordered versions.

    With a ``key``, added rows are upserted: the latest value is used for each column, unless ``folds`` maps
    it to an aggregate that combines the old and new values. Once a level has ``max_parts`` parts, the next
    write compacts them into one part at the next level. Reads therefore scan few parts, and write
    amplification is limited to one rewrite of each row per level.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    folds: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    max_parts: int = 64

    def versions(self) -> list[str]:
        """Return the committed versions, oldest first."""
        return [commit.version for commit in self._writes()]

    def superseded(self) -> list[str]:
        """Return folders the owner can delete: those not needed for current reads or a retry of the latest write."""
        commits = self._writes()
        required = (
            [*self._parts(before=commits[-1].version), commits[-1]] if commits else []
        )
        return [commit.path for commit in commits if commit not in required]

    def read(
        self,
        before: str | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state immediately prior to version ``before``.

        ``narrow`` filters rows by key before the parts are merged, so excluded rows are not shuffled.
        """
        parts = self._parts(before)
        rows = narrow(self._scan(*parts)) if narrow and parts else self._scan(*parts)
        return (self._latest(rows) if len(parts) > 1 else rows).drop("_version")

    def added_by(self, version: str) -> DataFrame:
        """Return the rows added by a committed version, or all of its rows if it replaced the table."""
        (commit,) = [commit for commit in self._writes() if commit.version == version]
        return self._scan(commit).filter(col("_version") == version).drop("_version")

    def add(self, rows: DataFrame, version: str) -> None:
        """Append ``rows``, or upsert them if the table has a key. No-op if ``version`` is already committed."""
        parts, rows, level = self._parts(), self._stamp(rows, version), 0
        while sum(part.level == level for part in parts) >= self.max_parts:
            level += 1
        if level:
            rows = self._latest(
                self._scan(*(part for part in parts if part.level < level)).unionByName(
                    rows
                )
            )
        self._write(rows, version, f"{_CHANGES}{level or ''}")

    def replace(self, rows: DataFrame, version: str) -> None:
        """Replace the table's contents with ``rows``. No-op if ``version`` is already committed."""
        self._write(self._stamp(rows, version), version, _WHOLE)

    def _stamp(self, rows: DataFrame, version: str) -> DataFrame:
        columns = [
            col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(self.schema)
        ]
        return rows.select(*columns, lit(version).alias("_version"))

    def _write(self, rows: DataFrame, version: str, kind: str) -> None:
        committed = self.versions()
        if version in committed:
            return
        if committed and version < committed[-1]:
            raise ValueError(
                f"{self.path}: version {version} is older than the stored version {committed[-1]}"
            )
        folder = f"{self.path}/v{quote(version, safe='')}.{kind}.{uuid4().hex}"
        rows.write.parquet(folder)
        folders.mark_finished(self.spark, folder)

    def _writes(self) -> list[_Write]:
        commits = {}
        for name in folders.list_completed_subfolders(self.spark, self.path):
            version, kind, _ = name.removeprefix("v").rsplit(".", 2)
            commits[version] = _Write(unquote(version), kind, f"{self.path}/{name}")
        return sorted(commits.values())

    def _parts(self, before: str | None = None) -> list[_Write]:
        """Return the commits not superseded by a later compaction or full replacement."""
        parts: list[_Write] = []
        for commit in self._writes():
            if before is None or commit.version < before:
                parts = [
                    part
                    for part in parts
                    if part.level >= commit.level and commit.kind != _WHOLE
                ] + [commit]
        return parts

    def _scan(self, *commits: _Write) -> DataFrame:
        rows = self.spark.read.schema(f"{self.schema}, _version string").parquet(
            *(commit.path for commit in commits)
        )
        # limit(0) tells the optimizer that the table is empty, which it must know to eliminate joins against it.
        return rows if commits else rows.limit(0)

    def _latest(self, rows: DataFrame) -> DataFrame:
        if not self.key:
            return rows
        value_cols = [name for name in rows.columns if name not in self.key]
        aggs = (
            self.folds[name](name) if name in self.folds else max_by(name, "_version")
            for name in value_cols
        )
        return (
            rows.groupBy(*self.key)
            .agg(*aggs)
            .toDF(*self.key, *value_cols)
            .select(*rows.columns)
        )
