"""Intermediate tables in the cluster's shared checkpoint folder.

Results reused across branches or iterations are materialized as Parquet. This truncates the lineage,
survives executor loss and gives the optimizer accurate size statistics for choosing join strategies.
Each application writes to its own scratch folder, which is deleted on exit.
"""

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from callweave.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[str, str] = {}
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to the local temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's scratch folder."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _scratch_roots:
        root = f"{shared_folder}/callweave-{uuid4().hex}"
        fs, hadoop_path = folders.locate(spark, root)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _scratch_roots[shared_folder] = root
    path = f"{_scratch_roots[shared_folder]}/{purpose}-{uuid4().hex}"
    if (created_paths := _scoped_paths.get()) is not None:
        created_paths.append(path)
    return path


def _remove(spark: SparkSession, made_path: str) -> None:
    fs, hadoop_path = folders.locate(spark, made_path)
    fs.delete(hadoop_path, True)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Required for long-running jobs."""
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            _remove(spark, path)


@dataclass(frozen=True)
class Stored:
    """A scratch table and the metrics collected while writing it."""

    rows: DataFrame
    n_rows: int
    metrics: dict[str, Any]
    _path: str

    def in_session(self, spark: SparkSession) -> "Stored":
        """Return this table bound to another session of the same application."""
        return replace(
            self, rows=spark.read.schema(self.rows.schema).parquet(self._path)
        )

    def discard(self) -> None:
        """Delete the table's files early to free space. Its rows must not be read afterwards."""
        _remove(self.rows.sparkSession, self._path)


def store(rows: DataFrame, **metrics: Column) -> Stored:
    """Materialize ``rows`` as a scratch table, computing the named aggregates in the same pass."""
    return _write(rows, new_path(rows.sparkSession, "table"), metrics)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> Stored:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    path = new_path(spark, "table")
    with scope(spark):
        return _write(compute(), path, {})


def _write(rows: DataFrame, path: str, metrics: dict[str, Column]) -> Stored:
    spark = rows.sparkSession
    observation = Observation()
    aggregates = [aggregate.alias(name) for name, aggregate in metrics.items()]
    rows.observe(observation, count("*").alias("n_rows"), *aggregates).write.parquet(
        path
    )
    observed = dict(observation.get)
    return Stored(
        spark.read.schema(rows.schema).parquet(path),
        observed.pop("n_rows"),
        observed,
        path,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it, avoiding recomputation."""
    return store(rows).rows


def read_scratch_tables(tables: Sequence[Stored]) -> DataFrame:
    """Read multiple scratch tables with the same schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table._path for table in tables)
    )
