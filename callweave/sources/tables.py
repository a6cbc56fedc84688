"""Readers that load the raw tables from Parquet or the catalog and validate their schemas."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from callweave.sources import schemas

CATALOG_PREFIX = "table:"


def read_table(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet path, or from a catalog table given as ``table:db.name``."""
    if source.startswith(CATALOG_PREFIX):
        table = spark.table(source.removeprefix(CATALOG_PREFIX))
        schemas.check_schema(table.schema, schema, source)
        return table.select(*schema.names)
    df = spark.read.parquet(source)
    schemas.check_schema(
        df.schema, schema, source, untyped=_find_mistyped_partition_columns(df, schema)
    )
    return spark.read.schema(schema).parquet(source)


def _find_mistyped_partition_columns(df: DataFrame, schema: StructType) -> list[str]:
    """Return partition columns whose inferred type differs from ``schema``, e.g. ``dt=20171008`` read as an int."""
    expected = {field.name: field.dataType for field in schema}
    mismatched = [
        field.name
        for field in df.schema
        if expected.get(field.name, field.dataType) != field.dataType
    ]
    return [
        name
        for name in mismatched
        if any(f"/{name}=" in file for file in df.inputFiles()[:1])
    ]


def read_snapshot(spark: SparkSession, source: str, dt: str) -> DataFrame:
    """Read one day of the relation table, pruning the partitions or row groups of other days."""
    return read_table(spark, source, schemas.RELATION).filter(col("dt") == dt)


@contextmanager
def in_catalog(*tables: DataFrame) -> Iterator[list[str]]:
    """Register the tables as temp views for the duration of the block and yield their ``table:name`` sources."""
    views = {f"callweave_{uuid4().hex}": table for table in tables}
    try:
        for name, table in views.items():
            table.createTempView(name)
        yield [CATALOG_PREFIX + name for name in views]
    finally:
        for name, table in views.items():
            table.sparkSession.catalog.dropTempView(name)


@dataclass(frozen=True)
class Tables:
    """The five raw tables, stored as ``<folder>/<name>.parquet`` or in the catalog database ``table:db``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path or catalog identifier of the named table."""
        return (
            f"{self.folder}.{name}"
            if self.folder.startswith(CATALOG_PREFIX)
            else f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def relation(self) -> DataFrame:
        """Cumulative daily snapshots of caller-receiver pairs."""
        return read_table(self.spark, self.path("phone_relations"), schemas.RELATION)

    @cached_property
    def accounts(self) -> DataFrame:
        """Account registrations."""
        return read_table(self.spark, self.path("accounts"), schemas.ACCOUNTS)

    @cached_property
    def flagged(self) -> DataFrame:
        """The risk list, one row per listing."""
        return read_table(self.spark, self.path("flagged_phones"), schemas.FLAGGED)

    @cached_property
    def review_lines(self) -> DataFrame:
        """The raw lines of the review file."""
        return read_table(self.spark, self.path("review_lines"), schemas.REVIEW_LINES)

    @cached_property
    def calls(self) -> DataFrame:
        """Individual call records not yet included in a snapshot."""
        return read_table(self.spark, self.path("call_records"), schemas.CALLS)

    def snapshot(self, dt: str) -> DataFrame:
        """Return the relation snapshot for day ``dt``."""
        return self.relation.filter(col("dt") == dt)
