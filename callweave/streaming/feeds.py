"""Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from callweave.sources import folders
from callweave.sources.schemas import check_schema
from callweave.sources.tables import CATALOG_PREFIX

# Caps the micro-batch size when processing a backlog, which also limits the data a single key can send to one task.
_BYTES_PER_BATCH = 16 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at ``path``, or the catalog table ``table:db.name``, as a stream."""
    if path.startswith(CATALOG_PREFIX):
        table = _build_stream_reader(spark, files_per_batch).table(
            path.removeprefix(CATALOG_PREFIX)
        )
        check_schema(table.schema, schema, path)
        return table.select(*schema.names)
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_to_stream_path(spark, path))
    )


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the text files at ``path`` as a stream with the single column ``line``."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .text(_to_stream_path(spark, path))
        .select(col("value").alias("line"))
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", _BYTES_PER_BATCH)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file path to a glob, since streaming file sources accept only folders and glob patterns."""
    if not folders.is_file(spark, path):
        return path
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}"
