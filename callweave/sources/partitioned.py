"""Parquet tables partitioned by day or month, whose partitions can be reloaded independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callweave.sources import schemas


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(path)


def write_snapshots(relation: DataFrame, path: str) -> None:
    """Write relation rows partitioned by day. Reloading a day overwrites its partition instead of duplicating it."""
    schemas.check_schema(relation.schema, schemas.RELATION, "relation rows")
    overwrite_partitions(relation.select(*schemas.RELATION.names), path, "dt")


def read_stored_snapshot(spark: SparkSession, path: str, dt: str) -> DataFrame:
    """Read one day of a table written by ``write_snapshots``, scanning only that partition."""
    return spark.read.schema(schemas.RELATION).parquet(path).filter(col("dt") == dt)
