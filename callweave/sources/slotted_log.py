"""Lookup history for streaming jobs, partitioned so that each micro-batch reads only the data it needs."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import StructType

from callweave.sources import folders


@dataclass(frozen=True)
class SlottedLog:
    """An append-only Parquet log whose rows have an integer ``slot``, such as the hour, and a ``batch`` ID.

    Rows are partitioned by slot range and sorted by slot within each file. Reads scan only the relevant partitions
    and use Parquet statistics to skip other slots. A batch retried after a crash appends its rows again, so readers
    must tolerate duplicates. A retry does not see its earlier attempt unless ``before`` exceeds its own batch ID.
    """

    spark: SparkSession
    path: str
    schema: str
    slots_per_folder: int

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df``, which must contain the log's columns and a ``slot`` column."""
        log_rows = df.select(
            *StructType.fromDDL(self.schema).names,
            col("slot").cast("bigint"),
            lit(batch_id).cast("bigint").alias("batch"),
            floor(col("slot") / self.slots_per_folder).alias("part"),
        )
        sorted_rows = log_rows.hint("rebalance", "part").sortWithinPartitions(
            "part", "slot"
        )
        sorted_rows.write.mode("append").partitionBy("part").parquet(self.path)

    def read(self, slots: Collection[int], before: int) -> DataFrame:
        """Read the rows in ``slots`` whose batch ID is less than ``before``."""
        partitions = {f"part={slot // self.slots_per_folder}" for slot in slots}
        paths = [
            f"{self.path}/{name}"
            for name in folders.list_subfolders(self.spark, self.path)
            if name in partitions
        ]
        df = self.spark.read.schema(
            f"{self.schema}, slot bigint, batch bigint"
        ).parquet(*paths)
        if not paths:
            return df.limit(0)
        return df.filter(
            f"slot IN ({', '.join(f'{slot}L' for slot in sorted(slots))}) AND batch < {before}"
        )
