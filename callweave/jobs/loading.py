"""Jobs that ingest new files and calls into the stored tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callweave.functions.times import timestamp_literal
from callweave.operators import calls as call_ops
from callweave.operators.sketches import contact_sketches
from callweave.sources import folders, review_file
from callweave.sources.partitioned import overwrite_partitions, write_snapshots
from callweave.sources.text_files import read_lines


def load_review_file(
    spark: SparkSession, path: str, table: str, quarantine: str, strict: bool = False
) -> None:
    """Write a review file's valid lines to a typed table, and invalid lines with their status to ``quarantine``.

    With ``strict``, a line with too few fields fails the job before anything is written.
    """
    folders.require_absent(spark, table)
    folders.require_absent(spark, quarantine)
    lines = review_file.parse_lines(read_lines(spark, path))
    if strict and (
        short_row := lines.filter(col("status") == review_file.SHORT).first()
    ):
        raise ValueError(
            f"{path}: a line has fewer than five fields: {short_row.line!r}"
        )
    is_valid = col("status") == review_file.OK
    lines.filter(is_valid).write.parquet(table)
    lines.filter(~is_valid).select("line", "status").write.parquet(quarantine)


def roll_forward(
    snapshot: DataFrame, calls: DataFrame, dt: str, table: str, quarantine: str
) -> None:
    """Merge calls up to the end of day ``dt`` into a snapshot and write it to that day's partition of ``table``.

    Calls missing a phone number or a valid timestamp go to ``quarantine``. Reruns are idempotent: both outputs
    depend only on the inputs and overwrite only the ``dt`` partition.
    """
    day_end = datetime.strptime(dt, "%Y%m%d") + timedelta(days=1)
    calls_to_merge = call_ops.deduplicate_calls(
        call_ops.usable_calls(calls).filter(
            col("called_at") < timestamp_literal(day_end)
        )
    )
    rejected_calls = call_ops.deduplicate_calls(call_ops.faulty_calls(calls))
    overwrite_partitions(rejected_calls.withColumn("dt", lit(dt)), quarantine, "dt")
    write_snapshots(
        call_ops.merge_calls_into_relation(snapshot, calls_to_merge).withColumn(
            "dt", lit(dt)
        ),
        table,
    )


def write_contact_sketches(relation: DataFrame, table: str) -> None:
    """Write a sketch of each phone's contacts, overwriting only the partitions for the snapshots in ``relation``."""
    overwrite_partitions(contact_sketches(relation), table, "dt")


def read_contact_sketches(spark: SparkSession, table: str) -> DataFrame:
    """Read the table written by ``write_contact_sketches``."""
    return spark.read.schema("phone string, sketch binary, dt string").parquet(table)
