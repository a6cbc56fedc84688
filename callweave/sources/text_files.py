"""Plain-text files. Nothing is ever written into a folder that already exists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"

# monotonically_increasing_id() stores the row index within a partition in the lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files into the column ``line``. Each file's leading byte-order mark is stripped."""
    return spark.read.text(path).select(col("value").alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the column ``line`` so that it round-trips through ``read_lines``.

    Each file is prefixed with a byte-order mark (BOM), so a BOM that belongs to the first line is preserved on read.
    """
    is_first_line = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    lines_with_bom = lines.select(
        concat(when(is_first_line, _BYTE_ORDER_MARK).otherwise(""), "line")
    )
    lines_with_bom.write.mode("errorifexists").option("maxRecordsPerFile", 0).text(path)


def write_scores(scores: DataFrame, path: str, single_file: bool = True) -> None:
    r"""Write one ``(phone,score)`` line per row. Line breaks in a phone are escaped as ``\r`` or ``\n``."""
    escaped_phone = replace(
        replace("phone", lit("\r"), lit(r"\r")), lit("\n"), lit(r"\n")
    )
    line = concat(
        lit("("), escaped_phone, lit(","), col("score").cast("string"), lit(")")
    )
    _write_text(scores, line, path, single_file)


def write_corners(corners: DataFrame, path: str, single_file: bool = True) -> None:
    """Write one ``id<TAB>u<TAB>w`` line per triangle corner."""
    _write_text(corners, concat_ws("\t", "id", "u", "w"), path, single_file)


def read_corners(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(id, u, w)`` rows from files written by ``write_corners``."""
    return spark.read.csv(
        path, "id bigint, u bigint, w bigint", sep="\t", mode="failfast"
    )


def _write_text(df: DataFrame, line: Column, path: str, single_file: bool) -> None:
    lines = df.select(line)
    # Unlike coalesce, repartition keeps the upstream computation parallel; only the write runs in a single task.
    (lines.repartition(1) if single_file else lines).write.mode("errorifexists").text(
        path
    )
