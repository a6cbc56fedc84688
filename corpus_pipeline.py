"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
input table directory. Every stage except the last returns documents with the same columns as its input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, struct, when

from callweave.functions.columns import quoted
from callweave.llm.decontamination import find_contamination
from callweave.llm.packing import pack_documents
from callweave.llm.quality_rules import apply_rules
from callweave.llm.queries import read, resolve_tokenizer_path
from callweave.llm.redaction import redact
from callweave.llm.secret_scan import scan_secrets
from callweave.llm.simhash import drop_near_duplicates
from callweave.sources.scratch import materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return _unpack_columns(
        apply_rules(_pack_columns(docs), language="lang").filter("kept")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, identical texts and near-duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. All others are unchanged."""
    return _unpack_columns(
        find_contamination(
            _pack_columns(docs), read(spark, sf_dir, "benchmark")
        ).filter("NOT contaminated")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with markers and recompute ``n_chars``. Keeps every row; rows without secrets are unchanged."""
    scanned = scan_secrets(_pack_columns(docs)).withColumn(
        "text", redact(col("text"), col("secrets"))
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("row.n_chars"))
    return _unpack_columns(
        scanned.withColumn("row", col("row").withField("n_chars", n_chars))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences. Return the segments with token ids and their CRC32 checksum."""
    return pack_documents(docs, resolve_tokenizer_path()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Intermediate output is written as Parquet to the shared checkpoint directory and read by the next stage, so
    executor loss never recomputes earlier stages. A stage's temporary tables are deleted when it finishes, and
    its output is deleted once the next stage's output has been written.
    """
    docs = read(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES[:-1]:
        stage_output = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir)
        )
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return STAGES[-1][1](spark, docs, sf_dir)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original columns in a ``row`` struct to avoid name collisions."""
    fields = (
        lit("").alias(name) if name == "text" else quoted(name) for name in docs.columns
    )
    return docs.select("doc_id", "text", "lang", struct(*fields).alias("row"))


def _unpack_columns(docs: DataFrame) -> DataFrame:
    return docs.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
