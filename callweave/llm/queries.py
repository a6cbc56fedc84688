"""Queries that run each corpus operator with its default settings, as functions of ``(spark, folder)``.

The folder contains ``documents (doc_id, text, lang, ...)``, ``pages (page_id, url, html)``, ``benchmark (item_id,
text)`` and ``labels (doc_id, quality, toxic)``, each as ``<name>.parquet``. Results have flat schemas, with arrays
joined by commas or reduced to a digest, so that runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    expr,
    format_string,
    lit,
    sha2,
    size,
)

from callweave.llm.columns import format_spans
from callweave.llm.decontamination import find_contamination
from callweave.llm.html_extraction import extract_main_text
from callweave.llm.identifiers import SEED_RULES
from callweave.llm.licenses import scan_licenses
from callweave.llm.packing import pack_documents
from callweave.llm.personal_data import find_personal_data
from callweave.llm.quality_classifier import score_quality
from callweave.llm.quality_rules import BASE_THRESHOLDS, apply_rules
from callweave.llm.secret_rules import BASE_RULES
from callweave.llm.secret_scan import scan_secrets
from callweave.llm.simhash import find_near_duplicate_groups
from callweave.llm.toxicity import score_toxicity
from callweave.llm.training import is_held_out

MIN_TOXIC_SCORE = 0.5
MIN_QUALITY_SCORE = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the byte-level BPE tokenizer in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and line metrics, whether it is kept, and the rules it violates."""
    base_rules = lit([rule.name for rule in BASE_THRESHOLDS])
    return apply_rules(read(spark, folder, "documents"), language="lang").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def stated_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best-matching license, its Dice similarity, and all detected licenses."""
    return scan_licenses(read(spark, folder, "documents")).select(
        "doc_id",
        "license",
        "dice",
        array_join("licenses.license", ",").alias("licenses"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its block counts: total, repeated on other pages, and kept."""
    return extract_main_text(read(spark, folder, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_repeated_blocks",
        "n_kept_blocks",
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-based matches."""
    findings = find_personal_data(read(spark, folder, "documents")).spans
    return findings.select(
        "doc_id", *_span_summary(col("spans"), [rule.kind for rule in SEED_RULES])
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = score_toxicity(
        read(spark, folder, "documents"), read(spark, folder, "labels")
    )
    return _predictions(scored, MIN_TOXIC_SCORE)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = score_quality(
        read(spark, folder, "documents"), read(spark, folder, "labels")
    )
    return _predictions(scored, MIN_QUALITY_SCORE)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    scanned = scan_secrets(read(spark, folder, "documents"))
    return scanned.select(
        "doc_id", *_span_summary(col("secrets"), [rule.kind for rule in BASE_RULES])
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed 1024-token sequences, with a checksum of its token ids."""
    return pack_documents(
        read(spark, folder, "documents"), resolve_tokenizer_path()
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, the number of matched items, and the spans to remove."""
    return find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        expr(
            "array_join(transform(removal_spans, span -> concat(span.start, ':', span.end)), ',') AS removal_spans"
        ),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read(spark, folder, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


QUERIES = (
    quality_verdicts,
    stated_licenses,
    page_articles,
    personal_data_findings,
    toxicity_scores,
    quality_scores,
    secret_findings,
    packed_pieces,
    benchmark_overlaps,
    simhash_components,
)


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", predicted
    )


def _span_summary(spans: Column, base_kinds: list[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
