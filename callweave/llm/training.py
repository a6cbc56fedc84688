"""Shared utilities for the neural classifiers: drawing a bounded training sample and scoring a corpus."""

import math
import warnings
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from callweave.llm.columns import text_or_empty, with_struct_fields
from callweave.llm.gradient_descent import sigmoid
from callweave.llm.texts import Texts
from callweave.sources.scratch import store

_FOLDS = 5
_SLICE_BYTES = 2 * 2**20


class SampleLimits(NamedTuple):
    """Per-class limits on the row count and total text size of a training sample.

    Texts longer than ``longest_bytes`` are scored normally but excluded from training. Each would displace about a
    hundred typical examples, and the memory usage of a training step grows with the size of the texts in its batch.
    """

    rows: int = 3_000
    text_bytes: int = 8 * 2**20
    longest_bytes: int = 256 * 2**10


DEFAULT_SAMPLE_LIMITS = SampleLimits()


class Sample(NamedTuple):
    """Untruncated texts, their binary labels, and the prior log odds of label 1 before sampling."""

    texts: Texts
    labels: np.ndarray
    prior: float

    @property
    def has_both_labels(self) -> bool:
        """Whether the sample contains both positive and negative examples."""
        return 0 < self.labels.sum() < len(self.labels)


class Classifier(Protocol):
    """A trained model of fixed size."""

    def logits(self, texts: Texts) -> np.ndarray:
        """Return the log odds of label 1 for each full text."""


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document is in the 20% holdout set reserved for evaluation. Null ids are never held out."""
    return coalesce(
        crc32(doc_id.cast("string").cast("binary")) % _FOLDS == 0, lit(False)
    )


def draw_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    bounds: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    text: str = "text",
) -> Sample:
    """Collect a reproducible random sample within ``bounds``, stratified by the binary column ``label``.

    Excludes held-out documents, null labels, documents with conflicting labels and empty texts, and deduplicates
    texts within each class. The corpus is scanned but not shuffled, since the sampled ids are few enough to
    broadcast. Warns if both classes are present in the labels but one has no examples in the sample.
    """
    valid_labels = (
        labels.select("doc_id", col(label).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    mean_labels = (
        valid_labels.filter(~is_held_out(col("doc_id")))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    train_labels = store(
        mean_labels.filter("label IN (0, 1)"), n_positive=count_if(col("label") == 1)
    )
    n_positive = train_labels.metrics["n_positive"]

    sort_key = xxhash64("doc_id")
    negative, positive = (
        train_labels.rows.filter(col("label") == v).orderBy(sort_key).limit(bounds.rows)
        for v in (0, 1)
    )
    texts = documents.select(
        "doc_id", make_valid_utf8(text_or_empty(text)).alias("text")
    )
    labelled = texts.join(broadcast(negative.union(positive)), "doc_id").select(
        "label", "text"
    )
    max_doc_bytes = min(bounds.longest_bytes, bounds.text_bytes)
    candidates = store(
        labelled.filter(octet_length("text").between(1, max_doc_bytes)).distinct()
    )

    class_filters = []
    keyed = candidates.rows.withColumn("key", xxhash64("label", "text"))
    for value in (0, 1):
        sizes = keyed.filter(col("label") == value).select(
            "key", octet_length("text").alias("size")
        )
        sorted_sizes = sizes.orderBy("key").limit(bounds.rows).toArrow()
        selected_keys = sorted_sizes["key"].to_numpy()[
            np.cumsum(sorted_sizes["size"].to_numpy()) <= bounds.text_bytes
        ]
        class_filters.append(
            (col("label") == value)
            & (
                col("key") <= int(selected_keys[-1])
                if len(selected_keys)
                else lit(False)
            )
        )
    rows = keyed.filter(class_filters[0] | class_filters[1]).toArrow().sort_by("key")
    train_labels.discard()
    candidates.discard()
    prior = math.log((n_positive + 1) / (train_labels.n_rows - n_positive + 1))
    sample = Sample(
        Texts.of(rows["text"]), rows["label"].to_numpy().astype(np.float32), prior
    )
    if 0 < n_positive < train_labels.n_rows and not sample.has_both_labels:
        warnings.warn(
            f"nothing can be learned: a value of {label} has no text within {bounds}",
            stacklevel=2,
        )
    return sample


def with_score(
    documents: DataFrame, model: Classifier, text: str = "text"
) -> DataFrame:
    """Add ``score``, the model's probability of label 1, which depends only on the row's full text.

    Null texts are scored as empty strings, and an existing ``score`` column is replaced.
    """

    @arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        logits = np.concatenate(
            [model.logits(chunk) for chunk in Texts.of(texts).slices(_SLICE_BYTES)]
        )
        return pa.array(sigmoid(logits.astype(np.float64)))

    return with_struct_fields(
        documents,
        struct(probability(make_valid_utf8(text_or_empty(text))).alias("score")),
    )
