"""A toxicity classifier: a bidirectional recurrent network over words and their characters.

A text is read in overlapping windows, and is as toxic as the worst of them, so that an insult is not diluted by
the length of what surrounds it. Labels are only known per document; training therefore blames, or clears, the
window that currently looks worst (multiple-instance learning).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from callweave.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_sorted,
    concat_ranges,
)
from callweave.llm.gradient_descent import (
    Gradients,
    RowGradient,
    Weights,
    fit,
    sigmoid,
    scatter_add_rows,
)
from callweave.llm.recurrent import Reading, initial_weights
from callweave.llm.texts import WORD_BYTES, Texts, Words
from callweave.llm.training import (
    DEFAULT_SAMPLE_LIMITS,
    SampleLimits,
    Sample,
    draw_sample,
    with_score,
)

_WINDOW_WORDS, _WINDOW_STRIDE = 64, 56
_EMBEDDING, _HIDDEN = 4, 8
_GRAM_BYTES, _GRAM_BITS = 4, 18
_MIN_DOC_FREQUENCY = 3
_WINDOWS_PER_BATCH = 512


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bounds: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    text: str = "text",
) -> DataFrame:
    """Train on a sample of ``labels (doc_id, label)`` within ``bounds``, and add a ``score`` from 0 to 1.

    See ``draw_sample`` for which labels are learned from. Every window of a text is scored, however long it is, and
    null texts and those without a word score 0. Without examples of both labels, all other texts score the share
    of label 1. Repeated rows are each scored, and an input column named ``score`` is replaced.
    """
    return with_score(
        documents,
        ToxicityNetwork.train(draw_sample(documents, labels, label, bounds, text)),
        text,
    )


class _Encoded(NamedTuple):
    """Texts as numbers of distinct words, ``codes``, with each such word's table row and character n-grams."""

    codes: np.ndarray
    offsets: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: np.ndarray) -> "_Encoded":
        distinct, codes = words.spellings.distinct()
        # Each word is framed by zero bytes, so that its n-grams show where it begins and ends.
        framed = np.pad(
            np.insert(distinct.data, np.repeat(distinct.offsets[1:], 2), 0), (1, 1)
        )
        grams_from = np.ndarray(
            max(len(framed) - _GRAM_BYTES + 1, 0), "<u4", framed, strides=(1,)
        )
        n_grams = np.maximum(distinct.lengths + 3 - _GRAM_BYTES, 1)
        grams = grams_from[
            concat_ranges(distinct.offsets[:-1] + 2 * np.arange(len(distinct)), n_grams)
        ]
        gram_rows = grams * np.uint32(0x9E3779B1) >> np.uint32(32 - _GRAM_BITS)
        return cls(
            codes,
            words.offsets,
            lookup_sorted(vocabulary, distinct.hashes()),
            gram_rows,
            lengths_to_offsets(n_grams),
        )

    def grams_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The table rows of these words' n-grams, end to end, and how many each word has."""
        counts = self.gram_offsets[codes + 1] - self.gram_offsets[codes]
        return self.gram_rows[concat_ranges(self.gram_offsets[codes], counts)], counts

    def windows(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of all windows of these texts, by step and window, padded with -1; and each text's first window."""
        lengths = np.diff(self.offsets)[texts]
        last_start = np.maximum(lengths - _WINDOW_WORDS, 0)
        counts = (-(-last_start // _WINDOW_STRIDE) + 1) * (lengths > 0)
        text = offsets_to_segment_ids(lengths_to_offsets(counts))
        starts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * _WINDOW_STRIDE,
            last_start[text],
        )
        at = starts + np.arange(_WINDOW_WORDS)[:, None]
        codes = self.codes.take(self.offsets[texts][text] + at, mode="clip")
        return np.where(at < lengths[text], codes, -1), lengths_to_offsets(counts)


@dataclass(frozen=True)
class ToxicityNetwork:
    """The trained weights, the sorted hashes of the known words, and the log odds that undo balanced training."""

    weights: Weights
    vocabulary: np.ndarray
    prior: float

    @classmethod
    def train(
        cls, sample: Sample, steps: int = 200, batch_size: int = 32, seed: int = 0
    ) -> "ToxicityNetwork":
        """Fit a network to the sample. The same sample and seed give the same network."""
        rng, sample = np.random.default_rng(seed), _deduplicate_sample(sample)
        words = _words(sample.texts)
        vocabulary = _build_vocabulary(words)
        encoded = _Encoded.of(words, vocabulary)
        weights = initial_weights(
            rng, 2 * _EMBEDDING, _HIDDEN
        ) | _init_embedding_tables(encoded, sample.labels, vocabulary)
        network = cls(weights, vocabulary, sample.prior)

        def gradients(batch: np.ndarray) -> Gradients:
            return network._gradients(encoded, batch, sample.labels[batch])

        if sample.has_both_labels:
            fit(
                weights,
                gradients,
                sample.labels,
                rng,
                steps,
                batch_size,
                rate=0.05,
                row_rate=0.003,
            )
        return network

    def logits(self, texts: Texts) -> np.ndarray:
        """The log odds of toxicity for each text: those of its worst window."""
        encoded = _Encoded.of(_words(texts), self.vocabulary)
        windows, offsets = encoded.windows(np.arange(len(texts)))
        vectors = self._embed(encoded, np.arange(len(encoded.word_rows)))
        logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            logits,
            offsets_to_segment_ids(offsets),
            self._window_logits(vectors, windows),
        )
        return logits + self.prior

    def _embed(self, encoded: _Encoded, codes: np.ndarray) -> np.ndarray:
        """A row per word: its own vector, beside the sum of those of its character n-grams."""
        gram_rows, counts = encoded.grams_of(codes)
        spelled = np.add.reduceat(
            self.weights["grams"].take(gram_rows, axis=0),
            lengths_to_offsets(counts)[:-1],
        )
        return np.hstack(
            [self.weights["words"].take(encoded.word_rows[codes], axis=0), spelled]
        )

    def _read(self, vectors: np.ndarray, windows: np.ndarray) -> Reading:
        return Reading.of(
            self.weights,
            np.ascontiguousarray(vectors.take(windows, axis=0).mT),
            windows >= 0,
        )

    def _window_logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.zeros(windows.shape[1])
        for first in range(0, len(logits), _WINDOWS_PER_BATCH):
            some = slice(first, first + _WINDOWS_PER_BATCH)
            logits[some] = self._read(vectors, windows[:, some]).logits
        return logits

    def _gradients(
        self, encoded: _Encoded, texts: np.ndarray, labels: np.ndarray
    ) -> Gradients:
        """The gradient of the mean cross-entropy of these texts, each of which must have a word."""
        windows, offsets = encoded.windows(texts)
        codes, places = np.unique(windows[windows >= 0], return_inverse=True)
        windows[windows >= 0] = places
        vectors = self._embed(encoded, codes)
        worst = windows[
            :,
            np.lexsort(
                (self._window_logits(vectors, windows), offsets_to_segment_ids(offsets))
            )[offsets[1:] - 1],
        ]

        reading = self._read(vectors, worst)
        gradients, d_inputs = reading.gradients(
            (sigmoid(reading.logits) - labels) / len(labels)
        )
        used, repeats = np.unique(codes[worst[worst >= 0]], return_inverse=True)
        d_vectors = scatter_add_rows(repeats, d_inputs.mT[worst >= 0], len(used))
        gram_rows, counts = encoded.grams_of(used)
        return gradients | {
            "words": RowGradient(encoded.word_rows[used], d_vectors[:, :_EMBEDDING]),
            "grams": RowGradient(
                gram_rows, np.repeat(d_vectors[:, _EMBEDDING:], counts, axis=0)
            ),
        }


def _words(texts: Texts) -> Words:
    return Texts.of(pc.utf8_lower(texts.to_arrow().cast(pa.large_string()))).words(
        WORD_BYTES
    )


def _deduplicate_sample(sample: Sample) -> Sample:
    """The texts with words, once per least hash of three words. Copies would make all their words look telling."""
    words = _words(sample.texts)
    hashes = words.spellings.hashes()
    with_words = np.flatnonzero(words.counts)
    following = np.roll(hashes, -1)
    following[words.offsets[with_words + 1] - 1] = 0
    signatures = np.minimum.reduceat(
        combine_hashes(combine_hashes(hashes, following), np.roll(following, -1)),
        words.offsets[with_words],
    )
    kept = with_words[
        np.unique(
            signatures + sample.labels[with_words].astype(np.uint64), return_index=True
        )[1]
    ]
    return Sample(sample.texts.take(kept), sample.labels[kept], sample.prior)


def _deduplicate_per_text(
    rows: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(texts << 32 | rows)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 2**32)


def _build_vocabulary(words: Words) -> np.ndarray:
    distinct, codes = words.spellings.distinct()
    n_texts = np.bincount(
        _deduplicate_per_text(codes, offsets_to_segment_ids(words.offsets))[1]
    )
    return np.sort(distinct.hashes()[n_texts >= _MIN_DOC_FREQUENCY])


def _init_embedding_tables(
    encoded: _Encoded, labels: np.ndarray, vocabulary: np.ndarray
) -> Weights:
    """Vectors that start out blank, but for how surely each word or n-gram is commoner in toxic texts.

    From a few hundred examples a network would otherwise memorise rare words before it found the telling ones.
    """
    counts = {
        "words": np.zeros((2, len(vocabulary) + 1)),
        "grams": np.zeros((2, 2**_GRAM_BITS)),
    }
    for text, label in enumerate(labels.astype(int)):
        codes = encoded.codes[encoded.offsets[text] : encoded.offsets[text + 1]]
        counts["words"][label, encoded.word_rows[codes]] += 1
        counts["grams"][label, encoded.grams_of(codes)[0]] += 1

    tables = {}
    for name, (clean, toxic) in counts.items():
        seen = np.maximum(clean + toxic, 1)
        expected = seen * (toxic.sum() + 1) / (clean.sum() + toxic.sum() + 2)
        evidence = toxic * np.log(toxic.clip(min=1) / expected) + clean * np.log(
            clean.clip(min=1) / (seen - expected)
        )
        # The likelihood ratio must beat what chance gives the luckiest of so many entries.
        is_telling = evidence > np.log(np.count_nonzero(toxic) + 1)
        log_ratio = np.log((toxic + 0.5) / (clean + 0.5) * (seen - expected) / expected)
        tables[name] = np.zeros((len(toxic), _EMBEDDING), np.float32)
        tables[name][:, 0] = (
            is_telling * np.maximum(log_ratio, 0) / (2 if name == "words" else 8)
        )
    return tables
