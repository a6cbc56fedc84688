"""A byte-level CNN quality classifier that is language-agnostic and needs no vocabulary.

Each text is split into overlapping chunks. Convolutional filters are applied to each chunk's byte embeddings and
max-pooled (Kim, "Convolutional neural networks for sentence classification", 2014). A hidden layer encodes each
chunk, and its activations are mean- and max-pooled over the whole text to produce one probability.

Linear filters cannot detect repetition, so each byte value has two embeddings. The second is used when the byte
continues a repeat of a recent byte sequence.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from callweave.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from callweave.llm.gradient_descent import (
    Weights,
    fit,
    random_weights,
    sigmoid,
    scatter_add_rows,
)
from callweave.llm.texts import Texts
from callweave.llm.training import (
    DEFAULT_SAMPLE_LIMITS,
    SampleLimits,
    Sample,
    draw_sample,
    with_score,
)

_CHUNK_BYTES, _CHUNK_STRIDE = 128, 120
_EMBEDDING = 6
_FILTER_BYTES = 5
_FILTERS = 24
_HIDDEN = 16
_REPEAT_LOOKBACK = 24
_PADDING = 2 * 256
_CHUNKS_PER_BATCH = 32


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bounds: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    text: str = "text",
) -> DataFrame:
    """Train on a sample of ``labels (doc_id, label)`` within ``bounds``, and add a ``score`` from 0 to 1.

    See ``draw_sample`` for how training labels are selected. Texts are scored without truncation, and null and
    empty texts score 0. If the sample lacks either class, all other texts score the positive class rate. Duplicate
    rows are each scored, and an existing ``score`` column is overwritten.
    """
    return with_score(
        documents,
        ByteNetwork.train(draw_sample(documents, labels, label, bounds, text)),
        text,
    )


class _Chunks(NamedTuple):
    """Overlapping chunks for a batch of texts. The chunks of text ``i`` start at ``offsets[i]``.

    The last chunk is aligned with the end of its text, so only texts shorter than a chunk are padded.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Chunks":
        last_start = np.maximum(texts.lengths - _CHUNK_BYTES, 0)
        chunk_counts = -(-last_start // _CHUNK_STRIDE) + 1
        text_indices = offsets_to_segment_ids(lengths_to_offsets(chunk_counts))
        starts = np.minimum(
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _CHUNK_STRIDE,
            last_start[text_indices],
        )
        symbols = np.append(
            texts.data + np.uint16(256) * _local_repeat_mask(texts), np.uint16(_PADDING)
        )
        return cls(
            symbols,
            texts.offsets[text_indices] + starts,
            texts.offsets[text_indices + 1],
            lengths_to_offsets(chunk_counts),
        )

    def symbols(self, chunk_slice: slice) -> np.ndarray:
        """Return the byte symbols of the selected chunks, with shape (position, chunk)."""
        positions = self.starts[chunk_slice] + np.arange(_CHUNK_BYTES)[:, None]
        return np.where(
            positions < self.ends[chunk_slice],
            self.data.take(positions, mode="clip"),
            np.intp(_PADDING),
        )


def _local_repeat_mask(texts: Texts) -> np.ndarray:
    """Flag each byte that ends a 4-gram already seen within the lookback window of the same text."""
    four_grams = np.ndarray(
        len(texts.data), "<u4", np.pad(texts.data, (3, 0)), strides=(1,)
    ).copy()
    prefix_lengths = np.minimum(texts.lengths, _REPEAT_LOOKBACK + 3)
    bytes_before = np.full(len(four_grams), _REPEAT_LOOKBACK + 3, np.uint8)
    bytes_before[concat_ranges(texts.offsets[:-1], prefix_lengths)] = concat_ranges(
        np.zeros_like(prefix_lengths), prefix_lengths
    )
    is_repeat = np.zeros(len(four_grams), bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[lag:] |= (four_grams[lag:] == four_grams[:-lag]) & (
            bytes_before[lag:] >= lag + 3
        )
    return is_repeat


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN's trained weights, plus the prior log odds that correct for class balancing in training."""

    weights: Weights
    prior: float

    @classmethod
    def train(
        cls, sample: Sample, steps: int = 500, batch_size: int = 16, seed: int = 0
    ) -> "ByteNetwork":
        """Fit a network to the sample. Training is deterministic for a given sample and seed."""
        rng = np.random.default_rng(seed)
        weights = random_weights(
            rng,
            embedding=(1.0, (_PADDING + 1, _EMBEDDING)),
            filters=(0.1, (_FILTER_BYTES * _EMBEDDING, _FILTERS)),
            hidden=(0.1, (_FILTERS, _HIDDEN)),
            hidden_bias=(0.0, (_HIDDEN,)),
            output=(0.0, (2 * _HIDDEN,)),
            output_bias=(0.0, (1,)),
        )
        # Initialize each repeat embedding as the base byte embedding plus an offset in a reserved dimension.
        weights["embedding"][:, 0] = 0
        weights["embedding"][256:_PADDING] = (
            weights["embedding"][:256] + 3 * np.eye(_EMBEDDING)[0]
        )
        network = cls(weights, sample.prior)

        def compute_gradients(batch_indices: np.ndarray) -> Weights:
            return network.gradients(
                sample.texts.take(batch_indices), sample.labels[batch_indices]
            )

        if sample.has_both_labels:
            fit(
                weights,
                compute_gradients,
                sample.labels,
                rng,
                steps,
                batch_size,
                rate=0.01,
            )
        return network

    def logits(self, texts: Texts) -> np.ndarray:
        """Return the log odds that each text is high quality."""
        chunks = _Chunks.of(texts)
        pooled = np.zeros((len(chunks.starts), _FILTERS), self.weights["filters"].dtype)
        for batch_start in range(0, len(pooled), _CHUNKS_PER_BATCH):
            chunk_slice = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            pooled[chunk_slice] = self._responses(chunks.symbols(chunk_slice)).max(
                axis=0
            )
        return np.where(
            texts.lengths > 0,
            self._judge(pooled, chunks.offsets)[-1] + self.prior,
            -np.inf,
        )

    def gradients(self, texts: Texts, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over a batch of examples."""
        weights, chunks = self.weights, _Chunks.of(texts)
        # Max pooling only propagates each filter's strongest response, so keep only the bytes at that position.
        argmax_symbols = np.zeros(
            (len(chunks.starts), _FILTERS, _FILTER_BYTES), np.intp
        )
        for batch_start in range(0, len(argmax_symbols), _CHUNKS_PER_BATCH):
            symbols = chunks.symbols(
                chunk_slice := slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            )
            positions = self._responses(symbols).argmax(axis=0)[:, :, None] + np.arange(
                _FILTER_BYTES
            )
            argmax_symbols[chunk_slice] = symbols[
                positions, np.arange(symbols.shape[1])[:, None, None]
            ]
        patches = (
            weights["embedding"]
            .take(argmax_symbols, axis=0)
            .reshape(len(argmax_symbols), _FILTERS, -1)
        )
        pooled = np.einsum("cfp,pf->cf", patches, weights["filters"])
        hidden, text_features, logits = self._judge(pooled, chunks.offsets)

        d_logits = (sigmoid(logits) - labels) / len(labels)
        text_indices = offsets_to_segment_ids(chunks.offsets)
        first_chunk_indices = chunks.offsets[:-1]
        is_max = hidden == text_features[text_indices, _HIDDEN:]
        mean_pool_grad = (
            weights["output"][:_HIDDEN] / np.diff(chunks.offsets)[text_indices, None]
        )
        max_pool_grad = (
            weights["output"][_HIDDEN:]
            * is_max
            / np.add.reduceat(is_max, first_chunk_indices)[text_indices]
        )
        d_preactivation = (
            d_logits[text_indices, None]
            * (mean_pool_grad + max_pool_grad)
            * (1 - hidden**2)
        ).astype(hidden.dtype)
        d_pooled = d_preactivation @ weights["hidden"].T
        d_patches = d_pooled[:, :, None] * weights["filters"].T
        return {
            "embedding": scatter_add_rows(
                argmax_symbols.ravel(), d_patches.reshape(-1, _EMBEDDING), _PADDING + 1
            ),
            "filters": np.einsum("cfp,cf->pf", patches, d_pooled),
            "hidden": pooled.T @ d_preactivation,
            "hidden_bias": d_preactivation.sum(axis=0),
            "output": d_logits @ text_features,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _responses(self, symbols: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, with shape (position, chunk, filter)."""
        embeddings = (
            self.weights["embedding"]
            .take(symbols.T, axis=0)
            .reshape(symbols.shape[1], -1)
        )
        patches = sliding_window_view(embeddings, _FILTER_BYTES * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ].swapaxes(0, 1)
        return (
            patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]
        ).reshape(*patches.shape[:2], -1)

    def _judge(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden activations per chunk, their mean and maximum per text, and the logit per text."""
        hidden = np.tanh(pooled @ self.weights["hidden"] + self.weights["hidden_bias"])
        mean = np.add.reduceat(hidden, offsets[:-1]) / np.diff(offsets)[:, None].astype(
            hidden.dtype
        )
        text_features = np.hstack([mean, np.maximum.reduceat(hidden, offsets[:-1])])
        return (
            hidden,
            text_features,
            text_features @ self.weights["output"] + self.weights["output_bias"],
        )
