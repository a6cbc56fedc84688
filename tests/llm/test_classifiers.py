"""Tests for the toxicity and quality classifiers: gradient checks, full-text coverage and held-out predictions."""

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from callweave.llm import queries
from callweave.llm.gradient_descent import sigmoid
from callweave.llm.quality_classifier import ByteNetwork, score_quality
from callweave.llm.recurrent import Reading, initial_weights
from callweave.llm.texts import Texts
from callweave.llm.toxicity import ToxicityNetwork, score_toxicity
from callweave.llm.training import SampleLimits, Sample, draw_sample
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import make_edge_case_rows, generate_prose

# Synthetic placeholder for a toxic word.
MARKER = "grxblt"


def _make_marked_sample(n_rows: int = 200) -> Sample:
    texts = [
        f"{generate_prose(i, i % 40)} {MARKER * (i % 2)} {generate_prose(-i, 20)}"
        for i in range(n_rows)
    ]
    return Sample(Texts.of(texts), np.arange(n_rows, dtype=np.float32) % 2, 0.0)


def _is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def _assert_gradients(loss_fn, params: dict, gradients: dict) -> None:
    """Check each gradient against a finite difference of the loss along a random direction."""
    rng, step = np.random.default_rng(1), 1e-7
    for name, values in params.items():
        direction = rng.normal(size=values.shape)
        base = loss_fn()
        values += step * direction
        assert (loss_fn() - base) / step == pytest.approx(
            np.sum(gradients[name] * direction), rel=1e-3, abs=1e-6
        ), name
        values -= step * direction


def test_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights(rng, 3, 4).items()
    }
    inputs = rng.normal(size=(6, 3, 3))
    valid_mask = np.arange(6)[:, None] < [6, 4, 1]
    d_logits = rng.normal(size=3)
    gradients, d_inputs = Reading.of(weights, inputs, valid_mask).gradients(d_logits)
    _assert_gradients(
        lambda: Reading.of(weights, inputs, valid_mask).logits @ d_logits,
        weights | {"inputs": inputs},
        gradients | {"inputs": d_inputs},
    )
    assert not d_inputs.mT[~valid_mask].any()


def test_convolutional_gradients_match_finite_differences():
    rng, (texts, labels, _) = np.random.default_rng(0), _make_marked_sample(6)
    template_weights = ByteNetwork.train(_make_marked_sample(0)).weights
    network = ByteNetwork(
        {
            name: rng.normal(0, 0.2, values.shape)
            for name, values in template_weights.items()
        },
        0.0,
    )

    def compute_loss() -> float:
        return np.mean(np.logaddexp(0, (1 - 2 * labels) * network.logits(texts)))

    _assert_gradients(compute_loss, network.weights, network.gradients(texts, labels))


@pytest.mark.parametrize("network_type", [ToxicityNetwork, ByteNetwork])
def test_detects_marker_at_any_position_independent_of_batching(network_type):
    network = network_type.train(_make_marked_sample(), steps=120)
    words = generate_prose("long", 3_000).split()
    marked_texts = [
        " ".join([*words[:i], MARKER, *words[i:]])
        for i in (0, 55, 56, 63, 64, 1_500, 3_000)
    ]
    texts = Texts.of([" ".join(words), *marked_texts, "", "a", "a a a a"])
    logits = network.logits(texts)
    assert (logits[1:8] > logits[0] + 1).all()
    unbatched_logits = np.concatenate(
        [network.logits(text_slice) for text_slice in texts.slices(0)]
    )
    np.testing.assert_allclose(sigmoid(unbatched_logits), sigmoid(logits), atol=1e-5)


def test_character_features_generalize_to_unseen_spelling():
    network = ToxicityNetwork.train(_make_marked_sample(), steps=120)
    clean_logit, variant_logit = network.logits(
        Texts.of(
            [
                generate_prose("new", 30),
                f"{generate_prose('new', 30)} {MARKER.upper()}s",
            ]
        )
    )
    assert clean_logit < 0 < variant_logit


def test_sample_respects_limits_and_contains_only_valid_training_labels(
    documents, frame
):
    rows = [(doc_id, f"text {doc_id:03}") for doc_id in range(100)]
    train_ids = [doc_id for doc_id, _ in rows if not _is_held_out(doc_id)]
    conflict_id, unlabelled_id = train_ids[:2]
    label_rows = [
        (doc_id, None if doc_id == unlabelled_id else doc_id % 2) for doc_id, _ in rows
    ] * 2
    labels = frame(
        "doc_id bigint, mark int",
        [*label_rows, (conflict_id, 1 - conflict_id % 2), (None, 1), (500, 7)],
    )

    sample = draw_sample(
        documents([*rows, *rows, (None, "no id"), (train_ids[2], None)]), labels, "mark"
    )
    actual = sorted(
        zip(sample.texts.to_arrow().to_pylist(), sample.labels.tolist(), strict=True)
    )
    assert actual == [(b"text %03d" % doc_id, doc_id % 2) for doc_id in train_ids[2:]]
    assert sorted(
        draw_sample(documents(rows), labels, "mark", SampleLimits(rows=2)).labels
    ) == [0, 0, 1, 1]
    assert sorted(
        draw_sample(documents(rows), labels, "mark", SampleLimits(text_bytes=15)).labels
    ) == [0, 1]


def test_sample_excludes_oversized_texts(documents, frame):
    train_ids = [doc_id for doc_id in range(60) if not _is_held_out(doc_id)]
    long_rows = [(doc_id, f"{doc_id:03} " * 2**20) for doc_id in train_ids[:6]]
    short_rows = [(doc_id, f"text {doc_id}") for doc_id in train_ids[6:]]
    labels = frame(
        "doc_id bigint, mark int",
        [(doc_id, i % 2) for i, doc_id in enumerate(train_ids)],
    )

    sampled_texts = draw_sample(documents(long_rows + short_rows), labels, "mark").texts
    assert sorted(sampled_texts.lengths) == sorted(len(text) for _, text in short_rows)
    with pytest.warns(UserWarning, match="nothing can be learned"):
        draw_sample(documents(long_rows + short_rows[:1]), labels, "mark")


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_single_class_labels_score_edge_case_rows_with_smoothed_prior(
    documents, frame, score
):
    train_ids = [doc_id for doc_id in range(20) if not _is_held_out(doc_id)][:2]
    scored = score(
        documents(make_edge_case_rows()),
        frame("doc_id bigint, mark int", [(i, 1) for i in train_ids]),
        "mark",
    )
    is_blank = (
        (lambda text: not text)
        if score is score_quality
        else (lambda text: not (text or "").strip())
    )
    actual = collect_sorted_rows(scored, "text", "score")
    assert len(actual) == len(make_edge_case_rows())
    assert all(
        value == pytest.approx(0 if is_blank(text) else 0.75) for text, value in actual
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_held_out_predictions_exceed_minimum_recall(spark, query, label, threshold):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    ground_truth = queries.read(spark, data_dir, "labels").select(
        "doc_id", col(label).alias("truth")
    )
    scored = query(spark, data_dir).join(ground_truth, "doc_id", "left").collect()
    assert len(scored) == queries.read(spark, data_dir, "documents").count()
    assert all(row.held_out == _is_held_out(row.doc_id) for row in scored)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in scored
    )
    for value, min_recall in ((0, 0.98), (1, 0.85)):
        assert (
            np.mean(
                [
                    row.predicted == value
                    for row in scored
                    if row.held_out and row.truth == value
                ]
            )
            > min_recall
        )
