"""Forward and backward passes of a bidirectional GRU layer (Cho et al., 2014) with attention pooling.

Arrays have shape (step, direction, feature, sequence), so one matrix multiplication advances all sequences by
one time step in both directions.
"""

from dataclasses import dataclass

import numpy as np

from callweave.llm.gradient_descent import Weights, random_weights, sigmoid


def initial_weights(rng: np.random.Generator, n_inputs: int, n_hidden: int) -> Weights:
    """Initialize the weights so that every sequence has a logit of 0."""
    return random_weights(
        rng,
        input=(n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        input_bias=(0.0, (2, 3 * n_hidden, 1)),
        recurrent=(0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        attention=(0.1, (2 * n_hidden,)),
        output=(0.0, (2 * n_hidden,)),
        output_bias=(0.0, (1,)),
    )


@dataclass(frozen=True)
class Reading:
    """The result of a forward pass over a batch: its ``logits`` and the activations needed for backpropagation."""

    weights: Weights
    inputs: np.ndarray
    hidden: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray

    @classmethod
    def of(cls, weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> "Reading":
        """Run the forward pass on ``inputs`` of shape (step, feature, sequence).

        ``mask`` is true for non-padding steps. Each sequence must have at least one.
        """
        n_hidden = weights["recurrent"].shape[2]
        inputs, update_mask = _stack_bidirectional(
            inputs, inputs
        ), _stack_bidirectional(mask, mask)[:, :, None].astype(inputs.dtype)
        hidden = np.zeros((len(inputs) + 1, 2, n_hidden, inputs.shape[3]), inputs.dtype)
        steps = []
        for step, prev_hidden in enumerate(hidden[:-1]):
            input_proj = weights["input"] @ inputs[step] + weights["input_bias"]
            hidden_proj = weights["recurrent"] @ prev_hidden
            gates = sigmoid(input_proj[:, n_hidden:] + hidden_proj[:, n_hidden:])
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            update *= update_mask[step]
            candidate = np.tanh(
                input_proj[:, :n_hidden] + reset * hidden_proj[:, :n_hidden]
            )
            hidden[step + 1] = prev_hidden + update * (candidate - prev_hidden)
            steps.append((gates, candidate, hidden_proj[:, :n_hidden]))

        states = np.concatenate([hidden[1:, 0], hidden[:0:-1, 1]], axis=1)
        scores = np.where(mask, weights["attention"] @ states, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("ts,tfs->fs", attention, states)
        logits = weights["output"] @ pooled + weights["output_bias"]
        return cls(weights, inputs, hidden, steps, states, attention, pooled, logits)

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and the inputs."""
        weights = self.weights
        n_hidden = self.hidden.shape[2]
        d_pooled = weights["output"][:, None] * d_logits
        d_scores = self.attention * np.einsum(
            "tfs,fs->ts", self.states - self.pooled, d_pooled
        )
        d_states = (
            self.attention[:, None] * d_pooled
            + d_scores[:, None] * weights["attention"][:, None]
        )
        d_outputs = _stack_bidirectional(d_states[:, :n_hidden], d_states[:, n_hidden:])

        d_input_proj, d_hidden_proj = np.zeros(
            (2, len(self.steps), 2, 3 * n_hidden, len(d_logits)), self.hidden.dtype
        )
        d_hidden = np.zeros_like(self.hidden[0])
        for step, (gates, candidate, hidden_proj) in reversed(
            list(enumerate(self.steps))
        ):
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            d_hidden = d_hidden + d_outputs[step]
            d_candidate = d_hidden * update * (1 - candidate**2)
            d_gates = np.concatenate(
                [d_candidate * hidden_proj, d_hidden * (candidate - self.hidden[step])],
                axis=1,
            )
            d_input_proj[step, :, n_hidden:] = d_hidden_proj[step, :, n_hidden:] = (
                d_gates * gates * (1 - gates)
            )
            d_input_proj[step, :, :n_hidden], d_hidden_proj[step, :, :n_hidden] = (
                d_candidate,
                d_candidate * reset,
            )
            d_hidden = (
                d_hidden * (1 - update) + weights["recurrent"].mT @ d_hidden_proj[step]
            )

        d_inputs = weights["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ self.inputs.mT).sum(axis=0),
            "input_bias": d_input_proj.sum(axis=(0, 3))[:, :, None],
            "recurrent": (d_hidden_proj @ self.hidden[:-1].mT).sum(axis=0),
            "attention": np.einsum("ts,tfs->f", d_scores, self.states),
            "output": self.pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_bidirectional(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)
