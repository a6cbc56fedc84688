"""Training utilities for small neural networks in NumPy."""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

_MAX_GRADIENT_NORM = 5.0
_MAX_PASSES = 100


class RowGradient(NamedTuple):
    """A sparse gradient for the table ``rows`` used by a batch. Row indices may repeat."""

    rows: np.ndarray
    values: np.ndarray


Weights = dict[str, np.ndarray]
Gradients = Mapping[str, np.ndarray | RowGradient]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def random_weights(
    rng: np.random.Generator, **weight_specs: tuple[float, tuple[int, ...]]
) -> Weights:
    """Initialize a normally distributed float32 array for each ``name=(std, shape)`` argument."""
    return {
        name: rng.normal(0, *spec).astype(np.float32)
        for name, spec in weight_specs.items()
    }


def fit(
    weights: Weights,
    gradient_fn: Callable[[np.ndarray], Gradients],
    labels: np.ndarray,
    rng: np.random.Generator,
    n_steps: int,
    batch_size: int,
    rate: float,
    row_rate: float = 0.0,
) -> None:
    """Train the weights in place with Adam (Kingma and Ba, 2015), decaying the learning rates to 0 over ``n_steps``.

    ``gradient_fn`` receives the example indices of a class-balanced batch. Tables with a ``RowGradient`` use the
    learning rate ``row_rate``, and only the rows used by the batch are updated. For small datasets, the number of
    steps is capped at the equivalent of 100 epochs.
    """
    n_steps = min(n_steps, math.ceil(_MAX_PASSES * len(labels) / batch_size))
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        gradients = gradient_fn(
            np.concatenate(
                [rng.choice(indices, batch_size // 2) for indices in indices_by_label]
            )
        )
        norm = math.hypot(
            *(
                np.linalg.norm(grad)
                for grad in gradients.values()
                if isinstance(grad, np.ndarray)
            )
        )
        lr_scale = (
            (1 - (step - 1) / n_steps) * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            rows, lr = slice(None), rate
            if isinstance(gradient, RowGradient):
                (rows, inverse), lr = (
                    np.unique(gradient.rows, return_inverse=True),
                    row_rate,
                )
                gradient = scatter_add_rows(inverse, gradient.values, len(rows))
            gradient = gradient / max(norm / _MAX_GRADIENT_NORM, 1)
            first_moments[name][rows] = 0.9 * first_moments[name][rows] + 0.1 * gradient
            second_moments[name][rows] = (
                0.99 * second_moments[name][rows] + 0.01 * gradient**2
            )
            weights[name][rows] -= (
                lr
                * lr_scale
                * first_moments[name][rows]
                / (np.sqrt(second_moments[name][rows]) + 1e-6)
            )


def scatter_add_rows(
    indices: np.ndarray, values: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum the rows of ``values`` into the output rows given by ``indices``."""
    return np.stack(
        [np.bincount(indices, column, n_rows) for column in values.T], axis=1
    ).astype(values.dtype)
