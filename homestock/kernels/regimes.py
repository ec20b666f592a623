"""Gaussian hidden Markov model with per-state mean growth and a shared variance (Rabiner, 1989)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from homestock.kernels.arrays import scatter_to_matrix, to_lists

_MIN_VARIANCE = 1e-10
_MIN_PROBABILITY = 1e-12


class RegimeModel(NamedTuple):
    """HMM parameters: mean growth per state, the shared variance and the transition probability matrix."""

    means: np.ndarray
    variance: float
    transitions: np.ndarray


def init_model(means: list[float], variance: float) -> RegimeModel:
    """Create an initial model with an expected state duration of about one year."""
    num_states = len(means)
    return RegimeModel(
        np.array(means),
        max(variance, _MIN_VARIANCE),
        0.88 * np.eye(num_states) + 0.12 / num_states,
    )


def to_vector(model: RegimeModel, scale: float) -> np.ndarray:
    """Flatten the model into unconstrained parameters of similar magnitude. Means are in units of `scale`."""
    return np.concatenate(
        [
            model.means / scale,
            [np.sqrt(model.variance) / scale],
            np.sqrt(model.transitions).ravel(),
        ]
    )


def from_vector(vector: np.ndarray, scale: float, num_states: int) -> RegimeModel:
    """Invert `to_vector`. Any parameter values map to a valid model."""
    weights = (
        vector[num_states + 1 :].reshape(num_states, num_states) ** 2 + _MIN_PROBABILITY
    )
    variance = max((vector[num_states] * scale) ** 2, _MIN_VARIANCE)
    return RegimeModel(
        vector[:num_states] * scale,
        variance,
        weights / weights.sum(axis=1, keepdims=True),
    )


def _forward_backward(
    model: RegimeModel, growth: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return state posteriors per series and month, and expected transition counts between observed months."""
    observed = ~np.isnan(growth)
    neg_log_likelihood = np.nan_to_num(
        (growth[:, :, None] - model.means) ** 2 / (2 * model.variance)
    )
    emissions = np.exp(
        neg_log_likelihood.min(axis=2, keepdims=True) - neg_log_likelihood
    )
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for month in range(1, growth.shape[1]):
        forward[:, month] *= forward[:, month - 1] @ model.transitions
        forward[:, month] /= forward[:, month].sum(axis=1, keepdims=True)
        backward[:, -month - 1] = (
            backward[:, -month] * emissions[:, -month]
        ) @ model.transitions.T
        backward[:, -month - 1] /= backward[:, -month - 1].sum(axis=1, keepdims=True)
    gamma = forward * backward
    xi = (
        forward[:, :-1, :, None]
        * model.transitions
        * (backward * emissions)[:, 1:, None, :]
    )
    xi /= xi.sum(axis=(2, 3), keepdims=True)
    return gamma / gamma.sum(axis=2, keepdims=True), xi[
        observed[:, :-1] & observed[:, 1:]
    ].sum(axis=0)


def expected_counts(
    model: RegimeModel, months: int, batch: pa.RecordBatch
) -> np.ndarray:
    """Compute E-step statistics per state: occupancy, sums of growth and squared growth, and transition counts."""
    growth = scatter_to_matrix(batch["cells"], months)
    posteriors, transition_counts = _forward_backward(model, growth)
    observed = ~np.isnan(growth)
    return np.hstack(
        [
            posteriors[observed].T @ np.vander(growth[observed], 3, increasing=True),
            transition_counts,
        ]
    )


def run_m_step(model: RegimeModel, stats: np.ndarray) -> RegimeModel:
    """Re-estimate the model from the summed `expected_counts`, with states sorted by mean growth."""
    occupancy = stats[:, 0]
    sums = stats[:, 1]
    sum_squares = stats[:, 2]
    transitions = stats[:, 3:] + model.transitions
    means = np.divide(sums, occupancy, out=model.means.copy(), where=occupancy > 0)
    order = np.argsort(means, kind="stable")
    variance = max(
        (sum_squares - occupancy * means**2).sum() / occupancy.sum(), _MIN_VARIANCE
    )
    return RegimeModel(
        means[order],
        variance,
        (transitions / transitions.sum(axis=1, keepdims=True))[np.ix_(order, order)],
    )


def decode(
    model: RegimeModel, months: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each metro's most probable state per month and its probability. Ties favour the middle state."""
    for batch in batches:
        posteriors, _ = _forward_backward(
            model, scatter_to_matrix(batch["cells"], months)
        )
        middle_state = len(model.means) // 2
        max_probs = posteriors.max(axis=2)
        states = np.where(
            np.isclose(posteriors[:, :, middle_state], max_probs),
            middle_state,
            posteriors.argmax(axis=2),
        )
        yield pa.record_batch(
            {
                "metro": batch["metro"],
                "states": to_lists(states),
                "chances": to_lists(max_probs),
            }
        )
