"""Forward-backward algorithm for a linear-chain conditional random field (CRF) over concatenated sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_LANE_STEPS = 64


class Marginals(NamedTuple):
    """Per-position label probabilities and expected transition counts."""

    labels: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> Marginals:
    """Compute marginals over all labellings. ``scores`` has a row per position; ``is_start`` marks sequence starts."""
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
    weights = np.exp(transitions, dtype=float)
    forward = _forward_messages(potentials, is_start, weights)
    backward = _forward_messages(
        potentials[::-1], np.roll(is_start, -1)[::-1], weights.T
    )[::-1]
    fwd_beliefs = forward * potentials
    bwd_beliefs = backward * potentials
    beliefs = fwd_beliefs * backward
    totals = beliefs @ np.ones(len(weights))
    pair_scale = ~is_start[1:] / (
        totals[1:] * (fwd_beliefs[:-1] @ np.ones(len(weights)))
    )
    return Marginals(
        beliefs / totals[:, None],
        weights * ((fwd_beliefs[:-1].T * pair_scale) @ bwd_beliefs[1:]),
    )


def _forward_messages(
    potentials: np.ndarray, is_start: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position, up to a scale factor.

    Positions are split into fixed-length lanes that are vectorized together, so one long sequence is as fast as
    many short ones. Each lane is initialized with the previous lane's final message, and the pass is repeated until
    these boundary messages converge. The influence of earlier positions decays quickly, so two or three passes suffice.
    """
    n_positions, n_labels = potentials.shape
    padding = -n_positions % _LANE_STEPS
    lanes = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1).reshape(
        -1, _LANE_STEPS, n_labels
    )
    step_potentials = np.ascontiguousarray(lanes.transpose(1, 2, 0))
    reset_mask = (
        np.pad(is_start, (0, padding), constant_values=True).reshape(-1, _LANE_STEPS).T
    )
    messages = np.empty_like(step_potentials)
    boundary_messages = np.ones(step_potentials.shape[1:])
    while True:
        message = boundary_messages
        for step in range(_LANE_STEPS):
            messages[step] = np.where(reset_mask[step], 1.0, message)
            belief = messages[step] * step_potentials[step]
            message = weights.T @ (belief / belief.sum(axis=0))
        boundary_messages, prev_boundary_messages = (
            np.roll(message, 1, axis=1),
            boundary_messages,
        )
        if np.allclose(
            boundary_messages,
            prev_boundary_messages,
            rtol=1e-10,
            atol=0,
            equal_nan=True,
        ):
            return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_positions]
