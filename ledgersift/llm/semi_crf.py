"""Inference in a semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004).

A labelling segments a text's tokens into bounded-length entities and non-entity tokens. Its score is the sum of
the entity scores, plus ``transitions[a, b]`` wherever an entity of kind ``b`` directly follows one of kind ``a``.
Non-entity tokens score zero.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class Segments(NamedTuple):
    """Candidate entity spans as parallel arrays of text index, start token and exclusive end token."""

    texts: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


def find_viable_entities(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment (row) and kind (column) indices of ``scores`` that can appear in an optimal labelling.

    An entity whose score is negative even with the best transitions on both sides can be safely pruned.
    """
    best_gain = transitions.max(axis=0, initial=0) + transitions.max(axis=1, initial=0)
    return np.divmod(np.flatnonzero(scores > -best_gain), scores.shape[1])


def decode_best_labelling(
    segments: Segments, scores: np.ndarray, transitions: np.ndarray
) -> list[tuple[int, int]]:
    """Return the segment index and kind of every entity in each text's highest-scoring labelling."""
    segment_ids, kinds = find_viable_entities(scores, transitions)
    order = np.lexsort((segments.ends[segment_ids], segments.texts[segment_ids]))
    segment_ids, kinds = segment_ids[order], kinds[order]
    columns = [
        values.tolist()
        for values in (segments.firsts[segment_ids], segments.ends[segment_ids], kinds)
    ]
    columns.append(scores[segment_ids, kinds].tolist())
    text_boundaries = [
        *np.flatnonzero(np.diff(segments.texts[segment_ids], prepend=-1)),
        len(segment_ids),
    ]
    selected = [
        start + offset
        for start, end in pairwise(text_boundaries)
        for offset in _viterbi(*[column[start:end] for column in columns], transitions)
    ]
    return list(zip(segment_ids[selected].tolist(), kinds[selected].tolist()))


def _viterbi(
    starts: list[int],
    ends: list[int],
    kinds: list[int],
    scores: list[float],
    transitions: np.ndarray,
) -> list[int]:
    """Decode the best path through one text's entities, sorted by end. Paths are tracked as (score, last entity)."""
    path_scores = []
    backpointers = []
    prefix_best = [(0.0, -1)]
    for entity, (start, kind, score) in enumerate(zip(starts, kinds, scores)):
        adjacent = range(bisect_left(ends, start), bisect_right(ends, start))
        extensions = [
            (path_scores[index] + transitions[kinds[index], kind], index)
            for index in adjacent
        ]
        best_score, previous = max([prefix_best[adjacent.start], *extensions])
        path_scores.append(best_score + score)
        backpointers.append(previous)
        prefix_best.append(max(prefix_best[-1], (path_scores[-1], entity)))
    path = [prefix_best[-1][1]]
    while path[-1] >= 0:
        path.append(backpointers[path[-1]])
    return path[-2::-1]


def compute_marginals(
    segments: Segments, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each segment and kind, and the expected count of each transition.

    Runs forward-backward in log space over a batch of short texts. Label 0 is "outside", followed by the entity kinds.
    """
    n_texts = segments.texts.max(initial=0) + 1
    n_tokens = segments.ends.max(initial=1)
    max_length = (segments.ends - segments.firsts).max(initial=1)
    n_labels = scores.shape[1] + 1
    padded_transitions = np.pad(transitions.astype(float), ((1, 0), (1, 0)))
    lattice = np.full((n_tokens, max_length, n_texts, n_labels), -np.inf)
    lattice[:, 0, :, 0] = 0
    lattice[
        segments.firsts, segments.ends - segments.firsts - 1, segments.texts, 1:
    ] = scores

    # Forward (alpha) and backward (beta) log scores for segments that end or start at each token.
    alpha_end, alpha_start, beta_end, beta_start = np.full(
        (4, n_tokens + max_length + 1, n_texts, n_labels), -np.inf
    )
    alpha_end[0, :, 0] = beta_end[n_tokens] = 0
    for token in range(n_tokens):
        alpha_start[token] = _log_matmul(alpha_end[token], padded_transitions)
        alpha_window = alpha_end[token + 1 : token + 1 + max_length]
        np.logaddexp(
            alpha_window, alpha_start[token] + lattice[token], out=alpha_window
        )
    for token in reversed(range(n_tokens)):
        beta_start[token] = np.logaddexp.reduce(
            lattice[token] + beta_end[token + 1 : token + 1 + max_length]
        )
        beta_end[token] = _log_matmul(beta_start[token], padded_transitions.T)

    log_z = beta_end[0, :, :1]
    context_scores = (
        alpha_start[segments.firsts, segments.texts]
        + beta_end[segments.ends, segments.texts]
    )
    pair_log_probs = (
        (alpha_end - log_z)[:n_tokens, :, 1:, None]
        + beta_start[:n_tokens, :, None, 1:]
        + transitions
    )
    return np.exp(context_scores[:, 1:] + scores - log_z[segments.texts]), np.exp(
        pair_log_probs
    ).sum(axis=(0, 1))


def _log_matmul(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    row_max = vectors.max(axis=1, keepdims=True)
    return row_max + np.log(np.exp(vectors - row_max) @ np.exp(matrix))
