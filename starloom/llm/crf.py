"""Linear-chain conditional random field (Lafferty et al., 2001) for BIO (begin, inside, outside) tagging.

Sequences are scored as if padded with an OUTSIDE token at each end. INSIDE cannot follow OUTSIDE.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starloom.llm.training import Adam

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
_FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class CRFModel:
    """Emission weights of shape (feature, tag) and transition scores of shape (previous tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray


def marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on (step, sequence, tag) emissions; return tag marginals and expected transition counts."""
    node_potentials = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    edge_potentials = np.exp(transitions)
    padding = np.broadcast_to(
        np.eye(len(TAGS))[OUTSIDE], (1, *node_potentials.shape[1:])
    )
    node_potentials = np.concatenate([padding, node_potentials, padding])
    forward = node_potentials.copy()
    backward = node_potentials.copy()
    for step in range(1, len(node_potentials)):
        forward[step] *= forward[step - 1] @ edge_potentials
        forward[step] /= forward[step].sum(axis=1, keepdims=True)
        backward[-step - 1] *= backward[-step] @ edge_potentials.T
        backward[-step - 1] /= backward[-step - 1].sum(axis=1, keepdims=True)
    unnormalized = (forward[:-1] @ edge_potentials) * backward[1:]
    normalizers = unnormalized.sum(axis=2, keepdims=True)
    pair_weights = forward[:-1].reshape(-1, len(TAGS)).T @ (
        backward[1:] / normalizers
    ).reshape(-1, len(TAGS))
    return (unnormalized / normalizers)[:-1], pair_weights * edge_potentials


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    num_features: int,
    num_steps: int = 60,
    l2_penalty: float = 0.3,
) -> CRFModel:
    """Fit a CRF to (step, sequence) ``tags`` by regularized maximum likelihood. Feature IDs must be below ``num_features``."""
    params = {
        "weights": np.zeros((num_features, len(TAGS))),
        "transitions": np.zeros((len(TAGS), len(TAGS))),
    }
    optimizer = Adam(params)
    one_hot_tags = np.eye(len(TAGS))[tags]
    padded_tags = np.pad(tags, ((1, 1), (0, 0)), constant_values=OUTSIDE)
    observed_transitions = np.zeros_like(params["transitions"])
    np.add.at(observed_transitions, (padded_tags[:-1], padded_tags[1:]), 1)
    # Deduplicate feature rows: most tokens are ordinary words in ordinary contexts and have identical features.
    unique_features, inverse_indices = np.unique(
        features.reshape(-1, features.shape[2]), axis=0, return_inverse=True
    )
    design_matrix = np.zeros((len(unique_features), num_features), np.float32)
    np.put_along_axis(design_matrix, unique_features, 1, axis=1)
    for _ in range(num_steps):
        params["transitions"][OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
        emissions = (design_matrix @ params["weights"].astype(np.float32))[
            inverse_indices
        ].reshape(one_hot_tags.shape)
        probs, expected_transitions = marginals(
            emissions.astype(float), params["transitions"]
        )
        errors = [
            np.bincount(
                inverse_indices.ravel(), (probs - one_hot_tags)[..., tag].ravel()
            )
            for tag in TAGS
        ]
        grads = {
            "weights": (np.float32(errors) @ design_matrix).T,
            "transitions": expected_transitions - observed_transitions,
        }
        optimizer.step(
            {name: grad + l2_penalty * params[name] for name, grad in grads.items()},
            rate=0.2,
        )
    return CRFModel(params["weights"].astype(np.float32), params["transitions"])


def viterbi(
    emissions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the best-scoring tags for the sequences given by ``starts`` and ``lengths``. Other tokens are OUTSIDE."""
    order = np.argsort(-lengths)
    starts = starts[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    best_scores = np.tile(
        np.where(np.arange(len(TAGS)) == OUTSIDE, 0.0, -np.inf), (len(starts), 1)
    )
    backpointers = []
    for step, num_active in enumerate(active_counts):
        path_scores = best_scores[:num_active, :, None] + transitions
        backpointers.append(path_scores.argmax(axis=1).astype(np.int8))
        best_scores[:num_active] = (
            path_scores.max(axis=1) + emissions[starts[:num_active] + step]
        )

    tags = np.full(len(emissions), OUTSIDE, np.int8)
    current_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step, num_active in reversed(list(enumerate(active_counts))):
        tags[starts[:num_active] + step] = current_tags[:num_active]
        current_tags[:num_active] = backpointers[step][
            np.arange(num_active), current_tags[:num_active]
        ]
    return tags


def _max_transition_loss(transitions: np.ndarray) -> float:
    """Return the maximum transition score lost by retagging a token as OUTSIDE and a following INSIDE as BEGIN."""
    prev_tag, tag, next_tag, after_next = np.meshgrid(TAGS, [BEGIN, INSIDE], TAGS, TAGS)
    new_next = np.where(next_tag == INSIDE, BEGIN, next_tag)
    old_score = (
        transitions[prev_tag, tag]
        + transitions[tag, next_tag]
        + transitions[next_tag, after_next]
    )
    return (
        old_score
        - transitions[prev_tag, OUTSIDE]
        - transitions[OUTSIDE, new_next]
        - transitions[new_next, after_next]
    ).max()


def decode(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode the sequences delimited by ``offsets``.

    A token whose OUTSIDE margin exceeds any possible gain from the surrounding transitions is OUTSIDE on the best path.
    These tokens split the sequences into short segments, which are decoded as a batch without changing the result.
    """
    outside_margin = emissions[:, OUTSIDE] - np.maximum(
        emissions[:, BEGIN], emissions[:, INSIDE]
    )
    outside_margin[:-1] -= np.maximum(emissions[1:, INSIDE] - emissions[1:, BEGIN], 0)
    candidates = np.flatnonzero(outside_margin <= _max_transition_loss(transitions))
    segment_starts = np.flatnonzero(
        (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
    )
    return viterbi(
        emissions,
        candidates[segment_starts],
        np.diff(segment_starts, append=len(candidates)),
        transitions,
    )
