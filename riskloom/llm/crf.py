"""Linear-chain conditional random field (CRF) inference over a batch of concatenated sequences."""

from __future__ import annotations

import numpy as np

# Words are split into chunks (lanes) of this length, and each step is vectorized across lanes.
LANE_WORDS = 128


class Lattice:
    """The forward-backward pass over a label-by-word score matrix, where ``is_start`` marks each sequence's start.

    ``transitions[a, b]`` is the score for label ``b`` following label ``a``.
    """

    def __init__(
        self, scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
    ) -> None:
        self.firsts = is_start
        self.steps = np.exp(transitions - transitions.max())
        self.potentials = np.exp(scores - scores.max(axis=0))
        self.forward = _forward_messages(self.potentials, is_start, self.steps.T)
        self.backward = _forward_messages(
            self.potentials[:, ::-1], np.roll(is_start, -1)[::-1], self.steps
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each word, given its full sequence."""
        joint = self.forward * self.potentials * self.backward
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        has_previous = ~self.firsts[1:]
        alpha = (self.forward * self.potentials)[:, :-1][:, has_previous]
        beta = (self.potentials * self.backward)[:, 1:][:, has_previous]
        return self.steps * (
            (alpha / (alpha * (self.steps @ beta)).sum(axis=0)) @ beta.T
        )


def _forward_messages(
    potentials: np.ndarray, is_start: np.ndarray, transition_weights: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized forward message to each word from the preceding words in its sequence.

    Each lane starts from a uniform message, then from the previous lane's final message, until convergence. The result
    is exact after one sweep per lane, but the effect of the initial message decays quickly, so two usually suffice.
    """
    num_labels, num_words = potentials.shape
    num_lanes = num_words // LANE_WORDS + 1
    padding = num_lanes * LANE_WORDS - num_words
    padded = np.pad(potentials, [(0, 0), (0, padding)], constant_values=1)
    potentials = (
        padded.reshape(num_labels, num_lanes, LANE_WORDS).transpose(2, 0, 1).copy()
    )
    reset_lanes = [
        np.flatnonzero(step)
        for step in np.pad(is_start, (0, padding)).reshape(num_lanes, LANE_WORDS).T
    ]
    messages = np.ones((LANE_WORDS + 1, num_labels, num_lanes))
    for _ in range(num_lanes):
        messages[0][:, 1:] = boundary_messages = messages[-1][:, :-1].copy()
        for step in range(LANE_WORDS):
            messages[step][:, reset_lanes[step]] = 1
            belief = messages[step] * potentials[step]
            np.matmul(
                transition_weights, belief / belief.sum(axis=0), out=messages[step + 1]
            )
        if np.allclose(boundary_messages, messages[-1][:, :-1], rtol=1e-10, atol=0):
            break
    return messages[:-1].transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]
