"""Forward-backward inference in a linear-chain conditional random field."""

import numpy as np

from sunsieve.llm.arrays import positions_within_runs


class LinearChainBatch:
    """Label probabilities for a batch of sequences, computed from log-space scores.

    ``emissions`` has one row per item and one column per label, with all sequences concatenated.
    ``lengths`` gives the length of each sequence. ``transitions[a, b]`` is the score for label
    ``b`` following label ``a``.

    Items are packed in time-major order, longest sequence first, so each time step is a single
    matrix product over all sequences. Each step is rescaled to stay numerically stable for
    sequences of any length.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
    ):
        positions = positions_within_runs(lengths)
        batch_sizes = np.bincount(positions)
        offsets = np.cumsum(batch_sizes) - batch_sizes
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._places = offsets[positions] + np.repeat(ranks, lengths)
        self._followers = np.flatnonzero(positions)
        self._moves = np.exp(transitions - transitions.max())
        self._evidence = np.empty(emissions.shape)
        self._evidence[self._places] = np.exp(
            emissions - emissions.max(axis=1, keepdims=True)
        )
        steps = list(zip(offsets.tolist(), batch_sizes.tolist()))
        self._forward = self._run_forward(steps)
        self._backward = self._run_backward(steps)

    def _run_forward(self, steps: list[tuple[int, int]]) -> np.ndarray:
        """Compute forward probabilities, rescaling the evidence in place so they sum to one."""
        forward = np.empty_like(self._evidence)
        ones = np.ones((len(self._moves), 1))
        prior = np.ones((1, len(self._moves)))
        for offset, count in steps:
            step_slice = slice(offset, offset + count)
            evidence = self._evidence[step_slice]
            belief = forward[step_slice]
            np.multiply(prior[:count], evidence, out=belief)
            normalizer = belief.dot(ones)
            belief /= normalizer
            evidence /= normalizer
            prior = belief.dot(self._moves)
        return forward

    def _run_backward(self, steps: list[tuple[int, int]]) -> np.ndarray:
        backward = np.ones_like(self._evidence)
        reverse_transitions = self._moves.T.copy()
        for (offset, count), (prev_offset, _) in zip(steps[::-1], steps[-2::-1]):
            step_slice = slice(offset, offset + count)
            message = self._evidence[step_slice] * backward[step_slice]
            message.dot(
                reverse_transitions, out=backward[prev_offset : prev_offset + count]
            )
        return backward

    def marginals(self) -> np.ndarray:
        """Return the probability of each label at each item, given the item's whole sequence."""
        return (self._forward * self._backward).take(self._places, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        prev_idx = self._places[self._followers - 1]
        next_idx = self._places[self._followers]
        message = self._evidence[next_idx] * self._backward[next_idx]
        return self._moves * (self._forward[prev_idx].T @ message)
