"""A linear-chain conditional random field (CRF) with binary labels (Lafferty, McCallum and Pereira, 2001).

A position's emission score is the sum of its feature weights for label 1, and zero for label 0. Adjacent labels
are scored by a 2 x 2 transition matrix, with one matrix per transition type.
"""

from collections import Counter, deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

from tonearm.llm.arrays import sizes_to_offsets

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY = 12
_MIN_FEATURE_COUNT = 2


class Chain(NamedTuple):
    """A labelled sequence. `steps` holds the transition type into each position; the first is ignored."""

    features: Sequence[Sequence[str]]
    steps: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class ChainModel:
    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        num_transition_types: int,
        l2: float = 0.3,
        max_iter: int = 120,
    ) -> "ChainModel":
        """Fit by maximum likelihood using L-BFGS, with an L2 penalty of `l2 / 2` times the squared weights."""
        nll = NegativeLogLikelihood(
            [seq for seq in chains if seq.labels], num_transition_types
        )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = nll.loss_and_gradient(parameters)
            return loss + l2 / 2 * parameters @ parameters, gradient + l2 * parameters

        weights, transitions = nll.split(
            _minimize(objective, np.zeros(nll.size), max_iter)
        )
        return cls(
            dict(zip(nll.names, weights.tolist(), strict=True)), transitions.tolist()
        )

    def decode(
        self, features: Sequence[Sequence[str]], transition_types: Sequence[int]
    ) -> list[bool]:
        """Return the highest-scoring labels by Viterbi decoding. Unknown features are ignored; ties resolve to 0."""
        if not features:
            return []
        emissions = [
            sum(filter(None, map(self.weights.get, names))) for names in features
        ]
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission, transition_type in zip(
            emissions[1:], transition_types[1:], strict=True
        ):
            (t00, t01), (t10, t11) = self.transitions[transition_type]
            backpointers.append(
                (score_1 + t10 > score_0 + t00, score_1 + t11 > score_0 + t01)
            )
            score_0, score_1 = (
                max(score_0 + t00, score_1 + t10),
                max(score_0 + t01, score_1 + t11) + emission,
            )
        labels = [score_1 > score_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


class NegativeLogLikelihood:
    """The negative log-likelihood of non-empty chains, vectorised across chains at each position."""

    def __init__(self, chains: Sequence[Chain], num_transition_types: int):
        features = [names for seq in chains for names in seq.features]
        counts = Counter(chain.from_iterable(features))
        self.names = sorted(
            name for name, count in counts.items() if count >= _MIN_FEATURE_COUNT
        )
        self.size = len(self.names) + 4 * num_transition_types
        vocabulary = {name: index for index, name in enumerate(self.names)}
        feature_ids = [
            sorted(vocabulary[name] for name in names if name in vocabulary)
            for names in features
        ]
        self._columns = np.fromiter(chain.from_iterable(feature_ids), np.int64)
        self._rows = np.repeat(
            np.arange(len(feature_ids)), np.fromiter(map(len, feature_ids), np.int64)
        )
        self._steps = np.fromiter(
            chain.from_iterable(seq.steps for seq in chains), np.int64
        )
        self._labels = np.fromiter(
            chain.from_iterable(seq.labels for seq in chains), np.int64
        )

        lengths = np.array([len(seq.labels) for seq in chains], np.int64)
        starts = sizes_to_offsets(lengths)[:-1]
        self._lasts = starts + lengths - 1
        self._lengths = lengths
        self._waves = [
            starts[lengths > position] + position
            for position in range(1, lengths.max(initial=0))
        ]
        self._followers = np.setdiff1d(np.arange(len(feature_ids)), starts)

    def split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[: len(self.names)], parameters[len(self.names) :].reshape(
            -1, 2, 2
        )

    def loss_and_gradient(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = self.split(parameters)
        labels, edge_idx = self._labels, self._followers
        emissions = np.bincount(self._rows, weights[self._columns], len(labels)).astype(
            float
        )
        state_scores = np.column_stack([np.zeros_like(emissions), emissions])
        edge_scores = transitions[self._steps] + state_scores[:, None, :]

        forward = state_scores.copy()
        backward = np.zeros_like(state_scores)
        for positions in self._waves:
            path_scores = forward[positions - 1, :, None] + edge_scores[positions]
            forward[positions] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for positions in reversed(self._waves):
            path_scores = edge_scores[positions] + backward[positions, None, :]
            backward[positions - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
        log_z = np.logaddexp(*forward[self._lasts].T)
        backward -= np.repeat(log_z, self._lengths)[:, None]

        state_grad = np.exp(forward[:, 1] + backward[:, 1]) - labels
        edge_grad = np.exp(
            forward[edge_idx - 1, :, None]
            + edge_scores[edge_idx]
            + backward[edge_idx, None, :]
        )
        edge_grad[np.arange(len(edge_idx)), labels[edge_idx - 1], labels[edge_idx]] -= 1
        transition_idx = 4 * self._steps[edge_idx, None] + np.arange(4)
        gradient = [
            np.bincount(self._columns, state_grad[self._rows], len(weights)),
            np.bincount(transition_idx.ravel(), edge_grad.ravel(), transitions.size),
        ]
        score = (
            emissions @ labels
            + transitions[
                self._steps[edge_idx], labels[edge_idx - 1], labels[edge_idx]
            ].sum()
        )
        return log_z.sum() - score, np.concatenate(gradient)


def _minimize(
    objective: Objective, parameters: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY)
    loss, gradient = objective(parameters)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-4:
            break
        step = -_inverse_hessian_times(gradient, history)
        while (trial := objective(parameters + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        if trial[0] >= loss:
            break
        history.append((step, trial[1] - gradient))
        parameters, (loss, gradient) = parameters + step, trial
    return parameters


def _inverse_hessian_times(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
