"""A linear-chain conditional random field (Lafferty et al., 2001), vectorized over a batch of sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from barmart.llm.ragged import RaggedArray, concat_ranges

# Number of tokens on each side whose attributes contribute to a token's label.
_CONTEXT_RADIUS = 2
_OFFSETS = range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
_BOUNDARY = "boundary"


class Sequences:
    """A packed batch of token type sequences, with a fixed-size tuple of attributes for each type.

    Tokens are stored in time-major order: all first tokens, then all second tokens, longest sequence first. This
    lets one array operation advance every sequence without padding.
    """

    def __init__(self, type_ids: RaggedArray, attributes: list[tuple[str, ...]]):
        self.attributes = (
            [*attributes, (_BOUNDARY,) * len(attributes[0])]
            if attributes
            else [(_BOUNDARY,)]
        )
        longest_first = np.argsort(-type_ids.lengths, kind="stable")
        lengths = type_ids.lengths[longest_first]
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=1)))
        sequence_idx = longest_first[concat_ranges(0, batch_sizes)]
        self.tokens = type_ids.starts[sequence_idx] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        self.step_bounds = np.concatenate(([0], np.cumsum(batch_sizes)))

        padded = np.full(
            len(type_ids.values) + _CONTEXT_RADIUS * (len(type_ids) + 1),
            len(attributes),
            np.int32,
        )
        positions = self.tokens + _CONTEXT_RADIUS * (sequence_idx + 1)
        padded[positions] = type_ids.values[self.tokens]
        self.context = [padded[positions + offset] for offset in _OFFSETS]

    def links(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) token slices for each time step after the first."""
        steps = range(1, len(self.step_bounds) - 1)
        for step in reversed(steps) if backwards else steps:
            prev_start, start, stop = self.step_bounds[step - 1 : step + 2].tolist()
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)

    def attribute_rows(self, vocab: dict[str, int]) -> np.ndarray:
        """Map each type's attributes to weight rows. Out-of-vocabulary attributes share row `len(vocab)`."""
        return np.array(
            [
                [vocab.get(name, len(vocab)) for name in names]
                for names in self.attributes
            ]
        )

    def emissions(self, type_weights: np.ndarray) -> np.ndarray:
        """Compute emission scores per token and label from weights indexed by (type, offset, label)."""
        scores = np.zeros((len(self.tokens), type_weights.shape[2]), type_weights.dtype)
        for offset, type_ids in enumerate(self.context):
            scores += np.ascontiguousarray(type_weights[:, offset]).take(
                type_ids, axis=0
            )
        return scores


@dataclass(frozen=True)
class Crf:
    attributes: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, sequences: Sequences) -> np.ndarray:
        """Return the labels on each sequence's most likely path, in the original token order."""
        type_weights = self.weights[sequences.attribute_rows(self.attributes)].sum(
            axis=1
        )
        scores = sequences.emissions(type_weights).T.copy()
        first_step = slice(sequences.step_bounds[1])
        for prev, curr in sequences.links():
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path = np.empty(len(sequences.tokens), np.int64)
        for prev, curr in sequences.links(backwards=True):
            path[curr] = scores[:, curr].argmax(axis=0)
            scores[:, prev] += self.transitions[:, path[curr]]
        path[first_step] = scores[:, first_step].argmax(axis=0)
        labels = np.empty_like(path)
        labels[sequences.tokens] = path
        return labels


def train_crf(
    sequences: Sequences,
    labels: np.ndarray,
    n_labels: int,
    l2: float = 0.1,
    max_iter: int = 70,
) -> Crf:
    """Fit a CRF by maximising the conditional likelihood of the token labels, with an L2 penalty."""
    vocab = {
        name: row
        for row, name in enumerate(
            sorted({n for names in sequences.attributes for n in names})
        )
    }
    rows = sequences.attribute_rows(vocab)
    step_pairs = list(sequences.links())
    one_hot = np.eye(n_labels)[labels[sequences.tokens]]
    observed_counts = sum(
        (one_hot[prev].T @ one_hot[curr] for prev, curr in step_pairs),
        np.zeros((n_labels, n_labels)),
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        matrix = params.reshape(-1, n_labels)
        return (
            matrix[n_labels:].reshape(len(vocab) + 1, len(_OFFSETS), n_labels),
            matrix[:n_labels],
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack_params(params)
        emissions = sequences.emissions(weights[rows].sum(axis=1))
        log_partition, marginals, expected_counts = _forward_backward(
            sequences, emissions, transitions
        )
        gradient = l2 * params
        emission_grad = (marginals - one_hot).T
        attribute_grad, transition_grad = unpack_params(gradient)
        type_grad = [
            [np.bincount(ids, grad, len(rows)) for ids in sequences.context]
            for grad in emission_grad
        ]
        np.add.at(attribute_grad, rows, np.transpose(type_grad)[:, None])
        transition_grad += expected_counts - observed_counts
        nll = (
            log_partition
            - (emissions * one_hot).sum()
            - (transitions * observed_counts).sum()
        )
        return nll + l2 / 2 * (params**2).sum(), gradient

    initial_params = np.zeros((n_labels + (len(vocab) + 1) * len(_OFFSETS)) * n_labels)
    return Crf(
        vocab,
        *unpack_params(
            _minimise_lbfgs(loss_and_gradient, initial_params, max_iter).astype(
                np.float32
            )
        ),
    )


def _forward_backward(
    sequences: Sequences, emissions: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, per-token label marginals and expected transition counts."""
    max_scores = emissions.max(axis=1, keepdims=True)
    exp_trans = np.exp(transitions)
    step_pairs = list(sequences.links())
    exp_emissions = np.exp(emissions - max_scores)
    scales = exp_emissions.sum(axis=1, keepdims=True)
    forward = exp_emissions / scales
    backward = np.ones_like(exp_emissions)
    pair_sums = np.zeros_like(exp_trans)
    for prev, curr in step_pairs:
        forward_message = forward[prev] @ exp_trans * exp_emissions[curr]
        scales[curr] = forward_message.sum(axis=1, keepdims=True)
        forward[curr] = forward_message / scales[curr]
    for prev, curr in reversed(step_pairs):
        backward_message = exp_emissions[curr] * backward[curr] / scales[curr]
        backward[prev] = backward_message @ exp_trans.T
        pair_sums += forward[prev].T @ backward_message
    return (
        (np.log(scales) + max_scores).sum(),
        forward * backward,
        pair_sums * exp_trans,
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
):
    """Minimise `objective` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        direction /= max(1, np.abs(direction).max())
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
