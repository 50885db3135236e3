"""A character-level bidirectional LSTM with a linear-chain CRF layer, implemented in NumPy.

Arrays have time as the first axis and batch as the last, with the two directions stacked in
between, so each time step is a single matrix multiplication. Gates use softsign, which is much
cheaper than exponential activations. The model is small enough to run on every character of a corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

OUTSIDE_TAG = 0

_EMBEDDING_DIM = 7
_HIDDEN_DIM = 8
# Each step's input concatenates the character embedding, previous hidden state and a bias term of 1.
_EMBEDDING_SLICE = slice(0, _EMBEDDING_DIM)
_HIDDEN_SLICE = slice(_EMBEDDING_DIM, _EMBEDDING_DIM + _HIDDEN_DIM)
_INPUT_DIM = _EMBEDDING_DIM + _HIDDEN_DIM + 1

_BATCH_SIZE = 48
_LEARNING_RATE = 0.04
_MAX_GRADIENT_NORM = 5.0


class BiLstmCrf(NamedTuple):
    """Model weights. ``gates`` holds the input, forget, output and candidate rows per direction."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, vocab_size: int, num_tags: int, rng: np.random.Generator
    ) -> BiLstmCrf:
        """Initialize random weights, with a positive bias so the forget gates start open."""
        gates = rng.normal(0, 0.4, (2, 4 * _HIDDEN_DIM, _INPUT_DIM))
        gates[:, _HIDDEN_DIM : 2 * _HIDDEN_DIM, -1] += 2
        embedding = rng.normal(0, 0.5, (_EMBEDDING_DIM, vocab_size))
        output = rng.normal(0, 0.4, (num_tags, 2 * _HIDDEN_DIM))
        weights = (
            embedding,
            gates,
            output,
            np.zeros((num_tags, 1)),
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Compute emission scores of shape (time, tag, batch) from symbols of shape (time, batch)."""
        hidden = np.empty(
            (len(symbols), 2, _HIDDEN_DIM, symbols.shape[1]), self.gates.dtype
        )
        for t, step in enumerate(self._unroll(symbols)):
            hidden[t, 0], hidden[-1 - t, 1] = step.hidden
        return (
            self.output @ hidden.reshape(len(symbols), 2 * _HIDDEN_DIM, -1) + self.bias
        )

    def gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, BiLstmCrf]:
        """Return the negative log-likelihood of the batch's tags and its gradient."""
        steps = _LstmStep(*map(np.stack, zip(*self._unroll(symbols), strict=True)))
        hidden = _reverse_backward_states(steps.hidden).reshape(
            len(symbols), 2 * _HIDDEN_DIM, -1
        )
        loss, d_scores, d_transitions = _crf_gradient(
            self.output @ hidden + self.bias, self.transitions, tags
        )
        d_hidden = _reverse_backward_states(
            (self.output.T @ d_scores).reshape(steps.hidden.shape)
        )
        d_preact = self._through_time(steps, d_hidden)
        d_embedded = _reverse_backward_states(
            self.gates[..., _EMBEDDING_SLICE].mT @ d_preact
        ).sum(axis=1)
        vocab_size = self.embedding.shape[1]
        d_embedding = [
            np.bincount(symbols.ravel(), d_embedded[:, row].ravel(), vocab_size)
            for row in range(_EMBEDDING_DIM)
        ]
        return loss, BiLstmCrf(
            np.array(d_embedding, self.embedding.dtype),
            (d_preact @ steps.inputs.mT).sum(axis=0),
            (d_scores @ hidden.mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        )

    def _unroll(self, symbols: np.ndarray) -> Iterator[_LstmStep]:
        """Yield each time step for both directions; the second reads the windows in reverse."""
        batch_size = symbols.shape[1]
        embedded = self.embedding.take(symbols, axis=1)
        cell = hidden = np.zeros((2, _HIDDEN_DIM, batch_size), self.gates.dtype)
        for t in range(len(symbols)):
            inputs = np.empty((2, _INPUT_DIM, batch_size), self.gates.dtype)
            inputs[0, _EMBEDDING_SLICE] = embedded[:, t]
            inputs[1, _EMBEDDING_SLICE] = embedded[:, -1 - t]
            inputs[:, _HIDDEN_SLICE] = hidden
            inputs[:, -1] = 1
            gates = _softsign(self.gates @ inputs).reshape(
                2, 4, _HIDDEN_DIM, batch_size
            )
            gates[:, :3] += 1
            gates[:, :3] *= 0.5
            cell = gates[:, 1] * cell
            cell += gates[:, 0] * gates[:, 3]
            hidden = _softsign(cell)
            hidden *= gates[:, 2]
            yield _LstmStep(inputs, gates, cell, hidden)

    def _through_time(self, steps: _LstmStep, d_hidden: np.ndarray) -> np.ndarray:
        """Backpropagate through time from the hidden states to the gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(steps.gates, 2, 0)
        cell_activation = _softsign(steps.cell)
        prev_cell = np.concatenate([np.zeros_like(steps.cell[:1]), steps.cell[:-1]])
        cell_derivative = output_gate * _softsign_derivative(cell_activation)
        d_preact = np.stack([candidate, prev_cell, cell_activation, input_gate], axis=2)
        d_preact[:, :, :3] *= 0.5 * _softsign_derivative(2 * steps.gates[:, :, :3] - 1)
        d_preact[:, :, 3] *= _softsign_derivative(candidate)
        d_preact_flat = d_preact.reshape(len(d_preact), 2, 4 * _HIDDEN_DIM, -1)
        recurrent_weights = np.ascontiguousarray(self.gates[..., _HIDDEN_SLICE].mT)
        d_cell = d_hidden_next = 0
        for t in reversed(range(len(d_preact))):
            d_state = d_hidden[t] + d_hidden_next
            d_cell = d_cell + d_state * cell_derivative[t]
            for gate, factor in enumerate((d_cell, d_cell, d_state, d_cell)):
                d_preact[t, :, gate] *= factor
            d_cell = d_cell * forget_gate[t]
            d_hidden_next = recurrent_weights @ d_preact_flat[t]
        return d_preact_flat


class _LstmStep(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


def train(
    network: BiLstmCrf,
    symbols: np.ndarray,
    tags: np.ndarray,
    num_steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the weights in place with Adam on random mini-batches of windows."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch = rng.integers(symbols.shape[1], size=_BATCH_SIZE)
        _, grads = network.gradient(symbols[:, batch], tags[:, batch])
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        scale = 1 / max(_BATCH_SIZE, grad_norm / _MAX_GRADIENT_NORM)
        learning_rate = _LEARNING_RATE * min(1, 3 * (1 - step / (num_steps + 1)))
        learning_rate *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (scale * grad - m)
            v += 0.01 * (np.square(scale * grad) - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)


def decode_tags(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the best tag sequence from (tag, position) scores, with `OUTSIDE_TAG` on either side.

    A run of other tags can be on the best path only if it scores higher than staying outside. An
    upper bound on that gain prunes nearly all positions, and Viterbi decodes the remaining segments.
    """
    relative_transitions = transitions - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    max_incoming = relative_transitions[1:, 1:].max(axis=0)
    boundary_score = (
        relative_transitions[OUTSIDE_TAG, 1:] - max_incoming
    ).max() + relative_transitions[1:, OUTSIDE_TAG].max()
    gains = np.zeros(scores.shape[1] + 1)
    gains[1:] = (scores[1:] + max_incoming[:, None]).max(axis=0) - scores[OUTSIDE_TAG]
    prefix_sums = gains.cumsum()
    max_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    tags = np.full(scores.shape[1], OUTSIDE_TAG, np.uint8)
    for start, end in runs(max_run_gain + boundary_score > 0):
        tags[start:end] = _viterbi(scores[:, start:end].T, relative_transitions)
    return tags


def compute_tag_marginals(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Return the CRF marginal probability of each given tag, from (tag, position) scores."""
    _, d_scores, _ = _crf_gradient(scores.T[:, :, None], transitions, tags[:, None])
    return 1 + d_scores[np.arange(len(tags)), tags, 0]


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and end of each run of equal non-zero values."""
    if not values.any():
        return []
    edges = np.flatnonzero(np.diff(values, prepend=0, append=0)).tolist()
    return [
        (start, end)
        for start, end in zip(edges, edges[1:], strict=False)
        if values[start]
    ]


def _viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    backpointers = np.zeros(scores.shape, np.uint8)
    best_scores = transitions[OUTSIDE_TAG].astype(np.float64) + scores[0]
    for position in range(1, len(scores)):
        candidate_scores = best_scores[:, None] + transitions
        backpointers[position] = candidate_scores.argmax(axis=0)
        best_scores = candidate_scores.max(axis=0) + scores[position]
    path = np.empty(len(scores), np.uint8)
    path[-1] = (best_scores + transitions[:, OUTSIDE_TAG]).argmax()
    for position in range(len(scores) - 1, 0, -1):
        path[position - 1] = backpointers[position, path[position]]
    return path


def _crf_gradient(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple:
    """Compute the loss and gradients (expected minus true counts) with scaled forward-backward."""
    shifted = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales
    for t in range(len(exp_scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    true_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (shifted * one_hot).sum()
        - (transitions * true_counts).sum()
    )
    d_scores = forward * backward - one_hot
    d_transitions = expected_counts - true_counts
    return (
        float(loss),
        d_scores.astype(scores.dtype),
        d_transitions.astype(scores.dtype),
    )


def _softsign(values: np.ndarray) -> np.ndarray:
    result = np.abs(values)
    result += 1
    return np.divide(values, result, out=result)


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activation))


def _reverse_backward_states(states: np.ndarray) -> np.ndarray:
    """Reverse the backward direction's states to convert between step order and character order."""
    return np.stack([states[:, 0], states[::-1, 1]], axis=1)
