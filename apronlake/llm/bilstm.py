"""A numpy bidirectional LSTM for binary sequence labeling.

Arrays have shape (timestep, direction, sequence, unit), so both directions are computed together.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_EMBEDDING_UNITS = 32
_HIDDEN_UNITS = 16
_BATCH_STEPS = 1024
_LEARNING_RATE = 0.02


class Weights(NamedTuple):
    """Parameters of the ReLU embedding, both LSTM directions and an output layer over all three."""

    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    @classmethod
    def random(cls, num_features: int, rng: np.random.Generator) -> "Weights":
        gate_units = 4 * _HIDDEN_UNITS
        shapes = [
            (num_features, _EMBEDDING_UNITS),
            (2, _EMBEDDING_UNITS, gate_units),
            (2, _HIDDEN_UNITS, gate_units),
            (2, 1, gate_units),
            (_EMBEDDING_UNITS + 2 * _HIDDEN_UNITS,),
        ]
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """Compute ``logits`` for a batch from its concatenated sequence embeddings."""

    def __init__(self, weights: Weights, embedded: np.ndarray, lengths: Sequence[int]):
        self._weights, self._embedded = weights, embedded
        seq_ids = np.repeat(np.arange(len(lengths)), lengths)
        positions = np.concatenate([np.arange(length) for length in lengths])
        timesteps = np.column_stack(
            [positions, np.asarray(lengths)[seq_ids] - 1 - positions]
        )
        self._places = timesteps, np.arange(2), seq_ids[:, None]

        shape = max(lengths), 2, len(lengths)
        self._inputs = np.zeros((*shape, _EMBEDDING_UNITS), embedded.dtype)
        self._inputs[self._places] = embedded[:, None]
        self._gates = self._inputs @ weights.input + weights.bias
        self._hidden = np.zeros(
            (shape[0] + 1, *shape[1:], _HIDDEN_UNITS), embedded.dtype
        )
        self._cells = np.zeros_like(self._hidden)
        in_gate, forget_gate, out_gate, cell_gate = np.split(self._gates, 4, axis=-1)
        for t, gates in enumerate(self._gates):
            gates[:] = _sigmoid(gates + self._hidden[t] @ weights.recurrent)
            self._cells[t + 1] = forget_gate[t] * self._cells[t] + in_gate[t] * (
                2 * cell_gate[t] - 1
            )
            self._hidden[t + 1] = out_gate[t] * np.tanh(self._cells[t + 1])

        context = self._hidden[1:][self._places].reshape(len(embedded), -1)
        self._read = np.hstack([embedded, context])
        self.logits = self._read @ weights.output

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        weights = self._weights
        d_logits = (_sigmoid(self.logits) - labels) / len(labels)
        d_embedded, d_context = np.hsplit(
            np.outer(d_logits, weights.output), [_EMBEDDING_UNITS]
        )
        d_hidden = np.zeros_like(self._hidden)
        d_hidden[1:][self._places] = d_context.reshape(-1, 2, _HIDDEN_UNITS)

        in_gate, forget_gate, out_gate, cell_gate = np.split(self._gates, 4, axis=-1)
        cell_tanh = np.tanh(self._cells[1:])
        local_grads = np.concatenate(
            [2 * cell_gate - 1, self._cells[:-1], cell_tanh, 2 * in_gate], axis=-1
        )
        d_gates = local_grads * self._gates * (1 - self._gates)
        dh_dc, d_cell = out_gate * (1 - cell_tanh**2), 0
        for t in reversed(range(len(d_gates))):
            d_cell = d_cell + d_hidden[t + 1] * dh_dc[t]
            d_gates[t] *= np.concatenate(
                [d_cell, d_cell, d_hidden[t + 1], d_cell], axis=-1
            )
            d_hidden[t] += d_gates[t] @ weights.recurrent.mT
            d_cell = d_cell * forget_gate[t]

        d_embedded = d_embedded + (d_gates @ weights.input.mT)[self._places].sum(axis=1)
        return Weights(
            embedding=features.T @ (d_embedded * (self._embedded > 0)),
            input=(self._inputs.mT @ d_gates).sum(axis=0),
            recurrent=(self._hidden[:-1].mT @ d_gates).sum(axis=0),
            bias=d_gates.sum(axis=(0, 2))[:, None],
            output=d_logits @ self._read,
        )


def embed(weights: Weights, features: np.ndarray) -> np.ndarray:
    """Project a sequence's features to the low-dimensional embeddings used as LSTM input."""
    return np.maximum(features @ weights.embedding, 0)


def _batches(sequences: Sequence[np.ndarray]) -> Iterator[list[int]]:
    """Yield index batches of non-empty sequences, bucketed by length to reduce padding."""
    batch = []
    for length, index in sorted(
        (len(sequence), i) for i, sequence in enumerate(sequences)
    ):
        if batch and length * (len(batch) + 1) > _BATCH_STEPS:
            yield batch
            batch = []
        if length:
            batch.append(index)
    if batch:
        yield batch


def predict(weights: Weights, embedded: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Predict labels for embedded sequences of any length."""
    labels = [np.zeros(0, bool)] * len(embedded)
    for batch in _batches(embedded):
        lengths = [len(embedded[i]) for i in batch]
        logits = ForwardPass(
            weights, np.vstack([embedded[i] for i in batch]), lengths
        ).logits
        for i, seq_labels in zip(batch, np.split(logits > 0, np.cumsum(lengths))):
            labels[i] = seq_labels
    return labels


def train(
    features: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    tolerance: float,
    seed: int = 0,
) -> Weights:
    """Train with Adam and learning rate decay.

    Stop when an epoch reduces the mean loss by less than ``tolerance``.
    """
    rng = np.random.default_rng(seed)
    weights = Weights.random(features[0].shape[1], rng)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    batches = list(_batches(features))
    lr = _LEARNING_RATE
    num_updates = 0
    prev_loss = np.inf
    while True:
        rng.shuffle(batches)
        losses = []
        for batch in batches:
            inputs = np.vstack([features[i] for i in batch])
            targets = np.concatenate([labels[i] for i in batch]).astype(np.float32)
            result = ForwardPass(
                weights, embed(weights, inputs), [len(labels[i]) for i in batch]
            )
            losses.append(
                np.mean(np.logaddexp(0, result.logits) - targets * result.logits)
            )
            num_updates += 1
            step_size = lr * (1 - 0.99**num_updates) ** 0.5 / (1 - 0.9**num_updates)
            gradients = result.gradients(inputs, targets)
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                weights, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
        if not prev_loss - np.mean(losses) >= tolerance:
            return weights
        prev_loss, lr = np.mean(losses), lr * 0.75
