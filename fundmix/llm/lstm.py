"""A NumPy implementation of a bidirectional LSTM for sequence labelling.

Sequences are concatenated into one matrix. Each time step processes only the active sequences, so no padding is
needed and a long sequence adds no work for the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fundmix.llm.ragged import lengths_to_bounds, concat_ranges


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * values))


def _iter_time_steps(bounds: np.ndarray, backward: bool) -> Iterator[np.ndarray]:
    """Yield each time step's row indices. Sequences are sorted longest first, so the active ones form a prefix."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, stride = (
        (bounds[1:][order] - 1, -1) if backward else (bounds[:-1][order], 1)
    )
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield starts[:n_active] + stride * step


@dataclass
class BiLstm:
    """A bidirectional LSTM with a binary output layer.

    The first axis of ``reading`` (the input weights), ``recurrent`` and ``bias`` is the direction. The last axis
    holds the input, forget and output gates and the candidate cell state, in that order.
    """

    reading: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLstm":
        shapes = (
            (2, input_size, 4 * hidden_size),
            (2, hidden_size, 4 * hidden_size),
            (2, 4 * hidden_size),
            (2, hidden_size),
            (1,),
        )
        scales = 0.01, 0.5 / np.sqrt(hidden_size), 0, 1 / np.sqrt(hidden_size), 0
        return cls(
            *(
                rng.normal(0, scale, shape).astype(np.float32)
                for shape, scale in zip(shapes, scales)
            )
        )

    def _run(
        self,
        inputs: np.ndarray,
        bounds: np.ndarray,
        direction: int,
        cache: list | None = None,
    ) -> np.ndarray:
        """Return every row's hidden state in one direction, saving activations for backpropagation to ``cache`` if given."""
        size = self.output.shape[1]
        input_proj = inputs @ self.reading[direction] + self.bias[direction]
        states = np.zeros((len(inputs), size), inputs.dtype)
        hidden = cell = np.zeros((len(bounds) - 1, size), inputs.dtype)
        for rows in _iter_time_steps(bounds, backward=bool(direction)):
            prev_hidden = hidden[: len(rows)]
            prev_cell = cell[: len(rows)]
            preact = input_proj[rows] + prev_hidden @ self.recurrent[direction]
            gates = _sigmoid(preact[:, : 3 * size])
            candidate = np.tanh(preact[:, 3 * size :])
            cell = gates[:, :size] * candidate + gates[:, size : 2 * size] * prev_cell
            tanh_cell = np.tanh(cell)
            states[rows] = hidden = gates[:, 2 * size :] * tanh_cell
            if cache is not None:
                cache.append(
                    (rows, prev_hidden, prev_cell, gates, candidate, tanh_cell)
                )
        return states

    def probabilities(self, inputs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row, given its whole sequence."""
        return _sigmoid(
            sum(
                self._run(inputs, bounds, direction) @ self.output[direction]
                for direction in (0, 1)
            )
            + self.output_bias
        )

    def gradients(
        self, inputs: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute the gradients of the mean cross-entropy loss using backpropagation through time."""
        size, caches = self.output.shape[1], ([], [])
        states = [
            self._run(inputs, bounds, direction, caches[direction])
            for direction in (0, 1)
        ]
        logits = (
            states[0] @ self.output[0] + states[1] @ self.output[1] + self.output_bias
        )
        d_logits = (_sigmoid(logits) - labels) / len(inputs)
        grads = BiLstm(*map(np.zeros_like, vars(self).values()))
        grads.output_bias[0] = d_logits.sum()
        for direction, cache in enumerate(caches):
            d_input_proj = np.zeros((len(inputs), 4 * size), inputs.dtype)
            d_hidden_next, d_cell_next = np.zeros(
                (2, len(bounds) - 1, size), inputs.dtype
            )
            for rows, prev_hidden, prev_cell, gates, candidate, tanh_cell in reversed(
                cache
            ):
                d_hidden = (
                    d_hidden_next[: len(rows)]
                    + d_logits[rows, None] * self.output[direction]
                )
                d_cell = d_cell_next[: len(rows)] + d_hidden * gates[:, 2 * size :] * (
                    1 - tanh_cell**2
                )
                d_gates = np.hstack(
                    [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell]
                )
                d_preact = np.hstack(
                    [
                        d_gates * gates * (1 - gates),
                        d_cell * gates[:, :size] * (1 - candidate**2),
                    ]
                )
                d_input_proj[rows] = d_preact
                grads.recurrent[direction] += prev_hidden.T @ d_preact
                d_hidden_next[: len(rows)] = d_preact @ self.recurrent[direction].T
                d_cell_next[: len(rows)] = d_cell * gates[:, size : 2 * size]
            grads.reading[direction], grads.bias[direction] = (
                inputs.T @ d_input_proj,
                d_input_proj.sum(axis=0),
            )
            grads.output[direction] = d_logits @ states[direction]
        return grads


def train_lstm(
    inputs: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 16,
    epochs: int = 8,
    seed: int = 0,
) -> BiLstm:
    """Train using Adam with weight decay and linear learning rate decay, batching sequences of similar length."""
    rng = np.random.default_rng(seed)
    lengths = np.diff(bounds)
    model = BiLstm.untrained(inputs.shape[1], hidden_size, rng)
    batches = np.array_split(
        np.argsort(lengths * rng.uniform(1, 2, len(lengths))), -(-len(lengths) // 32)
    )
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights))
        for weights in vars(model).values()
    ]
    for step, batch in enumerate((batches[i] for i in batch_order), 1):
        rows = concat_ranges(bounds[batch], lengths[batch])
        grads = model.gradients(
            inputs[rows], lengths_to_bounds(lengths[batch]), labels[rows]
        )
        lr = 0.02 * (1 - (step - 1) / len(batch_order))
        for weights, grad, (mean, mean_sq) in zip(
            vars(model).values(), vars(grads).values(), moments
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            weights -= lr * (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-4)
                + 0.1 * weights
            )
    return model
