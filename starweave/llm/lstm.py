"""A bidirectional LSTM in NumPy for binary sequence labelling.

A dense layer projects each input vector. A forward and a backward LSTM process the projections,
and a logistic output layer takes both hidden states concatenated with the projection. Arrays in
the recurrence have shape (time, direction, batch, features), so a single matrix multiplication
covers both directions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from starweave.llm.paired_logistic import sigmoid

Weights = dict[str, np.ndarray]

# Time steps per inference batch, including padding.
STEPS_PER_BATCH = 8192

# Adam's decay rates for the first and second moments of the gradient (beta1 and beta2).
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class TrainingParams:
    """Layer sizes and AdamW hyperparameters. The learning rate decays linearly to 0."""

    dense_size: int = 48
    state_size: int = 24
    n_updates: int = 1200
    batch_size: int = 24
    learning_rate: float = 0.012
    weight_decay: float = 0.05


@dataclass(frozen=True)
class BiLSTM:
    """A bidirectional LSTM classifier, with ``weights`` keyed by parameter name."""

    weights: Weights

    @classmethod
    def untrained(
        cls, n_inputs: int, params: TrainingParams, rng: np.random.Generator
    ) -> "BiLSTM":
        """Create a randomly initialised model. Gate order is input, forget, output, candidate."""
        dense_size = params.dense_size
        state_size = params.state_size

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape)

        weights = {
            "dense": init_weights(n_inputs, dense_size),
            "dense_bias": np.zeros(dense_size),
            "input": init_weights(2, dense_size, 4 * state_size),
            "recurrent": init_weights(2, state_size, 4 * state_size),
            "gate_bias": np.tile(
                np.repeat([0.0, 1.0, 0.0, 0.0], state_size), (2, 1, 1)
            ),
            "output": init_weights(dense_size + 2 * state_size, 1)[:, 0],
            "output_bias": np.zeros(1),
        }
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    def train(
        self,
        sequences: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        params: TrainingParams,
        rng: np.random.Generator,
    ) -> None:
        """Fit the weights to 0/1 labels. Steps labelled below 0 give context but add no loss."""
        first_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        batches = _generate_training_batches(
            [len(seq) for seq in sequences], params.batch_size, rng
        )
        for update, batch in zip(range(1, params.n_updates + 1), batches):
            gradients = self.gradients(
                [sequences[i] for i in batch], [labels[i] for i in batch]
            )
            learning_rate = params.learning_rate * (1 - (update - 1) / params.n_updates)
            for name, gradient in gradients.items():
                first_moments[name] += (1 - MOMENTUM) * (gradient - first_moments[name])
                second_moments[name] += (1 - SQUARE_MOMENTUM) * (
                    gradient**2 - second_moments[name]
                )
                corrected_mean = first_moments[name] / (1 - MOMENTUM**update)
                corrected_rms = (
                    np.sqrt(second_moments[name] / (1 - SQUARE_MOMENTUM**update)) + 1e-7
                )
                decay = params.weight_decay * self.weights[name]
                self.weights[name] -= learning_rate * (
                    corrected_mean / corrected_rms + decay
                )

    def probabilities(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the positive-class probability at each step, using context from both directions."""
        results = [np.empty(0, np.float32)] * len(sequences)
        pending = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        while pending and (max_length := len(sequences[pending[-1]])):
            batch_size = max(STEPS_PER_BATCH // max_length, 1)
            pending, batch = pending[:-batch_size], pending[-batch_size:]
            logits = _ForwardPass(self.weights, [sequences[i] for i in batch]).logits
            for column, i in enumerate(batch):
                results[i] = sigmoid(logits[: len(sequences[i]), column])
        return results

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> Weights:
        """Compute the gradient of the mean log loss over the labelled steps."""
        forward = _ForwardPass(self.weights, sequences)
        targets = _pad_sequences(labels, -1)
        is_labelled = targets >= 0
        d_logits = (
            (sigmoid(forward.logits) - targets)
            * is_labelled
            / max(is_labelled.sum(), 1)
        )
        return forward.backward(d_logits.astype(forward.logits.dtype))


class _ForwardPass:
    """A forward pass over a batch that caches activations for backpropagation through time."""

    def __init__(self, weights: Weights, sequences: Sequence[np.ndarray]):
        self.weights = weights
        self.inputs = _pad_sequences(sequences, 0)
        n_steps = len(self.inputs)
        state_size = weights["recurrent"].shape[1]
        # Reverse each sequence within its own length, so padding comes last in both directions.
        steps = np.arange(n_steps)[:, None]
        lengths = np.array([len(seq) for seq in sequences])
        self.mirror = np.where(steps < lengths, lengths - 1 - steps, steps), np.arange(
            len(lengths)
        )

        self.dense = np.tanh(self.inputs @ weights["dense"] + weights["dense_bias"])
        self.read = self._both_ways(self.dense, self.dense)
        self.gates = self.read @ weights["input"] + weights["gate_bias"]
        self.cells = np.zeros(
            (n_steps + 1, 2, len(sequences), state_size), self.gates.dtype
        )
        self.states = np.zeros_like(self.cells)
        for step, gates in enumerate(self.gates):
            gates += self.states[step] @ weights["recurrent"]
            gates[..., : 3 * state_size] = sigmoid(gates[..., : 3 * state_size])
            gates[..., 3 * state_size :] = np.tanh(gates[..., 3 * state_size :])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            self.cells[step + 1] = (
                forget_gate * self.cells[step] + input_gate * candidate
            )
            self.states[step + 1] = output_gate * np.tanh(self.cells[step + 1])
        forward_states = self.states[1:, 0]
        backward_states = self.states[1:, 1][self.mirror]
        self.seen = np.concatenate(
            [forward_states, backward_states, self.dense], axis=-1
        )
        self.logits = self.seen @ weights["output"] + weights["output_bias"]

    def backward(self, d_logits: np.ndarray) -> Weights:
        """Backpropagate the logit gradients and return the gradient of each weight."""
        weights, size = self.weights, self.cells.shape[-1]
        d_features = d_logits[..., None] * weights["output"]
        d_states = self._both_ways(
            d_features[..., :size], d_features[..., size : 2 * size]
        )

        input_gate, forget_gate, output_gate, candidate = _split_gates(self.gates)
        tanh_cells = np.tanh(self.cells[1:])
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        gate_derivatives = [
            candidate * input_gate * (1 - input_gate),
            self.cells[:-1] * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(gate_derivatives, axis=-1)
        recurrent_transposed = weights["recurrent"].transpose(0, 2, 1).copy()
        d_state = d_cell = 0
        for step in reversed(range(len(d_logits))):
            d_state = d_state + d_states[step]
            d_cell = d_cell + d_state * d_state_d_cell[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=-1)
            d_state = d_gates[step] @ recurrent_transposed
            d_cell = d_cell * forget_gate[step]

        d_lstm_in = d_gates @ weights["input"].transpose(0, 2, 1).copy()
        d_dense = (
            d_features[..., 2 * size :] + d_lstm_in[:, 0] + d_lstm_in[:, 1][self.mirror]
        )
        d_dense *= 1 - self.dense**2
        return {
            "dense": _sum_outer_products(self.inputs, d_dense),
            "dense_bias": d_dense.sum(axis=(0, 1)),
            "input": _sum_outer_products_by_direction(self.read, d_gates),
            "recurrent": _sum_outer_products_by_direction(self.states[:-1], d_gates),
            "gate_bias": d_gates.sum(axis=(0, 2))[:, None],
            "output": _sum_outer_products(self.seen, d_logits[..., None])[:, 0],
            "output_bias": d_logits.sum()[None],
        }

    def _both_ways(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        return np.stack([forward, backward[self.mirror]], axis=1)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    size = gates.shape[-1] // 4
    return [gates[..., start : start + size] for start in range(0, 4 * size, size)]


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


def _sum_outer_products_by_direction(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack([_sum_outer_products(left[:, i], right[:, i]) for i in (0, 1)])


def _pad_sequences(sequences: Sequence[np.ndarray], pad_value: int) -> np.ndarray:
    """Pad the sequences to equal length and stack them into a time-major array."""
    shape = (max(map(len, sequences)), len(sequences), *sequences[0].shape[1:])
    padded = np.full(shape, pad_value, sequences[0].dtype)
    for column, sequence in enumerate(sequences):
        padded[: len(sequence), column] = sequence
    return padded


def _generate_training_batches(
    lengths: list[int], batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield index batches indefinitely, bucketed by sequence length and shuffled each epoch."""
    while lengths:
        order = np.argsort(lengths * rng.uniform(0.5, 1.5, len(lengths)))
        for start in rng.permutation(range(0, len(order), batch_size)):
            yield order[start : start + batch_size]
