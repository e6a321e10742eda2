"""NumPy implementation of a bidirectional LSTM for sequence labelling.

Sequences are stored as a ragged array. Each time step processes all active sequences as one batch,
so variable-length inputs need no padding or truncation.
"""

import numpy as np

from barovane.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights. Gate order is input, forget, output, candidate."""
    weights = {
        "readout": rng.normal(0, 0.1, 2 * hidden_size),
        "readout_bias": np.zeros(1),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = rng.normal(
            0, input_size**-0.5, (input_size, 4 * hidden_size)
        )
        weights[f"{direction}_hidden"] = rng.normal(
            0, 0.5 * hidden_size**-0.5, (hidden_size, 4 * hidden_size)
        )
        weights[f"{direction}_bias"] = np.zeros(4 * hidden_size)
    return weights


class ForwardPass:
    """A forward pass over ``inputs`` that caches the activations needed for backpropagation."""

    def __init__(self, weights: Weights, inputs: np.ndarray, offsets: np.ndarray):
        self.weights = weights
        self.sweeps = [
            _DirectionalPass(weights, direction, inputs, offsets)
            for direction in _DIRECTIONS
        ]
        self.states = np.hstack([layer.hidden[:-1] for layer in self.sweeps])
        self.logits = self.states @ weights["readout"] + weights["readout_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the weight and input gradients."""
        grad_weights = {
            "readout": grad_logits @ self.states,
            "readout_bias": grad_logits.sum(keepdims=True),
        }
        grad_states = np.hsplit(np.outer(grad_logits, self.weights["readout"]), 2)
        grad_inputs = sum(
            layer.backpropagate(grad, grad_weights)
            for layer, grad in zip(self.sweeps, grad_states)
        )
        return grad_weights, grad_inputs


class _DirectionalPass:
    """One LSTM direction. The extra last row of ``hidden`` and ``cells`` is the zero initial state."""

    def __init__(
        self, weights: Weights, direction: str, inputs: np.ndarray, offsets: np.ndarray
    ):
        self.direction, self.inputs = direction, inputs
        self.input_weights = weights[f"{direction}_input"]
        self.hidden_weights = weights[f"{direction}_hidden"]
        hidden_size = len(self.hidden_weights)
        self.steps = _time_steps(offsets, direction)
        self.previous = np.full(len(inputs), -1)
        for prev_rows, rows in zip(self.steps, self.steps[1:]):
            self.previous[rows] = prev_rows[: len(rows)]
        self.hidden, self.cells = np.zeros((2, len(inputs) + 1, hidden_size))
        self.gates = (
            inputs @ self.input_weights + weights[f"{direction}_bias"]
        ).reshape(-1, 4, hidden_size)
        for rows in self.steps:
            prev_rows = self.previous[rows]
            gates = self.gates[rows] + (
                self.hidden[prev_rows] @ self.hidden_weights
            ).reshape(-1, 4, hidden_size)
            gates[:, :3], gates[:, 3] = sigmoid(gates[:, :3]), np.tanh(gates[:, 3])
            cells = gates[:, 1] * self.cells[prev_rows] + gates[:, 0] * gates[:, 3]
            self.gates[rows], self.cells[rows] = gates, cells
            self.hidden[rows] = gates[:, 2] * np.tanh(cells)

    def backpropagate(
        self, grad_hidden: np.ndarray, grad_weights: Weights
    ) -> np.ndarray:
        """Store this direction's weight gradients in ``grad_weights`` and return the input gradient."""
        input_gate, forget_gate, output_gate, candidate = self.gates.transpose(1, 0, 2)
        tanh_cells = np.tanh(self.cells[:-1])
        dh_dc = output_gate * (1 - tanh_cells**2)
        grad_gates = np.stack(
            [
                candidate * input_gate * (1 - input_gate),
                self.cells[self.previous] * forget_gate * (1 - forget_gate),
                tanh_cells * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=1,
        )
        grad_hidden = np.pad(grad_hidden, ((0, 1), (0, 0)))
        grad_cells = np.zeros_like(self.cells)
        for rows in reversed(self.steps):
            grad_h = grad_hidden[rows]
            grad_c = grad_cells[rows] + grad_h * dh_dc[rows]
            grad_gates[rows] *= np.stack([grad_c, grad_c, grad_h, grad_c], axis=1)
            grad_hidden[self.previous[rows]] += (
                grad_gates[rows].reshape(len(rows), -1) @ self.hidden_weights.T
            )
            grad_cells[self.previous[rows]] = grad_c * forget_gate[rows]
        grad_gates = grad_gates.reshape(len(self.inputs), -1)
        grad_weights[f"{self.direction}_input"] = self.inputs.T @ grad_gates
        grad_weights[f"{self.direction}_hidden"] = (
            self.hidden[self.previous].T @ grad_gates
        )
        grad_weights[f"{self.direction}_bias"] = grad_gates.sum(axis=0)
        return grad_gates @ self.input_weights.T


def _time_steps(offsets: np.ndarray, direction: str) -> list[np.ndarray]:
    """Return the row indices for each time step, ordered by descending sequence length."""
    lengths = np.diff(offsets)
    starts, stride = (
        (offsets[:-1], 1) if direction == "forward" else (offsets[1:] - 1, -1)
    )
    starts = starts[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [
        starts[:batch_size] + stride * step
        for step, batch_size in enumerate(batch_sizes)
    ]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.moments = {
            name: np.zeros((2, *value.shape)) for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self.steps += 1
        learning_rate *= np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
