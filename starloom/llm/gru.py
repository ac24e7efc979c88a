"""Forward and backward passes of a bidirectional GRU (Cho et al., 2014) with attention pooling.

Maps each window of input vectors to one logit. The batch (window) axis comes last in every array so that operations
are vectorized over long rows. The two directions are stacked on a separate axis and computed together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize small random weights. Gate weight rows are ordered as update gate, reset gate, candidate state."""
    params = {
        "from_input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "from_state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, hidden_size**-0.5, 2 * hidden_size),
        "output": rng.normal(0, hidden_size**-0.5, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in params.items()}


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)


@dataclass
class ForwardPass:
    """Forward pass over ``inputs`` of shape (step, feature, window). Set ``learning`` to cache activations for backprop."""

    parameters: Parameters
    inputs: np.ndarray
    learning: bool = False
    logits: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        weights = self.parameters
        hidden_size = self.parameters["from_state"].shape[2]
        self._read, self._gates = _stack_directions(self.inputs, self.inputs), []
        states = np.zeros(
            (len(self.inputs) + 1, 2, hidden_size, self.inputs.shape[2]),
            self.inputs.dtype,
        )
        for step, step_input in enumerate(self._read):
            input_proj = weights["from_input"] @ step_input + weights["gate_bias"]
            state_proj = weights["from_state"] @ states[step]
            gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            recurrent_term = state_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * recurrent_term)
            states[step + 1] = states[step] + update * (candidate - states[step])
            if self.learning:
                self._gates.append(
                    (states[step], update, reset, recurrent_term, candidate)
                )

        self._outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        attn_scores, self._votes = (
            weights["attention"] @ self._outputs,
            weights["output"] @ self._outputs,
        )
        self._focus = np.exp(attn_scores - attn_scores.max(axis=0))
        self._focus /= self._focus.sum(axis=0)
        self._pooled = (self._focus * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the parameters and the inputs."""
        weights = self.parameters
        grad_step_logits = grad_logits * self._focus
        grad_attn_scores = grad_step_logits * (self._votes - self._pooled)
        grad_outputs = np.einsum("tw,h->thw", grad_step_logits, weights["output"])
        grad_outputs += np.einsum("tw,h->thw", grad_attn_scores, weights["attention"])
        grad_states = _stack_directions(*np.split(grad_outputs, 2, axis=1))

        grad_input_proj = []
        grad_state_weights = np.zeros_like(weights["from_state"])
        grad_carry = 0
        for grad_state, (prev_state, update, reset, recurrent_term, candidate) in zip(
            grad_states[::-1], self._gates[::-1]
        ):
            grad_state = grad_state + grad_carry
            grad_candidate = grad_state * update * (1 - candidate * candidate)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_reset = grad_candidate * recurrent_term * reset * (1 - reset)
            grad_state_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset], axis=1
            )
            grad_input_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate], axis=1)
            )
            grad_state_weights += grad_state_proj @ prev_state.swapaxes(1, 2)
            grad_carry = (
                grad_state * (1 - update)
                + weights["from_state"].swapaxes(1, 2) @ grad_state_proj
            )

        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_inputs = weights["from_input"].swapaxes(1, 2) @ grad_input_proj
        grad_params = {
            "from_input": (grad_input_proj @ self._read.swapaxes(2, 3)).sum(axis=0),
            "from_state": grad_state_weights,
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tw,thw->h", grad_attn_scores, self._outputs),
            "output": np.einsum("tw,thw->h", grad_step_logits, self._outputs),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return grad_params, grad_inputs[:, 0] + grad_inputs[::-1, 1]
