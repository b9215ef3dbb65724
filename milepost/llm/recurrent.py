"""A small byte-level bidirectional GRU in NumPy, trained with backpropagation through time.

Inputs have shape (steps, batch): each column is one text sequence, padded with `PAD`. Given a byte's learned
embedding x for each gate and the hidden state h, one step computes

    r = sigmoid(x_r + h U_r)    z = sigmoid(x_z + h U_z)    n = tanh(x_n + r * h U_n)    h = n + z * (h - n)

Arrays have a leading axis of size 2 for the directions. Weights have a second axis of size 3 for r, z and n.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PAD = 256

_ROW_OFFSETS = np.arange(6).reshape(2, 3, 1) * (PAD + 1)
# Large enough to saturate the update gate, so padding leaves the hidden state unchanged and has zero gradient.
_GATE_SATURATION = 100.0


class Network(NamedTuple):
    """The GRU parameters. Also used to store their gradients, which have the same shapes."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls,
        hidden_size: int,
        n_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "Network":
        """Initialise random weights, biasing the update gates for memory timescales of 2 to about 50 bytes."""
        inputs = rng.normal(0, 0.3, (2, 3, PAD + 1, hidden_size))
        inputs[:, 1] += np.linspace(0, 4, hidden_size)
        inputs[:, 1, PAD] = _GATE_SATURATION
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        readout = rng.normal(0, hidden_size**-0.5, (2, hidden_size, n_classes))
        return cls(
            *(
                param.astype(dtype)
                for param in (inputs, recurrent, readout, np.zeros(n_classes))
            )
        )

    def label(self, tokens: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return probabilities of shape (classes, steps, batch). If given, `tape` stores activations for `gradient`."""
        n_steps, batch_size = tokens.shape
        embeddings = self.inputs.reshape(-1, self.inputs.shape[-1])
        state = np.zeros((2, batch_size, embeddings.shape[1]), embeddings.dtype)
        scores = np.empty((n_steps, 2, len(self.bias), batch_size), embeddings.dtype)
        for step, step_tokens in enumerate(np.stack([tokens, tokens[::-1]], axis=1)):
            rows = _ROW_OFFSETS + step_tokens[:, None]
            gates = embeddings.take(rows, axis=0)
            hidden_proj = state[:, None] @ self.recurrent
            sigmoid_gates = gates[:, :2]
            candidate = gates[:, 2]
            sigmoid_gates += hidden_proj[:, :2]
            _sigmoid_in_place(sigmoid_gates)
            candidate += gates[:, 0] * hidden_proj[:, 2]
            np.tanh(candidate, out=candidate)
            next_state = state - candidate
            next_state *= gates[:, 1]
            next_state += candidate
            np.matmul(
                self.readout.swapaxes(1, 2), next_state.swapaxes(1, 2), out=scores[step]
            )
            if tape is not None:
                tape.append((rows, state, gates, hidden_proj[:, 2], next_state))
            state = next_state
        logits = (scores[:, 0] + scores[::-1, 1]).swapaxes(0, 1) + self.bias[
            :, None, None
        ]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)

    def gradient(
        self, tokens: np.ndarray, targets: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the mean cross-entropy over non-padding positions and its gradient, given one class per sequence."""
        tape, batch_indices = [], np.arange(len(targets))
        errors = self.label(tokens, tape)
        loss_weights = (tokens != PAD) / max((tokens != PAD).sum(), 1)
        loss = -(
            np.log(errors[targets, :, batch_indices].T + 1e-30) * loss_weights
        ).sum()
        errors[targets, :, batch_indices] -= 1
        errors = (errors * loss_weights).astype(errors.dtype).transpose(1, 2, 0)

        grads = Network(*map(np.zeros_like, self))._replace(
            bias=errors.sum(axis=(0, 1))
        )
        d_state, embedding_rows, d_inputs = 0, [], []
        for d_logits in np.stack([errors[::-1], errors], axis=1):
            rows, state, gates, hidden_proj, next_state = tape.pop()
            reset, update, candidate = gates.swapaxes(0, 1)
            grads.readout[...] += next_state.swapaxes(1, 2) @ d_logits
            d_state = d_state + d_logits @ self.readout.swapaxes(1, 2)
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset], axis=1)
            grads.recurrent[...] += state.swapaxes(1, 2)[:, None] @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=1)
            embedding_rows.append(rows)
            d_inputs.append(np.stack([d_reset, d_update, d_candidate], axis=1))
        hidden_size = self.inputs.shape[-1]
        flat_indices = np.array(embedding_rows)[..., None] * hidden_size + np.arange(
            hidden_size
        )
        grads.inputs.flat = np.bincount(
            flat_indices.ravel(), np.ravel(d_inputs), self.inputs.size
        )
        return loss, grads


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    lr: float = 0.05,
) -> None:
    """Train the network in place with Adam, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (tokens, targets) in zip(range(1, n_steps + 1), batches):
        step_size = (
            lr * (1 - (step - 1) / n_steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            network, network.gradient(tokens, targets)[1], first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the logistic function in place."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
