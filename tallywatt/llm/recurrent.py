"""A bidirectional gated recurrent unit (GRU) network that predicts a class distribution for each byte.

Gates and candidate states use the softsign activation, which avoids computing exponentials. This matters because the
activations run for every byte of the corpus.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np

# Token for right-padding. Its embedding stays zero, so the backward state is still zero at the last real byte.
PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    state: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray


class BidirectionalGru(NamedTuple):
    """GRU parameters. A weight's first axis is the direction; a size-3 axis is (update gate, reset gate, candidate).

    Input sequences are time-major byte arrays of shape (time, batch).
    """

    embedding: np.ndarray
    recurrence: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> Self:
        embedding = rng.normal(0, 0.5, (2, 3, PADDING + 1, hidden_size))
        embedding[:, :, PADDING] = 0
        recurrence = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        readout = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        return cls(
            *(
                param.astype(np.float32)
                for param in (
                    embedding,
                    recurrence,
                    readout,
                    np.zeros((num_classes, 1)),
                )
            )
        )

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (classes, time, batch)."""
        states = [
            np.stack(
                [step.state for step in self._run(direction, sequences[order])][order]
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._classify(states).reshape(-1, *sequences.shape)

    def gradient(self, sequences: np.ndarray, labels: np.ndarray) -> Self:
        """Return the gradient of the mean cross-entropy of each non-padding byte against its sequence's label."""
        caches = [
            list(self._run(direction, sequences[order]))
            for direction, order in enumerate(_DIRECTIONS)
        ]
        states = [
            np.stack([step.state for step in steps[order]])
            for steps, order in zip(caches, _DIRECTIONS)
        ]
        d_logits = self._classify(states)
        d_logits[np.tile(labels, len(sequences)), np.arange(sequences.size)] -= 1
        mask = sequences.ravel() != PADDING
        d_logits *= mask / max(mask.sum(), 1)

        grads = self._make(map(np.zeros_like, self))
        grads.bias[:] = d_logits.sum(axis=1, keepdims=True)
        for direction, order in enumerate(_DIRECTIONS):
            grads.readout[direction] = d_logits @ states[direction].reshape(
                sequences.size, -1
            )
            d_outputs = (d_logits.T @ self.readout[direction]).reshape(
                states[direction].shape
            )
            self._backpropagate(
                direction, sequences[order], caches[direction], d_outputs[order], grads
            )
        grads.embedding[:, :, PADDING] = 0
        return grads

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> Self:
        """Return a copy trained with one Adam step per (sequences, labels) batch, using gradient norm clipping."""
        network = self._make(map(np.copy, self))
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        for step, (batch, lr) in enumerate(
            zip(batches, learning_rates, strict=True), 1
        ):
            grads = network.gradient(*batch)
            grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
            for weights, grad, m, v in zip(
                network, grads, first_moments, second_moments, strict=True
            ):
                grad /= max(grad_norm, 1)
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                weights -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )
        return network

    def _run(self, direction: int, sequences: np.ndarray) -> Iterator[_StepCache]:
        embedding = self.embedding[direction]
        recurrence = self.recurrence[direction]
        state = np.zeros((sequences.shape[1], recurrence.shape[-1]), recurrence.dtype)
        for tokens in sequences:
            inputs = embedding.take(tokens, axis=1)
            hidden_proj = state @ recurrence
            gates, candidate = inputs[:2], inputs[2]
            gates += hidden_proj[:2]
            _softsign_in_place(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            _softsign_in_place(candidate)
            state = state + gates[0] * (candidate - state)
            yield _StepCache(state, gates, candidate, hidden_proj[2])

    def _classify(self, states: list[np.ndarray]) -> np.ndarray:
        scores = sum(
            (
                readout @ h.reshape(-1, h.shape[-1]).T
                for readout, h in zip(self.readout, states, strict=True)
            ),
            self.bias,
        )
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        return scores / scores.sum(axis=0)

    def _backpropagate(
        self,
        direction: int,
        sequences: np.ndarray,
        steps: list[_StepCache],
        d_outputs: np.ndarray,
        grads: Self,
    ) -> None:
        """Backpropagate through time for one direction, accumulating into ``grads``."""
        transposed = self.recurrence[direction].transpose(0, 2, 1).copy()
        d_inputs = np.empty((3, *d_outputs.shape), d_outputs.dtype)
        d_next = initial_state = np.zeros_like(d_outputs[0])
        for t in reversed(range(len(steps))):
            _, gates, candidate, hidden_proj = steps[t]
            prev_state = steps[t - 1].state if t else initial_state
            d_state = d_next + d_outputs[t]
            d_preact = d_inputs
            d_preact[2, t] = d_state * gates[0] * (1 - np.abs(candidate)) ** 2
            d_preact[0, t], d_preact[1, t] = (
                d_state * (candidate - prev_state),
                d_preact[2, t] * hidden_proj,
            )
            d_preact[:2, t] *= 2 * np.minimum(gates, 1 - gates) ** 2
            d_hidden_proj = d_preact[:, t].copy()
            d_hidden_proj[2] *= gates[1]
            grads.recurrence[direction] += prev_state.T @ d_hidden_proj
            d_next = d_state * (1 - gates[0]) + (d_hidden_proj @ transposed).sum(axis=0)
        tokens, inverse = np.unique(sequences.ravel(), return_inverse=True)
        one_hot = (inverse == np.arange(len(tokens))[:, None]).astype(d_inputs.dtype)
        grads.embedding[direction][:, tokens] = one_hot @ d_inputs.reshape(
            3, sequences.size, -1
        )


def _softsign_in_place(values: np.ndarray) -> None:
    divisor = np.abs(values)
    divisor += 1
    values /= divisor
