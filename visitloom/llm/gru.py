"""A GRU language model in NumPy with a class-factored softmax (Cho et al., 2014; Goodman, 2001).

Word IDs are assigned by descending frequency, and every `class_size` consecutive IDs form a class. The model predicts
the class and then the word within it, which costs about 2 * sqrt(vocabulary size). Out-of-vocabulary words share one
ID, `rare`, which has its own class. Hidden states and activations have one column per sequence.
"""

import math
from itertools import pairwise

import numpy as np

from visitloom.llm.ragged import (
    lengths_to_offsets,
    split_by_size,
    build_time_major_layout,
    sum_segments,
)

_TOKENS_PER_WINDOW = 4096
_LOGIT_FLOOR = -40.0


class Weights:
    """Weight matrices stored as views of a single vector, `flat`. A layer's bias is the last column of its matrix."""

    def __init__(self, num_classes: int, class_size: int, hidden: int):
        shapes = [
            (num_classes * class_size + 2, hidden),
            (3 * hidden, hidden + 1),
            (3 * hidden, hidden),
            (num_classes + 1, hidden + 1),
            (num_classes, class_size, hidden + 1),
        ]
        bounds = lengths_to_offsets([math.prod(shape) for shape in shapes])
        self.flat = np.zeros(bounds[-1], np.float32)
        self.embedding, self.input, self.recurrent, self.classes, self.words = (
            self.flat[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(bounds), shapes)
        )


class Network:
    """A GRU for a vocabulary of size `words`. Weights are copied from `flat` if given, and are zero otherwise."""

    def __init__(self, words: int, hidden: int, flat: np.ndarray | None = None):
        self.hidden = hidden
        self.class_size = max(1, math.ceil(math.sqrt(words)))
        self.class_count = -(-words // self.class_size)
        self.rare = self.class_count * self.class_size
        self.start = self.rare + 1
        self.weights = self.zeros()
        if flat is not None:
            self.weights.flat[:] = flat

    def zeros(self) -> Weights:
        return Weights(self.class_count, self.class_size, self.hidden)

    def initialise(self, word_mass: np.ndarray, rare_mass: float, seed: int) -> None:
        """Initialise the GRU weights randomly, and the output layers to match the unigram model exactly."""
        weights = self.weights
        rng = np.random.default_rng(seed)
        weights.embedding[:] = rng.normal(0, 0.1, weights.embedding.shape)
        for matrix in (weights.input[:, :-1], weights.recurrent):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        # Spread the update gate biases so that initial memory timescales range from one word to a few dozen.
        weights.input[: self.hidden, -1] = np.linspace(-1, 3, self.hidden)
        mass = np.pad(word_mass, (0, self.rare - len(word_mass))).reshape(
            self.class_count, self.class_size
        )
        weights.classes[:, -1] = np.log(
            np.r_[mass.sum(axis=1), rare_mass] / (mass.sum() + rare_mass)
        )
        word_probs = mass / mass.sum(axis=1, keepdims=True)
        weights.words[..., -1] = np.log(
            word_probs, where=mass > 0, out=np.full(mass.shape, _LOGIT_FLOOR)
        )

    def inputs_for(self, token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Shift token IDs right, beginning each document with the start token. Documents must be non-empty."""
        inputs = np.roll(token_ids, 1)
        inputs[bounds[:-1]] = self.start
        return inputs

    def log_likelihoods(self, token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability, carrying its hidden state across all windows."""
        layout = build_time_major_layout(bounds)
        inputs = layout.arrange(self.inputs_for(token_ids, bounds))
        targets = layout.arrange(token_ids)
        log_probs = np.empty(len(token_ids), np.float32)
        state = np.zeros((self.hidden, len(bounds) - 1), np.float32)
        for start, end in split_by_size(np.diff(layout.steps), _TOKENS_PER_WINDOW):
            window = slice(layout.steps[start], layout.steps[end])
            input_projs = self._drive(
                self.weights.embedding.take(inputs[window], axis=0)
            )
            features = np.ones((input_projs.shape[1], self.hidden + 1), np.float32)
            for low, high in pairwise(
                (layout.steps[start : end + 1] - window.start).tolist()
            ):
                state = self._step(input_projs[:, low:high], state[:, : high - low])[0]
                features[low:high, :-1] = state.T
            log_probs[window] = self._output(features, targets[window])[0]
        return sum_segments(log_probs[layout.places], bounds)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, Weights, np.ndarray]:
        """Return the loss, gradient and final state for a (steps, batch) window. Backpropagation stops at its start."""
        hidden = self.hidden
        weights = self.weights
        gradient = self.zeros()
        embeddings = weights.embedding.take(inputs, axis=0)
        input_projs = self._drive(embeddings)
        carry_mask = (inputs != self.start).astype(np.float32)
        features = np.ones((*inputs.shape, hidden + 1), np.float32)
        cache = []
        for step, input_proj in enumerate(input_projs):
            prev_state = state * carry_mask[step]
            state, *activations = self._step(input_proj, prev_state)
            features[step, :, :-1] = state.T
            cache.append((prev_state, *activations))
        log_probs, feature_grads = self._output(
            features.reshape(-1, hidden + 1), targets.ravel(), gradient
        )

        output_grads = feature_grads.reshape(features.shape)[..., :-1].swapaxes(1, 2)
        input_proj_grads = np.empty_like(input_projs)
        state_grad = np.zeros_like(state)
        for step in reversed(range(len(input_projs))):
            prev_state, gates, state_proj, candidate = cache[step]
            state_grad += output_grads[step]
            carry_grad = state_grad * gates[:hidden]
            grads = input_proj_grads[step]
            candidate_grad = (state_grad - carry_grad) * (1 - candidate * candidate)
            np.multiply(state_grad, prev_state - candidate, out=grads[:hidden])
            np.multiply(candidate_grad, state_proj, out=grads[hidden:-hidden])
            grads[:-hidden] *= gates - gates * gates
            np.multiply(candidate_grad, gates[hidden:], out=grads[-hidden:])
            gradient.recurrent += grads @ prev_state.T
            state_grad = (weights.recurrent.T @ grads + carry_grad) * carry_mask[step]
            grads[-hidden:] = candidate_grad

        gradient.input[:, :-1] = (input_proj_grads @ embeddings).sum(axis=0)
        gradient.input[:, -1] = input_proj_grads.sum(axis=0).sum(axis=1)
        embedding_grads = (weights.input[:, :-1].T @ input_proj_grads).swapaxes(0, 1)
        rows = inputs.ravel().astype(np.intp)
        for column, grads in enumerate(embedding_grads):
            gradient.embedding[:, column] = np.bincount(
                rows, grads.ravel(), len(gradient.embedding)
            )
        return -float(log_probs.sum(dtype=np.float64)), gradient, state

    def _drive(self, embeddings: np.ndarray) -> np.ndarray:
        input_projs = self.weights.input[:, :-1] @ embeddings.swapaxes(-1, -2)
        input_projs += self.weights.input[:, -1:]
        return input_projs

    def _step(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next state, update and reset gates, pre-reset state projection, and candidate state."""
        hidden = self.hidden
        recurrent = self.weights.recurrent @ state
        gates = recurrent[:-hidden]
        state_proj = recurrent[-hidden:]
        # Compute the sigmoid via tanh to avoid overflow.
        gates += input_proj[:-hidden]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate = np.tanh(gates[hidden:] * state_proj + input_proj[-hidden:])
        return (
            (state - candidate) * gates[:hidden] + candidate,
            gates,
            state_proj,
            candidate,
        )

    def _output(
        self, features: np.ndarray, targets: np.ndarray, gradient: Weights | None = None
    ) -> tuple:
        """Return each target's log probability.

        If `gradient` is given, also fill in its output layers and return the gradient with respect to `features`.
        """
        class_ids = (targets // self.class_size).astype(np.uint16)
        class_grads = self.weights.classes @ features.T
        log_probs = _log_softmax_at(class_grads, class_ids, gradient is not None)

        bounds = lengths_to_offsets(
            np.bincount(class_ids, minlength=self.class_count + 1)[:-1]
        ).tolist()
        indices = np.argsort(class_ids, kind="stable")[: bounds[-1]]
        groups = [
            (class_id, slice(low, high))
            for class_id, (low, high) in enumerate(pairwise(bounds))
            if low < high
        ]
        grouped = features.take(indices, axis=0)
        word_grads = np.empty((self.class_size, len(indices)), np.float32)
        for class_id, group in groups:
            np.matmul(
                self.weights.words[class_id], grouped[group].T, out=word_grads[:, group]
            )
        log_probs[indices] += _log_softmax_at(
            word_grads, targets[indices] % self.class_size, gradient is not None
        )
        if gradient is None:
            return log_probs, None

        gradient.classes[:] = class_grads @ features
        feature_grads = class_grads.T @ self.weights.classes
        grouped_grads = np.empty_like(grouped)
        for class_id, group in groups:
            np.matmul(
                word_grads[:, group], grouped[group], out=gradient.words[class_id]
            )
            np.matmul(
                word_grads[:, group].T,
                self.weights.words[class_id],
                out=grouped_grads[group],
            )
        feature_grads[indices] += grouped_grads
        return log_probs, feature_grads


def _log_softmax_at(
    logits: np.ndarray, targets: np.ndarray, store_gradient: bool
) -> np.ndarray:
    """Return the log softmax of each column at its target row.

    Always overwrites `logits`. If `store_gradient` is set, it holds the loss gradient on return.
    """
    target_indices = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    totals = np.exp(logits, out=logits).sum(axis=0)
    if store_gradient:
        logits *= 1 / totals
        logits[target_indices] -= 1
    return target_logits - np.log(totals)


class Trainer:
    """Truncated backpropagation through time with the Adam optimiser."""

    _MAX_LANES = 256
    _MIN_UPDATES = 100

    def __init__(self, network: Network, window: int, learning_rate: float):
        self._network = network
        self._window = window
        self._learning_rate = learning_rate
        self._mean = network.zeros().flat
        self._square = network.zeros().flat
        self._updates = 0

    def learn(self, token_ids: np.ndarray, bounds: np.ndarray) -> None:
        """Train for one pass over the documents, concatenated and split into a batch of equal-length sequences."""
        network = self._network
        batch_size = int(
            np.clip(
                len(token_ids) // (self._window * self._MIN_UPDATES), 1, self._MAX_LANES
            )
        )
        shape = batch_size, -(-len(token_ids) // batch_size)
        inputs = np.resize(network.inputs_for(token_ids, bounds), shape).T.copy()
        targets = np.resize(token_ids, shape).T.copy()
        # Small batches give noisy gradients, so scale down the learning rate.
        learning_rate = self._learning_rate * (batch_size / self._MAX_LANES) ** 0.25
        state = np.zeros((network.hidden, batch_size), np.float32)
        for start in range(0, len(inputs), self._window):
            window = slice(start, start + self._window)
            _, gradient, state = network.gradient(
                inputs[window], targets[window], state
            )
            self._update(gradient.flat / (self._window * batch_size), learning_rate)

    def _update(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._updates += 1
        # The epsilon terms keep the moments of unused weights from decaying into slow subnormal floats.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.01 * (gradient * gradient + 1e-20 - self._square)
        learning_rate *= math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        self._network.weights.flat -= (
            learning_rate * self._mean / (np.sqrt(self._square) + 1e-4)
        )
