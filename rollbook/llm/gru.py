"""A small GRU language model in NumPy.

The cell is the gated recurrent unit of Cho et al. (2014). The output layer is a class-based
hierarchical softmax, as in Mikolov et al. (2011): one softmax predicts the class of the next token
(unit), and another the token within that class. Token ids start at 0, and each class covers
CLASS_SIZE consecutive ids.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rollbook.llm import ragged

CLASSES, CLASS_SIZE = 48, 48
NUM_UNITS = CLASSES * CLASS_SIZE
# End-of-document token. It also serves as the start token before each document.
END_UNIT = 0

# Backpropagation is truncated to this many steps; the hidden state carries across windows.
WINDOW = 16

_MAX_LANES, _LEAST_UPDATES = 512, 200
_SCORING_BATCH_SIZE = 4096
# Adam hyperparameters: beta1, beta2 and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-5


class _StepCache(NamedTuple):
    """Activations of one GRU step, cached for the backward pass. States are column vectors."""

    read: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class Network:
    """A GRU model whose weights are named views into a single parameter vector, ``flat``.

    Gate weight rows are ordered as reset gate, update gate, candidate state. The last column of
    the input and output weights is the bias. Array operations run in place where possible for
    CPU cache locality.
    """

    def __init__(self, hidden_size: int, flat: np.ndarray | None = None) -> None:
        shapes = [
            (NUM_UNITS, hidden_size),
            (3 * hidden_size, hidden_size + 1),
            (3 * hidden_size, hidden_size),
            (CLASSES, hidden_size + 1),
            (CLASSES, CLASS_SIZE, hidden_size + 1),
        ]
        offsets = ragged.lengths_to_offsets([math.prod(shape) for shape in shapes])
        self.hidden = hidden_size
        self.flat = np.zeros(offsets[-1], np.float32) if flat is None else flat
        views = map(np.reshape, np.split(self.flat, offsets[1:-1]), shapes)
        self.embedding, self.input, self.recurrent, self.to_class, self.to_unit = views

    def __reduce__(self) -> tuple:
        return Network, (self.hidden, self.flat)

    @classmethod
    def untrained(cls, hidden_size: int, token_counts: np.ndarray) -> "Network":
        """Initialise a network with random hidden weights and a unigram output distribution."""
        network = cls(hidden_size)
        rng = np.random.default_rng(0)
        network.embedding[:] = rng.normal(0, 0.1, network.embedding.shape)
        for weights in (network.input, network.recurrent):
            weights[:] = rng.normal(0, hidden_size**-0.5, weights.shape)
        # Bias the update gates so initial memory timescales range from two to a few dozen steps.
        network.input[:, -1] = 0
        network.input[hidden_size : 2 * hidden_size, -1] = np.linspace(
            -2, 0, hidden_size
        )
        counts = token_counts.reshape(CLASSES, CLASS_SIZE)
        network.to_class[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
        network.to_unit[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def _readings(self) -> np.ndarray:
        """Return the embedding matrix with a column of ones appended for the bias."""
        return np.insert(self.embedding, self.hidden, 1, axis=1)

    def _step(self, embedded: np.ndarray, state: np.ndarray) -> _StepCache:
        gates = self.input @ embedded.T
        hidden_proj = self.recurrent @ state
        split = 2 * self.hidden
        sigmoids = gates[:split]
        candidate = gates[split:]
        candidate_proj = hidden_proj[split:]
        sigmoids += hidden_proj[:split]
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2.
        np.tanh(sigmoids, out=sigmoids)
        sigmoids += 1
        sigmoids *= 0.5
        candidate_proj = candidate_proj * sigmoids[: self.hidden]
        candidate += candidate_proj
        next_state = np.tanh(candidate, out=candidate) - state
        next_state *= sigmoids[self.hidden :]
        next_state += state
        return _StepCache(embedded, state, gates, candidate_proj, next_state)

    def _step_back(
        self, step: _StepCache, grad_state: np.ndarray, grads: "Network"
    ) -> np.ndarray:
        """Backpropagate one step and return the gradient of the previous hidden state.

        Accumulates weight gradients in ``grads`` and overwrites ``step.gates`` with gate gradients.
        """
        reset, update, candidate = step.gates.reshape(3, *grad_state.shape)
        grad_candidate = grad_state * update
        np.subtract(candidate, step.after, out=update)
        update *= grad_candidate
        np.subtract(1, np.square(candidate, out=candidate), out=candidate)
        candidate *= grad_candidate
        grad_candidate_proj = candidate * reset
        np.subtract(candidate, grad_candidate_proj, out=reset)
        reset *= step.recalled
        step.gates[: 2 * self.hidden] *= 2
        grad_hidden_proj = np.concatenate([reset, update, grad_candidate_proj])
        grads.input += step.gates @ step.read
        grads.recurrent += grad_hidden_proj @ step.before.T
        grad_prev_state = self.recurrent.T @ grad_hidden_proj
        grad_prev_state += grad_state
        grad_prev_state -= grad_candidate
        return grad_prev_state

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each document. Documents must end with END_UNIT.

        Documents are scored as a batch, one window at a time, and leave the batch once finished.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        embeddings = self._readings()
        state = np.zeros((self.hidden, len(order)), self.flat.dtype)
        totals, steps_done = np.zeros(len(order)), 0
        while batch_size := np.count_nonzero(lengths > steps_done):
            steps = np.arange(
                steps_done,
                min(lengths[0], steps_done + 1 + _SCORING_BATCH_SIZE // batch_size),
            )[:, None]
            mask = steps < lengths[:batch_size]
            positions = np.where(mask, starts[:batch_size] + steps, 0)
            state, states = state[:, :batch_size], []
            for embedded in embeddings.take(tokens[positions - 1], axis=0):
                states.append(state := self._step(embedded, state).after)
            log_probs = _HierarchicalSoftmax(
                self, states, tokens[positions]
            ).log_likelihoods()
            totals[order[:batch_size]] += log_probs.sum(axis=0, where=mask, dtype=float)
            steps_done += len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean loss gradient and final hidden state for one (steps, batch) window."""
        steps = []
        reset_indices = [np.flatnonzero(tokens == END_UNIT) for tokens in inputs]
        for embedded, indices in zip(
            self._readings().take(inputs, axis=0), reset_indices
        ):
            state = state.copy()
            state[:, indices] = 0
            steps.append(self._step(embedded, state))
            state = steps[-1].after
        grads = Network(self.hidden, np.zeros_like(self.flat))
        grad_outputs = _HierarchicalSoftmax(
            self, [step.after for step in steps], targets
        ).backward(grads)

        grad_state = np.zeros_like(state)
        grad_embedded = np.empty((self.hidden, *inputs.shape), state.dtype)
        for t in reversed(range(len(steps))):
            grad_state += grad_outputs[t].T
            grad_state = self._step_back(steps[t], grad_state, grads)
            grad_state[:, reset_indices[t]] = 0
            np.matmul(self.input[:, :-1].T, steps[t].gates, out=grad_embedded[:, t])
        input_ids = inputs.ravel().astype(np.intp)
        for column, values in enumerate(grad_embedded):
            grads.embedding[:, column] = np.bincount(
                input_ids, values.ravel(), NUM_UNITS
            )
        return grads.flat / len(input_ids), state

    def trained_on(self, tokens: np.ndarray, learning_rates: list[float]) -> "Network":
        """Return a copy trained for one epoch using truncated backpropagation through time.

        The token stream is split into contiguous sequences that are processed as a batch. The
        learning rate is interpolated linearly from ``learning_rates[0]`` to ``learning_rates[1]``.
        """
        batch_size = min(_MAX_LANES, 1 + len(tokens) // (WINDOW * _LEAST_UPDATES))
        seq_len = -(-len(tokens) // batch_size)
        inputs, targets = (
            np.resize(np.roll(tokens, lag), (batch_size, seq_len)).T for lag in (1, 0)
        )
        network = Network(self.hidden, self.flat.copy())
        first_moment, second_moment = np.zeros((2, len(self.flat)), self.flat.dtype)
        state = np.zeros((self.hidden, batch_size), self.flat.dtype)
        for step, start in enumerate(range(0, seq_len, WINDOW), 1):
            window = slice(start, start + WINDOW)
            grads, state = network.gradient(inputs[window], targets[window], state)
            first_moment += (1 - _MEAN_DECAY) * (grads - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (grads**2 - second_moment)
            lr = (
                learning_rates[0]
                + (learning_rates[1] - learning_rates[0]) * start / seq_len
            )
            # Smaller batches give noisier gradients, so scale the learning rate down.
            lr *= (batch_size / _MAX_LANES) ** 0.5 / (1 - _MEAN_DECAY**step)
            denominator = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + _EPSILON
            network.flat -= lr * first_moment / denominator
        return network


class _HierarchicalSoftmax:
    """Class and within-class softmaxes for a sequence of hidden states and their target tokens.

    Tokens are sorted by class so that each class needs only one matrix multiplication.
    """

    def __init__(
        self, network: Network, states: list[np.ndarray], targets: np.ndarray
    ) -> None:
        self._network = network
        order = np.argsort(targets, axis=None, kind="stable")
        columns = np.arange(targets.size)
        self._places = np.empty(targets.shape, np.intp)
        self._places.ravel()[order] = columns
        rows = np.empty((*targets.shape, network.hidden + 1), network.flat.dtype)
        rows[..., -1] = 1
        for row, state in zip(rows, states):
            row[:, :-1] = state.T
        self._states = rows.reshape(targets.size, -1).take(order, axis=0)

        tokens = targets.take(order)
        classes = tokens // CLASS_SIZE
        bounds = pairwise(np.searchsorted(classes, np.arange(CLASSES + 1)).tolist())
        self._runs = [
            (class_id, slice(*pair))
            for class_id, pair in enumerate(bounds)
            if pair[0] < pair[1]
        ]
        self._of_class = _Softmax(network.to_class @ self._states.T, classes)
        logits = np.empty((CLASS_SIZE, targets.size), rows.dtype)
        for class_id, span in self._runs:
            np.matmul(
                network.to_unit[class_id], self._states[span].T, out=logits[:, span]
            )
        self._of_unit = _Softmax(logits, tokens - classes * CLASS_SIZE)

    def log_likelihoods(self) -> np.ndarray:
        """Return the log-probability of each target."""
        return (self._of_class.log_chances + self._of_unit.log_chances)[self._places]

    def backward(self, grads: Network) -> np.ndarray:
        """Write output weight gradients to ``grads`` and return each target's state gradient."""
        grad_class = self._of_class.backward()
        grad_token = self._of_unit.backward()
        grads.to_class[:] = grad_class @ self._states
        grad_states = grad_class.T @ self._network.to_class[:, :-1]
        for class_id, span in self._runs:
            grads.to_unit[class_id] = grad_token[:, span] @ self._states[span]
            grad_states[span] += (
                grad_token[:, span].T @ self._network.to_unit[class_id, :, :-1]
            )
        return grad_states.take(self._places, axis=0)


class _Softmax:
    """Column-wise softmax with one target row index per column. Overwrites ``logits``."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray) -> None:
        self._true = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
        logits -= logits.max(axis=0)
        target_logits = logits.take(self._true)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=0)
        self.log_chances = target_logits - np.log(self._totals)

    def backward(self) -> np.ndarray:
        """Return the gradient of the cross-entropy loss with respect to the logits."""
        self._odds *= 1 / self._totals
        self._odds.ravel()[self._true] -= 1
        return self._odds
