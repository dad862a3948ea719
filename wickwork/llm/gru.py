"""A NumPy GRU language model over token ids, with a class-factored softmax.

A token's probability is P(class) * P(token | class) (Goodman, 2001), so the cost per step is about
the square root of the vocabulary size. Texts are batched into parallel *lanes*. Each lane's hidden
state carries over from one window of time steps to the next, and is reset only on an ``END`` input.
"""

import heapq
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wickwork.llm.arrays import lengths_to_offsets, ranges

END = 0

_SCORED_AT_ONCE = 1 << 13
_MAX_SCORING_LANES = 512


class Layers(NamedTuple):
    """Views into a flat weight or gradient array. Each output layer's last column is its bias."""

    embedding: np.ndarray
    input_gates: np.ndarray
    gate_bias: np.ndarray
    state_gates: np.ndarray
    class_output: np.ndarray
    token_output: np.ndarray


class _ForwardCache(NamedTuple):
    """A window's activations, saved for the backward pass and indexed by (step, lane, unit)."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class Network:
    """The network architecture. Class ``c`` covers ids ``class_bounds[c]:class_bounds[c + 1]``."""

    class_bounds: tuple[int, ...]
    n_units: int

    def layers(self, flat: np.ndarray) -> Layers:
        """Split a flat weight or gradient array into per-layer views."""
        parts = np.split(
            flat, np.cumsum([np.prod(shape) for shape in self._shapes])[:-1]
        )
        return Layers(*map(np.reshape, parts, self._shapes))

    def initial_weights(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialize weights to predict the unigram distribution of positive ``frequencies``."""
        size = sum(np.prod(shape) for shape in self._shapes)
        flat = np.random.default_rng(seed).normal(0, 0.4 / np.sqrt(self.n_units), size)
        weights = self.layers(flat)
        # Spread the update gate biases so memory timescales range from 1-2 steps to about 100.
        weights.gate_bias[0, 0] = np.linspace(-1, 2.3, self.n_units)
        weights.class_output[:] = weights.token_output[:] = 0
        weights.class_output[:, -1] = np.log(
            np.add.reduceat(frequencies, self.class_bounds[:-1])
        )
        weights.token_output[:, -1] = np.log(frequencies)
        return flat.astype(np.float32)

    def gradient(
        self,
        flat: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the truncated BPTT gradient of a window's mean loss and the final hidden state."""
        flat_gradient = np.zeros_like(flat)
        weights = self.layers(flat)
        gradients = self.layers(flat_gradient)
        cache = _forward(_gate_inputs(weights), weights.state_gates, inputs, state)
        states = cache.after.reshape(-1, self.n_units)
        _, d_states = self._predict(weights, states, targets.ravel(), gradients)
        _backward(
            weights, inputs, cache, d_states.reshape(cache.after.shape), gradients
        )
        return flat_gradient / inputs.size, cache.after[-1]

    def train(
        self,
        flat: np.ndarray,
        streams: Iterable[np.ndarray],
        n_lanes: int,
        window: int,
        learning_rate: float,
    ) -> tuple[np.ndarray, int]:
        """Train for one epoch with Adam on streams of ``END``-terminated texts.

        Returns:
            The updated weights and the number of tokens processed.
        """
        flat, first_moment, second_moment = (
            flat.copy(),
            np.zeros_like(flat),
            np.zeros_like(flat),
        )
        n_updates = n_tokens = 0
        for stream in filter(len, streams):
            n_tokens += len(stream)
            # Pad the last lane by wrapping around to the start of the stream.
            shape = (n_lanes, -(-len(stream) // n_lanes))
            inputs = np.resize(np.roll(stream, 1), shape).T.copy()
            targets = np.resize(stream, shape).T.copy()
            state = np.zeros((n_lanes, self.n_units), flat.dtype)
            for start in range(0, len(inputs), window):
                steps = slice(start, start + window)
                gradient, state = self.gradient(
                    flat, inputs[steps], targets[steps], state
                )
                n_updates += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                bias_correction = (1 - 0.99**n_updates) ** 0.5 / (1 - 0.9**n_updates)
                flat -= (
                    learning_rate
                    * bias_correction
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-5)
                )
        return flat, n_tokens

    def log_likelihoods(
        self, flat: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood (natural log) of each text. Each text must end in ``END``."""
        weights = self.layers(flat)
        lanes, start_steps = _pack_into_lanes(lengths)
        n_lanes = lanes.max() + 1
        n_steps = (start_steps + lengths).max()
        flat_indices = ranges(start_steps, lengths) * n_lanes + np.repeat(
            lanes, lengths
        )
        packed_ids = np.full((n_steps + 1, n_lanes), END, ids.dtype)
        packed_ids[1:].ravel()[flat_indices] = ids

        gate_inputs = _gate_inputs(weights)
        window = -(-_SCORED_AT_ONCE // n_lanes)
        log_probs = np.empty((n_steps, n_lanes), flat.dtype)
        state = np.zeros((n_lanes, self.n_units), flat.dtype)
        for start in range(0, n_steps, window):
            steps = slice(start, start + window)
            states = _forward(
                gate_inputs, weights.state_gates, packed_ids[:-1][steps], state
            ).after
            targets = packed_ids[1:][steps].ravel()
            window_log_probs, _ = self._predict(
                weights, states.reshape(-1, self.n_units), targets
            )
            log_probs[steps], state = window_log_probs.reshape(-1, n_lanes), states[-1]
        return np.add.reduceat(
            log_probs.ravel()[flat_indices],
            lengths_to_offsets(lengths)[:-1],
            dtype=np.float64,
        )

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        n_ids = self.class_bounds[-1]
        n_classes = len(self.class_bounds) - 1
        n = self.n_units
        return [
            (n_ids, n),
            (3, n, n),
            (3, 1, n),
            (3, n, n),
            (n_classes, n + 1),
            (n_ids, n + 1),
        ]

    def _predict(
        self,
        weights: Layers,
        states: np.ndarray,
        targets: np.ndarray,
        gradients: Layers | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, when training, the hidden state gradients.

        If ``gradients`` is given, its output layer gradients are also written in place.
        """
        class_sizes = np.diff(self.class_bounds)
        classes = np.repeat(
            np.arange(len(class_sizes), dtype=np.uint16), class_sizes
        ).take(targets)
        order = np.argsort(classes, kind="stable")
        states = states.take(order, axis=0)
        targets = targets[order]
        classes = classes[order]
        is_training = gradients is not None
        log_probs, d_states = _softmax(
            weights.class_output,
            states,
            classes,
            gradients.class_output if is_training else None,
        )
        row_bounds = np.searchsorted(classes, np.arange(len(class_sizes) + 1)).tolist()
        for i, id_bounds in enumerate(pairwise(self.class_bounds)):
            ids = slice(*id_bounds)
            rows = slice(*row_bounds[i : i + 2])
            if ids.stop - ids.start == 1 or rows.start == rows.stop:
                continue
            token_log_probs, d_token_states = _softmax(
                weights.token_output[ids],
                states[rows],
                targets[rows] - ids.start,
                gradients.token_output[ids] if is_training else None,
            )
            log_probs[rows] += token_log_probs
            if is_training:
                d_states[rows] += d_token_states
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            d_states.take(inverse_order, axis=0) if is_training else None
        )


def _softmax(
    output: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    d_output: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    logits = output[:, :-1] @ states.T
    logits += output[:, -1:]
    logits -= logits.max(axis=0)
    target_indices = targets.astype(np.int64) * len(targets) + np.arange(len(targets))
    log_probs = logits.ravel()[target_indices]
    probs = np.exp(logits, out=logits)
    totals = probs.sum(axis=0)
    log_probs -= np.log(totals)
    if d_output is None:
        return log_probs, None
    probs *= 1 / totals
    probs.ravel()[target_indices] -= 1
    d_output[:, :-1], d_output[:, -1] = probs @ states, probs.sum(axis=1)
    return log_probs, probs.T @ output[:, :-1]


def _gate_inputs(weights: Layers) -> np.ndarray:
    """Return each token's input projections for the update gate, reset gate and candidate state."""
    return weights.embedding @ weights.input_gates + weights.gate_bias


def _forward(
    gate_inputs: np.ndarray,
    recurrent_weights: np.ndarray,
    inputs: np.ndarray,
    state: np.ndarray,
) -> _ForwardCache:
    gates = gate_inputs.take(inputs, axis=1)
    prev_states, candidate_proj, next_states = np.empty_like(gates)
    is_start = inputs == END
    for step, any_start in enumerate(is_start.any(axis=1).tolist()):
        prev_states[step] = state
        if any_start:
            prev_states[step, is_start[step]] = 0
        recurrent_proj = prev_states[step] @ recurrent_weights
        candidate_proj[step] = recurrent_proj[2]
        # (1 + tanh(x)) / 2 equals sigmoid(2x) and is much faster in NumPy.
        sigmoid_gates = gates[:2, step]
        candidate = gates[2, step]
        sigmoid_gates += recurrent_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += sigmoid_gates[1] * recurrent_proj[2]
        np.tanh(candidate, out=candidate)
        state = np.subtract(prev_states[step], candidate, out=next_states[step])
        state *= sigmoid_gates[0]
        state += candidate
    return _ForwardCache(prev_states, gates, candidate_proj, next_states)


def _backward(
    weights: Layers,
    inputs: np.ndarray,
    cache: _ForwardCache,
    d_states: np.ndarray,
    gradients: Layers,
) -> None:
    n_units = d_states.shape[-1]
    recurrent_weights_t = np.ascontiguousarray(weights.state_gates.transpose(0, 2, 1))
    # Gradients for the update gate, reset gate, candidate's recurrent projection and candidate.
    deltas = np.empty((4, *d_states.shape), d_states.dtype)
    d_hidden = np.zeros_like(d_states[0])
    for step in reversed(range(len(inputs))):
        (update, reset, candidate), delta = cache.gates[:, step], deltas[:, step]
        d_hidden += d_states[step]
        d_prev_state = d_hidden * update
        d_candidate = d_hidden - d_prev_state
        np.multiply(d_candidate, 1 - candidate * candidate, out=delta[3])
        np.multiply(delta[3], reset, out=delta[2])
        np.multiply(delta[2] * cache.recalled[step], 2 - 2 * reset, out=delta[1])
        np.multiply(2 * d_candidate, cache.after[step] - candidate, out=delta[0])
        d_hidden = d_prev_state + (delta[:3] @ recurrent_weights_t).sum(axis=0)
        d_hidden[inputs[step] == END] = 0

    deltas = deltas.reshape(4, -1, n_units)
    tokens = inputs.ravel().astype(np.int64)
    gradients.state_gates[:] = cache.before.reshape(-1, n_units).T @ deltas[:3]
    embedded = weights.embedding.take(tokens, axis=0)
    d_embedded = np.zeros((n_units, len(tokens)), deltas.dtype)
    for gate, delta in enumerate((deltas[0], deltas[1], deltas[3])):
        gradients.input_gates[gate] = embedded.T @ delta
        gradients.gate_bias[gate] = np.ones(len(tokens), delta.dtype) @ delta
        d_embedded += weights.input_gates[gate] @ delta.T
    for unit, row in enumerate(d_embedded):
        gradients.embedding[:, unit] = np.bincount(tokens, row, len(weights.embedding))


def _pack_into_lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign texts longest-first to the least-loaded lane; return their lanes and start steps."""
    n_lanes = min(int(lengths.sum() // lengths.max()), _MAX_SCORING_LANES)
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    lanes, start_steps = np.empty((2, len(lengths)), np.int64)
    for text_index in np.argsort(-lengths, kind="stable").tolist():
        start_steps[text_index], lanes[text_index] = step, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (step + int(lengths[text_index]), lane))
    return lanes, start_steps
