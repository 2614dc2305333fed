"""A GRU language model with a class-factored softmax, trained by truncated backpropagation through time.

Token ids are assigned in descending order of frequency and divided into contiguous classes, and
P(token) = P(class) * P(token | class) (Mikolov et al., 2011), so a prediction costs about twice the square root of
the vocabulary size. Documents are packed into parallel *streams* that are processed as a batch, one *window* of time
steps at a time. The hidden state carries over between windows and is reset only at document boundaries. Arrays have
shape (time step, hidden unit, stream).
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from stewardlens.llm.batches import lengths_to_offsets, concat_ranges

END = 0
PADDING = -1

TRAINING_WINDOW = 16
SCORING_WINDOW_TOKENS = 1 << 14
MAX_LANES = 512
LEARNING_RATE = 0.02


def class_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the offsets of about sqrt(vocabulary size) token classes, with smaller classes for frequent tokens."""
    cumulative_mass = np.sqrt(counts).cumsum()
    thresholds = np.linspace(
        0, cumulative_mass[-1], round(len(counts) ** 0.5), endpoint=False
    )
    return np.unique([*np.searchsorted(cumulative_mass, thresholds), len(counts)])


def _with_bias(activations: np.ndarray) -> np.ndarray:
    """Append a unit that is always one, so that the last column of a weight matrix acts as its bias."""
    return np.concatenate([activations, np.ones_like(activations[..., :1, :])], axis=-2)


def _softmax(
    weights: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    gradient: np.ndarray | None,
):
    """Return target log probabilities. If `gradient` is given, accumulate into it and also return state gradients."""
    scores = weights @ states
    target_indices = targets * len(targets) + np.arange(len(targets))
    scores -= scores.max(axis=0)
    logits = scores.take(target_indices)
    sum_exp = np.exp(scores, out=scores).sum(axis=0)
    if gradient is None:
        return logits - np.log(sum_exp), None
    scores *= 1 / sum_exp
    scores.reshape(-1)[target_indices] -= 1
    gradient += scores @ states.T
    return logits - np.log(sum_exp), weights.T @ scores


class Network:
    """A GRU whose weights are views of one flat `parameters` array, so they can be averaged and updated together."""

    def __init__(
        self, classes: np.ndarray, units: int, parameters: np.ndarray | None = None
    ):
        self.classes, self.units = classes, units
        self._class_of = np.repeat(
            np.arange(len(classes) - 1, dtype=np.uint16), np.diff(classes)
        )
        shapes = [(units, classes[-1]), (3 * units, units + 1), (3 * units, units)]
        shapes += [(len(classes) - 1, units + 1), (classes[-1], units + 1)]
        offsets = lengths_to_offsets([rows * columns for rows, columns in shapes])
        self.parameters = (
            np.zeros(offsets[-1], np.float32) if parameters is None else parameters
        )
        views = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.parameters, offsets[1:-1]), shapes)
        )
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_symbol,
        ) = views

    def __reduce__(self):
        return Network, (self.classes, self.units, self.parameters)

    def with_parameters(self, parameters: np.ndarray) -> "Network":
        """Return a network with the same architecture, backed by `parameters`."""
        return Network(self.classes, self.units, parameters)

    def _advance(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Run the forward pass over a window. Return hidden states, embedded inputs and a cache for backpropagation."""
        embedded = _with_bias(self.embedding.take(inputs, axis=1).transpose(1, 0, 2))
        input_proj = self.from_input @ embedded
        state_masks = (inputs > END).astype(state.dtype)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        cache = []
        gate_dim = 2 * self.units
        for step in range(len(inputs)):
            prev_state = state * state_masks[step]
            recurrent_proj = self.from_state @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                input_proj[step, :gate_dim] + recurrent_proj[:gate_dim]
            )
            candidate = np.tanh(
                input_proj[step, gate_dim:]
                + gates[self.units :] * recurrent_proj[gate_dim:]
            )
            state = np.add(
                prev_state,
                gates[: self.units] * (candidate - prev_state),
                out=states[step],
            )
            cache.append(
                (
                    state_masks[step],
                    prev_state,
                    recurrent_proj[gate_dim:],
                    gates,
                    candidate,
                )
            )
        return states, embedded, cache

    def _states(self, inputs: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Compute only the hidden states of `_advance`. Inference needs no cache, so all steps reuse small buffers."""
        embedded = _with_bias(self.embedding).T.take(inputs, axis=0).transpose(0, 2, 1)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        state_masks = inputs > END
        input_proj, recurrent_proj = np.empty(
            (2, 3 * self.units, state.shape[1]), state.dtype
        )
        gates, candidate = np.split(input_proj, [2 * self.units])
        recurrent_gates, recurrent_candidate = np.split(
            recurrent_proj, [2 * self.units]
        )
        (update, reset), half = np.split(gates, 2), np.array(0.5, state.dtype)
        for x, mask, skip_mask, next_state in zip(
            embedded, state_masks, state_masks.all(axis=1).tolist(), states
        ):
            prev_state = state if skip_mask else state * mask
            np.dot(self.from_input, x, out=input_proj)
            np.dot(self.from_state, prev_state, out=recurrent_proj)
            gates += recurrent_gates
            np.tanh(gates, out=gates)
            gates *= half
            gates += half
            recurrent_candidate *= reset
            candidate += recurrent_candidate
            np.tanh(candidate, out=candidate)
            candidate -= prev_state
            candidate *= update
            state = np.add(prev_state, candidate, out=next_state)
        return states

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ):
        """Return a window's target log probabilities (zero for padding), and state gradients if `gradient` is given."""
        positions = np.flatnonzero(targets.ravel() != PADDING)
        positions = positions[
            np.argsort(self._class_of[targets.take(positions)], kind="stable")
        ]
        tokens = targets.take(positions).astype(np.int64)
        classes = self._class_of[tokens].astype(np.int64)
        flat_states = states.transpose(1, 0, 2).reshape(self.units, -1)
        features = _with_bias(flat_states.take(positions, axis=1))
        log_probs, d_states = _softmax(
            self.to_class, features, classes, gradient and gradient.to_class
        )
        group_offsets = np.searchsorted(classes, np.arange(len(self.classes)))
        for (start, end), (low, high) in zip(
            pairwise(group_offsets.tolist()), pairwise(self.classes.tolist())
        ):
            if start < end and high - low > 1:
                weights = self.to_symbol[low:high]
                d_weights = gradient and gradient.to_symbol[low:high]
                token_log_probs, d_features = _softmax(
                    weights, features[:, start:end], tokens[start:end] - low, d_weights
                )
                log_probs[start:end] += token_log_probs
                if gradient:
                    d_states[:, start:end] += d_features
        gather_indices = np.full(targets.shape, len(positions))
        gather_indices.reshape(-1)[positions] = np.arange(len(positions))
        if gradient:
            d_states = (
                np.pad(d_states[:-1], ((0, 0), (0, 1)))
                .take(gather_indices, axis=1)
                .transpose(1, 0, 2)
            )
        return np.append(log_probs, 0)[gather_indices], d_states

    def backpropagate(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray):
        """Return a window's total loss, its gradient with the initial state held fixed, and the final hidden state."""
        gradient = self.with_parameters(np.zeros_like(self.parameters))
        units = self.units
        gate_dim = 2 * self.units
        states, embedded, cache = self._advance(inputs, state)
        log_probs, d_states = self._predict(states, targets, gradient)
        d_input_proj = np.empty((len(inputs), 3 * units, state.shape[1]), state.dtype)
        d_next = 0
        for step in reversed(range(len(inputs))):
            (mask, prev_state, recurrent_candidate, gates, candidate), d_preact = (
                cache[step],
                d_input_proj[step],
            )
            d_state = d_states[step] + d_next
            d_candidate = d_state * gates[:units]
            np.multiply(d_candidate, 1 - candidate * candidate, out=d_preact[gate_dim:])
            np.multiply(d_state, candidate - prev_state, out=d_preact[:units])
            np.multiply(
                d_preact[gate_dim:], recurrent_candidate, out=d_preact[units:gate_dim]
            )
            d_preact[:gate_dim] *= gates * (2 - 2 * gates)
            d_recurrent_proj = np.concatenate(
                [d_preact[:gate_dim], d_preact[gate_dim:] * gates[units:]]
            )
            gradient.from_state += d_recurrent_proj @ prev_state.T
            gradient.from_input += d_preact @ embedded[step].T
            d_next = (
                d_state - d_candidate + self.from_state.T @ d_recurrent_proj
            ) * mask
        d_embedded = self.from_input[:, :-1].T @ d_input_proj
        tokens = inputs.ravel().clip(0).astype(np.int64)
        for unit in range(units):
            gradient.embedding[unit] = np.bincount(
                tokens, d_embedded[:, unit].ravel(), self.classes[-1]
            )
        return -log_probs.sum(), gradient.parameters, states[-1]

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document. `offsets` splits `tokens` just after each END."""
        lengths = np.diff(offsets)
        streams = [
            (0, stream)
            for stream in range(min(MAX_LANES, -(-len(tokens) // lengths.max())))
        ]
        doc_starts = np.empty(len(lengths), np.int64)
        for doc_idx in np.argsort(-lengths).tolist():
            stream_length, stream = streams[0]
            doc_starts[doc_idx] = stream_length * len(streams) + stream
            heapq.heapreplace(streams, (stream_length + int(lengths[doc_idx]), stream))
        positions = np.repeat(doc_starts, lengths) + concat_ranges(
            np.zeros_like(lengths), lengths
        ) * len(streams)
        batch = np.full((max(streams)[0], len(streams)), PADDING, np.int32)
        batch.reshape(-1)[positions] = tokens

        state = np.zeros((self.units, len(streams)), self.parameters.dtype)
        log_probs = []
        for inputs, targets in _iter_training_windows(
            batch, SCORING_WINDOW_TOKENS // len(streams) + 1
        ):
            states = self._states(inputs, state)
            state = states[-1]
            log_probs.append(self._predict(states, targets)[0])
        return np.add.reduceat(
            np.concatenate(log_probs).take(positions), offsets[:-1], dtype=float
        )


def _iter_training_windows(
    batch: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield inputs and targets for consecutive windows. Each token is predicted from the previous one in its stream."""
    inputs = np.concatenate([np.full_like(batch[:1], END), batch[:-1]])
    for start in range(0, len(batch), window_size):
        yield inputs[start : start + window_size], batch[start : start + window_size]


def init_unigram_network(counts: np.ndarray, units: int, seed: int = 0) -> Network:
    """Create an untrained network that predicts the unigram distribution of `counts`, regardless of context."""
    network = Network(class_offsets(counts), units)
    rng = np.random.default_rng(seed)
    network.embedding[:] = rng.normal(0, 0.3, network.embedding.shape)
    network.from_input[:, :-1] = rng.normal(0, units**-0.5, (3 * units, units))
    network.from_state[:] = rng.normal(0, 0.3 * units**-0.5, (3 * units, units))
    # Set the update gate biases so that initial memory timescales range from about 2 to 50 steps.
    network.from_input[:units, -1] = np.linspace(0, -2, units)
    network.to_class[:, -1] = np.log(
        np.add.reduceat(counts, network.classes[:-1]) / counts.sum()
    )
    network.to_symbol[:, -1] = np.log(counts / counts.sum())
    return network


class Trainer:
    """Trains its own copy of a network with Adam, applying one update per window."""

    def __init__(self, network: Network, learning_rate: float = LEARNING_RATE):
        self.network = network.with_parameters(network.parameters.copy())
        self._rate = learning_rate
        self._mean, self._square = np.zeros((2, len(network.parameters)), np.float32)
        self._updates = 0

    def train(self, tokens: np.ndarray) -> None:
        """Train for one epoch on concatenated documents. Small inputs use fewer streams to still get many updates."""
        num_streams = min(MAX_LANES, int(len(tokens) ** 0.5 / 2) + 1)
        batch = (
            np.pad(tokens, (0, -len(tokens) % num_streams), constant_values=PADDING)
            .reshape(num_streams, -1)
            .T.copy()
        )
        state = np.zeros((self.network.units, num_streams), np.float32)
        for inputs, targets in _iter_training_windows(batch, TRAINING_WINDOW):
            _, gradient, state = self.network.backpropagate(inputs, targets, state)
            gradient /= inputs.size
            self._updates += 1
            self._mean += 0.1 * (gradient - self._mean)
            self._square += max(0.01, 1 / self._updates) * (
                gradient * gradient - self._square
            )
            self.network.parameters -= (
                self._rate * self._mean / (np.sqrt(self._square) + 1e-5)
            )
