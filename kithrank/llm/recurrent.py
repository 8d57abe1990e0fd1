"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), in NumPy.

Sequences are processed in parallel, one per batch lane, so ``lanes`` is the batch size. Hidden states have shape
(features, lanes), which keeps each gate contiguous in memory, and a window of tokens has shape (steps, lanes).
"""

import math
from itertools import cycle
from typing import NamedTuple

import numpy as np

from kithrank.llm.word_batches import lengths_to_offsets

# Terminates every document. As an input, it resets the hidden state for the next document.
END_TOKEN = 0

_SCORING_BATCH_SIZE = 256
_SCORING_WINDOW_TOKENS = 2048
_CACHE_LINE = 64
# Within this range, exponentiated logits and their ratios fit in float32 without subtracting the maximum.
_SAFE_LOGIT = 40


class NetworkShape(NamedTuple):
    """Network dimensions. Token s is member ``s % members`` of class ``s // members``."""

    classes: int = 32
    members: int = 64
    embedding: int = 16
    hidden: int = 32

    @property
    def symbols(self) -> int:
        return self.classes * self.members

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """The shapes of the parameter arrays. The last feature of the two output layers is their bias."""
        gates, features = 3 * self.hidden, self.hidden + 1
        recurrent = [
            (self.symbols, self.embedding),
            (gates, self.embedding),
            (gates, self.hidden),
            (gates, 1),
        ]
        return [
            *recurrent,
            (self.classes, features),
            (self.classes, features, self.members),
        ]


class Workspace:
    """Scratch buffers reused across windows. Unlike NumPy's default allocations, they are cache-line aligned."""

    def __init__(self, dtype: np.dtype):
        self._dtype, self._buffers = dtype, {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        size = math.prod(shape)
        if len(self._buffers.get(name, ())) < size:
            raw = np.empty(size + _CACHE_LINE, self._dtype)
            self._buffers[name] = raw[-raw.ctypes.data % _CACHE_LINE // raw.itemsize :]
        return self._buffers[name][:size].reshape(shape)


class Network:
    """A GRU whose layers are views of the flat ``parameters`` vector that tasks exchange. Gradients share its layout."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray | None = None):
        sizes = [math.prod(layer) for layer in shape.layers]
        self.shape = shape
        self.parameters = (
            np.zeros(sum(sizes), np.float32) if parameters is None else parameters
        )
        views = [
            part.reshape(layer)
            for part, layer in zip(
                np.split(self.parameters, np.cumsum(sizes)), shape.layers
            )
        ]
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.to_class,
            self.to_member,
        ) = views
        self._array = Workspace(self.parameters.dtype)

    @classmethod
    def from_unigram(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int
    ) -> "Network":
        """Initialize a network that predicts tokens in proportion to their ``frequencies``, regardless of context."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.3, network.embedding.shape)
        for layer in (network.from_input, network.from_state):
            layer[:] = rng.normal(0, layer.shape[1] ** -0.5, layer.shape)
        # Initialize the update gate biases for time scales from a couple of words to about a hundred.
        network.gate_bias[shape.hidden : 2 * shape.hidden, 0] = np.linspace(
            -1, 4.5, shape.hidden
        )
        by_class = frequencies.reshape(shape.classes, shape.members)
        network.to_class[:, -1] = np.log(by_class.sum(axis=1) / frequencies.sum())
        network.to_member[:, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def empty_state(self, lanes: int) -> np.ndarray:
        return np.zeros((self.shape.hidden, lanes), self.parameters.dtype)

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document in ``tokens``. Each must end with ``END_TOKEN``.

        Documents are batched longest first, one per lane, and their hidden states carry over between windows.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)
        cell = self._cell()
        totals = np.empty(len(lengths))
        for batch in np.split(
            order, range(_SCORING_BATCH_SIZE, len(order), _SCORING_BATCH_SIZE)
        ):
            totals[batch] = self._run_lanes(cell, tokens, starts[batch], lengths[batch])
        return totals

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's weighted loss, truncated at its start, and the final hidden state."""
        gradient = type(self)(self.shape, np.zeros_like(self.parameters))
        workspace = self._array
        cell, hidden, (steps, lanes) = self._cell(), self.shape.hidden, inputs.shape
        states, trace = self._advance(cell, inputs, state, remembered=steps)
        d_states = self._output_gradient(
            states, targets.ravel(), weights.ravel(), gradient
        )

        d_w_input = np.zeros_like(cell[1])
        d_embedding = workspace("by_embedding", steps, self.shape.embedding, lanes)
        d_gates, (d_hidden, d_direct) = workspace(
            "by_gates", 3 * hidden, lanes
        ), workspace("carried", 2, hidden, lanes)
        d_reset_update, (d_reset, d_update, d_candidate) = d_gates[
            : 2 * hidden
        ], np.split(d_gates, 3)
        d_hidden[:] = 0
        for step in reversed(range(steps)):
            embedded, prev_state, gates, candidate, gated_proj, restart_mask = trace[
                step
            ]
            d_hidden += d_states[step]
            np.multiply(d_hidden, gates[hidden:], out=d_direct)
            d_hidden -= d_direct
            np.subtract(prev_state, candidate, out=d_update)
            d_update *= d_direct
            np.subtract(1, np.square(candidate, out=d_candidate), out=d_candidate)
            d_candidate *= d_hidden
            np.multiply(d_candidate, gated_proj, out=d_reset)
            np.multiply(d_candidate, gates[:hidden], out=d_hidden)
            d_reset_update *= np.subtract(1, gates, out=gates)
            d_w_input += d_gates @ embedded
            np.matmul(self.from_input.T, d_gates, out=d_embedding[step])
            d_candidate[:] = d_hidden
            gradient.from_state += d_gates @ prev_state.T
            np.matmul(self.from_state.T, d_gates, out=d_hidden)
            d_hidden += d_direct
            if restart_mask is not None:
                d_hidden[:, restart_mask] = 0

        gradient.from_input[:], gradient.gate_bias[:] = (
            d_w_input[:, :-1],
            d_w_input[:, -1:],
        )
        indices = (
            inputs[:, None, :].astype(np.intp) * self.shape.embedding
            + np.arange(self.shape.embedding)[:, None]
        )
        np.add.at(gradient.embedding.ravel(), indices.ravel(), d_embedding.ravel())
        return gradient.parameters, states[-1].copy()

    def _run_lanes(
        self, cell: tuple, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        totals = np.zeros(len(lengths))
        state = self.empty_state(len(lengths))
        offset = 0
        while lanes := np.count_nonzero(lengths > offset):
            # Round up to a multiple of 16 lanes, which fill a cache line at no extra cost.
            lanes = min(16 * math.ceil(lanes / 16), len(lengths))
            steps = min(_SCORING_WINDOW_TOKENS // lanes, lengths[0] - offset)
            positions = np.arange(offset, offset + steps)[:, None]
            indices = starts[:lanes] + np.minimum(positions, lengths[:lanes] - 1)
            states, _ = self._advance(
                cell, tokens.take(indices - 1), state[:, :lanes].copy(), remembered=1
            )
            log_probs = self._predict(states, tokens.take(indices).ravel()).reshape(
                steps, lanes
            )
            totals[:lanes] += (log_probs * (positions < lengths[:lanes])).sum(
                axis=0, dtype=np.float64
            )
            state, offset = states[-1], offset + steps
        return totals

    def _cell(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cell weights with the bias folded in as an extra input and the reset and update rows halved.

        The sigmoid can then be computed as ``(tanh + 1) / 2``, which cannot overflow.
        """
        scale = np.repeat([0.5, 0.5, 1], self.shape.hidden).astype(
            self.parameters.dtype
        )[:, None]
        embedding = np.hstack([self.embedding, np.ones_like(self.embedding[:, :1])])
        return (
            embedding,
            scale * np.hstack([self.from_input, self.gate_bias]),
            scale * self.from_state,
        )

    def _advance(
        self, cell: tuple, inputs: np.ndarray, state: np.ndarray, remembered: int
    ) -> tuple[np.ndarray, list]:
        """Run the forward pass. Return all hidden states and a backprop trace valid for the last ``remembered`` steps."""
        (embedding, w_input, w_state), hidden, (steps, lanes) = (
            cell,
            self.shape.hidden,
            inputs.shape,
        )
        states = self._array("states", steps, hidden, lanes)
        state_proj = self._array("memory", 3 * hidden, lanes)
        buffers = self._array("trace", remembered, 4 * hidden, lanes)
        trace = []
        restarts = inputs == END_TOKEN
        timesteps = zip(
            embedding.take(inputs, axis=0),
            states,
            cycle(buffers),
            restarts,
            restarts.any(axis=1),
        )
        for embedded, next_state, buffer, restart_mask, any_restarts in timesteps:
            prev_state = state * ~restart_mask if any_restarts else state
            gates = buffer[: 2 * hidden]
            candidate = buffer[2 * hidden : 3 * hidden]
            gated_proj = buffer[3 * hidden :]
            np.matmul(w_input, embedded.T, out=buffer[: 3 * hidden])
            np.matmul(w_state, prev_state, out=state_proj)
            gates += state_proj[: 2 * hidden]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += np.multiply(
                gates[:hidden], state_proj[2 * hidden :], out=gated_proj
            )
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= gates[hidden:]
            next_state += candidate
            state = next_state
            trace.append(
                (
                    embedded,
                    prev_state,
                    gates,
                    candidate,
                    gated_proj,
                    restart_mask if any_restarts else None,
                )
            )
        return states, trace

    def _factored_softmax(self, states: np.ndarray, targets: np.ndarray) -> tuple:
        """Compute the unnormalized softmax over classes and within each target's class, with tokens sorted by class."""
        shape = self.shape
        workspace = self._array
        n = len(targets)
        classes = (targets // shape.members).astype(np.uint16)
        order = np.argsort(classes, kind="stable")
        unsorted = workspace("unsorted", len(states), states.shape[2], shape.hidden + 1)
        unsorted[:, :, :-1], unsorted[:, :, -1] = states.transpose(0, 2, 1), 1
        features = unsorted.reshape(n, -1).take(
            order, 0, workspace("features", n, shape.hidden + 1), "clip"
        )
        classes = classes.take(order).astype(np.intp)
        bounds = np.searchsorted(classes, np.arange(shape.classes + 1)).tolist()
        slices = list(map(slice, bounds, bounds[1:]))
        class_logits = np.matmul(
            features, self.to_class.T, out=workspace("classes", n, shape.classes)
        )
        member_logits = workspace("members", n, shape.members)
        for weights, class_slice in zip(self.to_member, slices):
            np.matmul(features[class_slice], weights, out=member_logits[class_slice])
        members = targets.take(order) - classes * shape.members
        return (
            order,
            features,
            slices,
            _unnormalized_softmax(class_logits, classes),
            _unnormalized_softmax(member_logits, members),
        )

    def _predict(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        order, _, _, *factors = self._factored_softmax(states, targets)
        log_probs = np.empty(len(targets), states.dtype)
        log_probs[order] = sum(
            np.log(scores.take(target_idx) / totals)
            for scores, totals, target_idx in factors
        )
        return log_probs

    def _output_gradient(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        gradient: "Network",
    ) -> np.ndarray:
        """Write the output layer gradients into ``gradient`` and return the gradient with respect to ``states``."""
        order, features, slices, *factors = self._factored_softmax(states, targets)
        weights = weights[order]
        for scores, totals, target_idx in factors:
            scores *= (weights / totals)[:, None]
            scores.ravel()[target_idx] -= weights
        class_error, member_error = (scores for scores, _, _ in factors)
        # Use many small matrix products, which fit in the CPU cache where one large product would not.
        errors, inputs = (
            rows.reshape(len(states), states.shape[2], -1)
            for rows in (class_error, features)
        )
        gradient.to_class[:] = (errors.transpose(0, 2, 1) @ inputs).sum(axis=0)
        d_sorted_states = np.matmul(
            class_error,
            self.to_class[:, :-1],
            out=self._array("unsorted", len(order), self.shape.hidden),
        )
        for class_slice, member_weights, d_weights in zip(
            slices, self.to_member, gradient.to_member
        ):
            np.matmul(features[class_slice].T, member_error[class_slice], out=d_weights)
            d_sorted_states[class_slice] += (
                member_error[class_slice] @ member_weights[:-1].T
            )
        d_states = self._array("features", *d_sorted_states.shape)
        d_states[order] = d_sorted_states
        return d_states.reshape(len(states), states.shape[2], -1).transpose(0, 2, 1)


class Trainer:
    """Trains ``network`` in place using truncated backpropagation through time and Adam."""

    def __init__(
        self, network: Network, learning_rate: float, lanes: int, window_size: int
    ):
        self.network, self.tokens = network, 0
        self._rate = learning_rate
        self._lanes = lanes
        self._window = window_size
        self._updates = 0
        self._mean, self._square = np.zeros((2, len(network.parameters)), np.float32)

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one pass over concatenated documents. Hidden states carry across windows; gradients do not."""
        steps = math.ceil(len(tokens) / self._lanes)

        def split_into_lanes(values: np.ndarray) -> np.ndarray:
            return np.pad(values, (0, steps * self._lanes - len(values))).reshape(
                self._lanes, steps
            )

        loss_weights = np.full(
            len(tokens), 1 / (self._lanes * self._window), np.float32
        )
        arrays = [
            split_into_lanes(np.roll(tokens, 1)),
            split_into_lanes(tokens),
            split_into_lanes(loss_weights),
        ]
        state = self.network.empty_state(self._lanes)
        for start in range(0, steps, self._window):
            window = (
                array[:, start : start + self._window].T.copy() for array in arrays
            )
            gradient, state = self.network.gradient(*window, state)
            self._descend(gradient)
        self.tokens += len(tokens)

    def _descend(self, gradient: np.ndarray) -> None:
        """Apply one Adam update, overwriting ``gradient``. The moments are stored as exponentially decaying sums."""
        self._updates += 1
        # The tiny offset keeps the moments of unused tokens from decaying into slow subnormal numbers.
        gradient += 1e-15
        self._mean *= 0.9
        self._mean += gradient
        self._square *= 0.99
        self._square += np.square(gradient, out=gradient)
        mean_scale = 0.1 / (1 - 0.9**self._updates)
        rms_scale = math.sqrt(0.01 / (1 - 0.99**self._updates))
        step = np.sqrt(self._square, out=gradient)
        step += 1e-4 / rms_scale
        np.divide(self._mean, step, out=step)
        step *= self._rate * mean_scale / rms_scale
        self.network.parameters -= step


def _unnormalized_softmax(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exponentiate ``logits`` in place and return them with the row sums and the flat indices of ``targets``."""
    if not -_SAFE_LOGIT < logits.min() <= logits.max() < _SAFE_LOGIT:
        np.maximum(
            logits - logits.max(axis=1, keepdims=True), -2 * _SAFE_LOGIT, out=logits
        )
    np.exp(logits, out=logits)
    return (
        logits,
        logits @ np.ones_like(logits[0]),
        np.arange(0, logits.size, logits.shape[1]) + targets,
    )
