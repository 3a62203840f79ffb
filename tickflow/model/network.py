"""Forward and backward passes over a batch of windows: two 50-unit ReLU LSTM layers and a linear output layer.

Weights are stored as one flat vector so that shards can sum and average them. Within a layer, arrays are laid out as
(step, unit, window), which keeps each gate contiguous. Several replicas of the network, each with its own weights, can
share the same arrays: their windows are concatenated, and only the matrix multiplications are done per replica.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tickflow.schemas import FEATURES, WINDOW_LENGTH

HIDDEN_UNITS = 50
GATE_UNITS = 4 * HIDDEN_UNITS

# Windows per chunk: large enough for efficient matrix multiplication, small enough to fit in the CPU cache.
CHUNK_SIZE = 64

# Backpropagation needs the activations of every step, so fewer windows fit in the cache.
GRADIENT_CHUNK_SIZE = 32

# Up to this batch size, repacking the weights for a matrix multiplication costs as much as the multiplication.
SMALL_BATCH_SIZE = 8

CACHE_LINE_BYTES = 64


def tensor_shapes(feature_count: int) -> dict[str, tuple[int, ...]]:
    """Return the tensor shapes in flat-vector order. Gates are ordered input, forget, candidate, output."""
    return {
        "lstm1_kernel": (feature_count, GATE_UNITS),
        "lstm1_recurrent": (HIDDEN_UNITS, GATE_UNITS),
        "lstm1_bias": (GATE_UNITS,),
        "lstm2_kernel": (HIDDEN_UNITS, GATE_UNITS),
        "lstm2_recurrent": (HIDDEN_UNITS, GATE_UNITS),
        "lstm2_bias": (GATE_UNITS,),
        "dense_kernel": (HIDDEN_UNITS, 1),
        "dense_bias": (1,),
    }


def unflatten_weights(weights: np.ndarray, feature_count: int) -> dict[str, np.ndarray]:
    """Return views into the flat weight vector, keyed by tensor name."""
    tensors, start = {}, 0
    for name, shape in tensor_shapes(feature_count).items():
        end = start + math.prod(shape)
        tensors[name], start = weights[start:end].reshape(shape), end
    return tensors


@dataclass(frozen=True, eq=False)
class Model:
    """Network weights and their input specification. ``version`` is set when the model is saved to a store."""

    weights: np.ndarray
    window_length: int = WINDOW_LENGTH
    features: tuple[str, ...] = FEATURES
    version: int | None = None

    @property
    def tensors(self) -> dict[str, np.ndarray]:
        return unflatten_weights(self.weights, len(self.features))


def init_model(
    window_length: int = WINDOW_LENGTH,
    features: tuple[str, ...] = FEATURES,
    seed: int = 0,
) -> Model:
    """Initialise a model with Glorot-uniform kernels, orthogonal recurrent weights and a forget bias of 1."""
    rng = np.random.default_rng(seed)
    size = sum(math.prod(shape) for shape in tensor_shapes(len(features)).values())
    model = Model(np.zeros(size), window_length, features)
    for name, tensor in model.tensors.items():
        if name.endswith("kernel"):
            tensor[:] = rng.uniform(-1, 1, tensor.shape) * math.sqrt(
                6 / sum(tensor.shape)
            )
        elif name.endswith("recurrent"):
            q, r = np.linalg.qr(rng.standard_normal(tensor.T.shape))
            tensor[:] = (q * np.sign(np.diag(r))).T
        elif name.startswith("lstm"):
            tensor[HIDDEN_UNITS : 2 * HIDDEN_UNITS] = 1
    return model


def aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array so that SIMD loads do not span two cache lines."""
    nbytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(nbytes + CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % CACHE_LINE_BYTES
    return buffer[offset : offset + nbytes].view(dtype).reshape(shape)


def _get_weight_matrices(weights: np.ndarray, feature_count: int) -> list[np.ndarray]:
    """Return a stacked view of each LSTM and dense layer's tensors, which are already adjacent in memory."""
    lstm1_size = (feature_count + HIDDEN_UNITS + 1) * GATE_UNITS
    lstm2_size = (2 * HIDDEN_UNITS + 1) * GATE_UNITS
    *layers, dense = np.split(weights, [lstm1_size, lstm1_size + lstm2_size], axis=-1)
    return [
        *(layer.reshape(*weights.shape[:-1], -1, GATE_UNITS) for layer in layers),
        dense,
    ]


def _split_by_replica(values: np.ndarray, replica_count: int) -> np.ndarray:
    """Return a (..., replica, unit, window) view of a (..., unit, window) array."""
    return values.reshape(*values.shape[:-1], replica_count, -1).swapaxes(-2, -3)


class _LSTMLayer:
    """An LSTM layer with preallocated buffers for ``count`` windows per replica, reused across batches.

    ``stacked[step]`` holds the step's input, the previous output and a bias term, so one matmul gives all four gates.
    Inputs, cell states and outputs are all stored *negated*. The matmul result is then directly the sigmoid's
    exponent, and applying a gate is a single division by ``1 + exp(product)``.

    For a batch of four windows, slicing an array costs nearly as much as the arithmetic on it, so the per-step views
    are created once and cached.
    """

    def __init__(
        self, matrices: np.ndarray, steps: int, count: int, for_training: bool
    ) -> None:
        self.matrices = matrices
        self.copies = len(matrices)
        total_windows = self.copies * count
        dtype = matrices.dtype
        self.stacked = aligned_zeros(
            (steps + 1, matrices.shape[1], total_windows), dtype
        )
        self.stacked[:, -1] = -1
        self.inputs, self.outputs = (
            self.stacked[:-1, : -HIDDEN_UNITS - 1],
            self.stacked[1:, -HIDDEN_UNITS - 1 : -1],
        )
        products = aligned_zeros((GATE_UNITS, total_windows), dtype)
        # With one output row per window, the matmul reads the weights without repacking them.
        self.products = (
            products.reshape(total_windows, GATE_UNITS).T
            if count <= SMALL_BATCH_SIZE
            else products
        )
        # The candidate has no sigmoid, so only three gates have divisors.
        self.divisors = aligned_zeros(
            (steps if for_training else 1, 3, HIDDEN_UNITS, total_windows), dtype
        )
        # Operands of the input and forget gates: each step's candidate and the previous cell state.
        self.gated = aligned_zeros((steps + 1, 2, HIDDEN_UNITS, total_windows), dtype)
        self.cells = self.gated[1:, 1]
        self.spare = aligned_zeros((2, HIDDEN_UNITS, total_windows), dtype)

    @cached_property
    def _forward_steps(self) -> list[tuple]:
        divisor_views = list(
            zip(self.divisors, self.divisors[:, :2], self.divisors[:, 2])
        )
        state_views = zip(
            _split_by_replica(self.stacked, self.copies).mT,
            self.gated,
            self.gated[:, 0],
            self.cells,
            self.outputs,
        )
        return [
            (*divisor_views[step % len(divisor_views)], *views)
            for step, views in enumerate(state_views)
        ]

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        self.inputs[:] = inputs
        products, (input_term, forget_term) = (
            _split_by_replica(self.products, self.copies).mT,
            self.spare,
        )
        preacts = self.products.reshape(4, HIDDEN_UNITS, -1)
        input_forget_preacts = preacts[:2]
        candidate_preact = preacts[2]
        output_preact = preacts[3]
        zeros = np.zeros(forget_term.shape, forget_term.dtype)
        one = np.array(1, forget_term.dtype)
        for (
            divisors,
            input_forget_divs,
            output_div,
            stacked,
            gated,
            candidate,
            cell,
            output,
        ) in self._forward_steps:
            np.matmul(stacked, self.matrices, products)
            candidate[:] = candidate_preact
            np.minimum(candidate, zeros, out=candidate)
            np.exp(input_forget_preacts, input_forget_divs)
            np.exp(output_preact, output_div)
            np.add(divisors, one, divisors)
            np.divide(gated, input_forget_divs, self.spare)
            np.add(input_term, forget_term, cell)
            # The cell state is a sum of same-sign terms, so its ReLU is a no-op.
            np.divide(cell, output_div, output)
        return self.outputs

    @cached_property
    def _backward_buffers(self) -> tuple[np.ndarray, list[tuple]]:
        gates = self.divisors
        grads = aligned_zeros((len(gates), 4, *gates.shape[2:]), gates.dtype)
        replica_grads = _split_by_replica(
            grads.reshape(len(grads), GATE_UNITS, -1), self.copies
        )
        steps = list(
            enumerate(
                zip(gates[:, 1], gates[:, 2], grads[:, :3], grads[:, 3], replica_grads)
            )
        )
        return grads, steps[::-1]

    def backward(self, output_grads: np.ndarray) -> None:
        """Backpropagate through time to the gate pre-activations. Overwrites ``divisors`` in place."""
        grads, steps = self._backward_buffers
        # Terms that do not depend on later steps are vectorised across all steps.
        gates = np.divide(1, self.divisors, self.divisors)
        sigmoids = (grads[:, :2], gates[:, :2], self.gated[:-1]), (
            grads[:, 3],
            gates[:, 2],
            self.cells,
        )
        for grad, gate, gated in sigmoids:
            np.subtract(gate, 1, grad)
            grad *= gate
            grad *= gated
        np.multiply(gates[:, 0], self.gated[:-1, 0] < 0, grads[:, 2])
        recurrent, (output_grad, cell_grad) = (
            self.matrices[:, -HIDDEN_UNITS - 1 : -1],
            self.spare,
        )
        recurrent_grad = _split_by_replica(output_grad, self.copies)
        self.spare.fill(0)
        for step, (
            forget_gate,
            output_gate,
            cell_gate_grads,
            output_gate_grad,
            replica_grads,
        ) in steps:
            output_grad += output_grads[step]
            output_gate_grad *= output_grad
            output_grad *= output_gate
            cell_grad += output_grad
            cell_gate_grads *= cell_grad
            if step:
                cell_grad *= forget_gate
                np.matmul(recurrent, replica_grads, recurrent_grad)
        for source, indices, gathered in self._gatherings:
            source.take(indices, out=gathered, mode="clip")

    def input_slopes(self) -> np.ndarray:
        """Return the input gradients after :meth:`backward`. They are not recurrent, so one matmul covers all steps."""
        kernels, (grads, _) = (
            self.matrices[:, : -HIDDEN_UNITS - 1],
            self._backward_buffers,
        )
        if grads.shape[-1] == 1:
            # A single window's gradients are vectors, so the weights are multiplied without repacking.
            return kernels @ grads.reshape(len(grads), GATE_UNITS, 1)
        _, (_, _, gathered) = self._gatherings
        return (
            (kernels @ gathered.view(grads.dtype))
            .view(gathered.dtype)
            .T.copy()
            .view(grads.dtype)
        )

    @cached_property
    def _gradient_factors(self) -> list[np.ndarray]:
        """Views of each step's matmul inputs and pre-activation gradients, shaped (replica, unit, step).

        Each element packs all windows of one replica, so a gather copies them as a single block.
        """
        grads = self._backward_buffers[0]
        factors = self.stacked[:-1], grads.reshape(len(grads), GATE_UNITS, -1)
        return [
            values.view(f"V{values[0, 0].nbytes // self.copies}").T
            for values in factors
        ]

    @cached_property
    def _gatherings(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each factor: its elements in memory order, gather indices in replica order, and an output buffer.

        Gathering by index is faster than copying a strided view whose rows are as short as a window.
        """
        return [
            (
                values.T.ravel(),
                np.arange(values.size).reshape(values.T.shape).T.copy(),
                values.copy(),
            )
            for values in self._gradient_factors
        ]

    def gradient(self, replica: int, out: np.ndarray) -> None:
        """Write one replica's weight gradient to ``out``. Call after :meth:`backward`."""
        stacked, grads = (
            gathered[replica].view(out.dtype) for _, _, gathered in self._gatherings
        )
        stacked.dot(grads.T, out)


class Workspace:
    """Runs replicas of the network, reusing the same buffers across calls.

    ``weights`` has one row per replica and may be updated in place between calls. Windows are shaped (replica, window,
    step, feature). Replicas are independent of each other.
    """

    def __init__(self, weights: np.ndarray, feature_count: int) -> None:
        *self.matrices, self.dense = _get_weight_matrices(weights, feature_count)
        self.gradient = aligned_zeros(weights.shape[1:], weights.dtype)
        *self.layer_gradients, self.dense_gradient = _get_weight_matrices(
            self.gradient, feature_count
        )
        self.layers: dict[tuple, list[_LSTMLayer]] = {}

    def _run(
        self, windows: np.ndarray, for_training: bool
    ) -> tuple[np.ndarray, np.ndarray, list[_LSTMLayer]]:
        """Run the forward pass and return the outputs, the final hidden state and the layers with their activations."""
        replica_count, count, steps, feature_count = windows.shape
        activations = -windows.transpose(2, 3, 0, 1).reshape(steps, feature_count, -1)
        layout = (steps, count, for_training)
        if layout not in self.layers:
            self.layers[layout] = [
                _LSTMLayer(matrices, *layout) for matrices in self.matrices
            ]
        for layer in self.layers[layout]:
            activations = layer.forward(activations)
        last_hidden = np.ascontiguousarray(
            _split_by_replica(activations[-1], replica_count)
        )
        return (
            self.dense[:, -1:] - (self.dense[:, None, :-1] @ last_hidden)[:, 0],
            last_hidden,
            self.layers[layout],
        )

    def predict(self, windows: np.ndarray) -> np.ndarray:
        return self._run(windows, for_training=False)[0]

    def errors_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each replica's errors and the gradient of their sum of squares. Each gradient overwrites the last."""
        outputs, last_hidden, layers = self._run(windows, for_training=True)
        errors = outputs - labels
        neg_loss_grad = -2 * errors
        kernel_grads = (last_hidden @ neg_loss_grad[:, :, None])[:, :, 0]
        bias_grads = -neg_loss_grad.sum(axis=1)
        hidden_grads = np.zeros_like(layers[-1].outputs)
        np.multiply(
            self.dense[:, :-1, None],
            neg_loss_grad[:, None],
            _split_by_replica(hidden_grads[-1], len(errors)),
        )
        lstm1, lstm2 = layers
        lstm2.backward(hidden_grads)
        lstm1.backward(lstm2.input_slopes())
        for replica, replica_errors in enumerate(errors):
            for layer, layer_gradient in zip(layers, self.layer_gradients):
                layer.gradient(replica, layer_gradient)
            self.dense_gradient[:-1], self.dense_gradient[-1] = (
                kernel_grads[replica],
                bias_grads[replica],
            )
            yield replica_errors, self.gradient


def predict(weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Predict one value for each of ``windows``, shaped (window, step, feature). No state carries between windows."""
    workspace = Workspace(weights[None], windows.shape[2])
    outputs = np.empty(len(windows))
    with np.errstate(over="ignore", invalid="ignore"):
        for start in range(0, len(windows), CHUNK_SIZE):
            outputs[start : start + CHUNK_SIZE] = workspace.predict(
                windows[None, start : start + CHUNK_SIZE]
            )[0]
    return outputs


def compute_loss_and_gradient(
    weights: np.ndarray, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the sum of squared errors over ``windows`` and its gradient."""
    workspace = Workspace(weights[None], windows.shape[2])
    squared_error = 0.0
    total_gradient = np.zeros_like(weights)
    with np.errstate(over="ignore", invalid="ignore"):
        for start in range(0, len(windows), GRADIENT_CHUNK_SIZE):
            chunk = slice(start, start + GRADIENT_CHUNK_SIZE)
            ((errors, gradient),) = workspace.errors_and_gradients(
                windows[None, chunk], labels[None, chunk]
            )
            squared_error += float(errors @ errors)
            total_gradient += gradient
    return squared_error, total_gradient
