"""A byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Within a chunk, bytes are embedded, convolved and max-pooled, and a hidden
layer maps the pooled activations to a chunk logit. The text's logit is the mean over its chunks.

Max-pooling discards how often the maximum occurs, which is the signal that identifies repetitive text. The hidden
layer therefore also receives that count, averaged over the filters.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickflow.llm.arrays import Ragged, concat_ranges
from tickflow.llm.learning import Weights, random_matrix, sigmoid, sum_by_row

CHUNK_BYTES = 256
FILTER_BYTES = 8
FILTER_STRIDE = 2
# Chunks overlap by one filter width, so no patterns are lost at chunk boundaries.
CHUNK_STRIDE = CHUNK_BYTES - FILTER_BYTES
EMBEDDING, FILTERS, HIDDEN = 8, 48, 32

# Pads texts shorter than a chunk. This byte never occurs in UTF-8.
PADDING = 0xFF
CHUNKS_PER_BATCH = 32
# Larger than any floating-point rounding difference between the activations of identical patches.
PEAK_TOLERANCE = 1e-4


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise random feature weights and a zero output layer, so an untrained network scores every text 0.5."""
    return {
        "embedding": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        "filters": random_matrix(rng, FILTER_BYTES * EMBEDDING, FILTERS),
        "filter_bias": np.zeros(FILTERS, np.float32),
        "hidden": random_matrix(rng, FILTERS + 1, HIDDEN),
        "hidden_bias": np.zeros(HIDDEN, np.float32),
        "output": np.zeros(HIDDEN, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def split_into_chunks(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of chunks covering every byte, and chunk counts per text. Each last chunk is right-aligned."""
    pad_lengths = np.maximum(CHUNK_BYTES - texts.lengths, 0)
    padded = np.insert(texts.values, texts.offsets[1:].repeat(pad_lengths), PADDING)
    last_start = texts.lengths + pad_lengths - CHUNK_BYTES
    counts = -(-last_start // CHUNK_STRIDE) + 1
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE,
        last_start.repeat(counts),
    )
    starts += (texts.offsets[:-1] + pad_lengths.cumsum() - pad_lengths).repeat(counts)
    return sliding_window_view(padded, CHUNK_BYTES)[starts], counts


def _convolve(weights: Weights, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded patches and their filter activations, indexed by position and chunk."""
    embedded = weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
    patches = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING, axis=1)[
        :, :: FILTER_STRIDE * EMBEDDING
    ]
    patches = np.ascontiguousarray(patches.swapaxes(0, 1))
    return patches, (
        patches.reshape(-1, patches.shape[2]) @ weights["filters"]
    ).reshape(-1, len(chunks), FILTERS)


def _pool(weights: Weights, chunks: np.ndarray, activations: np.ndarray) -> np.ndarray:
    """Return, per chunk, the ReLU of each filter's peak, plus a score for how often peaks recur outside the padding."""
    peaks = activations.max(axis=0)
    text_mask = chunks[:, ::FILTER_STRIDE].T[: len(activations), :, None] != PADDING
    peak_counts = ((activations >= peaks - PEAK_TOLERANCE) & text_mask).sum(
        axis=0, dtype=np.uint8
    )
    # Two occurrences are normal in ordinary text, so they do not count as repetition.
    repetition = np.log(np.maximum(peak_counts, 2) - 1, dtype=peaks.dtype)
    return np.column_stack(
        [
            np.maximum(peaks + weights["filter_bias"], 0),
            repetition.sum(axis=1) / FILTERS**0.5,
        ]
    )


def _head(
    weights: Weights, pooled: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations of each chunk and the probability of each text."""
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    logits = hidden @ weights["output"] + weights["output_bias"]
    return hidden, sigmoid(np.add.reduceat(logits, counts.cumsum() - counts) / counts)


def probabilities(
    weights: Weights, chunks: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    batches = np.split(chunks, range(CHUNKS_PER_BATCH, len(chunks), CHUNKS_PER_BATCH))
    pooled = [_pool(weights, batch, _convolve(weights, batch)[1]) for batch in batches]
    return _head(weights, np.concatenate(pooled, dtype=np.float64), counts)[1]


def gradients(
    weights: Weights, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the texts."""
    patches, activations = _convolve(weights, chunks)
    peak_positions = activations.argmax(axis=0)
    rows = np.arange(len(chunks))[:, None]
    pooled = _pool(weights, chunks, activations)
    hidden, predicted = _head(weights, pooled, counts)

    d_logits = (
        ((predicted - labels) / (counts * len(labels)))
        .repeat(counts)
        .astype(hidden.dtype)
    )
    d_hidden = d_logits[:, None] * weights["output"] * (1 - hidden**2)
    d_pooled = (d_hidden @ weights["hidden"].T * (pooled > 0))[:, :FILTERS]
    # Max-pooling propagates the gradient only to each filter's argmax patch in a chunk.
    d_patches = d_pooled[:, :, None] * weights["filters"].T
    peak_bytes = chunks[
        rows[:, :, None],
        peak_positions[:, :, None] * FILTER_STRIDE + np.arange(FILTER_BYTES),
    ]
    return {
        "embedding": sum_by_row(
            peak_bytes.ravel(), d_patches.reshape(-1, EMBEDDING), 256
        ),
        "filters": np.einsum("cfp,cf->pf", patches[peak_positions, rows], d_pooled),
        "filter_bias": d_pooled.sum(axis=0),
        "hidden": pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": hidden.T @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
