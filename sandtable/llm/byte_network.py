"""A byte-level convolutional text classifier with backpropagation, in NumPy.

Each text is split into overlapping chunks, whose bytes are embedded, convolved and max-pooled.
The max and mean activations over all chunks, together with the text length, feed one hidden layer
that produces the text's logit.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sandtable.llm.arrays import (
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from sandtable.llm.svm import sigmoid
from sandtable.llm.texts import to_utf8

CHUNK_BYTES = 256
OVERLAP_BYTES = 16
# Padding token id for texts shorter than one chunk.
PADDING = 256

_CHUNKS_PER_BATCH = 32
_MOMENTUM = 0.8
_SCALE_MEMORY = 0.99
_WEIGHT_DECAY = 0.05


class Chunks(NamedTuple):
    """Byte ranges of ``data``. Text ``i`` has chunks ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    text_sizes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Chunks":
        """Chunk each text, aligning the last chunk to its end. An empty text gets one chunk."""
        text_offsets, data = to_utf8(texts)
        sizes = np.diff(text_offsets)
        stride = CHUNK_BYTES - OVERLAP_BYTES
        last_start = np.maximum(sizes - CHUNK_BYTES, 0)
        counts = -(-last_start // stride) + 1
        text_ids = offsets_to_segment_ids(counts_to_offsets(counts))
        starts = text_offsets[text_ids] + np.minimum(
            concat_ranges(0, counts) * stride, last_start[text_ids]
        )
        data = np.append(data, np.zeros(CHUNK_BYTES, np.uint8))
        return Chunks(
            data,
            sizes,
            counts_to_offsets(counts),
            starts,
            (sizes - last_start)[text_ids],
        )

    def in_slabs(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the slice and padded byte ids of each batch of chunks, to bound memory use."""
        windows = sliding_window_view(self.data, CHUNK_BYTES)
        for start in range(0, len(self.starts), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            byte_ids = windows[self.starts[batch]].astype(np.intp)
            byte_ids[np.arange(CHUNK_BYTES) >= self.sizes[batch, None]] = PADDING
            yield batch, byte_ids


class Network(NamedTuple):
    """Model weights, or arrays of the same shapes such as their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @staticmethod
    def untrained(
        filters: int = 32,
        width: int = 5,
        channels: int = 8,
        units: int = 16,
        seed: int = 0,
    ) -> "Network":
        """Initialise a network with random filters of ``width`` bytes. All logits start at 0."""
        if width > OVERLAP_BYTES + 1:
            raise ValueError(f"a filter may span at most {OVERLAP_BYTES + 1} bytes")
        rng = np.random.default_rng(seed)

        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

        weights = [
            rng.normal(0, 0.5, (PADDING + 1, channels)),
            init_layer(width * channels, filters),
        ]
        weights += [
            init_layer(2 * filters + 1, units),
            np.zeros(units),
            np.zeros(units),
            np.zeros(1),
        ]
        return Network(*(values.astype(np.float32) for values in weights))

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of label 1 for each text. ``texts`` must not contain nulls."""
        chunks = Chunks.of(texts)
        pooled = np.empty(
            (len(chunks.starts), self.filters.shape[1]), self.filters.dtype
        )
        for batch, byte_ids in chunks.in_slabs():
            pooled[batch] = self._responses(byte_ids).max(axis=0)
        return self._head(_global_pool(chunks, pooled).astype(np.float64))[1]

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss over the texts."""
        chunks = Chunks.of(texts)
        num_filters = self.filters.shape[1]
        channels = self.embedding.shape[1]
        pooled = np.empty((len(chunks.starts), num_filters), self.filters.dtype)
        max_indices = np.empty(pooled.shape, np.uint8)
        for batch, byte_ids in chunks.in_slabs():
            activations = self._responses(byte_ids)
            pooled[batch], max_indices[batch] = activations.max(
                axis=0
            ), activations.argmax(axis=0)
        features = _global_pool(chunks, pooled)
        hidden, logits = self._head(features)

        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden**2)
        grad_pooled = _global_pool_backward(chunks, pooled, grad_hidden @ self.hidden.T)
        grad_embedding = np.zeros_like(self.embedding)
        kernels = self.filters.T.reshape(num_filters, -1, channels)
        grad_kernels = np.zeros_like(kernels)
        for batch, byte_ids in chunks.in_slabs():
            positions = max_indices[batch][:, :, None] + np.arange(kernels.shape[1])
            window_ids = byte_ids[np.arange(len(byte_ids))[:, None, None], positions]
            upstream_grad = grad_pooled[batch][:, :, None, None]
            grad_kernels += (upstream_grad * self.embedding[window_ids]).sum(axis=0)
            flat_indices = window_ids[..., None] * channels + np.arange(channels)
            np.add.at(
                grad_embedding.ravel(),
                flat_indices.ravel(),
                (upstream_grad * kernels).ravel(),
            )
        grad_head = (
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum()[None],
        )
        return Network(
            grad_embedding, grad_kernels.reshape(num_filters, -1).T, *grad_head
        )

    def after(
        self, batches: Iterable[tuple[pa.Array, np.ndarray]], learning_rate: float
    ) -> "Network":
        """Return the network after one AdamW step (Loshchilov and Hutter, 2019) per batch."""
        weights = self.flat()
        first_moment = 0.0
        second_moment = 0.0
        for step, (texts, labels) in enumerate(batches, 1):
            grad = self.shaped(weights).gradient(texts, labels).flat()
            first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * grad
            second_moment = (
                _SCALE_MEMORY * second_moment + (1 - _SCALE_MEMORY) * grad**2
            )
            rms = np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-6
            weights = weights - learning_rate * (
                first_moment / rms + _WEIGHT_DECAY * weights
            )
        return self.shaped(weights)

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([values.ravel() for values in self])

    def shaped(self, flat_weights: np.ndarray) -> "Network":
        """Unflatten a weight vector into a network with the same shapes and dtypes as this one."""
        parts = np.split(flat_weights, np.cumsum([values.size for values in self])[:-1])
        return Network(
            *(new.reshape(old.shape).astype(old.dtype) for new, old in zip(parts, self))
        )

    def _responses(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return the convolution activations, indexed by position, chunk and filter."""
        embedded = self.embedding.take(byte_ids, axis=0).reshape(len(byte_ids), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)
        return windows[:, :: self.embedding.shape[1]].swapaxes(0, 1) @ self.filters

    def _head(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(features @ self.hidden + self.hidden_bias)
        return hidden, (hidden * self.output).sum(axis=1) + self.output_bias


def _global_pool(chunks: Chunks, pooled: np.ndarray) -> np.ndarray:
    """Return each text's max and mean activation per filter and its length, roughly centred."""
    maxima = np.maximum.reduceat(pooled, chunks.offsets[:-1])
    sums = np.add.reduceat(pooled, chunks.offsets[:-1], dtype=np.float64)
    fill_ratio = np.minimum(chunks.text_sizes, CHUNK_BYTES) / CHUNK_BYTES
    columns = [maxima, sums / np.diff(chunks.offsets)[:, None], 4 * fill_ratio - 3]
    return (np.column_stack(columns) - 1).astype(pooled.dtype)


def _global_pool_backward(
    chunks: Chunks, pooled: np.ndarray, grad_features: np.ndarray
) -> np.ndarray:
    """Backpropagate through ``_global_pool``. Chunks tied for a maximum split its gradient."""
    text_ids = offsets_to_segment_ids(chunks.offsets)
    first_chunks = chunks.offsets[:-1]
    grad_max, grad_mean = np.split(grad_features[:, :-1], 2, axis=1)
    is_max = pooled == np.maximum.reduceat(pooled, first_chunks)[text_ids]
    grad_per_max = grad_max / np.add.reduceat(is_max, first_chunks, dtype=np.int64)
    grad_per_chunk = grad_mean / np.diff(chunks.offsets)[:, None]
    return (grad_per_max[text_ids] * is_max + grad_per_chunk[text_ids]).astype(
        pooled.dtype
    )
