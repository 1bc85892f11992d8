"""Exact arithmetic on integer vectors stored as bit planes.

Plane ``p`` of a vector holds bit ``p`` of each component, packed 64 components per word. Components
use two's complement, so plane ``p`` has weight ``2^p``, negated for the last (sign) plane. The dot
product of two vectors is the sum, over all pairs of their planes, of both weights times the
popcount of the planes' bitwise AND. Plane arrays have shape ``(..., planes, words)``.
"""

from itertools import product

import numpy as np
import pyarrow as pa

from tidemark.llm.arrays import offsets

WORD_BITS = 64


def pack(components: np.ndarray) -> np.ndarray:
    """Pack rows of integer-valued doubles or arbitrary-precision integers into bit planes."""
    num_vectors, dimensions = components.shape
    max_magnitude = max(int(components.max(initial=0)), ~int(components.min(initial=0)))
    width = max_magnitude.bit_length() + 1
    fits_int64 = width <= WORD_BITS
    integers = (
        components.astype(np.int64)
        if fits_int64
        else np.frompyfunc(int, 1, 1)(components)
    )
    bits = np.zeros(
        (num_vectors, width, words_per_plane(dimensions) * WORD_BITS), np.uint8
    )
    for plane in range(width):
        bits[:, plane, :dimensions] = (integers >> plane) & 1
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


def words_per_plane(dimensions: int) -> int:
    """Return the number of 64-bit words in one plane."""
    return -(-dimensions // WORD_BITS)


def to_lists(planes: np.ndarray) -> pa.Array:
    """Encode each vector as an Arrow list of words, dropping redundant sign-extension planes."""
    _, width, words = planes.shape
    differs_from_sign = (planes != planes[:, -1:]).any(axis=-1)
    widths = (differs_from_sign * np.arange(1, width + 1)).max(axis=1) + 1
    trimmed = planes[np.arange(width) < widths[:, None]]
    return pa.ListArray.from_arrays(
        offsets(widths * words), trimmed.ravel().view(np.int64)
    )


def from_lists(lists: pa.Array, dimensions: int) -> np.ndarray:
    """Decode the output of ``to_lists``, sign-extending each vector to the maximum bit width."""
    words = words_per_plane(dimensions)
    widths = lists.value_lengths().to_numpy() // words
    flat_planes = lists.flatten().to_numpy().view(np.uint64).reshape(-1, words)
    plane_indices = np.minimum(np.arange(widths.max(initial=1)), widths[:, None] - 1)
    return flat_planes[offsets(widths)[:-1, None] + plane_indices]


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot products of two arrays of vectors, with NumPy broadcasting.

    Results are int64 if a sum of four such products cannot overflow, and Python ints otherwise.
    """
    (left_width, words), right_width = left.shape[-2:], right.shape[-2]
    shape = np.broadcast_shapes(left.shape[:-2], right.shape[:-2])
    left, right = (_planes_first(operand, len(shape)) for operand in (left, right))
    right_signs = _signs(right_width).reshape(-1, *[1] * len(shape))
    counts_by_power = np.zeros((left_width + right_width - 1, *shape), np.int32)
    for (plane, sign), word in product(enumerate(_signs(left_width)), range(words)):
        popcounts = np.bitwise_count(left[plane, word] & right[:, word]).view(np.int8)
        counts_by_power[plane : plane + right_width] += sign * right_signs * popcounts
    fits_int64 = left_width + right_width + (words * WORD_BITS).bit_length() < WORD_BITS
    widened_counts = counts_by_power.astype(np.int64 if fits_int64 else object)
    return sum(counts << power for power, counts in enumerate(widened_counts))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each vector (rows) to each centroid (columns)."""
    squared_norms = dot_products(vectors, vectors)[:, None] + dot_products(
        centroids, centroids
    )
    return squared_norms - 2 * dot_products(vectors, centroids[:, None]).T


def signed_bit_counts(planes: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the coefficient of ``2^p`` in the vectors' sum, per plane ``p`` and component."""
    bits = np.unpackbits(
        planes.view(np.uint8), axis=-1, count=dimensions, bitorder="little"
    )
    return bits.sum(axis=0, dtype=np.int64) * _signs(planes.shape[1])[:, None]


def _planes_first(planes: np.ndarray, batch_ndim: int) -> np.ndarray:
    """Return a copy of shape ``(planes, words, ...)`` so operations vectorise over the batch."""
    expanded = planes.reshape((1,) * (batch_ndim + 2 - planes.ndim) + planes.shape)
    return np.moveaxis(expanded, (-2, -1), (0, 1)).copy()


def _signs(width: int) -> np.ndarray:
    return np.array([1] * (width - 1) + [-1], np.int8)
