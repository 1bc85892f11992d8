"""Serialize numeric columns into a single binary payload.

Shuffling one Spark row per word costs several times the size of the corpus itself. A task
instead sends all its records for one destination as a single compressed payload.
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

COMPRESSION_LEVEL = 1


@dataclass(frozen=True)
class PayloadFormat:
    """The NumPy dtypes of a payload's columns, which must all have the same length."""

    types: Sequence[str]

    def pack(self, *columns: np.ndarray) -> bytes:
        """Serialize ``columns`` into a compressed payload."""
        parts = []
        for column, dtype in zip(columns, self.types, strict=True):
            values = np.ascontiguousarray(column, dtype)
            parts.append(
                values.view(np.uint8)
                .reshape(-1, _byte_plane_count(values.dtype))
                .T.ravel()
            )
        return zstandard.compress(b"".join(parts), COMPRESSION_LEVEL)

    def unpack(self, payload: bytes) -> list[np.ndarray]:
        """Deserialize a payload into its columns."""
        content = np.frombuffer(zstandard.decompress(payload), np.uint8)
        dtypes = [np.dtype(name) for name in self.types]
        widths = np.cumsum([dtype.itemsize for dtype in dtypes])
        parts = np.split(content, widths[:-1] * (len(content) // widths[-1]))
        return [
            part.reshape(_byte_plane_count(dtype), -1).T.ravel().view(dtype)
            for part, dtype in zip(parts, dtypes)
        ]


# Each table value is encoded as a prefix byte, which is compressed, and its low bytes, which are
# not. Each prefix range maps to the dtype of the low bytes. A value below the first range is stored
# directly in its prefix byte.
WIDTH_CLASSES = (
    (64, 192, np.dtype("<u1")),
    (192, 255, np.dtype("<u2")),
    (255, 256, np.dtype("<u8")),
)
TABLE_HEADER = (
    "<5I"  # row count, compressed prefix size in bytes, value count per width class
)


def pack_table(table: np.ndarray) -> bytes:
    """Serialize a matrix of mostly small uint64 values using a variable-length encoding."""
    values = table.ravel()
    prefixes, low_bytes = values.astype(np.uint8), []
    indices = np.flatnonzero(values >= WIDTH_CLASSES[0][0])
    for start, stop, dtype in WIDTH_CLASSES:
        remaining = values[indices]
        high_bits = remaining >> 8 * dtype.itemsize
        fits = high_bits < stop - start
        prefixes[indices] = start + high_bits
        low_bytes.append(remaining.compress(fits).astype(dtype))
        indices = indices.compress(~fits)
    compressed = zstandard.compress(prefixes.tobytes(), COMPRESSION_LEVEL)
    header = struct.pack(
        TABLE_HEADER, len(table), len(compressed), *map(len, low_bytes)
    )
    return b"".join([header, compressed, *low_bytes])


def unpack_table(payload: bytes, max_rows: int | None = None) -> np.ndarray:
    """Deserialize a matrix from ``pack_table``, optionally only its first ``max_rows`` rows."""
    n_rows, prefix_size, *lengths = struct.unpack_from(TABLE_HEADER, payload)
    offset = struct.calcsize(TABLE_HEADER) + prefix_size
    prefixes = np.frombuffer(
        zstandard.decompress(payload[offset - prefix_size : offset]), np.uint8
    )
    prefixes = prefixes.reshape(n_rows, -1)[:max_rows]
    values = prefixes.astype(np.uint64).ravel()
    for (start, stop, dtype), length in zip(WIDTH_CLASSES, lengths):
        indices = np.flatnonzero(prefixes - np.uint8(start) < stop - start)
        low_bytes = np.frombuffer(payload, dtype, len(indices), offset)
        values[indices] = (values[indices] - start) << 8 * dtype.itemsize | low_bytes
        offset += length * dtype.itemsize
    return values.reshape(prefixes.shape)


def _byte_plane_count(dtype: np.dtype) -> int:
    """Return the number of byte planes to split ``dtype`` into.

    Signed integers are byte-shuffled so that their zero high bytes are contiguous.
    """
    return dtype.itemsize if dtype.kind == "i" else 1
