"""Compact binary encoding of non-negative integer arrays, for shuffles with billions of values."""

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Split values into byte planes and compress with zstd, so small values take little space."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    return bytes([byte_width]) + zstandard.compress(np.ascontiguousarray(planes), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode and pack sorted hashes."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_ascending(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_deltas`` into the original sorted hashes."""
    return np.cumsum(unpack(packed))
