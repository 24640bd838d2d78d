"""Serialize many small records into one binary value. Shuffled as Spark rows, they would be several times larger."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

_SIZE_BYTES = 4


def pack(records: np.ndarray) -> bytes:
    """Transpose records into byte planes (all first bytes, then all second bytes, and so on) and compress them."""
    planes = records.view(np.uint8).reshape(len(records), records.itemsize).T.tobytes()
    return len(planes).to_bytes(_SIZE_BYTES) + pa.compress(planes, "zstd", asbytes=True)


def unpack(blobs: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Deserialize one or more blobs written by `pack` into a single array, preserving record order."""
    planes = (
        pa.decompress(blob[_SIZE_BYTES:], int.from_bytes(blob[:_SIZE_BYTES]), "zstd")
        for blob in blobs
    )
    byte_matrix = np.hstack(
        [
            np.frombuffer(buffer, np.uint8).reshape(dtype.itemsize, -1)
            for buffer in planes
        ]
    )
    return byte_matrix.T.flatten().view(dtype)


def to_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records
