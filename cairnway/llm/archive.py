"""Serialise named NumPy arrays to one compressed blob, so an index shard fits in a table row."""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import zstandard


def to_archive(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Serialise arrays as a JSON header line, then one byte-shuffled zstd payload per array."""
    header, payloads = [], []
    for name, array in arrays.items():
        planes = (
            np.ascontiguousarray(array)
            .reshape(-1)
            .view(np.uint8)
            .reshape(-1, array.itemsize)
        )
        payloads.append(zstandard.compress(planes.T.copy(), 1))
        header.append((name, array.dtype.str, array.shape, len(payloads[-1])))
    return b"".join([json.dumps(header).encode(), b"\n", *payloads])


def from_archive(archive: bytes | pa.Scalar, *names: str) -> dict[str, np.ndarray]:
    """Deserialise the arrays listed in ``names``, or all arrays if no names are given."""
    archive = archive.as_py() if isinstance(archive, pa.Scalar) else archive
    offset, arrays = archive.index(b"\n") + 1, {}
    for name, dtype, shape, size in json.loads(archive[:offset]):
        if not names or name in names:
            payload = zstandard.decompress(memoryview(archive)[offset : offset + size])
            planes = np.frombuffer(payload, np.uint8).reshape(
                np.dtype(dtype).itemsize, -1
            )
            arrays[name] = (
                np.stack(planes, axis=1).reshape(-1).view(dtype).reshape(shape)
            )
        offset += size
    return arrays
