"""Compact binary serialization for the arrays that a forest shuffles and stores per tree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stopcast.models.trees import NODE_DTYPE

_TYPES = tuple(map(np.dtype, ("u1", "<u2", "<u4", "<f8")))
# A raw node array never starts with these bytes, as its root would have a negative child index.
_PACKED_SUBTREE_MARKER = b"\xff" * 4


def _downcast_lossless(line: np.ndarray) -> np.ndarray:
    """Cast an array to the smallest dtype in ``_TYPES`` that represents its values exactly."""
    if line.dtype == np.uint8:
        return line
    if line.min(initial=0) >= 0 and (max_value := line.max(initial=0)) < 2**32:
        as_uint = line.astype(np.min_scalar_type(int(max_value)))
        if (as_uint == line).all():
            return as_uint
    return line.astype(float, copy=False)


def pack_lines(*lines: np.ndarray) -> bytes:
    """Serialize equal-length numeric arrays with lossless downcasting and compression."""
    arrays = list(map(_downcast_lossless, lines))
    shape_header = np.array([len(lines), len(lines[0])], "<u4").tobytes()
    dtype_codes = bytes(_TYPES.index(array.dtype) for array in arrays)
    raw = b"".join(array.tobytes() for array in arrays)
    return shape_header + dtype_codes + pa.compress(raw, "zstd", asbytes=True)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack_lines``. The arrays keep their downcast dtypes."""
    n_arrays, length = np.frombuffer(packed, "<u4", 2).tolist()
    dtypes = [_TYPES[code] for code in packed[8 : 8 + n_arrays]]
    *offsets, size = np.cumsum(
        [0, *(length * dtype.itemsize for dtype in dtypes)]
    ).tolist()
    raw = pa.decompress(packed[8 + n_arrays :], size, "zstd", asbytes=True)
    return [
        np.frombuffer(raw, dtype, length, offset)
        for dtype, offset in zip(dtypes, offsets, strict=True)
    ]


def pack_subtree(nodes: np.ndarray) -> bytes:
    """Serialize a subtree, zeroing internal node values because prediction does not need them."""
    left_offsets = nodes["left"] - np.arange(len(nodes))
    values = np.where(left_offsets, 0, nodes["value"])
    return _PACKED_SUBTREE_MARKER + pack_lines(
        left_offsets, nodes["feature"], nodes["cut"], values
    )


def unpack_branch(packed: bytes) -> np.ndarray:
    """Deserialize ``pack_subtree`` output or a raw node array, as saved forests may hold either."""
    if not packed.startswith(_PACKED_SUBTREE_MARKER):
        return np.frombuffer(packed, NODE_DTYPE)
    arrays = unpack_arrays(packed.removeprefix(_PACKED_SUBTREE_MARKER))
    nodes = np.empty(len(arrays[0]), NODE_DTYPE)
    for name, array in zip(NODE_DTYPE.names, arrays, strict=True):
        nodes[name] = array
    nodes["left"] += np.arange(len(nodes))
    return nodes
