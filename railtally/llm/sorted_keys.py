"""Hash keys of a text block as compact sorted runs, dealt over ranges of the key space.

A corpus has about as many keys as characters, far too many for one row each. A task sorts the
keys of a block of text and sends every key range one compressed run of differences, which takes
a few bytes per key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard

_WHOLE = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the key space (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def squeeze(values: np.ndarray) -> bytes:
    """Compress integers byte by byte of their width: high bytes are mostly zero."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unsqueeze(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(width, len(planes) // width).T).view(kind).ravel()


def squeeze_sorted(keys: np.ndarray) -> bytes:
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def unsqueeze_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unsqueeze(data, np.uint64), dtype=np.uint64)


def key_ranges(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """Which part of the sorted keys belongs to each of equally wide ranges; empty ones are left out."""
    width = int(_WHOLE) // ranges + 1
    cuts = np.searchsorted(keys, np.array([width * i for i in range(1, ranges)], np.uint64))
    edges = [0, *cuts.tolist(), len(keys)]
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        if b > a:
            yield i, slice(a, b)
