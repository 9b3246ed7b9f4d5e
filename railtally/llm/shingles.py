"""Hashes of words and of runs of words, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from railtally.llm.common import WORD_SPACE
from railtally.llm.sorted_keys import mix

_IS_SPACE = np.isin(np.arange(256), list(WORD_SPACE.encode()))
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD], np.uint64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in a row, and the number of words of each text."""
    data = b" ".join(texts) + b" " * 9
    space = _IS_SPACE[np.frombuffer(data, np.uint8)]
    change = np.flatnonzero(np.diff(space, prepend=True))
    start, length = change[::2], np.diff(change)[::2]
    eight = np.ndarray((len(data) - 8,), "<u8", data, strides=(1,))  # eight bytes from any position
    hashed = length.astype(np.uint64)
    rest = np.arange(len(start))
    for at in range(0, int(length.max(initial=0)), 8):
        rest = rest[length[rest] > at]
        part = eight[start[rest] + at] & _LOW_BYTES[np.minimum(length[rest] - at, 8)]
        step = (hashed[rest] * _ODD[0] ^ part) * _ODD[1]
        hashed[rest] = step ^ (step >> np.uint64(31))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return mix(hashed), np.diff(np.searchsorted(start, ends), prepend=0)


def shingle_sets(texts: list[str], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of `words` words in a row, sorted within each text, and their number per text.

    A-Z count as lower case. A text with fewer words has one hash for all of them, one without
    words has none.
    """
    hashed, count = word_hashes([t.encode().lower() for t in texts])  # bytes: only A-Z change
    first = np.cumsum(count) - count
    size = np.maximum(count - words + 1, 0)
    runs = np.zeros(max(len(hashed) - words + 1, 0), np.uint64)
    for i in range(words):
        runs += hashed[i:i + len(runs)] * _ODD[i % len(_ODD)] + np.uint64(i)
    runs = mix(runs)
    sets = []
    for start, n, found in zip(first.tolist(), size.tolist(), count.tolist()):
        if n:
            run = np.sort(runs[start:start + n])
            sets.append(run[np.concatenate([[True], run[1:] != run[:-1]])])
        else:  # few words: their number keeps them apart from longer runs
            total = found
            for word in hashed[start:start + found].tolist():
                total = (total * int(_ODD[2]) + word) & 0xFFFFFFFFFFFFFFFF
            sets.append(mix(np.array([total] if found else [], np.uint64)))
    return (np.concatenate(sets) if sets else runs[:0]), np.array([len(s) for s in sets], np.int64)
