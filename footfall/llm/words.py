"""Words of many texts at once, over the UTF-8 bytes of an Arrow string array.

A word is a maximal run of ASCII letters and digits and of any characters beyond ASCII; ASCII capitals count as
small letters. Words are named by a 64-bit polynomial hash, so whole batches are handled by numpy without a
Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at a time: bounds the temporary arrays, whatever the size of an Arrow batch.
SLICE_BYTES = 1 << 20
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def _powers() -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.full(_BLOCK, x, np.uint64) for x in (_BASE, inverse))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_UP, _DOWN = _powers()
#: For each byte its value inside a word with ASCII capitals made small, or 0 outside words.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and the bounds of each text in it. A null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(bounds, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The array in runs of rows of about ``limit`` bytes; a longer text is a run of its own."""
    _, at = text_bytes(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
        yield texts.slice(i, j - i)
        i = j
    pa.default_memory_pool().release_unused()  # Spark reuses the worker; what Arrow has freed goes back to the system


def has_any(texts: pa.Array, parts: Iterable[str]) -> np.ndarray:
    """Whether each text holds one of the given strings."""
    out = np.zeros(len(texts), bool)
    for part in parts:
        out |= pc.fill_null(pc.match_substring(texts, part), False).to_numpy(zero_copy_only=False)
    return out


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order (uint64), and the bounds of each text's words."""
    raw, at = text_bytes(texts)
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    low = _FOLD[raw]
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = low != 0
    first = np.zeros(len(raw) + 1, bool)
    first[at] = True
    before = np.roll(inside, 1)
    before[0] = False
    starts = np.flatnonzero(inside & (first | ~before))
    ends = np.flatnonzero(before & (first | ~inside))
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(ends, starts[i] + _BLOCK, "right"))
        if j == i:  # a word longer than a block
            out[i] = xxhash.xxh64_intdigest(low[starts[i] : ends[i]].tobytes())
            i += 1
            continue
        lo, hi = starts[i], ends[j - 1]
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(low[lo:hi] * _UP[: hi - lo], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - lo] - sums[starts[i:j] - lo]) * _DOWN[starts[i:j] - lo]
        i = j
    return _mix(out), np.searchsorted(starts, at)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each element the row that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and each text's bounds. A shorter text with words is one run."""
    n = np.diff(bounds)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out_bounds = np.concatenate([[0], np.cumsum(count)])
    starts = np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1] - bounds[:-1], count)
    length = np.repeat(np.minimum(n, size), count)
    h = np.zeros(len(starts), np.uint64)
    for k in range(size):
        ok = length > k
        if ok.all():
            h = h * np.uint64(_BASE) + words[starts + k]
        else:
            h[ok] = h[ok] * np.uint64(_BASE) + words[starts[ok] + k]
    return _mix(h), out_bounds


def ragged_take(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows one after another, and the bounds of each."""
    n = np.diff(bounds)[rows]
    out = np.concatenate([[0], np.cumsum(n)])
    return values[np.arange(out[-1]) + np.repeat(bounds[:-1][rows] - out[:-1], n)], out
