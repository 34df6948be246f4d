"""Cut many texts into short pieces that recur, so that a tokenizer sees each distinct piece once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from footfall.llm.words import ragged_take, text_bytes

#: Pieces remembered from batch to batch by a Python worker; then it starts afresh, which changes no result.
REMEMBERED = 400_000
#: Bytes of text whose pieces are looked up together; more text shares more pieces.
TOGETHER = 1 << 21

_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_SIGN = np.array([33 <= b < 127 and not chr(b).isalnum() and b != 39 for b in range(256)])


def letter_sign_cuts(raw: np.ndarray) -> np.ndarray:
    """Marks where an ASCII letter follows an ASCII sign other than an apostrophe, or the other way round."""
    out = np.zeros(len(raw), bool)
    letter, sign = _LETTER[raw], _SIGN[raw]
    out[1:] = letter[1:] & sign[:-1] | sign[1:] & letter[:-1]
    return out


class PieceEncoder:
    """Encodes texts by looking up their pieces, and encodes only pieces not met before.

    ``cuts`` gets the bytes of all texts and marks where a piece may begin; it must mark only places where the
    tokenizer itself always begins a new unit. ``encode`` turns a list of pieces into ids and their bounds.
    """

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.cuts, self.encode = cuts, encode
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.parts: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self.parts) > 1:
            self.parts, self.lengths = [np.concatenate(self.parts)], [np.concatenate(self.lengths)]
        return self.parts[0], np.concatenate([[0], np.cumsum(self.lengths[0])])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another (int32), and the bounds of each text."""
        raw, at = text_bytes(texts)
        if not len(raw):
            return np.empty(0, np.int32), np.zeros(len(at), np.int64)
        begin = np.append(self.cuts(raw), True)
        begin[at] = True
        starts = np.flatnonzero(begin)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(raw)))
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.rows) > REMEMBERED:
            self.forget()
        known = len(self.rows)
        rows = np.array([self.rows.get(p, -1) for p in distinct])
        unknown = np.flatnonzero(rows < 0)
        if len(unknown):
            new = [distinct[i] for i in unknown]
            ids, bounds = self.encode(new)
            rows[unknown] = np.arange(known, known + len(new))
            self.rows.update(zip(new, range(known, known + len(new))))
            self.parts.append(ids)
            self.lengths.append(np.diff(bounds))
        ids, bounds = self.table()
        flat, ends = ragged_take(ids, bounds, rows[coded.indices.to_numpy()])
        return flat, ends[np.searchsorted(starts, at)]
