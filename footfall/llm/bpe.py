"""Byte-level BPE encoding and decoding with a public vocabulary file.

Ids equal those of the ``tokenizers`` library for the same file. Merging works on many words at once: the symbols
of all words lie in one flat array, the rank of each neighbouring pair is found by binary search over sorted pair
keys, and every round merges the lowest-ranked pair of each word.

A null or empty text has no ids and decodes to an empty text. The string of a special token in a text becomes that
token's id. Ids outside the vocabulary decode to nothing.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.pieces import TOGETHER, PieceEncoder, letter_sign_cuts
from footfall.llm.words import has_any, ragged_take, slices, text_bytes

#: How byte-level BPE divides a text before merging: the pattern published with this kind of vocabulary.
UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes that begin white space beyond ASCII (and other characters); no cut is made beside them.
_MAYBE_SPACE = np.isin(np.arange(256), [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3])
_NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in vocabulary files of this kind: itself, or the next free from U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _cuts(raw: np.ndarray) -> np.ndarray:
    """Marks each space that follows a visible character and precedes one, and each change from an ASCII letter to
    an ASCII sign or back (but none at an apostrophe, which may begin a unit with letters)."""
    space = _ASCII_SPACE[raw]
    plain = ~space & ~_MAYBE_SPACE[raw]
    out = letter_sign_cuts(raw)
    if len(raw) > 2:
        # The byte before may end a wide white-space character; only a last byte below 128 rules that out cheaply.
        out[1:-1] |= (raw[1:-1] == 32) & plain[2:] & ~space[:-2] & (raw[:-2] < 128)
    return out


class ByteBpe:
    """One vocabulary, with the arrays that merging needs."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        as_bytes = [b""] * size
        for token, i in vocab.items():
            as_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            as_bytes[i] = token.encode()
        self.token_bytes = np.frombuffer(b"".join(as_bytes), np.uint8)
        self.token_bounds = np.concatenate([[0], np.cumsum([len(b) for b in as_bytes])])
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        self.size = size
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.by_piece = PieceEncoder(_cuts, self.encode_pieces)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_RANK)

    def merge(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges inside each word; ``bounds`` are those of the words, none of them empty."""
        n_words = len(bounds) - 1
        word = np.repeat(np.arange(n_words), np.diff(bounds))
        rank = np.full(len(ids), _NO_RANK)
        same = np.flatnonzero(word[1:] == word[:-1])
        rank[same] = self.pair_ranks(ids[same], ids[same + 1])
        done_ids, done_words = [], []
        while len(ids):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            active = lowest < _NO_RANK
            if not active.all():
                done_ids.append(ids[~active])
                done_words.append(word[~active])
                ids, word, rank, lowest = ids[active], word[active], rank[active], lowest[active]
                if not len(ids):
                    break
            hit = rank == lowest
            # In a run of overlapping equal pairs (a a a) the first, third, ... are merged.
            at = np.flatnonzero(hit)
            run = np.flatnonzero(np.append(True, np.diff(at) != 1))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            new = np.cumsum(keep)[at] - 1
            ids, word, rank = ids[keep], word[keep], rank[keep]
            stale = np.zeros(len(ids), bool)
            stale[new] = stale[new[new > 0] - 1] = True
            touched = np.flatnonzero(stale)
            inner = touched[touched + 1 < len(ids)]
            rank[touched] = _NO_RANK
            inner = inner[word[inner] == word[inner + 1]]
            rank[inner] = self.pair_ranks(ids[inner], ids[inner + 1])
        ids, word = np.concatenate([*done_ids, ids]), np.concatenate([*done_words, word])
        return ids[np.argsort(word, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(word, minlength=n_words))])

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        units = [[p] if p.isalpha() or p[0] == " " and p[1:].isalpha() else UNITS.findall(p) for p in pieces]
        words = [u for us in units for u in us]
        raw, bounds = text_bytes(pa.array(words, pa.large_string()))
        ids, ends = self.merge(self.byte_ids[raw], bounds)
        return ids.astype(np.int32), ends[np.concatenate([[0], np.cumsum([len(us) for us in units], dtype=np.int64)])]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the bounds of each text."""
        marked = set(np.flatnonzero(has_any(texts, self.special)))
        if not marked:
            return self.by_piece(texts)
        parts, owner = [], []
        for i, text in enumerate(texts.to_pylist()):
            cut = self.splitter.split(text) if i in marked else [text]
            parts += cut
            owner += [i] * len(cut)
        ids, bounds = self.by_piece(pa.array([None if p in self.special else p for p in parts], pa.large_string()))
        rows = [np.array([self.special[p]], np.int32) if p in self.special else ids[a:b] for p, a, b in zip(parts, bounds, bounds[1:])]
        lengths = np.bincount(owner, [len(r) for r in rows], len(texts)).astype(np.int64)
        return np.concatenate(rows), np.concatenate([[0], np.cumsum(lengths)])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are no valid UTF-8 become U+FFFD."""
        known = (ids >= 0) & (ids < self.size)
        raw, ends = ragged_take(self.token_bytes, self.token_bounds, np.where(known, ids, 0))
        if not known.all():
            raw = raw[np.repeat(known, np.diff(ends))]
            ends = np.concatenate([[0], np.cumsum(np.where(known, np.diff(ends), 0))])
        data, at = raw.tobytes(), ends[bounds]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]


@functools.lru_cache(2)
def load(path: str) -> ByteBpe:
    """The vocabulary, read once by each Python worker."""
    return ByteBpe(path)


def encode_column(text: Column, path: str) -> Column:
    """Token ids of a text column, as array<int>. ``path``: a vocabulary file that every executor can open."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for batch in batches:
            parts = [bpe.encode(part) for part in slices(batch, TOGETHER)]
            yield pa.concat_arrays([pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())) for ids, at in parts] or [pa.array([], pa.list_(pa.int32()))])

    return encode(text)


def decode_column(ids: Column, path: str) -> Column:
    """Text of an array<int> column of token ids."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for batch in batches:
            out = []
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                lengths = np.array([len(x) if x.is_valid else 0 for x in part], np.int64)
                flat = part.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                out += bpe.decode(flat, np.concatenate([[0], np.cumsum(lengths)]))
            yield pa.array(out, pa.string())

    return decode(ids)


def round_trip_column(text: Column, path: str) -> Column:
    """struct<ids array<int>, decoded string>: the token ids of a text column and the text that they decode to."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for batch in batches:
            parts = [pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))]
            for part in slices(batch, TOGETHER):
                ids, at = bpe.encode(part)
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
                parts.append(pa.StructArray.from_arrays([lists, pa.array(bpe.decode(ids, at), pa.string())], ["ids", "decoded"]))
            yield pa.concat_arrays(parts)
        bpe.by_piece.forget()  # Spark reuses the worker for other work, which needs the memory

    return both(text)
