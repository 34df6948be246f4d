"""Token ids of a corpus in compact files, in document order, and their way back.

Layout: a Parquet dataset with one row per chunk. A chunk holds the ids of whole documents, in blocks of
``BLOCK_IDS``. A block is written as bit planes: plane k holds bit k of every id, so the seldom-set high bits lie
together; each plane is compressed on its own with zstandard. The other columns are the chunk index: the chunk's
place among all ids, its documents and their lengths, so a reader fetches only the chunks it needs.

Documents are ordered by id (a null id first, equal ids by text). A null or empty text holds the end id only.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.pieces import TOGETHER, PieceEncoder, letter_sign_cuts
from footfall.llm.words import has_any, slices, text_bytes

BLOCK_IDS = 1 << 16
#: A chunk is closed at the first document end after so many ids.
CHUNK_IDS = 1 << 20

_SPACE = np.array([32 if b in (9, 10, 11, 12, 13) else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class WordTokenizer:
    """Ids of the ``tokenizers`` library for a vocabulary that lower-cases, drops white space and marks word ends.

    Such a vocabulary treats words independently, so each distinct word goes through the library once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        vocab = self.library.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.by_piece = PieceEncoder(lambda raw: letter_sign_cuts(raw) | (raw == 32), self.encode_pieces)

    def encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.fromiter((i for x in ids for i in x), np.int32)
        return flat, np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Plain words are joined and sent as one text, then parted at the word ends; other pieces go one by one."""
        single = np.array([p.strip(" ").lower().isalpha() for p in pieces])
        words = [p for p, one in zip(pieces, single) if one]
        rest, rest_at = self.encode_whole([p for p, one in zip(pieces, single) if not one])
        lengths = np.zeros(len(pieces), np.int64)
        lengths[~single] = np.diff(rest_at)
        joined = np.empty(0, np.int32)
        if words:
            joined = np.array(self.library.encode(" ".join(words), add_special_tokens=False).ids, np.int32)
            lengths[single] = np.diff(np.flatnonzero(self.ends_word[joined]), prepend=-1)
        out = np.empty(lengths.sum(), np.int32)
        of_word = np.repeat(single, lengths)
        out[of_word], out[~of_word] = joined, rest
        return out, np.concatenate([[0], np.cumsum(lengths)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text. A text that spells out a special token goes through the library as it is."""
        marked = set(np.flatnonzero(has_any(texts, self.special)))
        ids, at = self.by_piece(_fold(texts))
        return [self.encode_whole([texts[int(i)].as_py()])[0] if i in marked else ids[a:b] for i, (a, b) in enumerate(zip(at, at[1:]))]


def _fold(texts: pa.Array) -> pa.Array:
    """ASCII capitals made small and ASCII white space made spaces: what the vocabulary does first, byte for byte."""
    raw, at = text_bytes(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(_SPACE[raw]))


@functools.lru_cache(2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pack_block(ids: np.ndarray) -> bytes:
    """One block: number of ids, number of planes, each plane's compressed size, the planes."""
    ids = np.ascontiguousarray(ids, "<u4")
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = [compress(np.packbits((ids >> np.uint32(k)).astype(np.uint8) & 1).tobytes()) for k in range(int(ids.max(initial=0)).bit_length())]
    return struct.pack(f"<II{len(planes)}I", len(ids), len(planes), *map(len, planes)) + b"".join(planes)


def unpack_blocks(data: bytes) -> np.ndarray:
    """Ids of all blocks of a chunk."""
    expand, at, out = zstandard.ZstdDecompressor().decompress, 0, []
    while at < len(data):
        n, planes = struct.unpack_from("<II", data, at)
        sizes = struct.unpack_from(f"<{planes}I", data, at + 8)
        at += 8 + 4 * planes
        ids = np.zeros(n, "<u4")
        for k, size in enumerate(sizes):
            ids |= np.unpackbits(np.frombuffer(expand(data[at : at + size]), np.uint8), count=n).astype("<u4") << np.uint32(k)
            at += size
        out.append(ids)
    return np.concatenate(out) if out else np.empty(0, "<u4")


_CHUNK = "part int, first long, n_ids long, doc_ids array<long>, lengths array<long>, data binary"


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and write all ids to ``path``, a new folder all executors reach.

    ``tokenizer``: a vocabulary file of the kind ``WordTokenizer`` describes, openable by every executor.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = _tokenizer(tokenizer).encode, TaskContext.get().partitionId(), 0
        doc_ids, rows, held = [], [], 0

        def chunk() -> pa.RecordBatch:
            ids = np.concatenate(rows)
            data = b"".join(pack_block(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS))
            values = [part], [first], [held], [doc_ids], [[len(r) for r in rows]], [data]
            types = pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], ["part", "first", "n_ids", "doc_ids", "lengths", "data"])

        for batch in batches:
            done = 0
            for texts in slices(batch.column(1), TOGETHER):
                for doc_id, ids in zip(batch.column(0).slice(done, len(texts)).to_pylist(), encode(texts)):
                    doc_ids.append(doc_id)
                    rows.append(np.append(ids, end_id))
                    held += len(ids) + 1
                    if held >= CHUNK_IDS:
                        yield chunk()
                        first += held
                        doc_ids, rows, held = [], [], 0
                done += len(texts)
        if rows:
            yield chunk()

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(chunks, _CHUNK).write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it), n_tokens, and its ids as
    little-endian unsigned 32-bit integers."""
    stored = spark.read.schema(_CHUNK).parquet(path)
    totals = sorted((r.part, r.n) for r in stored.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())  # a row per written partition
    before = dict(zip((p for p, _ in totals), accumulate((n for _, n in totals), initial=0)))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, ends = unpack_blocks(row["data"]), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                for k in range(0, len(ends), 1000):
                    a, b = starts[k : k + 1000], ends[k : k + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][k : k + 1000], pa.int64()), pa.array(a + before[row["part"]] + row["first"]), pa.array(b - a), pa.array([ids[x:y].tobytes() for x, y in zip(a, b)], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return stored.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
