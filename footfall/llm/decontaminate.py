"""Find passages of benchmark items in a training corpus, with a positional inverted index of the corpus.

The index is kept in segments of some thousand documents; a segment lists, for every term that a benchmark item
uses, the places where the segment has it. To find a phrase, the list of its rarest term (by its count in the whole
corpus) is shifted by the term's offset in the phrase and intersected with the lists of the next rarest terms, until
only the places where all terms stand in order remain. All phrases of a segment are searched at once with numpy.

Words are those of ``footfall.llm.words``. A phrase is a window of ``size`` consecutive words of an item; a shorter
item is one phrase. A near match has the phrase's two rarest terms, and at least four fifths of all its terms, at most
``slack`` words from their places, all of which lie inside the text. Null and empty texts have no words and never match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import slices, word_hashes
from footfall.session import scratch_path

#: Benchmark text searched in one pass; a larger benchmark takes several passes over the corpus.
PASS_BYTES = 32 << 20


class Phrases:
    """The windows of a block of items. ``terms``: the sorted distinct words of the whole benchmark; ``words``: index
    of each window's words in ``terms``, -1 beyond the end of a short window."""

    def __init__(self, texts: pa.Array, size: int, terms: np.ndarray):
        words, bounds = word_hashes(texts)
        self.terms, term = terms, np.searchsorted(terms, words)
        n = np.diff(bounds)
        count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        self.item = np.repeat(np.arange(len(n)), count)
        start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - bounds[:-1], count)
        self.length = np.minimum(n, size)[self.item]
        offset = np.arange(size)
        inside = offset < self.length[:, None]
        self.words = np.where(inside, term[np.minimum(start[:, None] + offset, len(term) - 1)] if len(term) else -1, -1)

    def rank(self, counts: np.ndarray) -> None:
        """Order the offsets of each window from its rarest term to its most common."""
        cost = np.where(self.words >= 0, counts[self.words] if len(counts) else 0, np.iinfo(np.int64).max)
        self.order = np.argsort(cost, axis=1, kind="stable")


def _segments(docs: DataFrame, id_col: str, text_col: str, terms: np.ndarray) -> DataFrame:
    """One row per segment: ids and word bounds of its documents, and for each term held its places, in order."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                words, bounds = word_hashes(texts)
                at = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
                place = np.flatnonzero(terms[at] == words) if len(terms) else np.empty(0, np.int64)
                held = at[place]
                order = np.argsort(held.astype(np.uint16) if len(terms) < 1 << 16 else held, kind="stable")
                named, count = np.unique(held, return_counts=True)
                ids = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), batch.column(0).slice(done, len(texts)))
                done += len(texts)
                blobs = [pa.array([x.tobytes()], pa.binary()) for x in (bounds.astype(np.int64), named.astype(np.int32), count.astype(np.int64), place[order].astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), ids, *blobs], ["segment", "ids", "bounds", "terms", "counts", "places"])
                number += 1

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"segment long, ids array<{kind}>, bounds binary, terms binary, counts binary, places binary"
    return docs.select(id_col, text_col).mapInArrow(build, schema)


def _find(phrases: Phrases, bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window, first word and exactness of every match in a segment."""
    n_words = int(bounds[-1])
    width = n_words + 2 * phrases.words.shape[1] + 2 * slack + 2  # so that a shifted place never reads as another term's
    key = np.repeat(terms.astype(np.int64), counts) * width + places
    count = np.zeros(len(phrases.terms), np.int64)
    count[terms] = counts
    begin = np.cumsum(count) - count
    window, rarest = np.arange(len(phrases.item)), phrases.order[:, 0]
    term = phrases.words[window, rarest]
    n = count[term]
    window = np.repeat(window, n)
    at = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin[term], n)
    start = places[at].astype(np.int64) - rarest[window]
    last = start + phrases.length[window] - 1
    fits = (start >= 0) & (last < n_words)
    fits[fits] = np.searchsorted(bounds, start[fits], "right") == np.searchsorted(bounds, last[fits], "right")
    window, start = window[fits], start[fits]
    exact, absent = np.ones(len(window), bool), np.zeros(len(window), np.int64)
    allowed = phrases.length // 5
    for k in range(1, phrases.words.shape[1]):
        offset = phrases.order[window, k]
        term = phrases.words[window, offset]
        beyond = term < 0
        want = term * width + start + offset
        exact &= beyond | (key[np.minimum(np.searchsorted(key, want), len(key) - 1)] == want)
        next_place = key[np.minimum(np.searchsorted(key, want - slack), len(key) - 1)]
        absent += ~beyond & (np.abs(next_place - want) > slack)
        keep = exact | ((absent <= allowed[window]) & ((k > 1) | (absent == 0)))
        window, start, exact, absent = window[keep], start[keep], exact[keep], absent[keep]
    return window, start, exact


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", size: int = 10, slack: int = 2) -> DataFrame:
    """One row per document: its id, ``n_words``, and ``matches``, one for each run of words that an item's phrases
    cover: struct<item string, first long, last long, exact boolean>, places counted from 0.

    The output has a row for every input row, repeated and null ids included.
    """
    named = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(word_hashes(texts)[0]).view(np.int64))], ["term"])

    # The driver holds eight bytes for each distinct word of the benchmark, and one block of its texts at a time.
    terms = np.sort(named.select("text").mapInArrow(distinct, "term long").distinct().toArrow()["term"].to_numpy().view(np.uint64))
    passes = 1 + (named.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    path = scratch_path(docs.sparkSession, "positional-index")
    _segments(docs, id_col, text_col, terms).write.parquet(path)
    index = docs.sparkSession.read.parquet(path)
    corpus = _term_counts(index, len(terms))
    found = []
    for k in range(passes):
        block = named.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toArrow()
        phrases = Phrases(block["text"].combine_chunks(), size, terms)
        phrases.rank(corpus)
        found.append(_search(index, phrases, block["item"].to_pylist(), slack))
    every = found[0] if passes == 1 else reduce(DataFrame.union, found).groupBy("segment", "row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return every.select(F.col("id").alias(id_col), "n_words", "matches")


def _term_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """How often each term stands in the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[np.frombuffer(terms, np.int32)] += np.frombuffer(counts, np.int64)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "n"])

    counted = index.select("terms", "counts").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    corpus = np.zeros(n_terms, np.int64)
    corpus[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return corpus


def _search(index: DataFrame, phrases: Phrases, names: list[str | None], slack: int) -> DataFrame:
    """All matches of a block of phrases, per document."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                bounds, terms, counts, places = (np.frombuffer(batch.column(k)[i].as_py(), t) for k, t in ((2, np.int64), (3, np.int32), (4, np.int64), (5, np.int32)))
                ids = batch.column(1)[i].values
                window, start, exact = _find(phrases, bounds, terms, counts, places, slack) if len(places) else [np.empty(0, np.int64)] * 3
                doc = np.searchsorted(bounds, start, "right") - 1
                item, end = phrases.item[window], start + phrases.length[window]
                order = np.lexsort((start, exact, item, doc))
                doc, item, start, end, exact = (x[order] for x in (doc, item, start, end, exact))
                # Overlapping and touching windows of one item make one run.
                new = np.ones(len(doc), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (start[1:] > end[:-1])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(doc))[: len(first)] - 1
                base = bounds[doc[first]]
                matches = pa.StructArray.from_arrays(
                    [pa.array([names[x] for x in item[first]], pa.string()), pa.array(start[first] - base), pa.array(end[last] - base - 1), pa.array(exact[first].astype(bool))],
                    ["item", "first", "last", "exact"],
                )
                ends = np.searchsorted(doc[first], np.arange(len(ids) + 1))
                columns = pa.repeat(batch.column(0)[i], len(ids)), pa.array(np.arange(len(ids))), ids, pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), matches)
                yield pa.RecordBatch.from_arrays(list(columns), ["segment", "row", "id", "n_words", "matches"])

    kind = index.schema["ids"].dataType.elementType.simpleString()
    schema = f"segment long, row long, id {kind}, n_words long, matches array<struct<item:string,first:long,last:long,exact:boolean>>"
    return index.mapInArrow(search, schema)
