"""Ranked search for the documents that best match a set of items, exact, with ball trees of sparse vectors.

A document is a sparse vector with one value for each term that the items use; it grows with the term's count and
shrinks with the document's length. An item's score is the sum of these values times the terms' weights, which are high
for rare terms: an inner product of whole numbers. Every task arranges its documents in ball trees. No document of a
ball can score more than the ball's centre plus the product of its radius and the item's length, so a search visits the
most promising balls first and stops when the next one cannot reach the results it has. Bounds are rounded upwards, and
documents are scored in 64-bit integers, so nothing is lost.

Words are those of ``footfall.llm.words``.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.words import owners, ragged_take, slices, word_hashes
from footfall.session import scratch_path

#: Item text searched in one pass; more items take several passes over the corpus.
PASS_BYTES = 8 << 20
#: Values held by one tree, and documents of a ball that is not divided further.
TREE_VALUES, LEAF = 1 << 19, 64


class BallTree:
    """Balls of sparse vectors with positive values, two in each ball until ``LEAF`` vectors are left.

    ``bounds`` and ``terms`` tell the terms of each vector, ``values`` what it has of each. Every vector has a term.
    ``order`` lists the vectors so that each ball, ``first`` to ``last``, is a run.
    """

    def __init__(self, bounds: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.held, local = np.unique(terms, return_inverse=True)
        n = len(self.held)
        whole = np.arange(len(bounds) - 1), bounds, local, values.astype(float)
        self.first, self.last, self.inner, self.radius, self.order = [], [], [], [], []
        centres, waiting = [], [(-1, whole)]
        while waiting:
            parent, (rows, bounds, terms, values) = waiting.pop()
            ball = len(self.first)
            if parent >= 0:
                self.inner[parent].append(ball)
            along = lambda y: np.add.reduceat(values * y[terms], bounds[:-1])
            dense = lambda k: np.bincount(terms[bounds[k] : bounds[k + 1]], values[bounds[k] : bounds[k + 1]], n)
            centre = np.bincount(terms, values, n) / len(rows)
            squares, square = np.add.reduceat(values * values, bounds[:-1]), float(centre @ centre)
            apart = np.maximum(squares - 2 * along(centre) + square, 0)
            # Differences of large squares lose digits; the radius is widened by more than that.
            self.radius.append(math.sqrt(float((apart + 1e-9 * (squares + square)).max())))
            used = np.flatnonzero(centre)
            centres.append((used, np.full(len(used), ball), centre[used]))
            self.first.append(len(self.order))
            self.last.append(len(self.order) + len(rows))
            self.inner.append([])
            if len(rows) <= LEAF:
                self.order.extend(rows.tolist())
                continue
            one = dense(int(apart.argmax()))
            other = dense(int((squares - 2 * along(one)).argmax()))
            side = np.argsort(along(one - other), kind="stable")
            for part in (side[len(side) // 2 :], side[: len(side) // 2]):
                (some, ends), (value, _) = ragged_take(terms, bounds, part), ragged_take(values, bounds, part)
                waiting.append((ball, (rows[part], ends, some, value)))
        self.order = np.array(self.order)
        term, self.ball, self.centre = (np.concatenate(x) for x in zip(*centres))
        by_term = np.argsort(term, kind="stable")
        self.ball, self.centre, self.bounds = self.ball[by_term], self.centre[by_term], np.searchsorted(term[by_term], np.arange(n + 1))
        self.radius = np.array(self.radius)

    def limits(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each ball a number that no vector in it exceeds in its product with the given weights."""
        at = np.minimum(np.searchsorted(self.held, terms), len(self.held) - 1)
        known = self.held[at] == terms
        at, weights = at[known], weights[known]
        ball, ends = ragged_take(self.ball, self.bounds, at)
        centre, _ = ragged_take(self.centre, self.bounds, at)
        product = np.bincount(ball, centre * np.repeat(weights, np.diff(ends)), len(self.radius))
        return (product + math.sqrt(float(weights @ weights)) * self.radius) * (1 + 1e-9)


class _Items:
    """The distinct terms of a block of items and, once the corpus is counted, their weights."""

    def __init__(self, texts: pa.Array):
        words, bounds = word_hashes(texts)
        self.terms = np.unique(words)
        item = owners(bounds)
        pairs = np.unique(np.stack([item, np.searchsorted(self.terms, words)]), axis=1)
        self.of = np.split(pairs[1], np.searchsorted(pairs[0], np.arange(1, len(texts)))) if len(texts) else []

    def weigh(self, n_docs: int, held_by: np.ndarray) -> None:
        self.weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)


def _vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For each document with words: its id, how many words it has, which of ``terms`` and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                words, bounds = word_hashes(texts)
                at = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
                used = terms[at] == words if len(terms) else np.zeros(len(words), bool)
                pair, times = np.unique(owners(bounds)[used] * len(terms) + at[used], return_counts=True)
                ends = pa.array(np.searchsorted(pair, np.arange(len(texts) + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (pair % max(len(terms), 1), times)]
                out = pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), pa.array(np.diff(bounds)), *lists], ["id", "n", "terms", "times"])
                done += len(texts)
                yield out.filter(pa.array(np.diff(bounds) > 0))

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


def _held_by(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["term", "n"])

    counted = vectors.select("terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n_terms, np.int64)
    out[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return out


def _best(items: _Items, best: list[list[tuple[int, int]]], k: int, ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
    """Add what a set of documents has to the ``k`` best of each item, kept as heaps of (score, -id)."""
    # With the weights' roots on both sides, the bounds are closest for documents that match.
    root = np.sqrt(items.weight)
    tree = BallTree(bounds, terms, values * root[terms])
    (terms, ends), (values, _), ids = ragged_take(terms, bounds, tree.order), ragged_take(values, bounds, tree.order), ids[tree.order]
    weight = np.zeros(len(items.terms), np.int64)
    for heap, wanted in zip(best, items.of):
        limit = tree.limits(wanted, root[wanted]).tolist()
        weight[wanted] = items.weight[wanted]
        balls = [(-limit[0], 0)]
        while balls:
            most, ball = heapq.heappop(balls)
            if most == 0 or len(heap) == k and -most < heap[0][0]:
                break
            if tree.inner[ball]:
                for part in tree.inner[ball]:
                    heapq.heappush(balls, (-limit[part], part))
                continue
            a, b = tree.first[ball], tree.last[ball]
            score = np.add.reduceat(weight[terms[ends[a] : ends[b]]] * values[ends[a] : ends[b]], ends[a:b] - ends[a])
            found = np.flatnonzero(score >= (heap[0][0] if len(heap) == k else 1))
            for result in zip(score[found].tolist(), (-ids[a:b][found]).tolist()):
                if len(heap) < k:
                    heapq.heappush(heap, result)
                elif result > heap[0]:
                    heapq.heapreplace(heap, result)
        weight[wanted] = 0


def _search(vectors: DataFrame, items: _Items, names: pa.Array, kind: str, first: int, n_docs: int, n_words: int, k: int) -> DataFrame:
    """The best documents of each item within every task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items.of]
        for batch in batches:
            ids, n = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            bounds = np.concatenate([[0], np.cumsum(batch.column(2).value_lengths().to_numpy())])
            length = np.array([10 + 90 * x * n_docs // n_words for x in n], np.int64)
            values = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, np.diff(bounds)))
            i = 0
            while i < len(ids):
                j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + TREE_VALUES, "right")) - 1)
                part = slice(bounds[i], bounds[j])
                _best(items, best, k, ids[i:j], bounds[i : j + 1] - bounds[i], terms[part], values[part])
                i = j
        rows = [(q, -i, s) for q, heap in enumerate(best) for s, i in heap]
        query = pa.array([r[0] for r in rows], pa.int64())
        columns = [pa.array([first + r[0] for r in rows], pa.int64()), names.take(query), *(pa.array([r[c] for r in rows], pa.int64()) for c in (1, 2))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "item", "id", "score"])

    with_terms = vectors.where(F.col("id").isNotNull() & (F.size("terms") > 0))
    return with_terms.mapInArrow(search, f"query long, item {kind}, id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every item that share a term with it: ``item_col``, rank (from 1), ``id_col``, score.

    Equal scores go to the smaller id. Every row is a document or an item of its own, repeated ones too. Null and empty
    texts have no terms. Documents with a null id count for the terms' weights and are never results.
    """
    spark = docs.sparkSession
    queries = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    kind = queries.schema["item"].dataType.simpleString()
    corpus = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    passes = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    found = []
    for n in range(passes):
        block = queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n).toArrow().combine_chunks()
        wanted = _Items(pa.concat_arrays(block["text"].chunks) if len(block) else pa.array([], pa.string()))
        names = pa.concat_arrays(block["item"].chunks) if len(block) else pa.array([], block["item"].type)
        path = scratch_path(spark, "term-vectors")
        _vectors(corpus, wanted.terms).write.parquet(path)
        vectors = spark.read.parquet(path)
        n_docs, n_words = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        wanted.weigh(n_docs, _held_by(vectors, len(wanted.terms)))
        found.append(_search(vectors, wanted, names, kind, n << 40, n_docs, n_words, k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
