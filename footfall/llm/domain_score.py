"""Score texts by how much better a language model of a target domain predicts them than one of the background.

Both are word bigram models with exact counts n of all words and pairs of neighbouring words, over whole texts:
P(word after before) = (n(before, word) + PRIOR * q(word)) / (n(before) + PRIOR), and q(word) = (n(word) + 1) / (all words
+ distinct words of the background). A text begins after a word of its own kind.

Words and pairs grow with the corpus. Counts of the most frequent words, and of the pairs among the commonest, are sent to
the tasks. All other pairs are dealt to buckets; one shuffle brings equal pairs of all texts together, where they are counted, and
the losses are added up by text. Pairs with a word that wasn't sent are dealt by that word, so it is counted there too.

A text's score is the mean over its words of (background loss - target loss) in nats: above 0, it reads more like the
target. A null text or one without words has score 0 and no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import owners, slices, word_hashes
from footfall.session import scratch_path

#: Words whose pairs with each other are counted in a matrix.
COMMON = 1023
#: Rarer words whose counts are sent to every task.
SENT = 1 << 17
#: Weight, in words, that a word's frequency has in its probability after another.
PRIOR = 50.0

#: Kinds of pairs. PAIR: both words were sent, ``key`` has both. ENDS: ``key`` is the second word, which wasn't sent, and
#: ``other`` the first. BEGINS: only the first wasn't sent, ``key`` is that word and ``other`` the second. BEFORE: the first
#: word of a pair of which neither was sent.
PAIR, ENDS, BEGINS, BEFORE = range(4)
#: Counts of words, of words before others, and of pairs of common words.
_WORDS, _CONTEXTS, _CELLS = range(3)
#: Texts that are handled together at most, so that their places fit in two bytes.
_TEXTS = 1 << 15
_PACKED = {"bucket": pa.int32(), "row": pa.int64(), "who": pa.list_(pa.int16()), "kind": pa.list_(pa.int8()), "low": pa.list_(pa.int32()), "high": pa.list_(pa.int32()), "other": pa.list_(pa.int64()), "times": pa.list_(pa.int32())}
_PACKED_DDL = "bucket int, row long, who array<short>, kind array<byte>, low array<int>, high array<int>, other array<long>, times array<int>"


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    for part in slices(texts):
        for i in range(0, len(part), _TEXTS):
            yield part.slice(i, _TEXTS)


def _batch(columns: dict, types: dict) -> pa.RecordBatch:
    """A batch of all the columns in ``types``; those not given are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(n, t) for c, t in types.items()], list(types))


def _packed(row: int, pairs: list[np.ndarray], buckets: int) -> dict:
    """The pairs of some texts, the first of which has the number ``row``, as one row of lists for each bucket."""
    who, kind, key, other, times = pairs
    bucket = ((key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % buckets
    order = np.lexsort((key, bucket))
    found, first = np.unique(bucket[order], return_index=True)
    ends = pa.array(np.append(first, len(order)), pa.int32())
    columns = {"who": who, "kind": kind, "low": key.astype(np.int32), "high": key >> 32, "other": other, "times": times}
    lists = {c: pa.ListArray.from_arrays(ends, pa.array(x[order].astype(_PACKED[c].value_type.to_pandas_dtype()))) for c, x in columns.items()}
    return {"bucket": pa.array(found, pa.int32()), "row": pa.array(np.full(len(found), row), pa.int64()), **lists}


@dataclass
class Vocabulary:
    """Sent words, sorted by hash, and their places by frequency. The first ``common`` places are in the matrix."""

    words: np.ndarray
    places: np.ndarray
    common: int

    def steps(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """For each word its hash, its place (one past the last: not sent), hash and place of the word before (-1: none), and text bounds."""
        words, bounds = word_hashes(texts)
        n = len(self.words)
        at = np.minimum(np.searchsorted(self.words, words), max(n - 1, 0))
        place = np.where(self.words[at] == words, self.places[at], n) if n else np.zeros(len(words), np.int64)
        before, before_place = np.roll(words, 1), np.roll(place, 1)
        before_place[bounds[:-1][np.diff(bounds) > 0]] = -1
        return words, place, before, before_place, bounds

    def cells(self, place: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs are in the matrix, and the cells of these."""
        inside = (place < self.common) & (before < self.common)
        return inside, (before[inside] + 1) * self.common + place[inside]

    def rows(self, owner: np.ndarray, words: np.ndarray, place: np.ndarray, before: np.ndarray, before_place: np.ndarray) -> list[np.ndarray]:
        """(owner, kind, key, other, times) of all pairs outside the matrix."""
        n = len(self.words)
        out = ~self.cells(place, before_place)[0]
        owner, words, place, before, before_place = (x[out] for x in (owner, words.view(np.int64), place, before.view(np.int64), before_place))
        ends, begins = place == n, before_place == n
        kind = np.where(ends, ENDS, np.where(begins, BEGINS, PAIR))
        key = np.where(ends, words, np.where(begins, before, (before_place + 1) * (n + 1) + place))
        other = np.where(ends, np.where(begins, before, before_place), np.where(begins, place, 0))
        more = ends & begins
        columns = [np.concatenate(x) for x in ((owner, owner[more]), (kind, np.full(more.sum(), BEFORE)), (key, before[more]), (other, np.zeros(more.sum(), np.int64)))]
        order = np.lexsort(columns[::-1])
        columns = [c[order] for c in columns]
        new = np.ones(len(order), bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        first = np.flatnonzero(new)
        return [*(c[first] for c in columns), np.diff(np.append(first, len(order)))]


def count_words(texts: DataFrame, text_col: str) -> DataFrame:
    """(word, n): how often each word occurs, named by its hash."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                word, n = np.unique(word_hashes(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select(text_col).mapInArrow(rows, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _buckets(texts: DataFrame) -> int:
    """Several for each shuffle partition, so that these get about as much each."""
    return 3 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def count(texts: DataFrame, text_col: str, vocabulary: Vocabulary, buckets: int = 0) -> DataFrame:
    """(counted, at, n): parts of the counts of sent words and the matrix. With ``buckets`` also rows of all other pairs."""
    types = {"counted": pa.int32(), "at": pa.int64(), "n": pa.int64(), **_PACKED}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, common = len(vocabulary.words), vocabulary.common
        totals = [np.zeros(size, np.int64) for size in (n + 1, n + 2, (common + 1) * common)]
        for batch in batches:
            for part in _parts(batch.column(0)):
                words, place, before, before_place, _ = vocabulary.steps(part)
                for total, at in zip(totals, (place, before_place + 1, vocabulary.cells(place, before_place)[1])):
                    total += np.bincount(at, minlength=len(total))
                if buckets:
                    yield _batch(_packed(0, vocabulary.rows(np.zeros(len(words), np.int64), words, place, before, before_place), buckets), types)
        for kind, total in enumerate(totals):
            at = np.flatnonzero(total)
            yield _batch({"counted": pa.array(np.full(len(at), kind), pa.int32()), "at": pa.array(at), "n": pa.array(total[at])}, types)

    return texts.select(text_col).mapInArrow(rows, f"counted int, at long, n long, {_PACKED_DDL}")


@dataclass
class Models:
    """What both models know of sent words, the target's other pairs, and the background. Arrays have a row for the target and one for the background."""

    vocabulary: Vocabulary
    contexts: np.ndarray
    cells: np.ndarray
    shares: np.ndarray
    sizes: list[int]
    buckets: int
    pairs: DataFrame
    background: DataFrame
    text_col: str


def fit(background: DataFrame, target: DataFrame, text_col: str = "text") -> Models:
    """Both models. The target's texts should be among the background's."""
    spark = background.sparkSession
    root = scratch_path(spark, "domain-words")

    def written(counted: DataFrame, name: str) -> DataFrame:
        counted.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    usual = written(count_words(background, text_col), "words")
    distinct = usual.count()
    top = usual.orderBy(F.desc("n"), "word").limit(COMMON + SENT).toArrow()["word"].to_numpy().view(np.uint64)
    places = np.argsort(top)
    vocabulary = Vocabulary(top[places], places, min(COMMON, len(top)))
    n, common = len(top), vocabulary.common
    buckets = _buckets(background)
    pairs = written(count(target, text_col, vocabulary, buckets), "target")
    contexts, cells, shares, sizes = [], [], [], []
    for counted in (pairs, count(background, text_col, vocabulary)):
        small = counted.where("counted is not null").groupBy("counted", "at").agg(F.sum("n").alias("n")).toArrow()  # no more than the arrays hold
        kind, at, times = (small[c].to_numpy() for c in ("counted", "at", "n"))
        words, before, matrix = np.zeros(n + 1), np.zeros(n + 2), np.zeros((common + 1) * common)
        for k, total in ((_WORDS, words), (_CONTEXTS, before), (_CELLS, matrix)):
            total[at[kind == k]] = times[kind == k]
        sizes.append(int(words.sum()) + distinct)
        shares.append(PRIOR * (words[:n] + 1) / max(sizes[-1], 1))
        contexts.append(np.append(np.log(before[: n + 1] + PRIOR), 0.0))  # the last: words that weren't sent
        cells.append(-np.log(matrix + np.tile(shares[-1][:common], common + 1)))
    return Models(vocabulary, np.stack(contexts), np.stack(cells), np.stack(shares), sizes, buckets, pairs.where("bucket is not null"), background, text_col)


def _losses(models: Models, table: pa.Table) -> dict:
    """The summed losses in both models of each scored text's pairs in a bucket, as a row of lists for texts that were read together."""
    lists = {c: table[c].combine_chunks() for c in ("who", "kind", "low", "high", "other", "times")}
    size = pc.fill_null(pc.list_value_length(lists["who"]), 0).to_numpy()
    who, kind, low, high, other, times = (pc.list_flatten(x).to_numpy() for x in lists.values())
    key = (high.astype(np.int64) << 32) | low.view(np.uint32)
    row, corpus, scored = (np.repeat(table[c].to_numpy(), size) for c in ("row", "corpus", "scored"))
    who = who.astype(np.int64)
    order = np.lexsort((other, kind, key))
    row, who, corpus, scored, kind, key, other, times = (x[order] for x in (row, who, corpus, scored, kind, key, other, times))
    new_key = np.append(True, key[1:] != key[:-1])[: len(key)]
    new_pair = new_key | np.append(True, (kind[1:] != kind[:-1]) | (other[1:] != other[:-1]))[: len(key)]
    of_key, of_pair = np.cumsum(new_key) - 1, np.cumsum(new_pair) - 1
    row, who = row[scored], who[scored]
    _, at, text = np.unique(row + who, return_index=True, return_inverse=True)
    n, sums = len(models.vocabulary.words), []
    place = np.where(kind == PAIR, key % (n + 1), np.where(kind == BEGINS, other, 0))[scored]
    kind_s, first_unsent = kind[scored], kind[scored] >= BEGINS
    for k in range(2):
        n_times = np.where(corpus == k, times, 0)
        pair = np.bincount(of_pair, n_times)[of_pair[scored]]
        word = np.bincount(of_key, n_times * (kind == ENDS))[of_key[scored]]
        before = np.bincount(of_key, n_times * (kind >= BEGINS))[of_key[scored]]
        share = np.where(kind_s == ENDS, PRIOR * (word + 1) / max(models.sizes[k], 1), models.shares[k][place])
        loss = np.where(first_unsent, np.log(before + PRIOR), 0) - np.where(kind_s == BEFORE, 0, np.log(pair + share))
        sums.append(np.bincount(text, loss * times[scored], len(at)))
    rows, first = np.unique(row[at], return_index=True)
    ends = pa.array(np.append(first, len(at)), pa.int32())
    lists = {"who": who[at].astype(np.int16), "target": sums[0], "background": sums[1]}
    return {"row": pa.array(rows, pa.int64()), **{c: pa.ListArray.from_arrays(ends, pa.array(x)) for c, x in lists.items()}}


def score(docs: DataFrame, models: Models, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, ``score``, ``n_words`` and ``target_loss``, the mean loss of its words in the target model."""
    vocabulary, contexts, cells, buckets = models.vocabulary, models.contexts, models.cells, models.buckets
    # Tasks get the arrays only.
    known = Models(vocabulary, contexts, cells, models.shares, models.sizes, buckets, None, None, "")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = {**_PACKED, "id": pa.list_(batch.column(1).type), "n_words": pa.list_(pa.int64()), "target": pa.list_(pa.float64()), "background": pa.list_(pa.float64())}
            at = 0
            for part in _parts(batch.column(2)):
                words, place, before, before_place, bounds = vocabulary.steps(part)
                owner, row = owners(bounds), batch.column(0)[at].as_py()
                inside, cell = vocabulary.cells(place, before_place)
                sums = [np.bincount(owner, contexts[k, before_place + 1], len(part)) + np.bincount(owner[inside], cells[k, cell], len(part)) for k in range(2)]
                own = {"id": batch.column(1).slice(at, len(part)), "n_words": pa.array(np.diff(bounds)), "target": pa.array(sums[0]), "background": pa.array(sums[1])}
                ends = pa.array([0, len(part)], pa.int32())
                yield _batch({"bucket": pa.array([(row ^ row >> 33) % buckets], pa.int32()), "row": pa.array([row]), **{c: pa.ListArray.from_arrays(ends, pa.concat_arrays([x])) for c, x in own.items()}}, types)
                yield _batch(_packed(row, vocabulary.rows(owner, words, place, before, before_place), buckets), types)
                at += len(part)

    def looked_up(table: pa.Table) -> pa.Table:
        own = table.filter(pc.is_valid(table["id"])).select(["row", "who", "target", "background", "id", "n_words"])
        return pa.concat_tables([own, pa.Table.from_batches([_batch(_losses(known, table), {f.name: f.type for f in own.schema})])])

    def added_up(table: pa.Table) -> pa.Table:
        """All sums of the texts that were read together."""
        own, pairs = table.filter(pc.is_valid(table["id"])), table.filter(pc.is_valid(table["who"]))
        n_words, who = (pc.list_flatten(t[c]).to_numpy() for t, c in ((own, "n_words"), (pairs, "who")))
        target, background = (pc.list_flatten(own[c]).to_numpy() + np.bincount(who, pc.list_flatten(pairs[c]).to_numpy(), len(n_words)) for c in ("target", "background"))
        mean = np.maximum(n_words, 1)
        return pa.table({"id": pc.list_flatten(own["id"]), "score": (background - target) / mean, "n_words": n_words, "target_loss": target / mean})

    found = texts.mapInArrow(rows, f"{_PACKED_DDL}, id array<{id_type}>, n_words array<long>, target array<double>, background array<double>")
    # The background's pairs are counted where they are looked up if it is what is scored.
    same = docs is models.background and text_col == models.text_col
    counted = lambda pairs, corpus, scored: pairs.withColumns({"corpus": F.lit(corpus), "scored": F.lit(scored)})
    found = counted(found, 1 if same else -1, True).unionByName(counted(models.pairs.drop("counted", "at", "n"), 0, False), allowMissingColumns=True)
    if not same:
        others = count(models.background, models.text_col, vocabulary, buckets).where("bucket is not null").drop("counted", "at", "n")
        found = found.unionByName(counted(others, 1, False), allowMissingColumns=True)
    parts = found.groupBy("bucket").applyInArrow(looked_up, f"row long, who array<short>, target array<double>, background array<double>, id array<{id_type}>, n_words array<long>")
    return parts.groupBy("row").applyInArrow(added_up, f"id {id_type}, score double, n_words long, target_loss double").withColumnRenamed("id", id_col)
