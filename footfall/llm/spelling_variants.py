"""Group the words of a corpus that differ by a single edit: one character inserted, deleted or replaced.

Two words are one edit apart exactly if their common beginning and common ending together reach the longer one's length
less one. One of the two then covers half of the longer word, so words are compared only with those that share a first
or last half. Such groups are laid out as padded matrices of code points, and blocks of rows are compared with
each other column by column from both ends. A large group is cut into parts, and every pair of parts is a task's work
of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import slices
from footfall.session import scratch_path

#: Letters of words, as a character class: ASCII and Latin-1 letters.
LETTERS = "A-Za-zÀ-ÿ"
#: Characters of a group that are compared as one part, and rows of a block.
PART, BLOCK = 1 << 16, 256

_CELL = ["longer", "ending", "half", "i", "j"]


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of every run of letters that is long and frequent enough; only A-Z are made small.

    Null and empty texts have no words.
    """
    runs = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0), 1 << 23):
                found: Counter[str] = Counter()
                for text in texts:
                    found.update(runs.findall(text.as_py() or ""))
                # Bytes have only ASCII capitals.
                yield pa.RecordBatch.from_arrays([pa.array([w.encode().lower() for w in found], pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _cells(words: DataFrame) -> DataFrame:
    """Words that share a half, in lists of bounded size: every pair of a group's words meets in one of its lists."""
    length = F.length("word")
    half = lambda longer, ending: F.xxhash64(F.expr(f"{'right' if ending else 'left'}(word, ({longer}) div 2)"))
    halves = [F.struct((length + more).alias("longer"), F.lit(ending).alias("ending"), half(f"length(word) + {more}", ending).alias("half")) for more in (0, 1) for ending in (False, True)]
    members = words.select("word", "n", F.explode(F.array(*halves)).alias("g")).select("word", "n", "g.*")
    large = members.groupBy("longer", "ending", "half").agg(F.sum(length).alias("size")).where(F.col("size") > PART)
    parts = F.ceil(F.coalesce("size", F.lit(1)) / PART)
    dealt = members.join(large, ["longer", "ending", "half"], "left").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("word", F.lit(1)), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    met = dealt.select("*", other).withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other"))
    member = F.struct("word", "n", (F.col("part") == F.col("i")).alias("low"))
    return met.groupBy(*_CELL).agg(F.sort_array(F.collect_list(member)).alias("words")).where(F.size("words") > 1)


def _matrix(words: pa.Array, width: int, right: bool) -> np.ndarray:
    """Code points of the words, one row each, filled up with zeros on the left or right; the columns come first."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    length = pa.compute.utf8_length(words).to_numpy()
    row = np.repeat(np.arange(len(words)), length)
    column = np.arange(len(points)) - np.repeat(np.cumsum(length) - length, length)
    out = np.zeros((width, len(words)), np.uint32)
    out[column + (width - length)[row] if right else column, row] = points
    return out


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns every row of ``a`` has in common with every row of ``b`` before the first difference."""
    same = np.ones((a.shape[1], b.shape[1]), bool)
    count = np.zeros(same.shape, np.int32)
    for x, y in zip(a, b):
        same &= x[:, None] == y
        if not same.any():
            break
        count += same
    return count


def near_pairs(words: pa.Array, cell: np.ndarray, cross: np.ndarray, low: np.ndarray, ending: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all pairs of a cell's words that are one edit apart, the longer one having ``longer`` characters.

    Rows are in order of their cell. ``cross``: only words of different parts are compared. A pair that shares both
    halves is left to the cell of its beginning.
    """
    begin, end = _matrix(words, longer, False), _matrix(words, longer, True)[::-1]
    full = begin[-1] != 0
    out = []
    for i in range(0, len(words), BLOCK):
        a = slice(i, i + BLOCK)
        until = int(np.searchsorted(cell, cell[a][-1], "right"))
        for j in range(i, until, BLOCK):
            b = slice(j, min(j + BLOCK, until))
            pair = (cell[a][:, None] == cell[b]) & (full[a][:, None] | full[b]) & (~cross[a][:, None] | (low[a][:, None] != low[b]))
            if i == j:
                pair &= np.arange(pair.shape[0])[:, None] < np.arange(pair.shape[1])
            if not pair.any():
                continue
            first = _common(begin[:, a], begin[:, b])
            pair &= (first >= longer // 2) != ending[a][:, None]
            pair &= first + _common(end[:, a], end[:, b]) >= longer - 1
            x, y = np.nonzero(pair)
            out.append((x + i, y + j))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, np.int64),) * 2


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word how many near words a batch of cells has for it, and the most frequent of them."""
    for batch in batches:
        longer, ending, i, j = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1, 3, 4))
        for length in np.unique(longer):
            mine = np.flatnonzero(longer == length)
            lists = batch.column(5).take(pa.array(mine))
            members = lists.flatten()
            word, n, low = members.field(0), members.field(1).to_numpy(), members.field(2).to_numpy(zero_copy_only=False)
            cell = np.repeat(np.arange(len(mine)), lists.value_lengths().to_numpy())
            a, b = near_pairs(word, cell, (i != j)[mine][cell], low, ending[mine][cell].astype(bool), int(length))
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            # Words of a cell are in order, so of equally frequent ones the first row is the smallest.
            order = np.lexsort((b, -n[b], a))
            of, first, count = np.unique(a[order], return_index=True, return_counts=True)
            best = pa.array(b[order][first])
            yield pa.RecordBatch.from_arrays([word.take(pa.array(of)), pa.array(count), pa.array(n[b[order][first]]), word.take(best)], ["word", "n_near", "form_n", "form"])


def variants(words: DataFrame, times: int = 5) -> DataFrame:
    """For distinct ``word`` with count ``n``: its form, root, n, how many words are one edit away, and the form's count.

    The form is the most frequent word one edit away (the smallest, if several), provided it is at least ``times`` as
    frequent. The root is the end of the chain of forms: the word itself if it has none. ``times`` is above 1. Words of
    five characters or less are compared as well; null words and empty ones are left out.
    """
    spark = words.sparkSession
    root = scratch_path(spark, "spelling")
    words.select("word", "n").where(F.length("word") > 0).write.parquet(f"{root}/words")
    words = spark.read.parquet(f"{root}/words")
    near = _cells(words).mapInArrow(_compare, "word string, n_near long, form_n long, form string")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), F.col("form")))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("f"))
    often = F.col("f.form_n") >= times * F.col("n")
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("f.form")).alias("form"), F.when(often, F.col("f.form_n")).alias("form_n"))
    found.write.parquet(f"{root}/forms")
    found, step = spark.read.parquet(f"{root}/forms"), 0
    ends = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the links followed
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(f"{root}/ends-{step}")
        ends, step = spark.read.parquet(f"{root}/ends-{step}"), step + 1
        if ends.where("moved").isEmpty():
            break
        ends = ends.drop("moved")
    return found.join(ends.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
