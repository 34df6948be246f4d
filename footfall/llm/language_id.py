"""Language identification by one character language model per language.

Each model is an interpolated Kneser-Ney model of four characters. Texts are read as small letters with every run
of other characters as one space. The grams of all languages lie in one sorted array of 64-bit keys (16 bits a
character), with a column of log-probabilities per language; a text's grams are found in it by binary search. The
language with the lowest cross-entropy per character wins. It is accepted if its cross-entropy is not much above
what texts of that language usually have, which held-back texts calibrate.

A text that is null or has no letter gets the language ``und``, score 0 and is not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import owners, slices

ORDER = 4
UNDETERMINED = "und"
_DISCOUNT = 0.75
_CHARS = 65536
_BEYOND_UNITS = re.compile("[\U00010000-\U0010FFFF]")
#: For each UTF-16 unit the small letter it counts as, or a space. Of the characters that take two units only letters
#: of rare scripts get here, so surrogates count as letters.
_LETTER = np.array([ord(low) if (c := chr(i)).isalpha() and len(low := c.lower()) == 1 and ord(low) < _CHARS else i if c.isalpha() or 0xD800 <= i < 0xE000 else 32 for i in range(_CHARS)], np.uint64)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Key of the four characters that end at each character, and the bounds of each text."""
    plain = [t or "" for t in texts.to_pylist()]
    plain = [t if t.isascii() else _BEYOND_UNITS.sub(lambda m: m[0] if m[0].isalpha() else " ", t) for t in plain]
    units = np.frombuffer("\n".join([*plain, ""]).encode("utf-16-le", "surrogatepass"), np.uint16)
    lengths = np.array([len(t) if t.isascii() else len(t.encode("utf-16-le", "surrogatepass")) // 2 for t in plain], np.int64) + 1
    at = np.concatenate([[0], np.cumsum(lengths)])
    chars = _LETTER[units]
    space = chars == 32
    keep = ~space
    keep[1:] |= ~space[:-1]  # of a run of spaces the first stays; the line end closes each text
    keep[at[:-1][lengths > 0]] &= ~space[at[:-1][lengths > 0]]
    kept = np.concatenate([[0], np.cumsum(keep)])
    chars, at = chars[keep], kept[at]
    key = chars.copy()
    position = np.arange(len(chars)) - np.repeat(at[:-1], np.diff(at))
    for back in range(1, ORDER):
        earlier = np.full(len(chars), 32, np.uint64)
        earlier[back:] = chars[:-back]
        earlier[position < back] = 32
        key |= earlier << np.uint64(16 * back)
    return key, at


@dataclass
class LanguageModel:
    """``keys[n]``: sorted grams of n+1 characters; ``log_p[n]``: natural log-probability of the last character per
    language. ``contexts[n]``, ``log_back[n]``: contexts of n+1 characters and the weight of the shorter gram."""

    languages: list[str]
    keys: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_back: list[np.ndarray]
    unseen: float
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None

    def losses(self, key: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Cross-entropy of the last character of each gram, in nats, per language."""
        mask = np.uint64((1 << 16 * n) - 1)
        at = np.minimum(np.searchsorted(self.keys[n - 1], key & mask), len(self.keys[n - 1]) - 1)
        out = -self.log_p[n - 1][at]
        missed = np.flatnonzero(self.keys[n - 1][at] != key & mask)
        if len(missed):
            if n == 1:
                out[missed] = self.unseen
            else:
                rest = key[missed]
                context = (rest & mask) >> np.uint64(16)
                at = np.minimum(np.searchsorted(self.contexts[n - 2], context), len(self.contexts[n - 2]) - 1)
                back = np.where((self.contexts[n - 2][at] == context)[:, None], self.log_back[n - 2][at], 0)
                out[missed] = self.losses(rest, n - 1) - back
        return out

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean cross-entropy per language, and the number of characters read, of each text."""
        key, at = grams(texts)
        n = np.diff(at)
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(key), 1 << 18):
            part = key[i : i + (1 << 18)]
            first, last = np.searchsorted(at, [i, i + len(part) - 1], "right") - 1
            cut = np.clip(at[first : last + 2] - i, 0, len(part))
            full = np.flatnonzero(np.diff(cut))
            total[first + full] += np.add.reduceat(self.losses(part), cut[full])
        return total / np.maximum(n, 1)[:, None], n


def _model(languages: list[str], language: np.ndarray, key: np.ndarray, count: np.ndarray) -> LanguageModel:
    """Kneser-Ney models from the counts of four-character grams: shorter grams count the distinct characters before."""
    width = len(languages)
    tables = []
    for n in range(ORDER, 0, -1):
        keys, row = np.unique(key, return_inverse=True)
        table = np.zeros((len(keys), width))
        np.add.at(table, (row, language), count)
        tables.append((keys, table))
        row, language = np.nonzero(table)
        key, count = keys[row] & np.uint64((1 << 16 * (n - 1)) - 1), np.ones(len(row))
    tables.reverse()
    vocabulary = len(tables[0][0]) + 1
    log_p, contexts, log_back = [], [], []
    lower = None
    for n, (keys, table) in enumerate(tables, 1):
        above, row = np.unique(keys >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((len(above), width)), np.zeros((len(above), width))
        np.add.at(total, row, table)
        np.add.at(kinds, row, table > 0)
        back = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        if n == 1:
            shorter = np.full(table.shape, 1 / vocabulary)
        else:
            shorter = lower[np.searchsorted(tables[n - 2][0], keys & np.uint64((1 << 16 * (n - 1)) - 1))]
            contexts.append(above)
            log_back.append(np.log(back).astype(np.float32))
        lower = np.maximum(table - _DISCOUNT, 0) / np.maximum(total[row], 1) + back[row] * shorter
        if n == 1:
            unseen = float(-np.log(back[0].min() / vocabulary))
        log_p.append(np.log(lower).astype(np.float32))
    return LanguageModel(languages, [k for k, _ in tables], log_p, contexts, log_back, unseen)


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 1500) -> LanguageModel | None:
    """Learn from about ``texts_per_language`` whole texts of each language, chosen by a hash of their id (all, where
    there are fewer). A fifth of them is held back to calibrate acceptance. None if no row has a language and letters.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # a row per language
    if not sizes:
        return None
    languages = sorted(sizes)
    draw = F.pmod(F.xxhash64(F.coalesce("id", F.lit(""))), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, texts_per_language / sizes[lang])])
    sample = rows.withColumn("draw", draw).where(F.col("draw") < share[F.col("lang")])
    held_back = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0
    number = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, done = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64), 0
            for texts in slices(batch.column(0)):
                key, at = grams(texts)
                owner = which[done : done + len(texts)][owners(at)]
                done += len(texts)
                for lang in np.unique(owner):
                    keys, n = np.unique(key[owner == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), lang, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "key", "n"])

    counted = sample.where(~held_back).select("text", "lang").mapInArrow(count, "lang int, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow()
    if not len(counted):
        return None
    columns = [counted[c].to_numpy() for c in ("lang", "key", "n")]
    model = _model(languages, columns[0], columns[1].view(np.uint64), columns[2].astype(float))

    # Texts differ in length, so the spread is that of one character: deviation times the root of the length.
    scored = sample.where(held_back).select("lang", losses_column(F.col("text"), model).alias("s")).where("s.n > 0")
    own = F.expr("s.losses[idx]")
    scored = scored.withColumn("idx", F.create_map(*[F.lit(x) for pair in number.items() for x in pair])[F.col("lang")]).select("idx", own.alias("loss"), F.col("s.n").alias("n"))
    stats = {r.idx: r for r in scored.groupBy("idx").agg(F.expr("median(loss)").alias("mean"), F.expr("percentile(loss, array(0.95))[0]").alias("high"), F.expr("median(n)").alias("n")).collect()}
    usual = {i: (r.mean, (r.high - r.mean) * np.sqrt(r.n)) for i, r in stats.items()}
    typical = np.median([x for x in usual.values()], axis=0) if usual else (np.inf, np.inf)
    per = [usual.get(i, typical) for i in range(len(languages))]
    model.mean, model.spread = np.array([m for m, _ in per]), np.array([max(s, typical[1]) for _, s in per])
    return model


def losses_column(text: Column, model: LanguageModel) -> Column:
    """struct<losses array<double>, n long>: cross-entropy per character in each language, and characters read."""

    @F.arrow_udf("losses array<double>, n long")
    def losses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [model.score(texts) for texts in slices(batch)]
            width = len(model.languages)
            loss = np.concatenate([p[0] for p in parts]) if parts else np.empty((0, width))
            n = np.concatenate([p[1] for p in parts]) if parts else np.empty(0, np.int64)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(np.arange(len(loss) + 1) * width, pa.int32()), pa.array(loss.ravel())), pa.array(n)], ["losses", "n"])

    return losses(text)


def predict_column(text: Column, model: LanguageModel | None, slack: float = 0.35) -> Column:
    """struct<lang string, score double, accepted boolean> of a text column.

    ``score`` is the winner's share when each language weighs exp(-total loss of 20 characters). ``accepted``: the loss
    per character is at most ``slack`` nats above the usual, plus four usual deviations for a text of that length.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))

    @F.arrow_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            lang, score, accepted = [], [], []
            for texts in slices(batch):
                loss, n = model.score(texts)
                best = loss.argmin(axis=1)
                lowest = loss[np.arange(len(loss)), best]
                known = n > 0
                lang.append(names[np.where(known, best, -1)])
                score.append(np.where(known, 1 / np.exp(-20 * (loss - lowest[:, None])).sum(axis=1), 0.0))
                accepted.append(known & (lowest <= model.mean[best] + slack + 4 * model.spread[best] / np.sqrt(np.maximum(n, 1))))
            joined = [np.concatenate(x) if x else np.empty(0) for x in (lang, score, accepted)]
            yield pa.StructArray.from_arrays([pa.array(joined[0], pa.string()), pa.array(joined[1], pa.float64()), pa.array(joined[2].astype(bool))], ["lang", "score", "accepted"])

    return predict(text)
