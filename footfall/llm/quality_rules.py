"""Text quality as a sparse ensemble of rules over simple statistics.

Shallow boosted trees are grown on labelled texts; every path from a root to a node is a rule, a conjunction of
thresholds on the statistics. A logistic model with an L1 penalty gives each rule a weight, most of them zero. The
rules left are compiled into one Spark column expression, so scoring runs inside Spark's generated code.

A null or empty text has all statistics zero and is scored by the same rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import owners, slices, text_bytes, word_hashes

STATISTICS = (
    "words", "word_length", "capitals", "digits", "signs", "full_stops", "bars", "exclamations", "spaces", "lines",
    "beyond_ascii", "repeats_last", "distinct_words", "common_lines", "longest_repeat",
)
_KINDS = {
    "capitals": [*range(65, 91)], "digits": [*range(48, 58)], "signs": [*b"#$%&*@^_~<>=+\\/{}[]"], "full_stops": [46],
    "bars": [124], "exclamations": [*b"!?"], "spaces": [9, 10, 13, 32], "lines": [10], "beyond_ascii": [*range(192, 256)],
}


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return (total[bounds[1:]] - total[bounds[:-1]]).astype(float)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text. Character kinds are shares of the bytes; ``distinct_words`` is the share of
    distinct words among all; ``common_lines`` the share of lines that repeat another line of the text;
    ``repeats_last`` the share of words equal to the word before; ``longest_repeat`` the longest such run, in words."""
    raw, at = text_bytes(texts)
    size = np.maximum(np.diff(at), 1)
    words, bounds = word_hashes(texts)
    n = np.diff(bounds)
    owner = owners(bounds)
    out = {name: _sums(np.isin(np.arange(256), kind)[raw], at) / size for name, kind in _KINDS.items()}
    out["words"] = np.log1p(n)
    out["word_length"] = (1 - out["spaces"]) * size / np.maximum(n, 1)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    out["repeats_last"] = _sums(again, bounds) / np.maximum(n, 1)
    since = np.arange(len(words)) - np.maximum.accumulate(np.where(again, 0, np.arange(len(words)))) if len(words) else words
    longest = np.zeros(len(texts))
    np.maximum.at(longest, owner[again], since[again])
    out["longest_repeat"] = np.log1p(longest)
    by_text = np.sort(words.astype(np.uint64) & np.uint64((1 << 40) - 1) | owner.astype(np.uint64) << np.uint64(40))
    first = np.append(True, by_text[1:] != by_text[:-1])[: len(by_text)]
    out["distinct_words"] = np.bincount((by_text[first] >> np.uint64(40)).astype(np.int64), minlength=len(texts)) / np.maximum(n, 1)
    out["common_lines"] = np.array([1 - len(set(lines)) / len(lines) if (lines := [x for x in (t or "").split("\n") if x]) else 0.0 for t in texts.to_pylist()])
    return np.stack([out[name] for name in STATISTICS], axis=1)


def statistics_column(text: Column) -> Column:
    """array<double> of ``STATISTICS``."""

    @F.arrow_udf("array<double>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        width = len(STATISTICS)
        for batch in batches:
            rows = np.concatenate([np.empty((0, width)), *(statistics(part) for part in slices(batch))])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * width, pa.int32()), pa.array(rows.ravel()))

    return compute(text)


Rule = tuple[tuple[int, float, bool], ...]  # (statistic, threshold, whether it must be above)


@dataclass
class RuleModel:
    """Log-odds of good quality: ``base`` plus the weight of each rule that holds."""

    base: float
    rules: list[tuple[Rule, float]]

    def score(self, stats: Column) -> Column:
        """Probability of good quality from a column of statistics."""
        terms = [F.when(reduce(Column.__and__, [stats[i] > at if above else stats[i] <= at for i, at, above in rule]), F.lit(w)).otherwise(0.0) for rule, w in self.rules]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.base))))


def _holds(x: np.ndarray, rule: Rule) -> np.ndarray:
    return np.logical_and.reduce([x[:, i] > at if above else x[:, i] <= at for i, at, above in rule])


def _grow(x: np.ndarray, binned: np.ndarray, cuts: list[np.ndarray], residual: np.ndarray, hessian: np.ndarray, depth: int, least: int) -> Iterator[tuple[Rule, np.ndarray, float]]:
    """Yield each node below the root as (rule, rows, Newton step); leaves only have their step used."""

    def split(rows: np.ndarray, path: Rule) -> Iterator[tuple[Rule, np.ndarray, float]]:
        best = (1e-6, None)
        if len(path) < depth and len(rows) >= 2 * least:
            g, h = residual[rows].sum(), hessian[rows].sum()
            for i, edges in enumerate(cuts):
                if not len(edges):
                    continue
                at = binned[rows, i]
                left_g = np.cumsum(np.bincount(at, residual[rows], len(edges) + 1))[:-1]
                left_h = np.cumsum(np.bincount(at, hessian[rows], len(edges) + 1))[:-1]
                left_n = np.cumsum(np.bincount(at, minlength=len(edges) + 1))[:-1]
                gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g**2 / (h + 1)
                gain[(left_n < least) | (len(rows) - left_n < least)] = 0
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (gain[k], (i, edges[k]))
        if best[1] is None:
            yield path, rows, residual[rows].sum() / (hessian[rows].sum() + 1)
            return
        i, edge = best[1]
        for above in (False, True):
            part = rows[(x[rows, i] > edge) == above]
            rule = (*path, (i, float(edge), above))
            if len(rule) < depth:
                yield rule, part, 0.0  # an inner node is a rule too, but takes no boosting step
            yield from split(part, rule)

    return split(np.arange(len(x)), ())


def learn(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, penalty: float = 0.002, steps: int = 400) -> RuleModel:
    """Rules and weights from statistics ``x`` and labels ``y`` (0 or 1)."""
    if not len(y) or y.min() == y.max():
        return RuleModel(float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))), [])
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1], method="lower")) for column in x.T]
    binned = np.stack([np.searchsorted(edges, column, "left") for edges, column in zip(cuts, x.T)], axis=1)
    odds, rules = np.full(len(y), np.log(y.mean() / (1 - y.mean()))), {}
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        for rule, rows, step in _grow(x, binned, cuts, y - p, p * (1 - p), depth, max(5, len(y) // 500)):
            odds[rows] += 0.3 * step
            if rule:
                rules.setdefault(_holds(x, rule).tobytes(), rule)  # rules that hold for the same texts count once
    names = list(rules.values())
    holds = np.stack([_holds(x, rule) for rule in names], axis=1).astype(float) if names else np.zeros((len(y), 0))
    # Lasso logistic regression by accelerated proximal gradient steps; the base is not penalised.
    centre, design = holds.mean(axis=0), np.column_stack([np.ones(len(y)), holds - holds.mean(axis=0)])
    rate = 4 * len(y) / np.linalg.norm(design, 2) ** 2
    w = ahead = np.append(np.log(y.mean() / (1 - y.mean())), np.zeros(len(names)))
    t = 1.0
    for _ in range(steps):
        new = ahead - rate * design.T @ (1 / (1 + np.exp(-design @ ahead)) - y) / len(y)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        w, ahead = new, new + (before - 1) / t * (new - w)
    return RuleModel(float(w[0] - w[1:] @ centre), [(rule, float(v)) for rule, v in zip(names, w[1:]) if v])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_labels: int = 20_000) -> RuleModel:
    """Learn from the texts of at most ``most_labels`` labelled ids, those with the smallest hash (all, if fewer).

    Rows with a null id or label are left out. Without both labels the model gives every text the same score.
    """
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(most_labels)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("label", statistics_column(F.col("text")).alias("x")).toArrow()  # at most most_labels narrow rows
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS)) if len(rows) else np.empty((0, len(STATISTICS)))
    order = np.lexsort([*x.T, rows["label"].to_numpy()])  # row order must not change the model
    return learn(x[order], (rows["label"].to_numpy()[order] > 0).astype(float))
