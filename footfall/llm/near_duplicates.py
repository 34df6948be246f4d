"""Join texts whose sets of five-word shingles are at least 0.8 alike (Jaccard), with a MinHash LSH forest.

Every text has a signature of four MinHash values in each of ten trees. A signature is one number whose first digits are
the first values, so sorted signatures are a trie: texts with a common prefix are neighbours. Texts that share a whole
signature are compared first, exactly. From the similarities found, the forest estimates how many similar pairs share
no prefix of this length in any tree, and shortens the prefixes by one value until the wanted recall is reached. A pair
that shares prefixes in several trees, or a longer one, is compared once.

Texts with equal shingle sets are one node of the join. A shorter text with words is one shingle. A null text, or one
without words, is a class of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import components
from footfall.llm.words import shingle_hashes, slices, word_hashes
from footfall.session import scratch_path

SHINGLE, SIMILARITY = 5, 0.8
TREES, LONGEST_PREFIX, RECALL = 10, 4, 0.995
#: Bits of each MinHash value in a signature.
BITS = 15
#: Texts compared in one piece of work. A prefix with more texts is divided and its parts meet pair by pair.
COMPARED = 4096

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, TREES * LONGEST_PREFIX, dtype=np.uint64) | np.uint64(1)


def caught(similarity: float, depth: int) -> float:
    """The share of pairs just as similar that have a common prefix of ``depth`` values in some tree."""
    return 1 - (1 - similarity**depth) ** TREES


def estimated_recall(found: dict[int, int], depth: int) -> float:
    """Recall of a forest cut at ``depth``, from the pairs found by similarity in percent. Few pairs prove little, so one
    more is taken to be missing."""
    return sum(found.values()) / (1 + sum(n / caught(percent / 100, depth) for percent, n in found.items()))


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every text, and their bounds."""
    shingles, bounds = shingle_hashes(*word_hashes(texts), SHINGLE)
    parts = [np.unique(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]
    return np.concatenate([np.empty(0, np.uint64), *parts]), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


def _sketch(texts: pa.Array) -> list[pa.Array]:
    shingles, bounds = _sets(texts)
    n = np.diff(bounds)
    full = np.flatnonzero(n)
    low, high = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
    signatures = np.zeros((len(n), TREES), np.uint64)
    if len(full):
        at = bounds[full]
        low[full], high[full] = np.add.reduceat(shingles, at), np.add.reduceat((shingles ^ (shingles >> np.uint64(31))) * _FACTORS[0], at)
        for i, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat((shingles * factor) >> np.uint64(32), at)
            value = (least * _FACTORS[0]) >> np.uint64(64 - BITS)
            tree = i // LONGEST_PREFIX
            signatures[full, tree] = (signatures[full, tree] << np.uint64(BITS)) | value
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * TREES, pa.int32()), pa.array(signatures.ravel().view(np.int64)))
    return [pa.array(n), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), lists]


def _sketch_column(text: Column) -> Column:
    names = ["n", "low", "high", "signatures"]

    @F.arrow_udf("n long, low long, high long, signatures array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [pa.StructArray.from_arrays(_sketch(part), names) for part in slices(batch)]
            yield pa.concat_arrays(parts or [pa.StructArray.from_arrays(_sketch(batch), names)])

    return sketch(text)


def _set_column(text: Column) -> Column:
    """The shingle set as sorted 32-bit values: enough to compare two texts, whose sets are far below 2^32."""

    @F.arrow_udf("binary")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for part in slices(batch):
                shingles, bounds = _sets(part)
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                out += [short[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.array(out, pa.binary())

    return sets(text)


def _compare(ids: np.ndarray, parts: np.ndarray, earlier: np.ndarray, sets: list[np.ndarray], similarity: float) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Links that join all texts which similar pairs connect, fewer than there are texts; each text's number of similar
    texts; and the number of similar pairs by similarity in percent. Pairs that share one of the ``earlier`` prefixes
    are left to that prefix. Where texts of two parts meet, those of the same part are left to the part's own piece of
    work."""
    sizes = np.array([len(s) for s in sets])
    if len(ids) == 2:
        common = 0 if (earlier[0] == earlier[1]).any() else len(np.intersect1d(*sets))
        alike = common > 0 and common >= similarity * (sizes.sum() - common)
        percents = np.zeros(101, np.int64)
        if alike:
            percents[int(100 * common / (sizes.sum() - common))] = 1
        return [(ids[0], ids[1])] if alike else [], np.full(2, int(alike)), percents
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    held_by = np.bincount(code)
    # Shingles that many texts hold are compared as bits, the others through the list of their holders.
    common_ones = held_by > max(64, len(ids) // 10)
    column = np.cumsum(common_ones) - 1
    wide = common_ones[code]
    bits = np.zeros((len(ids), -(-int(common_ones.sum()) // 64) * 64), bool)
    bits[owner[wide], column[code[wide]]] = True
    bits = np.packbits(bits, axis=1).view(np.uint64)
    owner, code = owner[~wide], code[~wide]
    ends = np.cumsum(np.bincount(owner, minlength=len(ids)))
    holders = owner[np.argsort(code, kind="stable")]
    begin = np.concatenate([[0], np.cumsum(np.where(common_ones, 0, held_by))])
    two_parts = parts.min() != parts.max()
    group, links, similar, percents = np.arange(len(ids)), [], np.zeros(len(ids), np.int64), np.zeros(101, np.int64)
    for i in range(len(ids) - 1):
        new = ~(earlier[i + 1 :] == earlier[i]).any(axis=1)
        if two_parts:
            new &= parts[i + 1 :] != parts[i]
        others = np.flatnonzero(new) + i + 1
        if not len(others):
            continue
        held = code[ends[i - 1] if i else 0 : ends[i]]
        n = begin[held + 1] - begin[held]
        common = np.bincount(holders[np.arange(n.sum()) + np.repeat(begin[held] - np.cumsum(n) + n, n)], minlength=len(ids))[others]
        if bits.shape[1]:
            common += np.bitwise_count(bits[others] & bits[i]).sum(axis=1, dtype=np.int64)
        together = sizes[others] + sizes[i] - common
        alike = common >= similarity * together
        found = others[alike]
        percents += np.bincount(100 * common[alike] // together[alike], minlength=101)
        similar[i] += len(found)
        similar[found] += 1
        for j in found[np.unique(group[found], return_index=True)[1]]:
            if group[j] != group[i]:
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return links, similar, percents


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """For every row: its id (long), ``class_id`` (the smallest id of all texts that links connect it with),
    ``n_links`` (other shingle sets that are similar to its own) and ``n_copies`` (rows with the same shingle set). Ids should be unique and not null; a row without id gets its copies' class, if any.
    """
    spark = docs.sparkSession
    root = scratch_path(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts.select("id", _sketch_column(F.col("text")).alias("s")).select("id", "s.*").write.parquet(f"{root}/sketches")
    sketches = spark.read.parquet(f"{root}/sketches")
    nodes = sketches.where("n > 0").groupBy("low", "high", "n").agg(F.min("id").alias("node"), F.count("*").alias("n_copies"))
    # Copies have equal signatures, so the one whose id names the node stands for all.
    named = sketches.join(nodes.select(F.col("node").alias("id")).where("id is not null").distinct(), "id", "left_semi").where("n > 0")
    named.select("id", "signatures").write.parquet(f"{root}/named")
    named = spark.read.parquet(f"{root}/named")
    found: dict[int, int] = {}
    for depth in range(LONGEST_PREFIX, 0, -1):
        _compare_at(named, texts, depth, similarity, f"{root}/{depth}")
        for row in spark.read.parquet(f"{root}/{depth}/links").where("a is null").groupBy("b").agg(F.sum("similar").alias("n")).collect():  # by percent
            found[row.b] = found.get(row.b, 0) + row.n
        if caught(similarity, depth) >= RECALL or estimated_recall(found, depth) >= RECALL:
            break
    pairs = spark.read.parquet(*[f"{root}/{d}/links" for d in range(depth, LONGEST_PREFIX + 1)]).where("a is not null")
    degree = pairs.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("similar").alias("n_links"))
    joined = components(pairs.where("b is not null").select("a", "b"))
    classes = nodes.join(joined.withColumnRenamed("id", "node"), "node", "left").join(degree, "node", "left")
    classes = classes.select("low", "high", "n", F.coalesce("component", "node").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    classes.write.parquet(f"{root}/classes")
    classes, rows, key = spark.read.parquet(f"{root}/classes"), sketches.select("id", "low", "high", "n"), ["low", "high", "n"]
    # Texts that make up a thousandth of all rows or more are at most a thousand; their copies stay where they are.
    many = F.col("n_copies") * 1000 >= sketches.count()
    hot = F.broadcast(classes.where(many))
    every = rows.join(hot, key).unionByName(rows.where("n > 0").join(hot, key, "left_anti").join(classes.where(~many), key))
    wordless = rows.where("n = 0").select("*", F.col("id").alias("class_id"), F.lit(0).alias("n_links"), F.lit(1).alias("n_copies"))
    return every.unionByName(wordless).select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), "n_links", "n_copies")


def _compare_at(named: DataFrame, texts: DataFrame, depth: int, similarity: float, path: str) -> None:
    """Compare all texts that share a prefix of ``depth`` values in some tree and no longer one in any. Writes to
    ``path/links`` rows (a, b, null) for links, (a, null, n) for texts with n similar ones and (null, p, n) for n pairs
    that are p percent alike."""
    spark = named.sparkSession
    cut = BITS * (LONGEST_PREFIX - depth)
    entries = named.select("id", "signatures", F.posexplode("signatures").alias("tree", "signature"))
    entries = entries.select("id", "signatures", "tree", F.shiftright("signature", cut).alias("prefix"), F.shiftright("signature", max(0, cut - BITS)).alias("longer"))
    crowd = entries.groupBy("tree", "prefix").agg(F.count("*").alias("size"), (F.min("longer") < F.max("longer")).alias("forks")).where("size > 1")
    crowd = (crowd.where("forks") if cut else crowd).drop("forks")
    # A prefix with many texts is dealt into parts; each pair of parts is one piece of work.
    parts = F.ceil(F.col("size") / COMPARED).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    met = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    dealt = entries.drop("longer").join(crowd, ["tree", "prefix"]).select("id", "signatures", "tree", "prefix", own.alias("part"), F.explode(met).alias("pair"))
    dealt.select("*", "pair.*").drop("pair").write.parquet(f"{path}/entries")
    work = spark.read.parquet(f"{path}/entries")
    wanted = texts.join(work.select("id").distinct(), "id", "left_semi").select("id", _set_column(F.col("text")).alias("shingles"))
    place = ["tree", "prefix", "a", "b"]
    work = work.join(wanted, "id").repartition(*place).sortWithinPartitions(*place)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, out, percents = None, [], [], np.zeros(101, np.int64)

        def close() -> None:
            ids, parts, signatures = (np.concatenate([h[k] for h in held]) for k in range(3))
            ids, rows = np.unique(ids, return_index=True)  # a repeated row is one text
            if len(ids) > 1:
                sets, signatures = [s for h in held for s in h[3]], signatures[rows]
                earlier = signatures[:, : key[0]] >> cut
                if cut:
                    earlier = np.hstack([earlier, signatures >> (cut - BITS)])
                links, similar, by_percent = _compare(ids, parts[rows], earlier, [sets[i] for i in rows], similarity)
                percents[:] += by_percent
                out.extend((int(a), int(b), None) for a, b in links)
                out.extend((int(i), None, int(n)) for i, n in zip(ids, similar) if n)

        def written() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in range(3)], ["a", "b", "similar"])
            out.clear()
            return rows

        for batch in batches:
            tree, prefix, a, b, ids, parts = (batch.column(k).to_numpy() for k in range(6))
            signatures = batch.column(6).flatten().to_numpy().reshape(-1, TREES)
            new = np.flatnonzero(np.any([np.diff(x) != 0 for x in (tree, prefix, a, b)], axis=0)) + 1
            for i, j in zip([0, *new], [*new, len(ids)]):
                if i == j:
                    continue
                if (tree[i], prefix[i], a[i], b[i]) != key:
                    if held:
                        close()
                    key, held = (tree[i], prefix[i], a[i], b[i]), []
                sets = [np.frombuffer(s.as_py(), np.uint32) for s in batch.column(7).slice(i, j - i)]
                held.append((ids[i:j].copy(), parts[i:j].copy(), signatures[i:j].copy(), sets))
            yield written()
        if held:
            close()
        out.extend((None, int(p), int(percents[p])) for p in np.flatnonzero(percents))
        yield written()

    work.select(*place, "id", "part", "signatures", "shingles").mapInArrow(compare, "a long, b long, similar long").write.parquet(f"{path}/links")
