"""Find personal data in texts: by form, and by the words that it usually stands between.

Mail addresses, network addresses, payment cards and phone numbers with a country code are known by their form. They
seed a search for identifiers of other forms: the two words before a seed and the words on both its sides are patterns, and
so are those around every other run with a digit or an ``@``. A pattern is trusted as far as the distinct values seen
in it are known identifiers of one kind; a value is trusted if trusted patterns hold it. Both are scored in turn over the
graph of patterns and values, so that values found in one round can support patterns in the next.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import slices
from footfall.session import scratch_path

KINDS = ["email", "ip", "card", "phone"]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
# A match never begins inside a run of digits, so trying only at its start spares long runs.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_MARKED = re.compile(r"[0-9@]\S*")
_SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„’…¿¡"

#: A value of no known form is an identifier only with so many digits, or with an ``@`` inside.
LEAST_DIGITS = 5


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every identifier with a known form, in order; kinds as in ``KINDS``."""
    out, free = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = free + len(text[free : m.start()].rstrip(_LOCAL))
        if start < m.start():
            out.append((start, 0, m.end()))
        free = m.end() if start < m.start() else m.start() + 1
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) >= 14 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def mentions(text: str) -> list[tuple[int, int, int, str, list[str], bool]]:
    """Known identifiers and every other run with a digit or ``@``: start, kind (-1: unknown), end, value, its two
    patterns, and whether it may be an identifier."""
    known = known_forms(text)
    bounds = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    starts = [a for a, _ in bounds]
    out, taken, i = [(a, kind, b) for a, kind, b in known], sorted((a, b) for a, _, b in known), 0
    for m in _MARKED.finditer(text):
        a, b = bounds[bisect_right(starts, m.start()) - 1]
        while i < len(taken) and taken[i][1] <= a:
            i += 1
        if i == len(taken) or taken[i][0] >= b:
            value = text[a:b]
            a, b = b - len(value.lstrip(_SIGNS)), a + len(value.rstrip(_SIGNS))
            if a < b:
                out.append((a, -1, b))

    def word(k: int) -> str:
        return text[slice(*bounds[k])].strip(_SIGNS).lower() if 0 <= k < len(bounds) else ""

    found = []
    for a, kind, b in out:
        first, last = bisect_right(starts, a) - 1, bisect_right(starts, b - 1) - 1
        value = text[a:b].lower()
        fit = sum("0" <= c <= "9" for c in value) >= LEAST_DIGITS or "@" in value
        found.append((a, kind, b, value, [f"{word(first - 2)} {word(first - 1)} _", f"{word(first - 1)} _ {word(last + 1)}"], fit))
    return found


_MENTION = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string())), ("fit", pa.bool_())])


def _mentions(docs: DataFrame) -> DataFrame:
    """The mentions of every row; rows without any digit or ``@`` are not looked at further."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in _MENTION]
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                marked = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_pylist()
                rows = [[dict(zip(names, m)) for m in mentions(texts[i].as_py())] if has else [] for i, has in enumerate(marked)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), pa.array(rows, pa.list_(_MENTION))], ["id", "mentions"])
                done += len(texts)

    kind = docs.schema[docs.columns[0]].dataType.simpleString()
    return docs.mapInArrow(scan, f"id {kind}, mentions array<struct<start:int,kind:int,end:int,value:string,patterns:array<string>,fit:boolean>>")


def trusted_patterns(seen: DataFrame, folder: str, rounds: int = 3, least_support: int = 3, least_trust: float = 0.8) -> DataFrame | None:
    """``pattern``, ``kind`` and ``trust`` of the patterns that mark identifiers of one kind, or None without any.

    ``seen``: value, kind (-1: unknown) and pattern of every mention. A pattern's trust is the summed trust of its
    distinct values over their number; known identifiers count 1. Tables are written to ``folder``, a new one.
    """
    spark = seen.sparkSession
    seen.groupBy("pattern", "value").agg(F.max("kind").alias("kind")).write.parquet(f"{folder}/graph")
    graph = spark.read.parquet(f"{folder}/graph")
    known = F.array(*[F.struct(F.lit(k).alias("kind"), F.count_if(F.col("kind") == k).alias("known")) for k in range(len(KINDS))])
    counts = graph.groupBy("pattern").agg(F.count("*").alias("values"), known.alias("kinds")).where(F.col("values") >= least_support)
    counts.select("pattern", "values", F.inline("kinds")).write.parquet(f"{folder}/counts")
    counts, unknown = spark.read.parquet(f"{folder}/counts"), graph.where("kind < 0").select("pattern", "value")
    support = counts.withColumn("trust", F.col("known").cast("double")).withColumn("held", F.col("known"))
    for n in range(rounds):
        good = support.where(F.col("held") >= least_support).select("pattern", "kind", (F.col("trust") / F.col("values")).alias("trust"))
        good.where(F.col("trust") >= least_trust).write.parquet(f"{folder}/patterns-{n}")
        good = spark.read.parquet(f"{folder}/patterns-{n}")
        if good.isEmpty():
            return None
        if n + 1 < rounds:
            # A value is doubtful only if each of its trusted patterns errs.
            doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-3)))))
            values = unknown.join(good, "pattern").groupBy("value", "kind").agg((1 - doubt).alias("trust"))
            more = unknown.join(values, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("more"), F.count("*").alias("n"))
            support = counts.join(more, ["pattern", "kind"], "left").select("pattern", "kind", "values", (F.col("known") + F.coalesce("more", F.lit(0.0))).alias("trust"), (F.col("known") + F.coalesce("n", F.lit(0))).alias("held"))
    return good


def _spans(mentions: Column) -> Column:
    return F.transform(mentions, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3, least_support: int = 3, least_trust: float = 0.8) -> DataFrame:
    """One row per input row: its id, and as arrays of struct<start int, kind int, end int> in order the identifiers
    with a known form (``known``) and those that trusted patterns add (``learned``).

    Places are code points from 0, ``end`` excluded; kinds are places in ``KINDS``. A learned one overlaps no known one. Null and
    empty texts have none. Repeated and null ids are kept apart.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "personal-data")
    found = _mentions(docs.select(id_col, text_col)).withColumn("row", F.monotonically_increasing_id())
    found.write.parquet(f"{folder}/mentions")
    found = spark.read.parquet(f"{folder}/mentions")
    each = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    patterns = trusted_patterns(each.select("value", "kind", F.explode("patterns").alias("pattern")), folder, rounds, least_support, least_trust)
    known = F.array_sort(_spans(F.filter("mentions", lambda m: m["kind"] >= 0)))
    if patterns is None:
        return found.select(F.col("id").alias(id_col), known.alias("known"), F.filter(known, lambda _: F.lit(False)).alias("learned"))
    unknown = each.where("kind < 0 and fit").select("row", "start", "end", F.explode("patterns").alias("pattern"))
    best = F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind")
    learned = unknown.join(patterns, "pattern").groupBy("row", "start", "end").agg(best)
    learned = learned.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("learned"))
    none = F.filter(known, lambda _: F.lit(False))
    return found.join(learned, "row", "left").select(F.col("id").alias(id_col), known.alias("known"), F.coalesce("learned", none).alias("learned"))
