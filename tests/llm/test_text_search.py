"""Ranked search, personal data and spelling variants, against brute force. All texts and identifiers are made up."""

import math
import random
import re
from collections import Counter

import pytest

from footfall.llm import lexical_search, personal_data, spelling_variants

SMALL = {i: i + 32 for i in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(SMALL))


def ranked(docs, items, k):
    held = [(i, Counter(words(t))) for i, t in docs if words(t)]
    total = sum(sum(c.values()) for _, c in held)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c in held:
            m = 10 + 90 * sum(c.values()) * len(held) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * sum(t in d for _, d in held) + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(words(text)) if t in c)
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


def test_ranked_search(spark, monkeypatch):
    draw = random.Random(3)
    text = lambda n: " ".join(f"w{int(draw.paretovariate(0.4)) % 900}" for _ in range(n))
    docs = [(i, text(draw.choice([1, 20, 60, 3000]))) for i in range(400)] + [(900 + i, "W7 same text w12, again") for i in range(90)]
    docs += [(-5, None), (7, ""), (None, "w7 w12"), (7, "w7 é w12 é"), (7, "w7 é w12 é")]
    items = [(f"q{i}", text(12)) for i in range(30)] + [("none", None), ("empty", "?!"), ("far", "unheard words"), (None, "w7 é"), ("q1", "w12 w12 w7")]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("doc_id", "text", "1 as score", "2 as item").repartition(3)
    got = lexical_search.search(docs_df, spark.createDataFrame(items, "item_id string, text string"), k=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == ranked(docs, items, 5)
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 1000)  # several passes
    again = lexical_search.search(docs_df, spark.createDataFrame(items, "item_id string, text string"), k=5)
    assert Counter(map(tuple, again.collect())) == ranked(docs, items, 5)


def test_ranked_search_of_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "a word")]))
    item = lambda df: df.selectExpr("doc_id as item_id", "text")
    for docs, items in ((none, one), (one, none), (none, none)):
        assert lexical_search.search(docs, item(items)).count() == 0


FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        odd, even = digits[-1::-2], digits[-2::-2]
        return 14 <= len(digits) <= 19 and (sum(odd) + sum(2 * d - 9 * (d > 4) for d in even)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_known_forms_match_their_patterns():
    draw = random.Random(5)
    parts = ["a@b.c", "@", ".", "_d", "1.2.3.4", "256", "007", "4242 4242 4242 4242", "4242424242424242", "-", " ", "+1 (017) 555-7713", "+", "x", "é", "5", "@x.y"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(12)))
        want = sorted((m.start(), i, m.end()) for i, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text) if valid(kind, m[0]))
        assert personal_data.known_forms(text) == want, text
    for part in ("a", "1", "a@", "1.", "+1", "1 "):  # long runs take no longer than their length
        personal_data.known_forms(part * 200_000)


def test_contexts_find_other_identifiers(spark):
    known = [(i, f"so call me at +1 (017) 555-{1000 + i} today") for i in range(12)]
    other = [(50, "then call me at 0171-555-123 today"), (51, "on page 12345 of the book"), (52, "call me at noon today"), (53, None), (54, ""), (None, "call me at 55512345 today"), (50, "a b")]
    rows = known + other
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as row", "0 as known")
    got = sorted(personal_data.find(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id, len(r.learned)))
    assert [r.doc_id for r in got] == [*range(12), 50, 50, 51, 52, 53, 54, None]
    assert all(len(r.known) == 1 and not r.learned for r in got[:12])
    assert {r.doc_id: [tuple(s) for s in r.learned] for r in got[12:] if r.learned} == {50: [(16, 3, 28)], None: [(11, 3, 19)]}
    assert personal_data.find(docs.limit(0)).count() == 0


def edits(a, b):
    """Whether exactly one character was inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("part", [1 << 16, 40])
def test_spelling_variants(spark, monkeypatch, part):
    monkeypatch.setattr(spelling_variants, "PART", part)  # also where groups are cut
    draw = random.Random(9)
    counts = {"".join(draw.choice("abé") for _ in range(draw.choice([5, 6, 7, 12]))): int(5 * draw.paretovariate(0.5)) for _ in range(500)} | {"x" * 3000: 900, "x" * 2999: 9}
    found = spelling_variants.variants(spark.createDataFrame([*counts.items(), (None, 3), ("", 3)], "word string, n long").selectExpr("*", "0 as form"))
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and edits(v, w)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_counted_words(spark):
    texts = ["Éclair éclair ECLAIR eclair, eclair's", "eclair×eclair", None, "", "short eclairs"]
    got = spelling_variants.count_words(spark.createDataFrame([(t,) for t in texts], "text string"), least_length=6, least_count=2)
    assert {tuple(r) for r in got.collect()} == {("eclair", 3)}
    assert spelling_variants.variants(got.limit(0)).count() == 0
