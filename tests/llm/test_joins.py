"""Operators on many rows at once, against brute force. All texts, vectors and chats are made up."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import chat_repair, decontaminate, near_duplicates, nearest
from footfall.llm.components import components

WORDS = [f"w{i}" for i in range(400)]


def text(n, seed):
    return " ".join(random.Random(seed).choice(WORDS) for _ in range(n))


def edited(original, changes, seed):
    words, draw = original.split(), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"e{draw.random()}"
    return " ".join(words)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")


def test_components(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (103, 101), (7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {100: 100, 101: 100, 103: 100}
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def shingles(t):
    w = re.findall(r"\w+", (t or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("compared", [4096, 20])
def test_near_duplicate_classes(spark, monkeypatch, compared):
    monkeypatch.setattr(near_duplicates, "COMPARED", compared)  # also where a prefix is divided into parts
    base = text(150, 1)
    texts = [edited(base, i % 6, i) for i in range(60)] + [base] * 30 + [text(80, i) for i in range(100, 140)]
    texts += [texts[100] + " tail", "short one", "Short, one!", "short two", "", None, "", "x " * 9000, "x " * 9000]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    sets = [shingles(t) for t in texts]
    similar = defaultdict(set)
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
            if sets[i] != sets[j]:
                similar[i].add(frozenset(sets[j]))
                similar[j].add(frozenset(sets[i]))
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: root(i) for i in range(len(texts))} and len(rows) == len(texts)
    assert {r.doc_id: r.n_links for r in rows} == {i: len(similar[i]) for i in range(len(texts))}


def test_forest_shortens_prefixes_until_few_pairs_are_missing():
    alike, border = {97: 5000}, {80: 5000}
    assert near_duplicates.estimated_recall(alike, 5) > near_duplicates.RECALL > near_duplicates.estimated_recall(border, 5)
    assert near_duplicates.estimated_recall(border, 3) > near_duplicates.RECALL
    assert near_duplicates.estimated_recall({}, 3) == 0


def test_near_duplicates_of_nothing_and_of_rows_without_id(spark):
    docs = documents(spark, ["a b c d e f"] * 3).withColumn("doc_id", F.when(F.col("doc_id") < 2, F.col("doc_id")))
    assert sorted(map(str, (r.class_id for r in near_duplicates.near_duplicates(docs).collect()))) == ["0", "0", "0"]
    assert near_duplicates.near_duplicates(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_benchmark_passages(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)  # small: several passes over the corpus
    items = [text(30, 1), text(12, 2), "w1 w2 w3", "", None, text(30, 1)]
    passage = items[0].split()
    texts = ["a " + " ".join(passage[3:16]).upper() + "! b", " ".join(passage[:9]), "w1 w2 w3 w1 w2 w3", items[1], text(5000, 9) + " " + items[0], "", None, "w1 w2", "w3"]
    near = passage[5:15]
    near[4:5] = []
    texts.append("before it " + " ".join(near) + " and after")
    item_frame = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = {r.doc_id: r for r in decontaminate.find_items(documents(spark, texts), item_frame).collect()}
    assert len(rows) == len(texts)
    split = lambda t: re.findall(r"\w+", (t or "").lower())
    for i, t in enumerate(texts):
        w, hit = split(t), defaultdict(set)
        for k, item in enumerate(map(split, items)):
            size = min(10, len(item))
            windows = {tuple(item[a : a + size]) for a in range(len(item) - size + 1)} if item else set()
            for a in range(len(w) - size + 1):
                if tuple(w[a : a + size]) in windows:
                    hit[str(k)] |= set(range(a, a + size))
        got = defaultdict(set)
        for m in rows[i].matches:
            if m.exact:
                got[m.item] |= set(range(m["first"], m["last"] + 1))
        assert rows[i].n_words == len(w) and got == hit
    assert any(not m.exact for m in rows[len(texts) - 1].matches), "a passage that lacks one word is a near match"
    assert decontaminate.find_items(documents(spark, texts), item_frame.limit(0)).where(F.size("matches") > 0).isEmpty()
    assert decontaminate.find_items(documents(spark, texts).limit(0), item_frame).isEmpty()


@pytest.mark.parametrize("cells", [64, 900])
def test_nearest_equals_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(nearest, "TILE", 16)
    monkeypatch.setattr(nearest, "LEAST_CELLS", cells)  # 900: the queries too are cut into parts
    rng = np.random.default_rng(0)
    vectors = [rng.normal(size=8).round(1).tolist() for _ in range(150)] + [[1.0] * 8] * 40  # with many ties
    odd = [None, [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [], [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows + rows[:10], "vec_id long, embedding array<double>").repartition(5)
    got = defaultdict(list)
    for r in nearest.nearest(frame, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    x = np.array(vectors)
    assert set(got) == set(range(0, len(vectors), 10))
    for q, found in got.items():
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(len(x)), d)) if i != q][:5]
        assert [i for i, _ in found] == want and np.allclose([s for _, s in found], d[want], rtol=1e-12)
    assert nearest.nearest(frame.limit(0), F.lit(True)).isEmpty()


def cheapest(roles):
    """Lowest repair cost by trying every role and treatment of every turn."""
    best = {0: 0.0}
    for role in roles:
        after = {}
        for (a, cost), b, action, extra in itertools.product(best.items(), (1, 2, 3), ("append", "merge"), (0, 1, 2, 3)):
            if action == "merge":
                legal = a == b and not extra
            else:
                legal = b in chat_repair.FOLLOWS[a] if not extra else extra in chat_repair.FOLLOWS[a] and b in chat_repair.FOLLOWS[extra]
            if legal:
                named = chat_repair.ROLES.index(role) + 1 if role in chat_repair.ROLES else 0
                cost_here = cost + (chat_repair.MERGE if action == "merge" else 0) + (chat_repair.INSERT if extra else 0)
                cost_here += 0 if named == b else chat_repair.RELABEL if named else chat_repair.NAME_UNKNOWN
                after[b] = min(after.get(b, np.inf), cost_here)
        best = after
    return min(c + chat_repair.ENDINGS[s][0] for s, c in best.items())


@pytest.mark.parametrize("stretch", [1000, 3])
def test_chats_become_legal_at_the_lowest_cost(spark, monkeypatch, stretch):
    monkeypatch.setattr(chat_repair, "STRETCH_TURNS", stretch)  # 3: conversations in many stretches
    draw = random.Random(4)
    turns = [(c, t, draw.choice(["user", "assistant", "system", None, "bot"]), draw.choice(["hi", None, "<|im_end|>"])) for c in range(50) for t in range(draw.randint(1, 10))]
    turns += turns[:3]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat_repair.repair_chats(frame).orderBy("place").collect()
    assert Counter((r.conv_id, r.turn, r.role) for r in rows) == Counter(t[:3] for t in turns)
    chats = defaultdict(list)
    for r in rows:
        chats[r.conv_id].append(r)
    for chat in chats.values():
        whole, state = "".join(r.rendered for r in chat), 0
        for role in re.findall(r"<\|im_start\|>(\w+)\n", whole):
            assert chat_repair.ROLES.index(role) + 1 in chat_repair.FOLLOWS[state]
            state = chat_repair.ROLES.index(role) + 1
        assert state == 3 and whole.count("<|im_start|>") == whole.count("<|im_end|>\n")
        last = chat_repair.ROLES.index(chat[-1].new_role) + 1
        assert sum(r.cost for r in chat) + chat_repair.ENDINGS[last][0] == pytest.approx(cheapest([r.role for r in chat]))
    assert chat_repair.repair_chats(frame.limit(0)).isEmpty()
