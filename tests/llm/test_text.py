"""Operators on single texts: language, tokens, quality, licences, domain scores. All texts are made up."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from footfall.llm import bpe, domain_score, language_id, license_scan, quality_rules, token_store, words

ODD = ["", None, " ", "x", "a  b\n\n c", "<|endoftext|>tail <|endoftext|>", "日本語 テスト", "é " * 3, "it's 'tis", "\x1c\x85　", "😀 ok", "a" * 30_000, "word " * 20_000, "x", "x"]
DOCS = "doc_id long, text string, lang string, score string, id long"


def frame(spark, texts, lang="en"):
    """Documents with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", 7) for i, t in enumerate(texts)], DOCS)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pieces_of(alphabet, n, seed=0):
    draw = random.Random(seed)
    return ["".join(draw.choice(alphabet) for _ in range(draw.randint(1, 12))) for _ in range(n)]


def test_words_match_the_pattern():
    texts = [*ODD, *pieces_of(["A", "b", "1", " ", "-", "é", "_", "\n", "Z9", "ß"], 500)]
    hashes, at = words.word_hashes(pa.array(texts, pa.string()))
    named = {}
    for text, a, b in zip(texts, at, at[1:]):
        low = (text or "").translate({c: c + 32 for c in range(65, 91)})
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        assert len(found) == b - a
        for word, h in zip(found, hashes[a:b]):
            assert named.setdefault(word, h) == h
    assert len(set(named.values())) == len(named)


def test_byte_bpe_equals_the_library(spark):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    texts = [*ODD, *pieces_of([" ", "\n", "a", "The", "1", "'s", ".", " ", "é", "<|endoftext|>", " ", "!"], 3000)]
    library = Tokenizer.from_file(path)
    rows = frame(spark, texts).select("doc_id", bpe.encode_column(F.col("text"), path).alias("ids"))
    rows = rows.select("doc_id", "ids", bpe.decode_column(F.col("ids"), path).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids and r.back == text


def test_decoding_broken_ids():
    path = vocabulary("byte_bpe_50k.json")
    tables = bpe.load(path)
    lone = int(tables.byte_ids[0xC3])  # first half of a two-byte character
    assert tables.decode(np.array([lone, 10**6, -1]), np.array([0, 1, 3])) == ["�", ""]


def test_token_store_round_trip(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_store, "CHUNK_IDS", 500)
    path = vocabulary("word_bpe_49k.json")
    texts = [*ODD, *pieces_of([" ", "a", "The", "1", "'s", ".", "É", "İ", "<|endoftext|>", "́", "re"], 2000)]
    token_store.write_ids(frame(spark, texts).repartition(5), str(tmp_path / "ids"), path, end_id=1)
    rows = token_store.read_ids(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    library, at = Tokenizer.from_file(path), 0
    for r, text in zip(rows, texts, strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(r.ids, "<u4").tolist() == want and (r.start, r.n_tokens) == (at, len(want))
        at += len(want)
    token_store.write_ids(frame(spark, texts).limit(0), str(tmp_path / "none"), path, end_id=1)
    assert token_store.read_ids(spark, str(tmp_path / "none")).isEmpty()


def test_bit_planes():
    for ids in ([], [0], [5, 0, 2**32 - 1], list(range(70_000))):
        assert token_store.unpack_blocks(token_store.pack_block(np.array(ids, "<u4"))).tolist() == ids


SYLLABLES = {"aa": ["ka", "ti", "mo", "ren"], "bb": ["sch", "ung", "ö", "ver"]}


def test_language_of_held_out_texts(spark):
    texts = {lang: [" ".join(pieces_of(parts, 25, seed)) for seed in range(60)] for lang, parts in SYLLABLES.items()}
    learned = frame(spark, texts["aa"][:40], "aa").union(frame(spark, texts["bb"][:40], "bb"))
    model = language_id.fit(learned)
    tried = [*texts["aa"][40:], *texts["bb"][40:], "qqxz wwqx " * 40, "12 \U0001F600 34", "\U00010437\U00010437", *ODD]
    rows = frame(spark, tried).select("doc_id", language_id.predict_column(F.col("text"), model).alias("p")).orderBy("doc_id").collect()
    assert [r.p.lang for r in rows[:40]] == ["aa"] * 20 + ["bb"] * 20 and all(r.p.accepted for r in rows[:40])
    assert not rows[40].p.accepted, "neither language"
    for r in rows:
        letters = any(c.isalpha() for c in tried[r.doc_id] or "")
        assert (r.p.lang == "und") != letters and 0 <= r.p.score <= 1
    assert language_id.fit(learned.limit(0)) is None


def test_quality_rules_learn_and_rate(spark):
    good = [" ".join(pieces_of(["ka", "ti", "mo", "re"], 40, i)) + "." for i in range(150)]
    bad = [f"{x.upper()}!! " * 40 for x in pieces_of(["ka", "ti"], 75)] + [f"{x} " * 60 for x in pieces_of(["mo", "re"], 75)]
    docs = frame(spark, [*good, *bad, *ODD])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 5] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality_rules.fit(docs, labels)
    stats = docs.select("doc_id", quality_rules.statistics_column(F.col("text")).alias("s"))
    score = {r.doc_id: r.p for r in stats.select("doc_id", model.score(F.col("s")).alias("p")).collect()}
    assert len(score) == docs.count() and all(0 <= p <= 1 for p in score.values())
    held_out = range(0, 300, 5)
    assert sum((score[i] >= 0.3) == (i < 150) for i in held_out) >= 0.95 * len(held_out)
    assert quality_rules.fit(docs.limit(0), labels).rules == []


def test_licences(spark):
    texts = ["Free. Licensed under the Apache License, Version 2.0 here", "CC-BY cc by", "ALL rights\nreserved", "apache license", "under the license of reserved rights", "allrights reserved", *ODD]
    rows = {r.doc_id: r for r in license_scan.scan(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert [(s.label, s["first"]) for s in rows[0].statements] == [("apache-2.0", 1)]
    assert rows[1].phrases["cc-by"] == [0, 2] and rows[2].phrases["reserved"] == [0]
    assert not any(rows[i].statements or any(rows[i].phrases.values()) for i in range(3, len(texts)))
    assert rows[6].n_words == 0 and license_scan.scan(frame(spark, texts).limit(0)).isEmpty()


def test_every_licence_statement_of_a_long_text(spark):
    parts = [words for _, _, words in license_scan.STATEMENTS] * 2
    want = sorted((label, len(" x ".join([*parts[:i], ""]).split())) for i, (label, _, _) in enumerate(license_scan.STATEMENTS * 2))
    row = license_scan.scan(frame(spark, [" x ".join(parts)])).first()
    assert sorted((s.label, s["first"]) for s in row.statements if s.agreement == 1) == want


def licences_by_definition(text):
    """Every place where enough telling words of a licence stand in place around its key phrase."""
    words, found = re.findall(r"[0-9a-z]+", (text or "").lower()), []
    for label, key, wording in license_scan.LICENCES:
        postings, length, key = license_scan._postings(wording), len(wording.split()), key.split()
        keys = [i for i in range(len(words)) if words[i : i + len(key)] == key]
        for start in range(-length, len(words)):
            agree = sum(0 <= start + i < len(words) and words[start + i] == word for word, i in postings)
            if agree / len(postings) >= license_scan.AGREEING and any(start <= k < start + length for k in keys):
                found.append((label, start, round(agree / len(postings), 9)))
    return sorted(found)


def test_licences_equal_their_definition(spark):
    """Whole, cut, mixed and damaged licence texts, often several to a text."""
    draw, texts = random.Random(8), []
    for k in range(60):
        parts = []
        for _, _, wording in draw.choices(license_scan.LICENCES, k=draw.randint(1, 4)):
            words = wording.split()
            words = words[: draw.randint(len(words) * 2 // 3, len(words))]
            share = draw.choice([0, 0.1, 0.3, 0.45])
            parts.append(" ".join("x" if draw.random() < share else w for w in words))
        texts.append(", ".join(parts).upper() if k % 2 else " x ".join(parts))
    texts += [" x ".join(wording for _, _, wording in license_scan.LICENCES * 2), *ODD]
    rows = {r.doc_id: r.statements for r in license_scan.scan(frame(spark, texts)).collect()}
    want = [licences_by_definition(t) for t in texts]
    assert sum(map(len, want)) > 100
    for i, expected in enumerate(want):
        assert sorted((s.label, s["first"], round(s.agreement, 9)) for s in rows[i]) == expected


def test_time_of_a_licence_scan_follows_the_text(spark):
    import time

    header = " ".join(license_scan.STATEMENTS[0][2].split()) + " x "
    times = []
    for n in (500, 500, 4000):
        began = time.monotonic()
        assert len(license_scan.scan(frame(spark, [header * n])).first().statements) == n
        times.append(time.monotonic() - began)
    assert times[2] < 8 * times[1]


def test_domain_score_prefers_the_target(spark):
    own = [" ".join(pieces_of(["ka", "ti"], 60, i)) for i in range(40)]
    other = [" ".join(pieces_of(["mo", "re"], 60, i)) for i in range(40)]
    docs = frame(spark, [*own, *other, *ODD])
    rows = domain_score.score(docs, domain_score.fit(docs, docs.where("doc_id < 30"))).orderBy("doc_id").collect()
    assert min(r.score for r in rows[30:40]) > max(r.score for r in rows[40:80])
    assert rows[80].score == rows[81].score == rows[80].n_words == 0
    nothing = docs.limit(0)
    assert domain_score.score(nothing, domain_score.fit(nothing, nothing)).isEmpty()


def test_domain_score_equals_its_definition(spark, monkeypatch):
    """Few words are sent to the tasks here, so most pairs are counted in buckets."""
    monkeypatch.setattr(domain_score, "COMMON", 3)
    monkeypatch.setattr(domain_score, "SENT", 4)
    draw = random.Random(3)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(40)], [1 / (i + 1) for i in range(40)], k=draw.randint(0, 30))) for _ in range(60)]
    texts += [texts[0], texts[0], None]
    docs = frame(spark, texts)
    models = domain_score.fit(docs, docs.where("doc_id % 3 = 0"))
    got = {r.doc_id: r for r in domain_score.score(docs, models).collect()}
    again = {r.doc_id: r for r in domain_score.score(docs.select("*"), models).collect()}  # not known to be the background
    assert got.keys() == again.keys() and all(math.isclose(got[i].score, again[i].score, abs_tol=1e-9) for i in got)
    split = [(t or "").split() for t in texts]
    kinds = len({w for t in split for w in t})
    losses = []
    for corpus in (split[::3], split):
        words = Counter(w for t in corpus for w in t)
        pairs = Counter(p for t in corpus for p in zip([None, *t], t))
        before = Counter(b for t in corpus for b, _ in zip([None, *t], t))

        def loss(b, w):
            return -math.log((pairs[b, w] + 50 * (words[w] + 1) / (words.total() + kinds)) / (before[b] + 50))

        losses.append([sum(loss(b, w) for b, w in zip([None, *t], t)) / max(1, len(t)) for t in split])
    for i, (target, background) in enumerate(zip(*losses)):
        assert math.isclose(got[i].score, background - target, abs_tol=1e-9) and math.isclose(got[i].target_loss, target, abs_tol=1e-9)
