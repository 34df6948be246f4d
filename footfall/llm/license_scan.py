"""Find licences in texts with a positional index of rare licence words, in Spark expressions only.

The telling words of known licence texts and statements are listed with their offsets. Every text keeps the places of
such words. How many texts hold each word is counted over the whole input, and a licence is looked up by its rarest
words only: so many that a copy in which enough words agree must have one of them in place. Each gives a place where the
licence would begin. There the other words must agree too, and the key phrase, which no copy may lack, must stand inside.
So every place is found, and texts without the rare words cost next to nothing.

Words are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are folded. A null text is empty and has
no licence. Every input row gives one output row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.license_texts import TEXTS
from footfall.session import scratch_path

#: Phrases that name a licence wherever they stand: phrase and label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short statements that apply a licence: label, key phrase and wording, as words in small letters.
STATEMENTS = (
    ("apache-2.0", "apache license", "licensed under the apache license version 2 0"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("gpl-3.0", "general public license", "licensed under the gnu general public license version 3"),
    ("gpl", "general public license", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("bsd", "binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
)

#: Words too common in any English text to tell anything.
_COMMON = {"a", "and", "any", "are", "in", "into", "is", "it", "of", "or", "the", "this", "to", "under", "with", "without", "use", "copy", "person", "free", "v"}
_WORD = r"([0-9A-Za-z\x{80}-\x{10FFFF}]+)"
#: The share of a licence's telling words that must agree.
AGREEING = 0.6
#: All that is looked for, as words in small letters.
LICENCES = (*STATEMENTS, *((label, key, " ".join(re.findall("[0-9a-z]+", text.lower()))) for label, key, text in TEXTS))


def _postings(statement: str) -> list[tuple[str, int]]:
    return [(word, i) for i, word in enumerate(statement.split(" ")) if word not in _COMMON]


_VOCABULARY = sorted({w for _, _, text in LICENCES for w, _ in _postings(text)} | {w for phrase in (*PHRASES, *(key for _, key, _ in LICENCES)) for w in phrase.split(" ")})


def _enough(n: int) -> int:
    """The least number of n words that is the share asked for."""
    return next(k for k in range(1, n + 1) if k / n >= AGREEING)


def rarest(text: str, frequency: dict[str, int]) -> set[str]:
    """The words by which a licence is looked up. Without them, fewer words are left than must agree."""
    postings = sorted(_postings(text), key=lambda p: (frequency.get(p[0], 0), p[0]))
    return {word for word, _ in postings[: len(postings) - _enough(len(postings)) + 1]}


# The expressions below are SQL text: word lists and licences would take thousands of calls to build one by one.
def _listed(words: Iterable[str]) -> str:
    return ", ".join(f"'{word}'" for word in sorted(words))


def _places(phrase: str) -> str:
    """First word of every place where the phrase's words stand one after another. All of them are in ``hits``, so they
    are neighbours there too."""
    first, *others = phrase.split(" ")
    following = "".join(f" and get(hits, i + {k}).word = '{word}' and get(hits, i + {k}).at = h.at + {k}" for k, word in enumerate(others, 1))
    return f"transform(filter(hits, (h, i) -> h.word = '{first}'{following}), h -> h.at)"


def _starts(text: str, words: set[str]) -> str:
    """Where the licence would begin, for each hit of the given words and each offset of the word in the licence."""
    offsets: dict[str, list[str]] = {}
    for word, i in _postings(text):
        if word in words:
            offsets.setdefault(word, []).append(str(i))
    table = ", ".join(f"'{word}', array({', '.join(at)})" for word, at in offsets.items())
    return f"flatten(transform(filter(hits, h -> h.word in ({_listed(offsets)})), h -> transform(map({table})[h.word], o -> h.at - o)))"


def _licence(label: str, key: str, text: str, frequency: dict[str, int]) -> str:
    """array<struct<label, first, agreement>> of all places of a licence, or null."""
    postings, length = _postings(text), len(text.split(" "))
    n, enough, looked_up = len(postings), _enough(len(postings)), rarest(text, frequency)
    around_key = f"flatten(transform({_places(key)}, place -> sequence(place - {length - 1}, place)))"
    allowed = f"array_intersect({_starts(text, looked_up)}, {around_key})"
    words = _starts(text, {word for word, _ in postings})
    # An even number is the vote of a word for the place of half that number; the odd one after it says that a rare word
    # and the key phrase allow the place. Sorted, they lie side by side, so the time is in proportion to the text.
    votes = f"sort_array(concat(transform({words}, start -> start * 2), transform({allowed}, start -> start * 2 + 1)))"
    near = f"slice(v, i + 1, {n + 1})"
    begins = f"get(v, i) = get(v, i + {enough - 1}) and coalesce(get(v, i - 1) <> get(v, i), true) and array_contains({near}, get(v, i) + 1)"
    place = f"struct('{label}' as label, shiftright(get(v, i), 1) as first, size(filter({near}, vote -> vote = get(v, i))) / {n} as agreement)"
    found = f"if(size(v) > {enough}, transform(filter(sequence(0, size(v) - {enough}), i -> {begins}), i -> {place}), null)"
    return f"if(exists(hits, h -> h.word in ({_listed(looked_up)})) and size({_places(key)}) > 0, transform(array({votes}), v -> {found})[0], null)"


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id and: ``n_words``; ``phrases``, the places of each of ``PHRASES`` as map<label, array<int>>;
    ``statements``, array<struct<label, first, agreement>> of the licences found."""
    words = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(_WORD)).alias("words"))
    # Some letters beyond ASCII have small forms in ASCII; their length in bytes gives them away.
    telling = f"filter(transform(words, (w, i) -> struct(lower(w) as word, i as at, octet_length(w) as size)), h -> h.word in ({_listed(_VOCABULARY)}) and octet_length(h.word) = h.size)"
    hits = F.expr(f"transform({telling}, h -> struct(h.word, h.at))")
    path = scratch_path(docs.sparkSession, "licence-words")
    words.select("id", F.size("words").cast("long").alias("n_words"), hits.alias("hits")).write.parquet(path)
    index = docs.sparkSession.read.parquet(path)

    held = index.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    frequency = {r.word: r.n for r in held.collect()}  # at most the licences' own words

    phrases = F.create_map(*[x for phrase, label in PHRASES.items() for x in (F.lit(label), F.expr(_places(phrase)))])
    found = F.expr(f"flatten(filter(array({', '.join(_licence(*licence, frequency) for licence in LICENCES)}), places -> places is not null))")
    return index.select(F.col("id").alias(id_col), "n_words", phrases.alias("phrases"), found.alias("statements"))
