"""Collocations against counting every phrase; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from strideline.llm import collocations as phrases
from strideline.llm.phrase_trie import build_trie

DOC = "doc_id long, lang string, text string, word string, n string, phrase string"


def expected(rows, top, least):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = set()
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        covered = {p for q, b in found.items() if len(q) == 3 for p in (q[:2], q[1:]) if 100 * b >= 50 * found[p]}
        scored = []
        for p, a in found.items():
            score, cut = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), c[p[:cut]], c[p[cut:]]))
        out |= {(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


def made_up_texts():
    rng = random.Random(8)
    words = ["the", "The", "of", "new", "york", "city", "É", "é", "a b", "x", "don't", "…"]
    texts = [(rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    return texts + [("en", None), ("en", ""), (None, " . \n"), ("fr", "x " * 3000), ("de", "new york city. " * 12)] + [texts[0]] * 12


def test_collocations_equal_counting_all_phrases(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, *r, "a", "b", "c") for i, r in enumerate(rows)], DOC).repartition(3)
    assert {tuple(r) for r in phrases.collocations(docs, per_language=40).collect()} == expected(rows, 40, 10)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_small_tries_and_a_joined_lexicon_give_the_same(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, *r, "a", "b", "c") for i, r in enumerate(rows)], DOC).repartition(3)
    found = phrases.collocations(docs, min_count=4, max_lexicon=3, max_phrases=50)
    assert {tuple(r) for r in found.collect()} == expected(rows, 2000, 4)


def test_more_phrases_take_no_more_passes_over_the_texts(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, *r, "a", "b", "c") for i, r in enumerate(rows)], DOC).repartition(3)
    passes, run = [], type(docs).mapInPandas
    monkeypatch.setattr(type(docs), "mapInPandas", lambda self, *args, **more: passes.append(1) or run(self, *args, **more))
    taken = []
    for max_phrases in (2, 10_000):
        passes.clear()
        found = phrases.collocations(docs, max_words=3, min_count=4, max_phrases=max_phrases)
        taken.append(len(passes))
        assert {tuple(r) for r in found.collect()} == expected(rows, 2000, 4)
    assert taken[0] == taken[1]


def test_long_phrases_are_counted_in_several_integers():
    rng = np.random.default_rng(3)
    codes = rng.integers(1, 4, 500).astype(np.int32) << 20
    keys = phrases._packed(codes, np.arange(497), 4, 23)
    assert len(keys) == 2
    assert sorted(phrases._tally(keys)["n"]) == sorted(Counter(tuple(codes[i : i + 4].tolist()) for i in range(497)).values())


def test_the_trie_reaches_each_phrase_as_often_as_it_occurs():
    rng = np.random.default_rng(5)
    text = rng.integers(0, 300, 4000).astype(np.int32) ** 2
    known = np.unique(np.concatenate([np.stack([text[:-2], text[1:-1], text[2:]], 1)[::3], np.stack([text, 0 * text, 0 * text], 1)]), axis=0)
    known = known[(known[:, 0] > 0) & ((known[:, 1] > 0) | (known[:, 2] == 0))]
    trie, ends = build_trie(known)
    reached = Counter(int(s) for _, states in trie.walk(text, 3) for s in states)
    counts = Counter(tuple(text[i : i + k].tolist()) for k in (1, 2, 3) for i in range(len(text) - k + 1))
    assert len(set(ends.tolist())) == len(known)
    assert all(reached[int(e)] == counts[tuple(w for w in row.tolist() if w)] for row, e in zip(known, ends))
