"""Phrase mining against a direct count of all word runs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from chatsieve.llm import phrases

SCHEMA = "lang string, text string"


def direct(rows, least, longest, top, covered=100):
    found = []
    for lang in {r[0] or "und" for r in rows}:
        counts = Counter()
        for own, text in rows:
            if (own or "und") == lang:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    counts.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
        total = sum(n for p, n in counts.items() if len(p) == 1)
        able = {p: n for p, n in counts.items() if len(p) > 1 and n >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
        rated = []
        for p, a in able.items():
            if not any(inside(p, q) and 100 * b >= covered * a for q, b in able.items()):
                score, cut = min((1000 * a * total // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        found += [(lang, i, p.decode(), -a, left, right, total, -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(rated)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(2)
    idioms = ["by And large", "in the long run of it", "é à 日本", "a a a", "x y z"]
    def text():
        return "".join((r.choice(idioms) if r.random() < 0.3 else f"W{int(r.paretovariate(0.7)) % 40}") + r.choice(["", " ", "  ", "\t", ". ", "\n"]).rjust(1)
                       for _ in range(r.randrange(60)))
    made = [(r.choice(["en", "fr", None, "und"]), text()) for _ in range(400)]
    return made + [("en", None), ("en", ""), ("xx", " .\n"), ("de", "one word"), ("en", "run on " * 20_000)]


def test_phrases_equal_the_definition(spark, rows):
    found = phrases.mine(spark.createDataFrame(rows, SCHEMA).repartition(5), least=8, top=60)
    assert sorted(tuple(r) for r in found.collect()) == direct(rows, 8, 5, 60)


def test_contained_phrases_at_another_share(spark, rows):
    found = phrases.mine(spark.createDataFrame(rows[:200], SCHEMA), least=5, longest=4, covered=60, top=500)
    assert sorted(tuple(r) for r in found.collect()) == direct(rows[:200], 5, 4, 500, covered=60)


@pytest.mark.parametrize("length", [1, 2, 4])
def test_trie_bursts_and_writes_sorted_subtrees(monkeypatch, length):
    monkeypatch.setattr(phrases, "LEAF_ENTRIES", 5)
    r = random.Random(1)
    trie, want, got = phrases.PhraseTrie(length), Counter(), Counter()
    for _ in range(50):
        some = [sum(1 + int(r.paretovariate(0.5)) % 300 << phrases.WORD_BITS * i for i in range(length)) for _ in range(80)]
        want.update(some)
        trie.add(np.array(some, trie.type))
        for run, counts in trie.take(300):
            assert sorted(run) == list(run)
            got.update(dict(zip(run.tolist(), counts.tolist())))
        assert trie.size <= 300 and isinstance(trie.root, list)
    for run, counts in trie.take(0):
        got.update(dict(zip(run.tolist(), counts.tolist())))
    assert got == want and not trie.size


def test_small_tries_give_the_same(spark, rows):
    """With room for few phrases and words, tasks write more runs, which merge."""
    df = spark.createDataFrame([(a or "", (t or "").encode()) for a, t in rows], "lang string, text binary").coalesce(2)
    count = lambda room: sorted(tuple(r) for r in phrases.count_phrases(df, 2, room=room).collect())
    assert count(20) == count(100_000)


@pytest.mark.parametrize("room", [50, 100_000])
def test_rare_pairs_are_told_apart_before_they_are_counted(spark, rows, room):
    """Every frequent pair is counted in full, and hardly any rare one is sent."""
    rare = [("en", " ".join(f"W{i % 40} W{i * j % 40}" for i in range(40))) for j in range(40)]
    df = spark.createDataFrame([(a or "", (t or "").encode()) for a, t in rows + rare], "lang string, text binary").repartition(3)
    words = phrases.count_phrases(df, 1).where("n >= 30 and prefix is not null").selectExpr("lang", "prefix phrase")
    whole = {tuple(r) for r in phrases.count_phrases(df, 2).where("prefix is not null").collect()}
    likely = phrases.likely_pairs(df, words, 30, room)
    found = {tuple(r) for r in phrases.count_phrases(df, 2, likely=likely).where("prefix is not null").collect()}
    frequent = {r for r in whole if r[3] >= 30}
    assert frequent <= found <= whole
    assert len(found) < len(frequent) + 5 < len(whole) / 2


def test_odd_rows(no_documents, odd_documents):
    assert phrases.mine(no_documents).count() == 0
    found = phrases.mine(odd_documents, least=4000).collect()
    assert {r.phrase: r.a for r in found} == {" ".join(["long"] * n): 5001 - n for n in (2, 3, 4, 5)}
