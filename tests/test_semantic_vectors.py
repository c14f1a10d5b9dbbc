"""Texts are counted and embedded where they are."""

from __future__ import annotations

from collections import Counter

from chatsieve.operators import corpus as C
from chatsieve.plans import semantic


def test_words_are_counted_inside_the_row(spark):
    texts = ["b a b  a c ", "", "  ", "x", "a a a", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = C.word_postings(docs, ["id"])
    want = {(i, w, n) for i, t in enumerate(texts) if t and t.strip() for w, n in Counter(t.rstrip(" ").split(" ")).items()}
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_message_vectors_are_not_stored(spark, monkeypatch):
    stored, store = [], C.materialize
    monkeypatch.setattr(C, "materialize", lambda df: stored.append(set(df.columns)) or store(df))
    messages = spark.createDataFrame([("u", str(i), f"win cash now {i}") for i in range(20)],
                                     "user_id string, msg_id string, text string")
    seeds = spark.createDataFrame([(1, "A", "win now"), (2, "B", "cash")], "seed_id long, label string, text string")
    vectors = spark.createDataFrame([("win", [1.0, 0.0]), ("cash", [0.0, 1.0])], "word string, vec array<double>")
    rows = semantic.match_semantic(messages, seeds, vectors).result.collect()
    assert [(round(r.score_1, 6), r.label_1) for r in rows] == [(0.707107, "A")] * 20
    assert not [c for c in stored if {"doc_id", "unit"} <= c]


def test_listed_pairs_equal_joined_ones(spark, monkeypatch):
    """Pairs that carry their message's columns against pairs joined to the messages."""
    messages = spark.createDataFrame([("u", str(i), f"win cash {'now ' * (i % 3)}{i % 7}") for i in range(40)] * 2,
                                     "user_id string, msg_id string, text string")
    seeds = spark.createDataFrame([(i, "AB"[i % 2], ["win now", "cash 3", "now 5 5"][i % 3]) for i in range(9)],
                                  "seed_id long, label string, text string")
    vectors = spark.createDataFrame([("win", [1.0, 0.0]), ("cash", [0.0, 1.0]), ("5", [1.0, 1.0])], "word string, vec array<double>")
    index = semantic.index_documents(messages, seeds, semantic.capped_vocabulary(messages, seeds)[0])
    rows = lambda df: sorted((*r[:6], round(r.score, 9)) for r in df.select(*semantic.KEY, "seed_id", "label", "mult", "score").collect())
    joined = rows(index.docs.join(semantic.pair_scores(index, vectors), "doc_id"))
    assert len(joined) > 200
    for most in (semantic.DEFAULT_BROADCAST_BYTES, 0):
        monkeypatch.setattr(semantic, "DEFAULT_BROADCAST_BYTES", most)
        listed = semantic.pair_scores(index, vectors, carried=semantic.KEY)
        assert "Exchange hashpartitioning" not in listed._jdf.queryExecution().executedPlan().toString()
        assert rows(listed) == joined
