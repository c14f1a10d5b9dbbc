"""The seed index against a ranking of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
from chatsieve.operators import corpus as C
from chatsieve.operators import index as I
from chatsieve.operators import ranking as R
from chatsieve.operators import similarity as S
from chatsieve.plans import lexical


def random_texts(r, n, words):
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(r.choices(words, weights, k=r.randrange(1, 12))) + " " * r.randrange(2) for _ in range(n)]


def match(spark):
    """Made-up texts whose most frequent words are partly in the lexicon."""
    r = random.Random(4)
    words = [*"abcdefghijklmnopqrstuvwxyz", "", *map(str, range(60))]
    seeds = spark.createDataFrame(
        [(i * 7 % 601, r.choice(["x", "y", "Z", "é"]), t) for i, t in enumerate(random_texts(r, 600, words))],
        "seed_id long, label string, text string")
    messages = spark.createDataFrame([("u", str(i % 250), t) for i, t in enumerate(random_texts(r, 300, [*words, "new"]) * 2)],
                                     "user_id string, msg_id string, text string")
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    return lexical.match_lexical(messages, seeds, table([(w,) for w in "aekz7"], "word string"),
                                 table([("a", "x"), ("q", "y")], "word string, label string"),
                                 table([("x",), ("y",), ("é",)], "label string"))


def joined_pairs(found):
    """All pairs, found by a join of documents and seeds by word."""
    return S.lexical_pairs(I.doc_postings(C.materialize(found.docs), found.lexicon),
                           I.seed_postings(found.online_seeds, found.lexicon), found.online_seeds, found.weights)


def slots_of_all_pairs(found):
    pairs = R.repeat_pairs(joined_pairs(found), 3)
    best = R.top_k(pairs, lexical.DOC_KEY, R.lexical_order(), 3)
    return {(r.user_id, r.msg_id, r.text, r.slot, r.seed_id, r.n_shared, round(r.score, 9)) for r in best.collect()}


def test_matching_shuffles_no_pairs(spark):
    plan = match(spark).result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(role") == 1
    assert "Window" not in plan
