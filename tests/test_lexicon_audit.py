"""The lexicon audit against a whole match for every word left out."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from chatsieve.plans import lexical, lexicon_audit
from row_checks import assert_same_rows


def measured(seeds, lexicon, counts, n_messages):
    """Seeds matched to their own and to another label."""
    seed_tf = Counter(w for _, _, text in seeds for w in text.split(" ") if w in lexicon)
    weight = {}
    for word, tf in seed_tf.items():
        ratio = (n_messages + 1) // (counts[word] + 1)
        if counts[word] and ratio:
            weight[word] = 0.6 + 0.4 * tf / max(seed_tf.values()) * math.log10(ratio)
    total = lambda ws: sum(weight[w] / min(weight.values()) if w in weight else 1 for w in ws)
    correct = wrong = 0
    for _, label, text in seeds:
        a, found = set(text.split(" ")), []
        for seed, other_label, other in seeds:
            b = set(other.split(" "))
            if other != text and a & b & lexicon:
                score = 1 - 3 ** (-total(a & b) / total(a | b) * math.log(len(a & b)))
                found.append((-round(score, 9), other_label, -len(a & b), seed))
        if found:
            correct += min(found)[1] == label
            wrong += min(found)[1] != label
    return correct, wrong


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_audit_equals_runs_without_each_word(spark, seed):
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(14)]
    text = lambda: " ".join(r.choices(vocabulary, weights=range(14, 0, -1), k=r.randrange(1, 7)))
    seeds = [(i, r.choice("xyz"), text()) for i in range(40)]
    seeds += [(40 + i, r.choice("xyz"), seeds[i][2]) for i in range(5)]
    messages = [(text(),) for _ in range(60)]
    lexicon = {*vocabulary[::2], "unused", ""}
    counts = Counter(w for t, in messages for w in t.split(" "))
    whole = measured(seeds, lexicon, counts, len(messages))
    want = []
    for word in lexicon:
        new = measured(seeds, lexicon - {word}, counts, len(messages))
        want.append((word, *new, new[0] - whole[0], new[1] - whole[1]))

    seed_rows = spark.createDataFrame(seeds, "seed_id long, label string, text string")
    lexicon_rows = spark.createDataFrame([(w,) for w in lexicon], "word string")
    n, seed_counts, weights, corpus_counts = lexical.weight_tables(
        spark.createDataFrame(messages, "text string"), seed_rows, lexicon_rows)
    found = lexicon_audit.audit_lexicon(seed_rows, lexicon_rows, n, seed_counts, corpus_counts, weights)
    assert_same_rows(map(tuple, found.collect()), want)
