"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from chatsieve.llm import jaccard_join as J

SCHEMA = "doc_id long, text string"


def shingles(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def direct(rows, percent=80):
    """``doc_id, n_shingles, component_id`` from all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return sorted((i, len(s), find(i)) for i, s in sets.items())


def edited(r, words, changes):
    words = list(words)
    for _ in range(changes):
        at = r.randrange(len(words))
        words[at:at + r.randrange(2)] = [f"new{r.randrange(10 ** 6)}"] if r.random() < 0.7 else []
    return words


@pytest.fixture(scope="module")
def rows():
    r = random.Random(6)
    texts, passage = [], [f"shared{i}" for i in range(40)]
    for size in [1, 2, 4, 5, 6, 8, 9, 10, 12, 15, 20, 30, 60, 61, 64, 70, 120, 250, 260, 300, 1100]:
        base = [f"{r.choice('abcAB')}{r.randrange(500)}" for _ in range(size)]
        for copy in range(14):
            words = edited(r, base, r.randrange(1 + size // 20 + 2 * (copy > 9))) or ["x"]
            texts.append(" ".join(words))
    texts += [" ".join(passage + [f"own{r.randrange(10 ** 6)}" for _ in range(r.randrange(5, 40))]) for _ in range(60)]
    texts += ["same words " * 40, "Same words " * 50, "same\twords " * 3, None, "", " \n", texts[5], texts[5]]
    return list(enumerate(texts))


def test_groups_equal_all_pairs(spark, rows):
    found = J.group_similar(spark.createDataFrame(rows, SCHEMA).repartition(6))
    assert sorted(tuple(r) for r in found.collect()) == direct(rows)


def test_chains_of_small_steps(spark):
    """Each text is close to the next only; another share links fewer."""
    rows = [(i, " ".join(f"w{k}" for k in range(i * 3, i * 3 + 50))) for i in range(30)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r.component_id for r in J.group_similar(df).collect()} == {0}
    assert sorted(tuple(r) for r in J.group_similar(df, percent=90).collect()) == direct(rows, 90)


def test_similar_sets_share_a_key():
    r = np.random.default_rng(3)
    common = r.integers(0, 50, 1 << J.SLOT_BITS)
    for size in [*range(1, 40), 63, 64, 79, 80, 255, 256, 300, 5000]:
        for _ in range(20):
            own = np.unique(r.integers(0, 2 ** 63, size, "uint64") * np.uint64(2))
            # The largest sets that still reach the share, one side or both changed.
            lost = r.integers(0, size // 5 + 1)
            kept = r.permutation(own)[lost:]
            more = max(0, (100 * len(kept) - 80 * size) // 80)
            other = np.unique(np.concatenate([kept, r.integers(0, 2 ** 63, more, "uint64")]))
            assert 100 * len(kept) >= 80 * (size + more)
            assert np.intersect1d(J.join_keys(own, 80, common), J.join_keys(other, 80, common)).size


def test_sketches_never_differ_more_than_the_sets():
    r = np.random.default_rng(5)
    for size in (3, 50, 3000):
        a, b = (np.unique(r.integers(0, size, size, "uint64")) for _ in range(2))
        bits = sum((x ^ y).bit_count() if x ^ y >= 0 else ((x ^ y) + (1 << 64)).bit_count()
                   for x, y in zip(J.parity_sketch(a), J.parity_sketch(b)))
        assert bits <= np.setxor1d(a, b).size


def test_odd_rows(odd_documents, no_documents):
    found = J.group_similar(odd_documents).collect()
    assert len(found) == 10 and sum(r.doc_id is None for r in found) == 2
    assert {r.component_id for r in found if r.doc_id in (1, None)} >= {1}
    assert {r.component_id for r in found if r.doc_id in (3, 4, 5)} == {3, 4, 5}
    assert J.group_similar(no_documents).count() == 0


def test_large_sets_are_told_apart_by_their_sketches(spark):
    values = np.random.default_rng(3).integers(0, 2 ** 63, 12_000).astype("uint64")
    sets = {1: values[:4000], 2: values[:4200], 3: values[2000:6200]}
    nodes = spark.createDataFrame([(n, len(s), J.parity_sketch(np.sort(s))) for n, s in sets.items()],
                                  "node long, size long, sketch array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    assert [(r.a, r.b) for r in J.close(pairs, nodes, 80).collect()] == [(1, 2)]
