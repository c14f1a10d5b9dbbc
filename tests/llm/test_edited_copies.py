"""Leaked benchmark items against aligning every document with every item."""

from __future__ import annotations

import random

from chatsieve.llm import decontamination as D


def best_score(words, item):
    """The score of the best local alignment, cell by cell."""
    row, best = [0] * (len(item) + 1), 0
    for word in words:
        new = [0]
        for j, other in enumerate(item):
            new.append(max(0, row[j] + (1 if word == other else -1), row[j + 1] - 1, new[j] - 1))
        row, best = new, max(best, *new)
    return best


def edited(r, words, share):
    out = []
    for word in words:
        if r.random() < share:
            out += r.choice([[], [f"x{r.randrange(99)}"], [word, f"x{r.randrange(99)}"]])
        else:
            out.append(word)
    return out


def test_every_copy_that_scores_enough_is_found(spark):
    r = random.Random(11)
    some = lambda n: r.choices([f"w{i}" for i in range(40)], weights=range(40, 0, -1), k=n)
    items = [some(r.randrange(1, 40)) for _ in range(25)]
    texts = [some(r.randrange(0, 60)) + edited(r, r.choice(items), r.random() * 0.6) + some(r.randrange(0, 60))
             for _ in range(150)]
    spread = [w for i, word in enumerate(items[0] * 3) for w in ([word, "new"] if i % 2 else [word])]
    texts += [spread, [], items[1], items[1]]
    items.append(items[0] * 3)
    want = {(d, i): best_score(text, item) / len(item) for d, text in enumerate(texts) for i, item in enumerate(items)
            if best_score(text, item) >= max(3, len(item) / 2)}
    assert (150, 25) in want and len(want) > 50

    docs = spark.createDataFrame([(d, " ".join(t), 0) for d, t in enumerate(texts)] + [(999, None, 0)],
                                 "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, "")],
                                      "item_id long, text string")
    found = {(row.doc_id, int(leak.item_id)): leak.score
             for row in D.find_leaks(docs, benchmark).collect() for leak in row.leaks}
    assert found == want
    kept = D.drop_leaking(docs, benchmark)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {*range(len(texts)), 999} - {d for d, _ in want}
    assert D.find_leaks(docs.limit(0), benchmark).collect() == D.find_leaks(docs, benchmark.limit(0)).collect() == []
