"""Importance resampling against a direct count of all word runs."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from chatsieve.llm import importance_resampling as R

SCHEMA = "doc_id long, text string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs(text):
    words = words_of(text)
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def direct(docs, target, buckets, percent, least):
    """Every document's weight, score and rank, computed from the definition."""
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    own = Counter(bucket(r) for _, t in docs for r in runs(t))
    wanted = Counter(bucket(r) for t in target for r in runs(t))
    s, t = own.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((own[b] + 1) * (t + buckets))))
    rows = []
    for i, text in docs:
        weight = sum(gain(bucket(r)) for r in runs(text))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r, (_, text) in zip(rows, docs) if len(words_of(text)) >= least), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = place
    return sorted(map(tuple, rows))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    line = lambda: "".join(f"{r.choice(['Ab', 'c', 'é', '7', 'x-y', '日本'])}{r.randrange(9)}{r.choice('  .,;')}"
                           for _ in range(r.randrange(9)))
    common = [line() for _ in range(6)]
    made = ["\n".join(r.choice(common) if r.random() < 0.5 else line() for _ in range(r.randrange(8))) for _ in range(300)]
    return made + [None, "", "\n\n", "one", "\na\nb\nc\n", "a\n\nb c d\ne", "long words " * 30_000]


def test_ranks_equal_the_definition(spark, texts):
    docs, target = list(enumerate(texts)), [t for t in texts[::17]]
    found = R.resample(spark.createDataFrame(docs, SCHEMA).repartition(5),
                       spark.createDataFrame([(t,) for t in target], "text string"), percent=30, buckets=500)
    rows = sorted(tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect())
    assert rows == direct(docs, target, 500, 30, 20)


def test_runs_across_lines_are_counted_once():
    lines = [[b"a"], [b"b"], [b"c", b"d", b"e", b"f"], [b"g"]]
    crossing = Counter(R.crossing_hashes(lines))
    words = [w for line in lines for w in line]
    inside = Counter(h for line in lines for hashes in R.run_hashes(line) for h in hashes)
    assert crossing + inside == Counter(h for hashes in R.run_hashes(words) for h in hashes)


def test_odd_rows(spark, odd_documents, no_documents, benchmark):
    found = R.resample(odd_documents, benchmark, percent=50).collect()
    assert len(found) == 10
    assert {r.weight for r in found if not r.n_words} == {0}
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3]
    drawn = R.draw(odd_documents, benchmark, percent=100)
    assert drawn.columns == odd_documents.columns and drawn.count() == 5
    assert R.resample(no_documents, benchmark).count() == 0
    assert R.resample(odd_documents, benchmark.where("false")).count() == 10


def test_documents_like_the_target_are_drawn(spark):
    """In this invented corpus, one document in ten is about the target's topic."""
    r = random.Random(8)
    topic, other = [f"cell{i}" for i in range(200)], [f"goal{i}" for i in range(200)]
    text = lambda words: " ".join(r.choice(words) for _ in range(60))
    docs = [(i, text(topic if i % 10 == 0 else other)) for i in range(1000)]
    target = spark.createDataFrame([(text(topic),) for _ in range(50)], "text string")
    drawn = R.resample(spark.createDataFrame(docs, SCHEMA), target).where("rank is not null").collect()
    assert len(drawn) == 50 and all(d.doc_id % 10 == 0 for d in drawn)
