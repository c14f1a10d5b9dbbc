"""Finding passages of benchmark items in documents, also edited ones.

Pairs of adjacent words of an item are seeds.  An alignment (Smith-Waterman over
words) with the score S leaves at least S - 1 of the item's pairs intact, since
each edit breaks one at most.  So the rarest pairs of an item are enough: as many
as make sure that a sufficient alignment holds one of them.  A document that holds
a seed is aligned with the seed's item around that place, unless it shares too few
words with the item there for a sufficient score.

The items are a stated set of queries: they are handled in blocks of bounded
size, each of which is sent to all tasks and held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.common import map_texts, read_table

BLOCK_WORDS = 1_000_000  # of items sent to the tasks at once
MATCH, MISMATCH, GAP = 1, -1, -1
LEAST_SCORE = 0.5        # of the score of a whole, unchanged copy
LEAST_WORDS = 3          # fewer equal words than these are no copy, however short the item

# ASCII letters in lower case and digits stay, other ASCII characters part words.
WORD_BYTES = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
                   for c in range(256))


def least_score(n_words):
    """The alignment score from which a passage is a copy of an item."""
    return np.maximum(np.ceil(LEAST_SCORE * n_words).astype(np.int64), LEAST_WORDS)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Items:
    """A block of benchmark items, indexed by pairs of adjacent words."""

    def __init__(self, items: list[tuple[object, bytes]]):
        lists = [words_of(text) for _, text in items]
        self.ids = [i for i, _ in items]
        self.vocabulary = {w: n + 1 for n, w in enumerate(sorted({w for ws in lists for w in ws}))}
        self.width = len(self.vocabulary) + 1
        self.words = [self.number(ws) for ws in lists]
        self.bags = [np.unique(ws, return_counts=True) for ws in self.words]
        codes = [self.codes(ws) for ws in self.words]
        code = np.concatenate([*codes, np.zeros(0, np.int64)])
        item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        at = np.concatenate([np.arange(len(c)) for c in codes] + [np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(code, kind="stable")
        self.code, self.item, self.at = code[order], item[order], at[order]
        self.distinct = np.unique(code)

    def number(self, words: list[bytes]) -> np.ndarray:
        get = self.vocabulary.get
        return np.fromiter((get(w, 0) for w in words), np.int64, len(words))

    def codes(self, words: np.ndarray) -> np.ndarray:
        """A number for each pair of words; 0 where a word is in no item."""
        a, b = words[:-1], words[1:]
        return np.where((a > 0) & (b > 0), a * self.width + b, 0)

    def keep_rarest(self, times: np.ndarray):
        """Keep the seeds that are needed of each item, given how often each
        of the ``distinct`` pairs occurs in the documents."""
        lengths = np.array([len(ws) for ws in self.words])
        order = np.lexsort((times[np.searchsorted(self.distinct, self.code)], self.item))
        owner = self.item[order]
        rank = np.arange(len(order)) - np.searchsorted(owner, owner)
        kept = np.sort(order[rank < (lengths - least_score(lengths) + 1)[owner]])
        self.code, self.item, self.at = self.code[kept], self.item[kept], self.at[kept]
        self.distinct = np.unique(self.code)


def present(codes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of the codes that are in a sorted array."""
    if not len(wanted):
        return np.zeros(0, np.int64)
    some = np.nonzero(codes)[0]
    return some[wanted[np.searchsorted(wanted, codes[some]).clip(max=len(wanted) - 1)] == codes[some]]


def align(passages: list[np.ndarray], item: np.ndarray) -> np.ndarray:
    """``score, start, end`` of the best local alignment of each passage with
    an item, all passages at once, one diagonal after the other."""
    long = max(map(len, passages))
    text = np.full((len(passages), long), -1, np.int64)
    for row, passage in zip(text, passages):
        row[:len(passage)] = passage
    n, m = text.shape[0], len(item)
    older, old = np.zeros((n, m + 1), np.int64), np.zeros((n, m + 1), np.int64)
    older_from = old_from = np.zeros((n, m + 1), np.int64)
    best, rows = np.zeros((n, 3), np.int64), np.arange(n)
    for d in range(long + m - 1):  # cell (i, j) of passage word i and item word j has i + j = d
        low, high = max(0, d - long + 1), min(m, d + 1)
        j = np.arange(low, high)
        i = d - j
        new, new_from = np.zeros_like(old), np.zeros_like(old)
        moves = np.stack([older[:, j] + np.where(text[:, i] == item[j], MATCH, MISMATCH),
                          old[:, j] + GAP, old[:, j + 1] + GAP])
        starts = np.stack([np.where(older[:, j] > 0, older_from[:, j], i), old_from[:, j], old_from[:, j + 1]])
        move = moves.argmax(axis=0)[None]
        new[:, j + 1] = np.maximum(np.take_along_axis(moves, move, 0)[0], 0)
        new_from[:, j + 1] = np.take_along_axis(starts, move, 0)[0]
        top = new[:, j + 1].argmax(axis=1)
        score = new[rows, j[top] + 1]
        better = score > best[:, 0]
        best[better] = np.stack([score, new_from[rows, j[top] + 1], i[top] + 1], axis=1)[better]
        older, old, older_from, old_from = old, new, old_from, new_from
    return best


def leaks_in(words: np.ndarray, block: Items) -> list[tuple[object, float, int, int]]:
    """``item, score, first word, end word`` of the items found in a document:
    the best place of each."""
    codes = block.codes(words)
    at = present(codes, block.distinct)
    if not len(at):
        return []
    first = np.searchsorted(block.code, codes[at], "left")
    times = np.searchsorted(block.code, codes[at], "right") - first
    which = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    item, start = block.item[which], np.repeat(at, times) - block.at[which]
    out = []
    for k in np.unique(item):
        own = block.words[k]
        least, slack = int(least_score(len(own))), len(own) // 4 + 2
        reach = len(own) - least  # the most words that a sufficient copy can have too many
        starts = np.unique(start[item == k])
        # Neighbouring places of the same item are one passage, unless it grows far too long.
        groups = np.split(starts, np.nonzero(np.diff(starts) > slack)[0] + 1)
        spans = [(max(0, a - reach), min(len(words), a + slack + len(own) + reach))
                 for g in groups for a in range(int(g[0]), int(g[-1]) + 1, slack)]
        # An alignment that good pairs at least as many equal words as its score.
        bag, times_in = block.bags[k]
        place = np.searchsorted(bag, words).clip(max=len(bag) - 1)
        place[bag[place] != words] = len(bag)
        shared = lambda a, b: np.minimum(np.bincount(place[a:b], minlength=len(bag) + 1)[:-1], times_in).sum()
        spans = [(a, b) for a, b in spans if shared(a, b) >= least]
        if spans:
            found = align([words[a:b] for a, b in spans], own)
            top = int(found[:, 0].argmax())
            if found[top, 0] >= least:
                out.append((block.ids[k], float(found[top, 0] / len(own)), int(spans[top][0] + found[top, 1]),
                            int(spans[top][0] + found[top, 2])))
    return out


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items in blocks of about ``BLOCK_WORDS`` words, read one by one."""
    held, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")) \
            .where("text is not null").distinct().toLocalIterator():
        held.append((item, bytes(text)))
        size += len(words_of(bytes(text)))
        if size >= BLOCK_WORDS:
            yield Items(held)
            held, size = [], 0
    if held:
        yield Items(held)


def count_pairs(docs: DataFrame, block: Items) -> np.ndarray:
    """How often each distinct pair of a block occurs in all documents."""
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sent.value
        times = np.zeros(len(items.distinct), np.int64)
        for batch in batches:
            for text in batch.column(0):
                codes = items.codes(items.number(words_of(text.as_py() or b"")))
                found = np.searchsorted(items.distinct, codes[present(codes, items.distinct)])
                np.add.at(times, found, 1)
        place = np.nonzero(times)[0]
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(times[place])], names=["place", "times"])

    counts = (docs.select(F.col("text").cast("binary")).mapInArrow(count, "place long, times long")
              .groupBy("place").agg(F.sum("times").alias("times")).toPandas())
    times = np.zeros(len(block.distinct), np.int64)
    times[counts["place"].to_numpy(np.int64)] = counts["times"]
    sent.destroy()
    return times


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, text_hash`` and ``leaks``,
    an array of ``item_id, score, start, end`` (words of the document).

    ``score`` is the alignment's share of that of an unchanged copy, at least
    ``LEAST_SCORE``.  Null texts hold nothing; items with fewer than three words
    match nothing, as chance brings such texts forth.  Repeated rows and null ids stay.  A document
    has one row for each block of items that it matches.
    """
    spark = docs.sparkSession
    kind = "leaks array<struct<item_id: string, score: double, start: long, end: long>>"
    named = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def against(block: Items) -> DataFrame:
        block.keep_rarest(count_pairs(docs, block))
        sent = spark.sparkContext.broadcast(block)

        def make():
            items, names = sent.value, ("item_id", "score", "start", "end")

            def compute(texts):
                return [[[dict(zip(names, leak)) for leak in leaks_in(items.number(words_of(t)), items)]
                         for t in texts]]
            return compute
        return map_texts(named, "text", kind, make).where(F.size("leaks") > 0)

    none = named.drop("text").where("false").withColumn("leaks", F.array().cast(kind.removeprefix("leaks ")))
    return reduce(DataFrame.unionByName, map(against, item_blocks(benchmark)), none)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    benchmark = read_table(spark, folder, "benchmark")
    found = find_leaks(read_table(spark, folder, "documents"), benchmark)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item_id").cast(benchmark.schema["item_id"].dataType).alias("item_id"),
        "leak.score", "leak.start", "leak.end")


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged.

    Null and empty texts stay, and so do repeated rows."""
    key = F.struct("doc_id", "text_hash").alias("__row")
    rows = docs.withColumn("__row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return rows.join(find_leaks(docs, benchmark).select(key), "__row", "left_anti").drop("__row")
