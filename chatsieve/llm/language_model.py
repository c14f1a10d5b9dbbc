"""An n-gram language model kept as a weighted backoff automaton.

States are histories of up to two words.  A word that followed a history at
least ``LEAST_COUNT`` times has an arc there; any other word follows the failure
arc to the history without its first word.  An arc's probability is its
discounted share plus the failure arc's weight times the word's probability in
the shorter history, so that each history spreads exactly what it gave up.  At
the root every word has its smoothed share of the corpus.

The automaton grows with the corpus and is never in one place.  Its counts are
a table in buckets by history.  Documents are scored in chunks: a chunk asks the
buckets for the n-grams that it holds and builds only their slice.  Words and
n-grams are known by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.common import SLICE_ROWS, read_table
from chatsieve.session import fresh_folder

END = b"\n"  # no word holds white space
LEAST_COUNT = 2
CHUNK_TOKENS = 1_000_000  # counted or scored at once; bounds a worker's memory
BUCKET_BYTES = 16 << 20   # of training text for each bucket of the table


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space, then one end."""
    words = text.lower().split()
    words.append(END)
    return words


def combined(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of histories extended by a word."""
    x = history * np.uint64(0x9E3779B97F4A7C15) + word
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Chunk:
    """The n-grams of some texts.

    ``words`` are the sorted hashes of the distinct words, ``ids`` the texts'
    words as places in it, and ``lengths`` the numbers of words of the texts.
    ``pairs`` and ``triples`` are the distinct bigrams and trigrams, the latter
    in the order of their histories; ``pair_at`` and ``triple_at`` are the places
    in them of the n-grams that end at the positions ``second`` and ``third``.
    """

    def __init__(self, words: np.ndarray, ids: np.ndarray, lengths: np.ndarray):
        self.words, self.ids, self.lengths = words, ids, lengths
        word = words[ids]
        place = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.second, self.third = np.nonzero(place > 0)[0], np.nonzero(place > 1)[0]
        pair = combined(word[self.second - 1], word[self.second])
        self.pairs, first, self.pair_at, self.pair_n = np.unique(
            pair, return_index=True, return_inverse=True, return_counts=True)
        self.pair_history = word[self.second[first] - 1]
        whole = np.zeros(len(ids), np.int64)
        whole[self.second] = self.pair_at
        self.before = whole[self.third - 1]  # the bigram before each third word
        triple, first, at, n = np.unique(combined(self.pairs[self.before], word[self.third]),
                                         return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(self.before[first], kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.triples, self.triple_at, self.triple_n = triple[order], place[at], n[order]
        self.triple_history = self.pairs[self.before[first][order]]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Chunk, list[pa.RecordBatch]]]:
    """Texts, the last column, in chunks with the rows that they come from."""
    def chunk():
        hashes = np.frombuffer(b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in known), np.uint64)
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        return Chunk(hashes[order], place[np.concatenate(ids)], np.array([len(i) for i in ids]))

    known, ids, rows, size = defaultdict(), [], [], 0
    known.default_factory = known.__len__
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            rows.append(part)
            for text in part.column(part.num_columns - 1).to_pylist():
                words = tokens(text or b"")
                ids.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                size += len(words)
            if size >= CHUNK_TOKENS:
                yield chunk(), rows
                known.clear()
                ids, rows, size = [], [], 0
    if ids:
        yield chunk(), rows


def edges(histories: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts in sorted hashes, and their end."""
    bucket = ((histories >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))


def whole(column, kind) -> np.ndarray:
    """The arrays of a binary column as one."""
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(b, kind) for b in column.to_pylist())])


def table_of(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    """Rows of numbers (long) and arrays (binary)."""
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    values = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array([v.tobytes() for v in vs], pa.binary()) if k == "binary" else pa.array(vs, pa.int64())
         for vs, k in zip(values, kinds)], names=names)


COUNTS = "length long, bucket long, histories binary, n binary, followers binary, next binary, next_n binary"
TABLE = ("length long, bucket long, tokens long, distinct long, histories binary, n binary, failure binary, "
         "next binary, next_n binary")
ASKED = "length long, bucket long, chunk long, histories binary, next binary"
ANSWERS = "chunk long, length long, bucket long, n binary, failure binary, next_n binary"


@dataclass
class LanguageModel:
    """``table`` holds, by length and bucket of the history, every word and each
    n-gram seen often enough."""

    table: DataFrame
    buckets: int
    tokens: int
    distinct: int
    discount: float


def train(texts: DataFrame, least_count: int = LEAST_COUNT, discount: float = 0.75) -> LanguageModel:
    """Learn a trigram model from one column of texts (null: empty).

    Every bigram and trigram seen ``least_count`` times or more gets an arc,
    whatever the size of the corpus.  Each history gives up ``discount`` per arc
    and all the counts without an arc.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col(texts.columns[0]).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def count(batches):
        for chunk, _ in chunks(batches):
            order = np.argsort(chunk.pair_history, kind="stable")
            yield from split(1, chunk.words, np.bincount(chunk.ids, minlength=len(chunk.words)),
                             chunk.pair_history[order], chunk.pairs[order], chunk.pair_n[order])
            yield from split(2, chunk.pairs, chunk.pair_n, chunk.triple_history, chunk.triples, chunk.triple_n)

    def split(length, histories, n, history, following, following_n):
        starts = np.searchsorted(history, histories)
        followers = np.diff(starts, append=len(history)).astype(np.int32)
        n, following_n = n.astype(np.int64), following_n.astype(np.int64)
        at, to = edges(histories, buckets), edges(history, buckets)
        yield table_of(COUNTS, [
            (length, b, histories[i:j], n[i:j], followers[i:j], following[k:m], following_n[k:m])
            for b, (i, j, k, m) in enumerate(zip(at, at[1:], to, to[1:])) if j > i])

    def merge(key, rows):
        length, bucket = (k.as_py() for k in key)
        given = whole(rows["histories"], np.uint64)
        histories, at = np.unique(given, return_inverse=True)
        n = np.bincount(at, whole(rows["n"], np.int64), len(histories)).astype(np.int64)
        history = np.repeat(at, whole(rows["followers"], np.int32))
        following, first, at = np.unique(whole(rows["next"], np.uint64), return_index=True, return_inverse=True)
        following_n = np.bincount(at, whole(rows["next_n"], np.int64), len(following)).astype(np.int64)
        often = following_n >= least_count
        following, following_n, history = following[often], following_n[often], history[first][often]
        failure = 1 - np.bincount(history, following_n - discount, len(histories)) / n
        stats = (int(n.sum()), len(n)) if length == 1 else (0, 0)
        if length == 1:  # bigrams are in the table as histories
            following, following_n = following[:0], following_n[:0]
        else:
            often = n >= least_count
            histories, n, failure = histories[often], n[often], failure[often]
        return pa.Table.from_batches([table_of(
            TABLE, [(length, bucket, *stats, histories, n, failure, following, following_n)])])

    path = fresh_folder(spark, "language-model")
    texts.mapInArrow(count, COUNTS).groupBy("length", "bucket").applyInArrow(merge, TABLE).write.parquet(path)
    table = spark.read.schema(TABLE).parquet(path)
    total, distinct = table.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct"))).first()
    return LanguageModel(table, buckets, total, distinct, discount)


def found(wanted: np.ndarray, stored: np.ndarray, values: np.ndarray, other) -> np.ndarray:
    """The values of the wanted hashes in a sorted array, or ``other``."""
    if not len(stored):
        return np.full(len(wanted), other, values.dtype)
    at = np.searchsorted(stored, wanted).clip(max=len(stored) - 1)
    return np.where(stored[at] == wanted, values[at], values.dtype.type(other))


def look_up(asked: pa.Table, table: pa.Table) -> pa.Table:
    """Answer all chunks that ask one bucket."""
    histories, following = whole(table["histories"], np.uint64), whole(table["next"], np.uint64)
    n, failure = whole(table["n"], np.int64), whole(table["failure"], np.float64)
    following_n = whole(table["next_n"], np.int64)
    rows = []
    for row in asked.to_pylist():
        wanted = np.frombuffer(row["histories"], np.uint64)
        rows.append((row["chunk"], row["length"], row["bucket"], found(wanted, histories, n, 0),
                     found(wanted, histories, failure, 1),
                     found(np.frombuffer(row["next"], np.uint64), following, following_n, 0)))
    return pa.Table.from_batches([table_of(ANSWERS, rows)])


def path_weights(chunk: Chunk, answers: pa.Table, root, discount: float) -> tuple[np.ndarray, ...]:
    """For each word of a chunk its count, its probability at the root and its
    probability after its history, from the chunk's slice of the automaton."""
    answers = answers.sort_by([("length", "ascending"), ("bucket", "ascending")])
    n, failure = whole(answers["n"], np.int64), whole(answers["failure"], np.float64)
    n1, n2 = np.split(n, [len(chunk.words)])
    failure1, failure2 = np.split(failure, [len(chunk.words)])
    n3 = whole(answers["next_n"], np.int64)

    def step(shorter, arc_n, history_n, failure):
        arc = np.where(arc_n > 0, (arc_n - discount) / np.maximum(history_n, 1), 0)
        return arc + failure * shorter

    base = root(n1)[chunk.ids]
    after = base.copy()
    before = chunk.ids[chunk.second - 1]
    after[chunk.second] = step(after[chunk.second], n2[chunk.pair_at], n1[before], failure1[before])
    after[chunk.third] = step(after[chunk.third], n3[chunk.triple_at], n2[chunk.before], failure2[chunk.before])
    return n1[chunk.ids], base, after


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_tokens, n_known, base_score, score``.

    A null text is empty and has one token, its end.  ``score`` is the model's
    log10 probability of the text, ``base_score`` that of independent words.
    Repeated rows and null ids are kept, each with its own scores.
    """
    spark, buckets, discount = docs.sparkSession, model.buckets, model.discount
    total, distinct = model.tokens, model.distinct
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(batches):
        first = TaskContext.get().partitionId() << 32
        for i, (chunk, rows) in enumerate(chunks(batches)):
            ids = pa.concat_arrays([r.column(0) for r in rows])
            arrays = (chunk.words, chunk.ids, chunk.lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + i]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 *(pa.array([a.tobytes()], pa.binary()) for a in arrays)],
                names=["chunk", "doc_ids", "words", "ids", "lengths"])

    def unpack(row):
        return Chunk(*(np.frombuffer(row[c].as_py(), k) for c, k in
                       (("words", np.uint64), ("ids", np.int32), ("lengths", np.int64))))

    def ask(batches):
        none = np.zeros(0, np.uint64)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                chunk, number = unpack(row), row["chunk"].as_py()
                at, to = edges(chunk.words, buckets), edges(chunk.pairs, buckets)
                ends = edges(chunk.triple_history, buckets)
                yield table_of(ASKED, [(1, b, number, chunk.words[at[b]:at[b + 1]], none)
                                       for b in range(buckets) if at[b + 1] > at[b]]
                               + [(2, b, number, chunk.pairs[to[b]:to[b + 1]], chunk.triples[ends[b]:ends[b + 1]])
                                  for b in range(buckets) if to[b + 1] > to[b]])

    def finish(packed, answers):
        row = {c: packed[c][0] for c in packed.column_names}
        chunk = unpack(row)
        n, base, after = path_weights(chunk, answers, lambda n: (n + 0.5) / (total + 0.5 * (distinct + 1)), discount)
        starts = np.cumsum(chunk.lengths) - chunk.lengths
        sums = [np.add.reduceat(v, starts) for v in ((n > 0).astype(np.int64), np.log10(base), np.log10(after))]
        return pa.table([row["doc_ids"].values, pa.array(chunk.lengths), *map(pa.array, sums)],
                        names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    path = fresh_folder(spark, "language-model-texts")
    (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
     .mapInArrow(pack, f"chunk long, doc_ids array<{kind}>, words binary, ids binary, lengths binary")
     .write.option("compression", "zstd").parquet(path))
    packed = spark.read.parquet(path)
    by = ("length", "bucket")
    answers = (packed.select("chunk", "words", "ids", "lengths").mapInArrow(ask, ASKED).groupBy(*by)
               .cogroup(model.table.groupBy(*by))
               .applyInArrow(lambda asked, table: look_up(asked, table), ANSWERS))
    return packed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        finish, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id, folds: int = 5, fold: int = 1):
    """True for the documents that the model must not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model trained on four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))).select("text"))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
