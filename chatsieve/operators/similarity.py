"""Pair scoring: weighted Jaccard overlap, the damped match score, cosine.

Weighted Jaccard over the full distinct word sets A and B, with g(w) the
relative weight of a weighted lexicon word and 1 for any other word:

    J = G(A & B) / G(A | B),   G(X) = sum of g over X

The union is never built.  With G(X) = |X| + sum over weighted words of
(g - 1), J = G(A & B) / (G(A) + G(B) - G(A & B)).  Weighted words are
lexicon words, so the (g - 1) sums of the shared words come out of the
candidate-pair aggregation, and G is computed once per text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.sizing import bounded_broadcast
from chatsieve.functions.text import words
from chatsieve.operators.index import DOC_COLS


def weight_excess(weights: DataFrame) -> DataFrame:
    """(word, gx): g - 1 for the words with a finite relative weight."""
    return weights.where(F.col("rel_weight").isNotNull()).select(
        "word", (F.col("rel_weight") - F.lit(1.0)).alias("gx"))


def overlap_score(jaccard: Column, n_shared: Column) -> Column:
    """``1 - 3 ^ (-J * ln(n))``: one shared word always scores 0, and
    identical texts score below 1 (0.533035 with 2 words, 0.781943 with 4)."""
    return F.lit(1.0) - F.pow(F.lit(3.0), -jaccard * F.log(n_shared.cast("double")))


def lexical_pairs(postings: DataFrame, seed_posts: DataFrame, online_seeds: DataFrame,
                  weights: DataFrame) -> DataFrame:
    """Every document paired with every online seed sharing a lexicon word.

    Returns the document key, ``copies``, ``seed_id``, ``label``, ``mult``
    (copies times the sum over shared words of tf_doc * tf_seed, the number
    of times the original index emitted the pair), ``jaccard``, ``n_shared``
    and ``score``.  The seed postings are broadcast; the pair aggregation is
    keyed by document first, so it reuses the documents' partitioning.
    """
    gx = bounded_broadcast(weight_excess(weights))
    per_doc = Window.partitionBy(*DOC_COLS)
    dp = (postings.join(gx, "word", "left")
          .withColumn("gx", F.coalesce(F.col("gx"), F.lit(0.0)))
          .withColumn("doc_gx", F.sum("gx").over(per_doc)))
    sp = bounded_broadcast(seed_posts.select("word", "seed_id", F.col("tf").alias("seed_tf")))
    pairs = (dp.join(sp, "word", "inner")
             .groupBy(*DOC_COLS, "copies", "doc_gx", "seed_id")
             .agg(F.sum(F.col("tf") * F.col("seed_tf")).cast("bigint").alias("tf_product"),
                  F.sum("gx").alias("shared_gx")))

    seed_gx = (seed_posts.join(gx, "word", "inner").groupBy("seed_id")
               .agg(F.sum("gx").alias("seed_gx")))
    seed_info = (online_seeds.select("seed_id", "label", F.array_distinct(words(F.col("text"))).alias("b_words"))
                 .join(seed_gx, "seed_id", "left")
                 .select("seed_id", "label", "b_words",
                         (F.size("b_words") + F.coalesce(F.col("seed_gx"), F.lit(0.0))).alias("g_b")))
    scored = pairs.join(bounded_broadcast(seed_info), "seed_id", "inner")
    a_words = F.array_distinct(words(F.col("text")))
    n_shared = F.size(F.array_intersect(a_words, F.col("b_words")))
    scored = (scored
              .withColumn("n_shared", n_shared.cast("int"))
              .withColumn("g_a", F.size(a_words) + F.col("doc_gx"))
              .withColumn("g_ab", F.col("n_shared") + F.col("shared_gx"))
              .withColumn("jaccard", F.col("g_ab") / (F.col("g_a") + F.col("g_b") - F.col("g_ab")))
              .withColumn("score", overlap_score(F.col("jaccard"), F.col("n_shared")))
              .withColumn("mult", (F.col("copies") * F.col("tf_product")).cast("bigint")))
    return scored.select(*DOC_COLS, "copies", "seed_id", "label", "mult", "jaccard",
                         "n_shared", "score")


def with_unit_vectors(df: DataFrame, vec_col: str, out: str) -> DataFrame:
    """Add ``out``: the vector of ``vec_col`` scaled to length 1 (MLlib's
    Normalizer, JVM-side), or null for a zero vector, which has no cosine."""
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.functions import array_to_vector, vector_to_array
    staged = df.withColumn("_v", array_to_vector(F.col(vec_col)))
    normed = Normalizer(p=2.0, inputCol="_v", outputCol="_u").transform(staged)
    nonzero = F.exists(F.col(vec_col), lambda x: x != 0)
    return normed.withColumn(out, F.when(nonzero, vector_to_array("_u"))).drop("_v", "_u")


# Seeds are sent out in blocks of about this many, some ten megabytes of vectors.
SEEDS_PER_BLOCK = 8192
# Documents whose pairs with a block are listed at once.
DOCS_PER_LIST = 256


class SeedBlock:
    """Some seeds as one matrix, with the places where each word occurs."""

    def __init__(self, seeds: pd.DataFrame):
        # Equal scores go by label, then seed id, which is the order of the rows.
        seeds = seeds.sort_values(["label", "seed_id"])
        self.ids, self.matrix = seeds["seed_id"].to_numpy(), np.stack(seeds["unit"])
        holders, words_ = np.repeat(np.arange(len(seeds)), seeds["word_ids"].map(len)), np.concatenate(seeds["word_ids"].tolist())
        by_word = np.argsort(words_, kind="stable")
        self.holders, self.words = holders[by_word], words_[by_word]

    def shared_words(self, own: np.ndarray) -> np.ndarray:
        """Per seed, the number of equal word occurrences with a document."""
        spans = zip(np.searchsorted(self.words, own), np.searchsorted(self.words, own, "right"))
        return np.bincount(np.concatenate([self.holders[a:b] for a, b in spans]), minlength=len(self.ids))

    def score(self, docs: pd.DataFrame, k: int | None) -> pd.DataFrame:
        found = [(np.empty(0, "int64"),) * 3 + (np.empty(0),)]
        for start in range(0, len(docs), 256):
            chunk = docs.iloc[start:start + 256]
            cosines = np.stack(chunk["unit"]) @ self.matrix.T
            for doc, copies, own, row in zip(chunk["doc_id"], chunk["copies"], chunk["word_ids"], cosines):
                shared = self.shared_words(own)
                near = np.flatnonzero(shared)
                if k is not None and len(near) > k:
                    near = near[np.argsort(-np.round(row[near], 9), kind="stable")[:k]]
                found.append((np.full(len(near), doc), self.ids[near], copies * shared[near], row[near]))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pd.DataFrame(dict(zip(["doc_id", "seed_id", "mult", "score"], columns)))


def cosine_pairs(docs: DataFrame, seeds: DataFrame, n_seeds: int, k: int | None = None,
                 embedder: Broadcast | None = None, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id, seed_id, mult, score`` of each document and each seed sharing
    a word; with ``k`` only the best ``k`` seeds of a document per seed block.

    ``docs`` holds ``doc_id, copies, word_ids, unit`` and ``seeds`` holds
    ``seed_id, label, word_ids, unit``: the words with repeats and the vector
    scaled to length 1.  ``mult`` is copies times the number of equal word
    occurrences, ``score`` the cosine.  Spark has no dense dot product, so a
    batch of documents and a block of seeds are one matrix product.

    With an ``embedder`` (see ``embedding.Embedder``) ``docs`` holds ``doc_id,
    copies, tokens`` instead, and their vectors are made where they are used.
    The ``carried`` columns of ``docs`` are added to the pairs.

    Each block goes to every executor once, whatever the number of documents,
    which are not shuffled.  Both tables must be computed already, as each
    block reads them once.
    """
    columns = ["tokens"] if embedder else ["word_ids", "unit"]
    blocks = -(-max(n_seeds, 1) // SEEDS_PER_BLOCK)
    numbered = seeds.select("seed_id", "label", "word_ids", "unit",
                            F.pmod(F.xxhash64("seed_id"), F.lit(blocks)).alias("block"))
    schema = "doc_id bigint, seed_id bigint, mult bigint, score double"
    kept = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in carried]
    listed = ", ".join(["doc_id bigint, seed_id array<bigint>, mult array<bigint>, score array<double>", *kept])
    context, found = docs.sparkSession.sparkContext, []
    for i in range(blocks):
        block = numbered.where(F.col("block") == i).toPandas()
        if len(block):
            sent = context.broadcast(SeedBlock(block))
            if carried:
                found.append(docs.select("doc_id", "copies", *columns, *carried).mapInPandas(
                    lister(sent, embedder, carried), listed).select(
                        "doc_id", F.inline(F.arrays_zip("seed_id", "mult", "score")), *carried))
            else:
                found.append(docs.select("doc_id", "copies", *columns).mapInPandas(scorer(sent, k, embedder), schema))
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], ", ".join([schema, *kept]))


def scorer(block: Broadcast, k: int | None, embedder: Broadcast | None = None):
    """The function that scores batches of documents against a sent block."""
    if embedder is None:
        return lambda batches: (block.value.score(docs, k) for docs in batches)
    return lambda batches: (block.value.score(part, k) for docs in batches for part in embedder.value.embed(docs))


def lister(block: Broadcast, embedder: Broadcast | None, carried: Sequence[str]):
    """The function that lists all pairs of a document in one row, so that its
    ``carried`` columns stand there once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            for start in range(0, len(docs), DOCS_PER_LIST):
                some = docs.iloc[start:start + DOCS_PER_LIST]
                for part in embedder.value.embed(some) if embedder else [some]:
                    pairs = block.value.score(part, None)
                    starts = np.flatnonzero(np.diff(pairs["doc_id"], prepend=-1))
                    if len(starts):
                        ids = pairs["doc_id"].to_numpy()[starts]
                        lists = {c: np.split(pairs[c].to_numpy(), starts[1:]) for c in ("seed_id", "mult", "score")}
                        own = some.set_index("doc_id").loc[ids, list(carried)]
                        yield pd.DataFrame({"doc_id": ids, **lists, **{c: own[c].to_numpy() for c in carried}})
    return run
