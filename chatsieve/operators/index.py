"""The lexical job's documents, inverted index and candidate pairs.

Documents are the texts to score: distinct messages holding a lexicon word
and, by default, seeds of offline labels scored as if they were messages.
Online seeds are what documents are matched against.  The seed side is small
(a curated set), so it is broadcast once its size is checked; the document
side is hash-partitioned by its key once, by the aggregation that collapses
repeated rows, and every later per-document step reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.sizing import bounded_broadcast
from chatsieve.functions.text import words
from chatsieve.operators import corpus as C

DOC_COLS = ["role", "user_id", "msg_id", "text"]


def split_seeds(seeds: DataFrame, online_labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(online seeds, offline seeds): a seed is online when its label equals
    a value of ``online_labels`` exactly."""
    online = bounded_broadcast(online_labels.select("label").distinct())
    return (seeds.join(online, "label", "left_semi"),
            seeds.join(online, "label", "left_anti"))


def lexicon_docs(messages: DataFrame, offline_seeds: DataFrame | None,
                 lexicon: DataFrame) -> DataFrame:
    """Collapse texts holding a lexicon word into documents, in one shuffle.

    Rows are ``(role, user_id, msg_id, text, copies)``.  Message rows get
    role 'message'; offline seeds role 'offline_seed' with user_id = label
    and msg_id = ''.  Texts are screened against the lexicon at the scan
    (one hash lookup per word), so only lexicon-bearing rows are shuffled,
    and repeats are combined map-side.  The result is hash-partitioned by
    the document key, which every later per-document step reuses.
    """
    rows = messages.select(F.lit("message").alias("role"), "user_id", "msg_id", "text")
    if offline_seeds is not None:
        rows = rows.unionByName(offline_seeds.select(
            F.lit("offline_seed").alias("role"), F.col("label").alias("user_id"),
            F.lit("").alias("msg_id"), "text"))
    return C.filter_by_terms(rows, lexicon).groupBy(*DOC_COLS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def doc_postings(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(role, user_id, msg_id, text, copies, word, tf): each lexicon word of
    each document with its occurrences.  Grouped by the document key plus the
    word, so it runs inside the documents' partitions without a shuffle."""
    occ = docs.select(*DOC_COLS, "copies", F.explode(words(F.col("text"))).alias("word"))
    occ = occ.join(bounded_broadcast(lexicon.select("word")), "word", "left_semi")
    return occ.groupBy(*DOC_COLS, "copies", "word").agg(F.count(F.lit(1)).cast("bigint").alias("tf"))


def seed_postings(online_seeds: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(seed_id, label, text, word, tf) for each lexicon word of each online seed."""
    occ = online_seeds.select("seed_id", "label", "text",
                              F.explode(words(F.col("text"))).alias("word"))
    occ = occ.join(bounded_broadcast(lexicon.select("word")), "word", "left_semi")
    return occ.groupBy("seed_id", "label", "text", "word").agg(
        F.count(F.lit(1)).cast("bigint").alias("tf"))


def inverted_index(docs: DataFrame, online_seeds: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The lexical index: per lexicon word, every document and online seed
    holding it, with the word's occurrences (tf) and the text's copies."""
    d = doc_postings(docs, lexicon).select(
        "word", "role", F.lit(None).cast("bigint").alias("seed_id"), "user_id", "msg_id",
        "text", "tf", "copies")
    s = seed_postings(online_seeds, lexicon).select(
        "word", F.lit("seed").alias("role"), "seed_id", F.col("label").alias("user_id"),
        F.lit("").alias("msg_id"), "text", "tf", F.lit(1).cast("bigint").alias("copies"))
    return d.unionByName(s)


def posting_list_sizes(index: DataFrame) -> DataFrame:
    """Per word: document entries (tf * copies), seed entries, the candidate
    pair entries they multiply into, and the number of documents - the
    numbers to watch for skewed words."""
    is_seed = F.col("role") == "seed"
    return (index.groupBy("word").agg(
        F.coalesce(F.sum(F.when(~is_seed, F.col("tf") * F.col("copies"))), F.lit(0))
        .cast("bigint").alias("doc_entries"),
        F.coalesce(F.sum(F.when(is_seed, F.col("tf"))), F.lit(0)).cast("bigint").alias("seed_entries"),
        F.count(F.when(~is_seed, 1)).cast("bigint").alias("n_docs"))
        .select("word", "doc_entries", "seed_entries",
                (F.col("doc_entries") * F.col("seed_entries")).alias("pair_entries"), "n_docs"))
