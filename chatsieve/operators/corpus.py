"""Corpus operators: words, copies, vocabularies and occurrence counts.

Counts are of word *occurrences*, not of documents.  Every aggregation is a
Spark hash aggregate, so repeated keys (a filler word that occurs more often
than there are rows, one bot account sending a tenth of the traffic) are
combined inside each map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.sizing import bounded_broadcast
from chatsieve.functions.text import words

DOC_KEY = ["user_id", "msg_id", "text"]


def with_tokens(df: DataFrame, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """Add the word list of a text (see ``functions.text.words``)."""
    return df.withColumn(out, words(F.col(text_col)))


def message_tokens(messages: DataFrame) -> DataFrame:
    """user_id, msg_id, text and tokens of each valid message row."""
    return messages.select(*DOC_KEY, words(F.col("text")).alias("tokens"))


def message_copies(messages: DataFrame) -> DataFrame:
    """One row per distinct (user_id, msg_id, text) with its number of rows."""
    return messages.groupBy(*DOC_KEY).agg(F.count(F.lit(1)).alias("copies"))


def repeat_rows(df: DataFrame, times: str, step: int = 10_000) -> DataFrame:
    """Each row as often as its column ``times`` says, made in steps so that
    no array grows with the largest number."""
    steps = df.withColumn("_from", F.explode(F.expr(f"sequence(0L, {times} - 1, {step}L)")))
    return steps.withColumn("_from", F.explode(F.expr(
        f"sequence(1L, least({times} - _from, {step}L))"))).drop("_from")


def seed_copies(seeds: DataFrame) -> DataFrame:
    """One row per distinct (label, text) of the seeds, with the number of
    seeds holding it and the smallest of their ids."""
    return seeds.groupBy("label", "text").agg(
        F.count(F.lit(1)).alias("copies"), F.min("seed_id").alias("min_seed_id"))


def exploded_words(df: DataFrame, keep: list[str], keep_empty: bool = True,
                   text_col: str = "text") -> DataFrame:
    """One row per word occurrence of each text, with the ``keep`` columns."""
    out = df.select(*keep, F.explode(words(F.col(text_col))).alias("word"))
    if not keep_empty:
        out = out.where(F.col("word") != "")
    return out


def word_postings(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, word, tf``: each distinct word of each text with its occurrences.

    Equal words are neighbours once a text's words are sorted, so they are counted
    inside the row and no text is shuffled.
    """
    rows = docs.select(*keys, F.array_sort(words(F.col("text"))).alias("_sorted"))
    placed = F.transform("_sorted", lambda w, i: F.struct(w.alias("word"), (i + 1).alias("end")))
    rows = rows.select(*keys, F.filter(
        placed, lambda s: ~s["word"].eqNullSafe(F.get("_sorted", s["end"]))).alias("_ends"))
    # The outer form keeps Spark from sorting the words again to test for empty arrays.
    return rows.select(*keys, F.inline_outer(F.transform("_ends", lambda s, i: F.struct(
        s["word"].alias("word"),
        (s["end"] - F.coalesce(F.get("_ends", i - 1)["end"], F.lit(0))).cast("bigint").alias("tf"))))).where("tf is not null")


def seed_vocabulary(seeds: DataFrame, unit: str = "token", keep_empty: bool = True) -> DataFrame:
    """Distinct words of all seeds.

    ``unit='whole_text'`` takes each seed text as one word, which is how the
    semantic job originally read its seed vocabulary (only one-word seeds can
    then equal a word of a message).
    """
    if unit == "whole_text":
        return seeds.select(F.col("text").alias("word")).distinct()
    if unit != "token":
        raise ValueError(f"unit must be 'token' or 'whole_text', not {unit!r}")
    return exploded_words(seeds, [], keep_empty=keep_empty).distinct()


def term_counts(df: DataFrame, terms: DataFrame | None = None, keep_empty: bool = True,
                weight_col: str | None = None, out: str = "tf") -> DataFrame:
    """Occurrences of each word in the texts of ``df``, optionally only of the
    words in ``terms`` (a one-column ``word`` table, broadcast when small).

    With ``weight_col`` each occurrence counts that column's value (the
    number of copies of a collapsed text).
    """
    keep = [weight_col] if weight_col else []
    occ = exploded_words(df, keep, keep_empty=keep_empty)
    if terms is not None:
        occ = occ.join(bounded_broadcast(terms.select("word")), "word", "left_semi")
    value = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    return occ.groupBy("word").agg(value.cast("bigint").alias(out))


def corpus_statistics(messages: DataFrame, vocabulary: DataFrame,
                      keep_empty: bool = True) -> DataFrame:
    """Message count and vocabulary-word counts in a single pass.

    Returns rows ``(word, corpus_tf, n_rows)``: one per vocabulary word that
    occurs in the messages, plus rows with a null word that hold the count of
    messages (``n_rows`` summed over all rows is N).  Non-vocabulary words map
    to the null key before the shuffle, so each map task sends at most one
    row per vocabulary word plus one.
    """
    vocab = bounded_broadcast(vocabulary.select("word").distinct()
                              .withColumn("in_vocab", F.lit(True)))
    occ = messages.select(F.posexplode_outer(words(F.col("text"))).alias("pos", "word"))
    if not keep_empty:
        occ = occ.withColumn("word", F.when(F.col("word") != "", F.col("word")))
    occ = occ.join(vocab, "word", "left")
    return (occ.groupBy(F.when(F.col("in_vocab"), F.col("word")).alias("word"))
            .agg(F.count("in_vocab").cast("bigint").alias("corpus_tf"),
                 F.sum(F.when(F.coalesce(F.col("pos") == 0, F.lit(True)), 1).otherwise(0))
                 .cast("bigint").alias("n_rows")))


def materialize(df: DataFrame) -> DataFrame:
    """Compute an intermediate result once and cut its lineage.

    Used where several branches of one job read the same shuffled table
    (collapsed documents, corpus statistics, weights): without it Catalyst
    pushes each branch's filters below the shared aggregation and the scan
    and shuffle run once per branch.  The result is written to the session's
    shared checkpoint folder, so losing an executor does not recompute it,
    and it keeps its hash partitioning, so later per-key steps still need no
    shuffle.
    """
    from chatsieve.session import shared_root
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stats_counts(stats: DataFrame) -> DataFrame:
    """The word counts of ``corpus_statistics``: (word, corpus_tf)."""
    return stats.where(F.col("word").isNotNull()).select("word", "corpus_tf")


def stats_total(stats: DataFrame) -> DataFrame:
    """The message count of ``corpus_statistics``: one row (n_messages)."""
    return stats.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_messages"))


def count_rows(df: DataFrame, out: str) -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(out))


def corpus_size(messages: DataFrame, seeds: DataFrame) -> DataFrame:
    """One row: the valid message count N and the valid seed count."""
    return count_rows(messages, "n_messages").select(
        "n_messages", count_rows(seeds, "n_seeds").scalar().alias("n_seeds"))


def label_term_counts(seeds: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Occurrences of each word in each label's seeds (repeats count)."""
    return (exploded_words(seeds, ["label"], keep_empty=keep_empty)
            .groupBy("label", "word").agg(F.count(F.lit(1)).cast("bigint").alias("seed_tf")))


def label_max_tf(seeds: DataFrame) -> DataFrame:
    """Per label: largest word count, number of distinct words and of seeds.

    Labels whose seeds hold no non-empty word have no row.
    """
    counts = label_term_counts(seeds).groupBy("label").agg(
        F.max("seed_tf").alias("max_tf"), F.count(F.lit(1)).cast("bigint").alias("n_words"))
    n_seeds = seeds.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("n_seeds"))
    return counts.join(n_seeds, "label", "inner")


# Term lists up to this length go into the plan itself.  Their words are curated
# by people, so a list that long already takes only a few megabytes.
MOST_LISTED_TERMS = 100_000


def listed_terms(terms: DataFrame, col: str = "word") -> list[str] | None:
    """The distinct values of a lookup table, or None if there are too many."""
    found = terms.select(col).where(F.col(col).isNotNull()).distinct().limit(MOST_LISTED_TERMS + 1).collect()
    return [row[0] for row in found] if len(found) <= MOST_LISTED_TERMS else None


def holds_any(tokens: Column, terms: list[str]) -> Column:
    """True when a word list holds at least one of ``terms``.

    Spark keeps the terms as a hashed set, so a word costs one lookup however
    many terms there are.  (The text form builds that set in one step; Column
    objects would be made one by one.)
    """
    if not terms:
        return F.lit(False)
    quoted = ("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in terms)
    return F.call_function("exists", tokens, F.expr(f"word -> word IN ({', '.join(quoted)})"))


def filter_by_terms(df: DataFrame, terms: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows of ``df`` whose text holds at least one word of ``terms``.

    Rows are screened at the scan, with neither a join nor a shuffle.  A term
    table too long for that is joined to the words instead, which a stream
    cannot do.
    """
    listed = listed_terms(terms)
    if listed is not None:
        return df.where(holds_any(words(F.col(text_col)), listed))
    rows = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    occ = rows.select("_row", F.explode(F.array_distinct(words(F.col(text_col)))).alias("word"))
    held = occ.join(terms.select("word").distinct(), "word").select("_row").distinct()
    return rows.join(held, "_row", "left_semi").drop("_row")
