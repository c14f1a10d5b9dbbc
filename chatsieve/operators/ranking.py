"""Top-k slots per document, the wide output row, and keyword-rule tagging.

A document's slots are the best entries of a list in which each candidate
pair appears ``min(k, mult)`` times (``rank='reference'``: the original
index emitted a pair once per shared word occurrence, so one seed can fill
every slot) or once (``rank='distinct'``).  Ties are broken by a fixed order
so that results never depend on shuffle order.  The ranking is a window over
the documents' existing partitioning, cut to k rows per document inside each
task (Spark's window group limit), so no extra shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.sizing import bounded_broadcast
from chatsieve.functions.text import words

# Scores are compared after rounding to this many decimals, so that
# mathematically equal scores summed in a different order still tie and
# fall to the tie-breaking columns.
SCORE_DECIMALS = 9


def repeat_pairs(pairs: DataFrame, k: int, rank: str = "reference") -> DataFrame:
    """Each pair repeated ``min(k, mult)`` times, or once for ``rank='distinct'``."""
    if rank == "distinct":
        return pairs
    if rank != "reference":
        raise ValueError(f"rank must be 'reference' or 'distinct', not {rank!r}")
    copies = F.least(F.col("mult"), F.lit(k)).cast("int")
    return pairs.withColumn("_rep", F.explode(F.sequence(F.lit(1), copies))).drop("_rep")


def top_k(entries: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The best ``k`` entries per key, numbered 1..k in ``slot``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return entries.withColumn("slot", F.row_number().over(w)).where(F.col("slot") <= k)


def lexical_order() -> list[Column]:
    """Score descending, then seed label, n_shared descending, seed id."""
    return [F.desc(F.round("score", SCORE_DECIMALS)), F.asc("label"), F.desc("n_shared"),
            F.asc("seed_id")]


def _slot_struct(fields: list[tuple]) -> Column:
    return F.struct(F.col("slot").cast("int").alias("slot"), *[F.col(c) for c, _ in fields])


def _null_like(df: DataFrame, expr: Column) -> Column:
    return F.lit(None).cast(df.select(expr.alias("_x")).schema["_x"].dataType)


def _slot_columns(slots_col: Column, fields: list[tuple], k: int) -> list[Column]:
    cols = []
    for i in range(1, k + 1):
        chosen = F.try_element_at(slots_col, F.lit(i))
        for c, pad in fields:
            cols.append(F.coalesce(chosen[c], F.lit(pad)).alias(f"{c}_{i}"))
    return cols


def wide_slots(docs: DataFrame, slots: DataFrame, keys: list[str], fields: list[tuple],
               k: int) -> DataFrame:
    """One row per document with ``k`` groups of slot columns.

    ``fields`` lists (column, pad value) pairs; a missing slot holds the
    pads, and documents without any slot get only pads.  Documents and slots
    are stacked and gathered by one aggregation on the document key (at most
    k slots each), so the documents' partitioning is reused and no join is
    needed.
    """
    slot = _slot_struct(fields)
    no_slot = _null_like(slots, slot)
    facts = (docs.select(*keys, no_slot.alias("_slot"))
             .unionByName(slots.select(*keys, slot.alias("_slot"))))
    per_doc = facts.groupBy(*keys).agg(F.array_sort(F.collect_list("_slot")).alias("_slots"))
    return per_doc.select(*keys, *_slot_columns(F.col("_slots"), fields, k))


def long_slots(docs: DataFrame, slots: DataFrame, keys: list[str], fields: list[tuple],
               k: int) -> DataFrame:
    """``k`` rows per document (slot 1..k); missing slots hold the pads and
    a null seed_id."""
    grid = docs.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(k))).alias("slot"))
    joined = grid.join(slots.select(*keys, "slot", "seed_id", *[c for c, _ in fields]),
                       [*keys, "slot"], "left")
    return joined.select(*keys, F.col("slot").cast("int"), "seed_id",
                         *[F.coalesce(F.col(c), F.lit(pad)).alias(c) for c, pad in fields])


def repeated(best: Column, k: int, rank: str = "reference") -> Column:
    """The slots of a document from the array of its best entries, as
    ``repeat_pairs`` and ``top_k`` choose them from rows."""
    if rank == "distinct":
        return F.slice(best, 1, k)
    if rank != "reference":
        raise ValueError(f"rank must be 'reference' or 'distinct', not {rank!r}")
    return F.slice(F.flatten(F.transform(
        best, lambda s: F.array_repeat(s, F.least(s["mult"], F.lit(k)).cast("int")))), 1, k)


def with_rule_hits(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """``docs`` with ``hits``: the sorted (word, label) array of the rules whose
    word the text holds.  Rules are a short curated list, sent as one row."""
    listed = rules.agg(F.array_sort(F.collect_list(F.struct("word", "label"))).alias("_rules"))
    return (docs.withColumn("_words", words(F.col("text"))).crossJoin(F.broadcast(listed))
            .withColumn("hits", F.filter("_rules", lambda rule: F.array_contains("_words", rule["word"])))
            .drop("_words", "_rules"))


def wide_tagged(found: DataFrame, keys: list[str], fields: list[tuple], k: int) -> DataFrame:
    """One wide row per document with its ``slots`` and rule ``hits``: ``k`` slot
    groups and the reported hit.  Both are in the row, so nothing is shuffled."""
    wide = found.select(*keys, "hits", *_slot_columns(F.col("slots"), fields, k))
    hit = keyword_hit(F.col("hits"), F.col("label_1"))
    return (wide.withColumn("hit_word", F.coalesce(hit["word"], F.lit("")))
            .withColumn("hit_label", F.coalesce(hit["label"], F.lit("")))
            .drop("hits"))


def rule_hits(docs: DataFrame, rules: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., word, label): each distinct rule word of each document."""
    occ = docs.select(*keys, F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    return occ.join(bounded_broadcast(rules.select("word", "label")), "word", "inner")


def keyword_hit(hits: Column, top_label: Column) -> Column:
    """Choose the reported rule hit from a document's sorted (word, label)
    array: none gives null, one is reported whatever the top label, and of
    several the smallest word whose label equals the top label, if any."""
    n = F.size(hits)
    matching = F.filter(hits, lambda h: h["label"] == top_label)
    return (F.when(n == 0, F.lit(None))
            .when(n == 1, F.try_element_at(hits, F.lit(1)))
            .otherwise(F.try_element_at(matching, F.lit(1))))
