"""Word weights of the keyword job and of the lexical matcher.

Both use an inverse corpus frequency built from *occurrence* counts:
``q = (N + 1) / (c(w) + 1)``, by default truncated to an integer as the
original jobs did.  When a word occurs more often than there are messages
the truncated ratio is 0 and the weight is -Infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.sizing import bounded_broadcast

NEG_INF = float("-inf")


def idf_ratio(n_messages: Column, corpus_tf: Column, idf: str = "integer") -> Column:
    """``(N + 1) / (c + 1)``: truncating integer division for
    ``idf='integer'``, real division for ``idf='real'``."""
    num = n_messages.cast("bigint") + F.lit(1)
    den = corpus_tf.cast("bigint") + F.lit(1)
    if idf == "integer":
        return F.call_function("div", num, den)
    if idf == "real":
        return num.cast("double") / den.cast("double")
    raise ValueError(f"idf must be 'integer' or 'real', not {idf!r}")


def log10_or_neg_inf(q: Column) -> Column:
    """log10(q), and -Infinity where q is 0 (Spark's log10(0) is null)."""
    return F.when(q <= 0, F.lit(NEG_INF)).otherwise(F.log10(q.cast("double")))


def keyword_weight(seed_tf: Column, max_tf: Column, corpus_tf: Column, n_messages: Column,
                   idf: str = "integer") -> Column:
    """``(0.5 + 0.5 * seed_tf / max_tf) * log10(q)``, -Infinity where q is 0."""
    tf_part = F.lit(0.5) + F.lit(0.5) * seed_tf.cast("double") / max_tf.cast("double")
    q = idf_ratio(n_messages, corpus_tf, idf)
    return F.when(q == 0, F.lit(NEG_INF)).otherwise(tf_part * F.log10(q.cast("double")))


def keyword_weights(label_counts: DataFrame, corpus_counts: DataFrame,
                    n_messages: Column, idf: str = "integer") -> DataFrame:
    """Weigh each (label, word) by augmented term frequency times the IDF term.

    T is the label's largest seed_tf, and ``corpus_tf = c(w)`` is 0 for words
    not in the corpus.  The label maxima are a tiny per-label aggregate joined
    back by broadcast, so the keyword rows are never shuffled by label.
    """
    label_max = label_counts.groupBy("label").agg(F.max("seed_tf").alias("max_tf"))
    joined = (label_counts.join(corpus_counts, "word", "left")
              .join(bounded_broadcast(label_max), "label", "inner")
              .withColumn("corpus_tf", F.coalesce(F.col("corpus_tf"), F.lit(0)).cast("bigint")))
    weight = keyword_weight(F.col("seed_tf"), F.col("max_tf"), F.col("corpus_tf"), n_messages, idf)
    return joined.select("label", "word", "seed_tf", "corpus_tf", weight.alias("weight"))


def lexicon_weights(seed_counts: DataFrame, corpus_counts: DataFrame,
                    n_messages: Column, idf: str = "integer") -> DataFrame:
    """Global weights of the lexicon words found in both seeds and messages.

    ``weight = 0.6 + 0.4 * (s / M) * log10(q)``, M the largest seed count of
    any lexicon word (taken before the corpus join), -Infinity when q is 0.
    ``rel_weight`` divides by the smallest finite weight, so it is at least 1;
    it is null for a -Infinity weight, and such a word then counts as an
    ordinary word in the overlap score.
    """
    max_seed_tf = seed_counts.agg(F.max("seed_tf")).scalar()
    joined = seed_counts.join(corpus_counts, "word", "inner")
    q = idf_ratio(n_messages, F.col("corpus_tf"), idf)
    ratio = F.col("seed_tf").cast("double") / max_seed_tf.cast("double")
    if idf == "integer":
        weight = F.when(q == 0, F.lit(NEG_INF)).otherwise(
            F.lit(0.6) + F.lit(0.4) * ratio * F.log10(q.cast("double")))
    else:
        weight = F.lit(0.6) + F.lit(0.4) * ratio * F.log10(q)
    weighted = joined.select("word", "seed_tf", "corpus_tf", weight.alias("weight"))
    finite = F.col("weight") > F.lit(NEG_INF)
    min_weight = weighted.where(finite).agg(F.min("weight")).scalar()
    return weighted.withColumn(
        "rel_weight", F.when(finite, F.col("weight") / min_weight))


def weight_bounds(seed_counts: DataFrame, weights: DataFrame, n_messages: Column) -> DataFrame:
    """One row: N, the largest lexicon seed count M, the smallest finite
    weight, and the number of finitely weighted words."""
    finite = weights.where(F.col("weight") > F.lit(NEG_INF))
    return finite.agg(
        F.min("weight").alias("min_weight"),
        F.count(F.lit(1)).cast("bigint").alias("n_weighted"),
    ).select(
        n_messages.cast("bigint").alias("n_messages"),
        seed_counts.agg(F.max("seed_tf")).scalar().cast("bigint").alias("max_seed_tf"),
        "min_weight", "n_weighted")
