"""Finding lexicon words that cause wrong matches.

The lexical match is measured on the labelled online seeds, each matched
against the seeds of other texts, once with the whole lexicon and once without
each of its words.  Leaving out a word changes only pairs of texts of which one
holds it, so all words are tried in one job: each pair is scored again for the
lexicon words of its own two texts.  The two words at most that set the scale of all
weights (the largest seed count, the smallest weight) get a run of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.functions.sizing import bounded_broadcast
from chatsieve.functions.text import words
from chatsieve.operators import corpus as C
from chatsieve.operators import index as I
from chatsieve.operators import similarity as S
from chatsieve.operators import weights as W
from chatsieve.operators.ranking import SCORE_DECIMALS
from chatsieve.plans import lexical as L
from chatsieve.sources.tables import ScreeningInputs


def place(g_a: Column, g_b: Column, g_shared: Column) -> Column:
    """What candidates are ordered by, the best first: score, then label."""
    score = S.overlap_score(g_shared / (g_a + g_b - g_shared), F.col("n_shared"))
    return F.struct((-F.round(score, SCORE_DECIMALS)).alias("score"), F.col("label").alias("label"))


def text_pairs(texts: DataFrame, lexicon: DataFrame, weights: DataFrame) -> DataFrame:
    """Each text ``a`` with each other text ``b`` sharing a lexicon word.

    ``texts`` holds ``id, label, words``.  ``held_a`` and ``held_b`` are the
    lexicon words of the texts, with what their weights add to the plain count.
    """
    held = (texts.select("id", F.explode("words").alias("word"))
            .join(bounded_broadcast(lexicon), "word", "left_semi")
            .join(bounded_broadcast(S.weight_excess(weights)), "word", "left")
            .select("id", "word", F.coalesce("gx", F.lit(0.0)).alias("gx")))
    sides = texts.join(held.groupBy("id").agg(
        F.sum("gx").alias("gx"), F.collect_list(F.struct("word", "gx")).alias("held")), "id")
    shared = (held.withColumnRenamed("id", "a").join(held.select(F.col("id").alias("b"), "word"), "word")
              .where("a != b").groupBy("a", "b")
              .agg(F.sum("gx").alias("gx_shared"), F.count(F.lit(1)).alias("n_held")))
    for side in "ab":
        own = sides.select(F.col("id").alias(side), F.col("words").alias(f"words_{side}"),
                           F.col("held").alias(f"held_{side}"),
                           (F.size("words") + F.col("gx")).alias(f"g_{side}"), *(["label"] if side == "b" else []))
        shared = shared.join(bounded_broadcast(own), side)
    return (shared.withColumn("n_shared", F.size(F.array_intersect("words_a", "words_b")))
            .withColumn("g_shared", F.col("n_shared") + F.col("gx_shared"))
            .withColumn("place", place(F.col("g_a"), F.col("g_b"), F.col("g_shared")))
            .drop("words_a", "words_b", "gx_shared"))


def best_labels(pairs: DataFrame) -> DataFrame:
    """``a, found``: the label of each text's best match."""
    return pairs.groupBy("a").agg(F.min("place")["label"].alias("found"))


def changed_matches(pairs: DataFrame) -> DataFrame:
    """``word, a, found``: the label of each text's best match (null: none)
    without a lexicon word that the text or one of its candidates holds."""
    ranked = C.materialize(pairs.withColumn(
        "rank", F.row_number().over(Window.partitionBy("a").orderBy("place", "b"))))
    tried = ranked.withColumn("left_out", F.explode(F.array_union("held_a", "held_b")))
    word, gx = F.col("left_out.word"), F.col("left_out.gx")
    in_a, in_b = F.array_contains("held_a", F.col("left_out")), F.array_contains("held_b", F.col("left_out"))
    less = lambda total, holds: F.col(total) - F.when(holds, gx).otherwise(0.0)
    again = F.when(F.col("n_held") > (in_a & in_b).cast("int"),
                   place(less("g_a", in_a), less("g_b", in_b), less("g_shared", in_a & in_b)))
    tried = tried.select("a", word.alias("word"), "rank", again.alias("again"))
    # The best candidate that the word leaves alone has the first rank missing here.
    nth = F.row_number().over(Window.partitionBy("a", "word").orderBy("rank"))
    best = tried.withColumn("nth", nth).groupBy("a", "word").agg(
        F.min("again").alias("again"), (F.count(F.when(F.col("nth") == F.col("rank"), 1)) + 1).alias("rank"))
    others = ranked.select("a", F.col("rank").cast("bigint").alias("rank"), "place")
    return best.join(others, ["a", "rank"], "left").select(
        "word", "a", F.least("again", "place")["label"].alias("found"))


def scale_setting_words(seed_counts: DataFrame, weights: DataFrame) -> list[str]:
    """The words without which all other weights change: the only one with the
    largest seed count and the only one with the smallest finite weight."""
    counts = seed_counts.orderBy(F.desc("seed_tf")).select("word", "seed_tf").take(2)
    least = weights.where("rel_weight is not null").orderBy("weight").select("word", "weight").take(2)
    return sorted({top[0][0] for top in (counts, least) if top and (len(top) == 1 or top[0][1] != top[1][1])})


def audit_lexicon(online_seeds: DataFrame, lexicon: DataFrame, n_messages: DataFrame, seed_counts: DataFrame,
                  corpus_counts: DataFrame, weights: DataFrame) -> DataFrame:
    """``word, n_correct, n_wrong, correct_change, wrong_change`` per lexicon word.

    The first two count the seeds whose best match has their own or another
    label when the word is left out; a word with a negative ``wrong_change``
    causes wrong matches.  A seed never matches its own text.
    """
    texts = C.materialize(online_seeds.groupBy("text").agg(F.min("label").alias("label")).select(
        F.monotonically_increasing_id().alias("id"), "text", "label", F.array_distinct(words(F.col("text"))).alias("words")))
    seeds = C.materialize(online_seeds.groupBy("text", "label").agg(F.count(F.lit(1)).alias("n"))
                          .join(texts.select("text", F.col("id").alias("a")), "text").select("a", "label", "n"))
    texts = texts.drop("text")

    def outcome(found: str, name: str) -> list[Column]:
        own = F.col("label") == F.col(found)
        return [F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias(f"{name}_correct"),
                F.coalesce(F.sum(F.when(~own, F.col("n"))), F.lit(0)).alias(f"{name}_wrong")]

    pairs = C.materialize(text_pairs(texts, lexicon, weights))
    whole = C.materialize(best_labels(pairs).withColumnRenamed("found", "before"))
    correct, wrong = seeds.join(whole, "a").agg(*outcome("before", "whole")).first()
    changes = (changed_matches(pairs).join(whole, "a").where("not found <=> before").join(seeds, "a")
               .groupBy("word").agg(*outcome("found", "new"), *outcome("before", "old"))
               .select("word", (F.col("new_correct") - F.col("old_correct")).alias("correct_change"),
                       (F.col("new_wrong") - F.col("old_wrong")).alias("wrong_change")))

    rescaled = scale_setting_words(seed_counts, weights)
    changes = changes.where(~F.col("word").isin(rescaled))
    for word in rescaled:
        rest = F.col("word") != word
        new_weights = C.materialize(W.lexicon_weights(
            seed_counts.where(rest), corpus_counts.where(rest), n_messages.scalar()))
        found = best_labels(text_pairs(texts, lexicon.where(rest), new_weights))
        changes = changes.unionByName(
            seeds.join(found, "a").agg(*outcome("found", "new")).select(
                F.lit(word).alias("word"), (F.col("new_correct") - correct).alias("correct_change"),
                (F.col("new_wrong") - wrong).alias("wrong_change")))

    change = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("correct_change", "wrong_change")}
    return lexicon.join(changes, "word", "left").select(
        "word", (change["correct_change"] + correct).alias("n_correct"),
        (change["wrong_change"] + wrong).alias("n_wrong"),
        *[value.alias(name) for name, value in change.items()])


def audit_lexicon_words(spark: SparkSession, folder: str) -> DataFrame:
    """How the lexical match of the stored seeds changes without each lexicon word."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    online, _ = I.split_seeds(inputs.seeds, inputs.online_labels)
    n_messages, seed_counts, weights, corpus_counts = L.weight_tables(inputs.messages, inputs.seeds, inputs.lexicon)
    return audit_lexicon(online, inputs.lexicon, n_messages, seed_counts, corpus_counts, weights)
