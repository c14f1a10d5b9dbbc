"""Reports built on the screening jobs, for reviewers and lexicon curators.

All of them aggregate job results with map-side combined hash aggregates;
per-sender and per-label groups may be heavily skewed (one bot account sends
a tenth of all messages), which partial aggregation absorbs before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import utc_day, words
from chatsieve.operators import corpus as C
from chatsieve.operators.ranking import SCORE_DECIMALS
from chatsieve.plans import lexical as L
from chatsieve.plans import semantic as SM
from chatsieve.plans.cleaning import clean
from chatsieve.sources.tables import ScreeningInputs

KEY = ["user_id", "msg_id", "text"]


def label_summary(matches: DataFrame) -> DataFrame:
    """Per top label ('' for rows without a match): rows, rows with a rule
    hit, and mean top score."""
    return matches.groupBy(F.col("label_1").alias("label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_docs"),
        F.count(F.when(F.col("hit_word") != "", 1)).cast("bigint").alias("n_hits"),
        F.avg("score_1").alias("mean_score"))


def sender_summary(matches: DataFrame) -> DataFrame:
    """Per sender: matched messages, rule hits, best top score and the
    smallest top label reaching it."""
    best = F.min(F.struct((-F.round("score_1", SCORE_DECIMALS)).alias("neg_score"), F.col("label_1").alias("label")))
    return matches.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_msgs"),
        F.count(F.when(F.col("hit_word") != "", 1)).cast("bigint").alias("n_hits"),
        F.max("score_1").alias("best_score"),
        best["label"].alias("best_label"))


def rule_hits_per_day(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per UTC arrival day and rule label: valid rows (repeats included)
    holding a word that resolves to that label.

    Rules are a short curated list, so each row finds its labels by itself and
    only the daily counts are shuffled.
    """
    by_label: dict[str, list[str]] = {}
    for word, label in rules.select("word", "label").toLocalIterator():
        by_label.setdefault(label, []).append(word)
    held = [F.when(C.holds_any(words(F.col("text")), terms), F.lit(label)) for label, terms in by_label.items()]
    labels = F.array_compact(F.array(*held)) if held else F.array().cast("array<string>")
    return messages.select(utc_day(F.col("received_at")).alias("arrival_day"), F.explode(labels).alias("label")).groupBy(
        "arrival_day", "label").agg(F.count(F.lit(1)).alias("n_messages"))


# ---- queries over a folder of tables ---------------------------------------

def top_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lexical matching summarised by top label."""
    return label_summary(L.match_seeds_lexical(spark, folder))


def user_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lexical matching of real messages summarised per sender."""
    rows = L._run(spark, folder).result.where(F.col("role") == "message")
    return sender_summary(rows)


def lexicon_word_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row per lexicon word: seed and corpus counts, weight, rule label."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    _, seed_tf, weights, corpus_tf = L.weight_tables(inputs.messages, inputs.seeds, inputs.lexicon)
    weights = weights.select("word", "weight", "rel_weight")
    rules = inputs.rules.select("word", F.col("label").alias("rule_label"))
    out = (inputs.lexicon.join(seed_tf, "word", "left").join(corpus_tf, "word", "left")
           .join(weights, "word", "left").join(rules, "word", "left"))
    return out.select("word", F.coalesce("seed_tf", F.lit(0)).cast("bigint").alias("seed_tf"),
                      F.coalesce("corpus_tf", F.lit(0)).cast("bigint").alias("corpus_tf"),
                      "weight", "rel_weight", "rule_label")


def lexical_semantic_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Top lexical label against top semantic label, per message."""
    lexical = (L._run(spark, folder).result.where(F.col("role") == "message")
               .select(*KEY, F.col("label_1").alias("lexical_label")))
    semantic = SM.match_seeds_semantic_given_vectors(spark, folder).select(
        *KEY, F.col("label_1").alias("semantic_label"))
    joined = lexical.join(semantic, KEY, "inner")
    agree = ((F.col("lexical_label") != "") & (F.col("lexical_label") == F.col("semantic_label")))
    return joined.select(*KEY, "lexical_label", "semantic_label", agree.alias("agree"))


def daily_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Messages holding a direct rule word, per arrival day and label."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return rule_hits_per_day(inputs.messages, inputs.rules)


def match_cleaned_messages_lexical(spark: SparkSession, folder: str) -> DataFrame:
    """Lexical matching of the cleaned messages (emptied texts dropped)."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    # Stored, as the match reads each text several times and would clean it anew.
    cleaned = C.materialize(clean(inputs.messages, inputs.emoticons).select(*KEY)).where(F.col("text") != "")
    return L.match_lexical(cleaned, inputs.seeds, inputs.lexicon, inputs.rules,
                           inputs.online_labels).result.drop("role")
