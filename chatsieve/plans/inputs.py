"""The screening inputs as the jobs see them, one query per view.

Each ``name(spark, folder)`` function reads the stored tables in ``folder``
and returns a DataFrame; nothing is computed until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.sizing import bounded_broadcast
from chatsieve.operators import corpus as C
from chatsieve.sources.tables import ScreeningInputs, read_table
from chatsieve.sources import tables as T


def valid_chat_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message rows counted as messages: usable text, repeats kept."""
    return ScreeningInputs.from_folder(spark, folder).messages


def valid_seed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Seed rows used as labelled examples."""
    return ScreeningInputs.from_folder(spark, folder).seeds


def distinct_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """The suspicious words, exactly as stored (the empty word included)."""
    return T.distinct_terms(read_table(spark, folder, "lexicon_words"), "word")


def distinct_online_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The active labels, exactly as stored."""
    return T.distinct_terms(read_table(spark, folder, "online_labels"), "label")


def resolve_keyword_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule word with the label of its last listed position."""
    return T.resolve_keyword_rules(read_table(spark, folder, "keyword_rules"))


def message_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid message row with its word list."""
    return C.message_tokens(ScreeningInputs.from_folder(spark, folder).messages)


def message_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages with their number of copies."""
    return C.message_copies(ScreeningInputs.from_folder(spark, folder).messages)


def seed_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (label, text) examples with their number of seeds."""
    return C.seed_copies(ScreeningInputs.from_folder(spark, folder).seeds)


def seed_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words of all valid seeds, the empty word included."""
    return C.seed_vocabulary(ScreeningInputs.from_folder(spark, folder).seeds)


def seed_vocabulary_whole_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid seed text taken whole as one word."""
    return C.seed_vocabulary(ScreeningInputs.from_folder(spark, folder).seeds, unit="whole_text")


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """Valid message count N and valid seed count."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return C.corpus_size(inputs.messages, inputs.seeds)


def lexicon_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid message rows (repeats kept) holding at least one lexicon word."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return C.filter_by_terms(inputs.messages, inputs.lexicon)


def assign_doc_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of the lexical job with its role: 'message' to score,
    'seed' (online label) to match against, or 'offline_seed' scored as a
    message under user_id = label and msg_id = ''."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    online = inputs.online_labels.withColumn("online", F.lit(True))
    seeds = (inputs.seeds.join(bounded_broadcast(online), "label", "left")
             .select(F.when(F.col("online"), "seed").otherwise("offline_seed").alias("role"),
                     "seed_id", "label", F.col("label").alias("user_id"),
                     F.lit("").alias("msg_id"), "text"))
    messages = inputs.messages.select(
        F.lit("message").alias("role"), F.lit(None).cast("bigint").alias("seed_id"),
        F.lit(None).cast("string").alias("label"), "user_id", "msg_id", "text")
    return messages.unionByName(seeds)
