"""Copies of the messages for people who must not see who wrote what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.sizing import bounded_broadcast
from chatsieve.operators import corpus as C
from chatsieve.sources.tables import ScreeningInputs


def keyed_hash(secret: str, *ids: str) -> Column:
    """SHA-256 of a secret and some ids, parted by tabs.  Without the secret,
    an id can't be found again by hashing guesses."""
    return F.sha2(F.concat_ws("\t", F.lit(secret), *ids), 256)


def deidentify(messages: DataFrame, secret: str, least_senders: int = 5) -> DataFrame:
    """``user_id, msg_id, text`` of every message with hashed ids, in which each
    word that fewer than ``least_senders`` senders use is replaced by ``*``.

    A sender counts once for a word, however often they repeat it.  Spaces stay
    as they are.  Equal ids stay equal, so the jobs find the same repeats.
    """
    text_words = F.split("text", " ", -1)
    rows = C.materialize(messages.select(F.monotonically_increasing_id().alias("row"), "user_id", "msg_id", "text"))
    used = rows.select("row", "user_id", F.explode(F.array_distinct(text_words)).alias("word")).where("word != ''")
    common = C.materialize(used.select("word", "user_id").distinct().groupBy("word")
                           .agg(F.count(F.lit(1)).alias("senders"))
                           .where(F.col("senders") >= least_senders).select("word"))
    rare = (used.join(bounded_broadcast(common), "word", "left_anti")
            .groupBy("row").agg(F.collect_set("word").alias("rare")))
    hidden = F.transform(text_words, lambda w: F.when(F.array_contains("rare", w), "*").otherwise(w))
    return rows.join(rare, "row", "left").select(
        keyed_hash(secret, "user_id").alias("user_id"), keyed_hash(secret, "user_id", "msg_id").alias("msg_id"),
        F.when(F.col("rare").isNull(), F.col("text")).otherwise(F.array_join(hidden, " ")).alias("text"))


def deidentify_messages(spark: SparkSession, folder: str, secret: str = "test") -> DataFrame:
    """The valid messages with hashed ids and without rare words.  For real
    use, pass a secret that only the owners of the messages know."""
    return deidentify(ScreeningInputs.from_folder(spark, folder).messages, secret)
