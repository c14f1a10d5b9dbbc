"""Keyword weights kept up to date day by day from stored word counts.

Each day's messages are counted once and the counts are stored.  The weights of
any day follow from the counts up to it, so a new day costs one scan of its own
messages, and the seeds may change at any time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import utc_day, words
from chatsieve.operators import corpus as C
from chatsieve.operators import weights as W
from chatsieve.session import fresh_folder
from chatsieve.sources.tables import ScreeningInputs


def count_days(messages: DataFrame) -> DataFrame:
    """``arrival_day, word, tf, n_messages``: the occurrences of every non-empty
    word on each UTC day.  ``n_messages`` counts the messages that begin with the
    word, so its sum over a day is the number of all messages; those without a
    first word count under the null word."""
    occ = messages.select(utc_day(F.col("received_at")).alias("arrival_day"),
                          F.posexplode_outer(words(F.col("text"))).alias("pos", "word"))
    return occ.groupBy("arrival_day", F.when(F.col("word") != "", F.col("word")).alias("word")).agg(
        F.count(F.lit(1)).alias("tf"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_messages"))


def add_days(messages: DataFrame, store: str) -> None:
    """Count the messages of one or more whole days into the folder ``store``.

    Nothing is ever deleted there.  A day that is added again takes the place of
    its earlier counts when they are read.
    """
    run = f"at-{time.time_ns():020d}-{uuid.uuid4().hex}"
    count_days(messages).write.partitionBy("arrival_day").parquet(f"{store}/run={run}")


def stored_days(spark: SparkSession, store: str) -> DataFrame:
    """The stored counts, each day as it was last added."""
    counts = spark.read.schema("word string, tf long, n_messages long, run string, arrival_day date").parquet(store)
    last = counts.groupBy("arrival_day").agg(F.max("run").alias("run"))
    return counts.join(F.broadcast(last), ["arrival_day", "run"]).drop("run")


def keywords_by_day(counts: DataFrame, seeds: DataFrame) -> DataFrame:
    """The keyword job's rows for every stored day, from the counts of all days
    up to it: ``arrival_day, label, word, n_messages, seed_tf, corpus_tf, weight``."""
    until = Window.orderBy("arrival_day")
    # One row per day.
    days = C.materialize(counts.groupBy("arrival_day").agg(F.sum("n_messages").alias("n")).select(
        "arrival_day", F.sum("n").over(until).alias("n_messages")))
    label_counts = C.materialize(C.label_term_counts(seeds))
    each_day = F.explode(days.agg(F.collect_list("arrival_day")).scalar()).alias("arrival_day")
    vocabulary = label_counts.select("word").distinct()
    known = counts.join(vocabulary, "word", "left_semi").select("word", "arrival_day", "tf")
    totals = (vocabulary.select("word", each_day).join(known, ["word", "arrival_day"], "left")
              .select("word", "arrival_day", F.coalesce(F.sum("tf").over(until.partitionBy("word")), F.lit(0)).alias("corpus_tf")))
    largest = F.max("seed_tf").over(Window.partitionBy("label"))
    weight = W.keyword_weight(F.col("seed_tf"), F.col("max_tf"), F.col("corpus_tf"), F.col("n_messages"))
    return (label_counts.withColumn("max_tf", largest).join(totals, "word").join(F.broadcast(days), "arrival_day")
            .select("arrival_day", "label", "word", "n_messages", "seed_tf", "corpus_tf", weight.alias("weight")))


# ---- queries over a folder of tables ---------------------------------------

def update_label_keywords_daily(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Each day's keyword weights.  The stored messages stand for a past, which
    is counted together, and a new day, which is then added to it."""
    inputs, store = ScreeningInputs.from_folder(spark, folder), store or fresh_folder(spark, "word-counts")
    newest = F.timestamp_micros(F.floor(inputs.messages.agg(F.max(F.unix_micros("received_at"))).scalar() / 86_400_000_000)
                                * 86_400_000_000)
    add_days(inputs.messages.where(F.col("received_at") < newest), store)
    add_days(inputs.messages.where(F.col("received_at") >= newest), store)
    return keywords_by_day(stored_days(spark, store), inputs.seeds)
