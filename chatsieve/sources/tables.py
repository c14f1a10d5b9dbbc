"""Readers for the stored screening tables (one Parquet dataset each).

A folder holds the tables under their names, for example
``<folder>/chat_messages.parquet``.  Readers only select columns; Spark
prunes the rest at the scan and pushes later filters into it.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import is_clean_field

MESSAGE_COLUMNS = ["user_id", "msg_id", "text", "sent_at", "received_at"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def valid_messages(chat_messages: DataFrame) -> DataFrame:
    """Message rows the screening jobs count: the text is a usable field.

    Repeated rows are all kept; the number of these rows is the corpus size
    N of the weighting formulas.  A text of only spaces is valid.
    """
    return chat_messages.select(*MESSAGE_COLUMNS).where(is_clean_field(F.col("text")))


def valid_seeds(seed_texts: DataFrame) -> DataFrame:
    """Seed rows usable as labelled examples: label and text are usable
    fields.  Repeated examples are kept; labels are not trimmed or folded."""
    return seed_texts.select("seed_id", "label", "text").where(
        is_clean_field(F.col("label")) & is_clean_field(F.col("text")))


def distinct_terms(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """The set of values of one column, exactly as stored (the empty string
    included), without nulls."""
    return df.select(F.col(col).alias(alias or col)).where(F.col(alias or col).isNotNull()).distinct()


def resolve_keyword_rules(keyword_rules: DataFrame) -> DataFrame:
    """One label per rule word: a word listed more than once takes the label
    of its last listed position."""
    return (keyword_rules.where(F.col("word").isNotNull())
            .groupBy("word")
            .agg(F.max_by("label", "rule_pos").alias("label")))


class ScreeningInputs:
    """The logical inputs of the screening jobs, from a folder of tables.

    ``messages`` holds valid message rows (five columns), ``seeds`` valid
    seeds (seed_id, label, text), ``lexicon`` the distinct suspicious words,
    ``rules`` the resolved rule words (word, label), ``online_labels`` the
    distinct active labels, ``emoticons`` emoticon names and ``word_vectors``
    a given embedding (word, vec).  A table is opened when it is first used;
    a missing one is then an error.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ScreeningInputs":
        return cls(spark, folder)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def messages(self) -> DataFrame:
        return valid_messages(self.table("chat_messages"))

    @cached_property
    def seeds(self) -> DataFrame:
        return valid_seeds(self.table("seed_texts"))

    @cached_property
    def lexicon(self) -> DataFrame:
        return distinct_terms(self.table("lexicon_words"), "word")

    @cached_property
    def rules(self) -> DataFrame:
        return resolve_keyword_rules(self.table("keyword_rules"))

    @cached_property
    def online_labels(self) -> DataFrame:
        return distinct_terms(self.table("online_labels"), "label")

    @cached_property
    def emoticons(self) -> DataFrame:
        return self.table("emoticon_names").select("name")

    @cached_property
    def word_vectors(self) -> DataFrame:
        return self.table("word_vectors").select("word", F.col("vec").cast("array<double>").alias("vec"))
