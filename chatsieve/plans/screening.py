"""Screening of raw message files in one job: parse, clean, match by words and
by meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.operators import corpus as C
from chatsieve.plans import cleaning
from chatsieve.plans import lexical as L
from chatsieve.plans import semantic as SM
from chatsieve.session import fresh_folder
from chatsieve.sources.tables import ScreeningInputs

KEY = ["user_id", "msg_id", "text"]


def side_by_side(lexical: DataFrame, semantic: DataFrame) -> DataFrame:
    """The top slots of both matches per message; a message that one of them
    lacks has nulls there."""
    words = lexical.select(*KEY, "hit_word", "hit_label", F.col("label_1").alias("lexical_label"),
                           F.col("score_1").alias("lexical_score"))
    meaning = semantic.select(*KEY, F.col("label_1").alias("semantic_label"), F.col("score_1").alias("semantic_score"))
    return words.join(meaning, KEY, "full")


def screen_message_files(spark: SparkSession, folder: str, rejected: str | None = None) -> DataFrame:
    """Screen the stored raw lines.

    Lines that are not three fields go to ``rejected`` (Parquet; by default a
    new folder beside the checkpoints), which must not exist.
    """
    inputs = ScreeningInputs.from_folder(spark, folder)
    cleaning.rejected_message_lines(spark, folder).write.mode("errorifexists").parquet(
        rejected or fresh_folder(spark, "rejected-lines"))
    messages = C.materialize(cleaning.clean_message_file(spark, folder).where(F.col("text") != "").select(*KEY))
    lexical = L.match_lexical(messages, inputs.seeds, inputs.lexicon, inputs.rules, inputs.online_labels,
                              offline_seeds="drop").result
    return side_by_side(lexical, SM.match_semantic(messages, inputs.seeds, inputs.word_vectors).result)
