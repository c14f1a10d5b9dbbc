"""Splitting unsegmented messages into words by a word list."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.sizing import DEFAULT_BROADCAST_BYTES, measured_bytes
from chatsieve.operators import corpus as C
from chatsieve.plans.cleaning import clean_messages
from chatsieve.sources.tables import ScreeningInputs

# A number, a comma, or a run of other characters, which the word list splits.
RUN = re.compile("[0-9]+|,|[^0-9,]+")


class Segmenter:
    """Splits texts without spaces into as few words as possible.

    Characters that no listed word covers stand alone.  Of several splits with
    as few words, the one with the longest first word counts, then the longest
    second word, and so on.
    """

    def __init__(self, words: Iterable[str]):
        self.words = frozenset(words)
        lengths = defaultdict(set)
        for word in self.words:
            if len(word) > 1:
                lengths[word[0]].add(len(word))
        self.lengths = {first: sorted(found) for first, found in lengths.items()}

    def split_run(self, run: str) -> list[str]:
        # From the end: the fewest words from each place on, and the first of them.
        fewest, step = [0] * (len(run) + 1), [1] * len(run)
        for at in range(len(run) - 1, -1, -1):
            least = fewest[at + 1]
            for length in self.lengths.get(run[at], ()):
                if at + length > len(run):
                    break
                if fewest[at + length] <= least and run[at:at + length] in self.words:
                    least, step[at] = fewest[at + length], length
            fewest[at] = least + 1
        out, at = [], 0
        while at < len(run):
            out.append(run[at:at + step[at]])
            at += step[at]
        return out

    def segment(self, text: str) -> str:
        """The words of a text, joined by one space."""
        return " ".join(word for run in RUN.findall(text)
                        for word in ([run] if run[0] in "0123456789," else self.split_run(run)))


def word_list(*tables: DataFrame) -> DataFrame:
    """The distinct words of several tables that consist of CJK characters."""
    found = tables[0].select("word")
    for table in tables[1:]:
        found = found.union(table.select("word"))
    return found.where(F.col("word").rlike(r"^[\x{4e00}-\x{9fa5}]+\z")).distinct()


def segment(df: DataFrame, words: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with the spaces of a text replaced by those between its words.

    Every executor holds the word list, which must fit the library's bound for
    sent tables; a longer one is an error.  Null texts stay null.
    """
    words = C.materialize(words)
    if measured_bytes(words) > DEFAULT_BROADCAST_BYTES:
        raise ValueError(f"the word list takes more than {DEFAULT_BROADCAST_BYTES} bytes")
    sent = df.sparkSession.sparkContext.broadcast(Segmenter(row.word for row in words.toLocalIterator()))

    @F.pandas_udf("string")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(sent.value.segment, na_action="ignore")

    return df.withColumn(text_col, split(F.replace(F.col(text_col), F.lit(" "), F.lit(""))))


def segment_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned messages, segmented anew by the words of the seeds, the
    lexicon and the word vectors."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    words = word_list(C.exploded_words(inputs.seeds, []), inputs.lexicon, inputs.word_vectors)
    return segment(clean_messages(spark, folder).select("user_id", "msg_id", "text"), words)
