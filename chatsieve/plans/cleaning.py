"""Cleaning: strip emoticon codes and noise characters from message texts,
and parse raw tab-separated message lines.

Cleaning deletes every ``[name]`` of a known emoticon in one left-to-right
pass (a deletion never forms a new match), then deletes every character
other than ASCII digits, the space, the ASCII comma and U+4E00..U+9FA5.
Nothing is inserted, so ``9.5`` becomes ``95`` and an unknown ``[name]``
keeps its Han characters.  Both steps are regex replacements inside the
scan's code-generated stage: no shuffle, one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions import text as X
from chatsieve.sources import text_files as TF
from chatsieve.sources.tables import MESSAGE_COLUMNS, ScreeningInputs, read_table


def emoticon_pattern(emoticons: DataFrame | None) -> Column:
    """The deletion regex for an emoticon-name table (one value for the
    whole job), or for the default names when no table is given."""
    if emoticons is None:
        return F.lit(X.default_emoticon_pattern())
    return X.emoticon_pattern_table(emoticons).scalar()


def cleaned_text(text: Column, pattern: Column, allowed: str = X.ALLOWED_CHAR_CLASS) -> Column:
    return X.keep_allowed_chars(X.strip_emoticons(text, pattern), allowed)


def clean(df: DataFrame, emoticons: DataFrame | None = None,
          allowed: str = X.ALLOWED_CHAR_CLASS) -> DataFrame:
    """``df`` with its ``text`` cleaned; all other columns unchanged."""
    return df.withColumn("text", cleaned_text(F.col("text"), emoticon_pattern(emoticons), allowed))


def clean_file(spark: SparkSession, input_path: str, output_path: str,
               emoticons: DataFrame | None = None) -> None:
    """The cleaning job over files: keep three-field lines of the message
    files under ``input_path``, clean each text and write
    ``user_id, msg_id, text`` lines to ``output_path`` (which must not
    exist)."""
    cleaned = clean(TF.read_messages(spark, input_path), emoticons)
    TF.write_tsv(cleaned, output_path, [F.col("user_id"), F.col("msg_id"), F.col("text")])


# ---- queries over a folder of tables ---------------------------------------

def strip_emoticons(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages with known emoticon codes deleted."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    pattern = emoticon_pattern(inputs.emoticons)
    return inputs.messages.select("user_id", "msg_id",
                                  X.strip_emoticons(F.col("text"), pattern).alias("text"))


def keep_allowed_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages with every character outside the allowed set deleted."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return inputs.messages.select("user_id", "msg_id",
                                  X.keep_allowed_chars(F.col("text")).alias("text"))


def clean_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid message row, repeats kept, with its text cleaned."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return clean(inputs.messages, inputs.emoticons).select(*MESSAGE_COLUMNS)


def parse_message_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The three-field raw message lines, split into their fields."""
    lines = read_table(spark, folder, "message_lines")
    return TF.parse_lines(lines, 3, ["user_id", "msg_id", "text"], keep=["file_name", "line_no"])


def rejected_message_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw message lines the parser rejects, with their field count."""
    lines = read_table(spark, folder, "message_lines")
    return TF.rejected_lines(lines, 3, keep=["file_name", "line_no"]).select(
        "file_name", "line_no", "line", "n_fields")


def clean_message_file(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed raw message lines with their texts cleaned."""
    emoticons = ScreeningInputs.from_folder(spark, folder).emoticons
    return clean(parse_message_lines(spark, folder), emoticons)
