"""Tab-separated text files: parsing raw message lines and writing outputs.

A message line is ``user_id TAB msg_id TAB text`` with no header or quoting.
One trailing carriage return and then all trailing tabs are dropped before
the line is split at every tab; a line is kept when that gives exactly three
fields.  (So ``a\\tb\\t`` - an empty text - is rejected, while
``a\\tb\\tc\\t\\t`` is kept.)  Nothing else is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def line_fields(line: Column) -> Column:
    """The tab-separated fields of a line after dropping one trailing CR and
    then all trailing tabs."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    stripped = F.regexp_replace(no_cr, r"\t+\z", "")
    return F.split(stripped, "\t", -1)


def parse_lines(lines: DataFrame, n_fields: int, names: list[str],
                line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Rows of the lines with exactly ``n_fields`` fields, split into
    ``names``; ``keep`` columns ride along."""
    keep = keep or []
    parsed = lines.select(*keep, line_fields(F.col(line_col)).alias("_f"))
    parsed = parsed.where(F.size("_f") == n_fields)
    return parsed.select(*keep, *[F.get("_f", F.lit(i)).alias(n) for i, n in enumerate(names)])


def rejected_lines(lines: DataFrame, n_fields: int, line_col: str = "line",
                   keep: list[str] | None = None) -> DataFrame:
    """Lines that do not have exactly ``n_fields`` fields, with their field
    count (an empty line has one field)."""
    keep = keep or []
    counted = lines.select(*keep, F.col(line_col),
                           F.size(line_fields(F.col(line_col))).cast("int").alias("n_fields"))
    return counted.where(F.col("n_fields") != n_fields)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` (one ``line`` column)."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Message files: (user_id, msg_id, text) of the three-field lines
    without a carriage return inside."""
    parsed = parse_lines(read_lines(spark, path), 3, ["user_id", "msg_id", "text"])
    return parsed.where(~F.concat("user_id", "msg_id", "text").contains("\r"))


def read_placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their ``place``, which orders them by file path, then by line.

    Spark reads a file in blocks, and numbers the lines of a block in order.
    """
    return read_lines(spark, path).select("line", F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line")).alias("place"))


def read_seeds(spark: SparkSession, path: str) -> DataFrame:
    """Seed files: (label, text) of the two-field lines, with a seed_id that
    counts them from 0 in the order of file path and line.  Seeds are a curated
    set, so one task can number them."""
    seeds = parse_lines(read_placed_lines(spark, path), 2, ["label", "text"], keep=["place"])
    usable = ~F.concat("label", "text").contains("\r") & (F.col("label") != "") & (F.col("text") != "")
    number = F.row_number().over(Window.orderBy("place")).cast("bigint") - 1
    return seeds.where(usable).select("label", "text", number.alias("seed_id"))


def read_term_list(spark: SparkSession, path: str, col: str = "word") -> DataFrame:
    """One whole line per value, untrimmed, as a set."""
    return read_lines(spark, path).select(F.col("line").alias(col)).distinct()


def read_keyword_rules(spark: SparkSession, path: str) -> DataFrame:
    """Rule files: (rule_pos, label, word) of the two-field lines.  The
    position orders by file, then by line, so that ``max_by(label,
    rule_pos)`` picks the label listed last."""
    lines = read_placed_lines(spark, path).withColumnRenamed("place", "rule_pos")
    return parse_lines(lines, 2, ["label", "word"], keep=["rule_pos"])


def tsv_line(cols: list[Column]) -> Column:
    """Join values with single tabs; a null becomes '' and a value holding a
    tab or line break fails the job rather than shifting columns."""
    safe = []
    for c in cols:
        v = F.coalesce(c.cast("string"), F.lit(""))
        safe.append(F.when(v.rlike("[\t\r\n]"),
                           F.raise_error(F.lit("value holds a tab or line break"))).otherwise(v))
    return F.concat_ws("\t", *safe)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a table of finished lines as text files; fails if ``path``
    already exists."""
    lines.write.mode("errorifexists").text(path)


def write_tsv(df: DataFrame, path: str, cols: list[Column] | None = None) -> None:
    """Write headerless, unquoted tab-separated part files; fails if ``path``
    already exists."""
    cols = cols if cols is not None else [F.col(c) for c in df.columns]
    df.select(tsv_line(cols).alias("value")).write.mode("errorifexists").text(path)
