"""Column expressions over message texts: validity, words and cleaning.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Emoticon codes that chat clients insert as "[name]", in the order the
# original cleaner listed them.  Used when no emoticon table is given.
DEFAULT_EMOTICON_NAMES = (
    "微笑 撇嘴 色 发呆 得意 流泪 害羞 闭嘴 睡 大哭 尴尬 发怒 调皮 呲牙 惊讶 难过 囧 抓狂 吐 偷笑 "
    "愉快 白眼 傲慢 困 惊恐 流汗 憨笑 悠闲 奋斗 咒骂 疑问 嘘 晕 衰 骷髅 敲打 再见 擦汗 抠鼻 鼓掌 "
    "坏笑 左哼哼 右哼哼 哈欠 鄙视 委屈 快哭了 阴险 亲亲 可怜 菜刀 西瓜 啤酒 咖啡 猪头 玫瑰 凋谢 "
    "嘴唇 爱心 心碎 蛋糕 炸弹 便便 月亮 太阳 拥抱 强 弱 握手 胜利 抱拳 勾引 拳头 OK 跳跳 发抖 怄火 "
    "转圈 捂脸 嘿哈 奸笑 机智 皱眉 耶 红包 福 鸡 闪电"
).split()

# Characters the cleaner keeps: ASCII digits, the space, the ASCII comma and
# the CJK unified ideographs U+4E00..U+9FA5.  Java regex class syntax.
ALLOWED_CHAR_CLASS = r"0-9 ,\x{4e00}-\x{9fa5}"


def is_clean_field(col: Column) -> Column:
    """True when a value can stand as one field of a tab-separated line:
    not null, not empty, and without tab, carriage return or line feed."""
    return (col.isNotNull() & (col != "")
            & ~col.contains("\t") & ~col.contains("\r") & ~col.contains("\n"))


def words(text: Column) -> Column:
    """Split a text at every single space.

    Empty words at the end are dropped and other empty words are kept, so
    ``' a  b '`` gives ``['', 'a', '', 'b']`` and a text of only spaces gives
    an empty list.  Words compare exactly: no case or width folding.
    """
    trimmed = F.rtrim(text)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1))


def utc_day(time: Column) -> Column:
    """The UTC calendar day of a timestamp, in any session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def quoted_alternation(names: Column) -> Column:
    """A regex matching any of an array of literal strings, each quoted."""
    quoted = F.transform(
        names, lambda n: F.concat(F.lit(r"\Q"), F.replace(n, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                                  F.lit(r"\E")))
    return F.array_join(quoted, "|")


def emoticon_pattern_table(names: DataFrame, name_col: str = "name") -> DataFrame:
    """One row holding the regex that deletes every ``[name]`` in one pass.

    Longer names go first so that, should one name be a prefix of another,
    the alternation still tries the full name before its prefix; the closing
    bracket is part of each alternative, so only the exact name can match.
    """
    distinct = names.select(F.col(name_col).alias("name")).where(
        F.col("name").isNotNull() & (F.col("name") != "")).distinct()
    ordered = F.transform(
        F.array_sort(F.collect_list(F.struct((-F.length("name")).alias("k"), F.col("name")))),
        lambda s: s["name"])
    return distinct.agg(
        F.when(F.count("*") == 0, F.lit(r"(?!)"))
        .otherwise(F.concat(F.lit(r"\[(?:"), quoted_alternation(ordered), F.lit(r")\]")))
        .alias("emoticon_pattern"))


def default_emoticon_pattern() -> str:
    """The regex for ``DEFAULT_EMOTICON_NAMES``."""
    names = sorted(DEFAULT_EMOTICON_NAMES, key=lambda n: -len(n))
    quoted = (r"\Q" + n.replace(r"\E", r"\E\\E\Q") + r"\E" for n in names)
    return r"\[(?:" + "|".join(quoted) + r")\]"


def strip_emoticons(text: Column, pattern: Column | str) -> Column:
    """Delete every known emoticon code, left to right in one pass."""
    if isinstance(pattern, str):
        pattern = F.lit(pattern)
    return F.regexp_replace(text, pattern, F.lit(""))


def keep_allowed_chars(text: Column, allowed_class: str = ALLOWED_CHAR_CLASS) -> Column:
    """Delete every character (code point) outside the allowed class."""
    return F.regexp_replace(text, f"[^{allowed_class}]", "")
