"""Keyword mining: which words characterise each label's seeds.

Every word of each label's seeds is weighed by its augmented frequency in
that label times an inverse frequency in the message corpus:

    weight = (0.5 + 0.5 * seed_tf / T) * log10((N + 1) div (corpus_tf + 1))

T is the label's largest seed_tf and N the number of valid messages.  Empty
words are ignored.  The corpus side is one scan of the messages with a
broadcast semi-join against the seed vocabulary and a map-side combined
count, so only about one row per seed word and map task is shuffled; the
message count N comes out of the same aggregation, which is computed once
and checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.functions.formats import fixed4, plain_int
from chatsieve.operators import corpus as C
from chatsieve.operators import weights as W
from chatsieve.sources import text_files as TF
from chatsieve.sources.tables import ScreeningInputs

KEYWORD_COLUMNS = ["label", "word", "seed_tf", "corpus_tf", "weight"]


def mine_keywords(seeds: DataFrame, messages: DataFrame, idf: str = "integer") -> DataFrame:
    """(label, word, seed_tf, corpus_tf, weight) for every word of each
    label's seeds; ``idf='real'`` keeps the ratio untruncated."""
    label_counts = C.label_term_counts(seeds)
    vocabulary = label_counts.select("word").distinct()
    stats = C.materialize(C.corpus_statistics(messages, vocabulary, keep_empty=False))
    n_messages = C.stats_total(stats).scalar()
    return W.keyword_weights(label_counts, C.stats_counts(stats), n_messages, idf=idf)


def keyword_lines(keywords: DataFrame) -> DataFrame:
    """The keyword result as tab-separated output lines (4-decimal weight)."""
    return keywords.select(F.concat_ws(
        "\t", "label", "word", plain_int(F.col("seed_tf")), plain_int(F.col("corpus_tf")),
        fixed4(F.col("weight"))).alias("line"))


def top_new_keywords(keywords: DataFrame, lexicon: DataFrame, k: int = 20) -> DataFrame:
    """Each label's ``k`` highest finitely weighted keywords that are not yet
    lexicon words, ranked by weight then word."""
    fresh = (keywords.where(F.col("weight") > F.lit(W.NEG_INF))
             .join(lexicon.select("word"), "word", "left_anti"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("weight"), "word"))
    return (fresh.withColumn("kw_rank", rank).where(F.col("kw_rank") <= k)
            .select("label", F.col("kw_rank").cast("int"), "word", "weight", "seed_tf", "corpus_tf"))


def mine_file(spark: SparkSession, seeds: str, corpus: str, output: str) -> DataFrame:
    """The keyword job over files: weigh the words of the seed files against
    the message files and write one line per label and word.  ``output`` must
    not exist.  Returns the rows written, their weights unrounded."""
    found = C.materialize(mine_keywords(TF.read_seeds(spark, seeds), TF.read_messages(spark, corpus)))
    TF.write_lines(keyword_lines(found), output)
    return found


# ---- queries over a folder of tables ---------------------------------------

def corpus_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences in the messages of each non-empty seed word found there."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    vocabulary = C.seed_vocabulary(inputs.seeds, keep_empty=False)
    return C.term_counts(inputs.messages, vocabulary, keep_empty=False, out="corpus_tf")


def label_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each non-empty word in each label's seeds."""
    return C.label_term_counts(ScreeningInputs.from_folder(spark, folder).seeds)


def label_max_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: largest word count, vocabulary size and seed count."""
    return C.label_max_tf(ScreeningInputs.from_folder(spark, folder).seeds)


def mine_label_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword job with the truncated inverse frequency ratio."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return mine_keywords(inputs.seeds, inputs.messages)


def mine_label_keywords_real_idf(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword job with an untruncated inverse frequency ratio."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return mine_keywords(inputs.seeds, inputs.messages, idf="real")


def export_keyword_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword job's output file, as lines."""
    return keyword_lines(mine_label_keywords(spark, folder))


def new_keyword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per label, the top 20 mined keywords missing from the lexicon."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return top_new_keywords(mine_keywords(inputs.seeds, inputs.messages), inputs.lexicon)
