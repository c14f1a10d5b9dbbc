"""Quality rules whose cutoffs are certified on labelled documents.

Fixed rules drop texts that are very short or repeat themselves.  Further
measures get cutoffs for each stratum (language).  Cutoffs are certified if, by
an exact binomial bound on the labelled good documents of the stratum, they
reject no more than an agreed share of good documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.common import read_table, saved

SPACES = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 10
MOST_REPEATED = 0.2

# Candidate cutoffs of each measure, from lenient to strict.
CUTOFFS: Mapping[str, Sequence[float]] = {
    "symbol_share": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1),
    "upper_share": (0.8, 0.6, 0.4, 0.3, 0.2),
    "dup_line_share": (0.9, 0.8, 0.7, 0.6, 0.5),
}
SINGLE_ERROR = 0.1  # of the error, for tests of single measures
STRATA = ("en", "fr", "de", "es")
OTHER = "other"


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_upper, n_lines`` of a text column (null: empty).

    ``n_repeat_words`` counts the words inside five-word windows that occur at
    least twice.  Windows are compared by 64-bit hash.  Their sorted hashes
    bring equal ones together, and the starts of repeated windows, in order,
    each add the words that the start before them has not covered.
    """
    given = docs.columns
    text = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    steps = docs.select("*", F.struct(
        words.alias("words"), lines.alias("lines"), F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("upper")).alias("__a"))
    steps = steps.withColumn("__hashes", F.transform("__a.words", lambda w: F.xxhash64(w)))
    steps = steps.withColumn("__windows", F.when(F.size("__hashes") >= 5, F.transform(
        F.sequence(F.lit(0), F.size("__hashes") - 5),
        lambda i: F.xxhash64(*(F.get("__hashes", i + k) for k in range(5))))))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    steps = steps.withColumn("__sorted", F.when(repeats, F.sort_array(
        F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda i, j: F.get("__sorted", i)["h"] == F.get("__sorted", j)["h"]
    steps = steps.withColumn("__starts", F.sort_array(F.transform(
        F.filter("__sorted", lambda w, k: F.coalesce(same(k, k - 1), F.lit(False))
                 | F.coalesce(same(k, k + 1), F.lit(False))), lambda w: w["i"])))
    covered = F.aggregate(
        "__starts", F.struct(F.lit(-5).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(5), i - a["last"])).alias("n")))["n"]
    long = lambda c, name: c.cast("long").alias(name)
    return steps.select(
        *(F.col(f"`{c}`") for c in given), long(F.size("__a.words"), "n_words"),
        long(F.char_length(F.array_join("__a.words", "")), "word_chars"), long(F.col("__a.symbols"), "n_symbols"),
        long(F.size("__a.lines") - F.size(F.array_distinct("__a.lines")), "n_dup_lines"),
        long(F.coalesce(covered, F.lit(0)), "n_repeat_words"), long(F.col("__a.upper"), "n_upper"),
        long(F.size("__a.lines"), "n_lines"))


def measures() -> dict[str, Column]:
    """The measures with certified cutoffs, from the counts."""
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return {"symbol_share": share("n_symbols", "n_words"), "upper_share": share("n_upper", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines")}


def base_failed() -> Column:
    return ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > int(100 * MOST_REPEATED) * F.col("n_words")))


def at_most_probability(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) of a binomial X with ``n`` trials at ``rate``, exactly, in
    logarithms; 1 where ``k`` reaches the mean, which certifies nothing."""
    odds = math.log(rate / (1 - rate))
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k),
        F.struct((n * math.log1p(-rate)).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct(
            (a["term"] + F.when(i < n, F.log((n - i) / (i + 1.0))).otherwise(0.0) + odds).alias("term"),
            (a["sum"] + F.exp(a["term"])).alias("sum")))["sum"]
    return F.when(k < n * rate, total).otherwise(1.0)


def fails(rule: Sequence[int], met: Sequence[int]) -> bool:
    """True if a document that meets the first ``met`` cutoffs of each measure
    fails a rule that uses cutoff number ``rule`` of each (0: none)."""
    return any(cut > most for cut, most in zip(rule, met))


def certified_cutoffs(labelled: DataFrame, most_rejected: float, error: float) -> DataFrame:
    """One row per stratum with the certified cutoff of each measure (infinite
    if none is).

    ``labelled`` has ``stratum, quality`` and the counts.  ``error`` is shared
    out evenly among the strata.  All measures together are one rule, tested from
    lenient to strict against the whole of ``most_rejected``; the first failure
    ends the sequence, so these tests need no further share of the error.

    One measure that suits a stratum badly ends that sequence for all.  So
    ``SINGLE_ERROR`` of the error goes to tests of each measure by itself against
    an even share of ``most_rejected``.  Of the two certified rules, the one that
    rejects more documents labelled bad is taken.
    """
    spark, values = labelled.sparkSession, measures()
    met = [sum((F.when(values[m] <= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).alias(f"__{m}")
           for m, cuts in CUTOFFS.items()]
    # At most one row for each combination of cutoffs, whatever the number of labels.
    held = labelled.where("quality in (0, 1)").groupBy("stratum", "quality", *met).count().collect()

    sizes = [len(cuts) for cuts in CUTOFFS.values()]
    level = error / (len(STRATA) + 1)
    share = len(CUTOFFS)
    together = [[min(i, n) for n in sizes] for i in range(1, max(sizes) + 1)]
    sequences = [(together, most_rejected, level * (1 - SINGLE_ERROR))] + [
        ([[i * (k == m) for k in range(share)] for i in range(1, n + 1)], most_rejected / share,
         level * SINGLE_ERROR / share) for m, n in enumerate(sizes)]
    rejected = lambda name, quality, rule: sum(
        n for s, q, *at, n in held if (s, q) == (name, quality) and fails(rule, at))
    names = (*STRATA, OTHER)
    number = {name: sum(n for s, q, *_, n in held if (s, q) == (name, 1)) for name in names}
    tests = [at_most_probability(F.lit(rejected(name, 1, rule)).cast("long"), F.lit(number[name]).cast("long"), rate)
             <= most for name in names for rules, rate, most in sequences for rule in rules]
    passed = iter(spark.range(1).select(F.array(*tests)).first()[0])

    rows = []
    for name in names:
        strictest = []
        for rules, _, _ in sequences:
            results = [next(passed) for _ in rules]
            certified = results.index(False) if False in results else len(rules)
            strictest.append(rules[certified - 1] if certified else [0] * share)
        single = [max(cuts) for cuts in zip(*strictest[1:])]
        best = max(strictest[0], single, key=lambda rule: rejected(name, 0, rule))
        rows.append(F.struct(F.lit(name).alias("stratum"), *(
            F.lit(float(cuts[i - 1]) if i else math.inf).alias(f"most_{m}")
            for i, (m, cuts) in zip(best, CUTOFFS.items()))))
    return spark.range(1).select(F.inline(F.array(*rows)))


def stratum(lang: str = "lang") -> Column:
    return F.when(F.col(lang).isin(*STRATA), F.col(lang)).otherwise(OTHER)


def judge(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to counted documents with a
    ``__stratum``.  There are at most ``len(STRATA) + 1`` rows of cutoffs, so
    they are always small enough to broadcast."""
    within = F.lit(True)
    for name, value in measures().items():
        within &= value <= F.coalesce(F.col(f"most_{name}"), F.lit(math.inf))
    return (counted.join(F.broadcast(cutoffs.withColumnRenamed("stratum", "__stratum")), "__stratum", "left")
            .withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & within))


def assess(docs: DataFrame, labels: DataFrame, most_rejected: float = 0.03, error: float = 0.05) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed`` and ``kept``.

    A null text is empty and fails for its length.  Null or unlisted languages
    form one stratum.  A stratum with too few labels to certify anything is
    judged by the fixed rules only.  Repeated rows and null ids stay.
    """
    counted = saved(with_counts(docs.select("doc_id", stratum().alias("__stratum"), "text")).drop("text"))
    return judge(counted, cutoffs_for(counted, labels, most_rejected, error))


def cutoffs_for(counted: DataFrame, labels: DataFrame, most_rejected: float, error: float) -> DataFrame:
    """The certified cutoffs.  The bounds need independent labels, so a repeated
    ``doc_id`` is one piece of evidence: the smallest of its rows."""
    sure = labels.select("doc_id", "quality").where("quality in (0, 1)")
    labelled = counted.join(sure, "doc_id").withColumnRenamed("__stratum", "stratum")
    rest = F.struct(*(c for c in labelled.columns if c != "doc_id"))
    return certified_cutoffs(labelled.groupBy("doc_id").agg(F.min(rest).alias("row")).select("row.*"),
                             most_rejected, error)


def assess_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    return assess(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, most_rejected: float = 0.03, error: float = 0.05) -> DataFrame:
    """The documents that pass the rules, with their columns unchanged.

    Counts are taken twice, for the cutoffs and in the filter, so that no text
    is shuffled.  They pass through a one-element ``explode``: the optimizer
    would otherwise write every count's whole definition into the filter, again
    for each use.
    """
    counted = with_counts(docs.select("doc_id", stratum().alias("__stratum"), "text")).drop("text")
    cutoffs = cutoffs_for(counted, labels, most_rejected, error)
    rows = with_counts(docs.select(F.struct("*").alias("__doc"), stratum().alias("__stratum"),
                                   F.col("text").alias("__text")), "__text")
    counts = F.struct(*(c for c in rows.columns if not c.startswith("__")))
    rows = rows.select("__doc", "__stratum", F.explode(F.array(counts)).alias("__counts"))
    return (judge(rows.select("__doc", "__stratum", "__counts.*"), cutoffs)
            .where("kept").select("__doc.*"))
