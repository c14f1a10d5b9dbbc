"""Judging web addresses by host and path."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from itertools import product

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.common import read_table

BUCKETS = 1 << 16
SIZES = (3, 4)

# Rules that go before the model: verdict, host, path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Words of the small labelled table.  Names of unwanted sites join two words of
# the first list; wanted sites have plain, joined or invented names.
UNWANTED = ("casino poker slots bets pills pharmacy loans cheap free win prize ads track click banner "
            "spam farm adult replica warez").split()
WANTED = ("news library garden history museum school weather science travel cooking music city "
          "forum docs wiki health river mountain college theatre").split()
SYLLABLES = "an ber con del er fin gor hal in jor kel lor men nor on per quil ran sol ten th ul ver wen".split()
PATHS = ("/en/12", "/index.html", "/de/article/7", "/fr/4/", "/2024/05/notes", "/es/about")


def labelled_urls() -> list[tuple[str, str, float]]:
    """``host, path, label`` of invented addresses; 1 means unwanted."""
    bad = [f"{a}-{b}" for i, (a, b) in enumerate(product(UNWANTED, UNWANTED)) if a != b and i % 3]
    good = [f"{a}{b}" for i, (a, b) in enumerate(product(WANTED, SYLLABLES)) if i % 5 == 0]
    good += [f"{a}{b}{c}" for i, (a, b, c) in enumerate(product(SYLLABLES, repeat=3)) if i % 29 == 0]
    good += [f"{a}-{b}" for i, (a, b) in enumerate(product(WANTED, WANTED)) if a != b and i % 7 == 0]
    ends = [f"{sub}{{}}{top}" for sub, top in product(
        ("www.", "", "blog.", "m."), (".example.com", ".com", ".example.net", ".net", ".example.org"))]
    crc32 = lambda name: zlib.crc32(name.encode())  # an order without pattern
    return [(ends[i % len(ends)].format(name), PATHS[i % len(PATHS)], label)
            for label, names in ((1.0, bad), (0.0, good)) for i, name in enumerate(sorted(names, key=crc32))]


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def character_ngrams(text: Column, mark: str) -> Column:
    """All character n-grams of ``SIZES``, each with a mark of its origin."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    return F.flatten(F.array(*(
        F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(framed) - (n - 1), F.lit(1))),
                    lambda i, n=n: F.concat(F.lit(mark), F.substr(framed, i, F.lit(n)))) for n in SIZES)))


def with_features(urls: DataFrame) -> DataFrame:
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="ngrams", outputCol="features")
    return hashing.transform(urls.withColumn("ngrams", F.concat(
        character_ngrams(F.col("host"), "h"), character_ngrams(F.col("path"), "p"))))


def train(spark: SparkSession) -> LogisticRegressionModel:
    """Logistic regression on the labelled addresses (some hundred rows), in
    which either class has half of the weight."""
    rows = labelled_urls()
    unwanted = sum(label for *_, label in rows)
    weight = F.when(F.col("label") == 1, 0.5 / unwanted).otherwise(0.5 / (len(rows) - unwanted)) * len(rows)
    table = spark.createDataFrame(rows, "host string, path string, label double").coalesce(1)
    return LogisticRegression(regParam=0.01, maxIter=50, weightCol="weight").fit(
        with_features(table).select("features", "label", weight.alias("weight")))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null.  A rule fits
    its host and all subdomains if the path starts with the rule's path."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(F.lit(None).cast("string"), *(
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.lit(value((v, h, p))))
        for v, h, p in ordered))


def judge(pages: DataFrame, model: LogisticRegressionModel, rules: Sequence[tuple[str, str, str]],
          id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row.

    ``score`` is the model's probability that the address is unwanted; it
    decides where no rule fits.  A null address has an empty host and path and
    is judged like any other.  Repeated rows and null ids stay.
    """
    from pyspark.ml.functions import vector_to_array

    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    scored = model.transform(with_features(parts))
    host, path = F.col("host"), F.col("path")
    return scored.select(
        "page_id", "host", "path", rule_for(host, path, rules, lambda r: r[1] + r[2]).alias("rule"),
        F.coalesce(rule_for(host, path, rules, lambda r: r[0]),
                   F.when(F.col("prediction") > 0.5, "block").otherwise("allow")).alias("verdict"),
        vector_to_array("probability")[1].alias("score"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge(read_table(spark, folder, "pages"), train(spark), RULES)
