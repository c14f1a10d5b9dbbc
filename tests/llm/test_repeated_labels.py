"""Repeated labelled rows must not make the quality bounds look surer."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatsieve.llm import quality_rules as Q


def cutoffs(spark, n_docs, copies):
    docs = spark.range(n_docs).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.concat_ws(
        " ", F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat(F.lit("word"), i))).alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    rows = docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    counted = Q.with_counts(rows.select("doc_id", Q.stratum().alias("__stratum"), "text")).drop("text")
    found = Q.cutoffs_for(counted, labels.unionByName(labels), 0.03, 0.05).where("stratum = 'en'").first()
    return tuple(found)[1:]


def test_repeats_are_one_piece_of_evidence(spark):
    few = cutoffs(spark, 100, 1)
    assert set(few) == {float("inf")}
    assert cutoffs(spark, 100, 6) == few
    assert max(cutoffs(spark, 600, 1)) < float("inf")
