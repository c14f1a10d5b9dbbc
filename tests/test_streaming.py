"""Streaming jobs: the final result equals the batch result, even when the
job stops after part of the input and resumes from its checkpoint."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from chatsieve.plans import cleaning, inputs, lexical
from chatsieve.streaming import jobs

from row_checks import assert_same_rows, data_dir

SMALL_TABLES = ["emoticon_names", "lexicon_words", "keyword_rules", "online_labels",
                "seed_texts", "word_vectors"]


@pytest.fixture()
def arriving(spark, tmp_path):
    """A tables folder whose messages arrive as two files: the first half
    now, the second half by a later call of ``deliver``."""
    source = data_dir("sf0.001")
    folder = str(tmp_path / "tables")
    for name in SMALL_TABLES:
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    messages = spark.read.parquet(os.path.join(source, "chat_messages.parquet"))
    ordered = messages.withColumn("_n", F.row_number().over(Window.orderBy("received_at", "msg_id")))
    half = messages.count() // 2
    target = os.path.join(folder, "chat_messages.parquet")
    ordered.where(F.col("_n") <= half).drop("_n").coalesce(1).write.parquet(target)

    def deliver():
        ordered.where(F.col("_n") > half).drop("_n").coalesce(1).write.mode("append").parquet(target)

    return folder, deliver, str(tmp_path / "out"), str(tmp_path / "ckpt")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_stream_resumes(spark, arriving):
    folder, deliver, out, ck = arriving
    first = jobs.stream_clean_messages(spark, folder, output=out, checkpoint=ck).count()
    deliver()
    final = jobs.stream_clean_messages(spark, folder, output=out, checkpoint=ck)
    assert 0 < first < final.count()
    assert_same_rows(_rows(final), _rows(cleaning.clean_messages(spark, folder)))


def test_lexicon_stream_resumes(spark, arriving):
    folder, deliver, out, ck = arriving
    jobs.stream_lexicon_filter(spark, folder, output=out, checkpoint=ck)
    deliver()
    final = jobs.stream_lexicon_filter(spark, folder, output=out, checkpoint=ck)
    assert_same_rows(_rows(final), _rows(inputs.lexicon_messages(spark, folder)))


def test_rule_hit_stream_matches_batch(spark, arriving):
    folder, deliver, out, ck = arriving
    deliver()
    final = jobs.stream_rule_hits(spark, folder, output=out, checkpoint=ck)
    msgs = inputs.valid_chat_messages(spark, folder)
    rules = inputs.resolve_keyword_rules(spark, folder)
    expected = jobs.rule_hit_stream(msgs, rules)
    assert_same_rows(_rows(final), _rows(expected))


def test_distinct_stream_keeps_first_delivery(spark, arriving):
    folder, deliver, out, ck = arriving
    jobs.stream_distinct_messages(spark, folder, output=out, checkpoint=ck)
    deliver()
    final = jobs.stream_distinct_messages(spark, folder, output=out, checkpoint=ck)
    msgs = inputs.valid_chat_messages(spark, folder)
    first = F.row_number().over(Window.partitionBy("user_id", "msg_id").orderBy("received_at", "text"))
    expected = msgs.withColumn("_r", first).where(F.col("_r") == 1).drop("_r")
    assert_same_rows(_rows(final), _rows(expected))


def test_hourly_counts_within_lateness_bounds(spark, arriving):
    folder, deliver, out, ck = arriving
    deliver()
    final = {(r.window_start, r.word): r.n_messages
             for r in jobs.stream_hourly_lexicon_hits(spark, folder, output=out, checkpoint=ck).collect()}
    msgs = inputs.valid_chat_messages(spark, folder)
    lexicon = inputs.distinct_lexicon(spark, folder)
    every = {(r.window_start, r.word): r.n_messages
             for r in jobs.hourly_lexicon_batch(msgs, lexicon).collect()}
    assert set(final) <= set(every)
    assert all(0 < final[k] <= every[k] for k in final)
    # A row may only be missing when it was sent over an hour before an earlier arrival.
    order = Window.orderBy("received_at", "msg_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = msgs.withColumn("latest", F.max("sent_at").over(order))
    punctual = latest.where("latest is null or sent_at >= latest - interval 1 hour")
    assert all(final.get((r.window_start, r.word), 0) >= r.n_messages
               for r in jobs.hourly_lexicon_batch(punctual, lexicon).collect())


def test_equal_deliveries_in_different_batches(spark, tmp_path):
    at = dt.datetime(2026, 11, 2, 8)
    target = str(tmp_path / "chat_messages.parquet")
    for text in ("b", "a", "c"):
        spark.createDataFrame([("u", "m", text, at, at)], inputs.valid_chat_messages(
            spark, data_dir("sf0.001")).schema).write.mode("append").parquet(target)
        final = jobs.stream_distinct_messages(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert [r.text for r in final.collect()] == ["a"]


def test_lexical_stream_scores_each_message(spark, arriving):
    folder, deliver, out, ck = arriving
    deliver()
    final = jobs.stream_lexical_match(spark, folder, output=out, checkpoint=ck)
    batch = lexical.match_seeds_lexical_online_only(spark, folder)
    keys = lambda df: sorted(_rows(df.select("user_id", "msg_id", "text").distinct()))
    assert keys(final) == keys(batch)
