"""Daily keyword weights against counting every day's messages anew."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatsieve.functions.text import utc_day
from chatsieve.plans import daily_keywords as D
from chatsieve.plans import keywords
from chatsieve.sources.tables import ScreeningInputs
from row_checks import assert_same_rows, data_dir

COLUMNS = ["label", "word", "seed_tf", "corpus_tf", "weight"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_day_equals_a_full_run(spark, scale):
    inputs = ScreeningInputs.from_folder(spark, data_dir(scale))
    found = D.update_label_keywords_daily(spark, data_dir(scale)).cache()
    days = sorted(r[0] for r in inputs.messages.select(utc_day(F.col("received_at"))).distinct().collect())
    assert sorted(r[0] for r in found.select("arrival_day").distinct().collect()) == days
    for day in (days[0], days[-1]):
        past = inputs.messages.where(utc_day(F.col("received_at")) <= F.lit(day))
        rows = found.where(F.col("arrival_day") == F.lit(day))
        assert {r[0] for r in rows.select("n_messages").distinct().collect()} == {past.count()}
        assert_same_rows(map(tuple, rows.select(COLUMNS).collect()),
                         map(tuple, keywords.mine_keywords(inputs.seeds, past).select(COLUMNS).collect()))


def test_a_day_added_again_counts_once(spark, tmp_path):
    day = lambda n, *texts: spark.createDataFrame([(dt.datetime(2026, 11, n, 23, 59), t) for t in texts],
                                                  "received_at timestamp, text string")
    seeds = spark.createDataFrame([(1, "x", "a b"), (2, "x", "a  ")], "seed_id long, label string, text string")
    store = str(tmp_path / "counts")
    D.add_days(day(2, "a a", "c", "   ", " a"), store)
    D.add_days(day(3, "b"), store)
    first = D.keywords_by_day(D.stored_days(spark, store), seeds).collect()
    D.add_days(day(3, "b"), store)
    assert_same_rows(map(tuple, D.keywords_by_day(D.stored_days(spark, store), seeds).collect()), map(tuple, first))
    assert {(r.arrival_day.day, r.word, r.n_messages, r.corpus_tf) for r in first} == {
        (2, "a", 4, 3), (2, "b", 4, 0), (3, "a", 5, 3), (3, "b", 5, 1)}
    # A corrected day takes the place of the earlier one.
    D.add_days(day(2, "b"), store)
    assert {(r.arrival_day.day, r.word, r.n_messages, r.corpus_tf) for r in
            D.keywords_by_day(D.stored_days(spark, store), seeds).collect()} == {
        (2, "a", 1, 0), (2, "b", 1, 1), (3, "a", 2, 0), (3, "b", 2, 2)}
