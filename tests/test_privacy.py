"""De-identified messages against a plain count of each word's senders."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from chatsieve.plans import privacy
from chatsieve.sources.tables import ScreeningInputs
from row_checks import assert_same_rows, data_dir


def expected(rows, secret, least):
    senders = defaultdict(set)
    for user, _, text in rows:
        for word in text.split(" "):
            senders[word].add(user)
    digest = lambda *ids: sha256("\t".join([secret, *ids]).encode()).hexdigest()
    return [(digest(user), digest(user, msg),
             " ".join(w if not w or len(senders[w]) >= least else "*" for w in text.split(" ")))
            for user, msg, text in rows]


def test_small_rows(spark):
    rows = [("u", "1", " a  b "), ("u", "1", " a  b "), ("v", "", "a b b"), ("", "2", "a"), ("w", "3", "   "), ("w", "4", "c c c")]
    found = privacy.deidentify(spark.createDataFrame(rows, "user_id string, msg_id string, text string"), "s", 3)
    assert_same_rows(map(tuple, found.collect()), expected(rows, "s", 3))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_messages(spark, scale):
    rows = ScreeningInputs.from_folder(spark, data_dir(scale)).messages.select("user_id", "msg_id", "text").collect()
    assert_same_rows(map(tuple, privacy.deidentify_messages(spark, data_dir(scale)).collect()), expected(rows, "test", 5))
