"""Segmenting against a search of all splits."""

from __future__ import annotations

import random

from chatsieve.plans import segmenting
from row_checks import data_dir


def all_splits(text, words):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if end == 1 or text[:end] in words:
            yield from ([text[:end], *rest] for rest in all_splits(text[end:], words))


def test_fewest_words_then_the_longest_first():
    r = random.Random(3)
    for _ in range(300):
        words = {"".join(r.choices("甲乙丙", k=r.randrange(1, 5))) for _ in range(r.randrange(8))}
        text = "".join(r.choices("甲乙丙丁", k=r.randrange(11)))
        best = min(all_splits(text, words), key=lambda s: (len(s), [-len(w) for w in s]))
        assert segmenting.Segmenter(words).segment(text) == " ".join(best)


def test_segment_table(spark):
    words = spark.createDataFrame([("甲乙",), ("丙丁",), ("乙丙丁",), ("",), ("a甲",), ("甲乙",)], "word string")
    texts = ["甲乙丙丁", "甲 乙丙 丁12,,3 4甲", "", "   ", None, "甲乙" * 30_000]
    rows = segmenting.segment(spark.createDataFrame(list(enumerate(texts)), "id int, text string"),
                              segmenting.word_list(words)).orderBy("id").collect()
    assert [r.text for r in rows] == ["甲乙 丙丁", "甲乙 丙丁 12 , , 34 甲", "", "", None, " ".join(["甲乙"] * 30_000)]


def test_stored_messages_keep_their_characters(spark):
    from chatsieve.plans.cleaning import clean_messages
    bare = lambda rows: sorted((r.user_id, r.msg_id, r.text.replace(" ", "")) for r in rows)
    folder = data_dir("odd")
    assert bare(segmenting.segment_messages(spark, folder).collect()) == bare(clean_messages(spark, folder).collect())
