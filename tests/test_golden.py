"""Hand-checked cases for each job, on small rows built here (invented
words, not real traffic), including odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatsieve.functions.text import DEFAULT_EMOTICON_NAMES, words
from chatsieve.operators import corpus as C
from chatsieve.operators import similarity as S
from chatsieve.plans import keywords, lexical, semantic
from chatsieve.plans.cleaning import clean
from chatsieve.sources import text_files as TF
from chatsieve.sources.tables import resolve_keyword_rules

from row_checks import assert_same_rows

SEEDS = [(1, "spam", "win cash prize now"), (2, "spam", "win win free cash"),
         (3, "scam", "send cash bank code now"), (4, "spam_NEG", "team win match today"),
         (5, "retired", "free prize draw")]
MESSAGES = [("u1", "m1", "win cash prize now"), ("u2", "m2", "send bank code today"),
            ("u3", "m3", "cheap loan offer"), ("u4", "m4", "hello old friend"),
            ("u5", "m5", "free lunch"), ("u6", "m6", "prize code bank send now"),
            ("u7", "m7", "prize loan match team win"), ("u8", "m8", "see you soon")]


@pytest.fixture(scope="module")
def tables(spark):
    seeds = spark.createDataFrame(SEEDS, "seed_id bigint, label string, text string")
    messages = spark.createDataFrame(MESSAGES, "user_id string, msg_id string, text string")
    lexicon = spark.createDataFrame([(w,) for w in "win cash prize free code loan draw".split()], "word string")
    rules = resolve_keyword_rules(spark.createDataFrame(
        [(1, "spam", "prize"), (2, "scam", "code"), (3, "scam", "loan")],
        "rule_pos int, label string, word string"))
    online = spark.createDataFrame([("spam",), ("scam",), ("spam_NEG",)], "label string")
    return messages, seeds, lexicon, rules, online


def test_keywords(tables):
    messages, seeds, *_ = tables
    rows = keywords.mine_keywords(seeds, messages).collect()
    assert len(rows) == 17
    picked = [tuple(r) for r in rows if r.label in ("spam", "retired")]
    assert_same_rows(picked, [
        ("spam", "win", 3, 2, 0.4771), ("spam", "cash", 2, 1, 0.5017),
        ("spam", "prize", 1, 3, 0.2007), ("spam", "now", 1, 2, 0.3181),
        ("spam", "free", 1, 1, 0.4014), ("retired", "free", 1, 1, 0.6021),
        ("retired", "prize", 1, 3, 0.3010), ("retired", "draw", 1, 0, 0.9542)], digits=4)
    real = {(r.label, r.word): r.weight for r in keywords.mine_keywords(seeds, messages, idf="real").collect()}
    assert round(real[("spam", "cash")], 4) == 0.5443
    assert round(real[("retired", "prize")], 4) == 0.3522


def test_keyword_weight_negative_infinity(spark):
    seeds = spark.createDataFrame([(1, "x", "a")], "seed_id bigint, label string, text string")
    messages = spark.createDataFrame([("u", "m", "a a")], "user_id string, msg_id string, text string")
    rows = keywords.keyword_lines(keywords.mine_keywords(seeds, messages)).collect()
    assert [r.line for r in rows] == ["x\ta\t1\t2\t-Infinity"]


def test_lexicon_weights(tables):
    m = lexical.match_lexical(*tables)
    assert_same_rows([tuple(r) for r in m.weights.collect()], [
        ("win", 4, 2, 0.790849, 1.220988), ("cash", 3, 1, 0.780618, 1.205193),
        ("free", 2, 1, 0.720412, 1.112241), ("prize", 2, 3, 0.660206, 1.019289),
        ("code", 1, 2, 0.647712, 1.0)])


PAD = ("", 0.0, 0)


def _slots(*s):
    out = []
    for slot in s:
        out.extend(slot)
    return tuple(out)


def test_lexical_match(tables):
    got = [tuple(r) for r in lexical.match_lexical(*tables).result.drop("role").collect()]
    s1 = ("spam", 0.781943, 4)
    assert_same_rows(got, [
        ("u1", "m1", "win cash prize now", "prize", "spam") + _slots(s1, s1, s1),
        ("u2", "m2", "send bank code today", "code", "scam") + _slots(("scam", 0.442068, 3), PAD, PAD),
        ("u3", "m3", "cheap loan offer", "loan", "scam") + _slots(PAD, PAD, PAD),
        ("u5", "m5", "free lunch", "", "") + _slots(("spam", 0.0, 1), PAD, PAD),
        ("u6", "m6", "prize code bank send now", "code", "scam")
        + _slots(("scam", 0.624207, 4), ("spam", 0.186596, 2), PAD),
        ("u7", "m7", "prize loan match team win", "", "")
        + _slots(("spam_NEG", 0.463656, 3), ("spam", 0.204774, 2), ("spam", 0.204774, 2)),
        ("retired", "", "free prize draw", "prize", "spam")
        + _slots(("spam", 0.0, 1), ("spam", 0.0, 1), PAD),
    ])


def test_lexical_match_distinct(tables):
    got = {r.msg_id: r for r in lexical.match_lexical(*tables, rank="distinct").result.collect()}
    assert (got["m1"].label_2, round(got["m1"].score_2, 6), got["m1"].n_shared_2) == ("spam", 0.282819, 2)
    assert (got["m1"].label_3, round(got["m1"].score_3, 6), got["m1"].n_shared_3) == ("scam", 0.201915, 2)
    assert (got["m7"].label_3, got["m7"].score_3, got["m7"].n_shared_3) == ("spam", 0.0, 1)


def test_lexical_online_only(tables):
    got = lexical.match_lexical(*tables, offline_seeds="drop").result
    assert got.where(F.col("msg_id") == "").count() == 0
    assert got.count() == 6


def test_lexical_lines(tables):
    lines = {r.line for r in lexical.match_lines(lexical.match_lexical(*tables).result.drop("role")).collect()}
    assert "u3\tm3\tcheap loan offer\tloan\tscam\t\t0.0\t0\t\t0.0\t0\t\t0.0\t0" in lines


VECTORS = [("win", [1.0, 0.0]), ("cash", [0.0, 1.0]), ("now", [1.0, 1.0]), ("loss", [-1.0, 0.0])]


@pytest.fixture(scope="module")
def semantic_tables(spark):
    seeds = spark.createDataFrame([(1, "A", "win"), (2, "B", "cash now")],
                                  "seed_id bigint, label string, text string")
    messages = spark.createDataFrame(
        [("u", "v1", "win cash"), ("u", "v2", "win loss loss"), ("u", "v3", "cash zzz"),
         ("u", "v4", "win loss"), ("u", "v5", "hello")], "user_id string, msg_id string, text string")
    vectors = spark.createDataFrame(VECTORS, "word string, vec array<double>")
    return messages, seeds, vectors


def test_semantic_given_vectors(semantic_tables):
    got = [tuple(r) for r in semantic.match_semantic(*semantic_tables).result.collect()]
    pad = (0.0, "")
    assert_same_rows(got, [
        ("u", "v1", "win cash", 0.948683, "B", 0.707107, "A") + pad,
        ("u", "v2", "win loss loss") + pad + pad + (-1.0, "A"),
        ("u", "v3", "cash zzz", 0.894427, "B") + pad + pad,
        ("u", "v4", "win loss") + pad + pad + pad,
    ])


def test_semantic_whole_text_vocabulary(semantic_tables):
    got = {r.msg_id: r for r in semantic.match_semantic(*semantic_tables, unit="whole_text").result.collect()}
    assert "v3" not in got
    assert (round(got["v1"].score_1, 6), got["v1"].label_1, got["v1"].label_2) == (0.707107, "A", "")


def test_semantic_lines_print_score_first(semantic_tables):
    lines = {r.line for r in semantic.semantic_lines(semantic.match_semantic(*semantic_tables).result).collect()}
    assert "u\tv4\twin loss\t0.0\t\t0.0\t\t0.0\t" in lines


@pytest.mark.parametrize("text,expected", [
    ("你好[微笑] 世界", "你好 世界"),
    ("[未知]你好", "未知你好"),
    ("[微[色]笑]", "微笑"),
    ("加 QQ 12345,谢谢！", "加  12345,谢谢"),
    ("好，的😀", "好的"),
    ("價格 9.5", "價格 95"),
    ("hello[OK]", ""),
    ("   ", "   "),
])
def test_cleaning(spark, text, expected):
    df = spark.createDataFrame([("u", "m", text)], "user_id string, msg_id string, text string")
    names = spark.createDataFrame([(n,) for n in DEFAULT_EMOTICON_NAMES], "name string")
    assert clean(df, names).first().text == expected
    assert clean(df).first().text == expected
    assert clean(clean(df, names), names).first().text == expected


def test_emoticon_names_with_pattern_characters(spark):
    df = spark.createDataFrame([("u", "m", "a[+1]b[(啊)]c[1]")], "user_id string, msg_id string, text string")
    names = spark.createDataFrame([("+1",), ("(啊)",)], "name string")
    from chatsieve.functions.text import emoticon_pattern_table, strip_emoticons
    pattern = emoticon_pattern_table(names).scalar()
    assert df.select(strip_emoticons(F.col("text"), pattern).alias("t")).first().t == "abc[1]"


@pytest.mark.parametrize("line,fields", [
    ("a\tb\t", None), ("a\tb\tc\t\t", ("a", "b", "c")), ("a\t\tc", ("a", "", "c")),
    ("\tb\tc", ("", "b", "c")), ("a\tb\tc\td", None), ("", None), ("a\tb", None),
    ("a\tb\tc\r", ("a", "b", "c")), ("﻿a\tb\tc", ("﻿a", "b", "c")),
])
def test_line_parsing(spark, line, fields):
    lines = spark.createDataFrame([(line,)], "line string")
    parsed = TF.parse_lines(lines, 3, ["user_id", "msg_id", "text"]).collect()
    rejected = TF.rejected_lines(lines, 3).collect()
    if fields is None:
        assert parsed == [] and len(rejected) == 1
    else:
        assert [tuple(r) for r in parsed] == [fields] and rejected == []


def test_words(spark):
    df = spark.createDataFrame([(" a  b ",), ("   ",), ("a",)], "text string")
    got = [r.w for r in df.select(words(F.col("text")).alias("w")).collect()]
    assert got == [["", "a", "", "b"], [], ["a"]]


def test_tsv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("u1", "m1", "x y"), ("u2", "", "z")], "user_id string, msg_id string, text string")
    out = str(tmp_path / "out")
    TF.write_tsv(df, out)
    back = TF.read_messages(spark, out).collect()
    assert_same_rows([tuple(r) for r in back], [("u1", "m1", "x y"), ("u2", "", "z")])
    with pytest.raises(Exception):
        TF.write_tsv(df, out)


@pytest.mark.parametrize("dim,groups", [(16, 1), (300, 3)])
def test_cosines_of_pairs_sharing_a_word(spark, monkeypatch, dim, groups):
    rng = np.random.default_rng(7)
    unit = lambda: (lambda v: (v / np.linalg.norm(v)).tolist())(rng.normal(size=dim))
    docs = [(i, 1 + i % 2, [i % 3, i % 3, 7], unit()) for i in range(9)]
    seeds = [(i, f"L{i % 2}", [i % 4, 7 + i % 2], unit()) for i in range(8)]
    monkeypatch.setattr(S, "SEEDS_PER_BLOCK", 8 // groups)
    d = spark.createDataFrame(docs, "doc_id bigint, copies bigint, word_ids array<bigint>, unit array<double>")
    s = spark.createDataFrame(seeds, "seed_id bigint, label string, word_ids array<bigint>, unit array<double>")
    want = [(i, j, copies * sum(a == b for a in own for b in theirs), float(np.dot(u, v)))
            for i, copies, own, u in docs for j, _, theirs, v in seeds if set(own) & set(theirs)]
    assert_same_rows([tuple(r) for r in S.cosine_pairs(d, s, 8).collect()], want, digits=9)
    best = {tuple(r)[:2] for r in S.cosine_pairs(d, s, 8, k=2).collect()}
    assert all({(i, j) for i, j, *_ in sorted((w for w in want if w[0] == doc), key=lambda w: -w[3])[:2]} <= best
               for doc in range(9))


def test_repeated_rows(spark):
    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 6)], "text string, copies bigint")
    got = C.repeat_rows(df, "copies", step=3).groupBy("text", "copies").count().collect()
    assert {r.text: r["count"] for r in got} == {"a": 1, "b": 7, "c": 6}


def test_words_with_a_single_entry_are_not_indexed(spark):
    docs = spark.createDataFrame([("once twice", 1), ("twice", 1), ("copied", 2)], "text string, copies bigint")
    seeds = spark.createDataFrame([("seeded seeded",), ("lonely",)], "text string")
    vocabulary = spark.createDataFrame([(w,) for w in "once twice copied seeded lonely".split()], "word string")
    kept = {r.word: r.seed_entries for r in semantic.kept_words(docs, seeds, vocabulary).collect()}
    assert kept == {"twice": 0, "copied": 0, "seeded": 2}
