"""The jobs that read and write tab-separated files, and exact formats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chatsieve.functions.formats import fixed4
from chatsieve.operators import corpus
from chatsieve.operators.corpus import filter_by_terms
from chatsieve.plans import keywords, lexical, reports, semantic
from chatsieve.sources import text_files
from chatsieve.sources.tables import ScreeningInputs


@pytest.fixture
def files(tmp_path):
    # Invented messages; the words stand for segmented text.
    contents = {
        "seeds": "FRAUD\tcheap loan now\nFRAUD\tloan fast\nSPAM\tbuy now\nbad line\n",
        "corpus": "u1\tm1\tcheap loan here\nu2\tm2\thello you\nu3\tm3\tbuy loan\r\nu4\tm4\n\n" + "u5\tm5\tother text\n" * 30,
        "lexicon": "loan\nbuy\n", "rules": "FRAUD\tloan\n", "online": "FRAUD\nSPAM\n"}
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    return {name: str(tmp_path / name) for name in contents} | {"out": str(tmp_path / "out")}


def lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_keyword_file_job(spark, files):
    keywords.mine_file(spark, files["seeds"], files["corpus"], files["out"])
    # 33 messages; "loan" is in two of them: (0.5 + 0.5 * 2 / 2) * log10(34 // 3) = 1.0414
    found = lines(spark, files["out"])
    assert len(found) == 6 and "FRAUD\tloan\t2\t2\t1.0414" in found and "SPAM\tnow\t1\t0\t1.5315" in found
    with pytest.raises(AnalysisException):
        keywords.mine_file(spark, files["seeds"], files["corpus"], files["out"])


def test_lexical_file_job(spark, files):
    index = files["out"] + "-index"
    lexical.match_file(spark, files["seeds"], files["corpus"], files["lexicon"], files["rules"], files["online"],
                       files["out"], partitions=2, index=index)
    found = [line.split("\t") for line in lines(spark, files["out"])]
    assert [(f[0], f[3], f[4]) for f in found] == [("u1", "loan", "FRAUD"), ("u3", "loan", "FRAUD")]
    assert all(len(f) == 14 for f in found)
    assert spark.read.parquet(index).count() == 6


def test_semantic_file_job(spark, files):
    corpus = files["corpus"]
    with open(corpus, "a") as f:
        f.write("u6\tm6\tloan buy now\n" * 6)
    semantic.match_file(spark, files["seeds"], corpus, files["out"], partitions=1)
    found = [line.split("\t") for line in lines(spark, files["out"])]
    assert {f[0] for f in found} == {"u1", "u3", "u6"} and all(len(f) == 9 for f in found)


def test_seeds_terms_and_rules_from_files(spark, files):
    assert [(r.label, r.text) for r in text_files.read_seeds(spark, files["seeds"]).orderBy("seed_id").collect()] == [
        ("FRAUD", "cheap loan now"), ("FRAUD", "loan fast"), ("SPAM", "buy now")]
    assert {r.word for r in text_files.read_term_list(spark, files["lexicon"]).collect()} == {"loan", "buy"}
    assert [(r.label, r.word) for r in text_files.read_keyword_rules(spark, files["rules"]).collect()] == [("FRAUD", "loan")]


def test_large_lexicon(spark):
    terms = spark.range(25_000).select(F.concat(F.lit("w"), F.col("id")).alias("word"))
    texts = spark.createDataFrame([("a w24999",), ("a w25000",), ("",)], "text string")
    assert [r.text for r in filter_by_terms(texts, terms).collect()] == ["a w24999"]


def test_terms_too_many_to_list(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MOST_LISTED_TERMS", 2)
    terms = spark.createDataFrame([("a",), ("it's",), ("back\\slash",), (None,)], "word string")
    texts = spark.createDataFrame([(1, "a a it's"), (1, "a a it's"), (2, "b"), (3, "back\\slash"), (4, None)], "id long, text string")
    joined = sorted(r.id for r in filter_by_terms(texts, terms).collect())
    monkeypatch.undo()
    assert joined == sorted(r.id for r in filter_by_terms(texts, terms).collect()) == [1, 1, 3]


def test_seeds_are_numbered_by_file_and_line(spark, tmp_path):
    """Spark reads the largest file first; the ids follow the names."""
    sizes, want = {"a": 3, "b": 400, "c": 30}, []
    for name, n in sizes.items():
        lines_ = [f"L\t{name} {i}" for i in range(n)]
        (tmp_path / name).write_text("\n".join(["no seed", *lines_]) + "\n")
        want += [f"{name} {i}" for i in range(n)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = {r.seed_id: r.text for r in text_files.read_seeds(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == dict(enumerate(want))


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        ScreeningInputs.from_folder(spark, str(tmp_path)).emoticons


def test_four_decimals_round_the_exact_value(spark):
    cases = {0.50625: "0.5062", 0.03125: "0.0313", 0.0: "0.0000", 1.99995: "2.0000", 12.00005: "12.0001",
             float("-inf"): "-Infinity", -0.25: "-0.2500"}
    df = spark.createDataFrame([(v,) for v in cases], "v double")
    from decimal import ROUND_HALF_UP, Decimal
    for value, text in df.select("v", fixed4(F.col("v"))).collect():
        exact = str(Decimal(value).quantize(Decimal("0.0001"), ROUND_HALF_UP)) if value > -9 else "-Infinity"
        assert text == exact, (value, cases[value])


def test_rule_hits_count_utc_days(spark):
    utc = dt.timezone.utc
    rows = [("1", "1", "x loan loan", dt.datetime(2026, 11, 2, 23, 30, tzinfo=utc)),
            ("2", "1", "loan buy", dt.datetime(2026, 11, 3, 0, 30, tzinfo=utc)),
            ("2", "1", "loan buy", dt.datetime(2026, 11, 3, 0, 40, tzinfo=utc)),
            ("3", "1", "nothing", dt.datetime(2026, 11, 3, 0, 40, tzinfo=utc))]
    messages = spark.createDataFrame(rows, "user_id string, msg_id string, text string, received_at timestamp")
    rules = spark.createDataFrame([("loan", "FRAUD"), ("buy", "FRAUD")], "word string, label string")
    want = {(dt.date(2026, 11, 2), "FRAUD", 1), (dt.date(2026, 11, 3), "FRAUD", 2)}
    before = spark.conf.get("spark.sql.session.timeZone")
    for zone in ("Asia/Shanghai", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert {tuple(r) for r in reports.rule_hits_per_day(messages, rules).collect()} == want
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
