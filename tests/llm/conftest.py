"""Small invented documents with the odd cases every corpus job must take."""

from __future__ import annotations

import pytest

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "copy string, node long, fingerprint string, text_hash string, kept string, n_words string")
PROSE = " ".join(f"word{i} of line{i % 7}" for i in range(40))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty values, a very long text, repeated rows and ids, and extra
    columns whose names the jobs use themselves."""
    rows = [(1, PROSE, "en", "src0"), (1, PROSE, "en", "src0"), (2, PROSE + " end", "en", "src0"),
            (3, None, None, None), (4, "", "fr", "src1"), (5, " \n\t ", "xx", "other"),
            (None, PROSE.upper(), "en", "src0"), (None, "another text " + PROSE[::-1], None, "src0"),
            (7, "long " * 5000 + " ".join(f"w{i}" for i in range(60_000)), "de", "src2"), (2, "same id, other text", "en", None)]
    return spark.createDataFrame([(*r, len(r[1] or ""), "c", 5, "f", "h", "k", "n") for r in rows], COLUMNS)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 0, 0), (None, 1, 0), (3, None, 0)],
                                 "doc_id long, quality int, toxic int")


@pytest.fixture(scope="session")
def benchmark(spark):
    item = " ".join(f"question{i} about{i % 5}" for i in range(12))
    return spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "two words"), (None, item[::-1])],
                                 "item_id long, text string")
