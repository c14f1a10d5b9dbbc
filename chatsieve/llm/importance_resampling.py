"""Drawing the documents whose word runs resemble those of a target collection.

Every text is described by its runs of one to three consecutive words, hashed
into a fixed number of buckets.  A bucket's gain is the logarithm of how much
more frequent it is in the target than in the documents; a document's weight is
the sum of its gains.  Adding Gumbel noise to the weights and taking the highest
scores draws documents without replacement, in proportion to their likelihood
ratio.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.llm.common import SLICE_ROWS, map_texts, read_table, saved

BUCKETS = 10_000
SEED = 42

# Words are runs of digits, ASCII letters (folded to lower case) and characters
# beyond ASCII.  Line feeds stay, to cut texts into lines; the rest separates.
FOLD = bytes(c if c == 10 or c > 127 or chr(c).isdigit() or chr(c).islower()
             else c + 32 if chr(c).isupper() else 32 for c in range(256))


def run_hashes(words: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """The CRC-32 of every run of one, two and three words, by first word."""
    spaced = [b" " + w for w in words]
    ones = list(map(crc32, words))
    twos = list(map(crc32, spaced[1:], ones))
    return ones, twos, list(map(crc32, spaced[2:], twos))


def crossing_hashes(lines: list[list[bytes]]) -> list[int]:
    """The CRC-32 of every run of two or three words that spans several lines."""
    words, ends = list(chain.from_iterable(lines)), []
    for line in lines[:-1]:
        ends.append(len(line) + (ends[-1] if ends else 0))
    starts = [(e - 1, 2) for e in ends]
    starts += [(i, 3) for i in {i for e in ends for i in (e - 2, e - 1)} if 0 <= i <= len(words) - 3]
    return [crc32(b" ".join(words[i:i + n])) for i, n in starts]


def feature_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, n``: how many word runs of all ``texts`` (one column) fall into
    each bucket.

    Texts are cut into lines.  The runs inside a line are hashed once for each
    distinct line and multiplied by its occurrences, so boilerplate costs no
    more than one copy of it.  Runs that span lines are counted while cutting.
    """
    text, = texts.columns

    def totals(counts: np.ndarray) -> list[pa.Array]:
        held = np.flatnonzero(counts)
        return [pa.array(held.astype("int32")), pa.array(counts[held])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crossing = np.zeros(buckets, "int64")
        names = ["line", "bucket", "n"]
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                lines, spans = Counter(), []
                for value in batch.column(0).slice(start, SLICE_ROWS).to_pylist():
                    split = [words for line in (value or b"").translate(FOLD).split(b"\n") if (words := line.split())]
                    lines.update(map(b" ".join, split))
                    spans += crossing_hashes(split)
                crossing += np.bincount(np.array(spans, "int64") % buckets, minlength=buckets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lines, pa.binary()), pa.nulls(len(lines), pa.int32()), pa.array(lines.values(), pa.int64())],
                    names=names)
        held, counts = totals(crossing)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(held), pa.binary()), held, counts], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, "int64")
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                hashes = [np.fromiter([bucket] if line is None else chain(*run_hashes(line.split())), "int64")
                          for line, bucket in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
                times = np.repeat(part.column(2).to_numpy(), [len(h) for h in hashes])
                np.add.at(found, np.concatenate(hashes) % buckets, times)
        yield pa.RecordBatch.from_arrays(totals(found), names=["bucket", "n"])

    lines = texts.select(F.col(text).cast("binary").alias("text")).mapInArrow(cut, "line binary, bucket int, n long")
    distinct = lines.groupBy("line", "bucket").agg(F.sum("n").alias("n"))
    return distinct.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """The gain of each bucket, in thousandths, from two one-column tables of
    texts.  Only the bucket counts, a fixed number, come to the driver."""
    own, wanted = (dict(feature_counts(t, buckets).collect()) for t in (docs, target))
    all_own, all_wanted = sum(own.values()), sum(wanted.values())
    return [math.floor(1000 * math.log(
        float((wanted.get(b, 0) + 1) * (all_own + buckets)) / float((own.get(b, 0) + 1) * (all_wanted + buckets))))
        for b in range(buckets)]


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """Noise in thousandths from a hash of the id: the same in every run."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    point = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(point)))


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place in ``order`` from 1, sorted in many partitions.

    The rows are split by ranges and sorted there; a row's place is that in its
    partition plus the sizes of the partitions before it.
    """
    placed = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", 33).alias("__part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("__part")) - F.col("size")
    return placed.withColumn("__part", part).join(F.broadcast(sizes.select("__part", before.alias("__before"))), "__part") \
        .withColumn(name, F.col("__before") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)) + 1) \
        .drop("__at", "__part", "__before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = BUCKETS,
             seed: int = SEED) -> DataFrame:
    """Rank documents (``doc_id, text``) by how they resemble ``target`` (``text``).

    Returns one row per document: ``doc_id, text_hash, n_words, n_features,
    weight, score, rank``.  ``percent`` of the documents with ``least_words`` or
    more are drawn and ranked from 1; the others have a null rank.  Equal scores
    go by the smaller id, null ids last.  A null text counts as empty and weighs
    0.  Repeated rows are kept and drawn one by one.  Without a target text, the
    rarest runs of the documents gain.
    """
    gains = np.array(bucket_gains(docs.select("text"), target.select("text"), buckets), "int64")

    def make():
        def compute(texts):
            rows = []
            for text in texts:
                words = text.translate(FOLD).split()
                hashes = np.fromiter(chain(*run_hashes(words)), "int64")
                rows.append((len(words), len(hashes), int(gains[hashes % buckets].sum())))
            return list(zip(*rows))
        return compute

    weighed = map_texts(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), "text",
                        "n_words long, n_features long, weight long", make)
    able = F.col("n_words") >= least_words
    placed = numbered(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id"))),
                      [able.desc(), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("text_hash")], "place")
    n_drawn = placed.agg(F.floor(F.count_if(able) * percent / 100)).scalar()
    return placed.withColumn("rank", F.when(F.col("place") <= n_drawn, F.col("place"))).drop("place")


def draw(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns, each once; ``options`` as in
    ``resample``.  Rows equal in id and text count as one document here."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    drawn = resample(docs, target, **options).where("rank is not null").select(
        F.struct("doc_id", "text_hash").alias("__row")).distinct()
    return docs.withColumn("__row", key).join(drawn, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the stored documents by how they resemble the benchmark's texts."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))
