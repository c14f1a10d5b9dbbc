"""Near-duplicate documents by 64-bit SimHash and covering hash tables."""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.common import map_texts, read_table, saved
from chatsieve.llm.components import connected_components

HASH_SEED = 42
BLOCK = 65_536


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as an unsigned number.

    Words are split at ASCII white space after lower-casing A-Z.  A bit is set
    if more than half of the shingles' XXH64 hashes have it.  A text of fewer
    words is one shingle; a text without words has the fingerprint 0.
    """
    words = text.lower().split()
    size = min(shingle_words, len(words))
    if not size:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones, total = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, BLOCK), np.uint64)):
        ones += np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8),
                              axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(block)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def signed(value: int) -> int:
    """An unsigned 64-bit number as Spark's signed long of the same bits."""
    return value - (1 << 64) if value >> 63 else value


def covering_masks(distance: int) -> list[int]:
    """Bit masks such that any two values that differ in at most ``distance``
    bits are equal under at least one of them.

    Every bit position gets a non-zero vector of ``distance + 1`` binary
    digits.  The mask of a vector v keeps the positions whose vector has an odd
    inner product with v.  The vectors of ``distance`` positions cannot span
    the space, so some v is orthogonal to all of them and hides them all.
    """
    space = 2 ** (distance + 1)
    vectors = [1 + bit % (space - 1) for bit in range(64)]
    return [sum(1 << bit for bit in range(64) if (vectors[bit] & v).bit_count() % 2)
            for v in range(1, space)]


def linked_fingerprints(values: DataFrame, distance: int) -> DataFrame:
    """Links that connect exactly the fingerprints within ``distance`` bits.

    ``values`` has one column of distinct fingerprints.  Those that share a
    covering table's bucket with another are candidates.  Two candidates lie
    within ``distance`` if and only if some value is within half of it of both.
    Each candidate is therefore listed under every value that near, and each
    such list becomes a star.  A list holds no more fingerprints than there are
    values that near (65 for a distance of 2), so no pairs are formed however
    many texts resemble each other.
    """
    if distance % 2 or distance < 0:
        raise ValueError("distance must be an even number of bits")
    value, = values.columns
    if not distance:
        return values.select(value, F.col(value).alias("near")).where("false")
    keys = values.select(value, F.posexplode(F.array(
        *(F.col(value).bitwiseAND(F.lit(signed(m))) for m in covering_masks(distance))))
        .alias("table", "bucket"))
    shared = keys.groupBy("table", "bucket").count().where("count > 1").drop("count")
    candidates = keys.join(shared, ["table", "bucket"], "left_semi").select(value).distinct()
    flips = [sum(1 << b for b in bits) for n in range(distance // 2 + 1)
             for bits in combinations(range(64), n)]
    return (candidates.select(value, F.explode(F.array(
                *(F.col(value).bitwiseXOR(F.lit(signed(m))) for m in flips))).alias("centre"))
            .groupBy("centre").agg(F.array_sort(F.collect_list(value)).alias("near"))
            .where(F.size("near") > 1)
            .select(F.col("near")[0].alias(value), F.explode(F.slice("near", 2, 1 << 30)).alias("near"))
            .distinct())


def near_duplicates(docs: DataFrame, shingle_words: int, distance: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most
    ``distance`` bits.

    Returns one row per document: ``doc_id, text_hash, fingerprint`` (signed),
    ``component_id`` (the group's smallest id) and ``first`` (true for the one
    text that stands for its group: that of the smallest id, on a tie the one
    with the smallest hash).  A null text counts as empty; texts without words
    form a group.  Repeated rows are kept.  Null ids come last, so a group has
    a null ``component_id`` only if all its ids are null.
    """
    marked = saved(map_texts(
        docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                    F.col(text_col).alias("text")),
        "text", "fingerprint long",
        lambda: lambda texts: [[signed(fingerprint(t, shingle_words)) for t in texts]]))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    firsts = marked.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    roots = connected_components(linked_fingerprints(firsts.select("fingerprint"), distance))
    groups = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = groups.groupBy("root").agg(F.min("first").alias("first"))
    named = groups.select("fingerprint", "root").join(lowest, "root").drop("root")
    return marked.join(named, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("first.doc_id").alias("component_id"),
        (rank == F.col("first")).alias("first"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, at
    most two differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"), 3, 2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group, and one row of it."""
    key = F.struct("doc_id", "text_hash").alias("__row")
    kept = near_duplicates(docs, shingle_words, distance).where("first").select(key).distinct()
    rows = docs.withColumn("__row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
