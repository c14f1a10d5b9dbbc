"""Linking documents whose word shingles largely agree, by parity sketches.

A document is the set of its shingles' hashes.  The range of hashes is cut into
blocks, and each block of a set is the XOR of the hashes in it.  A shingle that
only one of two sets has changes one block, so the number of differing blocks
never exceeds the sets' symmetric difference.  Similar sets have a small one,
which leaves equal blocks: those bring the pairs together, and the exact overlap
of the shingles decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.llm.common import SLICE_ROWS, bit_table, has_bit, read_table, saved
from chatsieve.llm.components import connected_components

FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Least bits of the small parity sketch that pairs are compared by before the sets are.
SKETCH_BITS = 1024
# Blocks are told common or rare by counts in this many slots.
SLOT_BITS = 16
FILTER_BITS = 27


def mixed(values: np.ndarray, salt: int) -> np.ndarray:
    values = (values ^ np.uint64(salt + 1)) * FACTOR
    return (values ^ values >> np.uint64(32)) * FACTOR


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles.

    Words are split at ASCII white space after lower-casing A-Z.  Fewer words
    than ``length`` are one shingle; no words give an empty set.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), "uint64", len(words))
    size = min(length, len(words))
    runs = np.full(len(words) - size + 1 if size else 0, size, "uint64")
    for i in range(size):
        runs = (runs + hashes[i:len(words) - size + 1 + i]) * FACTOR
        runs ^= runs >> np.uint64(29)
    runs.sort()
    return runs[np.diff(runs, prepend=~runs[:1]) != 0]


def set_hash(shingles: np.ndarray) -> int:
    return int(np.array(xxhash.xxh64_intdigest(shingles.tobytes()), "uint64").astype("int64"))


def parity_sketch(shingles: np.ndarray) -> list[int]:
    """Bits, each the parity of the number of shingles that fall on it.  Two
    sketches differ in no more bits than the sets in shingles.  There are more
    bits than shingles, a power of two, so that large sets are told apart too."""
    size = max(SKETCH_BITS, 1 << len(shingles).bit_length())
    ones = np.bincount((shingles % np.uint64(size)).astype("int64"), minlength=size) % 2
    return np.packbits(ones.astype("uint8")).view("int64").tolist()


def block_keys(shingles: np.ndarray, band: int) -> np.ndarray:
    """One key per non-zero block of the set, in the blocks of one size band."""
    blocks = (shingles >> np.uint64(64 - 2 * band - 1)).astype("int64")
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    parities = np.bitwise_xor.reduceat(shingles, starts)
    keys = mixed(parities ^ mixed(blocks[starts].astype("uint64"), band), band)
    return keys[parities != 0]


def bands(size: int, percent: int) -> list[tuple[int, int]]:
    """The size bands that a set of ``size`` shingles is joined in, each with
    the largest symmetric difference that a similar set can have there.

    Band b takes sets of 4**b shingles and more.  A set also goes to the band
    below if a similar set can be that small.
    """
    own = (size.bit_length() - 1) // 2
    found = [(own, size * (100 - percent) // percent)]
    if -(-size * percent // 100) < 4 ** own:
        found.append((own - 1, 2 * size * (100 - percent) // (100 + percent)))
    return found


def join_keys(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys such that any two similar sets share one.

    Two sets that differ in at most d shingles have all but d of their blocks in
    common.  So if both list their blocks in one order, the first d + 1 of each
    meet.  Rare blocks come first, to keep passages that many documents share
    out of the keys.  If d blocks or fewer are not zero, the shingles stand in
    for them; a set in that state can only miss others in the same state.
    """
    keys = []
    for band, differing in bands(len(shingles), percent):
        found = block_keys(shingles, band)
        if len(found) <= differing:
            keys.append(mixed(shingles, 100 + band)[:differing + 1])
        order = np.lexsort((found, common[(found >> np.uint64(64 - SLOT_BITS)).astype("int64")]))
        keys.append(found[order[:differing + 1]])
    return np.concatenate(keys)


def slices(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of the batches with the shingle sets of their last column."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            yield part, [shingle_set(t or b"", shingle_words) for t in part.column(part.num_columns - 1).to_pylist()]


def sketched(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id, size, node, sketch`` of each document, and rows of ``slot,
    uses`` that count the blocks of all documents."""
    names = ["doc_id", "size", "node", "sketch", "slot", "uses"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(1 << SLOT_BITS, "int64")
        for part, sets in slices(batches, shingle_words):
            keys = [block_keys(s, band) for s in sets if len(s) for band, _ in bands(len(s), percent)]
            if keys:
                uses += np.bincount((np.concatenate(keys) >> np.uint64(64 - SLOT_BITS)).astype("int64"), minlength=len(uses))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(set_hash, sets), pa.int64()),
                 pa.array(map(parity_sketch, sets), pa.list_(pa.int64())), pa.nulls(len(sets), pa.int32()),
                 pa.nulls(len(sets), pa.int64())], names=names)
        used = np.flatnonzero(uses)
        empty = [pa.nulls(len(used), t) for t in (part_type, pa.int64(), pa.int64(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([*empty, pa.array(used.astype("int32")), pa.array(uses[used])], names=names)

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = docs.schema["doc_id"].dataType
    part_type = to_arrow_type(id_type)
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {id_type.simpleString()}, size long, node long, sketch array<long>, slot int, uses long")


def per_set(docs: DataFrame, shingle_words: int, schema: str, values) -> DataFrame:
    """``schema`` rows that ``values`` makes from a list of ``node, shingles``,
    where each distinct shingle set comes about once per task."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for _, sets in slices(batches, shingle_words):
            fresh = {node: s for s in sets if len(s) and (node := set_hash(s)) not in seen}
            if fresh:
                yield pa.RecordBatch.from_arrays(values(list(fresh), list(fresh.values())), names=names)
            seen.update(fresh)
            if len(seen) > 1_000_000:
                seen.clear()

    return docs.select(F.col("text").cast("binary")).mapInArrow(run, schema)


def folded(sketch: Column, other: Column) -> Column:
    """The sketch, brought to the length of ``other`` if that is half as long."""
    half = F.size(other)
    return F.when(F.size(sketch) > half, F.zip_with(
        F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(sketch)


def differing_bits(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def close(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs`` (``a, b``) that may be similar by their sizes and
    parity sketches, with the sum of their sizes as ``total``."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"),
                                     F.col("sketch").alias(f"sketch_{name}"))
    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .withColumn("total", F.col("size_a") + F.col("size_b"))
            .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
            .where((100 + percent) * differing_bits(F.col("sketch_a"), F.col("sketch_b")) <= (100 - percent) * F.col("total"))
            .select("a", "b", "total"))


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``close`` pairs whose shingles agree enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return saved(pairs.join(side("a"), "a").join(side("b"), "b")
                 .where(100 * shared >= percent * (F.col("total") - shared)).select("a", "b"))


def find_links(keys: DataFrame, nodes: DataFrame, sets_of, percent: int) -> DataFrame:
    """Links between similar sets, enough of them to connect all that are
    connected.

    First, each set is compared with a few others only: with the holder that comes
    first for most of its keys, in order of how many holders a set's own keys
    have, and then, if that leaves them apart, in two random orders.  That joins
    groups of many near copies, which often resemble their origin more than each
    other, without listing their pairs.  Then all pairs that share a key and are
    still in different components are compared.
    """
    def sets_in(pairs: DataFrame) -> DataFrame:
        return sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))

    holders = Window.partitionBy("key")
    shared = saved(keys.withColumn("low", F.min("node").over(holders)).withColumn("high", F.max("node").over(holders))
                   .withColumn("holders", F.count(F.lit(1)).over(holders))
                   .where("low < high").select("key", "node", "size", "holders").distinct())
    central = shared.groupBy("node").agg((-F.sum("holders")).alias("place"))
    places = [F.col("place"), F.xxhash64(F.lit(1), "node"), F.xxhash64(F.lit(2), "node")]
    first = [F.min(F.struct(place.alias("place"), "node")).over(holders).alias(f"first{i}") for i, place in enumerate(places)]
    chosen = shared.join(central, "node").select("node", *first).groupBy("node").agg(
        F.array(*(F.mode(f"first{i}.node", True) for i in range(len(places)))).alias("firsts"))
    pairs = saved(chosen.select("node", F.posexplode("firsts").alias("turn", "first")).where("node <> first").select(
        F.least("node", "first").alias("a"), F.greatest("node", "first").alias("b"), "turn"))
    near = saved(close(pairs.select("a", "b"), nodes, percent).join(pairs.groupBy("a", "b").agg(F.min("turn").alias("turn")), ["a", "b"]))
    sets = sets_in(near)
    links = similar(near.where("turn = 0"), sets, percent)
    root = connected_components(links)
    apart = (near.where("turn > 0").join(root.toDF("a", "root_a"), "a", "left").join(root.toDF("b", "root_b"), "b", "left")
             .where(~F.coalesce(F.col("root_a") == F.col("root_b"), F.lit(False))))
    links = links.union(similar(apart.select("a", "b", "total"), sets, percent))

    rooted = shared.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    left = saved(rooted.withColumn("low", F.min("root").over(holders)).withColumn("high", F.max("root").over(holders))
                 .where("low < high").drop("low", "high"))
    other = left.select("key", F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("root").alias("root_b"))
    pairs = (left.withColumnRenamed("node", "a").join(other, "key").where("a < b and root <> root_b")
             .where(100 * F.least("size", "size_b") >= percent * F.greatest("size", "size_b")).select("a", "b"))
    near = saved(close(pairs, nodes, percent))
    return links.union(similar(near, sets_in(near), percent))


def group_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id, text``) linked by steps of similar shingle sets.

    Two documents link when the shingles that both have are ``percent`` or more of
    those that either has.  Returns one row per document: ``doc_id, n_shingles,
    component_id``, the group's smallest id.  A text that is null or has no words
    has no shingles and stays alone, as does one that resembles no other.
    Repeated rows are kept.  A group has a null ``component_id`` only if all its
    ids are null.  Sets are told apart by 64-bit hashes.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    rows = saved(sketched(docs, shingle_words, percent))
    marked = rows.where("slot is null").drop("slot", "uses")
    common = np.zeros(1 << SLOT_BITS, "int64")
    for slot, uses in rows.where("slot is not null").groupBy("slot").agg(F.sum("uses")).collect():
        common[slot] = uses

    def keys(nodes: list[int], sets: list[np.ndarray]) -> list[pa.Array]:
        found = [join_keys(s, percent, common).view("int64") for s in sets]
        lengths = list(map(len, found))
        return [pa.array(np.concatenate(found)), pa.array(np.repeat(nodes, lengths)),
                pa.array(np.repeat(list(map(len, sets)), lengths))]

    def sets_of(wanted: DataFrame) -> DataFrame:
        """The shingles of the wanted nodes, and of some more."""
        place = F.shiftrightunsigned("node", 64 - FILTER_BITS).alias("place")
        bits = docs.sparkSession.sparkContext.broadcast(bit_table(wanted.select(place), FILTER_BITS))

        def shingles_of(nodes: list[int], sets: list[np.ndarray]) -> list[pa.Array]:
            held = has_bit(bits.value, (np.array(nodes).view("uint64") >> np.uint64(64 - FILTER_BITS)).astype("int64"))
            return [pa.array(np.array(nodes)[held]),
                    pa.array([s.view("int64") for s, h in zip(sets, held) if h], pa.list_(pa.int64()))]
        return saved(per_set(docs, shingle_words, "node long, shingles array<long>", shingles_of).dropDuplicates(["node"]))

    nodes = marked.where("size > 0").groupBy("node").agg(
        F.first("size").alias("size"), F.first("sketch").alias("sketch"), F.min("doc_id").alias("lowest"))
    nodes = saved(nodes)
    links = find_links(per_set(docs, shingle_words, "key long, node long, size long", keys), nodes, sets_of, percent)
    named = nodes.join(connected_components(links), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), "lowest")
    groups = named.join(named.groupBy("root").agg(F.min("lowest").alias("component_id")), "root")
    empty = marked.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return (marked.where("size > 0").join(groups.select("node", "component_id"), "node")
            .select("doc_id", F.col("size").alias("n_shingles"), "component_id").union(empty))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents in groups of similar five-word shingles."""
    return group_similar(read_table(spark, folder, "documents"))
