"""Mining phrases whose words occur together far more often than by chance.

Phrases are counted length by length.  A phrase can only be frequent if both of
its parts one word shorter are, so a task counts nothing else, and after word
pairs only the parts of the texts that can hold longer phrases are read.  Most
word pairs are rare, so pairs are first told apart by counts of short hashes, and
only those whose hash is frequent are counted themselves.  A task counts in a trie over the first words whose leaves are hash tables, and writes
whole subtrees as sorted runs when the trie grows too large.  Spark merges the
runs of each pair of first words.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.llm.common import SLICE_ROWS, bit_table, has_bit, read_table, saved

# A hash table of more entries is split by further digits of the first word's id.
LEAF_ENTRIES = 16_384
DIGIT_BITS, MOST_DIGITS = 6, 3
# A task keeps at most about this many phrases, and as many distinct words.
TRIE_ENTRIES = 1_000_000
WORD_BITS = 31

# Punctuation and line ends cut texts into pieces.  They become a byte that UTF-8
# never uses, which then stands between pieces like a word.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
CUT = b"\xff"
FOLD = bytes(CUT[0] if c in PIECE_ENDS else c for c in range(256))

# Frequent phrases are looked up in a table of this many bits by their hash.  It
# never takes more, however many there are.  Phrases that share a bit with a
# frequent one are counted needlessly and then dropped by their count.
FILTER_BITS = 27
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Hashes of word pairs are counted in ranges of 2 ** RANGE_BITS, a task holding
# about HASH_ENTRIES of them.
HASH_BITS, RANGE_BITS = 36, 24
HASH_ENTRIES = 2_000_000
COUNTED = "lang string, prefix string, rest string, n long"


class PhraseTrie:
    """Counts of phrases of one length, each packed into one number of
    ``WORD_BITS`` bits per word id.

    Inner nodes are lists over one digit of the first word's id, leaves are hash
    tables, which burst into an inner node when they grow too large.
    """

    def __init__(self, length: int):
        self.first = WORD_BITS * (length - 1)
        self.type = "int64" if length < 3 else object
        self.root, self.size = Counter(), 0

    def digit(self, phrases, level: int):
        return phrases >> self.first + DIGIT_BITS * level & (1 << DIGIT_BITS) - 1

    def add(self, phrases: np.ndarray) -> None:
        self.root = self.added(self.root, phrases, 0)

    def added(self, node: Counter | list, phrases: np.ndarray, level: int) -> Counter | list:
        if isinstance(node, list):
            digits = self.digit(phrases, level).astype("int64")
            order = np.argsort(digits, kind="stable")
            parts = np.split(phrases[order], np.searchsorted(digits[order], range(1, len(node))))
            return [self.added(child, part, level + 1) if len(part) else child for child, part in zip(node, parts)]
        self.size -= len(node)
        node.update(phrases.tolist())
        self.size += len(node)
        if len(node) <= LEAF_ENTRIES or level == MOST_DIGITS:
            return node
        children = [Counter() for _ in range(1 << DIGIT_BITS)]
        for phrase, n in node.items():
            children[self.digit(phrase, level)][phrase] = n
        return children

    def take(self, most_left: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Remove whole subtrees, the largest first, until at most ``most_left``
        phrases are left.  Each comes as a sorted run of phrases and counts."""
        subtrees = self.root if isinstance(self.root, list) else [self.root]
        leaves = [list(leaves_of(t)) for t in subtrees]
        sizes = [sum(map(len, some)) for some in leaves]
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            if self.size > most_left and sizes[i]:
                phrases = np.array([p for leaf in leaves[i] for p in leaf], self.type)
                counts = np.fromiter(chain.from_iterable(leaf.values() for leaf in leaves[i]), "int64", sizes[i])
                order = np.argsort(phrases)
                yield phrases[order], counts[order]
                self.size -= sizes[i]
                for leaf in leaves[i]:
                    leaf.clear()


def leaves_of(node: Counter | list) -> Iterator[Counter]:
    if isinstance(node, list):
        for child in node:
            yield from leaves_of(child)
    else:
        yield node


class Words(dict):
    """The ids of one language's words in a task, given out on first use."""

    def __init__(self, lang: str, words: TaskWords):
        super().__init__({CUT: 0})
        self.lang, self.words, self.seed = lang, words, xxhash.xxh32_intdigest(lang)

    def __missing__(self, word: bytes) -> int:
        words = self.words
        self[word] = found = len(words.names)
        words.langs.append(self.lang)
        words.names.append(word)
        words.hashes.append(xxhash.xxh64_intdigest(word, self.seed))
        return found


class TaskWords:
    """The words of all languages by id.  Id 0 stands between pieces."""

    def __init__(self):
        self.langs, self.names, self.hashes, self.by_language = [""], [b""], array("Q", [0]), {}

    def ids(self, lang: str, text: bytes) -> np.ndarray:
        """The ids of a text's words, closed by a 0."""
        if lang not in self.by_language:
            self.by_language[lang] = Words(lang, self)
        words = (text.lower().translate(FOLD).replace(CUT, b" \xff ") + b" \xff").split()
        return np.fromiter(map(self.by_language[lang].__getitem__, words), "int64", len(words))

    def frequent(self, ids: np.ndarray, bits: np.ndarray, length: int) -> np.ndarray:
        """Whether a run of ``length`` words from each place on is frequent."""
        whole = reduce(np.logical_and, (ids[i:len(ids) - length + 1 + i] > 0 for i in range(length)))
        return whole & has_bit(bits, filter_places(phrase_hashes(np.array(self.hashes)[ids], length)))


def phrase_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words, from the words' own hashes."""
    n = max(len(hashes) - length + 1, 0)
    return reduce(lambda done, i: done * FACTOR + hashes[i:i + n], range(1, length), hashes[:n])


def filter_places(hashes: np.ndarray, bits: int = FILTER_BITS) -> np.ndarray:
    return ((hashes * FACTOR) >> np.uint64(64 - bits)).astype("int64")


def frequent_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """The table of bits that tells frequent phrases of one length."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = TaskWords()
            ids = [words.ids(lang, phrase.encode())[:-1] for lang, phrase in zip(*(c.to_pylist() for c in batch.columns))]
            found = phrase_hashes(np.array(words.hashes)[np.concatenate(ids)], length)[::length]
            yield pa.RecordBatch.from_arrays([pa.array(filter_places(found))], names=["place"])

    return bit_table(phrases.select("lang", "phrase").mapInArrow(places, "place long"), FILTER_BITS)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its counts."""
    order = np.argsort(keys)
    keys, starts = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(counts[order], starts) if len(keys) else counts


def packed_hashes(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted hashes of one range as differences, and their counts.  Bytes of equal
    weight stand together, as most high ones are 0 and compress to nothing."""
    numbers = np.stack([np.diff(hashes, prepend=hashes[0] >> RANGE_BITS << RANGE_BITS), counts]).astype("<u4")
    return numbers.view("uint8").reshape(2, -1, 4).transpose(0, 2, 1).tobytes()


def unpacked_hashes(block: bytes, range_: int) -> np.ndarray:
    """The hashes and counts of ``packed_hashes``, as two rows."""
    planes = np.frombuffer(block, "uint8").reshape(2, 4, -1).transpose(0, 2, 1)
    numbers = np.ascontiguousarray(planes).view("<u4")[:, :, 0].astype("int64")
    numbers[0] = numbers[0].cumsum() + (range_ << RANGE_BITS)
    return numbers


def likely_pairs(texts: DataFrame, words: DataFrame, least: int, room: int = HASH_ENTRIES) -> np.ndarray:
    """The table of bits that tells word pairs that can occur ``least`` times or
    more in ``texts``, given the frequent ``words``.  Pairs that share a hash are
    counted together, so it holds every frequent pair and few others."""
    known = texts.sparkSession.sparkContext.broadcast(frequent_filter(words, 1))

    def ranges(hashes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        found, starts = np.unique(hashes >> RANGE_BITS, return_index=True)
        ends = [*starts[1:], len(hashes)]
        counts = np.minimum(counts, least)
        blocks = [packed_hashes(hashes[a:b], counts[a:b]) for a, b in zip(starts, ends)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(blocks, pa.binary())], names=["range", "block"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, new, size = TaskWords(), [], 0
        none = np.zeros(0, "int64")
        hashes, counts = none, none
        for texts in slices(batches):
            ids = np.concatenate([[0], *(words.ids(*row) for row in texts)])
            frequent = words.frequent(ids, known.value, 1)
            pairs = phrase_hashes(np.array(words.hashes)[ids], 2)[frequent[:-1] & frequent[1:]]
            new.append(filter_places(pairs, HASH_BITS))
            size += len(pairs)
            if size > room:
                hashes, counts = summed(np.concatenate([hashes, *new]), np.concatenate([counts, np.ones(size, "int64")]))
                new, size = [], 0
                if len(hashes) > room:
                    yield from ranges(hashes, counts)
                    hashes, counts = none, none
            if len(words.names) > TRIE_ENTRIES:
                words = TaskWords()
        yield from ranges(*summed(np.concatenate([hashes, *new]), np.concatenate([counts, np.ones(size, "int64")])))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        for range_, blocks in groupby(rows, itemgetter(0)):
            hashes, counts = summed(*np.concatenate([unpacked_hashes(block, range_) for _, block in blocks], axis=1))
            places = np.unique(hashes[counts >= least] >> HASH_BITS - FILTER_BITS)
            if len(places):
                yield pa.RecordBatch.from_arrays([pa.array(places)], names=["place"])

    merged = (texts.mapInArrow(count, "range long, block binary").repartition("range").sortWithinPartitions("range")
              .mapInArrow(merge, "place long"))
    return bit_table(merged, FILTER_BITS)


def count_phrases(texts: DataFrame, length: int, shorter: DataFrame | None = None,
                  room: int = TRIE_ENTRIES, likely: np.ndarray | None = None) -> DataFrame:
    """``lang, prefix, rest, n``: occurrences of the phrases of ``length`` words
    in ``texts`` (``lang, text`` in UTF-8, no nulls), of those whose two parts in ``shorter``
    (``lang, phrase``) are frequent, or of those that the table of bits ``likely``
    tells.  ``prefix`` holds the first two words.  A task holds about ``room``
    phrases and words at once.

    Single words come with one more row per language, of null words, that holds
    the number of all words.
    """
    if likely is None and shorter is not None:
        likely, known_length = frequent_filter(shorter, length - 1), length - 1
    else:
        known_length = length
    known = None if likely is None else texts.sparkSession.sparkContext.broadcast(likely)

    def batch_of(langs, prefixes, rests, counts) -> pa.RecordBatch:
        text = lambda values: pa.array(values, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), text(prefixes), text(rests),
                                           pa.array(counts, pa.int64())], names=["lang", "prefix", "rest", "n"])

    def rows(words: TaskWords, runs) -> Iterator[pa.RecordBatch]:
        langs, names = pa.array(words.langs), pa.array(words.names)
        for phrases, counts in runs:
            for start in range(0, len(phrases), 50_000):
                some = phrases[start:start + 50_000]
                ids = [pa.array((some >> WORD_BITS * i & (1 << WORD_BITS) - 1).astype("int64"))
                       for i in reversed(range(length))]
                columns = [names.take(i) for i in ids]
                joined = lambda part: pc.binary_join_element_wise(*part, b" ") if part else pa.repeat(b"", len(some))
                yield batch_of(langs.take(ids[0]), joined(columns[:2]), joined(columns[2:]), counts[start:start + 50_000])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, totals, words = PhraseTrie(length), Counter(), TaskWords()
        for texts in slices(batches):
            found = [(lang, words.ids(lang, text)) for lang, text in texts]
            if length == 1:
                for lang, ids in found:
                    totals[lang] += np.count_nonzero(ids)
            trie.add(packed(words, np.concatenate([[0], *(ids for _, ids in found)])))
            if trie.size > room:
                yield from rows(words, trie.take(room // 2))
            if len(words.names) > room:
                yield from rows(words, trie.take(0))
                words = TaskWords()
        yield from rows(words, trie.take(0))
        empty = [None] * len(totals)
        yield batch_of(list(totals), empty, empty, list(totals.values()))

    def packed(words: TaskWords, ids: np.ndarray) -> np.ndarray:
        """The phrases to count, each as one number."""
        if known is None:
            wanted = reduce(np.logical_and, (ids[i:len(ids) - length + 1 + i] > 0 for i in range(length)))
        else:
            wanted = words.frequent(ids, known.value, known_length)
            if known_length < length:
                wanted = wanted[:-1] & wanted[1:]
        places = np.flatnonzero(wanted)
        parts = (ids[places + i].astype("int64" if length < 3 else object) for i in range(length))
        return reduce(lambda done, word: (done << WORD_BITS) + word, parts)

    return (texts.mapInArrow(count, COUNTED).repartition("lang", "prefix")
            .groupBy("lang", "prefix", "rest").agg(F.sum("n").alias("n")))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, bytes]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield list(zip(*(c.to_pylist() for c in batch.slice(start, SLICE_ROWS).columns)))


def frequent_parts(texts: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """``texts`` cut down to the runs of words in which all phrases of ``length``
    words are frequent, as far as a longer phrase fits in."""
    known = texts.sparkSession.sparkContext.broadcast(frequent_filter(phrases, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = TaskWords()
        for texts in slices(batches):
            ids = np.concatenate([[0], *(words.ids(*row) for row in texts)])
            held = np.concatenate([[False], words.frequent(ids, known.value, length), [False]]).astype("int8")
            starts, ends = np.flatnonzero(np.diff(held) > 0), np.flatnonzero(np.diff(held) < 0) + length - 1
            parts: dict[str, list[bytes]] = {}
            for start, end in zip(starts.tolist(), ends.tolist()):
                if end - start > length:
                    run = ids[start:end].tolist()
                    parts.setdefault(words.langs[run[0]], []).append(b" ".join([words.names[i] for i in run]))
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string()), pa.array(map(b"\n".join, parts.values()), pa.binary())],
                                             names=["lang", "text"])
            if len(words.names) > TRIE_ENTRIES:
                words = TaskWords()

    return texts.mapInArrow(cut, "lang string, text binary")


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """``lang, length, phrase, n`` of all phrases of up to ``longest`` words that
    occur ``least`` times or more, and ``lang, total`` with all words' number."""
    found, shorter, totals = [], None, None
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                         F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    for length in range(1, longest + 1):
        likely = likely_pairs(texts, shorter, least) if length == 2 else None
        counted = saved(count_phrases(texts, length, shorter, likely=likely).where(f"n >= {least} or prefix is null"))
        if totals is None:
            totals = counted.where("prefix is null").select("lang", F.col("n").alias("total"))
        phrase = F.concat("prefix", F.when(F.col("rest") != "", F.concat(F.lit(" "), "rest")).otherwise(""))
        shorter = counted.where("prefix is not null").select(
            "lang", F.lit(length).alias("length"), phrase.alias("phrase"), "n")
        found.append(shorter)
        if shorter.isEmpty():
            break
        if length == 2 < longest:
            texts = saved(frequent_parts(texts, shorter, length))
    return reduce(DataFrame.union, found), totals


def cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase with its two parts, for every place where it can be cut."""
    words = F.split("phrase", " ")
    joined = lambda *span: F.array_join(F.slice(words, *span), " ")
    at = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    return at.select("*", joined(F.lit(1), F.col("cut")).alias("first"),
                     joined(F.col("cut") + 1, F.col("length")).alias("last"))


def mine(texts: DataFrame, least: int = 100, longest: int = 5, covered: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words per language in ``texts``
    (``lang, text``): ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words, and
    the score is ``1000 * a * n / (l * r)``, rounded down, at the cut where it is
    lowest.  Phrases under ``least`` occurrences are left out, and those that lie
    inside a longer one with ``covered`` percent of their occurrences or more.
    Equal scores go by the higher count, then by the phrase.  Null texts are
    empty, a null language is ``und``, and repeated rows count each time.
    """
    phrases, totals = frequent_phrases(texts, least, longest)
    several = phrases.where("length > 1")
    # A phrase inside a much longer one lies inside one a single word longer.
    around = (several.where("length > 2").select(
        "lang", F.explode(F.array(F.regexp_replace("phrase", r"^[^ ]+ ", ""), F.regexp_replace("phrase", r" [^ ]+$", "")))
        .alias("phrase"), F.col("n").alias("outer")).groupBy("lang", "phrase").agg(F.max("outer").alias("outer")))
    free = several.join(around, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (100 * F.col("outer") < covered * F.col("n"))).drop("outer")
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    wide = lambda name: F.col(name).cast("decimal(17,0)")
    rated = (cuts(free).join(part("first", "l"), ["lang", "first"]).join(part("last", "r"), ["lang", "last"])
             .join(F.broadcast(totals), "lang")
             .withColumn("score", F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide("n") * wide("total"),
                                                  wide("l") * wide("r"))))
    best = rated.groupBy("lang", "phrase").agg(
        F.first("n").alias("a"), F.first("total").alias("n"), F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "at.l", "at.r", "n", "at.score"))


def mine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the stored documents."""
    return mine(read_table(spark, folder, "documents"))
