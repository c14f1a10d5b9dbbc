"""Semantic matching: each message's three nearest seeds by the cosine of
mean word vectors.

Steps, in one Spark plan (training, when asked for, is the only eager step):

1. Vocabulary V: seed words whose occurrences in the messages number at
   least 1 and fewer than ``max_tf`` (30,000 by default).  The cap keeps
   the most frequent words - the skewed keys - out of the index.
2. Documents: distinct messages (with copies) and every seed, of any label,
   holding a word of V.  Entries of a word are its occurrences times copies
   over all documents; words with a single entry are dropped.
3. Vectors: given per word (a table) or trained with Word2Vec on the
   documents; a text's vector is the mean over all its words.
4. Candidates: a message gets, for each entry of a kept word, one candidate
   per seed entry of that word, scored by cosine, plus
   ``max(0, 3 - seed entries of w)`` pads (0.0, '').  Pads therefore outrank
   negative cosines.  Candidates with a zero vector are dropped.
5. Slots: the best three by score, real before pad, label, seed id.

Message texts are collapsed into documents once; from there on a document is
its short id, and the text is joined back to the finished rows.  Seeds are sent to
the executors in blocks of bounded size, and each document keeps its best three
seeds of a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.formats import shortest_double
from chatsieve.functions.sizing import DEFAULT_BROADCAST_BYTES, bounded_broadcast, broadcast_subset, measured_bytes
from chatsieve.functions.text import words
from chatsieve.operators import corpus as C
from chatsieve.operators import embedding as E
from chatsieve.operators import ranking as R
from chatsieve.operators import similarity as S
from chatsieve.sources import text_files as TF
from chatsieve.sources.tables import ScreeningInputs

KEY = ["user_id", "msg_id", "text"]
SEED_KEY = ["seed_id", "label", "text"]
SLOT_FIELDS = [("score", 0.0), ("label", "")]
MATCH_COLUMNS = KEY + [f"{c}_{i}" for i in (1, 2, 3) for c in ("score", "label")]
DEFAULT_MAX_TF = 30_000
# Word2Vec trains this many parts side by side and merges them.  The number is
# fixed, as the vectors depend on it.
TRAINING_PARTITIONS = 8


@dataclass
class SemanticIndex:
    """The documents and words that the matcher works on.

    ``docs`` holds every distinct message with its ``doc_id`` and ``copies``,
    ``kept`` the words with two entries or more (word, word_id, seed_entries).
    """

    vocabulary: DataFrame
    docs: DataFrame
    seeds: DataFrame
    kept: DataFrame

    def message_docs(self) -> DataFrame:
        """The documents holding a vocabulary word."""
        return C.filter_by_terms(self.docs, self.vocabulary)

    def seed_docs(self) -> DataFrame:
        """The seeds holding a vocabulary word."""
        held = _occurrences(self.seeds, ["seed_id"], self.vocabulary).select("seed_id").distinct()
        return self.seeds.join(broadcast_subset(held, self.seeds), "seed_id", "left_semi")

    def training_texts(self) -> DataFrame:
        """The words of each message row and seed holding a vocabulary word."""
        rows = C.repeat_rows(self.message_docs(), "copies").select("text").unionByName(self.seed_docs().select("text"))
        return rows.select(words(F.col("text")).alias("tokens"))


@dataclass
class SemanticMatch:
    """The matcher's rows, and the slots (by ``doc_id``) they are made of."""

    docs: DataFrame
    slots: DataFrame
    result: DataFrame


def capped_vocabulary(messages: DataFrame, seeds: DataFrame, max_tf: int = DEFAULT_MAX_TF,
                      unit: str = "token") -> tuple[DataFrame, DataFrame]:
    """(V, capped): seed words found in the messages fewer than ``max_tf``
    times, and those found ``max_tf`` times or more; both (word, corpus_tf)."""
    seed_words = C.seed_vocabulary(seeds, unit=unit)
    counts = C.materialize(C.term_counts(messages, seed_words, out="corpus_tf"))
    return (counts.where(F.col("corpus_tf") < max_tf),
            counts.where(F.col("corpus_tf") >= max_tf))


def _occurrences(docs: DataFrame, keys: list[str], vocab: DataFrame, *columns: str) -> DataFrame:
    """One row per occurrence of a word of ``vocab``, with its ``columns``."""
    occ = docs.select(*keys, F.explode(words(F.col("text"))).alias("word"))
    return occ.join(bounded_broadcast(vocab.select("word", *columns)), "word", "inner")


def _postings(docs: DataFrame, keys: list[str], vocab: DataFrame) -> DataFrame:
    """One row per document and word of ``vocab``, counted inside the row."""
    return C.word_postings(docs, keys).join(bounded_broadcast(vocab.select("word")), "word", "left_semi")


def index_documents(messages: DataFrame, seeds: DataFrame, vocab: DataFrame) -> SemanticIndex:
    """Collapse the messages into documents and choose the kept words."""
    docs = C.materialize(C.message_copies(messages).withColumn("doc_id", F.monotonically_increasing_id()))
    return SemanticIndex(vocab, docs, seeds, C.materialize(kept_words(docs, seeds, vocab)))


def kept_words(docs: DataFrame, seeds: DataFrame, vocab: DataFrame) -> DataFrame:
    """(word, word_id, seed_entries) for words with at least two entries."""
    m = C.term_counts(docs, vocab, weight_col="copies", out="entries").withColumn("seed_entries", F.lit(0))
    s = C.term_counts(seeds, vocab, out="entries").withColumn("seed_entries", F.col("entries"))
    both = m.unionByName(s).groupBy("word").agg(
        F.sum("entries").alias("entries"), F.sum("seed_entries").alias("seed_entries"))
    return both.where(F.col("entries") >= 2).select(
        "word", F.monotonically_increasing_id().alias("word_id"), "seed_entries")


def semantic_order() -> list[Column]:
    """Score descending, real candidates before pads, label, seed id."""
    return [F.desc(F.round("score", R.SCORE_DECIMALS)), F.asc("is_pad"), F.asc("label"),
            F.asc("seed_id")]


def match_semantic(messages: DataFrame, seeds: DataFrame, word_vectors: DataFrame | None = None,
                   k: int = 3, max_tf: int = DEFAULT_MAX_TF, unit: str = "token",
                   train: bool = False, vector_size: int = E.VECTOR_SIZE,
                   num_partitions: int = 1, seed: int = 42,
                   vocabulary: DataFrame | None = None) -> SemanticMatch:
    """Run the semantic matcher over DataFrames of valid inputs.

    With ``train=True`` word vectors are fitted on the documents in this run
    (size ``vector_size``, ``num_partitions`` training partitions); else
    ``word_vectors`` (word, vec) is used.  ``vocabulary`` fixes V (from a
    reference corpus) instead of deriving it from ``messages``.
    """
    vocab = vocabulary if vocabulary is not None else capped_vocabulary(
        messages, seeds, max_tf, unit)[0]
    index = index_documents(messages, seeds, vocab)
    if train:
        word_vectors = E.fit_word_vectors(index.training_texts(), vector_size, num_partitions, seed)
    if word_vectors is None:
        raise ValueError("word vectors must be given or trained")
    # Candidates of a message: its best k seeds, and the pads of its words.
    pads = (_occurrences(index.docs, ["doc_id", "copies"], index.kept, "seed_entries").groupBy("doc_id").agg(
        F.sum(F.col("copies") * F.greatest(F.lit(k) - F.col("seed_entries"), F.lit(0))).alias("mult"))
        .select("doc_id", F.lit(None).cast("bigint").alias("seed_id"), F.lit("").alias("label"),
                "mult", F.lit(0.0).alias("score"), F.lit(True).alias("is_pad")))
    found = pair_scores(index, word_vectors, k).withColumn("is_pad", F.lit(False))
    candidates = found.unionByName(pads.where(F.col("mult") > 0))
    slots = R.top_k(R.repeat_pairs(candidates, k), ["doc_id"], semantic_order(), k)
    wide = R.wide_slots(pads, slots, ["doc_id"], SLOT_FIELDS, k)
    result = index.docs.select("doc_id", *KEY).join(wide, "doc_id", "inner").drop("doc_id")
    return SemanticMatch(index.docs, slots, result)


def pair_scores(index: SemanticIndex, word_vectors: DataFrame, k: int | None = None,
                carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id, seed_id, label, mult, score`` of each message and seed sharing
    a kept word; with ``k`` only those that can be among a message's best k.
    The ``carried`` columns of the messages are added without a shuffle of pairs."""
    def units(docs: DataFrame, key: str, *columns: str) -> DataFrame:
        found = _occurrences(docs, [key, *columns], index.kept, "word_id").groupBy(key).agg(
            *[F.first(c).alias(c) for c in columns], F.collect_list("word_id").alias("word_ids"))
        vectors = S.with_unit_vectors(E.vector_sums(docs, [key], word_vectors), "vec", "unit")
        return C.materialize(found.join(vectors.where(F.col("unit").isNotNull()).select(key, "unit"), key, "inner"))

    docs, embedder = index.docs, None
    if measured_bytes(word_vectors) <= DEFAULT_BROADCAST_BYTES:
        vectors = word_vectors.select("word", "vec").toPandas()
        if len(vectors):
            kept = index.kept.select("word", "word_id").toPandas()
            embedder = docs.sparkSession.sparkContext.broadcast(E.Embedder(vectors, kept))
            docs = docs.select("doc_id", "copies", words(F.col("text")).alias("tokens"), *carried)
    if embedder is None:
        docs = units(docs, "doc_id", "copies")
        if carried:
            docs = C.materialize(docs.join(index.docs.select("doc_id", *carried), "doc_id"))
    pairs = S.cosine_pairs(docs, units(index.seeds, "seed_id", "label"), index.seeds.count(), k, embedder, carried)
    return pairs.join(bounded_broadcast(index.seeds.select("seed_id", "label")), "seed_id", "inner")


def semantic_lines(result: DataFrame, k: int = 3) -> DataFrame:
    """The match rows as lines of the tab-separated output, score first."""
    parts = [F.col(c) for c in KEY]
    for i in range(1, k + 1):
        parts += [shortest_double(F.col(f"score_{i}")), F.col(f"label_{i}")]
    return result.select(F.concat_ws("\t", *parts).alias("line"))


def match_file(spark: SparkSession, seeds: str, corpus: str, output: str,
               partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """The semantic job over files: train word vectors in ``partitions``
    partitions and write one line per document.  ``output`` must not exist.
    Returns the rows written."""
    found = match_semantic(TF.read_messages(spark, corpus), TF.read_seeds(spark, seeds), train=True,
                           num_partitions=partitions)
    result = C.materialize(found.result)
    TF.write_lines(semantic_lines(result), output)
    return result


def _run(spark: SparkSession, folder: str, **options) -> SemanticMatch:
    inputs = ScreeningInputs.from_folder(spark, folder)
    vectors = None if options.get("train") else inputs.word_vectors
    return match_semantic(inputs.messages, inputs.seeds, vectors, **options)


def _index(spark: SparkSession, folder: str) -> SemanticIndex:
    inputs = ScreeningInputs.from_folder(spark, folder)
    return index_documents(inputs.messages, inputs.seeds, capped_vocabulary(inputs.messages, inputs.seeds)[0])


# ---- queries over a folder of tables ---------------------------------------

def capped_seed_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Seed words found in the messages at least once and under 30,000 times."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return capped_vocabulary(inputs.messages, inputs.seeds)[0]


def capped_seed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Seed words dropped for occurring 30,000 times or more."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return capped_vocabulary(inputs.messages, inputs.seeds)[1]


def semantic_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Kept vocabulary words with every document holding them."""
    index = _index(spark, folder)
    msgs = _postings(index.docs, [*KEY, "copies"], index.kept).select(
        "word", F.lit("message").alias("role"), F.lit(None).cast("bigint").alias("seed_id"),
        "user_id", "msg_id", "text", "tf", "copies")
    seeds = _postings(index.seeds, SEED_KEY, index.kept).select(
        "word", F.lit("seed").alias("role"), "seed_id", F.col("label").alias("user_id"),
        F.lit("seed").alias("msg_id"), "text", "tf", F.lit(1).cast("bigint").alias("copies"))
    return msgs.unionByName(seeds)


def embed_texts_given_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean given word vector of every semantic document."""
    index, vectors = _index(spark, folder), ScreeningInputs.from_folder(spark, folder).word_vectors
    docs, seeds = index.message_docs(), index.seed_docs()
    msgs = docs.join(E.mean_vectors(docs, ["doc_id"], vectors), "doc_id").select(
        F.lit("message").alias("role"), F.lit(None).cast("bigint").alias("seed_id"),
        "user_id", "msg_id", "text", "vec")
    return msgs.unionByName(seeds.join(E.mean_vectors(seeds, ["seed_id"], vectors), "seed_id").select(
        F.lit("seed").alias("role"), "seed_id", F.col("label").alias("user_id"),
        F.lit("seed").alias("msg_id"), "text", "vec"))


def semantic_pair_scores_given_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine of every message and seed sharing a kept word."""
    index = _index(spark, folder)
    pairs = pair_scores(index, ScreeningInputs.from_folder(spark, folder).word_vectors, carried=KEY)
    return pairs.select(*KEY, "seed_id", "label", "score", "mult")


def match_seeds_semantic_given_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Three nearest seeds per message, with the given word vectors."""
    return _run(spark, folder).result


def match_seeds_semantic(spark: SparkSession, folder: str) -> DataFrame:
    """Three nearest seeds per message, with vectors trained in this run."""
    return _run(spark, folder, train=True, num_partitions=TRAINING_PARTITIONS).result


def match_seeds_semantic_whole_text_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic matching whose seed vocabulary is the whole seed texts."""
    return _run(spark, folder, unit="whole_text").result


def fit_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """300-value Word2Vec vectors trained on the semantic documents."""
    return E.fit_word_vectors(_index(spark, folder).training_texts(), num_partitions=TRAINING_PARTITIONS)


def top3_semantic_matches_given_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each semantic row's three slots in long form, with the seed behind each."""
    m = _run(spark, folder)
    rows = m.slots.select("doc_id").distinct()
    long = R.long_slots(rows, m.slots, ["doc_id"], [("label", ""), ("score", 0.0)], 3)
    return m.docs.join(long, "doc_id").select(*KEY, "slot", "seed_id", "label", "score")


def export_semantic_match_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The semantic job's output file (given vectors), as lines."""
    return semantic_lines(match_seeds_semantic_given_vectors(spark, folder))
