"""Lexical matching: each message's three best online seeds by weighted
word overlap, plus a direct keyword-rule hit.

Steps, all in one Spark plan:

1. One pass counts the messages (N) and the lexicon words in them, c(w):
   map-side combined, so a few rows per map task are shuffled; the small
   result is checkpointed.  Texts holding a lexicon word (messages, and by
   default seeds of offline labels scored as if they were messages) are then
   collapsed into documents with their number of copies - the only shuffle
   of message data; every later step works inside a document's row.
2. Lexicon word weights come from the occurrence counts in all seeds s(w)
   and in the messages c(w):
   ``weight = 0.6 + 0.4 * (s / M) * log10((N + 1) div (c + 1))``, divided by
   the smallest finite weight.
3. Each document looks up its best online seeds sharing a lexicon word in an
   index sent to the executors.  They are scored by weighted Jaccard damped by
   the number of shared words: ``score = 1 - 3 ^ (-J * ln(n_shared))``.
4. The best three entries per document fill the slots, a pair counting
   ``min(3, mult)`` times; missing slots hold ('', 0.0, 0).
5. The document's rule words pick the reported hit, using the top label to
   choose among several.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.formats import plain_int, shortest_double
from chatsieve.operators import best_seeds as B
from chatsieve.operators import corpus as C
from chatsieve.operators import index as I
from chatsieve.operators import ranking as R
from chatsieve.operators import weights as W
from chatsieve.sources import text_files as TF
from chatsieve.sources.tables import ScreeningInputs, resolve_keyword_rules

KEY = ["user_id", "msg_id", "text"]
DOC_KEY = I.DOC_COLS
SLOT_FIELDS = [("label", ""), ("score", 0.0), ("n_shared", 0)]
MATCH_COLUMNS = (["user_id", "msg_id", "text", "hit_word", "hit_label"]
                 + [f"{c}_{i}" for i in (1, 2, 3) for c in ("label", "score", "n_shared")])


@dataclass
class LexicalMatch:
    """The lexical job's result and the intermediate tables it is built from.

    ``found`` holds the documents with their ``slots`` and rule ``hits``.
    """

    docs: DataFrame
    lexicon: DataFrame
    n_messages: DataFrame
    seed_counts: DataFrame
    corpus_counts: DataFrame
    weights: DataFrame
    online_seeds: DataFrame
    found: DataFrame
    result: DataFrame

    def pairs(self) -> DataFrame:
        """Every document with every online seed sharing a lexicon word."""
        return B.all_pairs(C.materialize(self.docs), self.online_seeds, self.lexicon, self.weights)


def lexicon_weight_table(messages: DataFrame, seeds: DataFrame, lexicon: DataFrame,
                         idf: str = "integer") -> DataFrame:
    """The lexicon word weights (word, seed_tf, corpus_tf, weight,
    rel_weight), computed once and checkpointed."""
    return weight_tables(messages, seeds, lexicon, idf)[2]


def weight_tables(messages: DataFrame, seeds: DataFrame, lexicon: DataFrame, idf: str = "integer"):
    """The message count, the seed counts, the weights and the corpus counts."""
    stats = C.materialize(C.corpus_statistics(messages, lexicon))
    n_messages = C.stats_total(stats)
    seed_counts = C.materialize(C.term_counts(seeds, lexicon, out="seed_tf"))
    weights = C.materialize(
        W.lexicon_weights(seed_counts, C.stats_counts(stats), n_messages.scalar(), idf=idf))
    return n_messages, seed_counts, weights, C.stats_counts(stats)


def match_lexical(messages: DataFrame, seeds: DataFrame, lexicon: DataFrame,
                  rules: DataFrame, online_labels: DataFrame, k: int = 3,
                  rank: str = "reference", offline_seeds: str = "score",
                  idf: str = "integer", weights: DataFrame | None = None) -> LexicalMatch:
    """Run the lexical matcher over DataFrames of valid inputs.

    ``offline_seeds='drop'`` scores only real messages; ``rank='distinct'``
    lets each seed fill at most one slot; ``idf='real'`` keeps the inverse
    frequency ratio untruncated.  ``weights`` (from ``lexicon_weight_table``)
    fixes the word weights, for scoring new messages against a reference
    corpus; by default they come from ``messages`` themselves.
    """
    if offline_seeds not in ("score", "drop"):
        raise ValueError(f"offline_seeds must be 'score' or 'drop', not {offline_seeds!r}")
    online, offline = I.split_seeds(seeds, online_labels)
    if weights is None:
        n_messages, seed_counts, weights, corpus_counts = weight_tables(messages, seeds, lexicon, idf)
    else:
        n_messages = seed_counts = corpus_counts = None

    docs = I.lexicon_docs(messages, offline if offline_seeds == "score" else None, lexicon)
    best = B.with_best_seeds(docs, online, lexicon, weights, k)
    found = R.with_rule_hits(best.withColumn("slots", R.repeated(F.col("best"), k, rank)).drop("best"), rules)
    tagged = R.wide_tagged(found, DOC_KEY, SLOT_FIELDS, k)
    result = tagged.select("role", *MATCH_COLUMNS[:5],
                           *[f"{c}_{i}" for i in range(1, k + 1) for c in ("label", "score", "n_shared")])
    return LexicalMatch(docs, lexicon, n_messages, seed_counts, corpus_counts, weights, online, found, result)


def match_lines(result: DataFrame, k: int = 3) -> DataFrame:
    """The match rows as the distinct lines of the tab-separated output."""
    parts = [F.col(c) for c in ["user_id", "msg_id", "text", "hit_word", "hit_label"]]
    for i in range(1, k + 1):
        parts += [F.col(f"label_{i}"), shortest_double(F.col(f"score_{i}")),
                  plain_int(F.col(f"n_shared_{i}"))]
    return result.select(F.concat_ws("\t", *parts).alias("line")).distinct()


def match_file(spark: SparkSession, seeds: str, corpus: str, lexicon: str, rules: str, online_labels: str,
               output: str, partitions: int | None = None, index: str | None = None) -> DataFrame:
    """The lexical job over files; writes one line per document and returns the rows.

    ``partitions`` sets the number of output files and ``index`` names a folder
    for the inverted index (Parquet).  Neither output may exist.
    """
    labels, words_ = TF.read_term_list(spark, online_labels, "label"), TF.read_term_list(spark, lexicon)
    found = match_lexical(TF.read_messages(spark, corpus), TF.read_seeds(spark, seeds), words_,
                          resolve_keyword_rules(TF.read_keyword_rules(spark, rules)), labels)
    if index:
        I.inverted_index(found.docs, found.online_seeds, words_).write.mode("errorifexists").parquet(index)
    result = C.materialize(found.result.drop("role"))
    lines = match_lines(result)
    TF.write_lines(lines.repartition(partitions) if partitions else lines, output)
    return result


def _run(spark: SparkSession, folder: str, **options) -> LexicalMatch:
    inputs = ScreeningInputs.from_folder(spark, folder)
    return match_lexical(inputs.messages, inputs.seeds, inputs.lexicon, inputs.rules,
                         inputs.online_labels, **options)


# ---- queries over a folder of tables ---------------------------------------

def match_seeds_lexical(spark: SparkSession, folder: str) -> DataFrame:
    """Three best online seeds per lexicon-bearing text, with the rule hit."""
    return _run(spark, folder).result.drop("role")


def match_seeds_lexical_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Lexical matching where each seed fills at most one slot of a row."""
    return _run(spark, folder, rank="distinct").result.drop("role")


def match_seeds_lexical_online_only(spark: SparkSession, folder: str) -> DataFrame:
    """Lexical matching of real messages only (offline seeds not scored)."""
    return _run(spark, folder, offline_seeds="drop").result.drop("role")


def export_lexical_match_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lexical job's output file, as lines."""
    return match_lines(match_seeds_lexical(spark, folder))


def lexicon_corpus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences in the messages of each lexicon word found there."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return C.term_counts(inputs.messages, inputs.lexicon, out="corpus_tf")


def lexicon_seed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences in all valid seeds of each lexicon word found there."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return C.term_counts(inputs.seeds, inputs.lexicon, out="seed_tf")


def joined_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Seed and corpus counts of the lexicon words found in both."""
    return lexicon_seed_counts(spark, folder).join(
        lexicon_corpus_counts(spark, folder), "word", "inner")


def lexicon_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the lexicon words found in both seeds and messages."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return lexicon_weight_table(inputs.messages, inputs.seeds, inputs.lexicon)


def weight_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """N, the largest lexicon seed count, the smallest finite weight and the
    number of finitely weighted words."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    n_messages, seed_counts, weights, _ = weight_tables(inputs.messages, inputs.seeds, inputs.lexicon)
    return W.weight_bounds(seed_counts, weights, n_messages.scalar())


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per lexicon word, the documents and online seeds holding it."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    online, offline = I.split_seeds(inputs.seeds, inputs.online_labels)
    docs = C.materialize(I.lexicon_docs(inputs.messages, offline, inputs.lexicon))
    return I.inverted_index(docs, online, inputs.lexicon)


def posting_list_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per lexicon word, index entries and the candidate pairs they bring."""
    return I.posting_list_sizes(inverted_index(spark, folder))


def lexical_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with each online seed sharing a lexicon word."""
    return _run(spark, folder).pairs().select(*KEY, "seed_id", "label", "mult")


def weighted_jaccard_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs with their weighted Jaccard overlap and shared words."""
    return _run(spark, folder).pairs().select(*KEY, "seed_id", "label", "mult", "jaccard", "n_shared")


def lexical_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs with the damped lexical match score."""
    return _run(spark, folder).pairs().select(
        *KEY, "seed_id", "label", "mult", "jaccard", "n_shared", "score")


def top3_lexical_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's three slots in long form, with the seed behind each."""
    slots = _run(spark, folder).found.select(*KEY, "slots", F.explode(F.sequence(F.lit(1), F.lit(3))).alias("slot"))
    chosen = F.try_element_at("slots", F.col("slot"))
    return slots.select(*KEY, "slot", chosen["seed_id"].alias("seed_id"),
                        *[F.coalesce(chosen[c], F.lit(pad)).alias(c) for c, pad in SLOT_FIELDS])


def tag_keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The reported rule hit of each lexical match row."""
    return match_seeds_lexical(spark, folder).select(*KEY, "hit_word", "hit_label")


def rule_keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message with each distinct rule word it holds."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    holding = C.filter_by_terms(inputs.messages, inputs.rules)
    return R.rule_hits(C.message_copies(holding), inputs.rules, KEY).select(
        *KEY, "word", "label")
