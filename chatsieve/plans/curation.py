"""Jobs for the people who keep the seeds and the lexicon: how reliable the
lexical match is, which seeds look mislabelled, which words are missing, and
which matches to check by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.sizing import bounded_broadcast
from chatsieve.operators import corpus as C
from chatsieve.operators import index as I
from chatsieve.operators import ranking as R
from chatsieve.operators import similarity as S
from chatsieve.operators import weights as W
from chatsieve.plans import lexical as L
from chatsieve.sources.tables import ScreeningInputs


def cross_match(online_seeds: DataFrame, lexicon: DataFrame, weights: DataFrame) -> DataFrame:
    """Each seed with its best match among the seeds of another text.

    A seed that shares no lexicon word with one gets a null ``match_seed_id``,
    the label '' and the score 0.
    """
    docs = C.materialize(I.lexicon_docs(
        online_seeds.select(F.lit("").alias("user_id"), F.lit("").alias("msg_id"), "text"), None, lexicon))
    pairs = S.lexical_pairs(I.doc_postings(docs, lexicon), I.seed_postings(online_seeds, lexicon),
                            online_seeds, weights)
    others = online_seeds.select("seed_id", F.col("text").alias("other_text"))
    pairs = pairs.join(bounded_broadcast(others), "seed_id").where(F.col("text") != F.col("other_text"))
    best = R.top_k(pairs, ["text"], R.lexical_order(), 1).select(
        "text", F.col("seed_id").alias("match_seed_id"), F.col("label").alias("match_label"), "score", "n_shared")
    return online_seeds.join(best, "text", "left").select(
        "seed_id", "label", "text", "match_seed_id", F.coalesce("match_label", F.lit("")).alias("match_label"),
        F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("n_shared", F.lit(0)).alias("n_shared"))


def match_quality(crossed: DataFrame, thresholds_pct: range = range(0, 100, 10)) -> DataFrame:
    """Precision and recall per label and score threshold, from the rows of
    ``cross_match``.  Precision is null where no seed got the label."""
    levels = F.explode(F.array(*[F.lit(t) for t in thresholds_pct])).alias("threshold_pct")
    own = crossed.select("label", F.lit(1).alias("seed"), F.lit(0).alias("predicted"), F.lit(0).alias("correct"), levels)
    matched = crossed.where(F.col("match_seed_id").isNotNull()).select(
        F.col("match_label").alias("label"), F.lit(0).alias("seed"), F.round("score", R.SCORE_DECIMALS).alias("score"),
        (F.col("match_label") == F.col("label")).cast("int").alias("correct"), levels)
    predicted = matched.where(F.col("score") >= F.col("threshold_pct") / 100).select(
        "label", "seed", F.lit(1).alias("predicted"), "correct", "threshold_pct")
    counts = own.unionByName(predicted).groupBy("label", "threshold_pct").agg(
        F.sum("seed").alias("n_seeds"), F.sum("predicted").alias("n_predicted"), F.sum("correct").alias("n_correct"))
    return counts.select("*", F.try_divide("n_correct", "n_predicted").alias("precision"),
                         (F.col("n_correct") / F.col("n_seeds")).alias("recall"))


def matched_message_keywords(found: L.LexicalMatch, messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Weigh the words of the messages matched to each label as the keyword
    job weighs those of its seeds, and tell which are in the lexicon."""
    best = F.try_element_at("slots", F.lit(1))
    texts = found.found.where((F.col("role") == "message") & (best["score"] > 0)).select(
        "text", "copies", best["label"].alias("label"))
    counts = C.materialize(C.exploded_words(texts, ["label", "copies"], keep_empty=False)
                           .groupBy("label", "word").agg(F.sum("copies").alias("seed_tf")))
    corpus_counts = C.term_counts(messages, keep_empty=False, out="corpus_tf")
    n_messages = C.count_rows(messages, "n").scalar()
    known = bounded_broadcast(lexicon.select("word", F.lit(True).alias("known")))
    return W.keyword_weights(counts, corpus_counts, n_messages).join(known, "word", "left").select(
        "label", "word", F.col("seed_tf").alias("matched_tf"), "corpus_tf", "weight",
        F.coalesce("known", F.lit(False)).alias("in_lexicon"))


def nearest_new_words(lexicon: DataFrame, word_vectors: DataFrame, k: int = 10) -> DataFrame:
    """``word, neighbour_rank, neighbour, cosine``: the ``k`` words nearest to
    each lexicon word that the lexicon lacks.  Zero vectors take no part."""
    units = S.with_unit_vectors(word_vectors, "vec", "unit").where(F.col("unit").isNotNull())
    known = bounded_broadcast(lexicon.select("word", F.lit(True).alias("known")))
    units = C.materialize(units.join(known, "word", "left").select(
        F.monotonically_increasing_id().alias("id"), "word", "known", "unit"))
    # Every word shares this one id, so that all are compared.
    one = F.array(F.lit(0).cast("bigint")).alias("word_ids")
    own = units.where("known").select(F.col("id").alias("doc_id"), F.lit(1).alias("copies"), one, "unit")
    new = units.where("known is null").select(F.col("id").alias("seed_id"), F.col("word").alias("label"), one, "unit")
    near = S.cosine_pairs(own, new, new.count(), k)
    named = (near.join(units.select(F.col("id").alias("doc_id"), "word"), "doc_id")
             .join(units.select(F.col("id").alias("seed_id"), F.col("word").alias("neighbour")), "seed_id"))
    order = [F.desc(F.round("score", R.SCORE_DECIMALS)), F.asc("neighbour")]
    return R.top_k(named, ["word"], order, k).select(
        "word", F.col("slot").alias("neighbour_rank"), "neighbour",
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("cosine"))


def review_sample(result: DataFrame, per_label: int = 50) -> DataFrame:
    """``per_label`` matched messages of each top label, without their senders.

    Those with the smallest hashes are drawn, so a further run draws the same.
    """
    matched = result.where((F.col("role") == "message") & (F.col("score_1") > 0)).select(
        F.col("label_1").alias("label"), F.sha2(F.concat_ws("\t", "user_id", "msg_id", "text"), 256).alias("doc_hash"),
        "text", F.col("score_1").alias("score"), F.col("n_shared_1").alias("n_shared"), "hit_word")
    matched = C.materialize(matched)
    sizes = matched.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    drawn = R.top_k(matched, ["label"], [F.asc("doc_hash")], per_label)
    return drawn.join(sizes, "label").select(
        "label", F.col("slot").alias("sample_rank"), "doc_hash", "text", "score", "n_shared", "hit_word", "n_docs")


# ---- queries over a folder of tables ---------------------------------------

def cross_match_seeds_lexical(spark: SparkSession, folder: str) -> DataFrame:
    """Each online seed's best match among the other seeds."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    online, _ = I.split_seeds(inputs.seeds, inputs.online_labels)
    weights = L.lexicon_weight_table(inputs.messages, inputs.seeds, inputs.lexicon)
    return cross_match(online, inputs.lexicon, weights)


def evaluate_lexical_match(spark: SparkSession, folder: str) -> DataFrame:
    """How often the lexical match finds a seed's own label."""
    return match_quality(C.materialize(cross_match_seeds_lexical(spark, folder)))


def mine_matched_message_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Characteristic words of the messages matched to each label."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    return matched_message_keywords(L._run(spark, folder, offline_seeds="drop"), inputs.messages, inputs.lexicon)


def lexicon_neighbours_given_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Words used like the lexicon's, with their frequency in the messages."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    near = C.materialize(nearest_new_words(inputs.lexicon, inputs.word_vectors))
    words = near.select(F.col("neighbour").alias("word")).distinct()
    counts = C.term_counts(inputs.messages, words, out="corpus_tf").withColumnRenamed("word", "neighbour")
    return near.join(counts, "neighbour", "left").select(
        "word", "neighbour_rank", "neighbour", "cosine", F.coalesce("corpus_tf", F.lit(0)).alias("corpus_tf"))


def sample_matches_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable sample of matched messages per label."""
    return review_sample(L._run(spark, folder, offline_seeds="drop").result)
