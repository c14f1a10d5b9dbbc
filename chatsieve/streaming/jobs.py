"""Structured Streaming versions of the per-message screening jobs.

Messages arrive as Parquet files in a folder; each job reads them as a file
stream, joins small static tables (lexicon, rules, emoticon names, seeds),
and appends results to a Parquet sink.  The file sink and the checkpoint
make every job exactly-once: after a stop it resumes from its checkpoint
without losing or repeating output rows.  Outputs and checkpoints live under
the session's shared checkpoint folder unless paths are given.

The matchers run each micro-batch through the batch matcher with weights,
vocabulary and vectors fixed from a reference snapshot of the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.sizing import bounded_broadcast
from chatsieve.functions.text import is_clean_field, words
from chatsieve.operators import corpus as C
from chatsieve.plans import lexical as L
from chatsieve.plans import semantic as SM
from chatsieve.plans.cleaning import clean
from chatsieve.session import fresh_folder
from chatsieve.sources.tables import MESSAGE_COLUMNS, ScreeningInputs, table_path


# The columns of the matchers' rows.
_MESSAGE = "user_id string, msg_id string, text string"
LEXICAL_ROWS = f"{_MESSAGE}, hit_word string, hit_label string" + "".join(
    f", label_{i} string, score_{i} double, n_shared_{i} int" for i in (1, 2, 3))
SEMANTIC_ROWS = _MESSAGE + "".join(f", score_{i} double, label_{i} string" for i in (1, 2, 3))


def watch_path(path: str) -> str:
    """The file-stream path for a table: a folder is watched as it is; a
    table stored as a single file is watched through a glob matching only
    that file (the file source needs a folder or a pattern)."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid message rows of the Parquet files under ``source``, as a stream."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(watch_path(source))
    return stream.select(*MESSAGE_COLUMNS).where(is_clean_field(F.col("text")))


def run_to_sink(df: DataFrame, output: str, checkpoint: str, output_mode: str = "append",
                available_now: bool = True):
    """Start ``df`` into a Parquet sink; with ``available_now`` process what
    has arrived and stop.  Returns the started query."""
    writer = (df.writeStream.format("parquet").outputMode(output_mode)
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _paths(spark: SparkSession, name: str, output: str | None, checkpoint: str | None):
    base = None if output and checkpoint else fresh_folder(spark, name)
    return output or os.path.join(base, "output"), checkpoint or os.path.join(base, "checkpoint")


def _finish(spark: SparkSession, query, output: str, like: DataFrame | str) -> DataFrame:
    """Wait for the query, then read its output, which has the columns of a table
    or of a DDL string."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(like if isinstance(like, str) else like.schema).parquet(output)


# ---- stream transformations --------------------------------------------------

def cleaned_stream(stream: DataFrame, emoticons: DataFrame | None) -> DataFrame:
    return clean(stream, emoticons).select(*MESSAGE_COLUMNS)


def lexicon_stream(stream: DataFrame, lexicon: DataFrame) -> DataFrame:
    return C.filter_by_terms(stream, lexicon)


def rule_hit_stream(stream: DataFrame, rules: DataFrame) -> DataFrame:
    occ = stream.select("user_id", "msg_id", "received_at",
                        F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    return occ.join(bounded_broadcast(rules.select("word", "label")), "word", "inner").select(
        "user_id", "msg_id", "received_at", "word", "label")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per (user_id, msg_id): its earliest delivery, ties broken by
    the smaller text, then by a known send time.  On a stream, the best row so far of each key is kept in
    the checkpointed state store, so it survives restarts."""
    first = F.min(F.struct("received_at", "text", F.isnull("sent_at").alias("unsent"), "sent_at"))
    return messages.groupBy("user_id", "msg_id").agg(first.alias("first")).select(
        "user_id", "msg_id", "first.text", "first.sent_at", "first.received_at")


def hourly_lexicon_stream(stream: DataFrame, lexicon: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Per hour of send time and lexicon word, the rows holding the word;
    rows later than ``lateness`` behind the largest send time may be dropped,
    and a window is emitted once the watermark passes its end."""
    timed = stream.where(F.col("sent_at").isNotNull()).withWatermark("sent_at", lateness)
    occ = timed.select("sent_at", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    occ = occ.join(bounded_broadcast(lexicon.select("word")), "word", "left_semi")
    return (occ.groupBy(F.window("sent_at", "1 hour").alias("w"), "word")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_messages"))
            .select(F.col("w.start").alias("window_start"), "word", "n_messages"))


def hourly_lexicon_batch(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The same counts over a static table (every row counted)."""
    occ = messages.where(F.col("sent_at").isNotNull()).select(
        "sent_at", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    occ = occ.join(bounded_broadcast(lexicon.select("word")), "word", "left_semi")
    return (occ.groupBy(F.window("sent_at", "1 hour").alias("w"), "word")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_messages"))
            .select(F.col("w.start").alias("window_start"), "word", "n_messages"))


# ---- queries over a folder of tables ------------------------------------------

def _source(folder: str) -> str:
    return table_path(folder, "chat_messages")


def stream_clean_messages(spark: SparkSession, folder: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Clean arriving messages; returns the sink's rows once all arrived."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    out, ck = _paths(spark, "stream-clean", output, checkpoint)
    df = cleaned_stream(message_stream(spark, _source(folder)), inputs.emoticons)
    return _finish(spark, run_to_sink(df, out, ck), out, clean(inputs.messages, inputs.emoticons))


def stream_lexicon_filter(spark: SparkSession, folder: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Pass on arriving messages that hold a lexicon word."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    out, ck = _paths(spark, "stream-lexicon", output, checkpoint)
    df = lexicon_stream(message_stream(spark, _source(folder)), inputs.lexicon)
    return _finish(spark, run_to_sink(df, out, ck), out, inputs.messages)


def stream_rule_hits(spark: SparkSession, folder: str, output: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Flag rule-word hits in arriving messages."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    out, ck = _paths(spark, "stream-rules", output, checkpoint)
    df = rule_hit_stream(message_stream(spark, _source(folder)), inputs.rules)
    like = rule_hit_stream(inputs.messages, inputs.rules)
    return _finish(spark, run_to_sink(df, out, ck), out, like)


def stream_distinct_messages(spark: SparkSession, folder: str, output: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Drop repeated deliveries of the same (user_id, msg_id).

    Each micro-batch writes the keys it saw with their best row so far; the
    reader takes the best of those.
    """
    out, ck = _paths(spark, "stream-distinct", output, checkpoint)
    query = (first_deliveries(message_stream(spark, _source(folder))).writeStream.outputMode("update")
             .foreachBatch(_batch_writer(out, lambda batch: batch))
             .option("checkpointLocation", ck).trigger(availableNow=True).start())
    return first_deliveries(_finish(spark, query, out, ScreeningInputs.from_folder(spark, folder).messages))


def stream_hourly_lexicon_hits(spark: SparkSession, folder: str, output: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Hourly lexicon-word counts by send time, one hour of lateness allowed.

    Windows the watermark has closed come from the stream's sink.  When the
    input ends, the windows after the last closed one are still open; they are
    flushed with their counts over all rows, which the lateness rule allows.
    """
    inputs = ScreeningInputs.from_folder(spark, folder)
    out, ck = _paths(spark, "stream-hourly", output, checkpoint)
    df = hourly_lexicon_stream(message_stream(spark, _source(folder)), inputs.lexicon)
    batch = hourly_lexicon_batch(inputs.messages, inputs.lexicon)
    emitted = _finish(spark, run_to_sink(df, out, ck), out, batch)
    open_from = emitted.agg(F.coalesce(F.max("window_start") + F.expr("INTERVAL 1 HOUR"),
                                       F.timestamp_seconds(F.lit(-2 ** 35)))).scalar()
    still_open = hourly_lexicon_batch(inputs.messages.where(F.col("sent_at") >= open_from), inputs.lexicon)
    return emitted.unionByName(still_open)


def _batch_writer(output: str, score):
    def write(batch: DataFrame, batch_id: int) -> None:
        result = score(batch)
        if result is not None:
            result.write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))
    return write


def stream_lexical_match(spark: SparkSession, folder: str, output: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Match each micro-batch of arriving messages against the online seeds
    by weighted overlap.  Weights come from the stored corpus as a reference
    snapshot; each batch's repeated rows collapse into documents.  Batches
    are written under ``batch=<id>``, overwritten on replay, so a restart
    neither loses nor repeats output."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    weights = L.lexicon_weight_table(inputs.messages, inputs.seeds, inputs.lexicon)
    out, ck = _paths(spark, "stream-lexical", output, checkpoint)

    def score(batch: DataFrame) -> DataFrame:
        return L.match_lexical(batch, inputs.seeds, inputs.lexicon, inputs.rules,
                               inputs.online_labels, offline_seeds="drop",
                               weights=weights).result.drop("role")

    query = (message_stream(spark, _source(folder)).writeStream
             .foreachBatch(_batch_writer(out, score))
             .option("checkpointLocation", ck).trigger(availableNow=True).start())
    return _finish(spark, query, out, LEXICAL_ROWS)


def stream_semantic_match(spark: SparkSession, folder: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Match each micro-batch of arriving messages against the seeds by the
    cosine of mean given word vectors, with the vocabulary fixed from the
    stored corpus as a reference snapshot."""
    inputs = ScreeningInputs.from_folder(spark, folder)
    vocab = SM.capped_vocabulary(inputs.messages, inputs.seeds)[0]
    out, ck = _paths(spark, "stream-semantic", output, checkpoint)

    def score(batch: DataFrame) -> DataFrame:
        return SM.match_semantic(batch, inputs.seeds, inputs.word_vectors, vocabulary=vocab).result

    query = (message_stream(spark, _source(folder)).writeStream
             .foreachBatch(_batch_writer(out, score))
             .option("checkpointLocation", ck).trigger(availableNow=True).start())
    return _finish(spark, query, out, SEMANTIC_ROWS)
