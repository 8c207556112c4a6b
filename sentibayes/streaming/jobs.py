"""Structured Streaming jobs over arriving corpus lines and incoming reviews.

Sources are file streams over a table's folder (``review_lines.parquet``): every Parquet file
in it is one arrival, ``files_per_batch`` files per micro-batch, in the order of their
modification times.  Final results don't depend on that order.  Each job keeps its progress in a
checkpoint inside its output folder, so running it again with the same folder resumes
where it stopped: files already read are not read again, and state (seen keys,
running counts) is restored.

Re-delivered copies (same ``line_id`` / ``review_id``) are dropped with a
``dropDuplicates`` on the key.  It has no watermark, because a copy may arrive at any
delay and late rows must never be dropped; the seen keys live in the state store,
partitioned by key across ``spark.sql.shuffle.partitions``, in RocksDB unless the session names
another provider, so that they need not fit in the executors' memory.

Running totals (token counts, day totals) are kept as the changes of each micro-batch, merged now
and then: a batch writes what it changes, never the whole table.

Outputs are tables written per micro-batch under ``batch=<id>``.  A replayed batch
after a failure rewrites its own folder with the same rows, so outputs are exactly
once.  Scoring a micro-batch is an ordinary batch plan with the broadcast model.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentibayes.operators import model as nb
from sentibayes.operators.counting import count_corpus
from sentibayes.operators.parsing import with_parsed_fields
from sentibayes.operators.scoring import Model, score_documents
from sentibayes.operators.tokens import tokenize_documents
from sentibayes.runtime import new_output_dir
from sentibayes.sources.token_lines import model_lines_text
from sentibayes.streaming.totals import RunningTotals, Snapshots, latest_snapshot, read_batches, write_batch

TRAIN = "train"
VALIDATION = "validation"

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
HEAP_STATE_STORE = f"{_STATE_PACKAGE}.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = f"{_STATE_PACKAGE}.RocksDBStateStoreProvider"


# ---------------------------------------------------------------- sources and sinks


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files that arrive in the folder of ``table``.

    The table may also be a single file.  The last letter stands in brackets because a file
    stream takes a single file only by a pattern; the pattern matches no other name.
    """
    path = f"{source_dir}/{table}.parque[t]"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_batches(query_df: DataFrame, out: str, name: str, handler: Callable[[DataFrame, int], None],
                output_mode: str = "append") -> StreamingQuery:
    """Handle all arrivals so far, one batch after the other, with progress and state in ``out``."""
    conf = query_df.sparkSession.conf
    # A query copies the settings of its session when it starts.
    own_provider = conf.get(STATE_STORE_CONF, HEAP_STATE_STORE) == HEAP_STATE_STORE
    if own_provider:
        conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    try:
        query = _start(query_df, out, name, handler, output_mode)
    finally:
        if own_provider:
            conf.unset(STATE_STORE_CONF)
    query.awaitTermination()
    return query


def _start(query_df: DataFrame, out: str, name: str, handler: Callable[[DataFrame, int], None],
           output_mode: str) -> StreamingQuery:
    return (
        query_df.writeStream.queryName(f"{name}_{abs(hash(out)) % 10**8}")
        .outputMode(output_mode)
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


def _distinct_lines(lines: DataFrame, corpus: str | None) -> DataFrame:
    if corpus is not None:
        lines = lines.filter(F.col("corpus") == corpus)
    return lines.dropDuplicates(["line_id"])


# ---------------------------------------------------------------- quarantine


QUARANTINE_SCHEMA = "line_id long, corpus string, shard string, line_no long, reason string, value string, batch int"


def stream_quarantine(spark: SparkSession, source_dir: str, out: str, files_per_batch: int | None = None) -> str:
    """Set aside unparsable corpus lines as they arrive; valid lines pass on unchanged.

    Writes ``{out}/quarantine`` (one row per invalid ``line_id``) and
    ``{out}/valid_lines`` (the valid raw rows, one per ``line_id``).
    """
    lines = _distinct_lines(read_stream(spark, source_dir, "review_lines", files_per_batch), None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both tables are written from what is kept here, so it has only their columns.
        parsed = with_parsed_fields(batch).select(*batch.columns, "valid", "reason").persist()
        write_batch(parsed.filter(~F.col("valid")).select("line_id", "corpus", "shard", "line_no", "reason", "value"),
                     f"{out}/quarantine", batch_id)
        write_batch(parsed.filter(F.col("valid")).select(*batch.columns), f"{out}/valid_lines", batch_id)
        parsed.unpersist()

    run_batches(lines, out, "quarantine", handle)
    return f"{out}/quarantine"


def stream_quarantine_invalid_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unparsable corpus lines set aside while ``review_lines`` streams in."""
    out = out_dir or new_output_dir(spark, "stream_quarantine_invalid_lines")
    path = stream_quarantine(spark, tables_dir, out)
    return read_batches(spark, path, QUARANTINE_SCHEMA).drop("batch")


# ---------------------------------------------------------------- classification


PREDICTION_SCHEMA = ("review_id long, title_id long, submitted_at timestamp, positive_score double, "
                     "negative_score double, prediction string, matched_tokens long, batch int")


def stream_classify(spark: SparkSession, source_dir: str, model: Model, out: str,
                    files_per_batch: int | None = None,
                    on_batch: Callable[[int], None] | None = None) -> str:
    """Classify incoming reviews as they arrive; predictions go to ``{out}/predictions``.

    Every review id is classified once, whatever its arrival delay; reviews with
    NULL text are left out (and written to ``{out}/skipped_null_text``).  ``on_batch`` runs
    after each batch is written.
    """
    reviews = read_stream(spark, source_dir, "incoming_reviews", files_per_batch)
    once = reviews.select("review_id", "title_id", "submitted_at", "text").dropDuplicates(["review_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter(F.col("text").isNull()).select("review_id", "title_id"),
                     f"{out}/skipped_null_text", batch_id)
        docs = tokenize_documents(batch.filter(F.col("text").isNotNull()))
        scored = score_documents(docs, model, ["review_id"], carry=["title_id", "submitted_at"])
        write_batch(scored.select("review_id", "title_id", "submitted_at", "positive_score", "negative_score",
                                   "prediction", "matched_tokens"), f"{out}/predictions", batch_id)
        batch.unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    run_batches(once, out, "classify", handle)
    return f"{out}/predictions"


def _newest_saved_model(spark: SparkSession, tables_dir: str) -> Model:
    from sentibayes.plans.saved import newest_model

    return newest_model(spark, tables_dir)


def stream_classify_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incoming reviews classified by the newest saved model as they stream in."""
    out = out_dir or new_output_dir(spark, "stream_classify_job")
    path = stream_classify(spark, tables_dir, _newest_saved_model(spark, tables_dir), out)
    preds = read_batches(spark, path, PREDICTION_SCHEMA)
    return preds.select("review_id", "title_id", "positive_score", "negative_score", "prediction", "matched_tokens")


def daily_title_sentiment(predictions: DataFrame) -> DataFrame:
    """Reviews and positive predictions per title and UTC day of ``submitted_at``."""
    # UTC calendar day from epoch microseconds, independent of the session time zone
    day = F.expr("date_from_unix_date(CAST(floor(unix_micros(submitted_at) / 86400000000) AS INT))")
    return predictions.groupBy("title_id", day.alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.count_if(F.col("prediction") == "POS").cast("long").alias("pos_reviews"),
    )


DAY_TOTALS_SCHEMA = "title_id long, day date, reviews long, pos_reviews long"


def _add_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("title_id", "day").agg(
        F.sum("reviews").alias("reviews"), F.sum("pos_reviews").alias("pos_reviews")
    )


def stream_day_totals(spark: SparkSession, source_dir: str, model: Model, out: str,
                      files_per_batch: int | None = None) -> RunningTotals:
    """Classify arriving reviews and keep totals per title and day in ``{out}/day_totals``.

    Each batch adds its reviews to the totals before it, so a late review still counts in its
    own day.
    """
    totals = RunningTotals(spark, f"{out}/day_totals", DAY_TOTALS_SCHEMA, _add_days)

    def add_batch(batch_id: int) -> None:
        totals.add(daily_title_sentiment(spark.read.parquet(f"{out}/predictions/batch={batch_id}")), batch_id)

    stream_classify(spark, source_dir, model, out, files_per_batch, on_batch=add_batch)
    return totals


def stream_daily_title_sentiment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily positive-prediction counts per title, current after every micro-batch."""
    out = out_dir or new_output_dir(spark, "stream_daily_title_sentiment")
    return stream_day_totals(spark, tables_dir, _newest_saved_model(spark, tables_dir), out).current()


# ---------------------------------------------------------------- running counts and model


COUNT_SCHEMA = "token string, positive long, negative long"
MODEL_SCHEMA = "token string, positive double, negative double, positive_prior double, negative_prior double"


def _newest_counts(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("token").agg(F.max_by(F.struct("positive", "negative"), "batch").alias("c"))
    return newest.select("token", "c.positive", "c.negative")


def stream_counts(spark: SparkSession, source_dir: str, out: str, files_per_batch: int | None = None,
                  on_batch: Callable[[RunningTotals, int], None] | None = None) -> RunningTotals:
    """Keep per-token class counts of the training corpus current as lines arrive.

    The counts are a streaming aggregation: running totals per token live in the
    state store, and each micro-batch emits the tokens it changed (update mode), whose counts
    replace the earlier ones in ``{out}/counts``.  The row with ``token`` NULL carries
    the document counts.  ``on_batch`` gets the counts and the batch after each batch is written.
    """
    lines = _distinct_lines(read_stream(spark, source_dir, "review_lines", files_per_batch), TRAIN)
    valid = with_parsed_fields(lines).filter(F.col("valid")).select("text", "label")
    counts = RunningTotals(spark, f"{out}/counts", COUNT_SCHEMA, _newest_counts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts.add(batch, batch_id)
        if on_batch is not None:
            on_batch(counts, batch_id)

    run_batches(count_corpus(tokenize_documents(valid)), out, "counts", handle, output_mode="update")
    return counts


def stream_token_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-token class counts of the training corpus maintained while lines stream in."""
    out = out_dir or new_output_dir(spark, "stream_token_counts")
    return stream_counts(spark, tables_dir, out).current().filter(F.col("token").isNotNull())


def stream_train(spark: SparkSession, source_dir: str, out: str, files_per_batch: int | None = None) -> str:
    """Keep the model current as labelled lines arrive; publish it after every batch.

    After each micro-batch the current counts are turned into a model, written to
    ``{out}/models/batch=<id>`` as ``token;json`` lines and as a table.  Of the tables only the
    latest two of a run stay; the lines of all batches do.
    """
    tables = Snapshots(spark, f"{out}/model_tables", MODEL_SCHEMA)

    def publish(counts: RunningTotals, batch_id: int) -> None:
        trained = nb.train_from_counts(counts.current(batch_id))
        tables.write(trained.weights, batch_id)
        lines = model_lines_text(trained.weights)
        lines.orderBy("token").select("line").write.mode("overwrite").text(f"{out}/models/batch={batch_id}")

    stream_counts(spark, source_dir, out, files_per_batch, on_batch=publish)
    return tables.table_dir


def stream_train_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model kept current while training lines stream in; equals a batch training run."""
    out = out_dir or new_output_dir(spark, "stream_train_job")
    return latest_snapshot(spark, stream_train(spark, tables_dir, out), MODEL_SCHEMA)


# ---------------------------------------------------------------- running accuracy


ACCURACY_SCHEMA = "total long, correct long, batch int"


def stream_accuracy(spark: SparkSession, source_dir: str, model: Model, out: str,
                    files_per_batch: int | None = None) -> str:
    """Accuracy counts of each micro-batch of validation lines under a fixed model."""
    lines = _distinct_lines(read_stream(spark, source_dir, "review_lines", files_per_batch), VALIDATION)
    valid = with_parsed_fields(lines).filter(F.col("valid")).select("line_id", "text", "label")

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = score_documents(tokenize_documents(batch), model, ["line_id"], carry=["label"])
        partial = scored.agg(
            F.count(F.lit(1)).cast("long").alias("total"),
            F.count_if(F.col("label") == F.col("prediction")).cast("long").alias("correct"),
        )
        write_batch(partial, f"{out}/accuracy_updates", batch_id)

    run_batches(valid, out, "accuracy", handle)
    return f"{out}/accuracy_updates"


def running_accuracy(spark: SparkSession, updates_dir: str) -> DataFrame:
    updates = read_batches(spark, updates_dir, ACCURACY_SCHEMA)
    total = F.coalesce(F.sum("total"), F.lit(0)).cast("long")
    correct = F.coalesce(F.sum("correct"), F.lit(0)).cast("long")
    return updates.agg(total.alias("total"), correct.alias("correct")).select(
        "total", "correct",
        F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double")), F.lit(0.0)).alias("accuracy"),
    )


def stream_validation_accuracy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running accuracy of the newest saved model while validation lines stream in."""
    out = out_dir or new_output_dir(spark, "stream_validation_accuracy")
    path = stream_accuracy(spark, tables_dir, _newest_saved_model(spark, tables_dir), out)
    return running_accuracy(spark, path)
