"""What arriving reviews are about: each month's most used words, and titles that suddenly draw many.

Both jobs keep a small state of their own, written as one snapshot per micro-batch: a batch
reads the snapshot before it and its own rows.  A batch that is repeated after a failure
writes the same snapshot again, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibayes.operators.scoring import Model, score_documents
from sentibayes.operators.tokens import clean_stop_words, remove_stop_words, tokenize_documents
from sentibayes.plans.phrases import month_of
from sentibayes.plans.saved import newest_model
from sentibayes.runtime import materialize, new_output_dir
from sentibayes.sources.tables import read_stop_word_lines
from sentibayes.streaming.jobs import read_stream, run_batches
from sentibayes.streaming.totals import Snapshots, latest_snapshot, read_batches, write_batch

# ---------------------------------------------------------------- heavy tokens

# Share of a month's words by which a count may be too small.
COUNT_ERROR = 0.0005
# Tokens are reported from this share on: with that error, all above 0.5 % and none below 0.4 %.
REPORTED_SHARE = 0.0045

HEAVY_SCHEMA = "month date, token string, n long, missed long"


def add_to_sketch(sketch: DataFrame, words: DataFrame, error: float = COUNT_ERROR) -> DataFrame:
    """Add ``words`` (``month, token``) to a sketch of each month's frequent tokens.

    A sketch has one row per kept token: ``n``, its occurrences while it was kept, and
    ``missed``, the most it can have had before; the row with a null token holds the month's
    total.  A token is dropped as soon as it can't have had more than ``error`` of that total.
    So counts are never too large and at most that share too small, and a month keeps about
    log(words) / ``error`` tokens at most, whatever its vocabulary.
    """
    # Each word adds to its token and to the total of its month.
    new = words.select("month", F.explode(F.array("token", F.lit(None).cast("string"))).alias("token"))
    new = new.groupBy("month", "token").agg(F.count("*").alias("n"))
    new = materialize(new)
    before = sketch.filter("token IS NULL").select("month", F.col("n").alias("earlier"))
    both = sketch.unionByName(new.withColumn("missed", F.lit(None).cast("long")))
    merged = both.groupBy("month", "token").agg(F.sum("n").alias("n"), F.max("missed").alias("missed"))
    totals = merged.filter("token IS NULL").select("month", F.col("n").alias("total"))
    # One row per month on the right of both joins.
    merged = merged.join(before, "month", "left").join(totals, "month")
    missed = F.coalesce("missed", F.floor(F.col("earlier") * error), F.lit(0)).cast("long")
    merged = merged.withColumn("missed", F.when(F.col("token").isNull(), 0).otherwise(missed))
    kept = F.col("token").isNull() | (F.col("n") + F.col("missed") > F.col("total") * error)
    return merged.filter(kept).select("month", "token", "n", "missed")


def heavy_tokens(sketch: DataFrame, share: float = REPORTED_SHARE) -> DataFrame:
    """The tokens of a sketch with at least ``share`` of their month's words."""
    totals = sketch.filter("token IS NULL").select("month", F.col("n").alias("total"))
    tokens = sketch.filter("token IS NOT NULL").join(totals, "month")
    return tokens.filter(F.col("n") >= F.col("total") * share).select("month", "token", F.col("n").alias("est_count"))


def stream_sketches(spark: SparkSession, source_dir: str, stop_words: DataFrame, out: str,
                    files_per_batch: int | None = None) -> str:
    """Keep each month's sketch current in ``{out}/sketch`` while reviews arrive."""
    reviews = read_stream(spark, source_dir, "incoming_reviews", files_per_batch)
    once = reviews.select("review_id", "submitted_at", "text").dropDuplicates(["review_id"])

    sketches = Snapshots(spark, f"{out}/sketch", HEAVY_SCHEMA)

    def add(batch: DataFrame, batch_id: int) -> None:
        docs = tokenize_documents(batch.filter("text IS NOT NULL AND submitted_at IS NOT NULL"))
        words = docs.select(month_of(F.col("submitted_at")).alias("month"), F.explode_outer("tokens").alias("token"))
        words = remove_stop_words(words.filter("token IS NOT NULL"), stop_words)
        sketches.write(add_to_sketch(sketches.before(batch_id), words), batch_id)

    run_batches(once, out, "heavy_tokens", add)
    return f"{out}/sketch"


def stream_heavy_tokens(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each month's most used words, without those on the extended stop-word list."""
    out = out_dir or new_output_dir(spark, "stream_heavy_tokens")
    words = materialize(clean_stop_words(read_stop_word_lines(spark, tables_dir)).filter("list_name = 'extended'"))
    return heavy_tokens(latest_snapshot(spark, stream_sketches(spark, tables_dir, words, out), HEAVY_SCHEMA))


# ---------------------------------------------------------------- bursts

GAP_HOURS = 12
ALLOWED_DELAY_DAYS = 30

BURST_SCHEMA = "title_id long, first_at timestamp, last_at timestamp, reviews long, pos_reviews long"
REJECTED_SCHEMA = "review_id long, title_id long, submitted_at timestamp, received_at timestamp"


def _micros(time: str | Column) -> Column:
    return F.unix_micros(time)


def join_series(series: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Join the series of each title that are less than ``gap_hours`` apart.

    A series has the columns of BURST_SCHEMA; a single review is one too.  Series that begin in
    the same ``gap_hours`` of the clock belong together anyway and are added up first, so a title
    with very many reviews has few rows to put in order.
    """
    gap = gap_hours * 3_600_000_000
    sums = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("reviews").alias("reviews"),
        F.sum("pos_reviews").alias("pos_reviews"),
    ]
    slot = F.floor(_micros("first_at") / F.lit(gap))
    rows = series.groupBy("title_id", slot.alias("slot")).agg(*sums)
    order = Window.partitionBy("title_id").orderBy("slot")
    last = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = last.isNull() | (_micros("first_at") - _micros(last) >= gap)
    rows = rows.withColumn("begins", F.when(begins, 1).otherwise(0))
    rows = rows.withColumn("number", F.sum("begins").over(order))
    return rows.groupBy("title_id", "number").agg(*sums).drop("number")


def stream_bursts(spark: SparkSession, source_dir: str, model: Model, out: str, files_per_batch: int | None = None) -> str:
    """Follow series of reviews of one title while reviews arrive.

    ``{out}/open`` holds the series that a review can still join, as of each batch, ``{out}/closed``
    those that none can, and ``{out}/rejected`` the reviews whose times are out of order or too
    far apart.  Reviews arrive in order of ``received_at`` and are accepted for 30 days, so what
    ended more than that and a gap before the latest arrival is closed.  Keys of seen reviews
    are forgotten after as many days.
    """
    reviews = read_stream(spark, source_dir, "incoming_reviews", files_per_batch)
    reviews = reviews.select("review_id", "title_id", "submitted_at", "received_at", "text")
    reviews = reviews.withWatermark("received_at", f"{ALLOWED_DELAY_DAYS} days")
    once = reviews.dropDuplicates(["review_id", "received_at"])
    delay = F.expr(f"INTERVAL {ALLOWED_DELAY_DAYS} DAYS")
    state = f"{BURST_SCHEMA}, latest timestamp"
    still_open = Snapshots(spark, f"{out}/open", state)

    def follow(batch: DataFrame, batch_id: int) -> None:
        batch = batch.filter("title_id IS NOT NULL AND text IS NOT NULL").persist()
        in_time = (F.col("received_at") >= F.col("submitted_at")) & (F.col("received_at") <= F.col("submitted_at") + delay)
        in_time = F.coalesce(in_time, F.lit(False))
        write_batch(batch.filter(~in_time).drop("text"), f"{out}/rejected", batch_id)
        docs = tokenize_documents(batch.filter(in_time))
        scored = score_documents(docs, model, ["review_id"], carry=["title_id", "submitted_at"])
        single = scored.select(
            "title_id",
            F.col("submitted_at").alias("first_at"),
            F.col("submitted_at").alias("last_at"),
            F.lit(1).cast("long").alias("reviews"),
            F.when(F.col("prediction") == "POS", 1).otherwise(0).cast("long").alias("pos_reviews"),
        )
        before = still_open.before(batch_id)
        # The row without a title holds the latest arrival.
        seen = [before.filter("title_id IS NULL").agg(F.max("latest")).first()[0], batch.agg(F.max("received_at")).first()[0]]
        latest = max((time for time in seen if time is not None), default=None)
        series = materialize(join_series(before.filter("title_id IS NOT NULL").drop("latest").unionByName(single)))
        horizon = F.lit(latest).cast("timestamp") - delay - F.expr(f"INTERVAL {GAP_HOURS} HOURS")
        closed = F.coalesce(F.col("last_at") <= horizon, F.lit(False))
        write_batch(series.filter(closed & (F.col("reviews") > 1)), f"{out}/closed", batch_id)
        mark = spark.createDataFrame([(None, None, None, None, None, latest)], state)
        still_open.write(series.filter(~closed).withColumn("latest", F.lit(None).cast("timestamp")).unionByName(mark), batch_id)
        batch.unpersist()

    run_batches(once, out, "bursts", follow)
    return out


def bursts(spark: SparkSession, out: str) -> DataFrame:
    """All series of two or more reviews that ``stream_bursts`` has found so far."""
    closed = read_batches(spark, f"{out}/closed", f"{BURST_SCHEMA}, batch int").drop("batch")
    still_open = latest_snapshot(spark, f"{out}/open", BURST_SCHEMA).filter("title_id IS NOT NULL AND reviews > 1")
    return closed.unionByName(still_open)


def stream_review_bursts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Series of reviews of one title within hours of each other, with those predicted positive."""
    out = out_dir or new_output_dir(spark, "stream_review_bursts")
    return bursts(spark, stream_bursts(spark, tables_dir, newest_model(spark, tables_dir), out))
