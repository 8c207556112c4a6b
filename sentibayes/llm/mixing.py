"""Mixing sources of documents towards target weights, by weighted fair queueing.

Each source is a queue of its documents in shuffled order, followed by the same documents
again, as often as they may repeat.  A copy's virtual finish time is the number of words in
its source's queue up to its end, divided by the source's weight.  Copies are taken in order
of these times until the budget is used up.  So sources share the budget by weight, and what
a small source can't fill goes to the others by their weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibayes.runtime import materialize

# Weights that sources take in turn, in order of their names.
TURN_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MOST_COPIES = 2
# Parts into which a source's queue and the span of finish times are cut, so that no task orders
# all of them: at least LEAST_PARTS, and with more rows as many as hold about ROWS_PER_PART each.
LEAST_PARTS = 256
ROWS_PER_PART = 100_000

_SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for a null."""
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    marks = F.regexp_replace(trimmed, f"[{_SPACE}]*+[^{_SPACE}]++", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def turn_weights(docs: DataFrame, weights: Sequence[float] = TURN_WEIGHTS, source_column: str = "source") -> DataFrame:
    """Give the sources ``weights`` in turn, in code point order of their names, null last.

    Returns ``source, weight``.  All sources are ranked in one task: one row each.
    """
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.get(turns, rank % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame, budget: float, most_copies: int) -> DataFrame:
    """Share a budget among sources by weight, none above ``most_copies`` times its words.

    ``sizes`` has ``source, source_size, weight``; adds ``target`` and ``level``, the words for
    each unit of weight that sources below their bound get.  With sources in the order in
    which they reach their bounds, what the others would get rises as long as sources are
    bounded, so the level is the largest of these.
    """
    bound = F.col("source_size") * F.lit(float(most_copies))
    order = Window.orderBy(F.try_divide(bound, F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    left = F.lit(budget) - F.coalesce(F.sum(bound).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sizes.withColumn("reached", F.try_divide(left, weight_left))
    levels = levels.withColumn("level", F.coalesce(F.max("reached").over(Window.partitionBy()), F.lit(0.0)))
    target = F.greatest(F.least(bound, F.col("weight") * F.col("level")), F.lit(0.0))
    return levels.withColumn("target", target).drop("reached")


def _queued(rows: DataFrame, weights: DataFrame, budget_share: float, most_copies: int) -> DataFrame:
    """Add targets, first finish times and the number of copies taken to ``row, key, source, size``."""
    rows = materialize(rows.withColumn("shuffled", F.xxhash64("key", F.lit("order"))))
    total = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    parts = max(LEAST_PARTS, total["rows"] // ROWS_PER_PART)
    budget = budget_share * total["words"]
    rows = rows.withColumn("part", F.pmod("shuffled", F.lit(parts)))

    part_sizes = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    source_sizes = part_sizes.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    weights = weights.select(F.col("source").alias("named"), F.col("weight").cast("double"))
    weighted = source_sizes.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    targets = materialize(source_targets(weighted.na.fill(0.0, ["weight"]), budget, most_copies))
    level = (targets.agg(F.max("level")).first()[0] or 0.0) or 1.0

    # Words before each part of a source's queue, then before each row in its part.
    by_source = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = part_sizes.withColumn("before", F.coalesce(F.sum("part_size").over(by_source), F.lit(0)))
    starts = starts.join(
        targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))
    ).select(F.col("source").alias("named"), F.col("part").alias("at"), "before", "source_size", "weight", "target")
    inside = Window.partitionBy("source", "part").orderBy("shuffled", "key", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    queue = rows.withColumn("inside", F.sum("size").over(inside)).join(
        starts, F.col("source").eqNullSafe(F.col("named")) & (F.col("part") == F.col("at"))
    )
    queue = queue.withColumn("end", F.col("before") + F.col("inside"))
    queue = materialize(queue.select("row", "size", "source_size", "weight", "target", "end"))

    def finish(copy: Column) -> Column:
        return F.try_divide(copy * F.col("source_size") + F.col("end"), F.col("weight"))

    def slice_of(time: Column) -> Column:
        # Nothing that finishes after twice the level is reached before the budget's end.
        return F.least(F.floor(time / F.lit(level) * F.lit(parts)), F.lit(2 * parts)).cast("long")

    # The budget ends in one slice of the times; only the copies in it are put in exact order.
    times = [finish(F.lit(copy)) for copy in range(most_copies)]
    copies = queue.select("size", F.explode(F.array(*times)).alias("time")).filter("time IS NOT NULL")
    copies = copies.withColumn("slice", slice_of(F.col("time")))
    slices = copies.groupBy("slice").agg(F.sum("size").alias("words"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    last = slices.filter((F.col("before") + F.col("words")) > budget).orderBy("slice").first()
    if last is None:
        taken = [time.isNotNull() for time in times]
    else:
        reached = copies.filter(F.col("slice") == last["slice"]).groupBy("time").agg(F.sum("size").alias("words"))
        reached = reached.withColumn("reached", F.sum("words").over(Window.orderBy("time")) + F.lit(last["before"]))
        end = reached.filter(F.col("reached") <= budget).agg(F.max("time")).first()[0]
        end = float("-inf") if end is None else end
        taken = [(slice_of(t) < last["slice"]) | ((slice_of(t) == last["slice"]) & (t <= F.lit(end))) for t in times]
    number = sum((F.when(t, 1).otherwise(0) for t in taken), F.lit(0))
    return queue.withColumn("copies", number).withColumn("time", times[0])


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    most_copies: int = MOST_COPIES,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How much of each document a mix of ``budget_share`` times all words takes.

    ``weights`` has one row ``source, weight`` per source; one without a positive weight is left
    out of the mix.  Returns one row per row of ``docs``: the id, ``size`` in words,
    ``source_size``, its source's ``target`` and ``taken``, the size times the copies taken.
    A source's taken words differ from its target by about a document.

    A null text has no words; a null source is a source like any other.  Repeated rows and
    null ids are documents of their own.
    """
    rows = docs.select(
        F.col(id_column).alias("row"),
        F.col(id_column).cast("string").alias("key"),
        F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size"),
    )
    plan = _queued(rows, weights, budget_share, most_copies)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(F.col("row").alias(id_column), "size", "source_size", "target", taken)


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    most_copies: int = MOST_COPIES,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix that ``plan_mix`` plans: whole rows of ``docs`` in order of their finish times.

    A document that is taken several times is there as often.
    """
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        F.col(id_column).cast("string").alias("key"),
        F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size"),
    )
    plan = _queued(rows, weights, budget_share, most_copies).filter("copies > 0")
    copy = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    turns = plan.select("row", "time", "source_size", "weight", copy.alias("copy"))
    time = F.col("time") + F.col("copy") * F.col("source_size") / F.col("weight")
    return turns.orderBy(time).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of all documents, with one and a half times their words, takes each of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return plan_mix(docs, turn_weights(docs))
