"""How far predictions and measured accuracy can be trusted."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibayes.operators import model as nb
from sentibayes.operators.scoring import Model, score_documents
from sentibayes.plans.corpus import training_counts
from sentibayes.plans.incoming import incoming_documents
from sentibayes.plans.training import validation_predictions
from sentibayes.runtime import materialize

# ---------------------------------------------------------------- probabilities

LEVEL = "margin double, positives long, total long"


def pool_levels(levels: Iterable[tuple[float, int, int]]) -> list[tuple[float, int, int]]:
    """Join neighbouring levels until the share of positives rises from each to the next.

    A level is its smallest margin, its positive lines and all its lines, in order of margins.
    """
    pooled: list[tuple[float, int, int]] = []
    for margin, positives, total in levels:
        while pooled and pooled[-1][1] * total >= positives * pooled[-1][2]:
            margin, earlier, lines = pooled.pop()
            positives, total = positives + earlier, total + lines
        pooled.append((margin, positives, total))
    return pooled


def isotonic_levels(lines: DataFrame) -> DataFrame:
    """The rising steps that fit the classes of ``lines`` best, by least squares.

    ``lines`` has ``margin`` and ``positive`` (boolean).  Returns ``margin`` (where a step
    begins), ``positives`` and ``total``; their quotient is the step's height.

    Margins are sorted by ranges, and each task pools the levels of its own range.  What is
    left of n lines are at most about n^(2/3) levels, as a rising row of fractions needs ever
    larger groups, and far fewer in practice; one task pools these again.
    """
    levels = lines.groupBy("margin").agg(F.count_if("positive").alias("positives"), F.count("*").alias("total"))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels: list[tuple[float, int, int]] = []
        for batch in batches:
            levels = pool_levels([*levels, *zip(*(column.to_pylist() for column in batch.columns))])
        if levels:
            margins, positives, totals = zip(*levels)
            arrays = [pa.array(margins, pa.float64()), pa.array(positives, pa.int64()), pa.array(totals, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["margin", "positives", "total"])

    parts = levels.repartitionByRange("margin").sortWithinPartitions("margin").mapInArrow(pool, LEVEL)
    return parts.repartition(1).sortWithinPartitions("margin").mapInArrow(pool, LEVEL)


def _unit(margin: Column) -> Column:
    """Whole margins cut the line of margins into parts, each with a million different ones at most."""
    return F.floor(F.greatest(F.least(margin, F.lit(1e9)), F.lit(-1e9)))


def step_at(margins: DataFrame, levels: DataFrame) -> DataFrame:
    """The height of the step at each of some distinct margins; below the first step, that of the first.

    Returns ``margin, probability``, NULL without levels.
    """
    height = F.col("positives") / F.col("total")
    steps = levels.select("margin", height.alias("height"), F.lit(0).alias("asked"))
    asked = margins.select("margin", F.lit(None).cast("double").alias("height"), F.lit(1).alias("asked"))
    both = steps.unionByName(asked).withColumn("unit", _unit(F.col("margin")))
    so_far = Window.partitionBy("unit").orderBy("margin", "asked")
    inside = both.withColumn("inside", F.last("height", ignorenulls=True).over(so_far)).filter("asked = 1")
    # The last step of the units before; one row per unit.
    earlier = Window.orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    units = both.groupBy("unit").agg(F.max("height").alias("last"))
    units = units.select("unit", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    first = levels.agg(F.min(height).alias("first"))
    found = inside.join(units, "unit").crossJoin(F.broadcast(first))  # one row
    return found.select("margin", F.coalesce("inside", "before", "first").alias("probability"))


def _margin() -> Column:
    return F.round(F.col("positive_score") - F.col("negative_score"), 6)


def calibrated_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable it is that an incoming review is positive.

    A freshly trained model scores the validation lines; how often a margin meant a positive
    line there, made to rise with the margin, is the probability of reviews with that margin.
    """
    trained = nb.train_from_counts(training_counts(spark, tables_dir))
    lines = validation_predictions(spark, tables_dir, trained)
    levels = materialize(isotonic_levels(lines.select(_margin().alias("margin"), (F.col("label") == "POS").alias("positive"))))
    reviews = score_documents(
        incoming_documents(spark, tables_dir, ()), Model(trained.weights, trained.rows), ["review_id"]
    )
    reviews = materialize(reviews.select("review_id", _margin().alias("margin")))
    return reviews.join(step_at(reviews.select("margin").distinct(), levels), "margin").select(
        "review_id", "margin", "probability"
    )


# ---------------------------------------------------------------- accuracy

# With so many resamples the bounds cut off between 1.2 and 3.8 percent, but for one case in 10,000.
RESAMPLES = 2000


def poisson_draw(*key: Column) -> Column:
    """A number from the Poisson distribution with mean 1 that depends on nothing but the key."""
    share = F.pmod(F.xxhash64(*key), F.lit(2**52)) / F.lit(2.0**52)
    reached, below, draw = 0.0, 0, F.lit(0)
    while below < 18:  # beyond, chances are smaller than the steps of the share
        reached += math.exp(-1) / math.factorial(below)
        draw += F.when(share >= reached, 1).otherwise(0)
        below += 1
    return draw


def resampled_accuracies(groups: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Accuracies of resamples that take each group a random number of times.

    ``groups`` has ``key, total, correct``.  Returns ``resample, accuracy``; resamples without
    lines have no row.  Each task adds up its groups for all resamples before the shuffle.
    """
    drawn = groups.select("*", F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("resample"))
    drawn = drawn.select("resample", "total", "correct", poisson_draw(F.col("key"), F.col("resample")).alias("times"))
    sums = drawn.filter("times > 0").groupBy("resample").agg(
        F.sum(F.col("times") * F.col("total")).alias("total"), F.sum(F.col("times") * F.col("correct")).alias("correct")
    )
    return sums.select("resample", (F.col("correct") / F.col("total")).alias("accuracy"))


def accuracy_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation accuracy of a freshly trained model, with the bounds of its middle 95 %.

    Lines of one title resemble each other, so whole titles are resampled; a line without a
    title stands alone.  Draws come from hashes, so every run gives the same bounds.
    """
    trained = nb.train_from_counts(training_counts(spark, tables_dir))
    lines = validation_predictions(spark, tables_dir, trained, ("title_id",))
    key = F.when(F.col("title_id").isNull(), F.concat(F.lit("line "), "line_id")).otherwise(
        F.concat(F.lit("title "), "title_id")
    )
    groups = lines.groupBy(key.alias("key")).agg(
        F.count("*").alias("total"), F.count_if(F.col("label") == F.col("prediction")).alias("correct")
    )
    groups = materialize(groups)
    bounds = resampled_accuracies(groups).agg(
        F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY accuracy)").alias("lower"),
        F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY accuracy)").alias("upper"),
    )
    sums = groups.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"), F.coalesce(F.sum("correct"), F.lit(0)).alias("correct"))
    accuracy = F.coalesce(F.try_divide("correct", "total"), F.lit(0.0)).alias("accuracy")
    return sums.crossJoin(F.broadcast(bounds)).select("total", "correct", accuracy, "lower", "upper")  # one row each
