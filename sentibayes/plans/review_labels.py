"""Training lines whose label the rest of the corpus speaks against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibayes.functions.weights import log_likelihood, log_prior
from sentibayes.operators.counting import count_corpus, totals_from_corpus_counts
from sentibayes.operators.scoring import predict
from sentibayes.plans.corpus import TRAIN, tokenized_lines
from sentibayes.runtime import materialize


def leave_one_out_scores(lines: DataFrame) -> DataFrame:
    """Score each line by the model of all other lines.

    ``lines`` has ``line_id, label, tokens``.  The corpus is counted once; a line's own counts
    are then taken off for its own score.  Tokens that only the line has are unknown to its
    model and don't count in the vocabulary.  Returns ``line_id, own`` (whether the line is
    positive), ``positive_score, negative_score``; a line without known tokens has no row.
    """
    lines = lines.select("line_id", (F.col("label") == "POS").alias("own"), "label", "tokens")
    counts = materialize(count_corpus(lines))
    totals = totals_from_corpus_counts(counts).first()
    words = lines.select("line_id", "own", F.explode_outer("tokens").alias("token")).filter("token IS NOT NULL")
    bags = words.groupBy("line_id", "own", "token").agg(F.count("*").alias("k"))
    rows = bags.join(counts.filter("token IS NOT NULL"), "token")
    alone = F.col("positive") + F.col("negative") == F.col("k")
    whole = Window.partitionBy("line_id")
    rows = rows.withColumns({"length": F.sum("k").over(whole), "alone": F.count_if(alone).over(whole)}).filter(~alone)
    vocabulary = F.lit(totals["vocab_size"]) - F.col("alone")

    def own(column: Column, positive: bool) -> Column:
        return F.when(F.col("own") == positive, column).otherwise(0)

    def score(name: str, positive: bool) -> Column:
        weight = log_likelihood(
            F.col(name) - own(F.col("k"), positive), F.lit(totals[f"{name}_tokens"]) - own(F.col("length"), positive), vocabulary
        )
        return F.sum(weight.cast("decimal(38,6)") * F.col("k")).cast("double").alias(name)

    def prior(positive: bool) -> Column:
        documents = [F.lit(totals["positive_docs"]) - own(F.lit(1), True), F.lit(totals["negative_docs"]) - own(F.lit(1), False)]
        return log_prior(*(documents if positive else documents[::-1]))

    sums = rows.groupBy("line_id", "own").agg(score("positive", True), score("negative", False))
    return sums.select(
        "line_id",
        "own",
        (F.col("positive") + prior(True)).alias("positive_score"),
        (F.col("negative") + prior(False)).alias("negative_score"),
    )


def suspect_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training lines whose class differs from what all other training lines predict."""
    lines = tokenized_lines(spark, tables_dir, TRAIN, ["shard", "line_no"])
    scores = leave_one_out_scores(lines)
    prediction = predict(F.col("positive_score"), F.col("negative_score"))
    margin = F.round(F.abs(F.col("positive_score") - F.col("negative_score")), 6)
    found = scores.select("line_id", "own", prediction.alias("prediction"), margin.alias("margin"))
    found = found.filter((F.col("prediction") == "POS") != F.col("own"))
    return lines.drop("tokens", "text").join(found, "line_id").select(
        "line_id", "shard", "line_no", "label", "prediction", "margin"
    )
