"""Learning from labelled and unlabelled reviews together, by expectation-maximisation.

Each round the current model says how likely an unlabelled review is positive.  The review then
counts with that share as a positive document and with the rest as a negative one, and the new
counts give the next model.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibayes.functions.weights import is_finite
from sentibayes.operators.counting import count_corpus
from sentibayes.plans.corpus import TRAIN, tokenized_lines
from sentibayes.plans.incoming import incoming_documents
from sentibayes.runtime import broadcast_model_rows, materialize, new_output_dir, require_new_folder
from sentibayes.sources.token_lines import write_model

ROUNDS = 10


def _log(x: float) -> float:
    return math.log(x) if x > 0 else float("-inf")


def _times(count: float, weight: float) -> float:
    """A class without documents adds nothing, whatever its prior."""
    return count * weight if count else 0.0


def _round6(weight: Column) -> Column:
    return F.when(is_finite(weight), F.round(weight, 6)).otherwise(weight)


def expectation_maximisation(labelled: DataFrame, reviews: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Fit a model to labelled counts and unlabelled reviews.

    ``labelled`` is the output of ``count_corpus``; ``reviews`` has one row ``review_id, tokens``
    for each unlabelled review; those without tokens add nothing.  Returns the model after the last
    round, rounded like a trained one, and the report ``round, objective``: the log-likelihood of all
    lines with their classes and of all reviews, plus the sum of all weights, before each round
    and after the last.  It never falls.  Without labelled lines the model has no rows.

    Every round reads all words of all reviews, so a review is kept as one row with the numbers of
    its words, and a round writes one row for each review and each word of the vocabulary.
    """
    spark = labelled.sparkSession
    documents = labelled.filter("token IS NULL").first()
    labelled_docs = [float(documents[c]) if documents else 0.0 for c in ("positive", "negative")]
    if not sum(labelled_docs):
        reviews = reviews.limit(0)
    occurrences = reviews.select("review_id", F.explode_outer("tokens").alias("token")).filter("token IS NOT NULL")
    # Every token has a row, those of unlabelled reviews alone with counts of 0.
    unseen = occurrences.select("token", F.lit(0).alias("positive"), F.lit(0).alias("negative"))
    base = labelled.filter("token IS NOT NULL").unionByName(unseen).groupBy("token").agg(
        F.sum("positive").cast("double").alias("n_pos"), F.sum("negative").cast("double").alias("n_neg")
    )
    base = materialize(base.withColumn("word", F.monotonically_increasing_id()))
    vocabulary = base.count()
    small = vocabulary <= broadcast_model_rows(spark)
    numbers = base.select("token", "word")
    bags = occurrences.join(F.broadcast(numbers) if small else numbers, "token").groupBy("review_id").agg(
        F.collect_list("word").alias("words")
    )
    bags = materialize(bags.select(F.monotonically_increasing_id().alias("review"), "words"))

    counts = base.withColumns({"positive": F.col("n_pos"), "negative": F.col("n_neg")})
    docs, report = labelled_docs, []
    for i in range(rounds + 1):
        totals = counts.agg(F.sum("positive"), F.sum("negative")).first()
        logs = [_log((total or 0.0) + vocabulary) for total in totals]
        priors = [_log(d / sum(docs)) if sum(docs) else float("-inf") for d in docs]
        model = counts.withColumns({
            "positive": F.ln(F.col("positive") + 1) - F.lit(logs[0]),
            "negative": F.ln(F.col("negative") + 1) - F.lit(logs[1]),
        })
        weights = model.select("word", F.col("positive").alias("w_pos"), F.col("negative").alias("w_neg"))
        words = bags.select("review", F.explode("words").alias("word"))
        scored = words.join(F.broadcast(weights) if small else weights, "word").groupBy("review").agg(
            (F.sum("w_pos") + F.lit(priors[0])).alias("s_pos"), (F.sum("w_neg") + F.lit(priors[1])).alias("s_neg")
        )
        share = 1 / (1 + F.exp(F.col("s_neg") - F.col("s_pos")))
        higher, lower = F.greatest("s_pos", "s_neg"), F.least("s_pos", "s_neg")
        scored = materialize(
            scored.select("review", share.alias("share"), (higher + F.log1p(F.exp(lower - higher))).alias("likelihood"))
        )
        fixed = model.agg(
            F.sum((F.col("n_pos") + 1) * F.col("positive") + (F.col("n_neg") + 1) * F.col("negative"))
        ).first()[0]
        sums = scored.agg(F.sum("likelihood"), F.sum("share"), F.sum(1 - F.col("share"))).first()
        objective = (fixed or 0.0) + (sums[0] or 0.0) + sum(_times(d, p) for d, p in zip(labelled_docs, priors))
        report.append((i, objective))
        if i == rounds:
            break
        docs = [d + (s or 0.0) for d, s in zip(labelled_docs, sums[1:])]
        shared = bags.join(scored, "review").select("share", F.explode("words").alias("word")).groupBy("word").agg(
            F.sum("share").alias("positive"), F.sum(1 - F.col("share")).alias("negative")
        )
        counts = materialize(
            base.join(shared, "word", "left").select(
                *base.columns,
                (F.col("n_pos") + F.coalesce("positive", F.lit(0.0))).alias("positive"),
                (F.col("n_neg") + F.coalesce("negative", F.lit(0.0))).alias("negative"),
            )
        )
    final = model.select(
        "token",
        _round6(F.col("positive")).alias("positive"),
        _round6(F.col("negative")).alias("negative"),
        _round6(F.lit(priors[0])).alias("positive_prior"),
        _round6(F.lit(priors[1])).alias("negative_prior"),
    )
    return final, spark.createDataFrame(report, "round int, objective double")


def semi_supervised_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model of the training lines, improved by ten rounds over the incoming reviews.

    Saves the model as ``token;json`` lines and the report of the rounds.
    """
    out = out_dir or new_output_dir(spark, "semi_supervised_model")
    require_new_folder(spark, out)
    labelled = materialize(count_corpus(tokenized_lines(spark, tables_dir, TRAIN)))
    reviews = incoming_documents(spark, tables_dir, ())
    model, report = expectation_maximisation(labelled, reviews)
    model = materialize(model)
    write_model(model, f"{out}/model")
    report.coalesce(1).write.json(f"{out}/rounds")
    return model
