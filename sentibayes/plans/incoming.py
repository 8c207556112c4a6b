"""Classifying incoming, unlabelled reviews with the newest saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibayes.operators.scoring import Model, lookup_token_weights, score_documents
from sentibayes.operators.tokens import tokenize_documents
from sentibayes.plans.saved import newest_model
from sentibayes.runtime import new_output_dir, require_new_folder
from sentibayes.sources.tables import distinct_by_key, read_incoming_reviews

MARGIN_PROBABILITIES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def incoming_documents(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ("title_id",)) -> DataFrame:
    """One row per review id with non-NULL text, tokenized."""
    reviews = read_incoming_reviews(spark, tables_dir).filter(F.col("text").isNotNull())
    once = distinct_by_key(reviews.select("review_id", *extra, "text"), "review_id")
    return tokenize_documents(once)


def classify_reviews(docs: DataFrame, model: Model, extra: tuple[str, ...] = ("title_id",)) -> DataFrame:
    scored = score_documents(docs, model, ["review_id"], carry=list(extra))
    return scored.select("review_id", *extra, "positive_score", "negative_score", "prediction", "matched_tokens")


def incoming_predictions(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ("title_id",)) -> DataFrame:
    return classify_reviews(incoming_documents(spark, tables_dir, extra), newest_model(spark, tables_dir), extra)


def classify_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every incoming review with the newest saved model and write predictions.

    Reviews skipped for NULL text are written to their own table.  Returns the
    predictions read back from the written table.
    """
    out = out_dir or new_output_dir(spark, "classify_job")
    require_new_folder(spark, out)
    skipped = distinct_by_key(
        read_incoming_reviews(spark, tables_dir).filter(F.col("text").isNull()).select("review_id", "title_id"),
        "review_id",
    )
    skipped.write.parquet(f"{out}/skipped_null_text")
    incoming_predictions(spark, tables_dir).write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def no_evidence_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming reviews none of whose tokens the newest model knows."""
    docs = incoming_documents(spark, tables_dir).withColumn("token_count", F.size("tokens").cast("long"))
    scored = score_documents(docs, newest_model(spark, tables_dir), ["review_id"], carry=["title_id", "token_count"])
    return scored.filter(F.col("matched_tokens") == 0).select("review_id", "title_id", "token_count")


def title_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: predicted reviews, positive predictions, their share and no-evidence reviews."""
    preds = incoming_predictions(spark, tables_dir)
    n = F.count(F.lit(1))
    pos = F.count_if(F.col("prediction") == "POS")
    return preds.groupBy("title_id").agg(
        n.cast("long").alias("reviews"),
        pos.cast("long").alias("pos_reviews"),
        (pos / n).alias("pos_share"),
        F.count_if(F.col("matched_tokens") == 0).cast("long").alias("no_evidence"),
    )


def unknown_token_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language tag as sent: token occurrences and the share unknown to the newest model."""
    docs = incoming_documents(spark, tables_dir, ("lang",))
    scored = score_documents(
        docs.withColumn("occurrences", F.size("tokens").cast("long")),
        newest_model(spark, tables_dir), ["review_id"], carry=["lang", "occurrences"],
    )
    agg = scored.groupBy("lang").agg(
        F.sum("occurrences").cast("long").alias("occurrences"),
        F.sum(F.col("occurrences") - F.col("matched_tokens")).cast("long").alias("unknown"),
    )
    return agg.select(
        "lang", "occurrences", "unknown",
        F.when(F.col("occurrences") > 0, F.col("unknown") / F.col("occurrences")).alias("unknown_share"),
    )


def explain_classifications(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The known tokens that speak most for the predicted class of each incoming review.

    A token's contribution is its weight for the predicted class less that for the other one,
    times its occurrences.  Only contributions above 0 are ranked, so a review may have fewer
    than ``top`` rows or none.
    """
    docs = incoming_documents(spark, tables_dir, ())
    model = newest_model(spark, tables_dir)
    predictions = classify_reviews(docs, model, ()).select("review_id", "prediction")
    known = lookup_token_weights(docs, model, ["review_id"]).filter("found")
    tokens = known.groupBy("review_id", "token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.first(F.col("positive") - F.col("negative")).alias("lean")
    )
    toward = F.when(F.col("prediction") == "POS", F.col("lean")).otherwise(-F.col("lean"))
    scored = tokens.join(predictions, "review_id").withColumn(
        "contribution", F.round(F.col("occurrences") * toward, 6)
    )
    counted = scored.filter((F.col("contribution") > 0) & ~F.isnan("contribution"))
    order = Window.partitionBy("review_id").orderBy(F.desc("contribution"), "token")
    ranked = counted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("review_id", "rank", "prediction", "token", "occurrences", "contribution")


def score_margin_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``positive_score - negative_score`` over reviews with evidence.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with the default
    accuracy its rank error is at most ``1/accuracy`` of the rows.
    """
    preds = incoming_predictions(spark, tables_dir)
    margins = preds.filter(F.col("matched_tokens") > 0).select(
        (F.col("positive_score") - F.col("negative_score")).alias("margin")
    )
    probs = list(MARGIN_PROBABILITIES)
    q = margins.agg(F.percentile_approx("margin", probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "value"
    )
