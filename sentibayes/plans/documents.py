"""Jobs over the shared ``documents`` and ``labels`` tables.

A 0/1 label of the shared documents (``toxic`` or ``quality``) serves as the class:
documents are trained on ``doc_id % 5 != 0`` and the held-out fifth is classified.
Newlines in document text are whitespace to the tokenizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibayes.functions.weights import log_prior
from sentibayes.operators import model as nb
from sentibayes.operators.counting import count_corpus, totals_from_corpus_counts
from sentibayes.operators.scoring import Model, score_documents, score_under_models
from sentibayes.operators.tokens import tokenize_documents
from sentibayes.runtime import materialize
from sentibayes.sources.tables import read_documents_with_labels

HOLDOUT_MODULUS = 5


def _held_out(doc_id) -> F.Column:
    return F.pmod(doc_id, F.lit(HOLDOUT_MODULUS)) == 0


def _labelled(spark: SparkSession, tables_dir: str, label_column: str) -> DataFrame:
    docs = read_documents_with_labels(spark, tables_dir, label_column)
    return tokenize_documents(docs.withColumnRenamed(label_column, "label"))


def heldout_predictions(spark: SparkSession, tables_dir: str, label_column: str = "toxic") -> DataFrame:
    """Train on four fifths of the labelled documents and classify the held-out fifth."""
    docs = _labelled(spark, tables_dir, label_column)
    training = docs.filter(~_held_out(F.col("doc_id")))
    trained = nb.train_from_counts(materialize(count_corpus(training)))
    held = docs.filter(_held_out(F.col("doc_id")))
    preds = score_documents(held, Model(trained.weights, trained.rows), ["doc_id"], carry=["label"])
    return preds.select("doc_id", "label", "positive_score", "negative_score", "prediction")


def toxicity_heldout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out toxicity predictions with both class scores."""
    return heldout_predictions(spark, tables_dir, "toxic")


def toxicity_model_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus totals and priors of a toxicity model trained on all labelled documents."""
    docs = _labelled(spark, tables_dir, "toxic")
    totals = totals_from_corpus_counts(count_corpus(docs))
    return totals.select(
        "positive_docs", "negative_docs", "positive_tokens", "negative_tokens", "vocab_size",
        log_prior(F.col("positive_docs"), F.col("negative_docs")).alias("positive_prior"),
        log_prior(F.col("negative_docs"), F.col("positive_docs")).alias("negative_prior"),
    )


def heldout_label_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out confusion counts for the ``toxic`` and ``quality`` labels.

    Both models are trained and applied together, so each document is tokenized once.
    """
    names = ["toxic", "quality"]
    docs = tokenize_documents(read_documents_with_labels(spark, tables_dir, *names))
    by_name = F.explode(F.array(*[F.struct(F.lit(n).alias("label_name"), F.col(n).alias("label")) for n in names]))
    training = docs.filter(~_held_out(F.col("doc_id"))).select("tokens", by_name.alias("l")).select("tokens", "l.*")
    counts = materialize(count_corpus(training, ["label_name"]))
    weights = nb.build_grouped_model(
        counts.filter(F.col("token").isNotNull()), totals_from_corpus_counts(counts, ["label_name"]), ["label_name"]
    )
    held = docs.filter(_held_out(F.col("doc_id")))
    preds = score_under_models(held, weights, "label_name", names, ["doc_id"], carry=names)
    is_pos = F.when(F.col("label_name") == "toxic", F.col("toxic")).otherwise(F.col("quality")) == "POS"
    said_pos = F.col("prediction") == "POS"
    confusion = preds.groupBy("label_name").agg(
        F.count_if(is_pos & said_pos).cast("long").alias("true_pos"),
        F.count_if(~is_pos & said_pos).cast("long").alias("false_pos"),
        F.count_if(~is_pos & ~said_pos).cast("long").alias("true_neg"),
        F.count_if(is_pos & ~said_pos).cast("long").alias("false_neg"),
    )
    # Without held-out documents both labels still have their row.
    both = spark.createDataFrame([(n,) for n in names], "label_name string").join(confusion, "label_name", "left")
    return both.na.fill(0).withColumn("correct", F.col("true_pos") + F.col("true_neg"))
