"""Retraining, and putting the better model into use.

A registry folder holds ``models``, each saved once and never changed, and ``in_use``, one small
row for each time that a model was put into use.  The latest row counts.  It is written last, so
a run that fails leaves the model in use as it is, and earlier models are there to go back to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sentibayes.operators import model as nb
from sentibayes.operators.scoring import Model, evaluate_accuracy, score_documents
from sentibayes.plans.corpus import VALIDATION, quarantined_lines, tokenized_lines, training_counts
from sentibayes.plans.saved import newest_model
from sentibayes.runtime import materialize, new_output_dir, path_exists
from sentibayes.sources.token_lines import write_model

_PROMOTIONS = "number long, model string"


def promotions(spark: SparkSession, registry: str) -> list[str]:
    """Folders of the models that were in use, in order; the last one still is."""
    path = f"{registry}/in_use"
    if not path_exists(spark, path):
        return []
    rows = spark.read.schema(_PROMOTIONS).parquet(path).orderBy("number").collect()
    return [row["model"] for row in rows]


def put_into_use(spark: SparkSession, registry: str, model: str) -> None:
    """Make a saved model folder the one in use."""
    if not path_exists(spark, f"{model}/_SUCCESS"):
        raise FileNotFoundError(f"no complete model: {model}")
    row = [(len(promotions(spark, registry)), model)]
    spark.createDataFrame(row, _PROMOTIONS).coalesce(1).write.mode("append").parquet(f"{registry}/in_use")


def go_back(spark: SparkSession, registry: str) -> str:
    """Put the model that was in use before the present one into use again."""
    used = promotions(spark, registry)
    earlier = [model for model in used if model != used[-1]]
    if not earlier:
        raise LookupError("no earlier model")
    put_into_use(spark, registry, earlier[-1])
    return earlier[-1]


def retrain_and_promote_job(spark: SparkSession, tables_dir: str, registry: str | None = None) -> DataFrame:
    """Train a fresh model, compare it with the newest saved one and put the better into use.

    On equal numbers of right lines the saved model stays.  Returns one row per model with
    tokens: ``model, tokens, total, correct, accuracy, in_use``.
    """
    registry = registry or new_output_dir(spark, "retrain_and_promote_job")
    run = f"{registry}/models/{uuid.uuid4().hex}"
    quarantined_lines(spark, tables_dir).write.parquet(f"{run}/quarantine")
    trained = nb.train_from_counts(training_counts(spark, tables_dir))
    candidates = {"saved": newest_model(spark, tables_dir), "fresh": Model(trained.weights, trained.rows)}
    lines = materialize(tokenized_lines(spark, tables_dir, VALIDATION))
    results = []
    for name, model in candidates.items():
        if model.rows:
            write_model(model.weights, f"{run}/{name}")
            accuracy = evaluate_accuracy(score_documents(lines, model, ["line_id"], carry=["label"])).first()
            results.append((name, model.rows, accuracy["total"], accuracy["correct"], accuracy["accuracy"]))
    # The saved model comes first and stays unless the fresh one has more lines right.
    best = max(results, key=lambda row: row[3], default=None)
    if best:
        put_into_use(spark, registry, f"{run}/{best[0]}")
    rows = [(*row, row is best) for row in results]
    return spark.createDataFrame(
        rows, "model string, tokens long, total long, correct long, accuracy double, in_use boolean"
    )
