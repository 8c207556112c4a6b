"""Scoring, classification and accuracy of documents under a model.

``S(d,c)`` is the sum of the model weights for class ``c`` over the token occurrences
of ``d`` found in the model (repeats count), plus the prior stored on the last found
occurrence; when no occurrence is found both scores are 0 and the document is ``POS``.
Ties go to ``POS``.

Sums are exact: six-decimal weights are added as whole millionths and converted to a
double once, so scores do not depend on partitioning or row order.  Infinite weights
or priors (``-Infinity`` for an empty class) fall back to double arithmetic, which
keeps ``-Infinity``.

Join strategy: when the model has at most ``sentibayes.broadcast.modelRows`` tokens
(checked on its materialized size) it is broadcast, the occurrences never shuffle and
the per-document aggregate reuses the documents' key partitioning.  A larger model is
joined with a shuffle on the token after occurrences are pre-aggregated per document
and token; adaptive execution splits partitions of very frequent tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentibayes.operators.parsing import NEGATIVE_LABEL, POSITIVE_LABEL
from sentibayes.runtime import broadcast_model_rows, materialize

# Weights below this are added as whole millionths.
_LARGEST = 1e6
_WEIGHTS = ["positive", "negative", "positive_prior", "negative_prior"]


@dataclass
class Model:
    """Model weights (``token`` plus four weight columns, optionally per group) and their row count."""

    weights: DataFrame
    rows: int

    @classmethod
    def of(cls, weights: DataFrame) -> "Model":
        """Materialize weights (so the size check reads them once) and count them."""
        m = materialize(weights)
        return cls(m, m.count())


def _class_score(weight: Column, prior: Column, n: Column, found: Column, matched: Column) -> Column:
    # False for infinite weights and NaN, and for such large ones as no training gives.
    exact = F.abs(weight) < _LARGEST
    millionths = (F.signum(weight) * F.floor(F.abs(weight) * 1e6 + 0.5)).cast("long")
    total = F.coalesce(F.sum(F.when(found & exact, millionths * n)), F.lit(0))
    others = F.sum(F.when(found & ~exact, weight * n))
    whole = others.isNull() & (F.abs(prior) < _LARGEST)
    return (
        F.when(matched == 0, F.lit(0.0))
        .when(whole, ((total + F.round(prior * 1e6).cast("long")) / 1e6).cast("double"))
        .otherwise(total / 1e6 + F.coalesce(others, F.lit(0.0)) + prior)
    )


def score_documents(tokenized: DataFrame, model: Model, keys: Sequence[str],
                    group_cols: Sequence[str] = (), tokens_col: str = "tokens",
                    carry: Sequence[str] = ()) -> DataFrame:
    """Both class scores, matched occurrences and the prediction of each document.

    ``tokenized`` has one row per document (``keys``, ``group_cols``, ``carry``
    columns and ``tokens``).  ``model.weights`` has ``group_cols``, ``token`` and the
    weights; each document is scored by the model of its group.  Returns ``keys,
    group_cols, carry, positive_score, negative_score, matched_tokens, prediction``.
    """
    group_cols = list(group_cols)
    doc_cols = [*keys, *group_cols, *carry]
    occ = tokenized.select(*doc_cols, F.posexplode_outer(F.col(tokens_col)).alias("pos", "token"))
    weights = model.weights.select(*group_cols, "token", *_WEIGHTS, F.lit(True).alias("found"))
    return score_matches(match_occurrences(occ, doc_cols, weights, group_cols + ["token"], model.rows), doc_cols)


def match_occurrences(occurrences: DataFrame, doc_cols: Sequence[str], known: DataFrame,
                      on: Column | Sequence[str], rows: int) -> DataFrame:
    """Occurrences (``doc_cols, pos, token``) with the columns of ``known``, NULL where nothing matches.

    Adds ``n`` and ``last_pos``: how many occurrences a row stands for, and the last one's
    place.  ``rows`` is the size of ``known``, which decides between the two joins.
    """
    if rows <= broadcast_model_rows(occurrences.sparkSession):
        single = occurrences.withColumn("n", F.lit(1).cast("long")).withColumnRenamed("pos", "last_pos")
        return single.join(F.broadcast(known), on, "left")
    repeated = occurrences.groupBy(*doc_cols, "token").agg(F.count("pos").alias("n"), F.max("pos").alias("last_pos"))
    return repeated.join(known, on, "left")


def score_matches(rows: DataFrame, doc_cols: Sequence[str]) -> DataFrame:
    """Scores and prediction per document from its matched occurrences (see ``match_occurrences``)."""
    found = F.coalesce(F.col("found"), F.lit(False))
    matched = F.sum(F.when(found, F.col("n")).otherwise(F.lit(0)))
    last = F.when(found, F.col("last_pos"))
    scored = rows.groupBy(*doc_cols).agg(
        matched.cast("long").alias("matched_tokens"),
        *[
            _class_score(F.col(side), F.max_by(f"{side}_prior", last), F.col("n"), found, matched).alias(f"{side}_score")
            for side in ("positive", "negative")
        ],
    )
    return scored.select(
        *doc_cols, "positive_score", "negative_score", "matched_tokens",
        predict(F.col("positive_score"), F.col("negative_score")).alias("prediction"),
    )


def score_under_models(tokenized: DataFrame, weights: DataFrame, group: str, groups: Sequence,
                       keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Every document scored by each of several models: one row per document and model.

    ``weights`` holds the models' rows, told apart by the column ``group``; ``groups`` lists
    its values, of which there may be as many as fit in one row.  The weights of a token under
    all models are packed into one row, so documents are tokenized, moved and joined once
    however many models there are.  A document of which a model knows no token has scores 0.
    """
    doc_cols = [*keys, *carry]
    kind = weights.schema[group].dataType
    entry = F.struct(group, *_WEIGHTS, F.lit(True).alias("found"))
    packed = materialize(weights.groupBy("token").agg(F.collect_list(entry).alias("models")))
    size = packed.agg(F.coalesce(F.sum(F.size("models")), F.lit(0))).first()[0]
    # One entry without a token stands for the document itself and meets every model.
    tokens = F.concat(F.coalesce("tokens", F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    occ = tokenized.select(*doc_cols, F.posexplode(tokens).alias("pos", "token"))
    no_weights = [F.lit(None).cast("double").alias(c) for c in _WEIGHTS]
    every = F.array(*[F.struct(F.lit(g).cast(kind).alias(group), *no_weights, F.lit(False).alias("found")) for g in groups])
    rows = match_occurrences(occ, doc_cols, packed, ["token"], size)
    models = F.when(F.col("token").isNull(), every).otherwise(F.col("models"))
    rows = rows.select(*doc_cols, "n", "last_pos", F.inline(models))
    return score_matches(rows, [*doc_cols, group])


def predict(positive_score: Column, negative_score: Column) -> Column:
    """``POS`` when the positive score is at least the negative one, else ``NEG``."""
    return F.when(positive_score >= negative_score, F.lit(POSITIVE_LABEL)).otherwise(F.lit(NEGATIVE_LABEL))


def lookup_token_weights(tokenized: DataFrame, model: Model, keys: Sequence[str],
                         tokens_col: str = "tokens") -> DataFrame:
    """One row per token occurrence with the model row's weights (NULL when unknown).

    Documents without tokens keep one row with ``pos`` NULL.
    """
    keys = list(keys)
    occ = tokenized.select(*keys, F.posexplode_outer(F.col(tokens_col)).alias("pos", "token"))
    weights = model.weights.select("token", "positive", "negative", "positive_prior", "negative_prior",
                                   F.lit(True).alias("found"))
    if model.rows <= broadcast_model_rows(tokenized.sparkSession):
        weights = F.broadcast(weights)
    joined = occ.join(weights, "token", "left")
    return joined.select(
        *keys, "pos", "token", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "positive", "negative", "positive_prior", "negative_prior",
    )


def accuracy_columns(label: Column, prediction: Column) -> list[Column]:
    """Aggregates ``total, correct, accuracy`` (0.0 when there are no rows)."""
    total = F.count(F.lit(1))
    correct = F.count_if(label == prediction)
    return [
        total.cast("long").alias("total"),
        correct.cast("long").alias("correct"),
        F.coalesce(F.try_divide(correct.cast("double"), total.cast("double")), F.lit(0.0)).alias("accuracy"),
    ]


def evaluate_accuracy(predictions: DataFrame, group_cols: Sequence[str] = (),
                      label_col: str = "label") -> DataFrame:
    """Share of documents whose raw label equals the prediction, per group."""
    grouped = predictions.groupBy(*group_cols) if group_cols else predictions
    return grouped.agg(*accuracy_columns(F.col(label_col), F.col("prediction")))
