"""Model estimation: log priors, smoothed log-likelihoods and the training pipeline.

For class ``c``, token ``w``: ``L(w,c) = round(ln((n(w,c)+1) / (T(c)+V)), 6)`` and
``P(c) = round(ln(D(c) / (D(POS)+D(NEG))), 6)`` (``-Infinity`` for an empty class).
The corpus totals are five numbers; they are brought to the driver as one row and
enter the weight expressions as literals, so the model is a plain projection of the
token counts (no join with a totals table).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentibayes.functions.weights import log_likelihood, log_prior
from sentibayes.operators.counting import CorpusTotals, count_corpus, totals_from_corpus_counts
from sentibayes.operators.tokens import tokenize_documents
from sentibayes.runtime import materialize

MODEL_COLUMNS = ["token", "positive", "negative", "positive_prior", "negative_prior"]


@dataclass
class TrainedModel:
    """A trained model: weights, the token counts behind them and the corpus totals."""

    weights: DataFrame
    counts: DataFrame
    totals: CorpusTotals

    @property
    def rows(self) -> int:
        return self.totals.vocab_size


def class_log_priors(totals: CorpusTotals):
    """``(P(POS), P(NEG))`` as Python floats, rounded like the model stores them."""
    import math

    def prior(d: int, other: int) -> float:
        if d == 0:
            return float("-inf")
        return _round6(math.log(d / (d + other)))

    return prior(totals.positive_docs, totals.negative_docs), prior(totals.negative_docs, totals.positive_docs)


def _round6(x: float) -> float:
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


def token_log_likelihoods(counts: DataFrame, totals: CorpusTotals) -> DataFrame:
    """``token, positive, negative``: add-one smoothed log-likelihoods of every token."""
    return counts.select(
        "token",
        log_likelihood(F.col("positive"), totals.positive_tokens, totals.vocab_size).alias("positive"),
        log_likelihood(F.col("negative"), totals.negative_tokens, totals.vocab_size).alias("negative"),
    )


def build_model(counts: DataFrame, totals: CorpusTotals) -> DataFrame:
    """Model rows ``token, positive, negative, positive_prior, negative_prior``."""
    pos_prior, neg_prior = class_log_priors(totals)
    return token_log_likelihoods(counts, totals).select(
        "*",
        F.lit(pos_prior).cast("double").alias("positive_prior"),
        F.lit(neg_prior).cast("double").alias("negative_prior"),
    )


def build_grouped_model(counts: DataFrame, totals: DataFrame, group_cols: Sequence[str],
                        broadcast_totals: bool = True) -> DataFrame:
    """Models of several corpora at once, one per value of ``group_cols``.

    ``totals`` holds one row of the five totals per group; it is joined on the group
    key.  Pass ``broadcast_totals`` only when the number of groups has a fixed bound.
    """
    t = F.broadcast(totals) if broadcast_totals else totals
    joined = counts.join(t, list(group_cols), "inner")
    return joined.select(
        *group_cols,
        "token",
        log_likelihood(F.col("positive"), F.col("positive_tokens"), F.col("vocab_size")).alias("positive"),
        log_likelihood(F.col("negative"), F.col("negative_tokens"), F.col("vocab_size")).alias("negative"),
        log_prior(F.col("positive_docs"), F.col("negative_docs")).alias("positive_prior"),
        log_prior(F.col("negative_docs"), F.col("positive_docs")).alias("negative_prior"),
    )


def train_from_counts(corpus_counts: DataFrame) -> TrainedModel:
    """Model from materialized ``count_corpus`` output (token rows plus the document row)."""
    totals = CorpusTotals.from_row(totals_from_corpus_counts(corpus_counts).first())
    counts = corpus_counts.filter(F.col("token").isNotNull())
    return TrainedModel(weights=build_model(counts, totals), counts=counts, totals=totals)


def train(docs: DataFrame, stop_words: DataFrame | None = None, text_col: str = "text",
          label_col: str = "label") -> TrainedModel:
    """Train the two-class unigram Naive Bayes model from labelled documents.

    ``docs`` holds one row per document with its raw ``text`` and ``label`` (``POS``
    is positive, anything else negative).  ``stop_words`` (a ``word`` column) removes
    tokens before counting; document counts are unaffected.  Counts are computed in
    one pass and checkpointed, so totals and weights do not re-read the corpus.
    """
    tokenized = tokenize_documents(docs.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")))
    corpus_counts = count_corpus(tokenized, stop_words=stop_words)
    return train_from_counts(materialize(corpus_counts))
