"""Expressions for Naive Bayes weights: smoothed log-likelihoods, log priors, formatting.

Weights are rounded to six decimals half away from zero (Spark's ``round`` rounds
HALF_UP on the decimal value), and the rounded values are what scoring uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEG_INF = float("-inf")
_POS_INF = float("inf")


def _num(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def log_likelihood(count, class_tokens, vocab_size) -> Column:
    """``round(ln((n + 1) / (T + V)), 6)``: add-one smoothed log-likelihood."""
    n = _num(count).cast("double")
    denom = _num(class_tokens).cast("double") + _num(vocab_size).cast("double")
    return F.round(F.ln((n + F.lit(1.0)) / denom), 6)


def log_prior(class_docs, other_docs) -> Column:
    """``round(ln(D(c) / (D(c) + D(other))), 6)``, and ``-Infinity`` when ``D(c) = 0``."""
    d = _num(class_docs).cast("double")
    total = d + _num(other_docs).cast("double")
    return F.when(d == 0, F.lit(NEG_INF)).otherwise(F.round(F.ln(d / total), 6))


def is_finite(col: Column) -> Column:
    """True for numbers other than +/-Infinity and NaN."""
    return (col != F.lit(NEG_INF)) & (col != F.lit(_POS_INF)) & ~F.isnan(col)


def format_weight(col: Column) -> Column:
    """Six-decimal text of a weight, e.g. ``-0.693147``; ``-Infinity`` stays as is."""
    return F.format_string("%.6f", col.cast("double"))
