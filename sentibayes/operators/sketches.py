"""Approximate size of the training corpus' vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_vocabulary_size(tokenized: DataFrame, rsd: float = 0.02, buckets: int = 64,
                           tokens_col: str = "tokens") -> DataFrame:
    """Estimated number of distinct tokens, one row ``vocab_estimate``.

    Tokens are split by a Murmur3 hash into ``buckets`` disjoint groups and each group
    gets its own HyperLogLog++ sketch (Spark's sketch hashes with xxhash64, so the
    bucket does not bias the registers).  Distinct counts of disjoint groups add up,
    and the groups' independent errors partly cancel: the relative standard error of
    the sum is about ``rsd / sqrt(buckets)`` (0.25% by default), and a group with few
    distinct tokens is estimated almost exactly.  Small sketches also update faster
    than one large one.  Only the per-task sketches are shuffled, never the tokens;
    repeated tokens and copies of a line do not change a distinct count.
    """
    tokens = tokenized.select(F.explode_outer(F.col(tokens_col)).alias("token")).filter(F.col("token").isNotNull())
    per_bucket = tokens.groupBy(F.pmod(F.hash("token"), F.lit(buckets)).alias("bucket")).agg(
        F.approx_count_distinct("token", rsd).alias("n")
    )
    return per_bucket.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("vocab_estimate"))
