"""Counting: per-token class counts, document counts and the corpus totals.

Training needs five corpus totals: documents per class ``D(c)``, token occurrences
per class ``T(c)`` and the vocabulary size ``V``.  ``count_corpus`` produces counts
and document counts in **one** aggregation: every document adds one extra row keyed
by a NULL token that carries its class flags, so the aggregate's NULL-token row holds
``D(POS)`` and ``D(NEG)`` (real tokens are never NULL).  The corpus is scanned,
de-duplicated and tokenized once; partial aggregation merges frequent tokens (and the
document row) inside each task before the shuffle, so hot tokens do not skew it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentibayes.operators.parsing import POSITIVE_LABEL
from sentibayes.operators.tokens import remove_stop_words


def _class_flags(label_col: str) -> tuple[Column, Column]:
    is_pos = F.col(label_col) == F.lit(POSITIVE_LABEL)
    return F.when(is_pos, 1).otherwise(0).cast("long"), F.when(is_pos, 0).otherwise(1).cast("long")


def count_corpus(tokenized: DataFrame, group_cols: Sequence[str] = (), label_col: str = "label",
                 tokens_col: str = "tokens", stop_words: DataFrame | None = None) -> DataFrame:
    """Token class counts plus a NULL-token row of document counts, per group.

    Returns ``group_cols..., token, positive, negative``.  For real tokens the
    columns are occurrence counts ``n(w, c)``; the row with ``token`` NULL holds the
    document counts ``D(c)`` (documents with no tokens included).  ``stop_words``
    (a ``word`` column) drops matching occurrences before counting; the document row
    has a NULL token and is never dropped.
    """
    pos, neg = _class_flags(label_col)
    entries = F.concat(F.col(tokens_col), F.array(F.lit(None).cast("string")))
    exploded = tokenized.select(
        *[F.col(g) for g in group_cols], pos.alias("p"), neg.alias("n"), F.explode_outer(entries).alias("token")
    )
    if stop_words is not None:
        exploded = remove_stop_words(exploded, stop_words)
    return exploded.groupBy(*group_cols, "token").agg(
        F.sum("p").alias("positive"), F.sum("n").alias("negative")
    )


def merge_corpus_counts(counts: DataFrame, plus: DataFrame | None = None, minus: DataFrame | None = None) -> DataFrame:
    """``count_corpus`` output with the documents behind ``plus`` added and those behind ``minus`` taken off.

    Tokens that no document has any more are dropped; the row of document counts stays.
    """
    if plus is not None:
        counts = counts.unionByName(plus)
    if minus is not None:
        counts = counts.unionByName(minus.select("token", (-F.col("positive")).alias("positive"), (-F.col("negative")).alias("negative")))
    merged = counts.groupBy("token").agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    return merged.filter(F.col("token").isNull() | (F.col("positive") + F.col("negative") > 0))


def class_document_counts(docs: DataFrame, label_col: str = "label") -> DataFrame:
    """One row ``positive_docs, negative_docs``; documents without tokens count too."""
    is_pos = F.col(label_col) == F.lit(POSITIVE_LABEL)
    return docs.agg(
        F.count_if(is_pos).cast("long").alias("positive_docs"),
        F.count_if(~is_pos).cast("long").alias("negative_docs"),
    )


def class_token_totals(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``T(c)``: one row (per group) of summed token counts, 0 when there are none."""
    grouped = counts.groupBy(*group_cols) if group_cols else counts
    return grouped.agg(
        F.coalesce(F.sum("positive"), F.lit(0)).cast("long").alias("positive_tokens"),
        F.coalesce(F.sum("negative"), F.lit(0)).cast("long").alias("negative_tokens"),
    )


def vocabulary_size(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``V``: exact number of distinct tokens (one count row per token)."""
    grouped = counts.groupBy(*group_cols) if group_cols else counts
    return grouped.agg(F.count(F.lit(1)).cast("long").alias("vocab_size"))


def totals_from_corpus_counts(corpus_counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The five corpus totals per group from the output of ``count_corpus``."""
    is_doc = F.col("token").isNull()
    grouped = corpus_counts.groupBy(*group_cols) if group_cols else corpus_counts
    return grouped.agg(
        F.coalesce(F.sum(F.when(is_doc, F.col("positive"))), F.lit(0)).cast("long").alias("positive_docs"),
        F.coalesce(F.sum(F.when(is_doc, F.col("negative"))), F.lit(0)).cast("long").alias("negative_docs"),
        F.coalesce(F.sum(F.when(~is_doc, F.col("positive"))), F.lit(0)).cast("long").alias("positive_tokens"),
        F.coalesce(F.sum(F.when(~is_doc, F.col("negative"))), F.lit(0)).cast("long").alias("negative_tokens"),
        F.count_if(~is_doc).cast("long").alias("vocab_size"),
    )


@dataclass(frozen=True)
class CorpusTotals:
    """The five corpus-wide numbers the model step needs."""

    positive_docs: int
    negative_docs: int
    positive_tokens: int
    negative_tokens: int
    vocab_size: int

    @classmethod
    def from_row(cls, row) -> "CorpusTotals":
        return cls(*(int(row[f] or 0) for f in cls.__dataclass_fields__))

    @property
    def documents(self) -> int:
        return self.positive_docs + self.negative_docs
