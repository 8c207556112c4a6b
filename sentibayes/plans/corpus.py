"""Queries over the labelled corpus table ``review_lines``: parsing, tokens, counts, totals.

Every query filters and projects before it de-duplicates on ``line_id``, so the
de-duplicating shuffle carries only the corpus, rows and columns it needs; the
corpus filter reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibayes.functions.text import clean_line
from sentibayes.functions.weights import log_prior
from sentibayes.operators import counting
from sentibayes.operators import model as nb
from sentibayes.operators.counting import count_corpus, totals_from_corpus_counts
from sentibayes.operators.parsing import POSITIVE_LABEL, with_parsed_fields
from sentibayes.operators.tokens import clean_stop_words, remove_stop_words, tokenize_documents
from sentibayes.operators.tokens import normalize_review_text as with_clean_text
from sentibayes.operators.tokens import token_occurrences as token_occurrences_of
from sentibayes.runtime import materialize
from sentibayes.sources.tables import distinct_by_key, read_review_lines, read_stop_word_lines, read_table

TRAIN = "train"
VALIDATION = "validation"


def labelled_lines(spark: SparkSession, tables_dir: str, corpus: str | None = None,
                   extra: Sequence[str] = ()) -> DataFrame:
    """Valid corpus lines, one per ``line_id``: ``line_id, extra..., text, label``."""
    parsed = with_parsed_fields(read_review_lines(spark, tables_dir, corpus))
    valid = parsed.filter(F.col("valid")).select("line_id", *extra, "text", "label")
    return distinct_by_key(valid, "line_id")


def quarantined_lines(spark: SparkSession, tables_dir: str, corpus: str | None = None) -> DataFrame:
    """Invalid corpus lines, one per ``line_id``, with the reason.

    Validity depends only on the value, and copies share it, so invalid rows are
    selected before the de-duplicating shuffle, which then moves only those rows.
    """
    parsed = with_parsed_fields(read_review_lines(spark, tables_dir, corpus))
    bad = parsed.filter(~F.col("valid")).select("line_id", "corpus", "shard", "line_no", "reason", "value")
    return distinct_by_key(bad, "line_id")


def tokenized_lines(spark: SparkSession, tables_dir: str, corpus: str | None = None,
                    extra: Sequence[str] = ()) -> DataFrame:
    """Valid lines with their ``tokens`` list."""
    return tokenize_documents(labelled_lines(spark, tables_dir, corpus, extra))


def training_counts(spark: SparkSession, tables_dir: str, stop_words: DataFrame | None = None) -> DataFrame:
    """Checkpointed ``count_corpus`` output of the training corpus (token rows + document row)."""
    counts = count_corpus(tokenized_lines(spark, tables_dir, TRAIN), stop_words=stop_words)
    return materialize(counts)


def stop_words(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    """Cleaned words of one stop-word list."""
    return clean_stop_words(read_stop_word_lines(spark, tables_dir)).filter(F.col("list_name") == list_name)


# ---------------------------------------------------------------- parsing and tokens


def parse_labeled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid corpus lines of both corpora split into review text and raw label."""
    return labelled_lines(spark, tables_dir, None, ["corpus", "shard", "line_no"])


def invalid_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus line that cannot be parsed, with reason ``null``, ``blank`` or ``no_label``."""
    return quarantined_lines(spark, tables_dir)


def binarize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class flags of each valid line; the raw label is kept unchanged."""
    is_pos = F.col("label") == F.lit(POSITIVE_LABEL)
    return labelled_lines(spark, tables_dir).select(
        "line_id", "label",
        F.when(is_pos, 1).otherwise(0).alias("positive"),
        F.when(is_pos, 0).otherwise(1).alias("negative"),
    )


def normalize_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased review text with every character that cannot be in a token blanked."""
    return with_clean_text(labelled_lines(spark, tables_dir)).select("line_id", "clean_text")


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered unigram list of each valid review."""
    return tokenized_lines(spark, tables_dir).select("line_id", "tokens")


def _training_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    is_pos = F.col("label") == F.lit(POSITIVE_LABEL)
    flagged = tokenized_lines(spark, tables_dir, TRAIN).select(
        "line_id",
        "tokens",
        F.when(is_pos, 1).otherwise(0).cast("long").alias("positive"),
        F.when(is_pos, 0).otherwise(1).cast("long").alias("negative"),
    )
    return token_occurrences_of(flagged, ["line_id"], keep=["positive", "negative"]).select(
        "line_id", "pos", "token", "positive", "negative"
    )


def token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence of each training line, with its class flags."""
    return _training_occurrences(spark, tables_dir)


def remove_stop_word_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training token occurrences without those on the ``extended`` stop-word list."""
    words = stop_words(spark, tables_dir, "extended")
    return remove_stop_words(_training_occurrences(spark, tables_dir), words).select(
        "line_id", "pos", "token", "positive", "negative"
    )


# ---------------------------------------------------------------- counts and totals


def _training_corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_corpus(tokenized_lines(spark, tables_dir, TRAIN))


def token_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token in positive and in negative training lines."""
    return _training_corpus_counts(spark, tables_dir).filter(F.col("token").isNotNull())


def class_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training documents per class, documents without tokens included."""
    return counting.class_document_counts(labelled_lines(spark, tables_dir, TRAIN))


def class_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences per class in the training corpus."""
    return counting.class_token_totals(token_class_counts(spark, tables_dir))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct training tokens, the empty token included."""
    return counting.vocabulary_size(token_class_counts(spark, tables_dir))


def class_log_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsmoothed log prior of each class; no row when there is no valid training line."""
    counts = class_document_counts(spark, tables_dir)
    return counts.filter((F.col("positive_docs") + F.col("negative_docs")) > 0).select(
        log_prior(F.col("positive_docs"), F.col("negative_docs")).alias("positive_prior"),
        log_prior(F.col("negative_docs"), F.col("positive_docs")).alias("negative_prior"),
    )


def token_log_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add-one smoothed log-likelihood of every training token under each class."""
    trained = nb.train_from_counts(training_counts(spark, tables_dir))
    return nb.token_log_likelihoods(trained.counts, trained.totals)


def corpus_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five corpus totals and the invalid line count of each corpus split."""
    tokenized = tokenized_lines(spark, tables_dir, None, ["corpus"])
    totals = totals_from_corpus_counts(count_corpus(tokenized, group_cols=["corpus"]), ["corpus"])
    invalid = quarantined_lines(spark, tables_dir).groupBy("corpus").agg(
        F.count(F.lit(1)).cast("long").alias("invalid_lines")
    )
    return totals.join(invalid, "corpus", "full_outer").select(
        "corpus",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
            "positive_docs", "negative_docs", "positive_tokens", "negative_tokens", "vocab_size", "invalid_lines")],
    )


# ---------------------------------------------------------------- reports


def label_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per corpus and raw label, and the class each label trains as."""
    parsed = with_parsed_fields(read_review_lines(spark, tables_dir)).select(
        "line_id", "corpus", "label", "valid"
    )
    once = distinct_by_key(parsed, "line_id")
    return once.groupBy("corpus", "label").agg(
        F.when(F.first("valid"), F.when(F.col("label") == POSITIVE_LABEL, "POS").otherwise("NEG")).alias("trains_as"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


def repeated_review_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines held by two or more distinct line ids (training counts each).

    A line's corpora are gathered as a set, which holds a few names: a distinct count would move
    every text a second time.
    """
    parsed = with_parsed_fields(read_review_lines(spark, tables_dir))
    valid = parsed.filter(F.col("valid")).select("line_id", "corpus", clean_line(F.col("value")).alias("clean_line"))
    once = distinct_by_key(valid, "line_id")
    return (
        once.groupBy("clean_line")
        .agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.size(F.collect_set("corpus")).cast("long").alias("corpora"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(F.col("lines") >= 2)
    )


def load_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean word set per stop-word list."""
    return clean_stop_words(read_stop_word_lines(spark, tables_dir))


def stop_word_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of training token occurrences each stop-word list would remove.

    Occurrences are first counted per token (partial aggregation absorbs frequent
    tokens), then matched with the lists' words; nothing per occurrence is joined.
    """
    corpus_counts = training_counts(spark, tables_dir)
    totals = counting.CorpusTotals.from_row(totals_from_corpus_counts(corpus_counts).first())
    occurrences = totals.positive_tokens + totals.negative_tokens
    counts = corpus_counts.filter(F.col("token").isNotNull()).select(
        "token", (F.col("positive") + F.col("negative")).alias("n")
    )
    words = load_stop_words(spark, tables_dir)
    lists = words.select("list_name").distinct()
    matched = words.join(counts, words["word"] == counts["token"], "inner").groupBy("list_name").agg(
        F.sum("n").cast("long").alias("removed"), F.count(F.lit(1)).cast("long").alias("matched_words")
    )
    removed = F.coalesce(F.col("removed"), F.lit(0)).cast("long")
    return lists.join(matched, "list_name", "left").select(
        "list_name",
        F.lit(occurrences).cast("long").alias("occurrences"),
        removed.alias("removed"),
        (removed / F.lit(occurrences) if occurrences > 0 else F.lit(None).cast("double")).alias("removed_share"),
        F.coalesce(F.col("matched_words"), F.lit(0)).cast("long").alias("matched_words"),
    )


# ---------------------------------------------------------------- approximate summaries


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct training tokens (bucketed HyperLogLog++, about 0.25% error).

    A distinct-count sketch ignores copies of a line, so this reads the corpus without
    the de-duplicating shuffle: one pass with map-side sketches merged at the end.
    """
    from sentibayes.operators.sketches import approx_vocabulary_size as estimate

    lines = read_table(spark, tables_dir, "review_lines", key="line_id").filter(F.col("corpus") == TRAIN)
    parsed = with_parsed_fields(lines).filter(F.col("valid"))
    return estimate(tokenize_documents(parsed.select("text")))


def approx_frequent_tokens(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``min_share`` of training token occurrences, with shares.

    Shares come from the one-pass training counts, so they are exact.
    """
    corpus_counts = training_counts(spark, tables_dir)
    totals = counting.CorpusTotals.from_row(totals_from_corpus_counts(corpus_counts).first())
    occurrences = totals.positive_tokens + totals.negative_tokens
    counts = corpus_counts.filter(F.col("token").isNotNull())
    if occurrences == 0:
        return counts.select("token", F.lit(0.0).alias("est_share")).limit(0)
    share = (F.col("positive") + F.col("negative")) / F.lit(occurrences)
    return counts.select("token", share.alias("est_share")).filter(F.col("est_share") >= F.lit(min_share))
