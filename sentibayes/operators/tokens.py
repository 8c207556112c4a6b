"""Tokens: normalization, tokenizing, occurrences and stop-word removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentibayes.functions.text import normalize_text, space_separators, split_spaced, trim_control


def normalize_review_text(docs: DataFrame, text_col: str = "text", out_col: str = "clean_text") -> DataFrame:
    """Add lower-cased text with every non-token, non-whitespace character blanked."""
    return docs.withColumn(out_col, normalize_text(F.col(text_col)))


def tokenize_documents(docs: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Add the ordered unigram list of each document (repeats kept).

    The split looks at the spaced text twice, so that text gets a projection of its own;
    within one projection its regular expression would run twice for each document.
    """
    spaced = docs.withColumn("__spaced", space_separators(F.col(text_col)))
    return spaced.withColumn(out_col, split_spaced(F.col("__spaced"))).drop("__spaced")


def token_occurrences(tokenized: DataFrame, keys: list[str], tokens_col: str = "tokens",
                      keep: list[str] | None = None, outer: bool = False) -> DataFrame:
    """One row per token occurrence: ``keys``, 0-based ``pos`` and ``token``.

    With ``outer=True`` a document without tokens keeps one row with ``pos`` and
    ``token`` NULL, so it is not lost in later joins.  Both forms explode with
    ``posexplode_outer``: a plain ``posexplode`` makes the optimizer add a
    ``size(tokens) > 0`` filter below it, which evaluates the tokenizer once more.
    """
    cols = [F.col(k) for k in keys] + [F.col(c) for c in (keep or [])]
    occ = tokenized.select(*cols, F.posexplode_outer(F.col(tokens_col)).alias("pos", "token"))
    return occ if outer else occ.filter(F.col("token").isNotNull())


def clean_stop_words(stop_word_lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per ``list_name`` and distinct cleaned ``word``.

    A word is the entry trimmed of characters up to U+0020 and lower-cased; entries
    that become empty are dropped.  Words are literal and compared to tokens exactly.
    """
    word = F.lower(trim_control(F.col(value_col)))
    return (
        stop_word_lines.select("list_name", word.alias("word"))
        .filter(F.col("word") != "")
        .dropDuplicates(["list_name", "word"])
    )


def remove_stop_words(occurrences: DataFrame, words: DataFrame, token_col: str = "token") -> DataFrame:
    """Drop occurrences whose token equals a stop word (a left anti join).

    Stop-word lists are small files, so the planner broadcasts them from their
    measured size; occurrences are filtered where they are produced, before counting.
    """
    stop = words.select(F.col("word").alias(token_col)).distinct()
    return occurrences.join(stop, token_col, "left_anti")
