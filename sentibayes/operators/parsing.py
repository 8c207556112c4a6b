"""Corpus line parsing: split ``<review>@@@@<label>`` lines and set invalid ones aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentibayes.functions.text import clean_line, split_label

POSITIVE_LABEL = "POS"
NEGATIVE_LABEL = "NEG"


def with_parsed_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``text``, ``label``, ``valid`` and ``reason`` to raw corpus lines.

    The value is trimmed of characters up to U+0020, CR and LF are deleted, and the
    result is split at ``@@@@``.  Text is field 1 and the label field 2, exactly as
    written (``a@@@@b@@@@POS`` has label ``b``; ``x@@@@ POS`` has `` POS``).
    ``reason`` is NULL for a valid line, else ``null``, ``blank`` or ``no_label``.
    """
    value = F.col(value_col)
    cleaned = clean_line(value)
    text, label, has_label = split_label(cleaned)
    valid = value.isNotNull() & has_label
    return lines.select(
        "*",
        F.when(valid, text).alias("text"),
        F.when(valid, label).alias("label"),
        valid.alias("valid"),
        F.when(value.isNull(), F.lit("null"))
        .when(cleaned == "", F.lit("blank"))
        .when(~valid, F.lit("no_label"))
        .alias("reason"),
    )


def parse_labeled_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Valid lines only, with ``text`` and ``label`` added."""
    return with_parsed_fields(lines, value_col).filter(F.col("valid")).drop("valid", "reason")


def invalid_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that cannot be parsed into text and label, with their ``reason``."""
    return (
        with_parsed_fields(lines, value_col)
        .filter(~F.col("valid"))
        .drop("valid", "text", "label")
    )


def binarize_labels(docs: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``positive``/``negative`` flags: exactly ``POS`` is positive, anything else negative.

    The raw label is left unchanged, because evaluation compares it with predictions.
    """
    is_pos = F.col(label_col) == F.lit(POSITIVE_LABEL)
    return docs.withColumn("positive", F.when(is_pos, 1).otherwise(0)).withColumn(
        "negative", F.when(is_pos, 0).otherwise(1)
    )
