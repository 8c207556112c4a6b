"""Text-file sources: corpus files of ``<review>@@@@<label>`` lines and stop-word files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Scan corpus text files, one document per line.

    Returns ``line_id, shard, value``; ``line_id`` is assigned before any shuffle, so
    each physical line keeps one identity (identical lines stay separate documents).
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("shard"),
        F.col("value"),
    )


def read_stopwords(spark: SparkSession, path: str, list_name: str = "stopwords") -> DataFrame:
    """Scan stop-word files, one entry per line, as ``list_name, value`` rows."""
    return spark.read.text(path).select(F.lit(list_name).alias("list_name"), F.col("value"))
