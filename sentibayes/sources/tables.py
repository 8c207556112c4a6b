"""Readers for the project's Parquet tables.

Each reader returns a lazy scan, so filters and column selections applied later reach
the Parquet reader (``PushedFilters`` / ``ReadSchema``).  Tables that may hold exact
re-delivered copies of a row are de-duplicated on their key with ``distinct_by_key``,
which callers apply *after* filtering and projecting so the shuffle carries only the
rows and columns that are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibayes.runtime import stored_bytes

# Parquet bytes of a table for each of its partitions.
PARTITION_BYTES = 4_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str, key: str | None = None) -> DataFrame:
    """Lazy scan of one table; with ``key``, a scan of too few splits is spread by it."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread_by_key(df, key) if key else df


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a scan by ``key`` when it has fewer splits than the session has cores.

    A Parquet file that is one row group is one split, and tokenizing it would run as
    one task.  Large tables arrive in many splits and are left as they are.  The
    partitioning is by the table's key, so a later de-duplication on that key reuses it
    instead of adding an exchange of its own.  Filters and column pruning still reach
    the scan below the exchange.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    parts = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, key)


def distinct_by_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables whose rows with equal keys are exact copies.

    Spark plans this as a sort-based aggregate, because the kept columns are strings.  On rows
    that are already partitioned by the key (``partition_by_key``) it sorts once; otherwise it
    sorts before and after the shuffle.
    """
    cols = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(cols)


def partition_by_key(spark: SparkSession, tables_dir: str, name: str, key: str) -> DataFrame:
    """Scan of a table, hash-partitioned by the key on which its copies are dropped.

    Filters and column pruning reach the scan below the exchange.  A scan of few splits gets a
    fixed number of partitions, so that small tables are still tokenized in parallel.  A large
    table gets more of them the larger it is: a task holds a row for each word of its
    partition, so its memory would grow with the table otherwise.
    """
    df = read_table(spark, tables_dir, name)
    parts = -(-stored_bytes(spark, f"{tables_dir.rstrip('/')}/{name}.parquet") // PARTITION_BYTES)
    if parts > spark.sparkContext.defaultParallelism:
        return df.repartition(parts, key)
    spread = spread_by_key(df, key)
    return df.repartition(key) if spread is df else spread


def read_review_lines(spark: SparkSession, tables_dir: str, corpus: str | None = None) -> DataFrame:
    """Raw corpus lines; optionally only one corpus (``train`` or ``validation``)."""
    df = partition_by_key(spark, tables_dir, "review_lines", "line_id")
    if corpus is not None:
        df = df.filter(F.col("corpus") == corpus)
    return df


def read_incoming_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_by_key(spark, tables_dir, "incoming_reviews", "review_id")


def read_stop_word_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_word_lines")


def read_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_lines")


def read_count_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_runs")


def read_model_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_lines")


def read_documents_with_labels(spark: SparkSession, tables_dir: str, *label_columns: str) -> DataFrame:
    """Shared documents joined to some of their 0/1 labels, as labelled training input.

    Returns ``doc_id, text`` and each label, ``POS`` when its flag is 1, else ``NEG``.
    Documents with NULL text are kept as documents without tokens.
    The document table can arrive as a few large row groups, so its scan is spread by
    ``doc_id``; the join to the labels then reuses that partitioning (or broadcasts the
    labels when the planner measures them small) and tokenizing runs in parallel.
    """
    docs = read_table(spark, tables_dir, "documents", key="doc_id").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", *label_columns)
    joined = docs.join(labels, "doc_id", "inner")
    return joined.select(
        "doc_id",
        # A blank has no tokens, while an empty text has the empty one.
        F.coalesce("text", F.lit(" ")).alias("text"),
        *[F.when(F.col(c) == 1, F.lit("POS")).otherwise(F.lit("NEG")).alias(c) for c in label_columns],
    )
