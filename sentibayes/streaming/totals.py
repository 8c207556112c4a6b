"""Tables that a stream keeps current from one micro-batch to the next.

Each batch writes its own folder ``batch=<id>``, and writes it again if it is repeated after
a failure.  A folder is removed once neither a repeated batch nor a reader needs it, but only
by the run that wrote it: the last few folders of earlier runs stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sentibayes.runtime import names_in, path_exists, remove_folder

# Batches after which changes are merged into one table again.
MERGE_EVERY = 20


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write a batch's rows to its own folder; a repeated batch writes them again."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows written so far into a per-batch table (empty before the first batch)."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_dir)


def batch_ids(spark: SparkSession, table_dir: str) -> list[int]:
    """The batches that have a folder in a per-batch table, in order."""
    return sorted(int(name.removeprefix("batch=")) for name in names_in(spark, table_dir) if name.startswith("batch="))


def latest_snapshot(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of the latest batch (none before the first)."""
    written = batch_ids(spark, table_dir)
    if not written:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/batch={written[-1]}")


class Snapshots:
    """A small table that every batch writes as a whole."""

    def __init__(self, spark: SparkSession, table_dir: str, schema: str):
        self.spark, self.table_dir, self.schema = spark, table_dir, schema
        self._own: list[int] = []

    def before(self, batch_id: int) -> DataFrame:
        """The table as the batch before left it (no rows before the first batch)."""
        path = f"{self.table_dir}/batch={batch_id - 1}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the table as of this batch; only the one before it is kept beside it."""
        self.write_beside(df, batch_id)
        self.remove_before(batch_id - 1)

    def write_beside(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows and keep those of all batches before."""
        write_batch(df, self.table_dir, batch_id)
        self._own.append(batch_id)

    def remove_before(self, batch_id: int) -> None:
        """Remove the folders that this run wrote for earlier batches."""
        for old in self._own:
            if old < batch_id:
                remove_folder(self.spark, f"{self.table_dir}/batch={old}")
        self._own = [b for b in self._own if b >= batch_id]


class RunningTotals:
    """A large table of which each batch changes a part.

    A batch writes only its changes to ``changes``; every ``merge_every`` batches these are
    merged into one table in ``merged``.  ``combine`` turns rows of several batches, told apart
    by their ``batch``, into the totals; it must give the same for rows that it combined before.
    """

    def __init__(self, spark: SparkSession, table_dir: str, schema: str,
                 combine: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY):
        self.spark, self.schema, self.combine, self.merge_every = spark, schema, combine, merge_every
        self.changes = Snapshots(spark, f"{table_dir}/changes", schema)
        self.merged = Snapshots(spark, f"{table_dir}/merged", schema)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Add what a batch changes; a repeated batch replaces what it wrote before."""
        self.changes.write_beside(changes, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            # A repeated batch must not build on its own result.
            base = self._merged_until(batch_id - 1)
            self.merged.write_beside(self._totals(base, batch_id), batch_id)
            self.merged.remove_before(base)
            self.changes.remove_before(base + 1)

    def current(self, batch_id: int | None = None) -> DataFrame:
        """The totals as this batch, or the latest, left them."""
        if batch_id is None:
            batch_id = max(batch_ids(self.spark, self.changes.table_dir), default=-1)
        return self._totals(self._merged_until(batch_id), batch_id)

    def _merged_until(self, batch_id: int) -> int:
        return max((b for b in batch_ids(self.spark, self.merged.table_dir) if b <= batch_id), default=-1)

    def _totals(self, base: int, batch_id: int) -> DataFrame:
        since = [b for b in batch_ids(self.spark, self.changes.table_dir) if base < b <= batch_id]
        rows = self._read(self.merged.table_dir, [base] if base >= 0 else [])
        return self.combine(rows.unionByName(self._read(self.changes.table_dir, since)))

    def _read(self, table_dir: str, batches: list[int]) -> DataFrame:
        schema = f"{self.schema}, batch int"
        if not batches:
            return self.spark.createDataFrame([], schema)
        paths = [f"{table_dir}/batch={b}" for b in batches]
        return self.spark.read.schema(schema).option("basePath", table_dir).parquet(*paths)
