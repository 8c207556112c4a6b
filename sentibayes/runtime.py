"""Session-level helpers: where materialized intermediates and job outputs go.

Lineage is cut with ``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is unset and Spark runs in local
mode (tests, notebooks) does the library pick a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark setting naming the root folder for job outputs; defaults to the checkpoint folder.
OUTPUT_DIR_CONF = "sentibayes.output.dir"
# Largest model (in tokens) that is broadcast to score documents; beyond it the
# scoring join shuffles on the token instead.
BROADCAST_MODEL_ROWS_CONF = "sentibayes.broadcast.modelRows"
DEFAULT_BROADCAST_MODEL_ROWS = 1_000_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="sentibayes-checkpoint-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``sentibayes.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/sentibayes-output"


def new_output_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{output_root(spark).rstrip('/')}/{job_name}/{uuid.uuid4().hex}"


def broadcast_model_rows(spark: SparkSession) -> int:
    value = spark.conf.get(BROADCAST_MODEL_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_MODEL_ROWS


def _located(spark: SparkSession, path: str):
    """A path and its file system (local, HDFS, object store)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    fs, hpath = _located(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    fs, hpath = _located(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with its files.  Callers pass only folders that they wrote in the same run."""
    fs, hpath = _located(spark, path)
    fs.delete(hpath, True)


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Refuse to write into a folder that already exists, like a Hadoop output committer."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


__all__ = [
    "BROADCAST_MODEL_ROWS_CONF",
    "OUTPUT_DIR_CONF",
    "broadcast_model_rows",
    "checkpoint_dir",
    "materialize",
    "names_in",
    "new_output_dir",
    "output_root",
    "path_exists",
    "remove_folder",
    "require_new_folder",
    "stored_bytes",
]
