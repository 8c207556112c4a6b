"""Taking lines out of a trained model, and putting them back, without counting the others again.

A revision is a folder with everything that the next one needs: ``counts`` (``token;json`` lines),
``totals``, ``model`` and ``withdrawn``, the ids of the lines that are out.  Each revision is
written to a new folder from the one before it, so going back means using the older folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibayes.operators import model as nb
from sentibayes.operators.counting import count_corpus, merge_corpus_counts
from sentibayes.operators.tokens import tokenize_documents
from sentibayes.plans.corpus import TRAIN, labelled_lines
from sentibayes.plans.training import save_trained
from sentibayes.runtime import materialize, new_output_dir, require_new_folder
from sentibayes.sources.token_lines import read_token_counts


def save_revision(spark: SparkSession, corpus_counts: DataFrame, withdrawn: DataFrame, out: str) -> nb.TrainedModel:
    """Write counts, totals and the model they give, with the ids of the lines that are out."""
    trained = nb.train_from_counts(materialize(corpus_counts))
    withdrawn.select("line_id").write.parquet(f"{out}/withdrawn")
    save_trained(spark, trained, out)
    return trained


def load_revision(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The counts of a revision, with their row of document counts, and the withdrawn ids."""
    documents = spark.read.schema("positive_docs long, negative_docs long").json(f"{folder}/totals")
    documents = documents.select(
        F.lit(None).cast("string").alias("token"),
        F.col("positive_docs").alias("positive"),
        F.col("negative_docs").alias("negative"),
    )
    return read_token_counts(spark, f"{folder}/counts").unionByName(documents), spark.read.parquet(f"{folder}/withdrawn")


def withdraw_lines(spark: SparkSession, lines: DataFrame, revision: str, out: str) -> nb.TrainedModel:
    """Take ``lines`` (``line_id, text, label``) out of a revision and save the next one as ``out``.

    Only these lines are counted.  Lines that are out already stay out, so doing this again
    changes nothing.
    """
    require_new_folder(spark, out)
    counts, withdrawn = load_revision(spark, revision)
    new = materialize(lines.join(withdrawn, "line_id", "left_anti"))
    changed = merge_corpus_counts(counts, minus=count_corpus(tokenize_documents(new)))
    return save_revision(spark, changed, withdrawn.unionByName(new.select("line_id")), out)


def restore_lines(spark: SparkSession, lines: DataFrame, revision: str, out: str) -> nb.TrainedModel:
    """Put withdrawn ``lines`` back into a revision and save the next one as ``out``.

    Lines that aren't out are left alone.
    """
    require_new_folder(spark, out)
    counts, withdrawn = load_revision(spark, revision)
    back = materialize(lines.join(withdrawn, "line_id", "left_semi"))
    changed = merge_corpus_counts(counts, plus=count_corpus(tokenize_documents(back)))
    return save_revision(spark, changed, withdrawn.join(back, "line_id", "left_anti"), out)


def most_reviewed_title(lines: DataFrame) -> int | None:
    """The title with most lines, the smallest of several; None if no line has a title."""
    counts = lines.filter(F.col("title_id").isNotNull()).groupBy("title_id").count()
    row = counts.orderBy(F.desc("count"), "title_id").first()
    return row["title_id"] if row else None


def withdraw_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model without the reviews of the most reviewed title, as if that title had been withdrawn.

    Saves a revision of all training lines, takes the title's lines out of it, and returns the
    new model.  Without a title nothing is withdrawn.
    """
    out = out_dir or new_output_dir(spark, "withdraw_reviews")
    require_new_folder(spark, out)
    lines = labelled_lines(spark, tables_dir, TRAIN, ["title_id"])
    everything = count_corpus(tokenize_documents(lines))
    save_revision(spark, everything, lines.select("line_id").limit(0), f"{out}/all")
    title = most_reviewed_title(lines)
    withdrawn = lines.filter(F.col("title_id") == F.lit(title).cast("long")).select("line_id", "text", "label")
    return withdraw_lines(spark, withdrawn, f"{out}/all", f"{out}/without-title").weights
