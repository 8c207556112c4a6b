"""Jobs over folders of text files: train, evaluate, classify, and write such folders.

Corpus files hold one ``<review>@@@@<label>`` line per document, stop-word files one word per
line, and model files the ``token;json`` lines that training writes.  A line ends at LF, CR or CRLF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibayes.functions.text import LABEL_SEPARATOR
from sentibayes.operators import model as nb
from sentibayes.operators.counting import count_corpus
from sentibayes.operators.parsing import with_parsed_fields
from sentibayes.operators.scoring import Model, evaluate_accuracy, score_documents
from sentibayes.operators.tokens import clean_stop_words, tokenize_documents
from sentibayes.plans.documents import HOLDOUT_MODULUS
from sentibayes.plans.training import save_trained
from sentibayes.runtime import materialize, new_output_dir, require_new_folder
from sentibayes.sources.tables import read_table
from sentibayes.sources.text_files import read_corpus, read_stopwords
from sentibayes.sources.token_lines import read_latest_weights


def _valid_lines(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Tokenized valid lines; the others go to ``{out_dir}/quarantine`` with file and reason."""
    require_new_folder(spark, out_dir)
    parsed = with_parsed_fields(read_corpus(spark, path))
    invalid = parsed.filter(~F.col("valid")).select(F.col("shard").alias("file"), "reason", "value")
    invalid.write.parquet(f"{out_dir}/quarantine")
    return tokenize_documents(parsed.filter(F.col("valid")).select("line_id", "text", "label"))


def train_on_files(spark: SparkSession, corpus_path: str, out_dir: str,
                   stop_words_path: str | None = None) -> DataFrame:
    """Train on corpus files, without the words of the stop-word files if there are any.

    Saves quarantine, counts, totals and model under ``out_dir``, which must not exist, and
    returns the model.  Repeated lines count each time.
    """
    lines = _valid_lines(spark, corpus_path, out_dir)
    words = clean_stop_words(read_stopwords(spark, stop_words_path)) if stop_words_path else None
    trained = nb.train_from_counts(materialize(count_corpus(lines, stop_words=words)))
    save_trained(spark, trained, out_dir)
    return trained.weights


def evaluate_on_files(spark: SparkSession, validation_path: str, model_path: str, out_dir: str) -> DataFrame:
    """Accuracy of a saved model folder on validation files: ``total, correct, accuracy``."""
    lines = _valid_lines(spark, validation_path, out_dir)
    model = Model.of(read_latest_weights(spark, model_path))
    return evaluate_accuracy(score_documents(lines, model, ["line_id"], carry=["label"]))


def classify_lines(spark: SparkSession, sentences_path: str, model_path: str) -> DataFrame:
    """Both class scores and the prediction of every line of free text, blank lines included."""
    lines = read_corpus(spark, sentences_path).select("line_id", F.col("value").alias("sentence"))
    model = Model.of(read_latest_weights(spark, model_path))
    scored = score_documents(tokenize_documents(lines, "sentence"), model, ["line_id"], carry=["sentence"])
    return scored.select("sentence", "positive_score", "negative_score", "prediction")


def documents_to_corpus_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write documents labelled toxic or not as corpus files that training and evaluation read.

    Every fifth document goes to ``{out}/lines/corpus=validation``, the others to
    ``{out}/lines/corpus=train``.  Line ends and ``@`` in a text become spaces, so that each
    document is one valid line.  ``{out}/left_out`` names the labelled documents without text or
    class.  Returns ``doc_id, corpus, label, line``.
    """
    out = out_dir or new_output_dir(spark, "documents_to_corpus_files")
    require_new_folder(spark, out)
    docs = read_table(spark, tables_dir, "documents", key="doc_id").select("doc_id", "text")
    labelled = docs.join(read_table(spark, tables_dir, "labels").select("doc_id", "toxic"), "doc_id")
    problem = F.when(F.col("text").isNull(), F.lit("no_text")).when(
        ~F.coalesce(F.col("toxic").isin(0, 1), F.lit(False)), F.lit("no_class")
    )
    marked = labelled.withColumn("reason", problem)
    marked.filter(F.col("reason").isNotNull()).select("doc_id", "reason").write.parquet(f"{out}/left_out")
    label = F.when(F.col("toxic") == 1, F.lit("POS")).otherwise(F.lit("NEG"))
    held_out = F.pmod(F.col("doc_id"), F.lit(HOLDOUT_MODULUS)) == 0
    lines = marked.filter(F.col("reason").isNull()).select(
        "doc_id",
        F.when(held_out, F.lit("validation")).otherwise(F.lit("train")).alias("corpus"),
        label.alias("label"),
        F.concat(F.translate("text", "\r\n@", "   "), F.lit(LABEL_SEPARATOR), label).alias("line"),
    )
    lines.select("corpus", "line").write.partitionBy("corpus").text(f"{out}/lines")
    return lines
