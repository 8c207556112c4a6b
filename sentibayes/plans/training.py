"""Training and evaluation jobs over ``review_lines``.

Jobs that the contract of a data team would run write their outputs (quarantined
lines, ``token;json`` counts and model, totals, predictions) into a fresh folder
under ``sentibayes.output.dir`` (default: beside ``spark.checkpoint.dir``) and
return the main result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibayes.operators import counting
from sentibayes.operators import model as nb
from sentibayes.operators.counting import count_corpus, totals_from_corpus_counts
from sentibayes.operators.scoring import (
    Model,
    evaluate_accuracy,
    score_documents,
    score_under_models,
)
from sentibayes.plans.corpus import (
    TRAIN,
    VALIDATION,
    quarantined_lines,
    stop_words,
    tokenized_lines,
    training_counts,
)
from sentibayes.runtime import materialize, new_output_dir, require_new_folder
from sentibayes.sources.token_lines import count_line, token_count_lines, write_model, write_token_counts

TOTALS_COLUMNS = ["positive_docs", "negative_docs", "positive_tokens", "negative_tokens", "vocab_size"]


def _job_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    out = out_dir or new_output_dir(spark, name)
    require_new_folder(spark, out)
    return out


def _write_totals(spark: SparkSession, totals: counting.CorpusTotals, path: str) -> None:
    row = [tuple(getattr(totals, c) for c in TOTALS_COLUMNS)]
    spark.createDataFrame(row, ", ".join(f"{c} long" for c in TOTALS_COLUMNS)).coalesce(1).write.json(path)


def save_trained(spark: SparkSession, trained: nb.TrainedModel, out: str) -> None:
    """Write a model with the counts and totals behind it."""
    write_token_counts(trained.counts, f"{out}/counts")
    _write_totals(spark, trained.totals, f"{out}/totals")
    write_model(trained.weights, f"{out}/model")


def _train_and_save(spark: SparkSession, tables_dir: str, out: str,
                    stop_list: str | None = None, quarantine_corpus: str | None = TRAIN) -> nb.TrainedModel:
    quarantined_lines(spark, tables_dir, quarantine_corpus).write.parquet(f"{out}/quarantine")
    words = stop_words(spark, tables_dir, stop_list) if stop_list else None
    trained = nb.train_from_counts(training_counts(spark, tables_dir, stop_words=words))
    save_trained(spark, trained, out)
    return trained


def train_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on the ``train`` corpus; save quarantine, counts, totals and model.

    Returns the model: ``token, positive, negative, positive_prior, negative_prior``.
    """
    out = _job_dir(spark, "train_job", out_dir)
    return _train_and_save(spark, tables_dir, out).weights


def train_job_with_stop_words(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              stop_list: str = "basic") -> DataFrame:
    """As ``train_job``, removing tokens on a stop-word list before counting."""
    out = _job_dir(spark, "train_job_with_stop_words", out_dir)
    return _train_and_save(spark, tables_dir, out, stop_list=stop_list).weights


def count_tokens_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The counting half of training: count lines and the five totals, saved.

    Returns ``token, positive, negative, line``.
    """
    out = _job_dir(spark, "count_tokens_job", out_dir)
    quarantined_lines(spark, tables_dir, TRAIN).write.parquet(f"{out}/quarantine")
    corpus_counts = training_counts(spark, tables_dir)
    totals = counting.CorpusTotals.from_row(totals_from_corpus_counts(corpus_counts).first())
    counts = corpus_counts.filter(F.col("token").isNotNull())
    write_token_counts(counts, f"{out}/counts")
    _write_totals(spark, totals, f"{out}/totals")
    return counts.select("token", "positive", "negative", count_line().alias("line"))


def export_token_count_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training counts as ``token;json`` lines, written in token byte order."""
    out = _job_dir(spark, "export_token_count_lines", out_dir)
    counts = training_counts(spark, tables_dir).filter(F.col("token").isNotNull())
    lines = token_count_lines(counts)
    write_token_counts(counts, f"{out}/counts")
    return lines.orderBy("token")


def export_model_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trained model as ``token;json`` lines with six-decimal weights, in token byte order."""
    from sentibayes.sources.token_lines import model_lines_text

    out = _job_dir(spark, "export_model_lines", out_dir)
    trained = nb.train_from_counts(training_counts(spark, tables_dir))
    write_model(trained.weights, f"{out}/model")
    return model_lines_text(trained.weights).orderBy("token")


# ---------------------------------------------------------------- evaluation


def _fresh_model(spark: SparkSession, tables_dir: str) -> nb.TrainedModel:
    return nb.train_from_counts(training_counts(spark, tables_dir))


def validation_predictions(spark: SparkSession, tables_dir: str, trained: nb.TrainedModel,
                           extra: tuple[str, ...] = ()) -> DataFrame:
    """Scores and predictions of every valid validation line under a trained model."""
    lines = tokenized_lines(spark, tables_dir, VALIDATION, extra)
    model = Model(trained.weights, trained.rows)
    return score_documents(lines, model, ["line_id"], carry=["label", *extra])


def score_validation_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both class scores and the prediction of each validation line, freshly trained model."""
    preds = validation_predictions(spark, tables_dir, _fresh_model(spark, tables_dir))
    return preds.select("line_id", "label", "positive_score", "negative_score", "prediction")


def train_and_evaluate_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on ``train``, save the model, report accuracy on ``validation``.

    Invalid lines of both corpora are quarantined.
    """
    out = _job_dir(spark, "train_and_evaluate_job", out_dir)
    trained = _train_and_save(spark, tables_dir, out, quarantine_corpus=None)
    preds = validation_predictions(spark, tables_dir, trained)
    return evaluate_accuracy(preds)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation lines per raw label and prediction."""
    preds = validation_predictions(spark, tables_dir, _fresh_model(spark, tables_dir))
    return preds.groupBy("label", "prediction").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def misclassified_validation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation lines whose prediction differs from the raw label, with both scores."""
    preds = validation_predictions(spark, tables_dir, _fresh_model(spark, tables_dir), ("shard", "line_no"))
    return preds.filter(F.col("label") != F.col("prediction")).select(
        "line_id", "shard", "line_no", "label", "prediction", "positive_score", "negative_score",
        (F.col("positive_score") - F.col("negative_score")).alias("margin"),
    )


def accuracy_by_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the freshly trained model for each validation file."""
    preds = validation_predictions(spark, tables_dir, _fresh_model(spark, tables_dir), ("shard",))
    return evaluate_accuracy(preds, ["shard"])


def accuracy_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and share predicted positive per reviewed title (NULL title is one group).

    A heavily reviewed title is one group key like any other: partial aggregation
    reduces its rows inside each task before the shuffle.
    """
    preds = validation_predictions(spark, tables_dir, _fresh_model(spark, tables_dir), ("title_id",))
    total = F.count(F.lit(1))
    return preds.groupBy("title_id").agg(
        total.cast("long").alias("total"),
        F.count_if(F.col("label") == F.col("prediction")).cast("long").alias("correct"),
        (F.count_if(F.col("label") == F.col("prediction")) / total).alias("accuracy"),
        (F.count_if(F.col("prediction") == "POS") / total).alias("pos_share"),
    )


def validation_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well margins rank positive validation lines above negative ones.

    The share of pairs of a positive and a negative line in which the positive one has the
    larger margin, an equal one counting half; NULL when either kind is missing.  Lines are
    counted per margin and running sums are taken in steps of one unit, each of which holds at
    most a million different six-decimal margins, so no task sorts all lines.
    """
    preds = validation_predictions(spark, tables_dir, _fresh_model(spark, tables_dir))
    margin = F.round(F.col("positive_score") - F.col("negative_score"), 6)
    is_pos = F.col("label") == "POS"
    counts = preds.groupBy(margin.alias("margin")).agg(
        F.count_if(is_pos).alias("positives"), F.count_if(~is_pos).alias("negatives")
    )
    counts = materialize(counts.withColumn("unit", F.floor("margin")))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    units = counts.groupBy("unit").agg(F.sum("negatives").alias("in_unit"))
    units = units.select("unit", F.sum("in_unit").over(before.orderBy("unit")).alias("lower_units"))
    lower = F.sum("negatives").over(before.partitionBy("unit").orderBy("margin"))
    ranked = counts.withColumn("lower", lower).join(units, "unit")
    below = F.coalesce("lower", F.lit(0)) + F.coalesce("lower_units", F.lit(0))
    # Twice the pairs won, as whole numbers that no order of addition changes.
    won = F.col("positives").cast("decimal(18,0)") * (2 * below + F.col("negatives")).cast("decimal(18,0)")
    totals = ranked.agg(
        F.coalesce(F.sum("positives"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("negatives"), F.lit(0)).alias("negatives"),
        F.sum(won).cast("double").alias("won"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return totals.select("positives", "negatives", F.try_divide("won", 2 * pairs).alias("auc"))


# ---------------------------------------------------------------- experiments


def monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on each month's training lines of a model trained on all lines loaded before it.

    Months are calendar months (UTC) of ``loaded_at``.  The corpus is counted once per month.
    A line can only need the weights of tokens that its own month has, so a month's model keeps
    just these, with their counts in all months before it, and each occurrence meets one row.
    The first month has an empty model, which predicts ``POS``.
    """
    lines = tokenized_lines(spark, tables_dir, TRAIN, ["loaded_at"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    lines = lines.withColumn("month", F.trunc(day, "month"))
    per_month = materialize(count_corpus(lines, group_cols=["month"]))
    tokens = per_month.filter("token IS NOT NULL")
    earlier = Window.partitionBy("token").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = tokens.select("month", "token", *[F.sum(c).over(earlier).alias(c) for c in ("positive", "negative")])
    first_seen = tokens.groupBy("token").agg(F.min("month").alias("month"))
    new_tokens = first_seen.groupBy("month").agg(F.count(F.lit(1)).alias("new_tokens"))
    # One row per calendar month: running totals of the months before it.
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals_from_corpus_counts(per_month, ["month"]).drop("vocab_size").join(new_tokens, "month", "left")
    totals = materialize(totals.withColumnRenamed("new_tokens", "vocab_size").select(
        "month", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in TOTALS_COLUMNS]
    ))
    model = Model.of(nb.build_grouped_model(known.filter("positive IS NOT NULL"), totals, ["month"]))
    preds = score_documents(lines, model, ["line_id"], group_cols=["month"], carry=["label"])
    trained_on = totals.select("month", (F.col("positive_docs") + F.col("negative_docs")).alias("train_lines"))
    return evaluate_accuracy(preds, ["month"]).join(trained_on, "month").select(
        "month", "train_lines", "total", "correct", "accuracy"
    )


def _grouped_totals(corpus_counts: DataFrame, group: str) -> DataFrame:
    return totals_from_corpus_counts(corpus_counts, [group])


def cross_validated_accuracy(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated accuracy over the training corpus, in one job.

    Fold ``k`` holds lines with ``line_id % folds = k``.  Counts are taken once per
    fold; the model of fold ``k`` uses the counts of all folds minus fold ``k``, so
    the corpus is tokenized once and all folds train and score together.
    """
    lines = tokenized_lines(spark, tables_dir, TRAIN).withColumn(
        "fold", F.pmod(F.col("line_id"), F.lit(folds)).cast("int")
    )
    per_fold = count_corpus(lines, group_cols=["fold"])
    # the counts of fold f feed the training part of every other fold
    other_folds = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda k: k != F.col("source_fold"))
    spread = per_fold.withColumnRenamed("fold", "source_fold").select(
        F.explode(other_folds).alias("fold"), "token", "positive", "negative"
    )
    train_counts = materialize(
        spread.groupBy("fold", "token").agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    )
    fold_ids = spark.range(folds).select(F.col("id").cast("int").alias("fold"))
    totals = _grouped_totals(train_counts, "fold")
    weights = nb.build_grouped_model(train_counts.filter(F.col("token").isNotNull()), totals, ["fold"])
    model = Model.of(weights)
    preds = score_documents(lines, model, ["line_id"], group_cols=["fold"], carry=["label"])
    acc = evaluate_accuracy(preds, ["fold"])
    train_lines = totals.select("fold", (F.col("positive_docs") + F.col("negative_docs")).alias("train_lines"))
    return fold_ids.join(train_lines, "fold", "left").join(acc, "fold", "left").select(
        "fold",
        F.coalesce("train_lines", F.lit(0)).cast("long").alias("train_lines"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
    )


def learning_curve(spark: SparkSession, tables_dir: str, steps: int = 10) -> DataFrame:
    """Validation accuracy as training grows from a tenth to all training lines, in one job.

    Step ``k`` trains on lines with ``line_id % steps < k``.  Counts are taken once per
    bucket ``line_id % steps``; each bucket's counts feed every step ``k`` above it.
    """
    lines = tokenized_lines(spark, tables_dir, TRAIN).withColumn(
        "bucket", F.pmod(F.col("line_id"), F.lit(steps)).cast("int")
    )
    per_bucket = count_corpus(lines, group_cols=["bucket"])
    # the counts of bucket b feed every step k > b
    spread = per_bucket.select(
        F.explode(F.sequence(F.col("bucket") + 1, F.lit(steps))).alias("k"), "token", "positive", "negative"
    )
    cumulative = materialize(
        spread.groupBy("k", "token").agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    )
    totals = _grouped_totals(cumulative, "k")
    weights = nb.build_grouped_model(cumulative.filter(F.col("token").isNotNull()), totals, ["k"])
    validation = tokenized_lines(spark, tables_dir, VALIDATION)
    scored = score_under_models(validation, weights, "k", range(1, steps + 1), ["line_id"], carry=["label"])
    acc = evaluate_accuracy(scored, ["k"])
    info = totals.select("k", (F.col("positive_docs") + F.col("negative_docs")).alias("train_lines"), "vocab_size")
    ks = spark.range(1, steps + 1).select(F.col("id").cast("int").alias("k"))
    return ks.join(info, "k", "left").join(acc, "k", "left").select(
        "k",
        F.coalesce("train_lines", F.lit(0)).cast("long").alias("train_lines"),
        F.coalesce("vocab_size", F.lit(0)).cast("long").alias("vocab_size"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
    )


def stop_word_accuracy_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation accuracy with no stop words and with each stop-word list, in one job."""
    from sentibayes.operators.tokens import clean_stop_words
    from sentibayes.sources.tables import read_stop_word_lines

    base = training_counts(spark, tables_dir)
    tokens = base.filter(F.col("token").isNotNull())
    docs_row = base.filter(F.col("token").isNull())
    variants = ["none", "basic", "extended"]
    words = clean_stop_words(read_stop_word_lines(spark, tables_dir))
    per_variant = []
    for name in variants:
        kept = tokens
        if name != "none":
            listed = words.filter(F.col("list_name") == name).select(F.col("word").alias("token"))
            kept = tokens.join(listed, "token", "left_anti")
        per_variant.append(kept.unionByName(docs_row).withColumn("stop_list", F.lit(name)))
    counts = per_variant[0]
    for other in per_variant[1:]:
        counts = counts.unionByName(other)
    counts = materialize(counts)
    totals = totals_from_corpus_counts(counts, ["stop_list"])
    weights = nb.build_grouped_model(counts.filter(F.col("token").isNotNull()), totals, ["stop_list"])
    validation = tokenized_lines(spark, tables_dir, VALIDATION)
    scored = score_under_models(validation, weights, "stop_list", variants, ["line_id"], carry=["label"])
    acc = evaluate_accuracy(scored, ["stop_list"])
    names = spark.createDataFrame([(v,) for v in variants], "stop_list string")
    return names.join(totals.select("stop_list", "vocab_size"), "stop_list", "left").join(acc, "stop_list", "left").select(
        "stop_list",
        F.coalesce("vocab_size", F.lit(0)).cast("long").alias("vocab_size"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
    )
