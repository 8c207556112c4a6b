"""Queries over saved counting runs (``count_runs``, ``count_lines``) and saved models
(``model_lines``): loading, damage reports, merging, rebuilding and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibayes.functions.text import trim_control
from sentibayes.functions.weights import format_weight
from sentibayes.operators import model as nb
from sentibayes.operators.scoring import (
    Model,
    evaluate_accuracy,
    lookup_token_weights,
    score_documents,
    score_under_models,
)
from sentibayes.plans.corpus import VALIDATION, tokenized_lines
from sentibayes.runtime import materialize, new_output_dir, require_new_folder
from sentibayes.sources.tables import read_count_lines, read_count_runs, read_model_lines
from sentibayes.sources.token_lines import latest_weights, parse_count_lines, parse_model_lines


# ---------------------------------------------------------------- saved counts


def parsed_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_count_lines(read_count_lines(spark, tables_dir))


def load_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable saved count lines as per-run token counts; the line prefix names the token."""
    parsed = parsed_count_lines(spark, tables_dir)
    return parsed.filter(F.col("problem").isNull()).select("line_id", "run_id", "token", "positive", "negative")


def count_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable saved count lines with their reason."""
    parsed = parsed_count_lines(spark, tables_dir)
    return parsed.filter(F.col("problem").isNotNull()).select("line_id", "run_id", "problem", "value")


def damaged_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable count lines, lines whose JSON token differs from the prefix, and usable
    lines whose token another usable line of the same run also holds."""
    parsed = parsed_count_lines(spark, tables_dir)
    usable = F.col("problem").isNull()
    repeats = (
        parsed.filter(usable).groupBy("run_id", "token").agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1).select("run_id", "token", F.lit(True).alias("repeated"))
    )
    marked = parsed.join(repeats, ["run_id", "token"], "left")
    mismatch = F.coalesce(trim_control(F.col("json_token")) != trim_control(F.col("token")), F.lit(True))
    problem = (
        F.when(~usable, F.col("problem"))
        .when(mismatch, F.lit("token_mismatch"))
        .when(F.coalesce(F.col("repeated"), F.lit(False)), F.lit("repeated_token"))
    )
    return marked.select("line_id", "run_id", problem.alias("problem")).filter(F.col("problem").isNotNull())


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable counts added per run and token (a token saved twice in one run is summed)."""
    return load_token_counts(spark, tables_dir).groupBy("run_id", "token").agg(
        F.sum("positive").cast("long").alias("positive"), F.sum("negative").cast("long").alias("negative")
    )


def saved_run_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and corpus totals of each saved counting run."""
    parsed = parsed_count_lines(spark, tables_dir)
    lines = parsed.groupBy("run_id").agg(
        F.count_if(F.col("problem").isNull()).cast("long").alias("usable_lines"),
        F.count_if(F.col("problem").isNotNull()).cast("long").alias("unusable_lines"),
    )
    tokens = run_token_counts(spark, tables_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("vocab_size"),
        F.sum("positive").cast("long").alias("positive_tokens"),
        F.sum("negative").cast("long").alias("negative_tokens"),
    )
    runs = read_count_runs(spark, tables_dir).select("run_id", "corpus_name", "positive_docs", "negative_docs")
    joined = runs.join(lines, "run_id", "left").join(tokens, "run_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "run_id", "corpus_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("usable_lines", "unusable_lines", "vocab_size", "positive_tokens", "negative_tokens")],
        "positive_docs", "negative_docs",
    )


def _model_from_grouped_counts(counts: DataFrame, docs: DataFrame, group: str) -> DataFrame:
    """Models per group from token counts and per-group document counters."""
    totals = counts.groupBy(group).agg(
        F.sum("positive").cast("long").alias("positive_tokens"),
        F.sum("negative").cast("long").alias("negative_tokens"),
        F.count(F.lit(1)).cast("long").alias("vocab_size"),
    ).join(docs, group, "inner")
    return nb.build_grouped_model(counts, totals, [group], broadcast_totals=False)


def resume_training_from_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild each run's model from its saved counts and recorded document counters.

    Unusable count lines are quarantined; each run's model is saved as ``token;json`` lines.
    """
    out = out_dir or new_output_dir(spark, "resume_training_from_counts")
    require_new_folder(spark, out)
    count_line_quarantine(spark, tables_dir).write.parquet(f"{out}/quarantine")
    docs = read_count_runs(spark, tables_dir).select("run_id", "positive_docs", "negative_docs")
    model = _model_from_grouped_counts(materialize(run_token_counts(spark, tables_dir)), docs, "run_id")
    _write_per_group(model, "run_id", f"{out}/models")
    return model


def merge_saved_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved counts of all runs of one corpus added into one count table per corpus."""
    runs = read_count_runs(spark, tables_dir).select("run_id", "corpus_name", "positive_docs", "negative_docs")
    counts = load_token_counts(spark, tables_dir)
    with_corpus = counts.join(runs.select("run_id", "corpus_name"), "run_id", "inner")
    merged = with_corpus.groupBy("corpus_name", "token").agg(
        F.sum("positive").cast("long").alias("positive"), F.sum("negative").cast("long").alias("negative")
    )
    used_runs = counts.select("run_id").distinct()
    docs = runs.join(used_runs, "run_id", "left_semi").groupBy("corpus_name").agg(
        F.sum("positive_docs").cast("long").alias("positive_docs"),
        F.sum("negative_docs").cast("long").alias("negative_docs"),
    )
    return merged.join(docs, "corpus_name", "inner")


def model_from_merged_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One model per corpus from the added saved counts of all its runs; saved per corpus."""
    out = out_dir or new_output_dir(spark, "model_from_merged_counts")
    require_new_folder(spark, out)
    count_line_quarantine(spark, tables_dir).write.parquet(f"{out}/quarantine")
    merged = materialize(merge_saved_token_counts(spark, tables_dir))
    counts = merged.select("corpus_name", "token", "positive", "negative")
    docs = merged.select("corpus_name", "positive_docs", "negative_docs").distinct()
    model = _model_from_grouped_counts(counts, docs, "corpus_name")
    _write_per_group(model, "corpus_name", f"{out}/models")
    return model


def _write_per_group(model: DataFrame, group: str, path: str) -> None:
    """Write each group's model as ``token;json`` lines into its own sub-folder, in token order.

    Rows are split into ranges of group and token, so many tasks write a large group's files.
    """
    record = F.to_json(F.struct(
        F.col("token"),
        format_weight(F.col("positive")).alias("positive"),
        format_weight(F.col("negative")).alias("negative"),
        format_weight(F.col("positive_prior")).alias("positivePrior"),
        format_weight(F.col("negative_prior")).alias("negativePrior"),
    ))
    text = model.select(F.col(group).cast("string").alias(group), "token",
                        F.concat(F.col("token"), F.lit(";"), record).alias("value"))
    ranges = text.repartitionByRange(group, "token").sortWithinPartitions(group, "token")
    ranges.select(group, "value").write.partitionBy(group).text(path)


# ---------------------------------------------------------------- saved models


def parsed_model_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_model_lines(read_model_lines(spark, tables_dir))


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weight row per saved model and token; non-object lines are skipped and the
    line with the largest ``line_no`` wins for a repeated token."""
    return latest_weights(parsed_model_lines(spark, tables_dir), "line_no", ["model_id"])


def newest_model_id(spark: SparkSession, tables_dir: str) -> int | None:
    row = read_model_lines(spark, tables_dir).agg(F.max("model_id")).first()
    return row[0]


def newest_model(spark: SparkSession, tables_dir: str) -> Model:
    """The saved model with the largest ``model_id``, materialized with its size."""
    newest = newest_model_id(spark, tables_dir)
    weights = load_model(spark, tables_dir).filter(F.col("model_id") == F.lit(newest)).drop("model_id")
    return Model.of(weights)


def damaged_model_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved model lines that loading skips (not a JSON object) or overrides (a later
    object line of the same model has the same token)."""
    parsed = parsed_model_lines(spark, tables_dir)
    last_object = parsed.filter(F.col("is_object")).groupBy("model_id", "token").agg(
        F.max("line_no").alias("last_line_no")
    )
    marked = parsed.join(last_object, ["model_id", "token"], "left")
    problem = (
        F.when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("line_no") < F.col("last_line_no"), F.lit("overridden"))
    )
    return marked.select("line_id", "model_id", "line_no", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def sorted_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest model's tokens ranked by their UTF-8 bytes (the order of its files).

    Ranks come from a global sort (range-partitioned) plus per-partition offsets, so no
    single task receives the whole vocabulary.
    """
    tokens = newest_model(spark, tables_dir).weights.select("token")
    return rank_by_token(tokens)


def rank_by_token(tokens: DataFrame) -> DataFrame:
    """``rank, token`` with consecutive 1-based ranks in token byte order.

    Tokens are range-partitioned and checkpointed, ranked inside each range, and
    shifted by the sizes of the ranges before them (one number per partition).
    """
    spark = tokens.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        tokens.repartitionByRange(parts, "token").sortWithinPartitions("token")
        .select("token", F.spark_partition_id().alias("part"))
    )
    sizes = ranged.groupBy("part").count().orderBy("part").collect()
    offsets, running = [], 0
    for row in sizes:
        offsets.append((row["part"], running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "part int, offset long")
    local = F.row_number().over(Window.partitionBy("part").orderBy("token"))
    ranked = ranged.withColumn("local_rank", local).join(F.broadcast(offset_df), "part")
    return ranked.select((F.col("offset") + F.col("local_rank")).cast("long").alias("rank"), "token").orderBy("rank")


def model_probability_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved model: token count, summed e^weight per class and the prior mass."""
    model = load_model(spark, tables_dir)
    first_prior = F.min_by(F.struct("positive_prior", "negative_prior"), F.col("token"))
    agg = model.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("long").alias("tokens"),
        F.sum(F.exp("positive")).alias("positive_mass"),
        F.sum(F.exp("negative")).alias("negative_mass"),
        first_prior.alias("p"),
    )
    return agg.select(
        "model_id", "tokens", "positive_mass", "negative_mass",
        (F.exp("p.positive_prior") + F.exp("p.negative_prior")).alias("prior_mass"),
    )


def top_class_tokens(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` tokens that most favour each class in the newest saved model.

    A window ranks tokens within each class; the class is the only partition key, so
    each of the two partitions sorts the model's tokens once.
    """
    model = newest_model(spark, tables_dir).weights
    ratios = model.select(
        F.explode(F.array(
            F.struct(F.lit("POS").alias("class"), "token", (F.col("positive") - F.col("negative")).alias("log_ratio")),
            F.struct(F.lit("NEG").alias("class"), "token", (F.col("negative") - F.col("positive")).alias("log_ratio")),
        )).alias("r")
    ).select("r.*")
    w = Window.partitionBy("class").orderBy(F.col("log_ratio").desc(), F.col("token").asc())
    return ratios.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "class", "rank", "token", "log_ratio"
    )


def compare_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-by-token differences between the two newest saved models; no rows without any."""
    ids = [r[0] for r in read_model_lines(spark, tables_dir).select("model_id").distinct()
           .orderBy(F.col("model_id").desc()).limit(2).collect()]
    model = load_model(spark, tables_dir)
    newer = model.filter(F.col("model_id") == F.lit(ids[0] if ids else None)).select(
        "token", F.col("positive").alias("new_pos"), F.col("negative").alias("new_neg"), F.lit(True).alias("in_new"))
    older_id = ids[1] if len(ids) > 1 else None
    older = model.filter(F.col("model_id") == F.lit(older_id)).select(
        "token", F.col("positive").alias("old_pos"), F.col("negative").alias("old_neg"), F.lit(True).alias("in_old"))
    both = newer.join(older, "token", "full_outer")
    in_new = F.coalesce(F.col("in_new"), F.lit(False))
    in_old = F.coalesce(F.col("in_old"), F.lit(False))
    same = F.col("new_pos").eqNullSafe(F.col("old_pos")) & F.col("new_neg").eqNullSafe(F.col("old_neg"))
    change = (
        F.when(in_new & ~in_old, F.lit("added"))
        .when(in_old & ~in_new, F.lit("removed"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select(
        "token", change.alias("change"),
        F.when(in_new & in_old, F.col("new_pos") - F.col("old_pos")).alias("positive_delta"),
        F.when(in_new & in_old, F.col("new_neg") - F.col("old_neg")).alias("negative_delta"),
    )


# ---------------------------------------------------------------- scoring with saved models


def _validation_scores(spark: SparkSession, tables_dir: str, model: Model) -> DataFrame:
    lines = tokenized_lines(spark, tables_dir, VALIDATION)
    return score_documents(lines, model, ["line_id"], carry=["label"])


def evaluate_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy of the newest saved model on the validation lines; invalid lines quarantined."""
    from sentibayes.plans.corpus import quarantined_lines

    out = out_dir or new_output_dir(spark, "evaluate_job")
    require_new_folder(spark, out)
    quarantined_lines(spark, tables_dir, VALIDATION).write.parquet(f"{out}/quarantine")
    return evaluate_accuracy(_validation_scores(spark, tables_dir, newest_model(spark, tables_dir)))


def saved_model_validation_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-line scores and prediction of the newest saved model on the validation lines."""
    scores = _validation_scores(spark, tables_dir, newest_model(spark, tables_dir))
    return scores.select(
        "line_id", "label", "positive_score", "negative_score", "prediction",
        (F.col("label") == F.col("prediction")).alias("correct"),
    )


def lookup_saved_token_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest saved model's weights on every token occurrence of the validation lines."""
    lines = tokenized_lines(spark, tables_dir, VALIDATION)
    return lookup_token_weights(lines, newest_model(spark, tables_dir), ["line_id"])


def accuracy_per_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All saved models compared by accuracy on the same validation lines, in one job.

    Without validation lines each model still has its row, with accuracy 0.
    """
    weights = materialize(load_model(spark, tables_dir))
    # A handful of models.
    ids = [r[0] for r in weights.select("model_id").distinct().collect()]
    lines = tokenized_lines(spark, tables_dir, VALIDATION)
    scores = score_under_models(lines, weights, "model_id", ids, ["line_id"], carry=["label"])
    counts = scores.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        F.count_if(F.col("prediction") == "POS").alias("pos"),
    )
    models = spark.createDataFrame([(i,) for i in ids], "model_id long")
    counts = models.join(counts, "model_id", "left").na.fill(0)
    return counts.select(
        "model_id",
        "total",
        "correct",
        F.coalesce(F.try_divide("correct", "total"), F.lit(0.0)).alias("accuracy"),
        F.coalesce(F.try_divide("pos", "total"), F.lit(0.0)).alias("pos_share"),
    )
