"""What the jobs write beside the rows they return: quarantined lines, counts, totals and models."""

from __future__ import annotations

import json
import math

import pytest

from sentibayes.plans import corpus_sql, incoming, incoming_sql, saved, saved_sql, training, training_sql
from tests.compare import PROJECT_TABLES, diff_rows, duckdb_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def _expected(tables, sql):
    return duckdb_rows(tables, sql, PROJECT_TABLES)


def _written(spark, path, columns):
    return [tuple(r) for r in spark.read.parquet(path).select(*columns).collect()]


def _lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).select("value").collect())


def _check_quarantine(spark, tables, out, corpora):
    columns, bad = _expected(tables, corpus_sql.INVALID_LINE_QUARANTINE_SQL)
    bad = [row for row in bad if corpora is None or row[columns.index("corpus")] in corpora]
    assert diff_rows(_written(spark, f"{out}/quarantine", columns), bad) == []


def _check_totals(spark, tables, out):
    columns, rows = _expected(tables, corpus_sql.CORPUS_STATISTICS_SQL)
    train = next(dict(zip(columns, row)) for row in rows if row[columns.index("corpus")] == "train")
    (written,) = _lines(spark, f"{out}/totals")
    assert json.loads(written) == {name: train[name] for name in training.TOTALS_COLUMNS}


def _model_line(token, positive, negative, positive_prior, negative_prior):
    names = ("positive", "negative", "positivePrior", "negativePrior")
    weights = (positive, negative, positive_prior, negative_prior)
    weights = ["-Infinity" if w == -math.inf else f"{w:.6f}" for w in weights]
    return token, dict(zip(names, weights))


def _parsed_model(lines):
    models = []
    for line in lines:
        token, record = line.split(";", 1)
        record = json.loads(record)
        assert record.pop("token") == token
        models.append((token, record))
    return sorted(models, key=str)


def test_training_writes_counts_totals_and_model(spark, tables, scratch):
    out = f"{scratch}/run"
    training.train_job(spark, tables, out)
    _check_quarantine(spark, tables, out, {"train"})
    _check_totals(spark, tables, out)
    assert _lines(spark, f"{out}/counts") == sorted(r[1] for r in _expected(tables, training_sql.EXPORT_TOKEN_COUNT_LINES_SQL)[1])
    assert _lines(spark, f"{out}/model") == sorted(r[1] for r in _expected(tables, training_sql.EXPORT_MODEL_LINES_SQL)[1])
    with pytest.raises(FileExistsError):
        training.train_job(spark, tables, out)


def test_training_without_stop_words_writes_its_model(spark, tables, scratch):
    out = f"{scratch}/run"
    training.train_job_with_stop_words(spark, tables, out)
    _check_quarantine(spark, tables, out, {"train"})
    expected = [_model_line(*row) for row in _expected(tables, training_sql.TRAIN_JOB_WITH_STOP_WORDS_SQL)[1]]
    assert _parsed_model(_lines(spark, f"{out}/model")) == sorted(expected, key=str)
    assert {line.split(";")[0] for line in _lines(spark, f"{out}/counts")} == {token for token, _ in expected}


def test_counting_writes_lines_and_totals(spark, tables, scratch):
    out = f"{scratch}/run"
    training.count_tokens_job(spark, tables, out)
    _check_quarantine(spark, tables, out, {"train"})
    _check_totals(spark, tables, out)
    assert _lines(spark, f"{out}/counts") == sorted(r[3] for r in _expected(tables, training_sql.COUNT_TOKENS_JOB_SQL)[1])


def test_evaluation_sets_invalid_lines_aside(spark, tables, scratch):
    training.train_and_evaluate_job(spark, tables, f"{scratch}/both")
    _check_quarantine(spark, tables, f"{scratch}/both", None)
    assert _lines(spark, f"{scratch}/both/model") == sorted(
        r[1] for r in _expected(tables, training_sql.EXPORT_MODEL_LINES_SQL)[1])
    saved.evaluate_job(spark, tables, f"{scratch}/saved")
    _check_quarantine(spark, tables, f"{scratch}/saved", {"validation"})


def test_classification_writes_predictions_and_skipped_reviews(spark, tables, scratch):
    out = f"{scratch}/run"
    incoming.classify_job(spark, tables, out)
    columns, expected = _expected(tables, incoming_sql.CLASSIFY_JOB_SQL)
    assert diff_rows(_written(spark, f"{out}/predictions", columns), expected) == []
    skipped = "SELECT DISTINCT review_id FROM incoming_reviews WHERE text IS NULL"
    assert diff_rows(_written(spark, f"{out}/skipped_null_text", ["review_id"]), _expected(tables, skipped)[1]) == []


@pytest.mark.parametrize("job, group, sql", [
    (saved.resume_training_from_counts, "run_id", saved_sql.RESUME_TRAINING_FROM_COUNTS_SQL),
    (saved.model_from_merged_counts, "corpus_name", saved_sql.MODEL_FROM_MERGED_COUNTS_SQL),
])
def test_saved_counts_give_one_model_folder_each(spark, tables, scratch, job, group, sql):
    out = f"{scratch}/run"
    job(spark, tables, out)
    columns, bad = _expected(tables, saved_sql.DAMAGED_COUNT_LINES_SQL)
    assert diff_rows(_written(spark, f"{out}/quarantine", columns), bad) == []
    _, rows = _expected(tables, sql)
    models: dict[str, list] = {}
    for name, *weights in rows:
        models.setdefault(name, []).append(_model_line(*weights))
    assert models
    for name, model in models.items():
        assert _parsed_model(_lines(spark, f"{out}/models/{group}={name}")) == sorted(model, key=str)
