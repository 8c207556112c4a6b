"""Queries without one reference SQL statement, checked against brute-force versions.

Cross-validation, the learning curve and the stop-word comparison train all their
models in one Spark job; here each model is trained and scored on its own in DuckDB.
The approximate queries are checked against exact answers within their stated error.
"""

from __future__ import annotations

import pytest

from sentibayes.plans import corpus, incoming, incoming_sql, training
from sentibayes.plans.corpus_sql import STOP_WORDS
from sentibayes.plans.sql_common import TOKENS, model_from, scores_from
from tests.compare import PROJECT_TABLES, diff_rows, duckdb_rows


def _accuracy_sql(train_where: str, test_where: str, drop_tokens: str | None = None, head: str = "") -> str:
    return f"""WITH {head}{TOKENS},
train_docs AS (SELECT * FROM toks WHERE {train_where}),
held AS (SELECT * FROM toks WHERE {test_where}),
{model_from('train_docs', drop_tokens=drop_tokens)},
{scores_from('held', 'line_id', 'model')}
SELECT (SELECT count(*) FROM train_docs)::BIGINT AS train_lines, (SELECT v FROM stats)::BIGINT AS vocab_size,
       count(*)::BIGINT AS total, count_if(h.label = s.prediction)::BIGINT AS correct,
       COALESCE(count_if(h.label = s.prediction)::DOUBLE / NULLIF(count(*), 0), 0.0) AS accuracy
FROM held h JOIN scored s USING (line_id)"""


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_cross_validation_equals_fold_by_fold_training(spark, data_dir, which):
    tables = f"{data_dir}/{which}"
    got = [tuple(r) for r in training.cross_validated_accuracy(spark, tables).collect()]
    expected = []
    for k in range(5):
        sql = _accuracy_sql(f"corpus = 'train' AND line_id % 5 <> {k}", f"corpus = 'train' AND line_id % 5 = {k}")
        _, rows = duckdb_rows(tables, sql, PROJECT_TABLES)
        train_lines, _vocab, total, correct, accuracy = rows[0]
        expected.append((k, train_lines, total, correct, accuracy))
    assert diff_rows(got, expected) == []


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_backtest_equals_month_by_month_training(spark, data_dir, which):
    tables = f"{data_dir}/{which}"
    got = sorted(tuple(r) for r in training.monthly_backtest(spark, tables).collect())
    month = "date_trunc('month', timezone('UTC', loaded_at))"
    expected = []
    for first, *_ in got:
        sql = _accuracy_sql(f"corpus = 'train' AND {month} < DATE '{first}'", f"corpus = 'train' AND {month} = DATE '{first}'")
        _, rows = duckdb_rows(tables, sql, PROJECT_TABLES)
        train_lines, _vocab, total, correct, accuracy = rows[0]
        expected.append((first, train_lines, total, correct, accuracy))
    assert diff_rows(got, expected) == []
    assert [r[1] for r in got] == [sum(r[2] for r in got[:i]) for i in range(len(got))]
    sql = f"WITH {TOKENS} SELECT count(*) FROM toks WHERE corpus = 'train'"
    assert sum(r[2] for r in got) == duckdb_rows(tables, sql, PROJECT_TABLES)[1][0][0]


def test_learning_curve_equals_step_by_step_training(spark, small):
    got = [tuple(r) for r in training.learning_curve(spark, small).collect()]
    expected = []
    for k in range(1, 11):
        sql = _accuracy_sql(f"corpus = 'train' AND line_id % 10 < {k}", "corpus = 'validation'")
        _, rows = duckdb_rows(small, sql, PROJECT_TABLES)
        expected.append((k, *rows[0]))
    assert diff_rows(got, expected) == []
    by_step = dict((r[0], r[1]) for r in got)
    assert by_step[10] == max(by_step.values())


def test_stop_word_comparison_equals_one_model_per_list(spark, small):
    got = [tuple(r) for r in training.stop_word_accuracy_comparison(spark, small).collect()]
    expected = []
    for name in ("none", "basic", "extended"):
        drop = None if name == "none" else f"SELECT word FROM words WHERE list_name = '{name}'"
        sql = _accuracy_sql("corpus = 'train'", "corpus = 'validation'", drop, head=STOP_WORDS + ",\n")
        _, rows = duckdb_rows(small, sql, PROJECT_TABLES)
        _train_lines, vocab, total, correct, accuracy = rows[0]
        expected.append((name, vocab, total, correct, accuracy))
    assert diff_rows(got, expected) == []


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01"])
def test_vocabulary_estimate_within_two_percent(spark, data_dir, which):
    tables = f"{data_dir}/{which}"
    estimate = corpus.approx_vocabulary_size(spark, tables).first()["vocab_estimate"]
    exact = corpus.vocabulary_size(spark, tables).first()["vocab_size"]
    assert abs(estimate - exact) <= 0.02 * exact


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_margin_quantiles_have_ranks_near_p(spark, data_dir, which):
    tables = f"{data_dir}/{which}"
    got = {r["p"]: r["value"] for r in incoming.score_margin_quantiles(spark, tables).collect()}
    _, preds = duckdb_rows(tables, incoming_sql.CLASSIFY_JOB_SQL, PROJECT_TABLES)
    margins = sorted(pos - neg for _rid, _tid, pos, neg, _pred, matched in preds if matched > 0)
    m = len(margins)
    assert sorted(got) == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for p, value in got.items():
        # sums of rounded weights differ in the last bits between the two engines
        eps = 1e-6 * max(1.0, abs(value))
        below = sum(1 for x in margins if x < value - eps)
        at_or_below = sum(1 for x in margins if x <= value + eps)
        assert at_or_below > below, f"{value} is not a margin"
        # some rank of this value lies within 0.01 * M of p * M
        assert below - 0.01 * m <= p * m <= at_or_below + 0.01 * m
