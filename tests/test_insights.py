"""Queries that SQL can't restate, checked against plain Python versions and their own laws."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sentibayes.plans import confidence, insights_sql, promotion, semi_supervised, training, withdrawal
from sentibayes.plans.corpus import labelled_lines
from sentibayes.plans.saved import newest_model
from sentibayes.sources.tables import read_stop_word_lines
from sentibayes.operators.tokens import clean_stop_words
from sentibayes.streaming import trends
from tests.compare import PROJECT_TABLES, diff_rows, duckdb_rows


def rows_of(df):
    return [tuple(r) for r in df.collect()]


# ---------------------------------------------------------------- withdrawal


def test_withdrawing_in_steps_and_restoring(spark, small, scratch):
    lines = labelled_lines(spark, small, "train", ["title_id"]).persist()
    withdrawal.withdraw_reviews(spark, small, f"{scratch}/run")
    first, second = lines.filter("line_id % 3 = 0").drop("title_id"), lines.filter("line_id % 3 = 1").drop("title_id")
    start = f"{scratch}/run/all"
    at_once = rows_of(withdrawal.withdraw_lines(spark, first.union(second), start, f"{scratch}/both").weights)
    withdrawal.withdraw_lines(spark, second, start, f"{scratch}/a")
    steps = rows_of(withdrawal.withdraw_lines(spark, first, f"{scratch}/a", f"{scratch}/b").weights)
    again = rows_of(withdrawal.withdraw_lines(spark, first, f"{scratch}/b", f"{scratch}/c").weights)
    assert at_once and sorted(at_once) == sorted(steps) == sorted(again)
    back = rows_of(withdrawal.restore_lines(spark, first.union(second), f"{scratch}/c", f"{scratch}/d").weights)
    assert sorted(back) == sorted(rows_of(training.train_job(spark, small)))
    everything = lines.drop("title_id")
    assert rows_of(withdrawal.withdraw_lines(spark, everything, start, f"{scratch}/none").weights) == []


# ---------------------------------------------------------------- expectation-maximisation


def plain_em(labelled, reviews, rounds=10):
    """``labelled`` (positive, tokens) and ``reviews`` (tokens); the model and the sums of each round."""
    vocabulary = sorted({t for _, tokens in labelled for t in tokens} | {t for tokens in reviews for t in tokens})
    at = {t: i for i, t in enumerate(vocabulary)}

    def bag(tokens):
        out = np.zeros(len(vocabulary))
        for t in tokens:
            out[at[t]] += 1
        return out

    known, free = [(p, bag(t)) for p, t in labelled], [bag(t) for t in reviews]
    shares, sums = None, []
    for _ in range(rounds + 1):
        n, d = np.zeros((2, len(vocabulary))), [0.0, 0.0]
        for positive, words in known:
            n[0 if positive else 1] += words
            d[0 if positive else 1] += 1
        for words, share in zip(free, shares or []):
            n += np.outer([share, 1 - share], words)
            d = [d[0] + share, d[1] + 1 - share]
        weights = np.log((n + 1) / (n.sum(axis=1, keepdims=True) + len(vocabulary)))
        priors = [math.log(x / sum(d)) if x else -math.inf for x in d]
        scores = [[priors[c] + weights[c] @ words for c in (0, 1)] for words in free]
        shares = [1 / (1 + math.exp(min(b - a, 700))) if b > -math.inf else 1.0 for a, b in scores]
        likelihood = sum(priors[not p] + weights[int(not p)] @ words for p, words in known)
        sums.append(likelihood + sum(np.logaddexp(a, b) for a, b in scores) + weights.sum())
    return {t: (*(round(float(x), 6) for x in weights[:, i]), *(p if math.isinf(p) else round(p, 6) for p in priors)) for t, i in at.items()}, sums


def test_expectation_maximisation_equals_plain_version(spark):
    from sentibayes.operators.counting import count_corpus

    draw = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    for one_class in (False, True):
        labelled = [(one_class or i % 3 > 0, draw.choices(words[: 20 if i % 3 else 30], k=draw.randrange(9))) for i in range(40)]
        reviews = [draw.choices([*words, "new", ""], k=draw.randrange(1, 12)) for _ in range(60)]
        lines = spark.createDataFrame([("POS" if p else "neg", t) for p, t in labelled], "label string, tokens array<string>")
        docs = spark.createDataFrame(list(enumerate(reviews)), "review_id long, tokens array<string>")
        model, report = semi_supervised.expectation_maximisation(count_corpus(lines), docs)
        want, sums = plain_em(labelled, reviews)
        assert diff_rows(rows_of(model), [(t, *w) for t, w in want.items()]) == []
        got = [r["objective"] for r in report.orderBy("round").collect()]
        assert got == pytest.approx(sums) and all(b >= a - 1e-6 for a, b in zip(got, got[1:]))
    nothing, _ = semi_supervised.expectation_maximisation(count_corpus(lines.limit(0)), docs)
    assert rows_of(nothing) == []


def test_semi_supervised_job_saves_model_and_rounds(spark, small, scratch):
    model = semi_supervised.semi_supervised_model(spark, small, f"{scratch}/run")
    assert spark.read.text(f"{scratch}/run/model").count() == model.count() > 0
    sums = [r["objective"] for r in spark.read.json(f"{scratch}/run/rounds").orderBy("round").collect()]
    assert len(sums) == 11 and all(b >= a - 1e-6 * abs(a) for a, b in zip(sums, sums[1:]))


# ---------------------------------------------------------------- probabilities and accuracy


def plain_isotonic(points):
    """Least squares by the largest average of all stretches up to a point, over all that begin there or later."""
    by = defaultdict(list)
    for margin, y in points:
        by[margin].append(y)
    margins = sorted(by)
    fit = {}
    for i, margin in enumerate(margins):
        ends = range(i, len(margins))
        fit[margin] = max(
            min(np.mean([y for m in margins[j : k + 1] for y in by[m]]) for k in ends) for j in range(i + 1)
        )
    return fit


def test_calibration_equals_plain_isotonic_fit(spark):
    draw = random.Random(1)
    points = [(round(draw.gauss(0, 40), draw.choice([0, 6])), draw.random()) for _ in range(120)]
    points = [(m, u < 1 / (1 + math.exp(-m / 20))) for m, u in points] + [(math.inf, True), (-math.inf, True)]
    lines = spark.createDataFrame(points, "margin double, positive boolean").repartition(5)
    levels = confidence.isotonic_levels(lines)
    fit = plain_isotonic(points)
    asked = [*fit, -1e6, 1e6, 0.123456, 17.5, -3.0]
    margins = spark.createDataFrame([(m,) for m in set(asked)], "margin double")
    got = dict(rows_of(confidence.step_at(margins, levels)))
    for margin in asked:
        below = [m for m in fit if m <= margin]
        assert got[margin] == pytest.approx(fit[max(below) if below else min(fit)]), margin
    assert rows_of(confidence.step_at(margins.limit(1), levels.limit(0)))[0][1] is None


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_probabilities_rise_and_keep_the_mean(spark, data_dir, which):
    rows = rows_of(confidence.calibrated_probabilities(spark, f"{data_dir}/{which}"))
    probabilities = [p for _, p in sorted((m, p) for _, m, p in rows)]
    assert probabilities == sorted(probabilities) and 0 <= probabilities[0] <= probabilities[-1] <= 1
    assert len({r[0] for r in rows}) == len(rows) > 0


def test_poisson_draws(spark):
    rows = spark.range(200_000).select(confidence.poisson_draw(F.col("id"), F.lit("x")).alias("k")).groupBy("k").count()
    for k, n in rows_of(rows):
        assert abs(n / 200_000 - math.exp(-1) / math.factorial(k)) < 0.005


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_interval_bounds_lie_where_stated(spark, data_dir, which):
    tables = f"{data_dir}/{which}"
    total, correct, accuracy, lower, upper = rows_of(confidence.accuracy_interval(spark, tables))[0]
    assert (total, correct, accuracy) == rows_of(training.train_and_evaluate_job(spark, tables))[0]
    groups = defaultdict(lambda: [0, 0])
    trained = training._fresh_model(spark, tables)
    for r in training.validation_predictions(spark, tables, trained, ("title_id",)).collect():
        group = groups[r["title_id"] if r["title_id"] is not None else f"line {r['line_id']}"]
        group[0] += 1
        group[1] += r["label"] == r["prediction"]
    draws = np.random.default_rng(7).poisson(1, (20_000, len(groups)))
    lines, right = draws @ np.array(list(groups.values())).T[0], draws @ np.array(list(groups.values())).T[1]
    shares = right[lines > 0] / lines[lines > 0]
    assert np.mean(shares <= lower) >= 0.01 and np.mean(shares < lower) <= 0.05
    assert np.mean(shares >= upper) >= 0.01 and np.mean(shares > upper) <= 0.05


# ---------------------------------------------------------------- models in use


def test_model_in_use_changes_last_and_back(spark, small, scratch):
    rows = rows_of(promotion.retrain_and_promote_job(spark, small, scratch))
    assert promotion.promotions(spark, scratch)[-1].endswith(next(r[0] for r in rows if r[5]))
    with pytest.raises(Exception):
        promotion.retrain_and_promote_job(spark, f"{scratch}/no-tables", scratch)
    assert len(promotion.promotions(spark, scratch)) == 1
    promotion.retrain_and_promote_job(spark, small, scratch)
    used = promotion.promotions(spark, scratch)
    assert promotion.go_back(spark, scratch) == used[0] == promotion.promotions(spark, scratch)[-1]


# ---------------------------------------------------------------- streams


def arrive(source, rows, number):
    os.makedirs(f"{source}/incoming_reviews.parquet", exist_ok=True)
    pq.write_table(rows, f"{source}/incoming_reviews.parquet/part-{number}.parquet")


def arrivals(tables, parts):
    rows = pq.read_table(f"{tables}/incoming_reviews.parquet").sort_by("received_at")
    size = -(-rows.num_rows // parts)
    return [rows.slice(i * size, size) for i in range(parts)]


def test_heavy_tokens_stay_within_their_error(spark, medium, scratch):
    words = clean_stop_words(read_stop_word_lines(spark, medium)).filter("list_name = 'extended'")
    parts = arrivals(medium, 6)
    for i, part in enumerate(parts):
        arrive(f"{scratch}/in", pa.concat_tables([part, parts[0].slice(0, 20)]), i)
        if i in (2, 5):  # a stop and a restart between
            path = trends.stream_sketches(spark, f"{scratch}/in", words, f"{scratch}/out", files_per_batch=1)
    sketch = trends.latest_snapshot(spark, path, trends.HEAVY_SCHEMA)
    got = {r[:2]: r[2] for r in rows_of(trends.heavy_tokens(sketch))}
    _, expected = duckdb_rows(medium, insights_sql.MONTH_WORD_COUNTS_SQL, PROJECT_TABLES)
    totals = Counter()
    for month, _, n in expected:
        totals[month] += n
    for month, token, n in expected:
        if n >= 0.005 * totals[month]:
            assert (month, token) in got
        if (month, token) in got:
            assert n >= 0.004 * totals[month] and abs(got.pop((month, token)) - n) <= 0.001 * totals[month]
    assert not got


def test_sketch_is_bounded_and_misses_little(spark):
    draw = np.random.default_rng(3)
    month, error = dt.date(2026, 1, 1), 0.01
    sketch, counts = spark.createDataFrame([], trends.HEAVY_SCHEMA), Counter()
    for batch in range(5):
        # A few frequent words, among them one that comes late, and very many rare ones.
        words = [f"w{x}" for x in draw.zipf(1.2, 4000)] + ["late"] * (300 * (batch > 2))
        counts.update(words)
        rows = spark.createDataFrame([(month, w) for w in words], "month date, token string")
        sketch = trends.add_to_sketch(sketch, rows, error)
        kept = {r["token"]: r["n"] for r in sketch.collect()}
        total = kept.pop(None)
        assert total == counts.total() and len(kept) <= math.log(total) / error
        for word, n in counts.items():
            assert n - error * total <= kept.get(word, 0) <= n
    assert len(kept) < len(counts) / 20


def test_bursts_equal_batch_sessions_after_a_restart(spark, medium, scratch):
    model = newest_model(spark, medium)
    parts = arrivals(medium, 5)
    for i, part in enumerate(parts):
        arrive(f"{scratch}/in", part, i)
        if i in (1, 4):
            trends.stream_bursts(spark, f"{scratch}/in", model, f"{scratch}/out", files_per_batch=1)
    columns, expected = duckdb_rows(medium, insights_sql.REVIEW_BURSTS_SQL, PROJECT_TABLES)
    got = trends.bursts(spark, f"{scratch}/out")
    assert got.columns == columns and expected
    assert diff_rows(rows_of(got), expected) == []
    state = trends.latest_snapshot(spark, f"{scratch}/out/open", trends.BURST_SCHEMA)
    assert state.count() < 0.5 * sum(p.num_rows for p in parts)
    assert spark.read.parquet(f"{scratch}/out/rejected").columns[:4] == ["review_id", "title_id", "submitted_at", "received_at"]
