"""What queries leave on disk and hold in memory as their input grows."""

from __future__ import annotations

import random

from sentibayes.operators.counting import count_corpus
from sentibayes.operators.scoring import score_under_models
from sentibayes.plans import corpus, phrases, semi_supervised, training
from sentibayes.runtime import BROADCAST_MODEL_ROWS_CONF, stored_bytes
from sentibayes.sources import tables


def test_phrases_leave_no_row_per_word_behind(spark, monkeypatch):
    kept = []
    keep = phrases.materialize
    monkeypatch.setattr(phrases, "materialize", lambda df: kept.append(keep(df)) or kept[-1])
    rows = [(i, ["", "one", "two", *[f"w{i}x{k}" for k in range(50)]], i % 2, 1 - i % 2) for i in range(40)]
    lines = spark.createDataFrame(rows, "line_id long, tokens array<string>, positive int, negative int")
    found = sorted(tuple(r) for r in phrases.mine_phrases(lines).collect())
    assert found == [(" one", 2, 20, 20), (" one two", 3, 20, 20), ("one two", 2, 20, 20)]
    assert max(df.count() for df in kept) == len(rows)


def test_phrases_are_found_in_one_pass_over_the_text(spark, monkeypatch):
    plans = []
    keep = phrases.materialize
    monkeypatch.setattr(phrases, "materialize", lambda df: plans.append(df._jdf.queryExecution().toString()) or keep(df))
    draw = random.Random(4)
    texts = [None, [], [""], ["a"], ["", "a"], ["a"] * 7, ["", "é", "a+(b)", "é", "a+(b)"], *[draw.choices("abc", k=i % 9) for i in range(60)]]
    lines = [(i, tokens, i % 2, 1 - i % 2) for i, tokens in enumerate(texts * 2)]
    counts = {}
    for _, tokens, *classes in lines:
        tokens = tokens or []
        for run in {tuple(tokens[i:i + n]) for n in range(2, 6) for i in range(len(tokens) - n + 1)}:
            counts[run] = [a + b for a, b in zip(counts.get(run, (0, 0)), classes, strict=True)]
    rows = spark.createDataFrame(lines, "line_id long, tokens array<string>, positive int, negative int")
    found = phrases.mine_phrases(rows, least_lines=2)
    assert sorted(map(tuple, found.collect())) == sorted((" ".join(run), len(run), *n) for run, n in counts.items() if sum(n) >= 2)
    assert not any("lambdafunction" in plan for plan in plans)


def test_a_backtested_word_meets_one_row(spark, small, monkeypatch):
    models = []
    score = training.score_documents
    monkeypatch.setattr(training, "score_documents", lambda docs, model, *a, **k: models.append(model) or score(docs, model, *a, **k))
    assert training.monthly_backtest(spark, small).count() > 1
    [model] = models
    assert model.rows == model.weights.select("month", "token").distinct().count() > 0


def test_scores_are_added_as_whole_numbers(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "b"])], "id long, tokens array<string>")
    rows = [("m", t, -0.1, -1.000001, -0.7, -0.7) for t in "ab"]
    names = "model string, token string, positive double, negative double, positive_prior double, negative_prior double"
    scored = score_under_models(docs, spark.createDataFrame(rows, names), "model", ["m"], ["id"])
    assert tuple(scored.select("positive_score", "negative_score").first()) == (-1.0, -3.700003)
    assert "decimal" not in scored._jdf.queryExecution().toString()


def test_repeated_texts_are_moved_once(spark, scratch):
    # Reviews made up for the test.
    twice, thrice = "good film@@@@POS", " bad\nfilm@@@@NEG\t"
    rows = [(1, "train", twice), (1, "train", twice), (2, "validation", twice), (3, "train", "one copy@@@@POS"),
            (3, "train", "one copy@@@@POS"), (4, None, "badfilm@@@@NEG"), (5, "train", thrice), (6, "train", thrice),
            (7, None, "x@@@@y"), (8, None, "x@@@@y"), (9, "train", None), (10, "train", None), (11, "train", ""), (12, "train", "")]
    spark.createDataFrame(rows, "line_id long, corpus string, value string").write.parquet(f"{scratch}/review_lines.parquet")
    found = corpus.repeated_review_values(spark, scratch)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(clean_line") == 1
    assert sorted(map(tuple, found.collect())) == [("badfilm@@@@NEG", 3, 1, 4), (twice, 2, 2, 1), ("x@@@@y", 2, 0, 7)]


def test_large_tables_get_more_partitions(spark, small, monkeypatch):
    monkeypatch.setattr(tables, "PARTITION_BYTES", 1000)
    path = f"{small}/incoming_reviews.parquet"
    assert tables.read_incoming_reviews(spark, small).rdd.getNumPartitions() >= stored_bytes(spark, path) / 1000 > 8


def test_learning_rounds_keep_the_words_of_reviews_once(spark, monkeypatch):
    kept = []
    keep = semi_supervised.materialize
    monkeypatch.setattr(semi_supervised, "materialize", lambda df: kept.append(keep(df)) or kept[-1])
    draw = random.Random(3)
    lines = count_corpus(spark.createDataFrame([("POS", ["a", "b"]), ("NEG", ["c"])], "label string, tokens array<string>"))
    rows = [(i, draw.choices("abcdefgh", k=i % 40)) for i in range(50)] + [(None, ["a", "h"])]
    reviews = spark.createDataFrame(rows, "review_id long, tokens array<string>")
    model, _ = semi_supervised.expectation_maximisation(lines, reviews, 3)
    assert max(df.count() for df in kept) < len(rows)  # reviews without words are left out
    assert sum("array" in df.schema.simpleString() for df in kept) == 1
    spark.conf.set(BROADCAST_MODEL_ROWS_CONF, "2")
    try:
        by_shuffle, _ = semi_supervised.expectation_maximisation(lines, reviews, 3)
        assert sorted(map(tuple, by_shuffle.collect())) == sorted(map(tuple, model.collect())) != []
    finally:
        spark.conf.unset(BROADCAST_MODEL_ROWS_CONF)
