"""Model formulas, a hand-checkable corpus and degenerate corpora (rows built here)."""

import math

import pytest
from pyspark.sql import functions as F

from sentibayes.functions.weights import format_weight, log_likelihood, log_prior
from sentibayes.operators import Model, evaluate_accuracy, parse_labeled_lines, score_documents, tokenize_documents, train
from sentibayes.operators.scoring import score_under_models
from sentibayes.operators.tokens import clean_stop_words


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")


def fit(spark, lines, stop=None):
    docs = parse_labeled_lines(lines_df(spark, lines))
    words = None
    if stop is not None:
        words = clean_stop_words(spark.createDataFrame([("s", w) for w in stop], "list_name string, value string"))
    return train(docs, stop_words=words)


def scores(spark, trained, lines):
    docs = tokenize_documents(parse_labeled_lines(lines_df(spark, lines)))
    out = score_documents(docs, Model(trained.weights, trained.rows), ["line_id"], carry=["label"])
    return {r.line_id: r for r in out.collect()}


def weights(trained):
    return {r.token: (r.positive, r.negative, r.positive_prior, r.negative_prior) for r in trained.weights.collect()}


def test_formulas_match_published_values(spark):
    df = spark.createDataFrame([(0, 405611, 45558, 405611, 45558)], "n int, t long, v long, dp long, dn long")
    row = df.select(
        format_weight(log_likelihood(F.col("n"), F.col("t"), F.col("v"))).alias("l"),
        format_weight(log_prior(F.col("dp"), F.col("dn"))).alias("p"),
        format_weight(log_prior(F.col("dn"), F.col("dp"))).alias("q"),
    ).first()
    assert (row.l, row.p, row.q) == ("-13.019597", "-0.106447", "-2.292856")


F4_TRAIN = ["Good good film@@@@POS", "good fun!@@@@POS", "bad film@@@@NEG", "Bad, bad.@@@@NEG", "bad fun@@@@neutral"]


def test_hand_checkable_model(spark):
    trained = fit(spark, F4_TRAIN)
    t = trained.totals
    assert (t.positive_docs, t.negative_docs, t.positive_tokens, t.negative_tokens, t.vocab_size) == (2, 3, 5, 6, 4)
    w = weights(trained)
    assert w["bad"] == (-2.197225, -0.693147, -0.916291, -0.510826)
    assert w["film"][:2] == (-1.504077, -1.609438)
    assert w["fun"][:2] == (-1.504077, -1.609438)
    assert w["good"][:2] == (-0.81093, -2.302585)


def test_hand_checkable_scores_and_accuracy(spark):
    trained = fit(spark, F4_TRAIN)
    validation = ["good film@@@@POS", "BAD bad good@@@@NEG", "film unseen@@@@NEG", "unseen words@@@@NEG",
                  "!!!@@@@POS", "bad@@@@neutral"]
    got = scores(spark, trained, validation)
    expected = [(-3.231298, -4.422849, "POS"), (-6.121671, -4.199705, "NEG"), (-2.420368, -2.120264, "NEG"),
                (0.0, 0.0, "POS"), (0.0, 0.0, "POS"), (-3.113516, -1.203973, "NEG")]
    for i, (ps, ns, pred) in enumerate(expected):
        assert got[i].positive_score == pytest.approx(ps, abs=1e-9)
        assert got[i].negative_score == pytest.approx(ns, abs=1e-9)
        assert got[i].prediction == pred
    docs = tokenize_documents(parse_labeled_lines(lines_df(spark, validation)))
    preds = score_documents(docs, Model(trained.weights, trained.rows), ["line_id"], carry=["label"])
    acc = evaluate_accuracy(preds).first()
    assert (acc.total, acc.correct) == (6, 4)


def test_shuffle_join_path_gives_same_scores(spark):
    trained = fit(spark, F4_TRAIN)
    validation = ["good film@@@@POS", "BAD bad good@@@@NEG", "film unseen@@@@NEG", "unseen words@@@@NEG"]
    docs = tokenize_documents(parse_labeled_lines(lines_df(spark, validation)))
    broadcast = score_documents(docs, Model(trained.weights, trained.rows), ["line_id"]).collect()
    spark.conf.set("sentibayes.broadcast.modelRows", "0")
    try:
        shuffled = score_documents(docs, Model(trained.weights, trained.rows), ["line_id"]).collect()
    finally:
        spark.conf.unset("sentibayes.broadcast.modelRows")
    assert sorted(map(tuple, broadcast)) == sorted(map(tuple, shuffled))


def test_stop_words_change_counts_not_documents(spark):
    trained = fit(spark, F4_TRAIN, stop=[" FILM ", "fun", "fun"])
    t = trained.totals
    assert (t.positive_docs, t.negative_docs, t.positive_tokens, t.negative_tokens, t.vocab_size) == (2, 3, 3, 4, 2)
    w = weights(trained)
    assert set(w) == {"good", "bad"}
    assert w["good"][:2] == (-0.223144, -1.791759)
    assert w["bad"][:2] == (-1.609438, -0.182322)


def test_empty_token_is_counted(spark):
    trained = fit(spark, ['"good"@@@@POS', "@@@@NEG", "!!!@@@@NEG"])
    t = trained.totals
    assert (t.positive_docs, t.negative_docs, t.positive_tokens, t.negative_tokens, t.vocab_size) == (1, 2, 2, 1, 2)
    w = weights(trained)
    assert w[""][:2] == (-0.693147, -0.405465)
    assert w["good"][:2] == (-0.693147, -1.098612)


def test_one_class_corpus(spark):
    trained = fit(spark, ["bad@@@@NEG"])
    w = weights(trained)
    assert w["bad"][2] == float("-inf") and w["bad"][3] == 0.0
    got = scores(spark, trained, ["bad@@@@NEG", "unseen@@@@NEG"])
    assert got[0].prediction == "NEG" and got[0].positive_score == float("-inf")
    assert got[1].prediction == "POS"
    line = trained.weights.select(format_weight(F.col("positive_prior"))).first()[0]
    assert line == "-Infinity"


def test_tie_goes_to_positive(spark):
    trained = fit(spark, ["a@@@@POS", "a@@@@NEG"])
    got = scores(spark, trained, ["a@@@@POS"])
    assert got[0].positive_score == pytest.approx(-0.693147)
    assert got[0].positive_score == got[0].negative_score and got[0].prediction == "POS"


def test_empty_input_gives_empty_model(spark):
    trained = fit(spark, [])
    assert trained.weights.count() == 0
    assert trained.totals.vocab_size == 0


def test_likelihoods_sum_to_about_one(spark):
    trained = fit(spark, F4_TRAIN + ["more words here@@@@POS", "and again@@@@NEG"])
    sums = trained.weights.agg(F.sum(F.exp("positive")), F.sum(F.exp("negative"))).first()
    # sum over the vocabulary of (n + 1) / (T + V) is exactly 1 before rounding
    for s in sums:
        assert math.isclose(s, 1.0, rel_tol=1e-4)


@pytest.mark.parametrize("largest_broadcast", ["1000", "0"])
def test_several_models_score_like_one_at_a_time(spark, largest_broadcast):
    docs = spark.createDataFrame(
        [(1, ["good", "bad", "good"]), (2, ["unheard"]), (3, []), (4, None), (5, ["bad", "only_b"])],
        "id long, tokens array<string>",
    )
    inf = float("-inf")
    weights = spark.createDataFrame(
        [
            ("a", "good", -1.0, -2.5, -0.5, -0.9),
            ("a", "bad", -3.0, -1.0, -0.5, -0.9),
            ("b", "good", -2.0, -1.5, inf, 0.0),
            ("b", "only_b", -1.25, -4.0, inf, 0.0),
        ],
        "model string, token string, positive double, negative double, positive_prior double, negative_prior double",
    )
    spark.conf.set("sentibayes.broadcast.modelRows", largest_broadcast)
    try:
        got = score_under_models(docs, weights, "model", ["a", "b", "empty"], ["id"]).collect()
        expected = []
        for name in ("a", "b", "empty"):
            one = Model.of(weights.filter(F.col("model") == name).drop("model"))
            expected += [(name, *r) for r in score_documents(docs, one, ["id"]).collect()]
        none = score_under_models(docs, weights.limit(0), "model", [], ["id"]).collect()
    finally:
        spark.conf.unset("sentibayes.broadcast.modelRows")
    assert sorted((r["model"], r["id"], *r[2:]) for r in got) == sorted(expected)
    assert len(got) == 15 and none == []
