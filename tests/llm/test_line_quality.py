"""Chains against all label sequences, and scores on documents made up for the test."""

import random
from itertools import product

import numpy as np

from sentibayes.llm.line_quality import Chains, fit_quality, score_quality


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(2)
    first = np.array([0, 3, 3, 4, 9])
    emission, change = draw.normal(size=(9, 2)), draw.normal(size=(2, 2))
    want, pairs = np.zeros((9, 2)), np.zeros((2, 2))
    for a, b in zip(first, first[1:]):
        weights = {}
        for labels in product((0, 1), repeat=b - a):
            score = sum(emission[a + i, y] for i, y in enumerate(labels))
            weights[labels] = np.exp(score + sum(change[x, y] for x, y in zip(labels, labels[1:])))
        for labels, weight in weights.items():
            weight /= sum(weights.values())
            for i, y in enumerate(labels):
                want[a + i, y] += weight
            for x, y in zip(labels, labels[1:]):
                pairs[x, y] += weight
    got, moved = Chains(first).marginals(emission, change)
    assert np.allclose(got, want) and np.allclose(moved, pairs)


def test_scores_tell_held_out_documents_apart(spark):
    draw = random.Random(8)

    def text(good):
        lines = []
        for _ in range(draw.randrange(1, 9)):
            words = [f"w{draw.randrange(999)}x" for _ in range(draw.randrange(2, 20))]
            lines.append(" ".join(words if good or draw.random() < 0.2 else [w.upper() + "!!#" for w in words]))
        return "\n".join(lines)

    rows = [(i, text(i % 3), "x") for i in range(600)]
    rows += [(9000, None, "x"), (9001, "", "x"), (9002, " \n ", "x"), (9003, "w1x w2x " * 20000, None), (None, "w1x", "x")]
    docs = spark.createDataFrame(rows, "id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "id long, label int")
    model = fit_quality(docs.select("id", "text"), labels)
    out = score_quality(docs, model)
    assert out.columns == ["id", "label", "score"]
    score = {r["id"]: r["score"] for r in out.collect()}
    right = [(score[i] >= 0.7) == (i % 3 > 0) for i in range(300, 600)]
    assert len(score) == len(rows) and sum(right) >= 0.95 * len(right)
    assert score[9000] == score[9001] == score[9002] == 0 and 0 <= score[9003] <= 1


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "id long, text string")
    model = fit_quality(empty, spark.createDataFrame([], "id long, label int"))
    one = spark.createDataFrame([(1, "some words")], "id long, text string")
    assert 0 <= score_quality(one, model).first()["score"] <= 1 and score_quality(empty, model).collect() == []
