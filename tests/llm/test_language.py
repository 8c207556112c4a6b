"""The network's gradients against differences, and languages made up for the test."""

import random

import numpy as np

from sentibayes.llm.language import UNITS, Network, chances, fit_languages, identify, slopes

SYLLABLES = {"aa": ["ko", "ra", "mi", "tu"], "bb": ["sch", "ern", "lich", "ü"], "cc": ["не", "ка", "ро", "ст"]}


def test_gradients_equal_differences():
    draw = np.random.default_rng(1)
    shapes = [(2, 256, 3 * UNITS), (2, UNITS, 3 * UNITS), (2, UNITS, 3), (3,)]
    weights = [draw.normal(0, 0.5, s) for s in shapes]
    data, language = draw.integers(0, 5, (7, 4)).astype(np.uint8), np.array([0, 1, 2, 1])

    def loss():
        return -np.log(chances(data, Network([], *weights))[:, np.arange(4), language]).mean()

    for weight, slope in zip(weights, slopes(data, language, Network([], *weights))):
        for _ in range(12):
            at = tuple(draw.integers(0, n) for n in weight.shape)
            at = (at[0], at[1] % 5, at[2]) if weight.shape[1:2] == (256,) else at
            old = weight[at]
            weight[at] = old + 1e-2
            up = loss()
            weight[at] = old - 1e-2
            down = loss()
            weight[at] = old
            assert abs((up - down) / 2e-2 - slope[at]) < 1e-4


def test_tells_languages_apart(spark):
    draw = random.Random(3)

    def text(lang, words):
        return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(words)).title()

    rows = [(i, text(lang, draw.randrange(4, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    net = fit_languages(spark.createDataFrame([*rows, (1, None, "aa"), (2, "12", "dd"), (3, "x", None)], "i int, text string, lang string"))
    assert net.languages == ["aa", "bb", "cc"]
    new = [(i, text(lang, 20), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    new += [(900, None, "und"), (901, "", "und"), (902, "12 !?", "und"), (903, text("bb", 30000), "bb")]
    out = identify(spark.createDataFrame(new, "i int, text string, lang string"), net)
    assert out.columns == ["i", "lang", "lang_pred", "score"]
    rows = out.collect()
    assert len(rows) == len(new) and sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(new)
    assert all(r["score"] == 0 for r in rows if r["i"] in (900, 901, 902)) and all(0 <= r["score"] <= 1 for r in rows)


def test_nothing_to_learn_from(spark):
    net = fit_languages(spark.createDataFrame([], "text string, lang string"))
    out = identify(spark.createDataFrame([("abc",)], "text string"), net)
    assert [tuple(r) for r in out.collect()] == [("und", 0.0)]
