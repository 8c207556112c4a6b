"""Quality measures and binomial bounds against plain Python."""

import math
import random

from pyspark.sql import functions as F

from sentibayes.llm.quality_rules import binomial_tail, judge_quality, keep_good

DOCS, LABELS = "doc_id long, text string, kept string", "doc_id long, quality int"


def plain(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_equal_plain_counts(spark):
    draw = random.Random(5)
    bits = ["a", "b", "é😀", "x#", "|", "<b>", "\n", "\n\n", " a b", "\t", "\x0b", " ", "\x1c"]
    texts = ["".join(draw.choice(bits) + draw.choice(["", " ", " "]) for _ in range(draw.randrange(90))) for _ in range(300)]
    texts += [None, "", " ", "a b c d e a b c d e", "a " * 6, "a b c d e", "z " * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    out = {r["doc_id"]: r for r in judge_quality(docs, spark.createDataFrame([], LABELS)).collect()}
    for i, text in enumerate(texts):
        r = out[i]
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        want = plain(text) if text != "z " * 5000 else (5000, 5000, 0, 0, 5000)
        assert got == want, text
        failed = want[0] < 10 or 100 * want[4] > 20 * want[0]
        assert (r["base_failed"], r["kept"]) == (failed, not failed)


def test_binomial_tail_is_exact(spark):
    rows = [(k, n) for n in (1, 19, 21, 400, 3000) for k in (0, 1, 5, 20, 21, 40, 59) if k <= n]
    got = spark.createDataFrame(rows, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p"))
    for r in got.collect():
        k, n = r["k"], r["n"]
        want = sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)) if k <= 0.02 * n else 1
        assert math.isclose(r["p"], want, rel_tol=1e-8), (k, n)


def test_cutoffs_reject_symbols_but_few_good_documents(spark):
    draw = random.Random(1)

    def text(symbol_share):
        return " ".join(f"w{draw.randrange(10**6)}" + "#" * (3 if draw.random() < symbol_share else 0) for _ in range(40))

    rows = [(i, text(0.01 if i % 5 else 0.9), "x") for i in range(3000)]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(3000)] + [(None, 1), (9**9, 1)], LABELS)
    kept = {r["doc_id"] for r in judge_quality(docs, labels).filter("kept").collect()}
    good = {i for i in range(3000) if i % 5}
    assert len(good - kept) <= 0.05 * len(good) and not kept - good
    out = keep_good(docs, labels)
    assert out.columns == docs.columns and {r["doc_id"] for r in out.collect()} == kept
