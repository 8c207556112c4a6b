"""Removal of repeated passages, against a plain search through all windows."""

import random

import pytest

from sentibayes.llm.substring_dedup import substring_dedup


def brute_force(rows, size):
    """Rows of (id, text) in any order; ids are unique."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone[i : i + size] = [True] * size
            seen.add(window)
        out[doc] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


def result(df):
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in df.collect()}


@pytest.mark.parametrize("size,vocabulary", [(20, 3000), (20, 2), (7, 50), (3, 4)])
def test_equals_plain_search(spark, size, vocabulary):
    draw = random.Random(size * vocabulary)
    passages = [[f"w{draw.randrange(vocabulary)}é" for _ in range(draw.randrange(1, 60))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "same " * 90), (5, "same " * 19)]
    for i in range(6, 80):
        words = []
        for _ in range(draw.randrange(1, 6)):
            passage = draw.choice(passages)
            words += passage[draw.randrange(len(passage)) :] if draw.random() < 0.5 else passage
            words += [f"u{draw.randrange(10**6)}" for _ in range(draw.randrange(4))]
        rows.append((i, "".join(w + draw.choice([" ", "\n", "  ", "  "]) for w in words)))
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(substring_dedup(docs, min_words=size)) == brute_force(rows, size)


def test_odd_rows_and_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(7, text, 1, "a"), (7, text, 1, "a"), (9, text, 2, None), (None, text, 3, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc long, seed string")
    out = sorted((r["doc_id"] or -1, r["n_removed"]) for r in substring_dedup(docs).collect())
    assert out == [(-1, 0), (7, 0), (7, 0), (9, 30)]


def test_empty_table(spark):
    assert substring_dedup(spark.createDataFrame([], "doc_id long, text string")).collect() == []
