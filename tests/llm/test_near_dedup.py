"""Near-duplicates against all pairs, and signatures against the similarity they estimate."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from sentibayes.llm import near_dedup
from sentibayes.llm.near_dedup import keep_one_of_each, near_duplicates, shingle_bags, signatures


def bag(text):
    words = (text or "").encode().split()
    size = min(5, len(words)) or 1
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def similarity(a, b):
    both = sum((a & b).values())
    return both / max(sum(a.values()) + sum(b.values()) - both, 1)


def all_pairs_classes(rows):
    """The least id of each class, by label, and the label of each row, from comparing all pairs."""
    bags = [bag(t) for _, t, _ in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            alike = similarity(bags[i], bags[j]) >= 0.8 or (rows[i][1] or "") == (rows[j][1] or "")
            if alike and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    least = {}
    for (doc, _, _), x in zip(rows, label):
        least[x] = min(least.get(x, doc), doc)
    return least, label


def test_signatures_estimate_weighted_similarity():
    a = "x y z u v " * 30 + " ".join(f"w{i}" for i in range(60))
    b = "x y z u v " * 17 + " ".join(f"w{i}" for i in range(50)) + " p q r"
    first = signatures(*shingle_bags(pa.array([a, b, "", "one"])), 4, 4000)
    assert np.isinf(first[2]).all() and not np.isinf(first[[0, 1, 3]]).any()
    assert abs((first[0] == first[1]).mean() - similarity(bag(a), bag(b))) < 0.03


def test_classes_equal_all_pairs(spark):
    draw = random.Random(6)
    rows = []
    for group in range(12):
        base = [f"g{group}w{draw.randrange(80)}" for _ in range(draw.choice([6, 40, 120]))]
        for _ in range(draw.choice([1, 2, 40])):
            words = list(base)
            for _ in range(draw.randrange(7)):
                words[draw.randrange(len(words))] = f"n{draw.randrange(10**6)}"
            rows.append((len(rows), draw.choice([" ", "\n"]).join(words), 0))
    rows += [(1000, None, 1), (1001, "", 1), (1002, "a b", 1), (1003, "a  b", 1), (1004, " ", 1), (0, rows[0][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int").repartition(4)
    least, label = all_pairs_classes(rows)
    got = {(r["doc_id"], r["class_id"]) for r in near_duplicates(docs).collect()}
    assert got == {(doc, least[x]) for (doc, _, _), x in zip(rows, label)}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(least.values())


def test_large_groups_lose_no_link(spark, monkeypatch):
    # Made-up texts that drift away from a common start, so that no single one is like all others.
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 40_000)
    draw = random.Random(8)
    rows = []
    for group in range(3):
        base = [f"g{group}w{i}" for i in range(150)]
        for _ in range(90):
            words = list(base)
            for _ in range(draw.randrange(9)):
                words[draw.randrange(len(words))] = f"n{draw.randrange(10**6)}"
            rows.append((len(rows), " ".join(words), 0))
            if draw.random() < 0.2:
                base = words
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int").repartition(4)
    least, label = all_pairs_classes(rows)
    assert len(least) > 3
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()}
    assert got == {doc: least[x] for (doc, _, _), x in zip(rows, label)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
