"""Source mixing: targets against plain resharing, and taken words close to them."""

import random
from collections import Counter, defaultdict

from sentibayes.llm.mixing import mix_documents, plan_mix, turn_weights, word_count

SCHEMA = "doc_id long, text string, source string, size string, row int"


def plain_targets(sizes, weights, budget, copies):
    """Share by weight; sources above their bound stop there and the rest is shared again."""
    fixed = {}
    while True:
        open_ = [s for s in sizes if s not in fixed]
        left = budget - sum(fixed.values())
        share = {s: left * weights[s] / sum(weights[t] for t in open_) for s in open_}
        over = [s for s in open_ if share[s] > copies * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: copies * sizes[s] for s in over}


def test_targets_and_taken_words(spark):
    draw = random.Random(3)
    rows = [
        (i, " \t".join(["w"] * draw.randrange(60)), draw.choice(["b", "B", "a", "é", "", None, "tiny"][: 6 + (i < 9)]), "x", i)
        for i in range(1500)
    ]
    rows += [(1, None, None, "x", 0), (None, " one two\n", "a", "x", 0), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = turn_weights(docs)
    order = sorted({r[2] for r in rows} - {None}) + [None]
    assert {r["source"]: r["weight"] for r in weights.collect()} == {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}

    plan = plan_mix(docs, weights).collect()
    again = plan_mix(docs.repartition(7), weights).collect()
    assert Counter(plan) == Counter(again) and len(plan) == len(rows)

    sizes, longest = defaultdict(int), max(len((r[1] or "").split()) for r in rows)
    for r in rows:
        sizes[r[2]] += len((r[1] or "").split())
    want = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    source = defaultdict(set)
    for r in rows:
        source[r[0]].add(r[2])
    taken, targets = Counter(), {}
    for r in plan:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        name = next(s for s in source[r["doc_id"]] if sizes[s] == r["source_size"])
        taken[name] += r["taken"]
        targets[name] = r["target"]
    for name, target in want.items():
        assert abs(targets[name] - target) < 1e-6
        assert abs(taken[name] - target) <= 2 * longest, name

    mixed = mix_documents(docs, weights)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r["source"]] += len((r["text"] or "").split())
    assert +words == +taken


def test_word_count(spark):
    texts = ["", " ", "a", " a  b\n", "a\x0bb\x0cc", "\xa0 x", None, "é\r\n👍 "]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(word_count("text")).collect()
    assert [r[0] for r in rows] == [0, 0, 1, 2, 3, 2, 0, 2]


def test_nothing_to_mix(spark):
    for rows in ([], [(1, None, "a", "x", 0)]):
        docs = spark.createDataFrame(rows, SCHEMA)
        assert [r["taken"] for r in plan_mix(docs, turn_weights(docs)).collect()] == [0] * len(rows)


def test_sources_without_weight_are_left_out(spark):
    docs = spark.createDataFrame([(1, "a b", "a", "", 0), (2, "c", "b", "", 0)], SCHEMA)
    weights = spark.createDataFrame([("b", 1.0)], "source string, weight double")
    assert {r["doc_id"]: r["taken"] for r in plan_mix(docs, weights).collect()} == {1: 0, 2: 2}
