"""Secret search against plain regular expressions.  All credentials here are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from sentibayes.llm.secrets import document_secrets, find_secrets, redact_secrets

PLAIN = {
    "assign": (
        r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def plain_spans(text):
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            if len(m[group]) >= least:
                found.append((m.start(), rank, kind, m.end()))
    return [(k, s, e) for s, _, k, e in sorted(found)]


def test_spans_equal_plain_search(spark):
    draw = random.Random(3)
    bits = ["PassWord", "token", "api_key", "apikey", "=", ": ", '"', "'", " ", "é", "😀", "\n", "AKIA", "A" * 17,
            "0a" * 12, "f" * 5, "secret", "abc", "x9" * 11, "b" * 23]
    texts = ["".join(draw.choice(bits) for _ in range(draw.randrange(60))) for _ in range(400)]
    texts += [None, "", "token=token: abcdef", "AKIA" + "B" * 16, "AKIAAKIA" + "B" * 10]
    rows = [(i, t, f"s{i % 7}", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start int")
    got = {r["doc_id"]: r["spans"] for r in find_secrets(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        base = [(s["kind"], s["start"], s["end"]) for s in got[i] if s["kind"] != "opaque"]
        assert base == plain_spans(text), text
        places = [(s["start"], s["rank"]) for s in got[i]]
        assert places == sorted(places)


def test_copied_examples_and_live_secrets(spark):
    copied, own, opaque = "password=example123456", "password=Zx81kkQp77", "sess/Zq7Yt5Rw3Ep1Xc9Vb8Nm"
    rows = [(i, f"é see {copied} here", f"owner{i}") for i in range(5)]
    rows += [(10, f"é {own} and {opaque} end", "owner1"), (11, f"{own}", "owner1"), (11, f"{own}", "owner1")]
    rows += [(12, None, None), (None, f"{opaque}", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = find_secrets(docs).withColumn("span", F.explode("spans")).select("doc_id", "span.*").collect()
    live = {(r["doc_id"], r["kind"]): r["live"] for r in found}
    assert all(live[i, "assign"] is False for i in range(5))
    assert live[10, "assign"] and live[11, "assign"] and live[10, "opaque"] and live[None, "opaque"]
    clean = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["text"]) for r in redact_secrets(docs).collect() if r["text"])
    assert clean == sorted(
        [(-1, "[opaque]"), *((i, f"é see {copied} here") for i in range(5))]
        + [(10, "é [assign] and [opaque] end"), (11, "[assign]"), (11, "[assign]")]
    )


def test_paths_and_slugs_are_no_secrets(spark):
    plain = [
        "rates in covid-19-vaccination-rates and python3-tutorial-for-beginners",
        "https://example.org/news/2020/05/new-library-opens",
        "src/main/AbstractFactoryBean2Test and 2020-01-01/2020-12-31",
    ]
    tokens = ["ghp_a8Kd02LmQx7TzR4vYb1N", "MFRGGZDFMZTWQ2LKNNWG", "services/path/x7Kq2Zp9Lm4Rt8Wc", "3f2b8c1e-9d4a-4b7c-8e1f-5a6d7c8b9e0f"]
    rows = [(i, t, "one") for i, t in enumerate(plain + tokens)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = {r["doc_id"]: r["text"] for r in redact_secrets(docs).collect()}
    assert clean == dict(enumerate(plain + ["[opaque]"] * len(tokens)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert find_secrets(docs).count() == redact_secrets(docs).count() == 0


def test_document_table_with_counts_and_places(spark, scratch):
    texts = ["é token=abcdef1 AKIA" + "B" * 16, "0a" * 12 + " secret: " + "0b" * 12, None, "password=abc"]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in document_secrets(spark, scratch).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = plain_spans(text)
        kinds = [kind for kind, _, _ in spans]
        assert [got[i][f"n_{k}"] for k in PLAIN] == [kinds.count(k) for k in PLAIN]
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert got[i]["spans"] == listed
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_copied_values_checksums_and_words_are_not_live(spark):
    commit, md5, key = "0123456789abcdef0123456789abcdef01234567", "d41d8cd98f00b204e9800998ecf8427e", "token=Zx81kQ77pLm"
    rows = [(i, "password = Copied4U", f"owner{i % 2}") for i in range(300)]
    rows += [(1000, f"commit {commit} md5 {md5}. The secret: something. {key}", "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = {r["doc_id"]: r["text"] for r in redact_secrets(docs).collect()}
    assert clean[7] == "password = Copied4U"
    assert clean[1000] == f"commit {commit} md5 {md5}. The secret: something. [assign]"
    assert [len(r["spans"]) for r in find_secrets(docs.filter("doc_id = 1000")).collect()] == [4]
