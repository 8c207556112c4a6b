"""The columns that corpus queries return, held against plain Python over small tables."""

import hashlib
import re
import zlib

from pyspark.sql import functions as F

from sentibayes.llm.holdout import held_out
from sentibayes.llm.html_text import page_texts
from sentibayes.llm.substring_dedup import deduplicate_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected_rows(texts: dict, window: int = 20) -> list[tuple]:
    """Each document without the words of windows that start earlier in the corpus."""
    seen, rows = set(), []
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id] or "")
        removed = set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        kept = " ".join(w for i, w in enumerate(words) if i not in removed)
        rows.append((doc_id, len(words), len(removed), hashlib.sha256(kept.encode()).hexdigest()))
    return rows


def test_held_out_quarter_is_that_of_plain_checksums(spark):
    ids = [-7, 0, 1, 10, 2**40, *range(100, 160)]
    got = spark.createDataFrame([(i,) for i in ids], "doc_id long").select("doc_id", held_out(F.col("doc_id"))).collect()
    assert dict(got) == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in ids}
    assert {False, True} == {r[1] for r in got}


def test_checksums_of_documents_without_repeated_passages(spark, scratch):
    passage = " ".join(f"wörd{i}" for i in range(25))
    texts = {
        1: f"first {passage}\nend",
        2: f"second\t{passage}  other end",
        3: None,
        4: "",
        5: "again " * 45,
        6: f"{passage}",
        7: " ".join(f"long{i % 9000}" for i in range(20000)),
    }
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted(tuple(r) for r in deduplicate_documents(spark, scratch).collect())
    assert got == _expected_rows(texts)


def test_page_lengths_are_code_points(spark, scratch):
    pages = [
        (1, "u1", "<html><body><article><p>Caf&eacute; \U0001f600 opens, early, every day.</p></article></body></html>"),
        (2, "u2", None),
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r["page_id"]: (r["url"], r["text"], r["n_chars"]) for r in page_texts(spark, scratch).collect()}
    text = "Café \U0001f600 opens, early, every day."
    assert got == {1: ("u1", text, len(text)), 2: ("u2", "", 0)}
