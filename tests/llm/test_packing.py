"""Packing: every token once, gapless sequences, close to the least possible number of them."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sentibayes.llm.packing import cut_pieces, pack_documents, plan_slots

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_sequences(rows, limit):
    """Rows of (sequence, offset, length); returns the number of sequences."""
    by = defaultdict(list)
    for sequence, offset, length in rows:
        by[sequence].append((offset, length))
    for parts in by.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= limit
    return len(by)


def test_plan_is_gapless_and_tight():
    draw = random.Random(4)
    for limit in (1, 7, 64, 1024):
        counts = {draw.randrange(1, limit + 1): draw.randrange(1, 500) for _ in range(limit)}
        slots = plan_slots(counts.items(), limit)
        rows = [(s + i, o, n) for n, a, b, s, o in slots for i in range(b - a)]
        placed = defaultdict(set)
        for n, a, b, _, _ in slots:
            assert not placed[n] & set(range(a, b))
            placed[n] |= set(range(a, b))
        assert {n: len(p) for n, p in placed.items()} == counts
        total = sum(n * c for n, c in counts.items())
        assert check_sequences(rows, limit) <= 1.23 * total / limit + 1


def test_pieces():
    assert cut_pieces(5, 8) == [(0, 5)] and cut_pieces(8, 8) == [(0, 8)]
    assert cut_pieces(20, 8) == [(0, 4), (4, 8), (12, 8)]


def test_documents_come_back_whole(spark):
    draw = random.Random(9)
    odd = [None, "", " ", "  two  spaces ", "a\n\n b", "x <|endoftext|> y", "it's  1\x1c 2", "nul\0 x", "é" * 3000]
    texts = odd + [
        draw.choice([" ", "\n", " a "]).join(draw.choice(["the", "Wörter,", "it's", "12", "中文", "👍🏽"]) for _ in range(k))
        for k in range(0, 900, 9)
    ]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(5, "again", 0), (5, "again", 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    out = pack_documents(docs, TOKENIZER, sequence_length=256).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got, want = defaultdict(int), defaultdict(int)
    for r in out:
        got[r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]] += 1
    for doc, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for i, (start, length) in enumerate(cut_pieces(len(ids), 256)):
            want[doc, i, start, length, zlib.crc32(ids[start : start + length].tobytes())] += 1
    assert got == want
    sequences = check_sequences([(r["sequence_id"], r["offset"], r["length"]) for r in out], 256)
    assert sequences <= 1.1 * sum(r["length"] for r in out) / 256 + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).collect() == []
