"""Token alignment against a plain version that compares all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from sentibayes.llm import token_alignment
from sentibayes.llm.subwords import byte_of_character
from sentibayes.llm.token_alignment import align_documents, pack_postings, unpack_postings

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_links(text, a, b):
    """Ids, ends and overlaps by definition; None if a tokenizer changes the text."""
    if not text:
        return None
    byte = byte_of_character()
    first = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    second = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        second.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    if any(b"".join(t for _, t in tokens) != (" " + text).encode() for tokens in (first, second)):
        return None
    spans = []
    for tokens in (first, second):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        spans.append([(i, e - len(t), e) for (i, t), e in zip(tokens, ends)])
    links = [(i, j) for i, s, e in spans[0] for j, s2, e2 in spans[1] if s < e2 and s2 < e]
    cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = []
    for start, end in zip([0, *cuts], cuts):
        sides = [",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans]
        groups.append("|".join(sides))
    return len(first), len(second), groups, links


def test_alignment_equals_comparing_all_tokens(spark):
    draw = random.Random(8)
    parts = ["the", "Wörter,", "it's", "12", "中文", "👍🏽", " ", "\n", "\t ", "<|endoftext|>", "</s>", "xq", "antidisestablish"]
    texts = [" ".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(150)]
    texts += [None, "", " ", "a▁b c", "▁", "nul\0 x", "x" * 3000, "é ﬁ", texts[0], " lead", "trail "]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(3, texts[3], 7), (None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair int").repartition(3)
    got = Counter(tuple(r) for r in align_documents(docs, BYTE_FILE, PIECE_FILE).collect())

    a, b = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    a.encode_special_tokens = True
    plain = [plain_links(t, a, b) for _, t, _ in rows]
    holders, highest = Counter(), defaultdict(int)
    for found in plain:
        holders.update(set(found[3]) if found else ())
    for (i, _), n in holders.items():
        highest[i] = max(highest[i], n)
    want = Counter()
    for (doc, *_), found in zip(rows, plain):
        if found is None:
            want[doc, 0, 0, 0, 0, "", 0, 0] += 1
            continue
        n_a, n_b, groups, links = found
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        best = sum(holders[x] == highest[x[0]] for x in links)
        want[doc, n_a, n_b, len(groups), len(links), digest, best, sum(holders[x] for x in links)] += 1
    assert got == want and sum(f is None for f in plain) >= 4


def test_postings_come_back():
    draw = np.random.default_rng(2)
    for size in (1, 40, 900):
        links = [draw.zipf(1.5, draw.integers(0, 90)).clip(max=500) for _ in range(size)]
        segment = pack_postings([x.astype(np.int64).tobytes() for x in links])
        pair, doc, number = unpack_postings(segment, size)
        got = {(int(segment["pairs"][p]), int(d)): int(n) for p, d, n in zip(pair, doc, number)}
        assert got == Counter((int(x), d) for d, xs in enumerate(links) for x in xs)


def test_small_segments_give_the_same(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    whole = align_documents(docs, BYTE_FILE, PIECE_FILE).collect()
    index = token_alignment.index_documents(docs.repartition(5), BYTE_FILE, PIECE_FILE, "doc_id", "text")
    parts = token_alignment.score_documents(index).collect()
    assert Counter(map(tuple, whole)) == Counter(map(tuple, parts))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(docs, BYTE_FILE, PIECE_FILE).collect() == []
