"""Byte-level token ids against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from sentibayes.llm.subwords import ByteTokenizer

FOLDER = os.environ["TOKENIZER_DIR"]


def test_same_ids_as_the_tokenizers_library(spark, small):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    ours, theirs = ByteTokenizer(path), Tokenizer.from_file(path)
    draw = random.Random(6)
    parts = [*" \n\t\r\0\x1c\x85\xa0 　", "'s", "'", "<|endoftext|>", "the", "Ünï", "中文", "٣4", "👍🏽", "́", "..."]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(5000)]
    texts += [r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    for text in texts:
        assert ours.encode(text) == theirs.encode(text, add_special_tokens=False).ids, text
    theirs.encode_special_tokens = True
    for text in texts:
        assert ours.encode(text, special_tokens=False) == theirs.encode(text, add_special_tokens=False).ids, text


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        ByteTokenizer(os.path.join(FOLDER, "word_bpe_49k.json"))
