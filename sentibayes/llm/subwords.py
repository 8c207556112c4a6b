"""Byte-level subword tokenizers, from the files that the tokenizers library reads."""

from __future__ import annotations

import functools
import json
import re

import tiktoken

TWO_SPACES = re.compile(r"\s\s")
# How byte-level tokenizers split text before merging.  The last space of several goes to the word behind them.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
SPLIT = WORDS + r"|\s+(?!\S)|\s+"
# The same for texts in which no white space follows other white space, in about two thirds of the time.
SPLIT_SINGLE_SPACED = WORDS + r"|\s"


def byte_of_character() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary.

    Bytes that are visible Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    visible = {b for b in range(256) if 33 <= b <= 126 or (161 <= b and b != 173)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Token ids of texts by a byte-level BPE tokenizer's JSON file.

    Raises ValueError for a file of another kind.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte = byte_of_character()
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = {text: i for text, i in spec["model"]["vocab"].items() if text not in special}
        by_rank = all(vocab.get("".join(pair)) == 256 + i for i, pair in enumerate(spec["model"]["merges"]))
        splits = spec["pre_tokenizer"] or {}
        if splits.get("type") != "ByteLevel" or splits.get("add_prefix_space") or spec["normalizer"] or not by_rank:
            raise ValueError(f"no byte-level tokenizer whose ids follow its merges: {path}")
        self.token_bytes = {i: bytes(byte[c] for c in text) for text, i in vocab.items()}
        ranks = {token: i for i, token in self.token_bytes.items()}
        self._any = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._single = tiktoken.Encoding(
            path, pat_str=SPLIT_SINGLE_SPACED, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str, special_tokens: bool = True) -> list[int]:
        """Ids of a text; the strings of special tokens give their ids or count as plain text."""
        encoding = self._any if TWO_SPACES.search(text) else self._single
        return encoding.encode(text, allowed_special="all") if special_tokens else encoding.encode_ordinary(text)


@functools.cache
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, read once in each Python process."""
    return ByteTokenizer(path)
