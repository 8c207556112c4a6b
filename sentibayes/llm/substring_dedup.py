"""Removal of long passages that a corpus has had before.

Seed and extend: every window of ``min_words`` words has an anchor, its least word-gram
hash.  Consecutive windows with one anchor form a seed of up to 2 * min_words - 1 words, so
a text yields about one row for eight words instead of one for each window.  Seeds are
joined on their anchors.  A seed that an earlier document has too is repeated as a whole;
where documents share an anchor but not the seed, the match ends inside it, and only there
the single windows are compared.  Touching repeated windows make up the maximal repeats.

No pairs of documents are formed: each seed and window is held against the least document
id that has it, which Spark finds with partial aggregates, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibayes.llm.words import gram_owner, grams, mix, slices, split_words
from sentibayes.runtime import materialize

MIN_WORDS = 20


class Windows:
    """All windows of ``size`` words of some texts, with their seeds."""

    def __init__(self, column: pa.Array, size: int):
        self.size = size
        self.words = split_words(column)
        self.start, self.text = gram_owner(self.words, size)
        gram = max(size // 4, 1)
        hashes = grams(self.words.hashes(), gram)
        count = max(len(self.words.start) - size + 1, 0)
        whole = np.zeros(count, np.uint64)
        for at in [*range(0, size - gram, gram), size - gram]:
            whole = mix(whole + hashes[at : at + count])
        self.hash = whole[self.start]
        self.span = size - gram + 1
        anchor, width = hashes, 1
        while width < self.span:
            step = min(width, self.span - width)
            anchor = np.minimum(anchor[:-step], anchor[step:])
            width += step
        self.anchor = anchor[self.start] if count else np.zeros(0, np.uint64)
        # A seed is a run of windows with one anchor, cut so that its first and last window overlap.
        new = np.ones(len(self.start), bool)
        new[1:] = (self.text[1:] != self.text[:-1]) | (self.anchor[1:] != self.anchor[:-1])
        begin = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        new |= (np.arange(len(new)) - begin) % self.span == 0
        self.first = np.flatnonzero(new)
        self.length = np.diff(np.append(self.first, len(new)))
        last = self.first + self.length - 1
        self.seed = mix(self.hash[self.first] + mix(self.hash[last] + self.length.astype(np.uint64)))

    def repeated_in_text(self) -> np.ndarray:
        """Which windows stand earlier in the same text."""
        key = mix(self.hash + self.text.astype(np.uint64))
        ordered = np.sort(key)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        out = np.zeros(len(key), bool)
        if len(twice):
            at = np.flatnonzero(np.isin(key, twice))
            _, first = np.unique(key[at], return_index=True)
            out[at] = True
            out[at[first]] = False
        return out

    def of_seeds(self, chosen: np.ndarray) -> np.ndarray:
        """Which windows lie in the chosen seeds."""
        return np.repeat(chosen, self.length)

    def covered(self, repeated: np.ndarray) -> np.ndarray:
        """Which words the given windows cover."""
        change = np.zeros(len(self.words.start) + 1, np.int32)
        np.add.at(change, self.start[repeated], 1)
        np.add.at(change, self.start[repeated] + self.size, -1)
        return np.cumsum(change[:-1]) > 0


def _pairs(texts: np.ndarray, hashes: np.ndarray, column: pa.Array) -> np.ndarray:
    """Which of the given hashes are listed for their text in a list column."""
    filled = column.fill_null([])
    values = filled.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    if not len(values):
        return np.zeros(len(hashes), bool)
    owner = np.repeat(np.arange(len(filled)), np.asarray(filled.value_lengths()))
    return np.isin(mix(hashes + owner_salt(texts)), mix(values + owner_salt(owner)))


def owner_salt(texts: np.ndarray) -> np.ndarray:
    return mix(texts.astype(np.uint64) + np.uint64(1))


def _batch(schema: list[str], *columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64)) if isinstance(c, np.ndarray) else c for c in columns]
    return pa.RecordBatch.from_arrays(arrays, schema)


def seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """One row for each different seed of a document: ``anchor``, ``seed``, ``doc``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                windows = Windows(part.column("text"), min_words)
                text = windows.text[windows.first]
                _, once = np.unique(mix(windows.seed + owner_salt(text)), return_index=True)
                doc = part.column("doc").take(pa.array(text[once]))
                yield _batch(["anchor", "seed", "doc"], windows.anchor[windows.first[once]], windows.seed[once], doc)

    return docs.mapInArrow(emit, "anchor long, seed long, doc long")


def windows_of_seeds(docs: DataFrame, wanted: DataFrame, min_words: int) -> DataFrame:
    """The different windows of the seeds that ``wanted`` lists by document: ``window``, ``doc``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                windows = Windows(part.column("text"), min_words)
                text = windows.text[windows.first]
                chosen = windows.of_seeds(_pairs(text, windows.seed, part.column("open_seeds")))
                text, hashes = windows.text[chosen], windows.hash[chosen]
                _, once = np.unique(mix(hashes + owner_salt(text)), return_index=True)
                yield _batch(["window", "doc"], hashes[once], part.column("doc").take(pa.array(text[once])))

    return docs.join(wanted, "doc").mapInArrow(emit, "window long, doc long")


def remove_repeats(docs: DataFrame, min_words: int) -> DataFrame:
    """Drop the words that repeated seeds and windows cover."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                windows = Windows(part.column("text"), min_words)
                repeated = windows.repeated_in_text()
                text = windows.text[windows.first]
                repeated |= windows.of_seeds(_pairs(text, windows.seed, part.column("repeated_seeds")))
                repeated |= _pairs(windows.text, windows.hash, part.column("repeated_windows"))
                gone, first = windows.covered(repeated), windows.words.first
                total = np.concatenate([[0], np.cumsum(gone)])
                removed = total[first[1:]] - total[first[:-1]]
                kept = []
                for i, value in enumerate(part.column("text")):
                    found = (value.as_py() or "").encode().split()
                    if removed[i]:
                        found = compress(found, ~gone[first[i] : first[i + 1]])
                    kept.append(b" ".join(found))
                yield _batch(
                    ["doc", "n_words", "n_removed", "kept_text"],
                    part.column("doc"),
                    np.diff(first),
                    removed,
                    pa.array(kept, pa.binary()).cast(pa.string()),
                )

    return docs.mapInArrow(emit, "doc long, n_words long, n_removed long, kept_text string")


def substring_dedup(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove each word covered by a window of ``min_words`` words that stands earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same one; windows
    are judged on the input, not on what is left.  Returns one row per input row: the id,
    ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by single spaces.

    A null or empty text has no words.  Rows that share an id are versions of one document
    and don't remove each other's words.  Rows without an id are only cleared of repeats
    within themselves.  Other columns are neither read nor returned.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    # Both joins with texts read the same rows and columns, so Spark shuffles the texts once.
    nameless, docs = docs.filter("doc IS NULL"), docs.filter("doc IS NOT NULL")
    found = seeds(docs, min_words)
    shared = found.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).filter("low < high")
    found = materialize(found.join(shared.select("anchor"), "anchor", "left_semi"))
    earliest = found.groupBy("anchor", "seed").agg(F.min("doc").alias("earliest"))
    several = earliest.groupBy("anchor").agg((F.count("*") > 1).alias("open"))
    judged = found.join(earliest.join(several, "anchor").drop("anchor"), "seed")
    by_doc = materialize(
        judged.filter("doc > earliest OR open")
        .groupBy("doc")
        .agg(
            F.collect_set(F.when(F.col("doc") > F.col("earliest"), F.col("seed"))).alias("repeated_seeds"),
            F.collect_set(F.when(F.col("doc") == F.col("earliest"), F.col("seed"))).alias("open_seeds"),
        )
    )
    singles = windows_of_seeds(docs, by_doc.filter(F.size("open_seeds") > 0).select("doc", "open_seeds"), min_words)
    first = singles.groupBy("window").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).filter("low < high")
    windows = (
        singles.join(first, "window")
        .filter("doc > low")
        .groupBy("doc")
        .agg(F.collect_set("window").alias("repeated_windows"))
    )
    repeats = by_doc.select("doc", "repeated_seeds").join(windows, "doc", "left")
    nothing = F.lit(None).cast("array<long>")
    nameless = nameless.select("doc", "text", nothing.alias("repeated_seeds"), nothing.alias("repeated_windows"))
    named = remove_repeats(docs.join(repeats, "doc", "left"), min_words)
    return named.union(remove_repeats(nameless, min_words)).withColumnRenamed("doc", id_column)


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a checksum of what is left of each document without its repeated passages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return substring_dedup(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256")
    )
