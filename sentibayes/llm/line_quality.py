"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own measures and those of its neighbours; labels
of consecutive lines depend on each other.  Forward-backward marginals, weighted by line
length, make up a document's score.  The field is trained in numpy on labelled documents,
whose lines take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibayes.llm.holdout import held_out
from sentibayes.llm.words import mix, slices, split_words

# The model is fitted on this many labelled documents at most, taken in the order of a hash of their ids.
TRAINING_DOCUMENTS = 6000
# Lines of one document, from its middle, that training reads at most.
TRAINING_LINES = 400
STEPS, RATE, DECAY = 300, 0.05, 1e-4
THRESHOLD = 0.7

_byte = np.arange(256)
CLASSES = [
    ((_byte >= 65) & (_byte <= 90)),  # capitals
    ((_byte >= 97) & (_byte <= 122)) | (_byte >= 0xC2),  # other letters; later bytes of a character don't count
    ((_byte >= 48) & (_byte <= 57)),
    np.isin(_byte, [ord(c) for c in "#*$%&|<>~^=+_{}[]\\@"]),
    np.isin(_byte, [ord(c) for c in "!?"]),
]
MEASURES = len(CLASSES) + 6


class Lines:
    """Measures of all lines with a word, and which texts they belong to."""

    def __init__(self, column: pa.Array):
        words = split_words(column)
        owner = words.text_of_word()
        breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
        line = breaks[words.start] if len(words.start) else words.start
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])
        head = np.flatnonzero(new)
        self.texts = len(words.first) - 1
        self.first = np.searchsorted(owner[head], np.arange(self.texts + 1))
        if not len(head):
            self.size, self.values = np.zeros(0), np.zeros((0, 3 * MEASURES), np.float32)
            return
        count = np.diff(np.append(head, len(line)))
        letters = np.add.reduceat(words.length, head).astype(float)
        self.size = letters
        hashes = words.hashes()
        again = np.zeros(len(hashes))
        again[1:] = (hashes[1:] == hashes[:-1]) & ~new[1:]
        place = np.arange(len(hashes)) - np.repeat(head, count)
        whole = np.add.reduceat(hashes * (mix(place.astype(np.uint64)) | np.uint64(1)), head)
        key = mix(whole + mix(owner[head].astype(np.uint64)))
        _, once = np.unique(key, return_index=True)
        repeated = np.ones(len(head))
        repeated[once] = 0
        edges = words.start[head]
        measures = [np.add.reduceat(c[words.data], edges, dtype=np.int64) / letters for c in CLASSES]
        measures += [
            np.add.reduceat(again, head) / count,
            repeated,
            np.log1p(count) / 5,
            np.minimum(letters / count, 20) / 10,
            count == 1,
            np.ones(len(head)),
        ]
        own = np.stack(measures, axis=1).astype(np.float32)
        before, after = np.zeros_like(own), np.zeros_like(own)
        same = owner[head][1:] == owner[head][:-1]
        before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
        self.values = np.hstack([own, before, after])


class Chains:
    """Chains of different lengths, walked step by step for all of them at once."""

    def __init__(self, first: np.ndarray):
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        self.start, self.length = first[:-1][order], length[order]
        self.longest = int(length.max(initial=0))
        self.active = np.searchsorted(-self.length, -np.arange(self.longest), side="left")

    def marginals(self, emission: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each label at each line, and the expected number of each pair of labels."""
        weight = np.exp(emission - emission.max(axis=1, keepdims=True, initial=-np.inf))
        move = np.exp(change)
        ahead, back = np.ones_like(weight), np.ones_like(weight)
        for step in range(self.longest):
            at = self.start[: self.active[step]] + step
            ahead[at] = weight[at] * (ahead[at - 1] @ move if step else 1)
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        for step in range(self.longest - 2, -1, -1):
            at = self.start[: self.active[step + 1]] + step
            back[at] = (weight[at + 1] * back[at + 1]) @ move.T
            back[at] /= back[at].sum(axis=1, keepdims=True)
        chance = ahead * back
        chance /= chance.sum(axis=1, keepdims=True)
        inner = np.ones(len(weight), bool)
        inner[self.start[self.length > 0]] = False
        at = np.flatnonzero(inner)
        pairs = ahead[at - 1][:, :, None] * move * (weight[at] * back[at])[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        return chance, pairs.sum(axis=0)


def train(values: np.ndarray, first: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the measures for both labels and of label changes, by gradient ascent (Adam)."""
    chains = Chains(first)
    length = np.diff(first)
    line = np.repeat(labels, length)
    truth = np.eye(2)[line]
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels, labels), np.maximum(length - 1, 0))
    weights = [np.zeros((values.shape[1], 2)), np.zeros((2, 2))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, STEPS + 1):
        chance, pairs = chains.marginals(values @ weights[0], weights[1])
        slopes = [values.T @ (truth - chance), seen - pairs]
        for i, slope in enumerate(slopes):
            slope = slope / max(len(line), 1) - DECAY * weights[i]
            one, two = moments[i]
            one += 0.1 * (slope - one)
            two += 0.01 * (slope**2 - two)
            weights[i] = weights[i] + RATE * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-9)
    return weights[0], weights[1]


def measured(docs: DataFrame) -> DataFrame:
    """Measures of up to TRAINING_LINES consecutive lines of each text as float bytes, for training."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines = Lines(part.column("text"))
                starts = lines.first[:-1] + np.maximum(np.diff(lines.first) - TRAINING_LINES, 0) // 2
                ends = np.minimum(starts + TRAINING_LINES, lines.first[1:])
                rows = [lines.values[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(rows, pa.binary())], ["label", "lines"])

    return docs.mapInArrow(emit, "label int, lines binary")


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Train on up to ``most`` labelled documents; both tables have columns ``id`` and ``text`` or ``label``."""
    labels = labels.filter("id IS NOT NULL AND label IN (0, 1)")
    some = labels.orderBy(F.xxhash64("id"), "id", "label").limit(most)
    rows = measured(docs.join(F.broadcast(some), "id").select("label", "text")).collect()
    rows = sorted(((r["label"], bytes(r["lines"])) for r in rows if r["lines"]), reverse=True)
    values = np.frombuffer(b"".join(x for _, x in rows), np.float32).reshape(-1, 3 * MEASURES)
    sizes = [len(x) // (12 * MEASURES) for _, x in rows]
    return train(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), np.array([y for y, _ in rows], int))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text_column: str = "text") -> DataFrame:
    """Replace the text of every row by its ``score`` from 0 (bad) to 1 (good).

    Null texts and texts without words score 0.  Other columns are kept.
    """
    kept = [c for c in docs.columns if c not in (text_column, "score")]
    docs = docs.select(*kept, F.col(text_column).alias("_text"))
    schema = docs.drop("_text").withColumn("score", F.lit(0.0)).schema

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                lines = Lines(part.column("_text"))
                score = np.zeros(lines.texts)
                if len(lines.values):
                    chance, _ = Chains(lines.first).marginals(lines.values @ model[0], model[1])
                    owner = np.repeat(np.arange(lines.texts), np.diff(lines.first))
                    total = np.bincount(owner, lines.size, lines.texts)
                    score = np.bincount(owner, lines.size * chance[:, 1], lines.texts) / np.maximum(total, 1)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(np.clip(score, 0, 1))], [*kept, "score"])

    return docs.mapInArrow(emit, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, from a model of the labels that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    labels = labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
    model = fit_quality(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    scored = score_quality(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
