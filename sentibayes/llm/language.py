"""Language of texts by a bidirectional gated recurrent network over their bytes.

The network reads lower-cased text in segments, forwards and backwards, and gives each byte
chances for every language; their mean over the whole text is the text's.  It is trained in
numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibayes.llm.holdout import held_out
from sentibayes.llm.words import slices, text_buffers

UNITS = 8
SEGMENT = 48
# Segments that are read at once.
WIDTH = 2048
# For training: documents of each language, and places in each at which a segment is taken.
DOCUMENTS_PER_LANGUAGE, PLACES = 400, 6
# How many times as many are ranked, so that a language hardly ever gets too few.
SAMPLE_MARGIN = 4
STEPS, BATCH, RATE = 350, 128, 0.02
UNKNOWN = "und"


@dataclass
class Network:
    """Weights of both directions, stacked on the first axis: gates are update, reset and candidate."""

    languages: list[str]
    read: np.ndarray  # 2 x 256 x 3 units
    recur: np.ndarray  # 2 x units x 3 units
    out: np.ndarray  # 2 x units x languages
    bias: np.ndarray  # languages

    def weights(self) -> list[np.ndarray]:
        return [self.read, self.recur, self.out, self.bias]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read_states(data: np.ndarray, read: np.ndarray, recur: np.ndarray, keep: bool = False):
    """States after each of the bytes ``data`` (steps x segments), with the gates if kept."""
    steps, width = data.shape
    units = recur.shape[0]
    states = np.zeros((steps + 1, width, units), np.float32)
    gates = []
    both, last = recur[:, : 2 * units], recur[:, 2 * units :]
    for t in range(steps):
        state, given = states[t], read[data[t]]
        gate = _sigmoid(given[:, : 2 * units] + state @ both)
        update, reset = gate[:, :units], gate[:, units:]
        new = np.tanh(given[:, 2 * units :] + (reset * state) @ last)
        np.add(state, update * (new - state), out=states[t + 1])
        if keep:
            gates.append((update, reset, new))
    return states, gates


def chances(data: np.ndarray, net: Network) -> np.ndarray:
    """Chance of each language at each byte of ``data`` (steps x segments)."""
    ahead, _ = read_states(data, net.read[0], net.recur[0])
    back, _ = read_states(data[::-1], net.read[1], net.recur[1])
    # Languages come first while their scores are compared, which keeps numpy's inner loops long.
    units = ahead.shape[2]
    score = net.out[0].T @ ahead[1:].reshape(-1, units).T + net.out[1].T @ back[:0:-1].reshape(-1, units).T
    score += net.bias[:, None]
    score = np.exp(score - score.max(axis=0))
    return (score / score.sum(axis=0)).T.reshape(*data.shape, -1)


def slopes(data: np.ndarray, language: np.ndarray, net: Network) -> list[np.ndarray]:
    """Gradients of the mean log-loss over all positions, by backpropagation through time."""
    steps, width = data.shape
    units = net.recur.shape[1]
    error = chances(data, net)
    error[:, np.arange(width), language] -= 1
    error /= steps * width
    out = [np.zeros_like(w) for w in net.weights()]
    out[3] += error.sum(axis=(0, 1))
    for side, order in enumerate((data, data[::-1])):
        loss = error if side == 0 else error[::-1]
        states, gates = read_states(order, net.read[side], net.recur[side], keep=True)
        out[2][side] = np.einsum("tnu,tnl->ul", states[1:], loss)
        later = np.zeros((width, units), np.float32)
        both, last = net.recur[side][:, : 2 * units], net.recur[side][:, 2 * units :]
        for t in range(steps - 1, -1, -1):
            (update, reset, new), state = gates[t], states[t]
            later = later + loss[t] @ net.out[side].T
            d_new = later * update * (1 - new**2)
            d_held = d_new @ last.T
            d_update = later * (new - state) * update * (1 - update)
            d_reset = d_held * state * reset * (1 - reset)
            d_gate = np.hstack([d_update, d_reset])
            np.add.at(out[0][side], order[t], np.hstack([d_gate, d_new]))
            out[1][side][:, : 2 * units] += state.T @ d_gate
            out[1][side][:, 2 * units :] += (reset * state).T @ d_new
            later = later * (1 - update) + d_held * reset + d_gate @ both.T
    return out


def train(segments: np.ndarray, language: np.ndarray, languages: list[str], seed: int = 0) -> Network:
    """Fit a network to segments (rows of bytes) and the numbers of their languages, by Adam."""
    draw = np.random.default_rng(seed)
    shapes = [(2, 256, 3 * UNITS), (2, UNITS, 3 * UNITS), (2, UNITS, len(languages)), (len(languages),)]
    net = Network(languages, *(draw.normal(0, 0.3, s).astype(np.float32) for s in shapes))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    by_language = [np.flatnonzero(language == i) for i in range(len(languages))]
    for step in range(1, STEPS + 1 if len(languages) > 1 else 1):
        at = np.concatenate([draw.choice(rows, -(-BATCH // len(languages))) for rows in by_language])
        for weight, slope, (one, two) in zip(net.weights(), slopes(segments[at].T, language[at], net), moments):
            one += 0.1 * (slope - one)
            two += 0.01 * (slope**2 - two)
            rate = RATE * (1 - step / (STEPS + 1))
            weight -= rate * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-8)
    return net


def fit_languages(docs: DataFrame) -> Network:
    """Train on columns ``text`` and ``lang`` of a bounded sample: for each language the documents
    with the least hashes, each with segments from places spread over its whole text.

    A language's documents are counted first, and only those with hashes so small that a few
    times as many as wanted are left are cut into segments, shuffled and ranked.
    """
    counts = docs.filter("lang IS NOT NULL").groupBy("lang").agg(F.count("*").alias("documents"))
    docs = docs.filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").withColumn("hash", F.xxhash64("text"))
    share = F.col("hash") / F.lit(2.0**64) + 0.5
    docs = docs.join(F.broadcast(counts), "lang")  # one row per language
    docs = docs.filter(share * F.col("documents") < SAMPLE_MARGIN * DOCUMENTS_PER_LANGUAGE)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "places"))
    room = F.greatest(F.length("text") - SEGMENT, F.lit(0))
    places = [F.substring("text", (room * i / (PLACES - 1)).cast("int") + 1, F.lit(SEGMENT)) for i in range(PLACES)]
    docs = docs.select("lang", "hash", F.array(*places).alias("places"))
    some = docs.withColumn("rank", rank).filter(F.col("rank") <= DOCUMENTS_PER_LANGUAGE)
    rows = sorted((r["lang"], place) for r in some.select("lang", "places").collect() for place in r["places"])
    languages = sorted({lang for lang, _ in rows})
    data = np.full((len(rows), SEGMENT), 32, np.uint8)
    for i, (_, text) in enumerate(rows):
        found = np.frombuffer(text.lower().encode()[:SEGMENT], np.uint8)
        data[i, : len(found)] = found
    return train(data, np.array([languages.index(lang) for lang, _ in rows], int), languages)


def text_chances(column: pa.Array, net: Network) -> np.ndarray:
    """Mean chance of each language over all bytes of each text; zeros for an empty one."""
    data, offsets = text_buffers(pc.utf8_lower(column))
    length = np.diff(offsets)
    segments = -(-length // SEGMENT)
    owner = np.repeat(np.arange(len(length)), segments)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(segments) - segments, segments)
    begin = offsets[owner] + nth * SEGMENT
    end = np.minimum(begin + SEGMENT, offsets[owner + 1])
    total = np.zeros((len(length), len(net.languages)))
    steps = np.arange(SEGMENT)[:, None]
    for i in range(0, len(owner), WIDTH):
        at = begin[i : i + WIDTH] + steps
        inside = at < end[i : i + WIDTH]
        found = chances(np.where(inside, data[np.minimum(at, len(data) - 1)], np.uint8(32)), net)
        np.add.at(total, owner[i : i + WIDTH], np.einsum("tnl,tn->nl", found, inside.astype(np.float32)))
    return total / np.maximum(length, 1)[:, None]


def identify(docs: DataFrame, net: Network, text_column: str = "text") -> DataFrame:
    """Replace the text of every row by ``lang_pred`` and its ``score`` from 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text for a
    network without languages.  Other columns are kept.
    """
    kept = [c for c in docs.columns if c not in (text_column, "lang_pred", "score")]
    docs = docs.select(*kept, F.col(text_column).alias("_text"))
    schema = docs.drop("_text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    names = np.array([*net.languages, UNKNOWN], object)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                column = part.column("_text")
                letters = pc.match_substring_regex(column, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                best, score = np.full(len(column), -1), np.zeros(len(column))
                if net.languages:
                    chance = text_chances(column, net)
                    best, score = np.where(letters, chance.argmax(axis=1), -1), chance.max(axis=1) * letters
                columns = [pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], [*kept, "lang_pred", "score"])

    return docs.mapInArrow(emit, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, from a model of the documents that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    net = fit_languages(docs.filter(~held_out(F.col("doc_id"))).select("text", "lang"))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), net)
