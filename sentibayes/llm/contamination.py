"""Benchmark questions in a corpus, also where their numbers, names or units were changed.

Words are reduced to a template: numbers, units after a number and capitalised names become
typed placeholders, a name of several words only one; other words lose case and outer
punctuation.  A capital that opens a sentence is read both as a name and as a word.  Windows
of templates, and of the words as they are, are joined by hash.  The values behind the
placeholders must then map from the question to the document without contradiction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibayes.llm.columns import unused
from sentibayes.llm.words import gram_owner, grams, mix, multipliers, slices, split_words

WINDOW = 8
# Windows in a row that make a leak (13 words), or half of a shorter question's.
MATCHED_WINDOWS = 6
# Questions of fewer words say too little to be recognised and match nothing.
LEAST_WORDS = 5
# Up to this many question windows are sent to all tasks, which then drop other windows before the join.
SENT_WINDOWS = 2_000_000

UNITS = ["kg", "g", "mg", "km", "m", "cm", "mm", "miles", "feet", "inches", "l", "ml", "litres", "liters",
         "hours", "hour", "minutes", "seconds", "days", "weeks", "years", "degrees", "percent", "dollars",
         "euros", "cents", "mph", "km/h", "pounds", "ounces"]

NUMBER, UNIT, NAME = (mix(np.array([k], np.uint64))[0] for k in (101, 102, 103))
ROWS = "window long, doc long, at int, unit int, size int, template boolean, values array<long>"
# Windows whose readings are made at once.
READ_WINDOWS = 1 << 16
# A value is the hash of a name's first word, 13 bits of its other words, and these three marks.
OPENING, AFTER_OPENING, IS_NUMBER = 1, 2, 4
FIRST_WORD_BIT = 16

_byte = np.arange(256)
LETTER = (
    ((_byte >= 48) & (_byte <= 57)) | ((_byte >= 65) & (_byte <= 90)) | ((_byte >= 97) & (_byte <= 122)) | (_byte > 127)
)
DIGIT = (_byte >= 48) & (_byte <= 57)
SENTENCE_END = np.isin(_byte, [ord(c) for c in ".!?:"])


class Templates:
    """Words of some texts, and the units of their templates: words, placeholders and whole names."""

    def __init__(self, column: pa.Array):
        own, low = split_words(column), split_words(pc.utf8_lower(column))
        start, length, kept = _bare(low)
        closed = start + length < low.start + low.length
        unit_words = split_words(pa.array([" ".join(UNITS)])).hashes()
        low.start, low.length = start, length
        self.word = value = low.hashes()[kept]
        self.first = np.concatenate([[0], np.cumsum(kept)])[low.first]
        text = np.repeat(np.arange(len(column)), np.diff(self.first))
        begins = np.diff(text, prepend=-1) > 0

        seen = np.concatenate([[0], np.cumsum(DIGIT[own.data])])
        number = (seen[own.start + own.length] > seen[own.start])[kept]
        line = np.cumsum(own.data == 10)[own.start]
        opens = _before(SENTENCE_END[own.data[own.start + own.length - 1]]) | (np.diff(line, prepend=0) > 0)
        opens = opens[kept] | begins
        unit = _before(number) & ~begins & ~number & np.isin(value, unit_words)
        capital = _upper(own.data, own.start[kept]) & ~number & ~unit
        name, opening = capital & ~opens, capital & opens
        # Only white space stands between such a word and the one before.
        follows = ~_before(closed[kept]) & ~begins & (np.diff(np.flatnonzero(kept), prepend=-2) == 1)

        head = ~(name & _before(name) & follows)
        self.head = np.flatnonzero(head)
        self.unit_of_word = np.cumsum(head) - 1
        self.unit_first = np.concatenate([[0], np.cumsum(head)])[self.first]
        after = (name & _before(opening) & follows)[self.head]
        in_text = mix(value + text.astype(np.uint64))
        unproven = opening & ~np.isin(in_text, in_text[name])
        self.opening = opening[self.head]
        # Read as a name, an opening word takes the name behind it along.
        self.step = 1 + np.append(after[1:], False)[: len(after)]
        self.slot = (number | unit | name)[self.head]
        self.hash = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, value)))[self.head]
        others = (np.add.reduceat(value, self.head) if len(value) else value) - value[self.head]
        first_word = value[self.head] >> np.uint64(FIRST_WORD_BIT) << np.uint64(FIRST_WORD_BIT)
        marks = unproven[self.head] * OPENING + after * AFTER_OPENING + number[self.head] * IS_NUMBER
        self.value = first_word | (others >> np.uint64(51) << np.uint64(3)) | marks.astype(np.uint64)

    def exact(self, size: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Hash, first word, text and no values of each window of words as they are."""
        at, text = gram_owner(self, size)
        yield grams(self.word, size, salt=size + WINDOW)[at], at, text, None

    def readings(self, size: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Hash, first word, text and read names of each reading of each window of units.

        Readings with more than half placeholders name no question.  Bit ``i`` of the read
        names says that the opening word at place ``i`` is read as a name.
        """
        count = np.maximum(np.diff(self.unit_first) - size + 1, 0)
        texts = np.repeat(np.arange(len(count)), count)
        starts = np.arange(len(texts)) - (np.cumsum(count) - count)[texts] + self.unit_first[texts]
        for i in range(0, len(starts), READ_WINDOWS):
            start, text = starts[i : i + READ_WINDOWS], texts[i : i + READ_WINDOWS]
            window, at = np.arange(len(start)), start
            total, slots, names = np.zeros(len(start), np.uint64), np.zeros(len(start), np.int8), np.zeros(len(start), np.uint8)
            end = self.unit_first[text + 1]
            for place, factor in enumerate(multipliers(size, size + 1)):
                as_name = self.opening[at]
                if place == 0:
                    # With a name behind it, this reading is that of the next window.
                    as_name = as_name & (self.step[at] == 1)
                other = np.flatnonzero(as_name & (slots < size // 2))
                more = at[other]
                parts = (
                    (window, window[other]),
                    (at + 1, more + self.step[more]),
                    (total + self.hash[at] * factor, total[other] + NAME * factor),
                    (slots + self.slot[at], slots[other] + np.int8(1)),
                    (names, names[other] | np.uint8(1 << place)),
                )
                window, at, total, slots, names = (np.concatenate(p) if len(other) else p[0] for p in parts)
                fits = slots <= size // 2
                if place < size - 1:
                    fits &= at < end[window]
                else:
                    fits &= at <= end[window]
                if not fits.all():
                    window, at, total, slots, names = (x[fits] for x in (window, at, total, slots, names))
            yield mix(total), self.head[start[window]], text[window], names

    def values(self, at: np.ndarray, names: np.ndarray | None, size: int) -> pa.Array:
        """The values behind the placeholders of each window, in order."""
        if names is None:
            return pa.array([[]] * len(at), pa.list_(pa.int64()))
        unit = self.unit_of_word[at]
        slot, value = np.zeros((len(at), size), bool), np.zeros((len(at), size), np.uint64)
        for place in range(size):
            as_name = (names >> np.uint8(place) & np.uint8(1)).astype(bool)
            slot[:, place], value[:, place] = self.slot[unit] | as_name, self.value[unit]
            unit = np.minimum(unit + np.where(as_name, self.step[unit], 1), len(self.head) - 1)
        ends = np.concatenate([[0], np.cumsum(slot.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(value[slot].view(np.int64)))


def _before(flags: np.ndarray) -> np.ndarray:
    """The flag of the word before each word."""
    return np.concatenate([[False], flags[:-1]])[: len(flags)]


def _bare(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each word without outer punctuation, and whether anything is left."""
    letter = LETTER[words.data]
    place = np.arange(len(letter))
    last = np.maximum.accumulate(np.where(letter, place, -1)) if len(letter) else place
    following = np.minimum.accumulate(np.where(letter, place, len(letter))[::-1])[::-1] if len(letter) else place
    if not len(words.start):
        return words.start, words.length, np.zeros(0, bool)
    start, end = following[words.start], last[words.start + words.length - 1] + 1
    kept = (end > words.start) & (start < words.start + words.length)
    return np.where(kept, start, words.start), np.where(kept, end - start, 0), kept


def _upper(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether a capital letter, ASCII or Latin-1, stands at each place."""
    if not len(start):
        return np.zeros(0, bool)
    byte, following = data[start], data[np.minimum(start + 1, len(data) - 1)]
    return ((byte >= 65) & (byte <= 90)) | ((byte == 0xC3) & (following >= 0x80) & (following <= 0x9E))


def question_windows(questions: DataFrame) -> DataFrame:
    """Windows of questions, each of ``WINDOW`` words and units or of all that a shorter question has."""
    return _windows(questions, [(n, t) for n in range(LEAST_WORDS, WINDOW + 1) for t in (False, True)], None, True)


def document_windows(docs: DataFrame, kinds: list[tuple[int, bool]], wanted: np.ndarray | None) -> DataFrame:
    """Windows of the given sizes, of templates or not; with ``wanted``, sorted hashes, only those."""
    return _windows(docs, kinds, wanted, False)


def _windows(docs: DataFrame, kinds: list[tuple[int, bool]], wanted: np.ndarray | None, largest: bool) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if wanted is not None:
            # Most hashes are ruled out by their first bits.
            likely = np.zeros(1 << 22, bool)
            likely[wanted >> np.uint64(42)] = True
        for batch in batches:
            for part in slices(batch, "text"):
                units = Templates(part.column("text"))
                for size, template in kinds:
                    for hashes, at, text, names in units.readings(size) if template else units.exact(size):
                        if wanted is not None:
                            found = np.flatnonzero(likely[hashes >> np.uint64(42)])
                            found = found[np.isin(hashes[found], wanted)]
                        elif largest:
                            count = np.diff(units.unit_first if template else units.first)
                            found = np.flatnonzero(np.minimum(count[text], WINDOW) == size)
                        else:
                            found = np.arange(len(hashes))
                        if not len(found):
                            continue
                        hashes, at, text = hashes[found], at[found], text[found]
                        columns = [
                            pa.array(hashes.view(np.int64)),
                            part.column("doc").take(pa.array(text)),
                            pa.array((at - units.first[text]).astype(np.int32)),
                            pa.array((units.unit_of_word[at] - units.unit_first[text]).astype(np.int32)),
                            pa.array(np.full(len(at), size, np.int32)),
                            pa.array(np.full(len(at), template)),
                            units.values(at, None if names is None else names[found], size),
                        ]
                        yield pa.RecordBatch.from_arrays(
                            columns, ["window", "doc", "at", "unit", "size", "template", "values"]
                        )

    return docs.filter("doc IS NOT NULL").mapInArrow(emit, ROWS)


def find_leaks(
    docs: DataFrame,
    questions: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    question_column: str = "text",
) -> DataFrame:
    """Documents that hold a question, one row for each document and question.

    Returns the id, the item, ``matched_windows`` and ``changed``, whether values behind
    placeholders differ.  Null or empty texts, questions of under five words and rows
    without an id match nothing.  Repeated rows count once.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    questions = questions.select(F.col(item_column).cast("long").alias("doc"), F.col(question_column).alias("text"))
    every = question_windows(questions).select(
        "window",
        "size",
        "template",
        F.col("doc").alias("item"),
        F.col("at").alias("item_at"),
        F.col("unit").alias("item_unit"),
        F.col("values").alias("item_values"),
    )
    kinds = sorted((r["size"], r["template"]) for r in every.select("size", "template").distinct().collect())
    templates = F.collect_set(F.when(F.col("template"), F.col("item_at")))
    sizes = every.groupBy("item").agg(F.size(F.collect_set("item_at")).alias("all"), F.size(templates).alias("templates"))
    every = every.drop("size").join(sizes, "item")
    wanted = None
    if every.count() <= SENT_WINDOWS:
        found = every.select("window").distinct().collect()
        wanted = np.sort(np.array([r["window"] for r in found], np.int64).view(np.uint64))
        every = F.broadcast(every)
    met = document_windows(docs, kinds, wanted).drop("size", "template").join(every, "window")

    # One question's copy in a document keeps about one distance between their units; it moves by
    # one where a name that opens a sentence has more words.
    shifts = Window.partitionBy("doc", "item").orderBy("shift")
    met = met.withColumn("shift", F.col("unit") - F.col("item_unit"))
    met = met.withColumn("apart", F.coalesce(F.col("shift") - F.lag("shift").over(shifts) > 1, F.lit(False)).cast("int"))
    met = met.withColumn("copy", F.sum("apart").over(shifts))
    pairs = F.arrays_zip("item_values", "values")

    def marked(value: Column, mark: int) -> Column:
        return value.bitwiseAND(F.lit(mark)) != 0

    def differs(pair: Column) -> Column:
        return F.shiftright(pair["item_values"], 2) != F.shiftright(pair["values"], 2)

    # An opening word that is no name elsewhere in the question may be "What": a window in which
    # it differs supports other windows but is no evidence alone.
    sound = ~F.exists(pairs, lambda p: marked(p["item_values"], OPENING) & differs(p))
    copies = met.groupBy("doc", "item", "all", "templates", "copy").agg(
        F.size(F.collect_set("item_at")).alias("matched"),
        F.size(templates).alias("matched_templates"),
        F.max(sound).alias("sound"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
    )
    # Names and units change together wherever they come up; equal numbers may become different ones.
    firm = F.filter(
        "pairs",
        lambda p: ~marked(p["item_values"], OPENING | AFTER_OPENING | IS_NUMBER) & ~marked(p["values"], AFTER_OPENING),
    )
    mapped = F.array_distinct(
        F.transform(
            firm,
            lambda p: F.struct(
                F.shiftright(p["item_values"], FIRST_WORD_BIT).alias("source"),
                F.shiftright(p["values"], FIRST_WORD_BIT).alias("target"),
            ),
        )
    )
    copies = copies.withColumn("mapped", mapped)
    sources = F.array_distinct(F.transform("mapped", lambda p: p["source"]))

    def enough(matched: str, windows: str) -> Column:
        needed = F.least(F.lit(MATCHED_WINDOWS), F.ceil(F.col(windows) / 2))
        return (F.col(matched) > 0) & (F.col(matched) >= needed)

    leaks = copies.filter(enough("matched", "all") | enough("matched_templates", "templates"))
    leaks = leaks.filter(F.col("sound") & (F.size(sources) == F.size("mapped")))
    return leaks.groupBy(F.col("doc").alias(id_column), F.col("item").alias(item_column)).agg(
        F.max("matched").alias("matched_windows"), F.min(F.exists("pairs", differs)).alias("changed")
    )


def drop_leaks(docs: DataFrame, questions: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no question, with all their columns.

    Null and empty texts hold none and stay.
    """
    name = unused(docs, "leaked_id")[0]
    leaks = find_leaks(docs, questions, id_column, text_column).select(F.col(id_column).alias(name)).distinct()
    return docs.join(leaks, F.col(id_column) == F.col(name), "left_anti")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold questions of the benchmark table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
