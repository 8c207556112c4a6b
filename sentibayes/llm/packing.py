"""Packing of tokenized documents into training sequences of a fixed length.

The plan is made from the histogram of piece lengths, never from documents: best-fit by
decreasing length places whole counts of equal pieces into whole counts of equally filled
sequences.  Its size depends on the sequence length alone.  Pieces then take the planned
slots by joining on their rank within their length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibayes.llm.subwords import byte_tokenizer
from sentibayes.runtime import materialize

SEQUENCE_LENGTH = 1024
END_TOKEN = 2
# Rows that are ranked together; longer runs of equal pieces are dealt over several tasks.
ROWS_PER_BUCKET = 100_000

PIECE = "doc long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(length: int, sequence_length: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, but for the first that takes the rest."""
    first = length % sequence_length or sequence_length
    ends = range(first, length + 1, sequence_length)
    return [(max(end - sequence_length, 0), min(end, sequence_length)) for end in ends]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, sequence_length: int, end_token: int) -> DataFrame:
    """One row for each piece of each document, with a checksum of its token ids."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                ids = np.array([*tokenizer.encode(text.as_py() or ""), end_token], "<u4").tobytes()
                for i, (start, length) in enumerate(cut_pieces(len(ids) // 4, sequence_length)):
                    rows.append((doc, i, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(emit, PIECE)


def plan_slots(counts: Iterable[tuple[int, int]], sequence_length: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over (length, count) pairs.

    Returns rows (length, first rank, end rank, first sequence, offset): pieces of that
    length and those ranks go to consecutive sequences, all at that offset.
    """
    rooms: list[int] = []  # sorted room left in open sequences
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # runs (first sequence, count) with that room
    slots, sequences = [], 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if not groups[room]:
                insort(rooms, room)
            groups[room].append((first, count))

    for length, count in sorted(counts, reverse=True):
        rank = 0
        while rank < count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, first, free = sequence_length, sequences, count - rank
                # As many pieces side by side as fit, in as few new sequences as needed.
                free = -(-free // (sequence_length // length))
                sequences += free
            else:
                room = rooms[at]
                first, free = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
            used = min(free, count - rank)
            slots.append((length, rank, rank + used, first, sequence_length - room))
            rank += used
            leave(room - length, first, used)
            leave(room, first + used, free - used)
    return slots


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``sequence_length``.

    A document is its text's tokens and ``end_token``; one that is longer than a sequence is
    cut into full pieces, of which the first may be shorter.  Returns one row per piece: the
    id, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32`` of the little-endian 32-bit ids, ``sequence_id`` and ``offset`` there.
    Sequences are filled from 0 without gaps.

    A null text is an empty one and takes one token.  Repeated rows and rows without an id
    are packed like all others.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    pieces = tokenized_pieces(docs, tokenizer_file, sequence_length, end_token)
    pieces = materialize(pieces.withColumn("row", F.monotonically_increasing_id()))
    # At most sequence_length rows come to the driver.
    counts = [(r["length"], r["count"]) for r in pieces.groupBy("length").count().collect()]
    slots = pieces.sparkSession.createDataFrame(
        plan_slots(counts, sequence_length) or [(0, 0, 0, 0, 0)],
        "length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    # Ranks within a length are counted in buckets, so that a common length is no single task's.
    buckets = max(1, sum(n for _, n in counts) // ROWS_PER_BUCKET)
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "bucket").agg(F.count("*").alias("size"))
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row")) - 1
    ranked = pieces.withColumn("inside", inside).join(sizes, ["length", "bucket"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("inside"))
    # The plan's size is bounded by the sequence length, not by the data.
    placed = ranked.join(F.broadcast(slots), "length").filter("rank >= first_rank AND rank < end_rank")
    return placed.select(
        F.col("doc").alias(id_column),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens, with the tokenizer that TOKENIZER_DIR holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
