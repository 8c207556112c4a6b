"""Alignment of the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so each token of one overlaps one or more of the other.
An overlap is a link, and the number of documents in which two token ids are linked says how
well they correspond.

Documents are indexed in segments.  A segment holds for each pair of linked ids a compressed
bitmap of its documents, and planes with the binary digits of the number of links in each of
them.  Counts of bitmaps are added up over all segments, which hold different documents, and
the totals go back to the segments, whose bitmaps hand them on to the documents.  So pairs
are moved once per segment, not once per document.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sentibayes.llm.subwords import byte_tokenizer
from sentibayes.runtime import new_output_dir

# Words whose alignment a Python worker remembers.
REMEMBERED_WORDS = 300_000
# A segment ends with the document that reaches one of these numbers.
SEGMENT_LINKS = 3_000_000
SEGMENT_DOCUMENTS = 32_768
# A pair in more than one of so many documents of a segment has a plain bitmap, others a list of set bits.
SPARSE = 16

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
# Space for each of the three counts that are added up as one number.
_FIELD = 40


class Aligner:
    """Alignment of single texts by a byte-level BPE file and a sentencepiece model.

    Tokens never reach across a single space between two other characters, so the
    alignment of each different word is worked out once.
    """

    def __init__(self, byte_file: str, piece_file: str):
        self.byte_level = byte_tokenizer(byte_file)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.bytes_a = self.byte_level.token_bytes
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.known: dict[str, tuple[str, bytes, int] | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _aligned(self, text: str, ids_b: list[int]) -> tuple[str, bytes, int] | None:
        """Groups, links and counts of a text that begins with a space; None if the bytes differ."""
        ids_a = self.byte_level.encode(text, special_tokens=False)
        tokens_a, tokens_b = [self.bytes_a[i] for i in ids_a], [self.bytes_b[i] for i in ids_b]
        data = text.encode()
        if b"".join(tokens_a) != data or b"".join(tokens_b) != data:
            return None
        groups, links = [], []
        a = b = first_a = first_b = 0
        end_a, end_b = len(tokens_a[0]), len(tokens_b[0])
        while True:
            links.append(ids_a[a] << 32 | ids_b[b])
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a:
                a += 1
            if step_b:
                b += 1
            if step_a and step_b:
                groups.append(f"{','.join(map(str, ids_a[first_a:a]))}|{','.join(map(str, ids_b[first_b:b]))}")
                first_a, first_b = a, b
                if a == len(ids_a):
                    break
            if step_a:
                end_a += len(tokens_a[a])
            if step_b:
                end_b += len(tokens_b[b])
        counts = len(ids_a) | len(ids_b) << _FIELD | len(groups) << 2 * _FIELD
        return ";".join(groups), np.array(links, np.int64).tobytes(), counts

    def align(self, text: str) -> tuple[str, bytes, int] | None:
        """The groups of a text as decimal ids, its links as 64-bit numbers, and packed counts."""
        if not text:
            return None
        whole = " " + text
        words = whole.replace(" ", "\0 ").split("\0")[1:] if "\0" not in text else []
        # White space at the end of a word would join that of the next.
        if not words or any(len(w) == 1 or w[1].isspace() or w[-1].isspace() for w in words):
            return self._aligned(whole, self.pieces.encode(text))
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
                new = list(set(words))
            for word, ids in zip(new, self.pieces.encode([word[1:] for word in new], num_threads=1)):
                self.known[word] = self._aligned(word, ids)
        parts = [self.known[word] for word in words]
        if None in parts:
            return None
        groups, links, counts = zip(*parts)
        return ";".join(groups), b"".join(links), sum(counts)


@functools.cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of two files, with what it remembers, for all tasks of a Python process."""
    return Aligner(byte_file, piece_file)


def pack_postings(links: list[bytes]) -> dict:
    """The pairs of a segment in order, with bitmaps of their documents and planes of link counts."""
    sizes = np.array([len(x) // 8 for x in links])
    pair = np.frombuffer(b"".join(links), np.int64)
    pairs, pair = np.unique(pair, return_inverse=True)
    key = np.sort(pair * len(links) + np.repeat(np.arange(len(links)), sizes))
    first = np.flatnonzero(np.diff(key, prepend=-1))
    number = np.diff(first, append=len(key))
    pair, doc = np.divmod(key[first], max(len(links), 1))
    documents = np.bincount(pair, minlength=len(pairs))
    dense = documents * SPARSE > len(links)
    in_dense = dense[pair]
    bits = np.zeros((int(dense.sum()), len(links)), bool)
    bits[(np.cumsum(dense) - 1)[pair[in_dense]], doc[in_dense]] = True
    digits = int(number.max()).bit_length() if len(number) else 0
    return {
        "pairs": pairs,
        "documents": documents,
        "links": np.bincount(pair, number, len(pairs)).astype(np.int64),
        "bitmaps": np.packbits(bits).tobytes(),
        "set_bits": doc[~in_dense].astype("<u2").tobytes(),
        "planes": [np.packbits(number >> i & 1).tobytes() for i in range(digits)],
    }


def unpack_postings(segment: dict, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair position, document and number of links of each posting of a segment of ``size`` documents."""
    documents = np.asarray(segment["documents"])
    dense = documents * SPARSE > size
    pair = np.repeat(np.arange(len(documents)), documents)
    in_dense = dense[pair]
    doc = np.empty(len(pair), np.int64)
    doc[~in_dense] = np.frombuffer(segment["set_bits"], "<u2")
    bits = np.unpackbits(np.frombuffer(segment["bitmaps"], np.uint8), count=int(dense.sum()) * size)
    doc[in_dense] = np.nonzero(bits.reshape(-1, size))[1] if size else 0
    number = np.zeros(len(pair), np.int64)
    for i, plane in enumerate(segment["planes"]):
        number |= np.unpackbits(np.frombuffer(plane, np.uint8), count=len(pair)).astype(np.int64) << i
    return pair, doc, number


def index_documents(docs: DataFrame, byte_file: str, piece_file: str, id_column: str, text_column: str) -> DataFrame:
    """Tokenize and align all documents: one row per segment."""
    doc = T.StructType(
        [
            T.StructField("id", docs.schema[id_column].dataType),
            *[T.StructField(name, T.LongType()) for name in COUNTS],
            T.StructField("groups_sha256", T.StringType()),
        ]
    )
    schema = T.StructType(
        [
            T.StructField("segment", T.LongType()),
            T.StructField("docs", T.ArrayType(doc)),
            T.StructField("pairs", T.ArrayType(T.LongType())),
            T.StructField("documents", T.ArrayType(T.LongType())),
            T.StructField("links", T.ArrayType(T.LongType())),
            T.StructField("bitmaps", T.BinaryType()),
            T.StructField("set_bits", T.BinaryType()),
            T.StructField("planes", T.ArrayType(T.BinaryType())),
        ]
    )
    arrow = to_arrow_schema(schema)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(byte_file, piece_file).align
        segment = TaskContext.get().partitionId() << 32
        rows, links, total = [], [], 0

        def packed() -> pa.RecordBatch:
            row = {"segment": segment, "docs": rows, **pack_postings(links)}
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in arrow], schema=arrow)

        for batch in batches:
            for name, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                groups, found, counts = align(text.as_py() or "") or ("", b"", 0)
                numbers = [counts >> i * _FIELD & (1 << _FIELD) - 1 for i in range(3)]
                digest = hashlib.sha256(groups.encode()).hexdigest() if found else ""
                rows.append(dict(zip(["id", *COUNTS, "groups_sha256"], [name, *numbers, len(found) // 8, digest])))
                links.append(found)
                total += len(found) // 8
                if total >= SEGMENT_LINKS or len(rows) == SEGMENT_DOCUMENTS:
                    yield packed()
                    segment, rows, links, total = segment + 1, [], [], 0
        if rows:
            yield packed()

    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return named.mapInArrow(emit, schema)


def segment_pairs(index: DataFrame) -> DataFrame:
    """One row ``segment, pair, documents, links`` for each pair of ids in each segment."""
    return index.select("segment", F.inline(F.arrays_zip("pairs", "documents", "links"))).withColumnRenamed(
        "pairs", "pair"
    )


def count_pairs(index: DataFrame) -> DataFrame:
    """All linked pairs: ``pair``, ``a`` and ``b`` (ids), ``documents``, ``links`` and ``best``.

    ``best`` says whether no other pair of ``a`` is in more documents.
    """
    counts = segment_pairs(index).groupBy("pair").agg(
        F.sum("documents").alias("documents"), F.sum("links").alias("links")
    )
    counts = counts.withColumn("a", F.shiftright("pair", 32)).withColumn("b", F.col("pair").bitwiseAND(2**32 - 1))
    highest = F.max("documents").over(Window.partitionBy("a"))
    return counts.withColumn("best", F.col("documents") == highest)


def score_documents(index: DataFrame) -> DataFrame:
    """Return the pairs' counts to the documents that hold them."""
    doc = index.schema["docs"].dataType.elementType
    schema = T.StructType([*doc.fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    arrow, kept = to_arrow_schema(schema), doc.fieldNames()
    totals = count_pairs(index).select("pair", F.col("documents").alias("total"), "best")
    returned = segment_pairs(index).select(F.col("segment").alias("holder"), "pair").join(totals, "pair")

    def score(segments: pa.Table, totals: pa.Table) -> pa.Table:
        tables = []
        for segment in segments.to_batches():
            for i in range(segment.num_rows):
                docs = segment.column("docs")[i].values
                one = {
                    "documents": segment.column("documents")[i].values.to_numpy(),
                    "bitmaps": segment.column("bitmaps")[i].as_py(),
                    "set_bits": segment.column("set_bits")[i].as_py(),
                    "planes": segment.column("planes")[i].as_py(),
                }
                pair, doc, number = unpack_postings(one, len(docs))
                order = np.argsort(totals.column("pair").to_numpy())
                total = totals.column("total").to_numpy()[order]
                best = totals.column("best").to_numpy()[order].astype(bool)
                sums, bests = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
                if len(pair):
                    np.add.at(sums, doc, total[pair] * number)
                    np.add.at(bests, doc, best[pair] * number)
                columns = [docs.field(name) for name in kept]
                tables.append(pa.Table.from_arrays([*columns, pa.array(bests), pa.array(sums)], schema=arrow))
        return pa.concat_tables(tables) if tables else arrow.empty_table()

    return index.groupBy("segment").cogroup(returned.groupBy("holder")).applyInArrow(score, schema)


def align_documents(
    docs: DataFrame,
    byte_file: str,
    piece_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Align the tokens of two tokenizers in every document.

    Tokenizer A is a byte-level BPE file and reads a space and the text; B is a sentencepiece
    model, which adds that space itself.  Returns one row per row of ``docs``: the id;
    ``n_a`` and ``n_b``, the numbers of tokens; ``n_groups``, the parts between places where
    tokens of both end; ``n_links``, the overlapping pairs of tokens; ``groups_sha256``, a
    checksum of the groups; ``n_best``, the links to the token of B that goes with their token
    of A in most documents; and ``count_sum``, the numbers of documents that hold the pairs of
    ids, added up over the links.

    A text that is null or empty, or that one of the tokenizers changes, has no tokens: all
    numbers are 0 and the checksum is empty.  Repeated rows are documents of their own.
    """
    path = new_output_dir(docs.sparkSession, "token-alignment")
    index_documents(docs, byte_file, piece_file, id_column, text_column).write.parquet(path)
    return score_documents(docs.sparkSession.read.parquet(path)).withColumnRenamed("id", id_column)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token alignment of all documents, with the tokenizers that TOKENIZER_DIR holds."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    byte_file, piece_file = (os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_documents(docs, byte_file, piece_file)
