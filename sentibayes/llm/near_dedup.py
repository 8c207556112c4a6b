"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

BagMinHash signatures: every shingle starts a Poisson process of points, each in a random
register, with a rate equal to how often the shingle comes.  Counts are discretised into
the blocks 1, 2, 3-4, 5-8, ...; a block has one process, whose points are thinned to the levels that
the count reaches.  A register keeps its earliest point, and two documents agree there with a
chance equal to their similarity.  Signatures are cut into bands, documents that share a band
are candidates, and each candidate pair is verified on the shingles themselves.

A large group doesn't give all its pairs: its members are held against the most connected one,
and only those still in different classes then are compared with each other, within tasks of
bounded memory that give back just the links that join classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibayes.llm.columns import unused
from sentibayes.llm.words import gram_owner, grams, mix, slices, split_words
from sentibayes.runtime import materialize

SHINGLE = 5
SIMILARITY = 0.8
# At similarity 0.8 a pair shares no band with a chance of (1 - 0.8 ** ROWS) ** BANDS, below 1e-5.
BANDS, ROWS = 30, 5
# Band groups of up to this many texts are compared in full.
SMALL_GROUP = 24
# Larger groups are compared in blocks of about this many bytes, each member counting its text and signature.
BLOCK_BYTES, MEMBER_BYTES = 2 << 20, 1000
# At similarity 0.8 the share of equal registers is below 0.68 with a chance of less than 0.001.
LEAST_AGREEMENT = 0.68


def shingle_bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each different shingle; a shorter text is one shingle."""
    words = split_words(column)
    hashes = words.hashes()
    at, text = gram_owner(words, SHINGLE)
    found = grams(hashes, SHINGLE)[at]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(np.diff(words.first) == size)
        found = np.concatenate([found, grams(hashes, size, salt=size)[words.first[short]]])
        text = np.concatenate([text, short])
    key = mix(found + mix(text.astype(np.uint64) + np.uint64(1)))
    _, first, count = np.unique(key, return_index=True, return_counts=True)
    return text[first], found[first], count


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((seed >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Earliest point of each register for each text, infinite for a text without shingles."""
    first = np.full((texts, registers), np.inf)
    weight = np.bincount(text, count, texts)
    # Until then all registers have a point, with a chance of about 95 %; other texts go on for longer.
    horizon = registers * (np.log(registers) + 3) / np.maximum(weight, 1)
    open_texts = weight > 0
    blocks = [(0, 1)] + [(1 << i, 1 << i) for i in range(int(count.max(initial=1) - 1).bit_length())]
    while open_texts.any():
        for k, (low, size) in enumerate(blocks):
            chosen = np.flatnonzero((count > low) & open_texts[text])
            owner, reach = text[chosen], count[chosen]
            seed = mix(shingle[chosen] + np.uint64(k << 8))
            time, end = np.zeros(len(chosen)), horizon[owner]
            while len(seed):
                seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(_uniform(seed)) / size
                on = time <= end
                seed, time, end, owner, reach = seed[on], time[on], end[on], owner[on], reach[on]
                place = mix(seed + np.uint64(1))
                register = (place >> np.uint64(32)) % np.uint64(registers)
                level = low + ((place & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
                taken = level < reach
                np.minimum.at(first, (owner[taken], register[taken].astype(np.int64)), time[taken])
        open_texts &= np.isinf(first).any(axis=1)
        horizon = horizon * 2
    return first


def band_keys(first: np.ndarray) -> np.ndarray:
    """One 64-bit key for each text and band."""
    values = first.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(len(first), BANDS, ROWS)
    key = np.zeros((len(first), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key + values[:, :, i])
    return key


def signed_texts(texts: DataFrame) -> DataFrame:
    """The ``node`` of each text that has words, its band keys ``bands`` and its ``signature``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, shingle, count = shingle_bags(part.column("text"))
                first = signatures(text, shingle, count, part.num_rows, BANDS * ROWS)
                some = np.flatnonzero(~np.isinf(first).any(axis=1))
                keys = pa.array(band_keys(first[some]).reshape(-1).view(np.int64))
                ends = pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS)
                short = (mix(first[some].astype(np.float32).view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
                columns = [part.column("node").take(pa.array(some)), pa.ListArray.from_arrays(ends, keys)]
                signature = pa.array([row.tobytes() for row in short], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, signature], ["node", "bands", "signature"])

    return texts.mapInArrow(emit, "node long, bands array<long>, signature binary")


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose texts reach the similarity, counted on all shingles."""
    # A text that is in very many pairs is joined last, where adaptive execution can split it.
    sided = pairs.join(texts.toDF("a", "text"), "a").join(texts.toDF("b", "other"), "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bags = [shingle_bags(part.column(c)) for c in ("text", "other")]
                keys = [mix(shingle + mix(text.astype(np.uint64) + np.uint64(1))) for text, shingle, _ in bags]
                _, one, two = np.intersect1d(*keys, assume_unique=True, return_indices=True)
                rows = part.num_rows
                shared = np.bincount(bags[0][0][one], np.minimum(bags[0][2][one], bags[1][2][two]), rows)
                total = sum(np.bincount(text, count, rows) for text, _, count in bags) - shared
                alike = pa.array(shared >= similarity * total - 1e-9)
                yield part.select(["a", "b"]).filter(alike)

    return sided.select("a", "b", "text", "other").mapInArrow(verify, "a long, b long")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs to verify from rows (``band``, ``node``, ``size``).

    Small groups give all their pairs, large ones each member with the one that shares most
    bands with other texts.
    """
    ranked = shared.join(shared.groupBy("node").agg(F.sum("size").alias("degree")), "node")
    large = ranked.filter(F.col("size") > SMALL_GROUP)
    central = large.groupBy("band").agg(F.max(F.struct("degree", "node"))["node"].alias("leader"))
    led = large.select("band", "node").join(central, "band").filter("node != leader")
    small = ranked.filter(F.col("size") <= SMALL_GROUP).groupBy("band").agg(F.collect_list("node").alias("nodes"))
    small = small.select(F.explode("nodes").alias("a"), "nodes").select("a", F.explode("nodes").alias("b"))
    pairs = small.filter("a < b").union(led.select(F.least("node", "leader"), F.greatest("node", "leader")))
    return pairs.distinct()


def divided_links(
    shared: DataFrame, classes: DataFrame, signed: DataFrame, bodies: DataFrame, similarity: float
) -> DataFrame:
    """Links between members of large groups that the links found so far leave in different ``classes``.

    Members outside the largest class of their group are held against all others of it, first by
    signature and then on their shingles.  Both sides are cut into blocks of about ``BLOCK_BYTES``,
    so that a task's memory is bounded.  A pair is compared in the first band that it shares, and
    only while its classes are apart, so that a task gives fewer links than it has members.
    """
    weight = bodies.select("node", (F.octet_length("text") + MEMBER_BYTES).alias("bytes"))
    members = shared.filter(F.col("size") > SMALL_GROUP).join(weight, "node").join(classes, "node", "left")
    members = materialize(members.select("band", "node", "bytes", F.coalesce("class", "node").alias("class")))
    groups = members.groupBy("band", "class").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    groups = groups.groupBy("band").agg(F.max(F.struct("n", "class", "bytes")).alias("main"), F.sum("bytes").alias("all"))
    groups = groups.filter("main.bytes < all").select(
        "band",
        F.col("main.class").alias("main"),
        F.ceil((F.col("all") - F.col("main.bytes")) / BLOCK_BYTES).cast("int").alias("rows"),
        F.ceil(F.col("all") / BLOCK_BYTES).cast("int").alias("columns"),
    )
    members = members.join(groups, "band").withColumn("apart", F.col("class") != F.col("main"))

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    def side(rows: DataFrame, is_row: bool, row: Column, column: Column) -> DataFrame:
        return rows.select("band", row.alias("row"), column.alias("column"), "node", "class", "apart", F.lit(is_row).alias("is_row"))

    cells = side(members.filter("apart"), True, own("rows"), every("columns"))
    cells = cells.union(side(members, False, every("rows"), own("columns")))
    cells = cells.join(signed, "node").join(bodies, "node")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, group, apart, is_row = (table.column(c).to_numpy().copy() for c in ("node", "class", "apart", "is_row"))
        band = table.column("band")[0].as_py()
        bands = np.array(table.column("bands").to_pylist(), np.int64)
        signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(len(node), -1)
        text, shingle, count = shingle_bags(table.column("text").chunk(0))
        order = np.lexsort((shingle, text))
        text, shingle, count = text[order], shingle[order], count[order]
        first, total = np.searchsorted(text, np.arange(len(node) + 1)), np.bincount(text, count, len(node))
        columns, found = np.flatnonzero(~is_row), []
        for i in np.flatnonzero(is_row):
            # Two members outside the largest class meet twice and are compared once.
            far = columns[(group[columns] != group[i]) & (~apart[columns] | (node[columns] > node[i]))]
            far = far[(signs[far] == signs[i]).mean(axis=1) >= LEAST_AGREEMENT]
            far = far[bands[i][(bands[far] == bands[i]).argmax(axis=1)] == band]
            if not len(far):
                continue
            mine, times = shingle[first[i] : first[i + 1]], count[first[i] : first[i + 1]]
            at = np.concatenate([np.arange(first[j], first[j + 1]) for j in far])
            place = np.minimum(np.searchsorted(mine, shingle[at]), len(mine) - 1)
            both = np.where(mine[place] == shingle[at], np.minimum(times[place], count[at]), 0)
            sizes = first[far + 1] - first[far]
            both = np.add.reduceat(both, np.cumsum(sizes) - sizes)
            for j in far[both >= similarity * (total[i] + total[far] - both) - 1e-9]:
                if group[j] != group[i]:
                    found.append((node[i], node[j]))
                    group[group == group[j]] = group[i]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return cells.groupBy("band", "row", "column").applyInArrow(compare, "a long, b long")


def text_classes(signed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``class`` of each ``node`` whose text is linked to another one."""
    members = signed.select(F.explode("bands").alias("band"), "node")
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    shared = materialize(members.join(sizes, "band"))
    bodies = materialize(texts.join(shared.select("node").distinct(), "node").dropDuplicates(["node"]))
    close = materialize(similar_pairs(candidate_pairs(shared), bodies, similarity))
    classes = components(close)
    more = materialize(divided_links(shared, classes, signed, bodies, similarity))
    return classes if more.isEmpty() else components(close.union(more))


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node of the edges is connected to: ``node``, ``class``."""
    both = materialize(edges.union(edges.select("b", "a")).toDF("node", "other").distinct())
    labels = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("class"))
    labels = materialize(labels)
    while True:
        # The least label around a node, then the label of that label.
        near = both.join(labels.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        new = labels.join(near, "node").select("node", "class", F.least("class", "near").alias("new"))
        jump = labels.toDF("new", "jump")
        new = materialize(new.join(jump, "new", "left").select("node", "class", F.least("new", "jump").alias("new")))
        labels = new.select("node", F.col("new").alias("class"))
        if new.filter("class != new").isEmpty():
            return labels


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """The class of near-duplicates of every row: the id, ``text_hash``, ``class_id`` and ``class_size``.

    Texts are linked when the multisets of their five-word shingles have a Jaccard similarity
    of ``similarity`` or more; a class holds all rows that links connect, and is named after its
    least id.  Equal texts are of one class, null is an empty text.  Texts without words are
    alike only when equal.  A null id names a class only when all its rows have none.
    """
    named = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    named = named.withColumn("node", F.xxhash64("text"))
    texts = named.select("node", "text")
    signed = materialize(signed_texts(texts)).dropDuplicates(["node"])
    nodes = text_classes(materialize(signed), texts, similarity)
    rows = named.select("id", "node").join(nodes, "node", "left")
    rows = materialize(rows.select("id", "node", F.coalesce("class", "node").alias("class")))
    classes = rows.groupBy("class").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(classes, "class").select(F.col("id").alias(id_column), F.col("node").alias("text_hash"), "class_id", "class_size")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each class of near-duplicates, that with the least id, with all its columns.

    Null and empty texts are of one class, of which one row stays.
    """
    name = unused(docs, "kept_row")[0]
    found = near_duplicates(docs, id_column, text_column)
    alone = F.when(F.col("class_id").isNull(), F.col("text_hash"))
    first = found.filter(F.col(id_column).eqNullSafe(F.col("class_id"))).groupBy("class_id", alone.alias("alone"))
    first = first.agg(F.min("text_hash").alias("text_hash")).select(F.xxhash64("class_id", "text_hash").alias(name))
    row = F.xxhash64(F.col(id_column), F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))))
    return docs.withColumn(name, row).join(first, name, "left_semi").dropDuplicates([name]).drop(name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("text_hash")
