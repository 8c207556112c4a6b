"""Repair of damaged conversations, by weighted interval parsing.

A whole conversation has an optional system turn, then turns of user and assistant in pairs.
Turns are kept, given another role, deleted or inserted, each at a cost, so that the roles
fit that order.

The grammar is in Chomsky normal form: a symbol [p, q] stands for a span of turns that takes
the order of roles from state p to state q, with rules [p, r] -> [p, q] [q, r].  A span's cell
holds for each symbol the least cost and, of equal ones, the least audit string of edits.
Insertions are closed into the cells of single turns.  As every span can be cut anywhere
between two turns and gives the same cell, one cut per span is enough: cells of neighbouring
spans are combined bottom-up, from single turns to the whole conversation.  That also lets
parts of a long conversation be parsed in different tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sentibayes.runtime import materialize

# States of the order of roles: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {
    "s": [(START, SYSTEM)],
    "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)],
    "a": [(USER, ASSISTANT)],
}
COMPLETE = (START, ASSISTANT)
FOLLOWS = ("su", "ua", "au")

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5

# Turns that are parsed together before their cell joins the rest of the conversation.
SPAN = 16

Cells = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken together."""
    best: Cells = {}
    for (p, q), (cost, audit) in left.items():
        for (q2, r), (cost2, audit2) in right.items():
            if q == q2:
                found = (cost + cost2, audit + audit2)
                if (p, r) not in best or found < best[p, r]:
                    best[p, r] = found
    return best


def _insertions() -> Cells:
    """Cells of no turn: nothing inserted, or one or two turns.  More would only lead in circles."""
    nothing: Cells = {(p, p): (0, "") for p in range(4)}
    one = nothing | {step: (INSERT, "I") for initial in "ua" for step in STEPS[initial]}
    return combine(one, one)


INSERTIONS = _insertions()


@lru_cache(maxsize=100_000)
def parse(turns: str) -> Cells:
    """Cells of a span of turns, one letter each.

    The letter is the initial of the role, in upper case for a turn without an ending, ``x``
    for any other role, ``X`` for one of those without an ending, and ``-`` for a turn that
    must go.
    """
    if len(turns) > 1:
        half = 1 << (len(turns) - 1).bit_length() - 1
        return combine(parse(turns[:half]), parse(turns[half:]))
    if not turns:
        return INSERTIONS
    cells: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if turns != "-":
        extra = UNFINISHED if turns.isupper() else 0
        for initial in "ua":
            cells |= {step: (REROLE + extra, "R") for step in STEPS[initial]}
        cells |= {step: (extra, "K") for step in STEPS.get(turns.lower(), [])}
    return combine(combine(INSERTIONS, cells), INSERTIONS)


class Stretch:
    """What is known of consecutive turns of one conversation; stretches next to each other add up."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.numbers = [0] * 4  # blank, duplicate, truncated, illegal
        self.first = self.last = None  # role initials at the ends
        self.first_turn = self.last_turn = None
        self.turns = 0  # different turn numbers
        self.cells = parse("")
        self.waiting: list[str] = []

    def add_turn(self, turn, initial: str, letter: str, faults: tuple[int, int, int], copies: int) -> None:
        """Add a turn and further copies of it, which are duplicates unless they are blank."""
        one = Stretch(self.conversation)
        blank, duplicate, truncated = faults
        repeats = copies - 1
        one.numbers = [blank * copies, duplicate + (0 if blank else repeats), truncated, repeats * (initial * 2 not in FOLLOWS)]
        one.first = one.last = initial
        if turn is not None:
            one.first_turn, one.last_turn, one.turns = turn, turn, 1
        self.waiting.append(letter + "-" * repeats)
        if len(self.waiting) == SPAN:
            self.parse_waiting()
        self._join(one)

    def parse_waiting(self) -> None:
        turns = "".join(self.waiting)
        for i in range(0, len(turns), SPAN):
            self.cells = combine(self.cells, parse(turns[i : i + SPAN]))
        self.waiting = []

    def _join(self, other: Stretch) -> None:
        self.numbers = [x + y for x, y in zip(self.numbers, other.numbers)]
        if self.last is not None and other.first is not None:
            self.numbers[3] += self.last + other.first not in FOLLOWS
        self.first, self.last = self.first if self.last is not None else other.first, other.last or self.last
        if other.turns:
            self.turns += other.turns - (other.first_turn == self.last_turn)
            self.first_turn = other.first_turn if self.first_turn is None else self.first_turn
            self.last_turn = other.last_turn

    def add_stretch(self, other: Stretch) -> None:
        self.cells = combine(self.cells, other.cells)
        self._join(other)

    def to_row(self, part: int) -> tuple:
        self.parse_waiting()
        cells = [(p, q, cost, audit) for (p, q), (cost, audit) in self.cells.items()]
        ends = [self.first, self.last, self.first_turn, self.last_turn, self.turns]
        return (self.conversation, part, self.numbers, *ends, cells)

    @classmethod
    def from_row(cls, row: dict) -> Stretch:
        stretch = cls(row["conversation"])
        stretch.numbers, stretch.turns = row["numbers"], row["turns"]
        stretch.first, stretch.last = row["first"], row["last"]
        stretch.first_turn, stretch.last_turn = row["first_turn"], row["last_turn"]
        stretch.cells = {(c["p"], c["q"]): (c["cost"], c["audit"]) for c in row["cells"]}
        return stretch

    def result(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        cost, audit = min(self.cells[START, q] for q in COMPLETE)
        return (self.conversation, gaps, *self.numbers, cost, audit)


def _ordered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The given columns under names of their own, with what puts turns in order.

    Nulls of role and text are single spaces.  Turns with the same number are in order of role,
    then of text; ``said`` tells different texts apart.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    return rows.withColumn("start", F.substring("text", 1, 32)).withColumn("said", F.md5(F.col("text").cast("binary")))


ORDER = ["turn", "role", "start", "said"]


def _letters(rows: DataFrame) -> DataFrame:
    """One row for equal turns: the letter that ``parse`` takes, the initial, faults and ``copies``."""
    visible = r"[^\x20\x09-\x0D]"
    rows = rows.select(
        "conversation",
        *ORDER,
        (~F.col("text").rlike(visible)).alias("blank"),
        F.col("text").rlike(rf"[.!?][\x20\x09-\x0D]*\z").alias("ended"),
    )
    rows = materialize(rows.groupBy("conversation", *ORDER, "blank", "ended").agg(F.count("*").alias("copies")))
    # Few texts come up in several turns of a conversation; only those are looked up.
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    repeated = rows.groupBy("conversation", "role", "said").agg(F.min(place).alias("earliest"), F.count("*").alias("n"))
    repeated = repeated.filter("n > 1").drop("n")
    rows = rows.join(repeated, ["conversation", "role", "said"], "left")
    duplicate = ~F.col("blank") & F.col("earliest").isNotNull() & (place != F.col("earliest"))
    rows = rows.withColumn("duplicate", F.coalesce(duplicate, F.lit(False)))
    truncated = ~F.col("blank") & ~F.col("duplicate") & ~F.col("ended")
    initial = F.substring(F.when(F.col("role") == "", " ").otherwise(F.col("role")), 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("blank") | F.col("duplicate"), "-").when(truncated, F.upper(known)).otherwise(known)
    return rows.select(
        "conversation", *ORDER, "blank", "duplicate", truncated.alias("truncated"), initial.alias("initial"),
        letter.alias("letter"), "copies",
    )


def _stretch_schema(conversation: T.DataType) -> T.StructType:
    cell = "array<struct<p: int, q: int, cost: bigint, audit: string>>"
    rest = f"part int, numbers array<bigint>, first string, last string, first_turn long, last_turn long, turns long, cells {cell}"
    return T.StructType([T.StructField("conversation", conversation), *T.StructType.fromDDL(rest).fields])


def _batch(rows: list[tuple], arrow: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in arrow]
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, arrow)], schema=arrow)


def diagnose(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Find the faults of every conversation and its cheapest repair.

    Returns one row per conversation: its id; ``gaps``, the missing turn numbers; ``blank``,
    ``duplicate`` and ``truncated`` turns, each counted by its first fault; ``illegal``, the
    neighbours whose roles don't follow each other; the repair's ``cost``; and its ``audit``,
    the initials of the edits (keep, rerole, delete, insert) in order.

    Turns without a number come first.  A null role or text counts as a single space.  A null
    conversation id is a conversation like any other; an empty table gives no rows.
    """
    conversation = turns.schema[conversation_column].dataType
    letters = _letters(_ordered(turns, conversation_column, turn_column, role_column, text_column))
    ordered = letters.repartitionByRange("conversation", *ORDER).sortWithinPartitions("conversation", *ORDER)
    stretch_schema = _stretch_schema(conversation)
    stretch_arrow = to_arrow_schema(stretch_schema)
    result = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    result_schema = T.StructType([T.StructField("conversation", conversation), *T.StructType.fromDDL(result).fields])
    result_arrow = to_arrow_schema(result_schema)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parse the turns of this task's range, which may begin and end within a conversation."""
        current, done, part = None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"]
                if current is None or current.conversation != row["conversation"]:
                    if current is not None:
                        done.append(current.to_row(part))
                    current = Stretch(row["conversation"])
                faults = (int(row["blank"]), int(row["duplicate"]), int(row["truncated"]))
                current.add_turn(row["turn"], row["initial"], row["letter"], faults, row["copies"])
            yield _batch(done, stretch_arrow)
            done = []
        if current is not None:
            yield _batch([current.to_row(part)], stretch_arrow)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join the stretches of each conversation, which come one after the other."""
        current, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                stretch = Stretch.from_row(row)
                if current is not None and current.conversation == stretch.conversation:
                    current.add_stretch(stretch)
                    continue
                if current is not None:
                    done.append(current.result())
                current = stretch
            yield _batch(done, result_arrow)
            done = []
        if current is not None:
            yield _batch([current.result()], result_arrow)

    parts = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(stretches, stretch_schema)
    parts = parts.repartition("conversation").sortWithinPartitions("conversation", "part")
    return parts.mapInArrow(results, result_schema).withColumnRenamed("conversation", conversation_column)


def repaired_turns(
    turns: DataFrame,
    diagnosis: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """The turns of the repaired conversations: the id, ``position`` from 0, ``role``, ``text`` and ``edit``.

    ``diagnosis`` comes from ``diagnose`` on the same turns.  Inserted turns have an empty text.
    The turns of a conversation are together in one partition, in order.
    """
    rows = _ordered(turns, conversation_column, turn_column, role_column, text_column)
    audits = diagnosis.select(F.col(conversation_column).alias("conversation"), "audit")
    both = rows.withColumn("audit", F.lit(None).cast("string")).unionByName(audits, allowMissingColumns=True)
    # The audit comes before the turns, so that these are repaired as they stream by.
    both = both.repartition("conversation").sortWithinPartitions("conversation", F.col("audit").isNull(), *ORDER)
    both = both.select("conversation", "audit", "role", "text")
    conversation = turns.schema[conversation_column].dataType
    schema = T.StructType(
        [
            T.StructField("conversation", conversation),
            *T.StructType.fromDDL("position long, role string, text string, edit string").fields,
        ]
    )
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, at, position, previous = None, "", 0, 0, ""
        done: list[tuple] = []

        def emit(role: str | None, text: str, edit: str) -> None:
            nonlocal position, previous
            role = role or ("assistant" if previous == "u" else "user")
            done.append((conversation, position, role, text, edit))
            position, previous = position + 1, role[:1]

        def insert() -> None:
            nonlocal at
            while edits[at : at + 1] == "I":
                emit(None, "", "I")
                at += 1

        for batch in batches:
            for row in batch.to_pylist():
                if row["audit"] is not None:
                    conversation, edits, at, position, previous = row["conversation"], row["audit"], 0, 0, ""
                    insert()
                    continue
                edit = edits[at]
                at += 1
                if edit != "D":
                    emit(row["role"] if edit == "K" else None, row["text"], edit)
                insert()
            yield _batch(done, arrow)
            done.clear()

    return both.mapInArrow(repair, schema).withColumnRenamed("conversation", conversation_column)


def conversation_checksums(repaired: DataFrame, conversation_column: str = "conv_id") -> DataFrame:
    """The id and ``repaired_sha256``: a checksum of ``role:text`` lines, for each conversation with turns.

    Takes the output of ``repaired_turns``, whose order it relies on.
    """
    schema = T.StructType(
        [repaired.schema[conversation_column], T.StructField("repaired_sha256", T.StringType())]
    )
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["position"] == 0:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = row[conversation_column], hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{row['role']}:{row['text']}".encode())
            yield _batch(done, arrow)
            done = []
        if state is not None:
            yield _batch([(current, state.hexdigest())], arrow)

    return repaired.mapInArrow(digest, schema)
