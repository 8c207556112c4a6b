"""Conversation repair against exhaustive search and a plain walk.  All turns here are made up for the test."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from sentibayes.llm.conversation_repair import conversation_checksums, diagnose, parse, repaired_turns

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def exhaustive(turns):
    """The cheapest repair of a few letters among all edits, with up to two insertions in a row."""
    best = (10**9, "")
    added = ["", "u", "a", "ua", "au"]
    options = []
    for letter in turns:
        extra = 5 if letter.isupper() else 0
        edits = [("", 2, "D")]
        if letter != "-":
            edits += [(r, 1 + extra, "R") for r in "ua"] + [(letter.lower(), extra, "K")]
        options.append(edits)
    for edits in itertools.product(*options):
        for gaps in itertools.product(added, repeat=len(turns) + 1):
            roles = gaps[0] + "".join(e[0] + g for e, g in zip(edits, gaps[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(gaps[0]) + "".join(e[2] + "I" * len(g) for e, g in zip(edits, gaps[1:]))
                best = min(best, (sum(e[1] for e in edits) + 5 * audit.count("I"), audit))
    return best


def cheapest(turns):
    return min(parse(turns)[0, q] for q in (0, 3))


def test_spans_have_the_cheapest_repair():
    for size in range(4):
        for turns in itertools.product("suaSUAx-", repeat=size):
            if size < 3 or random.Random(str(turns)).random() < 0.1:
                assert cheapest("".join(turns)) == exhaustive("".join(turns)), turns


def walk(turns):
    """The same search for long conversations: the best edits for each state, turn by turn."""
    steps = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
    def inserted(states):
        for _ in range(3):
            for role in "ua":
                for p, q in steps[role].items():
                    if p in states:
                        new = (states[p][0] + 5, states[p][1] + "I")
                        states[q] = min(states.get(q, new), new)
        return states
    states = inserted({0: (0, "")})
    for letter in turns:
        after = {}
        extra = 5 if letter.isupper() else 0
        for p, (cost, audit) in states.items():
            ends = [(p, 2, "D")]
            if letter != "-":
                ends += [(steps[r][p], 1 + extra, "R") for r in "ua" if p in steps[r]]
                ends += [(steps[r][p], extra, "K") for r in letter.lower() if p in steps.get(r, {})]
            for q, more, edit in ends:
                new = (cost + more, audit + edit)
                after[q] = min(after.get(q, new), new)
        states = inserted(after)
    return min(states[q] for q in (0, 3) if q in states)


def plain(turns):
    """The whole report of one conversation's (turn, role, text) rows."""
    turns = sorted(((t is not None, t or 0, r or (" " if r is None else r), " " if x is None else x) for t, r, x in turns))
    numbers = {t for known, t, *_ in turns if known}
    faults, seen, letters = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), ""
    for _, _, role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    cost, audit = walk(letters)
    lines, previous, edits = [], "", iter(audit)
    rows = iter(turns)
    for edit in edits:
        row = next(rows) if edit != "I" else (0, 0, "", "")
        if edit != "D":
            role = row[2] if edit == "K" else "assistant" if previous == "u" else "user"
            lines.append(f"{role}:{row[3]}")
            previous = role[:1]
    roles = [r[2][:1] for r in turns]
    illegal = sum(x + y not in ("su", "ua", "au") for x, y in zip(roles, roles[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
    return (gaps, *faults.values(), illegal, cost, audit, digest)


def test_reports_and_repaired_texts(spark):
    draw = random.Random(12)
    texts = ["Hi.", "Yes!", "No end", " ", "", None, "Why? \n", "End.\x85", "x" * 5000 + "."]
    rows = []
    for conversation in [*range(60), None]:
        for turn in range(draw.randrange(1, 12)):
            turn = draw.choice([turn, turn, turn, turn + 1, turn + 5, None])
            role = draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""])
            rows.append((conversation, turn, role, draw.choice(texts) if draw.random() < 0.4 else f"{draw.random()}.", 0))
    rows += [(99, turn, draw.choice(["user", "assistant"]), f"{turn % 180}.", 0) for turn in range(700)]
    rows += [(98, 4, "user", "The same.", 0)] * 300 + rows[:20]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, said int").repartition(5)
    diagnosis = diagnose(turns)
    digests = conversation_checksums(repaired_turns(turns, diagnosis))
    same = F.col("conv_id").eqNullSafe(F.col("id"))
    out = diagnosis.join(digests.withColumnRenamed("conv_id", "id"), same, "left").drop("id").collect()
    by = defaultdict(list)
    for conversation, *turn, _ in rows:
        by[conversation].append(turn)
    assert len(out) == len(by)
    for r in out:
        assert tuple(r)[1:] == plain(by[r["conv_id"]]), r["conv_id"]


def test_inserted_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 2, "user", "Oh."), (1, 3, "assistant", "So.")],
                                  "conv_id long, turn long, role string, text string")
    rows = repaired_turns(turns, diagnose(turns)).collect()
    assert [(r["role"], r["edit"]) for r in rows] == [("user", "K"), ("assistant", "K")]
    turns = turns.filter("turn = 0")
    costly = diagnose(turns).select("conv_id", F.lit("KI").alias("audit"))
    rows = repaired_turns(turns, costly).collect()
    assert [(r["position"], r["role"], r["text"]) for r in rows] == [(0, "user", "Hi."), (1, "assistant", "")]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    diagnosis = diagnose(turns)
    assert diagnosis.collect() == [] and repaired_turns(turns, diagnosis).collect() == []
