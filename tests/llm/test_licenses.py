"""Licence search against a plain comparison of every line with every template."""

import random
import re

from sentibayes.llm.licenses import COMMENT_MARKS, RUN_WORDS, TELLING, TEMPLATES, find_licenses


def pairs(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return set(zip(words, words[1:]))


def runs(text, least):
    words = re.findall("[A-Za-z0-9]+", text)
    for _, notice in TEMPLATES:
        known = re.findall("[a-z0-9]+", notice.lower())
        if len(known) < RUN_WORDS:
            continue
        head = list(zip(known, known[1:]))[: int((1 - least / (2 - least)) * (len(known) - 1) + 1e-9) + 1]
        for i, pair in enumerate(zip(words, words[1:])):
            pair = tuple(w.lower() for w in pair)
            if pair in head:
                first = max(i - head.index(pair), 0)
                yield " ".join(words[first : first + len(known)])


def telling(text):
    return set(TELLING) & set(re.findall("[a-z0-9]+", text.lower()))


def plain(text, least=0.8):
    out = {}
    blocks = re.split(r"\n[ \t\r]*\n", re.sub(COMMENT_MARKS, "", text))
    for unit in {*text.split("\n"), *blocks, *runs(text, least)}:
        alike = []
        for name, notice in TEMPLATES:
            a, b = pairs(unit), pairs(notice)
            dice = 2 * len(a & b) / max(len(a) + len(b), 1)
            if dice >= least and telling(unit) == telling(notice):
                alike.append((round(dice, 9), name))
        for dice, name in alike:
            if dice == max(alike)[0]:
                out[name] = max(out.get(name, 0), dice)
    return out


def test_equals_plain_comparison(spark):
    draw = random.Random(2)
    texts = []
    for _ in range(150):
        words = draw.choice(TEMPLATES)[1].split(" ")
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = draw.choice(["", "the", "License", "x"])
        if draw.random() < 0.3:
            words[len(words) // 2] += "\n"
        texts.append("Some prose before.\n\n" * draw.randrange(2) + " ".join(words) + "\nand after.")
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1000, None, "x"), (1001, "", "x"), (1002, "license", None)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    got = {}
    for r in found:
        got.setdefault(r["doc_id"], {})[r["license"]] = round(r["similarity"], 9)
    assert got == {i: plain(t) for i, t, _ in rows if t and plain(t)}
    assert len({name for t in got.values() for name in t}) > 8


def test_repeated_rows_and_empty_table(spark):
    notice = "Released under the MIT License."
    schema = "doc_id long, text string"
    out = find_licenses(spark.createDataFrame([(1, notice), (1, notice), (None, notice)], schema)).collect()
    assert len(out) == 3 and {r["license"] for r in out} == {"MIT"}
    assert find_licenses(spark.createDataFrame([], schema)).collect() == []


def names(spark, *texts):
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [sorted(r["license"] for r in found if r["doc_id"] == i) for i in range(len(texts))]


def test_notices_in_comments_and_between_other_words(spark):
    mit = next(t for n, t in TEMPLATES if n == "MIT" and t.startswith("Permission")).split()
    lines = "\n".join(" * " + " ".join(mit[i : i + 9]) for i in range(0, len(mit), 9))
    code = "\n".join(f"int value{i} = compute(value{i}, {i});" for i in range(40))
    shared = "Copyright 2020 Foo. Released under the MIT License."
    assert names(spark, f"/*\n * Copyright Foo\n{lines}\n */\n{code}", shared) == [["MIT"], ["MIT"]]


def test_only_the_licence_that_a_notice_names(spark):
    texts = [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
        next(t for n, t in TEMPLATES if n == "BSD-2-Clause"),
    ]
    texts.append(f"{texts[2]}\n\nNeither the name of Foo nor the names of its contributors may be used")
    assert names(spark, *texts) == [["GPL-3.0"], ["GPL-2.0"], ["BSD-2-Clause"], ["BSD-3-Clause"]]


def test_common_notices_and_prose(spark):
    wanted = {
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os": "GPL-2.0",
        "Name: x\nLicense: MIT\nVersion: 1": "MIT",
        "License: BSD-3-Clause": "BSD-3-Clause",
        "This tool is licensed under the MIT license and comes as it is.": "MIT",
        "See the Creative Commons Attribution-ShareAlike 4.0 International License for more.": "CC-BY-SA-4.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Distributed under the Boost Software License, Version 1.0. (See a copy.)": "BSL-1.0",
        next(t for n, t in TEMPLATES if n == "ISC" and "copyright" in t): "ISC",
    }
    assert names(spark, *wanted) == [[name] for name in wanted.values()]
    prose = [
        "He lost his driving license. MIT is a university in Massachusetts, and he studied there.",
        "Which license should we choose for the software that we released last year?",
        "The licence of the MIT press and the general public are two different things.",
    ]
    assert names(spark, *prose, prose[0] * 20_000) == [[]] * 4
