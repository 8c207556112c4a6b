"""Licence notices in texts, found by the words they share with templates.

Each line, each block of lines between blank ones, and each run of words that may start as a
template does and is as long, is reduced to lower-case words and held against the templates
by the Dice coefficient of their word pairs.  The most similar template with the same version
and variant names the licence.  Templates whose
number of pairs rules the threshold out are never compared.  Only Spark's own expressions
are used.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIMILARITY = 0.8

# Identifiers as they stand in file heads and package descriptions, and the licence that each names.
IDENTIFIERS = {
    name: name
    for name in "MIT ISC Apache-2.0 BSD-2-Clause BSD-3-Clause MPL-2.0 BSL-1.0 Unlicense CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0".split()
} | {
    name + ending: name
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
    for ending in ("", "-only", "-or-later")
}
CREATIVE_COMMONS = {
    "CC-BY-SA-4.0": "ShareAlike",
    "CC-BY-NC-4.0": "NonCommercial",
    "CC-BY-ND-4.0": "NoDerivatives",
    "CC-BY-NC-SA-4.0": "NonCommercial-ShareAlike",
    "CC-BY-NC-ND-4.0": "NonCommercial-NoDerivatives",
}

# Common short notices and the first paragraphs of licence texts, by SPDX identifier.
TEMPLATES = [
    *((name, f"{label}: {identifier}") for identifier, name in IDENTIFIERS.items() for label in ("SPDX-License-Identifier", "License")),
    *((name, f"Creative Commons Attribution-{terms} 4.0 International License") for name, terms in CREATIVE_COMMONS.items()),
    ("MIT", "Licensed under the MIT license."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license (the Software) to use, reproduce, display, "
        "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
        "permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    *(
        (
            f"{name}-{version}",
            f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU "
            f"{variant}General Public License as published by the Free Software Foundation; either version {version} "
            "of the License, or (at your option) any later version.",
        )
        for name, work, variant, version in [
            ("GPL", "program", "", "2.0"),
            ("LGPL", "library", "Lesser ", "2.1"),
            ("LGPL", "library", "Lesser ", "3.0"),
            ("AGPL", "program", "Affero ", "3.0"),
        ]
    ),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
]

# Shorter templates, such as "License: MIT", must fill a line; within a sentence they say little.
RUN_WORDS = 4
# Words that tell licences apart: a notice has the same of them as its template.
TELLING = ["lesser", "affero", "nc", "sa", "nd", "noncommercial", "sharealike", "noderivatives", "1", "2", "3", "4"]
# The clause that the longer BSD licence has behind the same first paragraph.
BSD_NAMES_CLAUSE = r"(?i)neither[^a-z0-9]+the[^a-z0-9]+names?[^a-z0-9]+of"
COMMENT_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--)[ \t]*"


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _starts(text: str, similarity: float) -> list[str]:
    """The first pairs of a template, of which every text as similar has at least one."""
    words = _words(text)
    missing = math.floor((1 - similarity / (2 - similarity)) * (len(words) - 1) + 1e-9)
    return [f"{a} {b}" for a, b in zip(words, words[1:])][: missing + 1]


def _pairs(text: str) -> list[str]:
    words = _words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def marker_words(templates: list[tuple[str, str]], similarity: float) -> list[str]:
    """Words of which every text that reaches ``similarity`` to a template has at least one.

    Such a text shares at least similarity / (2 - similarity) of the template's pairs.  Words
    are taken, longest first, until too few pairs without any of them are left.
    """
    chosen: set[str] = set()
    for _, text in templates:
        pairs = _pairs(text)
        needed = math.ceil(similarity / (2 - similarity) * len(pairs) - 1e-9)
        words = sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w))
        while sum(not chosen & set(p.split()) for p in pairs) >= needed:
            chosen.add(next(w for w in words if w not in chosen))
    return sorted(chosen)


def find_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """The licences whose notices stand in each text.

    Returns a row for each input row and licence found in it: the id, ``license``,
    ``similarity`` (the highest of its notices) and ``notice``, the text that matched.  Among
    equally similar notices the first in byte order is given.  Null and empty texts have
    none.  Repeated rows give repeated results.
    """
    markers = r"(?i)(?<![a-z0-9])(?:" + "|".join(marker_words(templates, similarity)) + r")(?![a-z0-9])"
    text = F.col("text")
    blocks = F.split(F.regexp_replace(text, COMMENT_MARKS, ""), r"\n[ \t\r]*\n")
    longer = [notice for _, notice in templates if len(_words(notice)) >= RUN_WORDS]
    starts = F.array(
        *(
            F.struct(F.array(*map(F.lit, _starts(notice, similarity))).alias("pairs"), F.lit(len(_words(notice))).alias("length"))
            for notice in longer
        )
    )
    all_starts = sorted({pair for notice in longer for pair in _starts(notice, similarity)})

    def pair_at(i: Column) -> Column:
        return F.lower(F.concat_ws(" ", F.get("all_words", i), F.get("all_words", i + 1)))

    def runs_at(i: Column) -> Column:
        def run(start: Column) -> Column:
            first = i - F.array_position(start["pairs"], pair_at(i)).cast("int") + 2
            return F.concat_ws(" ", F.slice("all_words", F.greatest(first, F.lit(1)), start["length"]))

        return F.transform(F.filter(starts, lambda s: F.array_contains(s["pairs"], pair_at(i))), run)

    places = F.filter(F.sequence(F.lit(0), F.size("all_words")), lambda i: pair_at(i).isin(all_starts))
    units = F.array_distinct(F.concat(F.split(text, "\n"), blocks, F.flatten(F.transform("places", runs_at))))
    rows = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .filter(text.rlike(markers))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("all_words", F.filter(F.split(text, "[^A-Za-z0-9]+"), lambda w: w != ""))
        .withColumn("places", places)
        .withColumn("names_clause", text.rlike(BSD_NAMES_CLAUSE))
        .select("id", "row", "names_clause", F.filter(units, lambda u: u.rlike(markers)).alias("units"))
    )
    words = F.filter(F.split(F.lower("unit"), "[^a-z0-9]+"), lambda w: w != "")
    known = F.array(
        *(
            F.struct(
                F.lit(name).alias("license"),
                F.array(*map(F.lit, _pairs(notice))).alias("pairs"),
                F.lit(" ".join(w for w in TELLING if w in _words(notice))).alias("telling"),
            )
            for name, notice in templates
        )
    )

    def alike(template: Column) -> Column:
        shared = F.size(F.array_intersect("pairs", template["pairs"]))
        dice = 2 * shared / (F.size("pairs") + F.size(template["pairs"]))
        return F.struct(template["license"].alias("license"), dice.alias("similarity"), F.col("unit").alias("notice"))

    def fits(template: Column) -> Column:
        bound = similarity / (2 - similarity)
        own, other = F.size("pairs"), F.size(template["pairs"])
        return (own >= bound * other - 1e-9) & (other >= bound * own - 1e-9) & (template["telling"] == F.col("telling"))

    # Each row's units are compared in place; a licence is listed once with its best notice.
    one = rows.select("id", "row", "names_clause", F.explode_outer("units").alias("unit"))
    one = one.withColumn("words", words)
    telling = F.array_intersect(F.array(*map(F.lit, TELLING)), F.col("words"))
    one = one.withColumn("telling", F.concat_ws(" ", telling))
    one = one.withColumn(
        "pairs",
        F.array_distinct(
            F.zip_with(
                F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))),
                F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))),
                lambda a, b: F.concat_ws(" ", a, b),
            )
        ),
    )
    one = one.withColumn("matches", F.transform(F.filter(known, fits), alike))
    most = F.array_max(F.transform("matches", lambda m: m["similarity"]))
    closest = F.filter("matches", lambda m: m["similarity"] == most)
    # Outer explodes and a late threshold keep filters from splitting the text anew for each word.
    found = one.select("id", "row", "names_clause", F.explode_outer(closest).alias("match"))
    found = found.filter(F.col("match.similarity") >= similarity)
    three_clauses = F.col("names_clause") & (F.col("match.license") == "BSD-2-Clause")
    name = F.when(three_clauses, "BSD-3-Clause").otherwise(F.col("match.license"))
    best = F.min(F.struct((-F.col("match.similarity")).alias("order"), F.col("match.notice").alias("notice")))
    return (
        found.groupBy("row", "id", name.alias("license"))
        .agg(best.alias("best"))
        .select(F.col("id").alias(id_column), "license", (-F.col("best.order")).alias("similarity"), "best.notice")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, one row for each document and licence."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
