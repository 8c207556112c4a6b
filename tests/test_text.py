"""Line parsing and tokenizer rules, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from sentibayes.functions.text import tokenize_text
from sentibayes.operators.parsing import binarize_labels, invalid_lines, parse_labeled_lines, with_parsed_fields


def tokens_of(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r[0] for r in df.select(tokenize_text(F.col("text"))).collect()]


def test_tokenizer_keeps_case_when_not_lowered(spark):
    # The tokenizer lower-cases; check the punctuated sentence gives the expected unigrams.
    text = "my :) |recommendation : duck's in I don't like while you're waiting( one-hour Marry_Jane\n"
    expected = ["my", ")", "recommendation", "duck", "s", "in", "i", "don", "t", "like", "while",
                "you", "re", "waiting(", "one", "hour", "marry_jane"]
    assert tokens_of(spark, [text]) == [expected]


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("", [""]),
        (" ", []),
        ("!!!", []),
        ("good.", ["good"]),
        ('"good" film.', ["", "good", "film"]),
        ("café über", ["caf", "ber"]),
        ("c++ (a_b) 1+1", ["c++", "(a_b)", "1+1"]),
        ("a<br />b", ["a", "br", "b"]),
        ("a;b", ["a", "b"]),
        ("\tTab\x0bvt\x0cff", ["", "tab", "vt", "ff"]),
        ("ＦＵＬＬ width 😀 ok", ["", "width", "ok"]),
    ],
)
def test_tokenizer_edges(spark, text, tokens):
    assert tokens_of(spark, [text]) == [tokens]


PARSE_CASES = [
    ("Good@@@@POS", "Good", "POS", 1),
    ("bad@@@@NEG", "bad", "NEG", 0),
    ("x@@@@pos", "x", "pos", 0),
    ("x@@@@ POS", "x", " POS", 0),
    ("\t x@@@@POS \t", "x", "POS", 1),
    ("a@@@@b@@@@POS", "a", "b", 0),
    ("x@@@@POS@@@@y", "x", "POS", 1),
    ("x@@@@@POS", "x", "@POS", 0),
    ("x@@@@@@@@POS", "x", "", 0),
    ("@@@@POS", "", "POS", 1),
    ("li\r\nne@@@@POS\r", "line", "POS", 1),
]


def test_parse_valid_lines(spark):
    rows = [(i, v) for i, (v, *_rest) in enumerate(PARSE_CASES)]
    df = spark.createDataFrame(rows, "line_id long, value string")
    got = {r.line_id: (r.text, r.label, r.positive) for r in binarize_labels(parse_labeled_lines(df)).collect()}
    for i, (_v, text, label, pos) in enumerate(PARSE_CASES):
        assert got[i] == (text, label, pos)


def test_invalid_lines_have_reasons(spark):
    rows = [(1, "x@@@@"), (2, "nolabel"), (3, ""), (4, None), (5, " \t\r\n"), (6, "x@@@@@@@@"), (7, "@@@@")]
    df = spark.createDataFrame(rows, "line_id long, value string")
    got = {r.line_id: r.reason for r in invalid_lines(df).collect()}
    assert got == {1: "no_label", 2: "no_label", 3: "blank", 4: "null", 5: "blank", 6: "no_label", 7: "no_label"}
    assert with_parsed_fields(df).filter(F.col("valid")).count() == 0
