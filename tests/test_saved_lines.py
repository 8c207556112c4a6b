"""Saved ``token;json`` lines with fixed results, and models without validation lines."""

import os

import pyarrow.parquet as pq

from sentibayes.plans.saved import accuracy_per_saved_model, compare_saved_models
from sentibayes.sources.token_lines import parse_count_lines, parse_model_lines, read_latest_weights

GOOD = '{"token":"a","positive":3,"negative":0}'


def test_only_one_whole_json_value_counts(spark):
    cases = {
        f"a;{GOOD}": None,
        f"a;{GOOD} ": None,
        f"a;{GOOD} junk": "bad_json",
        f"a;{GOOD}}}": "bad_json",
        f"a;{GOOD},1": "bad_json",
        f"a;{GOOD[:-5]}": "bad_json",
        "a;": "bad_json",
        "a": "bad_json",
        "a;null": "not_object",
        "a;[]": "not_object",
        "a;3": "not_object",
        'a;{"positive":1}': "bad_fields",
        'a;{"positive":1,"negative":"2"}': "bad_fields",
        'a;{"positive":1,"negative":2.5}': "bad_fields",
        'a;{"positive":1,"negative":99999999999999999999}': "bad_fields",
        'a;{"positive":"x","negative":0,"positive":1}': None,
        'a;{"positive":1,"negative":0,"more":{"x":1,"x":2}}': None,
        f"a;{GOOD}]": "bad_json",
        f"a;{GOOD}]}}": "bad_json",
        "a;3]": "bad_json",
        "a;{'positive':1}": "bad_json",
        'a;"{"': "not_object",
        'a;[{"x":1,"x":2}]': "not_object",
    }
    lines = spark.createDataFrame([(x,) for x in cases], "value string")
    assert {r["value"]: r["problem"] for r in parse_count_lines(lines).collect()} == cases
    usable = {r["value"]: r["is_object"] for r in parse_model_lines(lines).collect()}
    assert usable == {x: p in (None, "bad_fields") for x, p in cases.items()}


def test_last_of_repeated_fields_counts(spark):
    text = 'a;{"positive":7,"negative":0,"positive":2,"positivePrior":"-1","positivePrior":"-0.5"}'
    lines = spark.createDataFrame([(text,)], "value string")
    assert parse_count_lines(lines).first()["positive"] == 2
    assert parse_model_lines(lines).first()["positive_prior"] == -0.5


def test_later_file_wins_by_name(spark, scratch):
    line = 'a;{"token":"a","positive":"%s","negative":"-1","positivePrior":"-1","negativePrior":"-1"}'
    for i, folder in enumerate(["name=model", "name=model-1", "name=model b"]):
        os.mkdir(os.path.join(scratch, folder))
        with open(os.path.join(scratch, folder, "part-r-00000"), "w") as file:
            file.write(line % -i + "\n")
    # "model b" comes before "model-1", as a space comes before "-".
    assert read_latest_weights(spark, scratch).first()["positive"] == -1


def test_comparing_without_models(spark, small, scratch):
    pq.write_table(pq.read_table(f"{small}/model_lines.parquet").slice(0, 0), os.path.join(scratch, "model_lines.parquet"))
    assert compare_saved_models(spark, scratch).collect() == []


def test_models_without_validation_lines(spark, small, scratch):
    for table in ("review_lines", "model_lines"):
        rows = pq.read_table(f"{small}/{table}.parquet")
        pq.write_table(rows.slice(0, 0) if table == "review_lines" else rows, os.path.join(scratch, f"{table}.parquet"))
    out = accuracy_per_saved_model(spark, scratch).collect()
    assert len(out) == 3 and {(r["total"], r["correct"], r["accuracy"]) for r in out} == {(0, 0, 0.0)}
