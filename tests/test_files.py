"""Text-file sources and sinks: raw corpus and stop-word files in, token;json lines out and back.

All files are written by the tests into fresh temporary folders.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sentibayes.operators import parse_labeled_lines, train
from sentibayes.operators.tokens import clean_stop_words
from sentibayes.plans.text_folders import (
    classify_lines,
    documents_to_corpus_files,
    evaluate_on_files,
    train_on_files,
)
from sentibayes.sources.text_files import read_corpus, read_stopwords
from sentibayes.sources.token_lines import (
    read_latest_weights,
    read_model,
    read_token_counts,
    write_model,
    write_token_counts,
)

# Invented review lines, including a repeated line, a CRLF ending and lines without a label.
CORPUS = ["Good good film@@@@POS", "good fun!@@@@POS", "bad film@@@@NEG\r", "Bad, bad.@@@@NEG",
          "bad fun@@@@neutral", "no label here", "", "good fun!@@@@POS"]


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_corpus_files_train_like_rows(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    _write(folder, "part-a.txt", CORPUS[:4])
    _write(folder, "part-b.txt", CORPUS[4:])
    lines = read_corpus(spark, folder)
    assert lines.count() == len(CORPUS)
    assert lines.select("line_id").distinct().count() == len(CORPUS)
    trained = train(parse_labeled_lines(lines))
    t = trained.totals
    # the repeated line counts twice; unlabelled lines are not documents
    assert (t.positive_docs, t.negative_docs, t.positive_tokens, t.negative_tokens, t.vocab_size) == (3, 3, 7, 6, 4)


def test_stop_word_file_is_cleaned(spark):
    folder = tempfile.mkdtemp(prefix="stop-")
    path = _write(folder, "stop.txt", ["The", " the ", "\tA\r", "", "of the", "é"])
    words = {r.word for r in clean_stop_words(read_stopwords(spark, path)).collect()}
    assert words == {"the", "a", "of the", "é"}


def test_counts_and_model_round_trip_in_byte_order(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    docs = spark.createDataFrame(
        [("Zebra apple@@@@POS",), ("apple (x) c++@@@@NEG",), ("Éclair _u b@@@@POS",), ("@@@@NEG",)], "value string"
    ).withColumn("line_id", F.monotonically_increasing_id())
    trained = train(parse_labeled_lines(docs))
    write_token_counts(trained.counts, f"{folder}/counts")
    write_model(trained.weights, f"{folder}/model")

    counts = {tuple(r) for r in trained.counts.select("token", "positive", "negative").collect()}
    assert {tuple(r) for r in read_token_counts(spark, f"{folder}/counts").collect()} == counts
    model_cols = ["token", "positive", "negative", "positive_prior", "negative_prior"]
    model = {tuple(r) for r in trained.weights.select(*model_cols).collect()}
    assert {tuple(r) for r in read_model(spark, f"{folder}/model").select(*model_cols).collect()} == model

    saved = []
    for part in sorted(glob.glob(f"{folder}/model/part-*")):
        with open(part, encoding="utf-8") as fh:
            saved += [line.rstrip("\n").split(";", 1)[0] for line in fh if line.strip()]
    assert saved == sorted(saved, key=lambda s: s.encode("utf-8"))
    assert "" in saved


def test_sinks_refuse_an_existing_folder(spark):
    folder = tempfile.mkdtemp(prefix="exists-")
    trained = train(parse_labeled_lines(spark.createDataFrame([(1, "a@@@@POS")], "line_id long, value string")))
    with pytest.raises(FileExistsError):
        write_model(trained.weights, folder)


def test_text_folder_jobs_train_evaluate_and_classify(spark, scratch):
    # Invented reviews; "the" is a stop word, and the last line of the second file has no end.
    _write(f"{scratch}", "train.txt", ["the good film@@@@POS", "the bad film@@@@NEG\r", "no label", "good@@@@POS"])
    _write(f"{scratch}", "stop.txt", [" The "])
    _write(f"{scratch}", "valid.txt", ["good@@@@POS", "bad@@@@NEG", "bad@@@@neutral", "", "good@@@@POS"])
    _write(f"{scratch}", "free.txt", ["Good!", "", "unheard", "Good!"])
    out = f"{scratch}/out"
    model = {r.token: r for r in train_on_files(spark, f"{scratch}/train.txt", out, f"{scratch}/stop.txt").collect()}
    assert set(model) == {"good", "bad", "film"}
    # 3 tokens of class POS, 3 in the vocabulary, and "good" twice: ln(3 / 6).
    assert model["good"].positive == -0.693147 and model["good"].positive_prior == -0.405465
    saved = {r.token: r for r in read_model(spark, f"{out}/model").collect()}
    assert saved == model
    assert {tuple(r) for r in read_token_counts(spark, f"{out}/counts").collect()} == {
        ("good", 2, 0), ("bad", 0, 1), ("film", 1, 1)}
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.file.rsplit("/", 1)[1], r.reason, r.value) for r in bad] == [("train.txt", "no_label", "no label")]

    accuracy = evaluate_on_files(spark, f"{scratch}/valid.txt", f"{out}/model", f"{scratch}/eval").collect()
    assert [tuple(r) for r in accuracy] == [(4, 3, 0.75)]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/eval/quarantine").collect()] == ["blank"]
    rows = [tuple(r) for r in classify_lines(spark, f"{scratch}/free.txt", f"{out}/model").collect()]
    good = ("Good!", -1.098612, -2.70805, "POS")
    assert sorted(rows) == [("", 0.0, 0.0, "POS"), good, good, ("unheard", 0.0, 0.0, "POS")]
    with pytest.raises(FileExistsError):
        train_on_files(spark, f"{scratch}/train.txt", out)


def test_damaged_model_files_load_with_the_later_line(spark, scratch):
    # Made-up damage: a line that is no object, and a token on lines of two files.
    line = 'a;{"token":"a","positive":"%s","negative":"-1.0","positivePrior":"-0.5","negativePrior":"-0.5"}'
    os.mkdir(f"{scratch}/model")
    _write(f"{scratch}/model", "part-1", [line % "-3.0", "b;[1]"])
    _write(f"{scratch}/model", "part-0", [line % "-1.0", line % "-2.0"])
    assert [tuple(r) for r in read_latest_weights(spark, f"{scratch}/model").collect()] == [("a", -3.0, -1.0, -0.5, -0.5)]


def test_documents_become_corpus_files(spark, scratch):
    docs = [(1, "a\nb@@@@c", 1), (5, "", 0), (6, None, 1), (7, "x", None), (8, "É ", 0)]
    tables = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    tables.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    tables.select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    out = f"{scratch}/out"
    rows = {tuple(r) for r in documents_to_corpus_files(spark, scratch, out).collect()}
    assert rows == {(1, "train", "POS", "a b    c@@@@POS"), (5, "validation", "NEG", "@@@@NEG"),
                    (8, "train", "NEG", "É @@@@NEG")}
    assert {r.value for r in read_corpus(spark, f"{out}/lines/corpus=train").collect()} == {
        "a b    c@@@@POS", "É @@@@NEG"}
    assert {tuple(r) for r in spark.read.parquet(f"{out}/left_out").collect()} == {(6, "no_text"), (7, "no_class")}
    with pytest.raises(FileExistsError):
        documents_to_corpus_files(spark, scratch, out)
