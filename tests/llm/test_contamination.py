"""Benchmark leaks, also with changed numbers and names.  All questions are made up for the test."""

import random

from sentibayes.llm import contamination
from sentibayes.llm.contamination import drop_leaks, find_leaks

QUESTION = "If the farmer Alice sells 12 boxes of apples for 30 dollars and Alice keeps 4 boxes, how much is one box?"
CHANGED = "if the farmer Bob sells 15 boxes of apples for 45 euros and Bob keeps 7 boxes how much is one box"
MIXED = "if the farmer Bob sells 15 boxes of apples for 45 euros and Carla keeps 7 boxes how much is one box"


def test_copies_and_changed_values(spark):
    draw = random.Random(1)

    def prose(n):
        return " ".join(f"w{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}x" for _ in range(n))

    plain = prose(40)
    rows = [
        (1, f"{prose(30)} {QUESTION} {prose(9)}", 1),
        (2, f"{prose(3)}\n{CHANGED}", 1),
        (3, MIXED, 1),
        (4, prose(300), 1),
        (5, None, 1),
        (6, "", 1),
        (7, f"{prose(5)} {' '.join(plain.split()[10:30])} {prose(5)}", None),
        (8, "a short question of six words", 1),
        (8, "a short question of six words", 1),
        (9, "12 13 14 15 16 17 18 19 20 21 22 23 24 25 26", 1),
        (None, QUESTION, 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item int")
    items = [(1, QUESTION), (2, plain), (3, "A short question of six words."), (4, None), (5, "too short"), (None, "x"), (6, "1 2 3 4 5 6 7 8 9")]
    questions = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed"] for r in find_leaks(docs, questions).collect()}
    assert found == {(1, 1): False, (2, 1): True, (7, 2): False, (8, 3): False}
    clean = drop_leaks(docs, questions)
    assert clean.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in clean.collect()) == [0, 3, 4, 5, 6, 9]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert find_leaks(docs, some).collect() == []
    assert find_leaks(some.toDF("doc_id", "text"), some.filter("false")).collect() == []


def found(spark, question, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r["changed"] for r in find_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()}


def test_questions_full_of_numbers(spark):
    question = "Find the mean of 3, 5, 7, 9, 11, 13 and 15"
    other = "The rows are 2, 5, 7, 9, 11, 13 and 16"
    assert found(spark, question, f"Some words. {question}. More words.", other) == {0: False}
    assert found(spark, "1 2 3 4 5 6 7 8 9", "so 1 2 3 4 5 6 7 8 9", "3 4 5 6 7 8 9 10 11 12") == {0: False}


def test_names_and_words_that_open_sentences(spark):
    question = "Alice has 3 apples. Alice buys 5 more apples. How many apples does Alice have now?"
    changed = "Bob has 4 apples. Bob buys 7 more apples. How many apples does Bob have now?"
    mixed = "Bob has 4 apples. Carla buys 7 more apples. How many apples does Dora have now?"
    assert found(spark, question, changed, question, mixed) == {0: True, 1: False}
    capital = "What is the capital of France?"
    texts = [f"Question 3\n{capital}", f"Question {capital}", "Paris is the capital of France.", "so what is the capital of Spain"]
    assert found(spark, capital, *texts) == {0: False, 1: False, 3: True}


def test_names_of_more_words(spark):
    question = "we know that on some days the old baker Tom sells more bread than he can bake in one night"
    twice = "Alice walks to the market and then Tom gives seven pears to her before Tom walks home with the rest"
    assert found(spark, question, question.replace("Tom", "Tom Lee"), question.replace("Tom", "Ann Mary Roy")) == {0: True, 1: True}
    assert found(spark, twice, twice.replace("Tom", "Tom Lee").replace("Alice", "Alice Roy")) == {0: True}


def test_equal_numbers_may_change_apart(spark):
    question = "Tom has 5 apples and Ann has 5 pears so how many pieces of fruit do they have"
    apart = question.replace("5 apples", "6 apples").replace("5 pears", "7 pears")
    names = question.replace("Tom", "Bob").replace("5", "8")
    assert found(spark, question, apart, names, question) == {0: True, 1: True, 2: False}


def test_many_questions_are_joined_by_shuffle_alike(spark, monkeypatch):
    texts = [QUESTION, CHANGED, MIXED, "so what is the capital of Spain", "nothing of the kind is said here at all"]
    sent = found(spark, QUESTION, *texts)
    monkeypatch.setattr(contamination, "SENT_WINDOWS", 0)
    assert found(spark, QUESTION, *texts) == sent == {0: False, 1: True}
