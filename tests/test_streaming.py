"""Streaming jobs resume from their checkpoint without losing or repeating rows.

The arrivals are the rows of the small tables cut into files that the test writes into
its own folder; the second file also re-delivers rows of the first.  After a first run,
one more file arrives and the job runs again on the same output folder.  The union of
what both runs wrote must equal the batch result over the whole table.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sentibayes.plans import incoming_sql, saved_sql, training_sql
from sentibayes.plans.saved import newest_model
from sentibayes.streaming import jobs
from sentibayes.streaming.totals import RunningTotals, Snapshots, batch_ids, latest_snapshot
from tests.compare import PROJECT_TABLES, diff_rows, duckdb_rows


def _arrivals(small: str, table: str) -> list[pa.Table]:
    rows = pq.read_table(f"{small}/{table}.parquet")
    n = rows.num_rows
    first, second, third = rows.slice(0, n // 3), rows.slice(n // 3, n // 3), rows.slice(2 * (n // 3))
    redelivered = first.slice(0, 5)
    return [first, pa.concat_tables([second, redelivered]), third]


def test_classify_stream_resumes_exactly_once(spark, small):
    source = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-out-") + "/classify"
    files = _arrivals(small, "incoming_reviews")
    os.mkdir(f"{source}/incoming_reviews.parquet")
    model = newest_model(spark, small)
    for i, part in enumerate(files[:2]):
        pq.write_table(part, f"{source}/incoming_reviews.parquet/part-{i}.parquet")
    jobs.stream_classify(spark, source, model, out, files_per_batch=1)
    first_run = spark.read.parquet(f"{out}/predictions").count()
    pq.write_table(files[2], f"{source}/incoming_reviews.parquet/part-2.parquet")
    jobs.stream_classify(spark, source, model, out, files_per_batch=1)

    preds = spark.read.parquet(f"{out}/predictions")
    got = [tuple(r) for r in preds.select("review_id", "title_id", "positive_score", "negative_score",
                                         "prediction", "matched_tokens").collect()]
    assert 0 < first_run < len(got)
    assert len({r[0] for r in got}) == len(got)
    _, expected = duckdb_rows(small, incoming_sql.CLASSIFY_JOB_SQL, PROJECT_TABLES)
    assert diff_rows(got, expected) == []


def test_quarantine_stream_resumes_exactly_once(spark, small):
    from sentibayes.plans import corpus_sql

    source = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-out-") + "/quarantine"
    files = _arrivals(small, "review_lines")
    os.mkdir(f"{source}/review_lines.parquet")
    pq.write_table(files[0], f"{source}/review_lines.parquet/part-0.parquet")
    jobs.stream_quarantine(spark, source, out, files_per_batch=1)
    for i in (1, 2):
        pq.write_table(files[i], f"{source}/review_lines.parquet/part-{i}.parquet")
    jobs.stream_quarantine(spark, source, out, files_per_batch=1)

    bad = spark.read.parquet(f"{out}/quarantine").drop("batch")
    got = [tuple(r) for r in bad.collect()]
    assert len({r[0] for r in got}) == len(got)
    _, expected = duckdb_rows(small, corpus_sql.INVALID_LINE_QUARANTINE_SQL, PROJECT_TABLES)
    assert diff_rows(got, expected) == []
    valid_ids = pc.unique(pq.read_table(f"{small}/review_lines.parquet")["line_id"])
    kept = spark.read.parquet(f"{out}/valid_lines").select("line_id").distinct().count()
    assert kept + len(got) == len(valid_ids)


def test_quarantine_keeps_only_what_it_writes(spark, scratch, monkeypatch):
    kept = []
    frame = type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df: kept.append(df.columns) or persist(df))
    # Lines made up for the test; the first comes twice.
    rows = [(1, "train", "a", 1, "good@@@@POS"), (1, "train", "a", 1, "good@@@@POS"), (2, None, None, None, None),
            (3, "train", "a", 3, " \t"), (4, "train", "b", 1, "no label"), (5, None, "b", 2, "@@@@NEG")]
    names = ["line_id", "corpus", "shard", "line_no", "value"]
    lines = spark.createDataFrame(rows, "line_id long, corpus string, shard string, line_no long, value string")
    lines.write.parquet(f"{scratch}/review_lines.parquet")
    jobs.stream_quarantine(spark, scratch, f"{scratch}/out")
    bad = spark.read.parquet(f"{scratch}/out/quarantine").select("line_id", "reason", "value").collect()
    assert sorted(map(tuple, bad)) == [(2, "null", None), (3, "blank", " \t"), (4, "no_label", "no label")]
    valid = spark.read.parquet(f"{scratch}/out/valid_lines").select(names).collect()
    assert sorted(map(tuple, valid)) == [rows[0], rows[5]]
    assert kept == [[*names, "valid", "reason"]]


def test_folder_tables_stream_like_single_files(spark, small):
    source = tempfile.mkdtemp(prefix="arrivals-")
    for table in ("review_lines", "incoming_reviews", "model_lines"):
        os.mkdir(f"{source}/{table}.parquet")
        rows = pq.read_table(f"{small}/{table}.parquet")
        third = -(-rows.num_rows // 3)
        for i in range(3):
            pq.write_table(rows.slice(i * third, third), f"{source}/{table}.parquet/part-{i}.parquet")
    # Another table whose name starts alike is no part of the first.
    pq.write_table(pq.read_table(f"{small}/review_lines.parquet").slice(0, 9), f"{source}/review_lines_old.parquet")
    for job in (jobs.stream_token_counts, jobs.stream_classify_job, jobs.stream_quarantine_invalid_lines):
        whole, parts = ([tuple(r) for r in job(spark, d).collect()] for d in (small, source))
        assert whole and diff_rows(parts, whole) == []


def test_running_totals_resume_like_one_run(spark, small):
    source = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    model = newest_model(spark, small)
    files = {t: _arrivals(small, t) for t in ("review_lines", "incoming_reviews")}
    for table, parts in files.items():
        os.mkdir(f"{source}/{table}.parquet")
        for i in (0, 1):
            pq.write_table(parts[i], f"{source}/{table}.parquet/part-{i}.parquet")
    jobs.stream_train(spark, source, f"{out}/train", files_per_batch=1)
    jobs.stream_day_totals(spark, source, model, f"{out}/days", files_per_batch=1)
    for table, parts in files.items():
        pq.write_table(parts[2], f"{source}/{table}.parquet/part-2.parquet")
    tables = jobs.stream_train(spark, source, f"{out}/train", files_per_batch=1)
    totals = jobs.stream_day_totals(spark, source, model, f"{out}/days", files_per_batch=1)
    trained = latest_snapshot(spark, tables, jobs.MODEL_SCHEMA)
    for path, result, sql in ((tables, trained, training_sql.TRAIN_JOB_SQL),
                              (totals.changes.table_dir, totals.current(), incoming_sql.DAILY_TITLE_SENTIMENT_SQL)):
        assert batch_ids(spark, path) == [0, 1, 2]
        columns, expected = duckdb_rows(small, sql, PROJECT_TABLES)
        rows = [tuple(r) for r in result.select(*columns).collect()]
        assert diff_rows(rows, expected) == []


def test_running_accuracy_resumes_like_one_run(spark, small):
    source = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-out-") + "/accuracy"
    model = newest_model(spark, small)
    files = _arrivals(small, "review_lines")
    os.mkdir(f"{source}/review_lines.parquet")
    for i in (0, 1):
        pq.write_table(files[i], f"{source}/review_lines.parquet/part-{i}.parquet")
    jobs.stream_accuracy(spark, source, model, out, files_per_batch=1)
    pq.write_table(files[2], f"{source}/review_lines.parquet/part-2.parquet")
    updates = jobs.stream_accuracy(spark, source, model, out, files_per_batch=1)
    columns, expected = duckdb_rows(small, saved_sql.EVALUATE_JOB_SQL, PROJECT_TABLES)
    rows = [tuple(r) for r in jobs.running_accuracy(spark, updates).select(*columns).collect()]
    assert diff_rows(rows, expected) == []


def _sums(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_running_totals_merge_repeat_and_resume(spark, scratch):
    batches = [[("a", 1), (None, 2)], [("b", 5)], [], [("a", 10), ("b", -5)], [("c", 1)], [(None, 1)], [("a", 3)]]
    expected: dict = {}
    totals = RunningTotals(spark, scratch, "key string, n long", _sums, merge_every=2)
    assert totals.current().collect() == []
    for i, rows in enumerate(batches):
        if i == 5:
            # A restart forgets which folders are its own.
            totals = RunningTotals(spark, scratch, "key string, n long", _sums, merge_every=2)
        changes = spark.createDataFrame(rows, "key string, n long")
        totals.add(changes, i)
        # A batch that is repeated after a failure must not count twice.
        totals.add(changes, i)
        for key, n in rows:
            expected[key] = expected.get(key, 0) + n
        assert {r["key"]: r["n"] for r in totals.current().collect()} == expected
        assert {r["key"]: r["n"] for r in totals.current(i).collect()} == expected
    # The first run removed what it no longer needed when it merged batch 3; the second only its own.
    assert batch_ids(spark, totals.changes.table_dir) == [2, 3, 4, 5, 6]
    assert batch_ids(spark, totals.merged.table_dir) == [1, 3, 5]


def test_snapshots_keep_the_batch_before(spark, scratch):
    table = Snapshots(spark, f"{scratch}/sums", "n long")
    for i in range(4):
        before = table.before(i).collect()
        assert [r.n for r in before] == ([i - 1] if i else [])
        table.write(spark.createDataFrame([(i,)], "n long"), i)
    assert batch_ids(spark, table.table_dir) == [2, 3]
    assert latest_snapshot(spark, table.table_dir, "n long").collect()[0].n == 3
