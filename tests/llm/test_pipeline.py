"""The whole pipeline on a small table of given documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_last_packs(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns, name
        rows = docs.count()
        assert 0 < rows <= before, name
        before = rows
    packed = corpus_pipeline.run(spark, small)
    assert packed.select("doc_id").distinct().count() == before


def test_stages_take_any_columns_and_null_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    names = ["_id", "_hash", "_live", "_row", "good_id", "kept_row", "leaked_id", "holder_id", "live_spans", "Kept", "class"]
    docs = docs.withColumns({name: F.col("doc_id") + i for i, name in enumerate(names)})
    empty = docs.limit(3).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.col("doc_id") + 10**6)
    for rows in (docs.unionByName(empty), docs.filter("false")):
        given = {r["doc_id"]: r for r in rows.collect()}
        for name, stage in corpus_pipeline.STAGES[1:-1]:
            out = stage(spark, rows, small)
            assert out.columns == docs.columns, name
            for row in out.collect():
                assert row.asDict() | {"text": None} == given[row["doc_id"]].asDict() | {"text": None}, name
        good = corpus_pipeline.quality_stage(spark, rows, small).collect()
        assert all(row == given[row["doc_id"]] and row["text"] for row in good)
        assert corpus_pipeline.packing_stage(spark, rows, small).select("doc_id").distinct().count() == len(given)
