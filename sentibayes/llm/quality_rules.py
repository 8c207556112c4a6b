"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule rejects a document when a share, such as symbols among its characters, lies above
a cutoff.  Cutoffs are chosen on labelled documents, apart for each length of document: the
lowest one for which an exact binomial test shows that the rule rejects at most its part of
``risk`` among good documents.  Levels are divided by the number of tests, so that all
chosen cutoffs hold together.  Where labels are too few to show it, a rule rejects nothing.
Only Spark's own expressions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibayes.llm.columns import unused
from sentibayes.runtime import materialize

# Share of good documents of a stratum that all rules together may reject, and the chance that this fails.
RISK = 0.05
FAILURE = 0.05
CUTOFFS = [0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5]
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "dup_lines": "try_divide(n_dup_lines, n_lines)",
    "repeats": "try_divide(n_repeat_words, n_words)",
}
# Strata by number of words: each ends below the given one, the last has no end.
STRATA = [100, 300, 1000]
WINDOW = 5


def measure(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by its measures: words, their characters, symbols, repeated lines and
    the words in windows of five that come more than once in the text."""
    text = F.coalesce("text", F.lit(""))
    blank = r"[ \t-\r]+"
    has_word = r"[^ \t-\r]"
    rows = rows.withColumns(
        {
            "_words": F.filter(F.split(text, blank), lambda w: w != ""),
            "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(has_word)),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "word_chars": F.length(F.regexp_replace(text, blank, "")).cast("long"),
        }
    ).drop("text")
    rows = rows.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    ).drop("_words", "_lines")
    windows = F.transform(
        F.sequence(F.lit(1), F.size("_hashes") - WINDOW + 1),
        lambda i: F.xxhash64(*(F.element_at("_hashes", i + k) for k in range(WINDOW))),
    )
    rows = rows.withColumn(
        "_windows", F.when(F.size("_hashes") > WINDOW, windows).otherwise(F.array().cast("array<long>"))
    ).drop("_hashes")
    # Only texts with a repeated window are sorted to find where the repeats stand.
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn(
        "_sorted", F.when(F.size("_windows") > F.size(F.array_distinct("_windows")), placed)
    ).drop("_windows")
    count = F.size("_sorted")
    edge = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    near = F.zip_with(
        F.concat(edge, F.slice("_sorted", 1, count - 1)),
        F.concat(F.slice("_sorted", 2, count - 1), edge),
        lambda a, b: F.struct(a["h"].alias("a"), b["h"].alias("b")),
    )
    at = F.zip_with("_sorted", near, lambda x, n: F.when((x["h"] == n["a"]) | (x["h"] == n["b"]), x["i"]))
    rows = rows.withColumn("_at", F.array_sort(F.filter(at, lambda i: i.isNotNull()))).drop("_sorted")
    steps = F.zip_with(
        F.slice("_at", 1, F.size("_at") - 1),
        F.slice("_at", 2, F.size("_at") - 1),
        lambda a, b: F.least(b - a, F.lit(WINDOW)),
    )
    covered = F.aggregate(steps, F.lit(WINDOW).cast("long"), lambda n, x: n + x)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_at")


def _stratum() -> Column:
    out = F.lit(len(STRATA))
    for i, end in reversed(list(enumerate(STRATA))):
        out = F.when(F.col("n_words") < end, i).otherwise(out)
    return out


def _log_factorial(n: Column) -> Column:
    """Exact up to 20, then by Stirling's series, whose error is below 1e-11 there."""
    x = n.cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(
        series + 1 / (1260 * F.pow(x, F.lit(5)))
    )


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X of n trials at ``rate``, for k up to n * rate; 1 above that.

    Terms are added from k down, where they shrink, over ten standard deviations.
    """
    n, k = n.cast("long"), k.cast("long")
    top = F.exp(
        _log_factorial(n)
        - _log_factorial(k)
        - _log_factorial(n - k)
        + k * math.log(rate)
        + (n - k) * math.log1p(-rate)
    )
    reach = F.least(k, F.ceil(10 * F.sqrt(n * rate * (1 - rate))) + 50)
    first = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] * (k - i + 1) * ((1 - rate) / rate) / (n - k + i)
        return F.struct(term.alias("term"), (done["sum"] + term).alias("sum"))

    steps = F.when(reach > 0, F.sequence(F.lit(1).cast("long"), reach)).otherwise(F.array().cast("array<long>"))
    return F.when(k <= n * rate, top * F.aggregate(steps, first, add, lambda s: s["sum"])).otherwise(1.0)


def choose_cutoffs(good: DataFrame, risk: float = RISK, failure: float = FAILURE) -> DataFrame:
    """One row with ``cutoffs``, an entry for each stratum and rule that labels support.

    ``good`` holds the measures of documents labelled good that pass the fixed rules.
    """
    tests = len(RULES) * len(CUTOFFS) * (len(STRATA) + 1)
    rejected = [F.count_if(F.expr(share) > c).alias(f"{r}_{i}") for r, share in RULES.items() for i, c in enumerate(CUTOFFS)]
    counts = good.groupBy(_stratum().alias("stratum")).agg(F.count("*").alias("n"), *rejected)
    single = counts.select(
        "stratum",
        "n",
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(r).alias("rule"), F.lit(c).alias("cutoff"), F.col(f"{r}_{i}").alias("k"))
                    for r in RULES
                    for i, c in enumerate(CUTOFFS)
                )
            )
        ).alias("test"),
    ).select("stratum", "n", "test.*")
    proven = single.filter(binomial_tail(F.col("k"), F.col("n"), risk / len(RULES)) <= failure / tests)
    lowest = proven.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
    return lowest.agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat_ws(":", "stratum", "rule").alias("key"), "cutoff"))
        ).alias("cutoffs")
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    risk: float = RISK,
) -> DataFrame:
    """Measures and verdict of every row: ``base_failed`` by the fixed rules, ``kept`` by all.

    The fixed rules reject texts of fewer than 10 words and texts of which over a fifth are
    repeated windows.  ``labels`` has the same id column and marks good documents with 1;
    other values, null ids and labels without a document don't count.  A null text has no
    words.  Repeated rows get the same verdict.  ``text_hash`` and the id name a row again.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("text_hash"),
        F.col(text_column).alias("text"),
    )
    rows = materialize(measure(rows)).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    )
    marked = labels.filter(F.col(label_column) == 1).select(F.col(id_column).alias("id"))
    cutoffs = choose_cutoffs(rows.filter(~F.col("base_failed")).join(marked, "id", "left_semi"), risk)
    # One row, with at most one entry for each stratum and rule.
    rows = rows.join(F.broadcast(cutoffs))
    above = F.lit(False)
    for rule, share in RULES.items():
        cutoff = F.try_element_at("cutoffs", F.concat_ws(":", _stratum(), F.lit(rule)))
        above = above | F.coalesce(F.expr(share) > cutoff, F.lit(False))
    return rows.select(
        F.col("id").alias(id_column),
        "text_hash",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~above).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns.

    Null and empty texts have too few words and go.
    """
    name, digest = unused(docs, "good_id", "good_hash")
    kept = judge_quality(docs, labels, id_column, text_column).filter("kept")
    kept = kept.select(F.col(id_column).alias(name), F.col("text_hash").alias(digest))
    same = F.col(id_column).eqNullSafe(F.col(name))
    return docs.join(
        kept, same & (F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))) == F.col(digest)), "left_semi"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of each document under cutoffs chosen on the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")).drop("text_hash")
