"""Words and phrases that stand out: frequent phrases of the corpus, and tokens on the rise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibayes.operators.parsing import binarize_labels
from sentibayes.plans.corpus import TRAIN, tokenized_lines
from sentibayes.plans.incoming import incoming_documents
from sentibayes.runtime import materialize

LONGEST_PHRASE = 5
LEAST_LINES = 10
LEAST_SHARE = 0.001


def _runs_of(length: int) -> Column:
    """The different runs of ``length`` tokens in a line's text, where spaces part the tokens."""
    if length == 1:
        return F.array_distinct(F.split("text", " "))
    # Runs overlap, so the pattern takes none of the text: it looks ahead from the start of each token.
    run = rf"(?<![^ ])(?=([^ ]*+(?: [^ ]*+){{{length - 1}}}))"
    return F.array_distinct(F.regexp_extract_all("text", F.lit(run), F.lit(1)))


def mine_phrases(tokenized: DataFrame, longest: int = LONGEST_PHRASE, least_lines: int = LEAST_LINES,
                 least_share: float = LEAST_SHARE) -> DataFrame:
    """Runs of two to ``longest`` tokens that stand in enough lines.

    ``tokenized`` has ``line_id, tokens, positive, negative``, one row per line.  A phrase is at
    most as frequent as each part of it, so one of k tokens is counted only where both its parts
    of k - 1 tokens are frequent; all others are left behind on the way.  The frequent
    phrases of one length number at most the tokens of an average line divided by
    ``least_share``, so they are few enough for every task, however large the corpus is.

    Lines are kept as text, and their phrases are made anew for each length and added up within
    the task, so that no row per phrase and line is ever written or moved.
    """
    text = F.when(F.size("tokens") > 0, F.array_join("tokens", " "))
    kept = materialize(tokenized.select(text.alias("text"), "positive", "negative"))
    least = max(least_lines, -int(-kept.count() * least_share // 1))
    found = frequent = None
    for length in range(1, longest + 1):
        phrases = kept.select("positive", "negative", F.explode_outer(_runs_of(length)).alias("phrase"))
        phrases = phrases.filter("phrase IS NOT NULL")
        if length > 1:
            for side in (length - 1, 1 - length):
                part = F.broadcast(frequent.select(F.col("phrase").alias("part")))
                phrases = phrases.join(part, F.substring_index("phrase", " ", side) == F.col("part"), "left_semi")
        counts = phrases.groupBy("phrase").agg(
            F.sum("positive").cast("long").alias("positive_lines"), F.sum("negative").cast("long").alias("negative_lines")
        )
        frequent = materialize(counts.filter(F.col("positive_lines") + F.col("negative_lines") >= least))
        if length > 1:
            listed = frequent.select("phrase", F.lit(length).alias("length"), "positive_lines", "negative_lines")
            found = listed if found is None else found.unionByName(listed)
    return found


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases that many training reviews share, with the lines of each class that hold them."""
    return mine_phrases(binarize_labels(tokenized_lines(spark, tables_dir, TRAIN)))


def month_of(time: Column) -> Column:
    """First day of a time's calendar month in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def rising_tokens(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The tokens whose share of all words rose most in each month, against all months before it.

    A token's score is the likelihood ratio of its having its own share in the month against
    the same share throughout.  Reviews without a submission time belong to no month.
    """
    reviews = incoming_documents(spark, tables_dir, ("submitted_at",)).filter("submitted_at IS NOT NULL")
    words = reviews.select(month_of(F.col("submitted_at")).alias("month"), F.explode_outer("tokens").alias("token"))
    counts = materialize(words.filter("token IS NOT NULL").groupBy("month", "token").agg(F.count("*").alias("a")))
    earlier = Window.partitionBy("token").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("b", F.coalesce(F.sum("a").over(earlier), F.lit(0)))
    # One row per month.
    months = counts.groupBy("month").agg(F.sum("a").alias("n"))
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("month", "n", F.sum("n").over(before).alias("m")).filter("m > 0")
    rising = counts.join(F.broadcast(months), "month").filter("a * m > b * n")
    a, b, n, m = (F.col(c).cast("double") for c in "abnm")
    share = (a + b) / (n + m)
    score = 2 * (a * F.ln(a / (n * share)) + F.when(b > 0, b * F.ln(b / (m * share))).otherwise(0.0))
    rising = rising.withColumn("score", F.round(score, 6))
    # Ranked in parts first, so that no task orders all words of a month.
    order = [F.desc("score"), F.col("token")]
    part = F.pmod(F.hash("token"), F.lit(64))
    rising = rising.withColumn("rank", F.row_number().over(Window.partitionBy("month", part).orderBy(*order)))
    rising = rising.filter(F.col("rank") <= top)
    rising = rising.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    return rising.filter(F.col("rank") <= top).select(
        "month", "rank", "token", F.col("a").alias("occurrences"), F.col("b").alias("earlier_occurrences"), "score"
    )
