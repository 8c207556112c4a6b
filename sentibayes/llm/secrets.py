"""Secrets in a corpus, told apart from widely copied examples by who owns the copies.

Patterns find candidate credentials in each text.  Their hashes are then counted over the
whole corpus by distinct repositories and owners: a value that many owners publish is an
example from documentation, one that a single owner has looks live.  Only Spark's own
expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibayes.llm.columns import unused
from sentibayes.runtime import materialize

# Kinds of candidates in the order in which spans at one place are listed: the pattern, the
# group that holds the secret, and its least length in characters.
KINDS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    # Other long tokens with a digit that look random; kept only where the corpus shows them to be one owner's.
    "opaque": (r"(?<![A-Za-z0-9+/_-])[A-Za-z+/_-]*+[0-9][A-Za-z0-9+/_-]*+", 0, 20),
}
# Places inside an unbroken part of a token where the kind of character changes, but for the
# first letter of a capitalised word.  Random tokens have many; paths, slugs and names have few.
CHANGE = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
BASE = ["assign", "access", "hex"]
# A value that more owners or repositories than this publish is a copied example.
MAX_OWNERS = 2
MAX_REPOSITORIES = 20
# Values that are no credentials by themselves: checksums and commit ids by their lengths, and plain words.
HARMLESS = {
    "hex": "^(?:.{32}|.{40}|.{56}|.{64}|.{96}|.{128})$",
    "assign": "^(?:[a-z]+|[A-Z]+|[A-Z][a-z]+)[.]*$",
}
SPAN = "struct<start:int,rank:int,kind:string,end:int,secret:bigint,harmless:boolean>"


def _looks_random(token: Column) -> Column:
    """Whether a long token, or a long part of it, is no text made of words and numbers."""

    def mixed(part: Column) -> Column:
        return F.regexp_count(part, F.lit(CHANGE)) * 4 > F.length(F.regexp_replace(part, "[^A-Za-z0-9]", ""))

    def random_part(part: Column) -> Column:
        one_case = part.rlike("^(?:[a-z0-9]{20,}|[A-Z0-9]{20,})$") & (F.regexp_count(part, F.lit(CHANGE)) >= 2)
        return one_case | ((F.length(part) >= 16) & mixed(part))

    return mixed(token) | F.exists(F.split(token, "[+/_-]+"), random_part)


def _candidates(rows: DataFrame) -> DataFrame:
    """Add ``found``, the sorted candidates of ``text``, in steps that search each text once."""
    rows = rows.withColumns({f"{k}_whole": F.regexp_extract_all("text", F.lit(p), 0) for k, (p, _, _) in KINDS.items()})
    rows = rows.withColumns(
        {
            f"{k}_parts": F.when(
                F.size(f"{k}_whole") > 0,
                F.zip_with(
                    F.slice(F.split("text", p), 1, F.size(f"{k}_whole")),
                    F.arrays_zip(
                        F.col(f"{k}_whole").alias("whole"),
                        (F.regexp_extract_all("text", F.lit(p), g) if g else F.col(f"{k}_whole")).alias("secret"),
                    ),
                    lambda gap, m: F.struct(
                        F.length(gap).alias("gap"), F.length(m["whole"]).alias("length"), m["secret"].alias("secret")
                    ),
                ),
            )
            for k, (p, g, _) in KINDS.items()
        }
    )

    def spans(rank: int, kind: str) -> Column:
        parts, least = F.col(f"{kind}_parts"), KINDS[kind][2]

        def span(part: Column, i: Column) -> Column:
            credible = F.length(part["secret"]) >= least
            if kind == "opaque":
                credible = credible & _looks_random(part["secret"])
            before = F.aggregate(F.slice(parts, 1, i), part["gap"], lambda n, x: n + x["gap"] + x["length"])
            return F.struct(
                before.alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(kind).alias("kind"),
                (before + part["length"]).alias("end"),
                F.when(credible, F.xxhash64(part["secret"])).alias("secret"),
                (part["secret"].rlike(HARMLESS[kind]) if kind in HARMLESS else F.lit(False)).alias("harmless"),
            )

        placed = F.filter(F.transform(parts, span), lambda s: s["secret"].isNotNull())
        return F.coalesce(placed, F.array().cast(f"array<{SPAN}>"))

    all_spans = F.concat(*(spans(i, k) for i, k in enumerate(KINDS)))
    return rows.select(
        *(c for c in rows.columns if not c.endswith(("_whole", "_parts")) and c != "text"),
        F.array_sort(all_spans).alias("found"),
    )


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    repository_column: str = "doc_id",
    owner_column: str = "source",
    max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """Secrets of every row, each with the number of repositories and owners that have its value.

    Returns the id, ``text_hash`` (which with the id names the row again) and ``spans``, an
    array of kind, start, end (code points, end exclusive), repositories, owners and
    ``live``, sorted by start and then by kind in the order of ``KINDS``.  Live are values that
    few owners and few repositories have, but for checksums, commit ids and plain words.  Spans
    of kind ``opaque`` are listed only when live and apart from all others.

    A null text is an empty one.  A null owner or repository counts as one of its own.
    Repeated rows are returned as often as they come and count once as a repository.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
    ).withColumn("text_hash", F.xxhash64("text"))
    rows = materialize(_candidates(rows).withColumn("row", F.monotonically_increasing_id()))
    single = rows.filter(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("span"))
    use = single.groupBy(F.col("span.secret").alias("secret"))
    use = use.agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    judged = (
        single.join(use, F.col("span.secret") == F.col("secret"))
        .withColumn("live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
        .withColumn("live", F.col("live") & ~F.col("span.harmless"))
        .groupBy("row")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("span.start", "span.rank", "span.kind", "span.end", "repositories", "owners", "live")
                )
            ).alias("spans")
        )
    )
    base = F.filter("spans", lambda s: s["kind"] != "opaque")
    added = F.filter("spans", lambda s: (s["kind"] == "opaque") & s["live"])
    apart = F.filter(
        added, lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    )
    judged = judged.withColumn("base", base).withColumn("spans", F.array_sort(F.concat("base", apart)))
    none = F.array().cast(judged.schema["spans"].dataType)
    return rows.join(judged, "row", "left").select(
        F.col("id").alias(id_column), "text_hash", F.coalesce("spans", none).alias("spans")
    )


def redact_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **columns: str) -> DataFrame:
    """Replace live-looking secrets in the texts by their kind in brackets; copied examples stay.

    Overlapping spans are replaced as one.  All rows and columns are kept; null texts stay null.
    """
    name, digest, spans = unused(docs, "holder_id", "holder_hash", "live_spans")
    live = F.filter("spans", lambda s: s["live"])
    found = find_secrets(docs, id_column, text_column, **columns)
    found = found.select(F.col(id_column).alias(name), F.col("text_hash").alias(digest), live.alias(spans))
    found = found.filter(F.size(spans) > 0).dropDuplicates([name, digest])
    text, state = F.col(text_column), "struct<at:int,out:string>"
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out")).cast(state)

    def step(done: Column, span: Column) -> Column:
        clear = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["start"] >= done["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], clear, mark).alias("out")
        ).cast(state)

    clean = F.aggregate(
        spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    )
    same = F.col(id_column).eqNullSafe(F.col(name)) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col(digest))
    joined = docs.join(found, same, "left")
    return joined.select(
        *(F.when(F.col(spans).isNull(), text).otherwise(clean).alias(c) if c == text_column else c for c in docs.columns)
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, their places, and how many look live or copied."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    kinds = F.transform("spans", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda s: ~s["live"])).cast("long").alias("n_copied"),
    )
