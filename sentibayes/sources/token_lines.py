"""The ``token;json`` line formats of saved counts and models.

Counts: ``good;{"token":"good","positive":3,"negative":0}`` with JSON numbers.
Model:  ``good;{"token":"good","positive":"-0.810930","negative":"-2.302585",
"positivePrior":"-0.916291","negativePrior":"-0.510826"}`` with six-decimal strings.

Parsing works on whole tables of lines and says of each damaged one what is wrong with it,
instead of silently turning it into NULL fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibayes.functions.text import trim_control
from sentibayes.functions.weights import format_weight
from sentibayes.runtime import require_new_folder

_WEIGHT_FIELDS = (
    ("positive", "positive"),
    ("negative", "negative"),
    ("positivePrior", "positive_prior"),
    ("negativePrior", "negative_prior"),
)


def _prefix_and_json(value: Column) -> tuple[Column, Column]:
    """Text before the first ``;`` and the text between the first and the second ``;``."""
    parts = F.split(value, ";")
    prefix = F.element_at(parts, 1)
    body = F.when(F.size(parts) >= 2, F.element_at(parts, 2))
    return prefix, body


# What Spark's JSON parser would otherwise accept beyond the standard.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_json_object(lines: DataFrame, text: Column, fields: str) -> DataFrame:
    """Add ``__object``, the named fields of a JSON object, and ``__problem``, why there is none.

    ``__problem`` is NULL, ``not_object`` (another JSON value) or ``bad_json``.  Of a repeated field
    the last value counts.  The parser ignores what follows a value; inside an array and inside
    an object such a rest is an error, so the text is read once in each.
    """
    lines = lines.withColumn("__json", text)
    text = F.col("__json")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT_JSON)
    held = F.concat(F.lit('{"v":'), text, F.lit("}"))
    lines = lines.withColumn("__single", F.coalesce(F.size(listed) == 1, F.lit(False)))
    lines = lines.withColumn("__held", F.from_json(held, f"map<string, struct<{fields}>>", _STRICT_JSON))
    is_object = F.col("__single") & F.ltrim(text).startswith("{") & F.col("__held").isNotNull()
    other = F.col("__single") & ~F.ltrim(text).startswith("{")
    other = other & F.from_json(held, "map<string, string>", _STRICT_JSON).isNotNull()
    problem = F.when(is_object, F.lit(None).cast("string")).when(other, "not_object").otherwise("bad_json")
    lines = lines.withColumn("__object", F.col("__held")["v"]).withColumn("__problem", problem)
    return lines.drop("__json", "__single", "__held")


def parse_count_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse saved count lines.

    Adds ``token`` (text before the first ``;`` of the trimmed line, kept as is),
    ``json_token`` (the token written inside the JSON), ``positive`` and ``negative``
    (64-bit) and ``problem``: NULL for a usable line, else ``not_object`` (valid JSON
    that is not an object), ``bad_json`` (not valid JSON) or ``bad_fields`` (positive
    or negative missing or not an integer).  The prefix decides the token.
    """
    trimmed = trim_control(F.col(value_col))
    prefix, body = _prefix_and_json(trimmed)
    df = _with_json_object(lines.withColumn("token", prefix), body, "token string, positive variant, negative variant")
    whole = [F.expr(f"coalesce(schema_of_variant(__object.{name}) = 'BIGINT', false)") for name in ("positive", "negative")]
    problem = F.coalesce("__problem", F.when(~(whole[0] & whole[1]), F.lit("bad_fields")))
    df = df.withColumn("problem", problem)
    for name in ("positive", "negative"):
        number = F.expr(f"try_variant_get(__object.{name}, '$', 'bigint')")
        df = df.withColumn(name, F.when(F.col("problem").isNull(), number))
    return df.withColumn("json_token", F.col("__object.token")).drop("__object", "__problem")


def parse_model_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse saved model lines.

    Adds ``token`` (text before the first ``;``, trimmed), ``is_object`` (whether the
    text between the first and the second ``;`` is a JSON object) and the four weights
    as doubles read from their strings (``-Infinity`` is negative infinity).
    """
    prefix, body = _prefix_and_json(F.col(value_col))
    fields = ", ".join(f"{field} string" for field, _ in _WEIGHT_FIELDS)
    df = _with_json_object(lines.withColumn("token", trim_control(prefix)), body, fields)
    df = df.withColumn("is_object", F.col("__problem").isNull())
    for field, name in _WEIGHT_FIELDS:
        df = df.withColumn(name, F.when(F.col("is_object"), F.expr(f"try_cast(trim(__object.{field}) as double)")))
    return df.drop("__object", "__problem")


def latest_weights(parsed: DataFrame, position: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """One weight row per token (and group): lines that are no objects are skipped, and the line
    with the largest ``position`` wins for a repeated token."""
    names = [name for _, name in _WEIGHT_FIELDS]
    latest = parsed.filter(F.col("is_object")).groupBy(*group_cols, "token").agg(
        F.max_by(F.struct(*names), F.col(position)).alias("w")
    )
    return latest.select(*group_cols, "token", *[F.col(f"w.{name}").alias(name) for name in names])


def count_line() -> Column:
    """The saved line of a count row: ``token;{"token":..,"positive":n,"negative":n}``."""
    record = F.to_json(F.struct(F.col("token"), F.col("positive").cast("bigint").alias("positive"),
                                F.col("negative").cast("bigint").alias("negative")))
    return F.concat(F.col("token"), F.lit(";"), record)


def token_count_lines(counts: DataFrame) -> DataFrame:
    """``token, line`` rows of a count table."""
    return counts.select("token", count_line().alias("line"))


def model_lines_text(model: DataFrame) -> DataFrame:
    """``token, line`` rows with the four weights as six-decimal strings."""
    record = F.to_json(
        F.struct(
            F.col("token"),
            format_weight(F.col("positive")).alias("positive"),
            format_weight(F.col("negative")).alias("negative"),
            format_weight(F.col("positive_prior")).alias("positivePrior"),
            format_weight(F.col("negative_prior")).alias("negativePrior"),
        )
    )
    return model.select("token", F.concat(F.col("token"), F.lit(";"), record).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` text files to a new folder, ordered by the UTF-8 bytes of ``token``.

    Spark compares strings by their UTF-8 bytes, so a global sort on the token gives
    the byte order of the saved files; part files follow the sort's ranges.
    """
    require_new_folder(lines.sparkSession, path)
    lines.orderBy("token").select("line").write.text(path)


def write_token_counts(counts: DataFrame, path: str) -> None:
    write_lines(token_count_lines(counts), path)


def write_model(model: DataFrame, path: str) -> None:
    write_lines(model_lines_text(model), path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value")
    )


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Load saved count files into ``token, positive, negative`` rows.

    Damaged files raise: a line that is not a usable count object, or a token saved
    twice, would otherwise be dropped or counted twice without notice.
    """
    parsed = parse_count_lines(_read_lines(spark, path))
    bad = parsed.filter(F.col("problem").isNotNull()).limit(1).collect()
    if bad:
        raise ValueError(f"damaged count line: {bad[0]['value']!r} ({bad[0]['problem']})")
    usable = parsed.select("token", "positive", "negative")
    repeated = usable.groupBy("token").count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"token saved twice: {repeated[0]['token']!r}")
    return usable


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """Load saved model files into ``token`` and four weight columns.

    Damaged files raise (a line that is not a JSON object, or a token saved twice).
    """
    parsed = parse_model_lines(_read_lines(spark, path))
    bad = parsed.filter(~F.col("is_object")).limit(1).collect()
    if bad:
        raise ValueError(f"damaged model line: {bad[0]['value']!r}")
    weights = parsed.select("token", "positive", "negative", "positive_prior", "negative_prior")
    repeated = weights.groupBy("token").count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"token saved twice: {repeated[0]['token']!r}")
    return weights


def read_latest_weights(spark: SparkSession, path: str) -> DataFrame:
    """Load saved model files that may be damaged: skip lines that are no objects, and let the
    later line win for a repeated token, with files in the order of their names."""
    # Paths are compared folder by folder, by decoded names: in whole paths "/" would come after "-".
    names = F.transform(F.split("_metadata.file_path", "/"), lambda n: F.url_decode(F.replace(n, F.lit("+"), F.lit("%2B"))))
    # Rows of one split have rising ids; splits are ordered by file and start.
    position = F.struct(names, "_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(path).select(position.alias("position"), "value")
    return latest_weights(parse_model_lines(lines), "position")
