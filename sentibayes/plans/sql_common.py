"""DuckDB SQL fragments shared by the reference queries that test the Spark plans.

Each reference query is plain SQL over the project's tables registered as views
under their own names.  The fragments restate the parsing, tokenizing and scoring
rules independently of the Spark code.
"""

# One row per line_id with cleaned value, fields, validity, reason, text and label.
LINES = r"""
lines_raw AS (
  SELECT DISTINCT ON (line_id) * FROM review_lines ORDER BY line_id
),
lines_clean AS (
  SELECT *, regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                           '[\r\n]', '', 'g') AS cl
  FROM lines_raw
),
lines_split AS (
  SELECT *, string_split(cl, '@@@@') AS parts FROM lines_clean
),
lines AS (
  SELECT line_id, corpus, shard, line_no, title_id, loaded_at, value, cl,
         COALESCE(value IS NOT NULL AND len(parts) >= 2 AND array_to_string(parts[2:], '') <> '', false) AS valid,
         CASE WHEN value IS NULL THEN 'null' WHEN cl = '' THEN 'blank' ELSE 'no_label' END AS reason,
         parts[1] AS text, parts[2] AS label
  FROM lines_split
)"""


def tokens_of(text: str) -> str:
    """SQL expression: the token list of raw text ``text``."""
    s = f"lower({text})"
    return (
        f"CASE WHEN {s} = '' THEN ['']"
        f" WHEN NOT regexp_matches({s}, '[A-Za-z0-9_()+]') THEN []::VARCHAR[]"
        f" ELSE string_split(rtrim(regexp_replace({s}, '[^A-Za-z0-9_()+]+', ' ', 'g'), ' '), ' ') END"
    )


# Valid lines with tokens.
TOKENS = LINES + f""",
toks AS (
  SELECT line_id, corpus, shard, line_no, title_id, loaded_at, text, label, {tokens_of('text')} AS tokens
  FROM lines WHERE valid
)"""


def model_from(docs: str, prefix: str = "", drop_tokens: str | None = None) -> str:
    """CTEs ``{prefix}counts``, ``{prefix}stats`` and ``{prefix}model`` trained on ``docs``
    (a CTE with ``label`` and ``tokens``); ``drop_tokens`` is a subquery of tokens
    removed before counting."""
    p = prefix
    keep = f"WHERE token NOT IN ({drop_tokens})" if drop_tokens else ""
    return f"""
{p}occ0 AS (SELECT label, unnest(tokens) AS token FROM {docs}),
{p}occ AS (SELECT * FROM {p}occ0 {keep}),
{p}counts AS (
  SELECT token, sum(CASE WHEN label = 'POS' THEN 1 ELSE 0 END)::BIGINT AS positive,
         sum(CASE WHEN label = 'POS' THEN 0 ELSE 1 END)::BIGINT AS negative
  FROM {p}occ GROUP BY token
),
{p}stats AS (
  SELECT (SELECT count_if(label = 'POS') FROM {docs})::BIGINT AS dp,
         (SELECT count_if(label <> 'POS') FROM {docs})::BIGINT AS dn,
         (SELECT COALESCE(sum(positive), 0) FROM {p}counts)::BIGINT AS tp,
         (SELECT COALESCE(sum(negative), 0) FROM {p}counts)::BIGINT AS tn,
         (SELECT count(*) FROM {p}counts)::BIGINT AS v
),
{p}model AS (
  SELECT token,
         round(ln((positive + 1)::DOUBLE / (tp + v)), 6) AS positive,
         round(ln((negative + 1)::DOUBLE / (tn + v)), 6) AS negative,
         CASE WHEN dp = 0 THEN '-inf'::DOUBLE ELSE round(ln(dp::DOUBLE / (dp + dn)), 6) END AS positive_prior,
         CASE WHEN dn = 0 THEN '-inf'::DOUBLE ELSE round(ln(dn::DOUBLE / (dp + dn)), 6) END AS negative_prior
  FROM {p}counts, {p}stats
)"""


def scores_from(docs: str, key: str, model: str, prefix: str = "") -> str:
    """CTE ``{prefix}scored``: ``key``, positive/negative score, matched tokens and the
    prediction of every row of ``docs`` (a CTE with ``key`` and ``tokens``)."""
    p = prefix
    return f"""
{p}vocc AS (SELECT {key}, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM {docs}),
{p}hits AS (
  SELECT o.{key}, o.pos, m.positive, m.negative, m.positive_prior, m.negative_prior
  FROM {p}vocc o JOIN {model} m ON o.token = m.token
),
{p}agg AS (
  SELECT {key}, sum(positive) AS sp, sum(negative) AS sn,
         arg_max(positive_prior, pos) AS pp, arg_max(negative_prior, pos) AS np, count(*) AS k
  FROM {p}hits GROUP BY {key}
),
{p}scored0 AS (
  SELECT d.{key},
         CASE WHEN a.k IS NULL THEN 0.0 ELSE a.sp + a.pp END AS positive_score,
         CASE WHEN a.k IS NULL THEN 0.0 ELSE a.sn + a.np END AS negative_score,
         COALESCE(a.k, 0)::BIGINT AS matched_tokens
  FROM {docs} d LEFT JOIN {p}agg a ON d.{key} = a.{key}
),
{p}scored AS (
  SELECT *, CASE WHEN positive_score >= negative_score THEN 'POS' ELSE 'NEG' END AS prediction
  FROM {p}scored0
)"""


# The newest saved model: model_lines of the largest model_id, parsed and de-duplicated.
def saved_models(where: str = "") -> str:
    return rf"""
ml AS (
  SELECT model_id, line_id, line_no, value,
         regexp_replace(split_part(value, ';', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token,
         CASE WHEN strpos(value, ';') > 0 THEN split_part(value, ';', 2) END AS j
  FROM model_lines {where}
),
ml_obj AS (
  SELECT *, COALESCE(json_valid(j) AND json_type(j) = 'OBJECT', false) AS is_object FROM ml
),
saved AS (
  SELECT model_id, token,
         TRY_CAST(trim(json_extract_string(w.j, '$.positive')) AS DOUBLE) AS positive,
         TRY_CAST(trim(json_extract_string(w.j, '$.negative')) AS DOUBLE) AS negative,
         TRY_CAST(trim(json_extract_string(w.j, '$.positivePrior')) AS DOUBLE) AS positive_prior,
         TRY_CAST(trim(json_extract_string(w.j, '$.negativePrior')) AS DOUBLE) AS negative_prior
  FROM (SELECT model_id, token, arg_max(struct_pack(j := j), line_no) AS w
        FROM ml_obj WHERE is_object GROUP BY model_id, token)
)"""


NEWEST_MODEL = saved_models("WHERE model_id = (SELECT max(model_id) FROM model_lines)")

# Saved count lines parsed: token prefix, problem (NULL when usable) and counts.
COUNT_LINES = r"""
cl0 AS (
  SELECT line_id, run_id, value,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v
  FROM count_lines
),
cl1 AS (
  SELECT *, split_part(v, ';', 1) AS token,
         CASE WHEN strpos(v, ';') > 0 THEN split_part(v, ';', 2) END AS j
  FROM cl0
),
cl AS (
  SELECT *,
    CASE WHEN j IS NULL OR NOT json_valid(j) THEN 'bad_json'
         WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
         WHEN COALESCE(json_type(j, '$.positive'), '') NOT IN ('BIGINT', 'UBIGINT')
           OR COALESCE(json_type(j, '$.negative'), '') NOT IN ('BIGINT', 'UBIGINT')
           OR TRY_CAST(json_extract_string(j, '$.positive') AS BIGINT) IS NULL
           OR TRY_CAST(json_extract_string(j, '$.negative') AS BIGINT) IS NULL THEN 'bad_fields'
    END AS problem
  FROM cl1
),
usable AS (
  SELECT line_id, run_id, token, value, j,
         CAST(json_extract_string(j, '$.positive') AS BIGINT) AS positive,
         CAST(json_extract_string(j, '$.negative') AS BIGINT) AS negative
  FROM cl WHERE problem IS NULL
)"""
