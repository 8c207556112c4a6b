"""DuckDB reference SQL for the saved-count and saved-model queries of ``saved.py``."""

from sentibayes.plans.sql_common import COUNT_LINES, NEWEST_MODEL, TOKENS, saved_models, scores_from

LOAD_TOKEN_COUNTS_SQL = f"""WITH {COUNT_LINES}
SELECT line_id, run_id, token, positive, negative FROM usable"""

DAMAGED_COUNT_LINES_SQL = rf"""WITH {COUNT_LINES},
rep AS (SELECT run_id, token FROM usable GROUP BY run_id, token HAVING count(*) > 1),
marked AS (
  SELECT cl.*, rep.token IS NOT NULL AS repeated,
         CASE WHEN cl.problem IS NULL THEN
           regexp_replace(json_extract_string(j, '$.token'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS jt
  FROM cl LEFT JOIN rep ON cl.run_id = rep.run_id AND cl.token = rep.token AND cl.problem IS NULL
)
SELECT line_id, run_id,
       CASE WHEN problem IS NOT NULL THEN problem
            WHEN jt IS NULL OR jt <> regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') THEN 'token_mismatch'
            WHEN repeated THEN 'repeated_token' END AS problem
FROM marked
WHERE problem IS NOT NULL OR (problem IS NULL AND jt IS NULL)
   OR jt <> regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') OR repeated"""

_RUN_COUNTS = f"""{COUNT_LINES},
rc AS (SELECT run_id, token, sum(positive)::BIGINT AS positive, sum(negative)::BIGINT AS negative
       FROM usable GROUP BY run_id, token)"""

SAVED_RUN_STATISTICS_SQL = f"""WITH {_RUN_COUNTS},
lines AS (SELECT run_id, count_if(problem IS NULL)::BIGINT AS usable_lines,
                 count_if(problem IS NOT NULL)::BIGINT AS unusable_lines FROM cl GROUP BY run_id),
tok AS (SELECT run_id, count(*)::BIGINT AS vocab_size, sum(positive)::BIGINT AS positive_tokens,
               sum(negative)::BIGINT AS negative_tokens FROM rc GROUP BY run_id)
SELECT r.run_id, r.corpus_name, COALESCE(usable_lines, 0)::BIGINT AS usable_lines,
       COALESCE(unusable_lines, 0)::BIGINT AS unusable_lines, COALESCE(vocab_size, 0)::BIGINT AS vocab_size,
       COALESCE(positive_tokens, 0)::BIGINT AS positive_tokens, COALESCE(negative_tokens, 0)::BIGINT AS negative_tokens,
       r.positive_docs, r.negative_docs
FROM count_runs r LEFT JOIN lines USING (run_id) LEFT JOIN tok USING (run_id)"""


def _grouped_model(counts: str, docs: str, key: str) -> str:
    return f"""
gt AS (SELECT {key}, sum(positive)::BIGINT AS tp, sum(negative)::BIGINT AS tn, count(*)::BIGINT AS v
       FROM {counts} GROUP BY {key}),
gm AS (
  SELECT c.{key}, c.token,
         round(ln((c.positive + 1)::DOUBLE / (gt.tp + gt.v)), 6) AS positive,
         round(ln((c.negative + 1)::DOUBLE / (gt.tn + gt.v)), 6) AS negative,
         CASE WHEN d.dp = 0 THEN '-inf'::DOUBLE ELSE round(ln(d.dp::DOUBLE / (d.dp + d.dn)), 6) END AS positive_prior,
         CASE WHEN d.dn = 0 THEN '-inf'::DOUBLE ELSE round(ln(d.dn::DOUBLE / (d.dp + d.dn)), 6) END AS negative_prior
  FROM {counts} c JOIN gt USING ({key}) JOIN {docs} d USING ({key})
)"""


RESUME_TRAINING_FROM_COUNTS_SQL = f"""WITH {_RUN_COUNTS},
rd AS (SELECT run_id, positive_docs AS dp, negative_docs AS dn FROM count_runs),
{_grouped_model('rc', 'rd', 'run_id')}
SELECT run_id, token, positive, negative, positive_prior, negative_prior FROM gm"""

_MERGED = f"""{COUNT_LINES},
mc AS (SELECT r.corpus_name, u.token, sum(u.positive)::BIGINT AS positive, sum(u.negative)::BIGINT AS negative
       FROM usable u JOIN count_runs r USING (run_id) GROUP BY r.corpus_name, u.token),
md AS (SELECT corpus_name, sum(positive_docs)::BIGINT AS dp, sum(negative_docs)::BIGINT AS dn
       FROM count_runs WHERE run_id IN (SELECT run_id FROM usable) GROUP BY corpus_name)"""

MERGE_SAVED_TOKEN_COUNTS_SQL = f"""WITH {_MERGED}
SELECT corpus_name, token, positive, negative, dp AS positive_docs, dn AS negative_docs
FROM mc JOIN md USING (corpus_name)"""

MODEL_FROM_MERGED_COUNTS_SQL = f"""WITH {_MERGED},
{_grouped_model('mc', 'md', 'corpus_name')}
SELECT corpus_name, token, positive, negative, positive_prior, negative_prior FROM gm"""

LOAD_MODEL_SQL = f"""WITH {saved_models()}
SELECT model_id, token, positive, negative, positive_prior, negative_prior FROM saved"""

DAMAGED_MODEL_LINES_SQL = f"""WITH {saved_models()},
last_obj AS (SELECT model_id, token, max(line_no) AS last_no FROM ml_obj WHERE is_object GROUP BY model_id, token)
SELECT line_id, model_id, line_no,
       CASE WHEN NOT is_object THEN 'not_object' ELSE 'overridden' END AS problem
FROM ml_obj LEFT JOIN last_obj USING (model_id, token)
WHERE NOT is_object OR line_no < last_no"""

SORTED_VOCABULARY_SQL = f"""WITH {NEWEST_MODEL}
SELECT row_number() OVER (ORDER BY token::BLOB)::BIGINT AS rank, token FROM saved"""

MODEL_PROBABILITY_MASS_SQL = f"""WITH {saved_models()},
first_tok AS (SELECT model_id, arg_min(positive_prior, token::BLOB) AS pp, arg_min(negative_prior, token::BLOB) AS np
              FROM saved GROUP BY model_id)
SELECT s.model_id, count(*)::BIGINT AS tokens, sum(exp(positive)) AS positive_mass, sum(exp(negative)) AS negative_mass,
       any_value(exp(f.pp) + exp(f.np)) AS prior_mass
FROM saved s JOIN first_tok f USING (model_id) GROUP BY s.model_id"""

TOP_CLASS_TOKENS_SQL = f"""WITH {NEWEST_MODEL},
r AS (
  SELECT 'POS' AS class, token, positive - negative AS log_ratio FROM saved
  UNION ALL SELECT 'NEG', token, negative - positive FROM saved
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY log_ratio DESC, token::BLOB) AS rank FROM r)
SELECT class, rank::INTEGER AS rank, token, log_ratio FROM ranked WHERE rank <= 20"""

COMPARE_SAVED_MODELS_SQL = f"""WITH {saved_models()},
ids AS (SELECT DISTINCT model_id FROM model_lines ORDER BY model_id DESC LIMIT 2),
newer AS (SELECT * FROM saved WHERE model_id = (SELECT max(model_id) FROM ids)),
older AS (SELECT * FROM saved WHERE model_id = (SELECT min(model_id) FROM ids))
SELECT COALESCE(n.token, o.token) AS token,
       CASE WHEN o.token IS NULL THEN 'added' WHEN n.token IS NULL THEN 'removed'
            WHEN n.positive IS NOT DISTINCT FROM o.positive AND n.negative IS NOT DISTINCT FROM o.negative THEN 'same'
            ELSE 'changed' END AS change,
       CASE WHEN n.token IS NOT NULL AND o.token IS NOT NULL THEN n.positive - o.positive END AS positive_delta,
       CASE WHEN n.token IS NOT NULL AND o.token IS NOT NULL THEN n.negative - o.negative END AS negative_delta
FROM newer n FULL OUTER JOIN older o ON n.token = o.token"""

_SAVED_VALIDATION = f"""{NEWEST_MODEL},
{TOKENS},
val AS (SELECT * FROM toks WHERE corpus = 'validation'),
{scores_from('val', 'line_id', 'saved')},
pred AS (SELECT v.line_id, v.label, s.positive_score, s.negative_score, s.prediction
         FROM val v JOIN scored s USING (line_id))"""

EVALUATE_JOB_SQL = f"""WITH {_SAVED_VALIDATION}
SELECT count(*)::BIGINT AS total, count_if(label = prediction)::BIGINT AS correct,
       COALESCE(count_if(label = prediction)::DOUBLE / NULLIF(count(*), 0), 0.0) AS accuracy
FROM pred"""

SAVED_MODEL_VALIDATION_PREDICTIONS_SQL = f"""WITH {_SAVED_VALIDATION}
SELECT line_id, label, positive_score, negative_score, prediction, label = prediction AS correct FROM pred"""

LOOKUP_TOKEN_WEIGHTS_SQL = f"""WITH {NEWEST_MODEL},
{TOKENS},
val AS (SELECT * FROM toks WHERE corpus = 'validation'),
occ AS (SELECT line_id, unnest(tokens) AS token, unnest(range(len(tokens)))::INTEGER AS pos FROM val WHERE len(tokens) > 0
        UNION ALL SELECT line_id, NULL, NULL FROM val WHERE len(tokens) = 0)
SELECT o.line_id, o.pos, o.token, s.token IS NOT NULL AS found,
       s.positive, s.negative, s.positive_prior, s.negative_prior
FROM occ o LEFT JOIN saved s ON o.token = s.token"""

ACCURACY_PER_SAVED_MODEL_SQL = f"""WITH {saved_models()},
{TOKENS},
val AS (SELECT * FROM toks WHERE corpus = 'validation'),
ids AS (SELECT DISTINCT model_id FROM saved),
vocc AS (SELECT line_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM val),
hits AS (SELECT s.model_id, o.line_id, o.pos, s.* EXCLUDE (model_id, token)
         FROM vocc o JOIN saved s ON o.token = s.token),
agg AS (SELECT model_id, line_id, sum(positive) + arg_max(positive_prior, pos) AS ps,
               sum(negative) + arg_max(negative_prior, pos) AS ns FROM hits GROUP BY model_id, line_id),
pred AS (SELECT i.model_id, v.line_id, v.label,
                CASE WHEN COALESCE(a.ps, 0.0) >= COALESCE(a.ns, 0.0) THEN 'POS' ELSE 'NEG' END AS prediction
         FROM ids i CROSS JOIN val v LEFT JOIN agg a ON a.model_id = i.model_id AND a.line_id = v.line_id)
SELECT model_id, count(*)::BIGINT AS total, count_if(label = prediction)::BIGINT AS correct,
       COALESCE(count_if(label = prediction)::DOUBLE / NULLIF(count(*), 0), 0.0) AS accuracy,
       COALESCE(count_if(prediction = 'POS')::DOUBLE / NULLIF(count(*), 0), 0.0) AS pos_share
FROM pred GROUP BY model_id"""
