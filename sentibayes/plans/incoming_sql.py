"""DuckDB reference SQL for the incoming-review queries of ``incoming.py``."""

from sentibayes.plans.sql_common import NEWEST_MODEL, scores_from, tokens_of

_INCOMING = f"""{NEWEST_MODEL},
rev AS (SELECT DISTINCT ON (review_id) review_id, title_id, lang, text FROM incoming_reviews
        WHERE text IS NOT NULL ORDER BY review_id),
docs AS (SELECT review_id, title_id, lang, {tokens_of('text')} AS tokens FROM rev),
{scores_from('docs', 'review_id', 'saved')},
pred AS (SELECT d.review_id, d.title_id, d.lang, len(d.tokens)::BIGINT AS token_count, s.*  EXCLUDE (review_id)
         FROM docs d JOIN scored s USING (review_id))"""

CLASSIFY_JOB_SQL = f"""WITH {_INCOMING}
SELECT review_id, title_id, positive_score, negative_score, prediction, matched_tokens FROM pred"""

NO_EVIDENCE_REVIEWS_SQL = f"""WITH {_INCOMING}
SELECT review_id, title_id, token_count FROM pred WHERE matched_tokens = 0"""

TITLE_SENTIMENT_SUMMARY_SQL = f"""WITH {_INCOMING}
SELECT title_id, count(*)::BIGINT AS reviews, count_if(prediction = 'POS')::BIGINT AS pos_reviews,
       count_if(prediction = 'POS')::DOUBLE / count(*) AS pos_share,
       count_if(matched_tokens = 0)::BIGINT AS no_evidence
FROM pred GROUP BY title_id"""

UNKNOWN_TOKEN_SHARE_SQL = f"""WITH {_INCOMING}
SELECT lang, sum(token_count)::BIGINT AS occurrences, sum(token_count - matched_tokens)::BIGINT AS unknown,
       CASE WHEN sum(token_count) > 0 THEN sum(token_count - matched_tokens)::DOUBLE / sum(token_count) END AS unknown_share
FROM pred GROUP BY lang"""

DAILY_TITLE_SENTIMENT_SQL = f"""WITH {_INCOMING},
days AS (SELECT p.title_id, CAST(timezone('UTC', r.submitted_at) AS DATE) AS day, p.prediction
         FROM pred p JOIN (SELECT DISTINCT ON (review_id) review_id, submitted_at FROM incoming_reviews
                           ORDER BY review_id) r USING (review_id))
SELECT title_id, day, count(*)::BIGINT AS reviews, count_if(prediction = 'POS')::BIGINT AS pos_reviews
FROM days GROUP BY title_id, day"""

EXPLAIN_CLASSIFICATIONS_SQL = f"""WITH {_INCOMING},
parts AS (SELECT v.review_id, v.token, p.prediction, count(*)::BIGINT AS occurrences,
                 round(count(*) * any_value(CASE WHEN p.prediction = 'POS' THEN m.positive - m.negative
                                                 ELSE m.negative - m.positive END), 6) AS contribution
          FROM vocc v JOIN saved m USING (token) JOIN pred p USING (review_id)
          GROUP BY v.review_id, v.token, p.prediction),
ranked AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY contribution DESC, encode(token)) AS place
           FROM parts WHERE contribution > 0)
SELECT review_id, place::INTEGER AS rank, prediction, token, occurrences, contribution FROM ranked WHERE place <= 5"""
