"""DuckDB SQL that restates revised models, similar lines, phrases, rising tokens and bursts."""

from sentibayes.plans.corpus_sql import STOP_WORDS
from sentibayes.plans.sql_common import NEWEST_MODEL, TOKENS, model_from, scores_from, tokens_of

_MODEL_COLUMNS = "token, positive, negative, positive_prior, negative_prior"

WITHDRAW_REVIEWS_SQL = f"""WITH {TOKENS},
top AS (
  SELECT title_id FROM toks WHERE corpus = 'train' AND title_id IS NOT NULL
  GROUP BY title_id ORDER BY count(*) DESC, title_id LIMIT 1
),
kept AS (
  SELECT * FROM toks WHERE corpus = 'train' AND title_id IS DISTINCT FROM COALESCE((SELECT title_id FROM top), -1)
),
{model_from('kept')}
SELECT {_MODEL_COLUMNS} FROM model"""

_VALIDATION = f"""{TOKENS},
train_docs AS (SELECT * FROM toks WHERE corpus = 'train'),
{model_from('train_docs')},
held AS (SELECT * FROM toks WHERE corpus = 'validation'),
{scores_from('held', 'line_id', 'model')}"""

SIMILAR_TRAINING_REVIEWS_SQL = f"""WITH {_VALIDATION},
wrong AS (
  SELECT h.line_id, h.label, list_distinct(h.tokens) AS tokens
  FROM held h JOIN scored s USING (line_id) WHERE h.label <> s.prediction AND len(h.tokens) > 0
),
train_sets AS (SELECT line_id, label, list_distinct(tokens) AS tokens FROM train_docs WHERE len(tokens) > 0),
pairs AS (
  SELECT w.line_id, t.line_id AS training_line_id, w.label, t.label AS training_label,
         len(list_intersect(w.tokens, t.tokens)) AS common, len(w.tokens) + len(t.tokens) AS sizes
  FROM wrong w, train_sets t
)
SELECT line_id, training_line_id, label, training_label, common / (sizes - common) AS similarity
FROM pairs WHERE 2 * common >= sizes - common"""

FREQUENT_PHRASES_SQL = f"""WITH {TOKENS},
t AS (SELECT line_id, label, tokens FROM toks WHERE corpus = 'train'),
spans AS (
  SELECT line_id, label, k, array_to_string(tokens[i:i + k - 1], ' ') AS phrase
  FROM (SELECT *, unnest(range(1, len(tokens) + 1)) AS i FROM t), (SELECT unnest([2, 3, 4, 5]) AS k)
  WHERE i + k - 1 <= len(tokens)
)
SELECT phrase, k::INT AS length,
       count(DISTINCT line_id) FILTER (label = 'POS') AS positive_lines,
       count(DISTINCT line_id) FILTER (label <> 'POS') AS negative_lines
FROM spans GROUP BY phrase, k
HAVING count(DISTINCT line_id) >= 10 AND count(DISTINCT line_id) * 1000 >= (SELECT count(*) FROM t)"""

_REVIEWS = f"""reviews AS (
  SELECT DISTINCT ON (review_id) *, {tokens_of('text')} AS tokens FROM incoming_reviews WHERE text IS NOT NULL
)"""

RISING_TOKENS_SQL = f"""WITH {_REVIEWS},
words AS (
  SELECT date_trunc('month', timezone('UTC', submitted_at))::DATE AS month, unnest(tokens) AS token
  FROM reviews WHERE submitted_at IS NOT NULL
),
counts AS (SELECT month, token, count(*) AS a FROM words GROUP BY month, token),
months AS (SELECT month, sum(a) AS n FROM counts GROUP BY month),
both_ AS (
  SELECT c.month, c.token, c.a, m.n,
         COALESCE(sum(c.a) OVER (PARTITION BY c.token ORDER BY c.month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b,
         (SELECT sum(n) FROM months e WHERE e.month < c.month) AS m
  FROM counts c JOIN months m USING (month)
),
scored AS (
  SELECT *, round(2 * (a * ln(a / (n * ((a + b) / (n + m))))
                       + CASE WHEN b > 0 THEN b * ln(b / (m * ((a + b) / (n + m)))) ELSE 0 END), 6) AS score
  FROM both_ WHERE m > 0 AND a / n > b / m
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY score DESC, encode(token)) AS rank FROM scored)
SELECT month, rank::INT AS rank, token, a::BIGINT AS occurrences, b::BIGINT AS earlier_occurrences, score
FROM ranked WHERE rank <= 20"""

# Every word of every month, to compare estimated counts with.
MONTH_WORD_COUNTS_SQL = f"""WITH {STOP_WORDS},
{_REVIEWS},
used AS (
  SELECT date_trunc('month', timezone('UTC', submitted_at))::DATE AS month, unnest(tokens) AS token
  FROM reviews WHERE submitted_at IS NOT NULL
)
SELECT month, token, count(*) AS n FROM used
WHERE token NOT IN (SELECT word FROM words WHERE list_name = 'extended') GROUP BY month, token"""

REVIEW_BURSTS_SQL = f"""WITH {NEWEST_MODEL},
{_REVIEWS},
{scores_from('reviews', 'review_id', 'saved')},
accepted AS (
  SELECT r.title_id, r.submitted_at, s.prediction FROM reviews r JOIN scored s USING (review_id)
  WHERE r.title_id IS NOT NULL AND r.received_at >= r.submitted_at AND r.received_at <= r.submitted_at + INTERVAL 30 DAY
),
marked AS (
  SELECT *, CASE WHEN submitted_at - lag(submitted_at) OVER w < INTERVAL 12 HOUR THEN 0 ELSE 1 END AS begins
  FROM accepted WINDOW w AS (PARTITION BY title_id ORDER BY submitted_at)
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY title_id ORDER BY submitted_at ROWS UNBOUNDED PRECEDING) AS number FROM marked
)
SELECT title_id, timezone('UTC', min(submitted_at)) AS first_at, timezone('UTC', max(submitted_at)) AS last_at, count(*) AS reviews,
       count_if(prediction = 'POS') AS pos_reviews
FROM numbered GROUP BY title_id, number HAVING count(*) > 1"""

RETRAIN_AND_PROMOTE_SQL = f"""WITH {_VALIDATION},
{NEWEST_MODEL},
{scores_from('held', 'line_id', 'saved', prefix='old_')},
rows_ AS (
  SELECT 'fresh' AS model, (SELECT count(*) FROM model) AS tokens, count(*) AS total, count_if(label = prediction) AS correct
  FROM held JOIN scored USING (line_id)
  UNION ALL
  SELECT 'saved', (SELECT count(*) FROM saved), count(*), count_if(label = prediction)
  FROM held JOIN old_scored USING (line_id)
),
kept AS (SELECT * FROM rows_ WHERE tokens > 0),
chosen AS (SELECT model FROM kept ORDER BY correct DESC, model = 'saved' DESC LIMIT 1)
SELECT model, tokens, total, correct, COALESCE(correct / NULLIF(total, 0), 0.0) AS accuracy,
       model = (SELECT model FROM chosen) AS in_use
FROM kept"""

SUSPECT_TRAINING_LABELS_SQL = f"""WITH {TOKENS},
t AS (SELECT *, CASE WHEN label = 'POS' THEN 1 ELSE 0 END AS pos FROM toks WHERE corpus = 'train'),
occ AS (SELECT line_id, pos, unnest(tokens) AS token FROM t),
bag AS (SELECT line_id, pos, token, count(*) AS k FROM occ GROUP BY ALL),
n AS (SELECT token, sum(k * pos) AS p, sum(k * (1 - pos)) AS q FROM bag GROUP BY token),
totals AS (SELECT sum(p) AS tp, sum(q) AS tq, count(*) AS v FROM n),
docs AS (SELECT sum(pos) AS dp, sum(1 - pos) AS dq FROM t),
own AS (
  SELECT line_id, pos, sum(k) AS len, count_if(p + q = k) AS alone FROM bag JOIN n USING (token) GROUP BY line_id, pos
),
weights AS (
  SELECT b.line_id,
         b.k * round(ln((p - b.k * b.pos + 1) / (tp - len * b.pos + v - alone)), 6) AS wp,
         b.k * round(ln((q - b.k * (1 - b.pos) + 1) / (tq - len * (1 - b.pos) + v - alone)), 6) AS wq
  FROM bag b JOIN n USING (token) JOIN own USING (line_id), totals WHERE p + q > b.k
),
scored AS (
  SELECT line_id, sum(wp) AS sp, sum(wq) AS sq FROM weights GROUP BY line_id
),
margins AS (
  SELECT t.*, sp + CASE WHEN dp - pos = 0 THEN '-inf'::DOUBLE ELSE round(ln((dp - pos) / (dp + dq - 1)), 6) END AS sp,
         sq + CASE WHEN dq - (1 - pos) = 0 THEN '-inf'::DOUBLE ELSE round(ln((dq - (1 - pos)) / (dp + dq - 1)), 6) END AS sq
  FROM t JOIN scored USING (line_id), docs
)
SELECT line_id, shard, line_no, label, CASE WHEN sp >= sq THEN 'POS' ELSE 'NEG' END AS prediction,
       round(abs(sp - sq), 6) AS margin
FROM margins WHERE (sp >= sq) <> (pos = 1)"""
