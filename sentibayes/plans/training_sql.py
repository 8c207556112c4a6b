"""DuckDB reference SQL for the training and evaluation jobs of ``training.py``."""

from sentibayes.plans.corpus_sql import STOP_WORDS, TRAIN
from sentibayes.plans.sql_common import TOKENS, model_from, scores_from

MODEL_COLUMNS = "token, positive, negative, positive_prior, negative_prior"


def _six(x: str) -> str:
    return f"CASE WHEN {x} = '-inf'::DOUBLE THEN '-Infinity' ELSE printf('%.6f', {x}) END"


TRAIN_JOB_SQL = f"""WITH {TRAIN}
SELECT {MODEL_COLUMNS} FROM model"""

TRAIN_JOB_WITH_STOP_WORDS_SQL = f"""WITH {STOP_WORDS},
{TOKENS},
train_docs AS (SELECT * FROM toks WHERE corpus = 'train'),
{model_from('train_docs', drop_tokens="SELECT word FROM words WHERE list_name = 'basic'")}
SELECT {MODEL_COLUMNS} FROM model"""

_COUNT_LINE = ("token || ';{\"token\":\"' || token || '\",\"positive\":' || positive::VARCHAR"
               " || ',\"negative\":' || negative::VARCHAR || '}'")

COUNT_TOKENS_JOB_SQL = f"""WITH {TRAIN}
SELECT token, positive, negative, {_COUNT_LINE} AS line FROM counts"""

EXPORT_TOKEN_COUNT_LINES_SQL = f"""WITH {TRAIN}
SELECT token, {_COUNT_LINE} AS line FROM counts"""

EXPORT_MODEL_LINES_SQL = f"""WITH {TRAIN}
SELECT token,
       token || ';{{"token":"' || token || '","positive":"' || {_six('positive')}
       || '","negative":"' || {_six('negative')} || '","positivePrior":"' || {_six('positive_prior')}
       || '","negativePrior":"' || {_six('negative_prior')} || '"}}' AS line
FROM model"""

VALIDATION = f"""{TRAIN},
val AS (SELECT * FROM toks WHERE corpus = 'validation'),
{scores_from('val', 'line_id', 'model')},
pred AS (SELECT v.line_id, v.label, v.shard, v.line_no, v.title_id, s.positive_score, s.negative_score,
                s.matched_tokens, s.prediction
         FROM val v JOIN scored s USING (line_id))"""

SCORE_VALIDATION_REVIEWS_SQL = f"""WITH {VALIDATION}
SELECT line_id, label, positive_score, negative_score, prediction FROM pred"""

TRAIN_AND_EVALUATE_JOB_SQL = f"""WITH {VALIDATION}
SELECT count(*)::BIGINT AS total, count_if(label = prediction)::BIGINT AS correct,
       COALESCE(count_if(label = prediction)::DOUBLE / NULLIF(count(*), 0), 0.0) AS accuracy
FROM pred"""

CONFUSION_MATRIX_SQL = f"""WITH {VALIDATION}
SELECT label, prediction, count(*)::BIGINT AS rows FROM pred GROUP BY label, prediction"""

MISCLASSIFIED_VALIDATION_LINES_SQL = f"""WITH {VALIDATION}
SELECT line_id, shard, line_no, label, prediction, positive_score, negative_score,
       positive_score - negative_score AS margin
FROM pred WHERE label <> prediction"""

ACCURACY_BY_SHARD_SQL = f"""WITH {VALIDATION}
SELECT shard, count(*)::BIGINT AS total, count_if(label = prediction)::BIGINT AS correct,
       count_if(label = prediction)::DOUBLE / count(*) AS accuracy
FROM pred GROUP BY shard"""

ACCURACY_BY_TITLE_SQL = f"""WITH {VALIDATION}
SELECT title_id, count(*)::BIGINT AS total, count_if(label = prediction)::BIGINT AS correct,
       count_if(label = prediction)::DOUBLE / count(*) AS accuracy,
       count_if(prediction = 'POS')::DOUBLE / count(*) AS pos_share
FROM pred GROUP BY title_id"""

VALIDATION_ROC_AUC_SQL = f"""WITH {VALIDATION},
margins AS (SELECT label = 'POS' AS positive, round(positive_score - negative_score, 6) AS margin FROM pred),
pairs AS (SELECT avg(CASE WHEN p.margin > n.margin THEN 1.0 WHEN p.margin = n.margin THEN 0.5 ELSE 0.0 END) AS auc
          FROM margins p JOIN margins n ON p.positive AND NOT n.positive)
SELECT count_if(positive)::BIGINT AS positives, count_if(NOT positive)::BIGINT AS negatives,
       (SELECT auc FROM pairs) AS auc
FROM margins"""
