"""DuckDB reference SQL for the shared-document jobs of ``documents.py``."""

from sentibayes.plans.sql_common import model_from, scores_from, tokens_of


def _labelled(flag: str) -> str:
    return f"""
ld AS (
  SELECT d.doc_id, CASE WHEN l.{flag} = 1 THEN 'POS' ELSE 'NEG' END AS label, {tokens_of("coalesce(d.text, ' ')")} AS tokens
  FROM documents d JOIN labels l USING (doc_id)
)"""


def _heldout(flag: str) -> str:
    return f"""{_labelled(flag)},
tr AS (SELECT * FROM ld WHERE doc_id % 5 <> 0),
ho AS (SELECT * FROM ld WHERE doc_id % 5 = 0),
{model_from('tr')},
{scores_from('ho', 'doc_id', 'model')},
pred AS (SELECT h.doc_id, h.label, s.positive_score, s.negative_score, s.prediction FROM ho h JOIN scored s USING (doc_id))"""


TOXICITY_HELDOUT_JOB_SQL = f"""WITH {_heldout('toxic')}
SELECT doc_id, label, positive_score, negative_score, prediction FROM pred"""

TOXICITY_MODEL_FROM_DOCUMENTS_SQL = f"""WITH {_labelled('toxic')},
{model_from('ld')}
SELECT dp AS positive_docs, dn AS negative_docs, tp AS positive_tokens, tn AS negative_tokens, v AS vocab_size,
       CASE WHEN dp = 0 THEN '-inf'::DOUBLE ELSE round(ln(dp::DOUBLE / (dp + dn)), 6) END AS positive_prior,
       CASE WHEN dn = 0 THEN '-inf'::DOUBLE ELSE round(ln(dn::DOUBLE / (dp + dn)), 6) END AS negative_prior
FROM stats"""


def _confusion(flag: str) -> str:
    return f"""(WITH {_heldout(flag)}
SELECT '{flag}' AS label_name,
       count_if(label = 'POS' AND prediction = 'POS')::BIGINT AS true_pos,
       count_if(label = 'NEG' AND prediction = 'POS')::BIGINT AS false_pos,
       count_if(label = 'NEG' AND prediction = 'NEG')::BIGINT AS true_neg,
       count_if(label = 'POS' AND prediction = 'NEG')::BIGINT AS false_neg,
       count_if(label = prediction)::BIGINT AS correct
FROM pred)"""


HELDOUT_LABEL_CONFUSION_SQL = f"""{_confusion('toxic')}
UNION ALL
{_confusion('quality')}"""
