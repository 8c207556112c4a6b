"""DuckDB reference SQL for the corpus queries of ``corpus.py``."""

from sentibayes.plans.sql_common import LINES, TOKENS, model_from

PARSE_LABELED_LINES_SQL = f"""WITH {LINES}
SELECT line_id, corpus, shard, line_no, text, label FROM lines WHERE valid"""

INVALID_LINE_QUARANTINE_SQL = f"""WITH {LINES}
SELECT line_id, corpus, shard, line_no, reason, value FROM lines WHERE NOT valid"""

BINARIZE_LABELS_SQL = f"""WITH {LINES}
SELECT line_id, label, CASE WHEN label = 'POS' THEN 1 ELSE 0 END AS positive,
       CASE WHEN label = 'POS' THEN 0 ELSE 1 END AS negative
FROM lines WHERE valid"""

NORMALIZE_REVIEW_TEXT_SQL = f"""WITH {LINES}
SELECT line_id, regexp_replace(lower(text), '[^A-Za-z0-9_()+ \\t\\n\\x0B\\f\\r]', ' ', 'g') AS clean_text
FROM lines WHERE valid"""

TOKENIZE_REVIEWS_SQL = f"""WITH {TOKENS}
SELECT line_id, tokens FROM toks"""

TOKEN_OCCURRENCES_SQL = f"""WITH {TOKENS}
SELECT line_id, unnest(range(len(tokens)))::INTEGER AS pos, unnest(tokens) AS token,
       CASE WHEN label = 'POS' THEN 1 ELSE 0 END::BIGINT AS positive,
       CASE WHEN label = 'POS' THEN 0 ELSE 1 END::BIGINT AS negative
FROM toks WHERE corpus = 'train'"""

STOP_WORDS = r"""
stop AS (
  SELECT DISTINCT list_name,
         lower(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
  FROM stop_word_lines
),
words AS (SELECT * FROM stop WHERE word <> '')"""

LOAD_STOP_WORDS_SQL = f"""WITH {STOP_WORDS}
SELECT list_name, word FROM words"""

REMOVE_STOP_WORD_OCCURRENCES_SQL = f"""WITH {STOP_WORDS},
{TOKENS},
occ AS (
  SELECT line_id, unnest(range(len(tokens)))::INTEGER AS pos, unnest(tokens) AS token,
         CASE WHEN label = 'POS' THEN 1 ELSE 0 END::BIGINT AS positive,
         CASE WHEN label = 'POS' THEN 0 ELSE 1 END::BIGINT AS negative
  FROM toks WHERE corpus = 'train'
)
SELECT * FROM occ WHERE token NOT IN (SELECT word FROM words WHERE list_name = 'extended')"""

TRAIN = f"""{TOKENS},
train_docs AS (SELECT * FROM toks WHERE corpus = 'train'),
{model_from('train_docs')}"""

TOKEN_CLASS_COUNTS_SQL = f"""WITH {TRAIN}
SELECT token, positive, negative FROM counts"""

CLASS_DOCUMENT_COUNTS_SQL = f"""WITH {TRAIN}
SELECT dp AS positive_docs, dn AS negative_docs FROM stats"""

CLASS_TOKEN_TOTALS_SQL = f"""WITH {TRAIN}
SELECT tp AS positive_tokens, tn AS negative_tokens FROM stats"""

VOCABULARY_SIZE_SQL = f"""WITH {TRAIN}
SELECT v AS vocab_size FROM stats"""

CLASS_LOG_PRIORS_SQL = f"""WITH {TRAIN}
SELECT CASE WHEN dp = 0 THEN '-inf'::DOUBLE ELSE round(ln(dp::DOUBLE / (dp + dn)), 6) END AS positive_prior,
       CASE WHEN dn = 0 THEN '-inf'::DOUBLE ELSE round(ln(dn::DOUBLE / (dp + dn)), 6) END AS negative_prior
FROM stats WHERE dp + dn > 0"""

TOKEN_LOG_LIKELIHOODS_SQL = f"""WITH {TRAIN}
SELECT token, positive, negative FROM model"""

CORPUS_STATISTICS_SQL = f"""WITH {TOKENS},
occ AS (SELECT corpus, label, unnest(tokens) AS token FROM toks),
per_token AS (
  SELECT corpus, token, count_if(label = 'POS') AS p, count_if(label <> 'POS') AS n FROM occ GROUP BY corpus, token
),
tok AS (
  SELECT corpus, sum(p)::BIGINT AS positive_tokens, sum(n)::BIGINT AS negative_tokens, count(*)::BIGINT AS vocab_size
  FROM per_token GROUP BY corpus
),
docs AS (
  SELECT corpus, count_if(label = 'POS')::BIGINT AS positive_docs, count_if(label <> 'POS')::BIGINT AS negative_docs
  FROM toks GROUP BY corpus
),
bad AS (SELECT corpus, count(*)::BIGINT AS invalid_lines FROM lines WHERE NOT valid GROUP BY corpus),
corpora AS (SELECT DISTINCT corpus FROM lines)
SELECT c.corpus, COALESCE(positive_docs, 0)::BIGINT AS positive_docs, COALESCE(negative_docs, 0)::BIGINT AS negative_docs,
       COALESCE(positive_tokens, 0)::BIGINT AS positive_tokens, COALESCE(negative_tokens, 0)::BIGINT AS negative_tokens,
       COALESCE(vocab_size, 0)::BIGINT AS vocab_size, COALESCE(invalid_lines, 0)::BIGINT AS invalid_lines
FROM corpora c LEFT JOIN docs USING (corpus) LEFT JOIN tok USING (corpus) LEFT JOIN bad USING (corpus)"""

LABEL_QUALITY_REPORT_SQL = f"""WITH {LINES}
SELECT corpus, CASE WHEN valid THEN label END AS label,
       CASE WHEN NOT valid THEN NULL WHEN label = 'POS' THEN 'POS' ELSE 'NEG' END AS trains_as,
       count(*)::BIGINT AS lines
FROM lines GROUP BY ALL"""

REPEATED_REVIEW_VALUES_SQL = f"""WITH {LINES}
SELECT cl AS clean_line, count(*)::BIGINT AS lines, count(DISTINCT corpus)::BIGINT AS corpora,
       min(line_id) AS first_line_id
FROM lines WHERE valid GROUP BY cl HAVING count(*) >= 2"""

STOP_WORD_SHARE_SQL = f"""WITH {STOP_WORDS},
{TRAIN},
total AS (SELECT tp + tn AS occurrences FROM stats),
matched AS (
  SELECT list_name, sum(positive + negative)::BIGINT AS removed, count(*)::BIGINT AS matched_words
  FROM words JOIN counts ON words.word = counts.token GROUP BY list_name
),
lists AS (SELECT DISTINCT list_name FROM words)
SELECT l.list_name, t.occurrences::BIGINT AS occurrences, COALESCE(m.removed, 0)::BIGINT AS removed,
       CASE WHEN t.occurrences > 0 THEN COALESCE(m.removed, 0)::DOUBLE / t.occurrences END AS removed_share,
       COALESCE(m.matched_words, 0)::BIGINT AS matched_words
FROM lists l CROSS JOIN total t LEFT JOIN matched m USING (list_name)"""

APPROX_FREQUENT_TOKENS_SQL = f"""WITH {TRAIN}
SELECT token, (positive + negative)::DOUBLE / (SELECT tp + tn FROM stats) AS est_share
FROM counts WHERE (positive + negative)::DOUBLE / (SELECT tp + tn FROM stats) >= 0.001"""

