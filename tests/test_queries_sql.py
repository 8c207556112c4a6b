"""Every query with a reference SQL statement, compared with DuckDB over the same tables.

Each case runs the Spark query and the SQL over the small tables and over the odd
tables (NULLs, repeated rows and repeated keys), and compares the rows ignoring order.
"""

from __future__ import annotations

import os

import pytest

from sentibayes.plans import (
    corpus,
    corpus_sql,
    documents,
    documents_sql,
    incoming,
    incoming_sql,
    saved,
    saved_sql,
    training,
    training_sql,
)
from sentibayes.streaming import jobs as streaming
from tests.compare import PROJECT_TABLES, diff_rows, duckdb_rows

CASES = {
    "parse_labeled_lines": (corpus.parse_labeled_lines, corpus_sql.PARSE_LABELED_LINES_SQL),
    "invalid_line_quarantine": (corpus.invalid_line_quarantine, corpus_sql.INVALID_LINE_QUARANTINE_SQL),
    "binarize_labels": (corpus.binarize_labels, corpus_sql.BINARIZE_LABELS_SQL),
    "normalize_review_text": (corpus.normalize_review_text, corpus_sql.NORMALIZE_REVIEW_TEXT_SQL),
    "tokenize_reviews": (corpus.tokenize_reviews, corpus_sql.TOKENIZE_REVIEWS_SQL),
    "token_occurrences": (corpus.token_occurrences, corpus_sql.TOKEN_OCCURRENCES_SQL),
    "load_stop_words": (corpus.load_stop_words, corpus_sql.LOAD_STOP_WORDS_SQL),
    "remove_stop_word_occurrences": (corpus.remove_stop_word_occurrences, corpus_sql.REMOVE_STOP_WORD_OCCURRENCES_SQL),
    "token_class_counts": (corpus.token_class_counts, corpus_sql.TOKEN_CLASS_COUNTS_SQL),
    "class_document_counts": (corpus.class_document_counts, corpus_sql.CLASS_DOCUMENT_COUNTS_SQL),
    "class_token_totals": (corpus.class_token_totals, corpus_sql.CLASS_TOKEN_TOTALS_SQL),
    "vocabulary_size": (corpus.vocabulary_size, corpus_sql.VOCABULARY_SIZE_SQL),
    "class_log_priors": (corpus.class_log_priors, corpus_sql.CLASS_LOG_PRIORS_SQL),
    "token_log_likelihoods": (corpus.token_log_likelihoods, corpus_sql.TOKEN_LOG_LIKELIHOODS_SQL),
    "corpus_statistics": (corpus.corpus_statistics, corpus_sql.CORPUS_STATISTICS_SQL),
    "label_quality_report": (corpus.label_quality_report, corpus_sql.LABEL_QUALITY_REPORT_SQL),
    "repeated_review_values": (corpus.repeated_review_values, corpus_sql.REPEATED_REVIEW_VALUES_SQL),
    "stop_word_share": (corpus.stop_word_share, corpus_sql.STOP_WORD_SHARE_SQL),
    "approx_frequent_tokens": (corpus.approx_frequent_tokens, corpus_sql.APPROX_FREQUENT_TOKENS_SQL),
    "train_job": (training.train_job, training_sql.TRAIN_JOB_SQL),
    "train_job_with_stop_words": (training.train_job_with_stop_words, training_sql.TRAIN_JOB_WITH_STOP_WORDS_SQL),
    "count_tokens_job": (training.count_tokens_job, training_sql.COUNT_TOKENS_JOB_SQL),
    "export_token_count_lines": (training.export_token_count_lines, training_sql.EXPORT_TOKEN_COUNT_LINES_SQL),
    "export_model_lines": (training.export_model_lines, training_sql.EXPORT_MODEL_LINES_SQL),
    "score_validation_reviews": (training.score_validation_reviews, training_sql.SCORE_VALIDATION_REVIEWS_SQL),
    "train_and_evaluate_job": (training.train_and_evaluate_job, training_sql.TRAIN_AND_EVALUATE_JOB_SQL),
    "confusion_matrix": (training.confusion_matrix, training_sql.CONFUSION_MATRIX_SQL),
    "misclassified_validation_lines": (training.misclassified_validation_lines, training_sql.MISCLASSIFIED_VALIDATION_LINES_SQL),
    "accuracy_by_shard": (training.accuracy_by_shard, training_sql.ACCURACY_BY_SHARD_SQL),
    "accuracy_by_title": (training.accuracy_by_title, training_sql.ACCURACY_BY_TITLE_SQL),
    "load_token_counts": (saved.load_token_counts, saved_sql.LOAD_TOKEN_COUNTS_SQL),
    "damaged_count_lines": (saved.damaged_count_lines, saved_sql.DAMAGED_COUNT_LINES_SQL),
    "saved_run_statistics": (saved.saved_run_statistics, saved_sql.SAVED_RUN_STATISTICS_SQL),
    "resume_training_from_counts": (saved.resume_training_from_counts, saved_sql.RESUME_TRAINING_FROM_COUNTS_SQL),
    "merge_saved_token_counts": (saved.merge_saved_token_counts, saved_sql.MERGE_SAVED_TOKEN_COUNTS_SQL),
    "model_from_merged_counts": (saved.model_from_merged_counts, saved_sql.MODEL_FROM_MERGED_COUNTS_SQL),
    "load_model": (saved.load_model, saved_sql.LOAD_MODEL_SQL),
    "damaged_model_lines": (saved.damaged_model_lines, saved_sql.DAMAGED_MODEL_LINES_SQL),
    "sorted_vocabulary": (saved.sorted_vocabulary, saved_sql.SORTED_VOCABULARY_SQL),
    "model_probability_mass": (saved.model_probability_mass, saved_sql.MODEL_PROBABILITY_MASS_SQL),
    "top_class_tokens": (saved.top_class_tokens, saved_sql.TOP_CLASS_TOKENS_SQL),
    "compare_saved_models": (saved.compare_saved_models, saved_sql.COMPARE_SAVED_MODELS_SQL),
    "evaluate_job": (saved.evaluate_job, saved_sql.EVALUATE_JOB_SQL),
    "saved_model_validation_predictions": (saved.saved_model_validation_predictions, saved_sql.SAVED_MODEL_VALIDATION_PREDICTIONS_SQL),
    "lookup_token_weights": (saved.lookup_saved_token_weights, saved_sql.LOOKUP_TOKEN_WEIGHTS_SQL),
    "accuracy_per_saved_model": (saved.accuracy_per_saved_model, saved_sql.ACCURACY_PER_SAVED_MODEL_SQL),
    "classify_job": (incoming.classify_job, incoming_sql.CLASSIFY_JOB_SQL),
    "no_evidence_reviews": (incoming.no_evidence_reviews, incoming_sql.NO_EVIDENCE_REVIEWS_SQL),
    "title_sentiment_summary": (incoming.title_sentiment_summary, incoming_sql.TITLE_SENTIMENT_SUMMARY_SQL),
    "unknown_token_share": (incoming.unknown_token_share, incoming_sql.UNKNOWN_TOKEN_SHARE_SQL),
    "explain_classifications": (incoming.explain_classifications, incoming_sql.EXPLAIN_CLASSIFICATIONS_SQL),
    "validation_roc_auc": (training.validation_roc_auc, training_sql.VALIDATION_ROC_AUC_SQL),
    "toxicity_heldout_job": (documents.toxicity_heldout_job, documents_sql.TOXICITY_HELDOUT_JOB_SQL),
    "toxicity_model_from_documents": (documents.toxicity_model_from_documents, documents_sql.TOXICITY_MODEL_FROM_DOCUMENTS_SQL),
    "heldout_label_confusion": (documents.heldout_label_confusion, documents_sql.HELDOUT_LABEL_CONFUSION_SQL),
    "stream_classify_job": (streaming.stream_classify_job, incoming_sql.CLASSIFY_JOB_SQL),
    "stream_train_job": (streaming.stream_train_job, training_sql.TRAIN_JOB_SQL),
    "stream_validation_accuracy": (streaming.stream_validation_accuracy, saved_sql.EVALUATE_JOB_SQL),
    "stream_token_counts": (streaming.stream_token_counts, corpus_sql.TOKEN_CLASS_COUNTS_SQL),
    "stream_daily_title_sentiment": (streaming.stream_daily_title_sentiment, incoming_sql.DAILY_TITLE_SENTIMENT_SQL),
    "stream_quarantine_invalid_lines": (streaming.stream_quarantine_invalid_lines, corpus_sql.INVALID_LINE_QUARANTINE_SQL),
}


def _tables(data_dir: str, which: str) -> str:
    path = f"{data_dir}/{which}"
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, name, which):
    tables = _tables(data_dir, which)
    query, sql = CASES[name]
    df = query(spark, tables)
    got = [tuple(r) for r in df.collect()]
    columns, expected = duckdb_rows(tables, sql, PROJECT_TABLES)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    assert diff_rows(got, expected) == []
