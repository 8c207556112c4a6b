"""DataFrame operators of the classifier: parse, tokenize, count, train, score."""

from sentibayes.operators.counting import (
    CorpusTotals,
    class_document_counts,
    class_token_totals,
    count_corpus,
    totals_from_corpus_counts,
    vocabulary_size,
)
from sentibayes.operators.model import (
    TrainedModel,
    build_grouped_model,
    build_model,
    class_log_priors,
    token_log_likelihoods,
    train,
    train_from_counts,
)
from sentibayes.operators.parsing import (
    binarize_labels,
    invalid_lines,
    parse_labeled_lines,
    with_parsed_fields,
)
from sentibayes.operators.scoring import (
    Model,
    evaluate_accuracy,
    lookup_token_weights,
    predict,
    score_documents,
)
from sentibayes.operators.tokens import (
    clean_stop_words,
    normalize_review_text,
    remove_stop_words,
    token_occurrences,
    tokenize_documents,
)

__all__ = [
    "CorpusTotals",
    "Model",
    "TrainedModel",
    "binarize_labels",
    "build_grouped_model",
    "build_model",
    "class_document_counts",
    "class_log_priors",
    "class_token_totals",
    "clean_stop_words",
    "count_corpus",
    "evaluate_accuracy",
    "invalid_lines",
    "lookup_token_weights",
    "normalize_review_text",
    "parse_labeled_lines",
    "predict",
    "remove_stop_words",
    "score_documents",
    "token_log_likelihoods",
    "token_occurrences",
    "tokenize_documents",
    "totals_from_corpus_counts",
    "train",
    "train_from_counts",
    "vocabulary_size",
    "with_parsed_fields",
]
