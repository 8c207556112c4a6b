"""Column expressions shared by the operators: text cleaning, tokenizing and model weights."""

from sentibayes.functions.text import (
    LABEL_SEPARATOR,
    clean_line,
    normalize_text,
    tokenize_text,
    trim_control,
)
from sentibayes.functions.weights import (
    NEG_INF,
    format_weight,
    is_finite,
    log_likelihood,
    log_prior,
)

__all__ = [
    "LABEL_SEPARATOR",
    "NEG_INF",
    "clean_line",
    "format_weight",
    "is_finite",
    "log_likelihood",
    "log_prior",
    "normalize_text",
    "tokenize_text",
    "trim_control",
]
