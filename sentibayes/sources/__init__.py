"""Sources and sinks: the project's Parquet tables, corpus text files and ``token;json`` lines."""

from sentibayes.sources.tables import (
    distinct_by_key,
    read_count_lines,
    read_count_runs,
    read_documents_with_labels,
    read_incoming_reviews,
    read_model_lines,
    read_review_lines,
    read_stop_word_lines,
    read_table,
)
from sentibayes.sources.text_files import read_corpus, read_stopwords
from sentibayes.sources.token_lines import (
    parse_count_lines,
    parse_model_lines,
    read_model,
    read_token_counts,
    token_count_lines,
    model_lines_text,
    write_lines,
    write_model,
    write_token_counts,
)

__all__ = [
    "distinct_by_key",
    "model_lines_text",
    "parse_count_lines",
    "parse_model_lines",
    "read_corpus",
    "read_count_lines",
    "read_count_runs",
    "read_documents_with_labels",
    "read_incoming_reviews",
    "read_model",
    "read_model_lines",
    "read_review_lines",
    "read_stop_word_lines",
    "read_stopwords",
    "read_table",
    "read_token_counts",
    "token_count_lines",
    "write_lines",
    "write_model",
    "write_token_counts",
]
