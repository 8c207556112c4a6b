"""Text expressions: line cleaning, label splitting, normalization and tokenization.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation on the executors.  The regular expressions are Java regular expressions
(Spark evaluates ``regexp_replace``/``split``/``rlike`` with ``java.util.regex``), so
``\\s`` means exactly space, tab, LF, VT, FF and CR.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between review text and label in a corpus line.
LABEL_SEPARATOR = "@@@@"

# Characters stripped from both ends of a line: every code point up to U+0020
# (control characters and the space), like Java's String.trim().
_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# Token characters are ASCII letters, digits, ``_``, ``(``, ``)`` and ``+``.  Java's ``\w``
# (without the Unicode flag) is exactly ``[a-zA-Z_0-9]``, and a class written with it
# matches several times faster than the same class spelled out as ranges.
# A character that is neither a token character nor whitespace:
_NOT_TOKEN_OR_SPACE = r"[^\w()+\s]"

# A run of characters that cannot be part of a token, whitespace included.
_NON_TOKEN_RUN = r"[^\w()+]+"


def trim_control(col: Column) -> Column:
    """Strip every character up to U+0020 from both ends (Spark's ``trim`` keeps tabs)."""
    return F.btrim(col, F.lit(_TRIM_CHARS))


def clean_line(value: Column) -> Column:
    """Trim a raw corpus line and delete every CR and LF inside it.

    Literal ``replace`` calls, without a regular expression, are the cheapest way.
    """
    trimmed = trim_control(value)
    return F.replace(F.replace(trimmed, F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))


def split_label(cleaned: Column) -> tuple[Column, Column, Column]:
    """``(text, label, has_label)`` of a cleaned line.

    Text is field 1 (before the first separator) and the label field 2, exactly as
    written.  ``has_label`` is true when a field after the first is non-empty, which
    is when the part after the first separator is more than separators.  The line is
    split once, at its first separator; the rest uses literal string functions.
    """
    head_tail = F.split(cleaned, LABEL_SEPARATOR, 2)
    after = F.try_element_at(head_tail, F.lit(2))
    has_label = after.isNotNull() & (F.replace(after, F.lit(LABEL_SEPARATOR), F.lit("")) != F.lit(""))
    return F.element_at(head_tail, 1), F.substring_index(after, LABEL_SEPARATOR, 1), has_label


def normalize_text(text: Column) -> Column:
    """Lower-case, then replace each character that is neither a token character
    (ASCII letter, digit, ``_``, ``(``, ``)``, ``+``) nor whitespace with one space."""
    return F.regexp_replace(F.lower(text), _NOT_TOKEN_OR_SPACE, " ")


def space_separators(text: Column) -> Column:
    """Lower-case text and turn each run of characters outside tokens into a single space."""
    return F.regexp_replace(F.lower(text), _NON_TOKEN_RUN, " ")


def split_spaced(spaced: Column) -> Column:
    """Tokens of text whose separator runs are already single spaces.

    ``' '`` alone was separators only and gives ``[]``; otherwise a trailing space is
    dropped and the rest split at spaces, so a leading space gives a leading ``''``
    and empty text gives ``['']``.
    """
    return F.when(spaced == F.lit(" "), F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(spaced), " ")
    )


def tokenize_text(text: Column) -> Column:
    """Unigrams of raw review text, in order and with repeats.

    Every character that is not a token character separates tokens, whitespace or not, so
    one regular expression pass over the lower-cased text turns each separator run into a
    single space before the split.  Text that starts with a separator and holds a token
    yields a leading empty token; empty text gives ``['']`` and separators alone give ``[]``.
    """
    return split_spaced(space_separators(text))
