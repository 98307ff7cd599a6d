"""Tokenizers that split a line of text into an array of words.

======================  ==========================
tokenizer               ``"Don't  stop!"`` gives
======================  ==========================
``letter_words``        ``don``, ``t``, ``stop``
``contracted_words``    ``dont``, ``stop``
``raw_tokens``          ``Don't``, an empty token, ``stop!``
======================  ==========================
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

Tokenizer = Callable[[ColumnOrName], Column]

# The only characters that the two letter-based tokenizers treat differently: the apostrophe, and
# the two non-ASCII uppercase letters whose lowercase form contains an ASCII letter.
NON_ASCII_UPPERCASE = "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
AMBIGUOUS_CHARACTERS = "'" + NON_ASCII_UPPERCASE


def letter_words(line: ColumnOrName) -> Column:
    """Extract lowercased runs of ASCII letters, treating all other characters as delimiters."""
    # Lowercasing each word would require a lambda, which Spark interprets instead of compiling.
    for char in NON_ASCII_UPPERCASE:
        line = F.replace(line, F.lit(char), F.lit(" "))
    return _extract_matches(F.lower(line), "[a-z]+")


def contracted_words(line: ColumnOrName) -> Column:
    """Lowercase the line, remove apostrophes and extract runs of a-z."""
    return _extract_matches(F.replace(F.lower(line), F.lit("'")), "[a-z]+")


def raw_tokens(line: ColumnOrName) -> Column:
    """Split on spaces without normalization, keeping empty tokens except trailing ones.

    An empty line yields one empty token, and a line containing only spaces yields none.
    """
    text = as_column(line)
    trimmed = F.rtrim(text)
    return F.when((trimmed != "") | (text == ""), F.split(trimmed, " ")).otherwise(
        F.array()
    )


def has_letters(line: ColumnOrName) -> Column:
    """Check whether ``letter_words`` would find a word in the line."""
    return as_column(line).rlike("[A-Za-z]")


def has_ambiguous_characters(text: ColumnOrName) -> Column:
    """Check whether ``letter_words`` and ``contracted_words`` may tokenize the text differently."""
    return as_column(text).rlike(f"[{AMBIGUOUS_CHARACTERS}]")


def word_spans(line: ColumnOrName) -> Column:
    """Extract the substrings between delimiters shared by both letter-based tokenizers."""
    return _extract_matches(line, f"[A-Za-z{AMBIGUOUS_CHARACTERS}]+")


def _extract_matches(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)
