"""Text functions behind tokenizing and vocabulary matching.

A token is a maximal run of Unicode letters, Unicode numbers, '_' and the ASCII
apostrophe.  Everything else separates tokens, including combining marks, so
'C++, C#' gives two tokens 'C'.  Tokens are upper-cased after splitting, by full
Unicode rules ('straße' gives 'STRASSE').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: letters, numbers, underscore, ASCII apostrophe (Java regex syntax).
TOKEN_PATTERN = r"[\p{L}\p{N}_']+"
# A value made only of decimal digits.
DIGITS_ONLY_PATTERN = r"\A\p{Nd}+\z"
# A value that is exactly one token.
SINGLE_TOKEN_PATTERN = r"\A[\p{L}\p{N}_']+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """ARRAY<STRING> of the tokens of ``text`` in order; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def fold_case(value: Column | str) -> Column:
    """Upper-case by full Unicode rules (one character may become two)."""
    return F.upper(_col(value))


def is_digits_only(value: Column | str) -> Column:
    """True when the value is made only of decimal digits."""
    return _col(value).rlike(DIGITS_ONLY_PATTERN)


def is_single_token(value: Column | str) -> Column:
    """True when the whole value is one token, so that a token could equal it."""
    return _col(value).rlike(SINGLE_TOKEN_PATTERN)
