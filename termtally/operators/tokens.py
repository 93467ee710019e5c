"""Tokenizing mentions and matching tokens against the vocabulary.

The vocabulary is a term list read one line per term.  Terms are upper-cased like
tokens but never trimmed, and a repeated line counts once.  Because matching is one
token at a time, only terms that are themselves exactly one token can ever match;
all-digit tokens are dropped even when they are listed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.text import fold_case, is_digits_only, is_single_token, tokenize
from termtally.workspace import bounded_broadcast

# A vocabulary larger than this is joined by shuffle instead of broadcast.
VOCABULARY_BROADCAST_ROWS = 2_000_000


def as_mentions(df: DataFrame) -> DataFrame:
    """(skill, job_category): the first column is the text, the last the category."""
    first, last = df.columns[0], df.columns[-1]
    return df.select(F.col(first).alias("skill"), F.col(last).alias("job_category"))


def tokenize_mentions(
    mentions: DataFrame,
    text_col: str = "skill",
    keep: Sequence[str] = ("job_category",),
) -> DataFrame:
    """One row per upper-cased token occurrence of ``text_col``, with the ``keep`` columns.

    Null or empty text gives no rows; repeated rows and repeated tokens give repeated
    rows.  The token replaces the text in column ``skill``.
    """
    exploded = mentions.select(F.explode(tokenize(text_col)).alias("__token"), *keep)
    return exploded.select(fold_case("__token").alias("skill"), *keep).where(F.col("skill") != "")


def vocabulary_terms(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """(term, can_match): distinct upper-cased terms, and whether one token can equal each."""
    upper = terms.select(fold_case(term_col).alias("term")).distinct()
    return upper.withColumn(
        "can_match",
        F.coalesce(is_single_token("term") & ~is_digits_only("term"), F.lit(False)),
    )


def matchable_terms(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """(skill): the vocabulary entries a single token can equal."""
    return vocabulary_terms(terms, term_col).where("can_match").select(F.col("term").alias("skill"))


def keep_vocabulary(tokens: DataFrame, terms: DataFrame, term_col: str = "term") -> DataFrame:
    """Token rows whose token is a vocabulary term and not all digits.

    A semi-join: a term listed twice, or in two cases, does not multiply rows.  The
    vocabulary side is broadcast after its size has been checked.
    """
    vocab = bounded_broadcast(matchable_terms(terms, term_col), VOCABULARY_BROADCAST_ROWS)
    return tokens.where(~is_digits_only("skill")).join(vocab, "skill", "left_semi")


def drop_vocabulary(tokens: DataFrame, terms: DataFrame, term_col: str = "term") -> DataFrame:
    """Token rows whose token is not a vocabulary term and is not all digits."""
    vocab = bounded_broadcast(matchable_terms(terms, term_col), VOCABULARY_BROADCAST_ROWS)
    return tokens.where(~is_digits_only("skill")).join(vocab, "skill", "left_anti")


def matched_mentions(
    mentions: DataFrame,
    terms: DataFrame,
    text_col: str = "skill",
    keep: Sequence[str] = ("job_category",),
) -> DataFrame:
    """Tokenize ``mentions`` and keep the vocabulary occurrences."""
    return keep_vocabulary(tokenize_mentions(mentions, text_col, keep), terms)
