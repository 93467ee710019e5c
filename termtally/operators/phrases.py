"""Counting vocabulary terms of any length: single words, several words, or parts joined by signs.

A term and a text are both read as sequences of upper-cased tokens, so ``Node.js``,
``node js`` and ``NODE-JS`` are one phrase.  A text is read from its first token on; where
several phrases start at one token, the longest is taken and reading goes on behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.text import fold_case, is_digits_only, tokenize
from termtally.operators.tokens import VOCABULARY_BROADCAST_ROWS
from termtally.workspace import bounded_broadcast, materialize


def words(text: str) -> Column:
    """The upper-cased tokens of a text in order."""
    return F.transform(tokenize(text), fold_case)


def vocabulary_phrases(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """(phrase, n_words, skill): each distinct token sequence of the vocabulary.

    ``skill`` is the upper-cased term line, the smallest of those with one sequence.  Terms
    without tokens, or with all-digit tokens only, are left out.
    """
    split = terms.select(fold_case(term_col).alias("skill"), words(term_col).alias("words"))
    usable = split.where(F.exists("words", lambda w: ~is_digits_only(w)))
    return usable.groupBy(F.array_join("words", " ").alias("phrase"), F.size("words").alias("n_words")).agg(
        F.min("skill").alias("skill")
    )


def _phrases_in(text: str, lengths: str) -> Column:
    """Every (start, n_words, phrase) of the given lengths in an array of tokens."""

    def of_length(n: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(text) - n + 1)
        return F.transform(starts, lambda i: F.struct(
            i.alias("start"), n.alias("n_words"), F.array_join(F.slice(text, i, n), " ").alias("phrase")))

    return F.flatten(F.transform(F.filter(lengths, lambda n: n <= F.size(text)), of_length))


def _read_in_order(matches: list) -> list[str]:
    """The skills met when reading on behind each match; sorted by start, longest first."""
    taken, free = [], 1
    for match in matches:
        if match["start"] >= free:
            taken.append(match["skill"])
            free = match["start"] + match["n_words"]
    return taken


def count_phrases(mentions: DataFrame, terms: DataFrame) -> DataFrame:
    """(job_category, skill, amount): occurrences of each vocabulary phrase per category.

    Equal texts of a category are counted first and read once.  Phrases meet the vocabulary
    in a join, so a vocabulary of any size works.
    """
    vocabulary = materialize(vocabulary_phrases(terms))
    lengths = vocabulary.agg(F.collect_set("n_words").alias("lengths")).scalar()
    texts = materialize(
        mentions.select("job_category", words("skill").alias("words")).where(F.size("words") > 0)
        .groupBy("job_category", "words").agg(F.count(F.lit(1)).alias("copies"))
    ).withColumn("text_id", F.monotonically_increasing_id()).withColumn("lengths", lengths)
    found = texts.select("text_id", "job_category", "copies", F.inline(_phrases_in("words", "lengths"))).join(
        bounded_broadcast(vocabulary.select("phrase", "skill"), VOCABULARY_BROADCAST_ROWS), "phrase"
    )
    in_order = F.array_sort(F.collect_list(F.struct("start", (-F.col("n_words")).alias("shorter"), "n_words", "skill")))
    read = F.udf(lambda matches: _read_in_order(matches), "array<string>")
    return (
        found.groupBy("text_id", "job_category", "copies").agg(in_order.alias("matches"))
        .select("job_category", "copies", F.explode(read("matches")).alias("skill"))
        .groupBy("job_category", "skill").agg(F.sum("copies").alias("amount"))
    )
