"""Find misspelt words: tokens one typing error away from a much more frequent vocabulary term.

One error inserts, drops or replaces a character or swaps two neighbours.  Two words that are
one error apart become equal when the right character is left out of one or both of them, so
candidates meet in an equi-join on the word and its shortened forms; no pair of words is
compared that shares none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.text import is_digits_only
from termtally.operators import tokens
from termtally.workspace import bounded_broadcast

MIN_LENGTH = 5
MIN_RATIO = 10


def shortened_forms(word: Column | str) -> Column:
    """The word itself and every form with one character left out, each once."""
    n = F.length(word)
    without = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, n)))
    return F.array_distinct(F.concat(F.array(word), F.when(n > 0, without).otherwise(F.array())))


def is_swap(a: Column | str, b: Column | str) -> Column:
    """Whether swapping two different neighbouring characters of ``a`` gives ``b``."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    n = F.length(a)
    swapped = lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, n)
    )
    found = F.exists(F.sequence(F.lit(1), n - 1), lambda i: swapped(i) == b)
    return F.when((a != b) & (n > 1) & (n == F.length(b)), found).otherwise(F.lit(False))


def misspelt_words(
    words: DataFrame, terms: DataFrame, min_length: int = MIN_LENGTH, min_ratio: int = MIN_RATIO
) -> DataFrame:
    """(word, skill): each misspelt word with the vocabulary term it stands for.

    ``words`` has skill (an upper-cased token, once each) and amount, its number of
    occurrences.  A word of at least ``min_length`` characters, not only digits, is misspelt
    if a term one error away occurs at least ``min_ratio`` times as often; the most frequent
    such term holds, then the smallest.  A word that is a term itself is misspelt only by a
    swap.  Frequencies are those before any correction, so no word is corrected twice.
    """
    vocabulary = tokens.matchable_terms(terms).withColumn("is_term", F.lit(True))
    known = words.where(~is_digits_only("skill")).join(
        bounded_broadcast(vocabulary, tokens.VOCABULARY_BROADCAST_ROWS), "skill", "left"
    )
    # Most words are rare: only terms frequent enough to correct anything take part.
    frequent = known.where(F.col("is_term") & (F.col("amount") >= min_ratio)).select(
        F.col("skill").alias("term"), F.col("amount").alias("term_amount"), F.explode(shortened_forms("skill")).alias("form")
    )
    candidates = known.where(F.length("skill") >= min_length).select("*", F.explode(shortened_forms("skill")).alias("form"))
    swap = is_swap("skill", "term")
    return (
        candidates.join(bounded_broadcast(frequent), "form")
        .where((F.col("skill") != F.col("term")) & (F.col("term_amount") >= min_ratio * F.col("amount")))
        .where(swap | (F.col("is_term").isNull() & (F.levenshtein("skill", "term") == 1)))
        .groupBy(F.col("skill").alias("word"))
        .agg(F.min(F.struct(-F.col("term_amount"), F.col("term"))).alias("best"))
        .select("word", F.col("best.term").alias("skill"))
    )


def count_corrected(counts: DataFrame, misspelt: DataFrame, terms: DataFrame) -> DataFrame:
    """(job_category, skill, amount, n_corrected): occurrences with misspelt words under their term.

    ``counts`` has job_category, skill (any token) and amount.  Tokens that are neither a
    term nor misspelt are dropped.
    """
    corrected = counts.join(
        bounded_broadcast(misspelt.select(F.col("word").alias("skill"), F.col("skill").alias("meant"))), "skill", "left"
    )
    n_corrected = F.when(F.col("meant").isNotNull(), F.col("amount")).otherwise(0)
    named = corrected.select("job_category", F.coalesce("meant", "skill").alias("skill"), "amount", n_corrected.alias("n_corrected"))
    return (
        tokens.keep_vocabulary(named, terms)
        .groupBy("job_category", "skill")
        .agg(F.sum("amount").alias("amount"), F.sum("n_corrected").alias("n_corrected"))
    )
