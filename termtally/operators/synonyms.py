"""Grouping vocabulary terms that name one skill, by how they are written and co-occur.

Two kinds of group are found, each by an aggregation on a key, never by comparing
term pairs:

* ``written``: terms that agree after removing case, accents and the separators a
  term may be written with ('-', '.', '/', '_', apostrophes and white space), so
  'NODE.JS', 'NODEJS' and 'NODE-JS' form one group.  '+' and '#' are kept, because
  'C++', 'C#' and 'C' are different skills.
* ``context``: terms that have the same most strongly associated co-occurring terms but are
  not asked for together, such as 'K8S' and 'KUBERNETES': a posting names a skill one way.
  How they are spelt plays no part.  Terms are associated if they share far more postings
  than their frequencies alone would give, so neither chance nor skills that every posting
  asks for make contexts alike.
  Co-occurrence counts come from postings' distinct terms, so a posting contributes at
  most (vocabulary size)^2 / 2 pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters a term may be written with that do not change the skill it names.
SEPARATORS = r"[\s\-./_'’]+"
# Accented capitals found in terms and the letters they fold to.
ACCENTED = "ÀÁÂÃÄÅĄĆÇČÈÉÊËĘÌÍÎÏŁŃÑÒÓÔÕÖØŚŠÙÚÛÜÝŹŻŽ"
FOLDED = "AAAAAAACCCEEEEEIIIILNNOOOOOOSSUUUUYZZZ"
# Context groups: how many top associated terms make a term's context, and how many standard
# deviations beyond chance an association needs.
CONTEXT_PARTNERS = 3
MIN_DEVIATION = 4.0


def variant_key(term: Column) -> Column:
    """The written form of a term with case, accents and separators removed."""
    return F.translate(F.regexp_replace(F.upper(term), SEPARATORS, ""), ACCENTED, FOLDED)


def written_keys(vocabulary: DataFrame) -> DataFrame:
    """(term, group_key): each distinct vocabulary term with its written key."""
    keyed = vocabulary.select("term").distinct().where(F.col("term") != "").withColumn("group_key", variant_key(F.col("term")))
    return keyed.where(F.col("group_key") != "")


def context_keys(vocabulary: DataFrame, pairs: DataFrame, term_postings: DataFrame, all_postings: int) -> DataFrame:
    """(term, group_key): the term's most associated co-occurring terms.

    ``pairs`` (skill_a, skill_b, n_postings) and ``term_postings`` (skill, n_postings)
    may be split by category; counts are summed.  Partners are ranked by how far their shared
    postings exceed those to expect among ``all_postings``, then by name; only terms with
    ``CONTEXT_PARTNERS`` partners get a key.  A term that shares postings with more than half
    of the others of its key is left out.
    """
    totals = pairs.groupBy("skill_a", "skill_b").agg(F.sum("n_postings").alias("n"))
    both = totals.select(F.col("skill_a").alias("term"), F.col("skill_b").alias("partner"), "n").unionByName(
        totals.select(F.col("skill_b").alias("term"), F.col("skill_a").alias("partner"), "n")
    )
    alone = term_postings.groupBy("skill").agg(F.sum("n_postings").alias("n_alone"))
    side = lambda name: alone.select(F.col("skill").alias(name), F.col("n_alone").alias(f"n_{name}"))
    expected = F.col("n_term") * F.col("n_partner") / F.lit(float(max(all_postings, 1)))
    scored = both.join(side("term"), "term").join(side("partner"), "partner").select(
        "term", "partner", ((F.col("n") - expected) / F.sqrt(expected + 1)).alias("deviation")
    )
    rank = F.row_number().over(Window.partitionBy("term").orderBy(F.col("deviation").desc(), F.col("partner")))
    top = scored.where(F.col("deviation") >= MIN_DEVIATION).withColumn("r", rank).where(F.col("r") <= CONTEXT_PARTNERS)
    context = top.groupBy("term").agg(F.array_sort(F.collect_list("partner")).alias("partners")).where(
        F.size("partners") == CONTEXT_PARTNERS
    )
    keyed = context.join(vocabulary.select("term").distinct(), "term").select("term", F.array_join("partners", ",").alias("group_key"))
    partner_key = keyed.select(F.col("term").alias("partner"), "group_key")
    together = both.join(keyed, "term").join(partner_key, ["partner", "group_key"]).groupBy("term").agg(F.count(F.lit(1)).alias("met"))
    others = F.count(F.lit(1)).over(Window.partitionBy("group_key")) - 1
    return keyed.withColumn("others", others).join(together, "term", "left").where(
        F.coalesce("met", F.lit(0)) * 2 <= F.col("others")
    ).select("term", "group_key")


def _groups(keyed: DataFrame, totals: DataFrame, basis: str) -> DataFrame:
    with_amount = keyed.join(totals, keyed["term"] == totals["skill"], "left").select(
        "term", "group_key", F.coalesce(F.col("amount"), F.lit(0)).alias("amount")
    )
    groups = with_amount.groupBy("group_key").agg(
        F.array_sort(F.collect_list("term")).alias("members"), F.sum("amount").alias("group_amount")
    ).where(F.size("members") > 1)
    return with_amount.join(groups, "group_key").select(
        F.lit(basis).alias("basis"), "term", "group_key", "members", F.size("members").alias("n_members"), "amount", "group_amount"
    )


def variant_groups(
    vocabulary: DataFrame, counts: DataFrame, pairs: DataFrame | None = None, term_postings: DataFrame | None = None, all_postings: int = 0
) -> DataFrame:
    """(basis, term, group_key, members, n_members, amount, group_amount) for grouped terms.

    ``amount`` is a term's counted occurrences over all categories (0 when unseen) and
    ``group_amount`` the group's total, so that a group's spellings can be merged.  With
    ``pairs`` (postings asking for two terms), ``term_postings`` (postings asking for
    each term) and ``all_postings`` (their number), context groups are added to written ones; a term may belong to one
    group of each basis.
    """
    totals = counts.groupBy("skill").agg(F.sum("amount").alias("amount"))
    found = _groups(written_keys(vocabulary), totals, "written")
    if pairs is not None and term_postings is not None:
        found = found.unionByName(_groups(context_keys(vocabulary, pairs, term_postings, all_postings), totals, "context"))
    return found
