"""Estimates, a category model and vocabulary clean-up built on the mention feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtally.operators import classify, counting, sketches, synonyms, tokens
from termtally.sources import tables
from termtally.workspace import materialize


def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.matched_mentions(
        tables.skill_mentions(spark, tables_dir),
        tables.skill_terms(spark, tables_dir),
        keep=("job_category", "posting_url"),
    )


def approx_distinct_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct matched terms per category, estimated with a theta sketch."""
    return sketches.approx_distinct_terms(_matched(spark, tables_dir))


def approx_postings_per_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings per category and term, estimated with theta sketches."""
    return sketches.approx_postings_per_term(_matched(spark, tables_dir))


def approx_tags_per_posting_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of tag rows per posting in each category."""
    return sketches.approx_tag_quantiles(counting.tags_per_posting(tables.skill_mentions(spark, tables_dir)))


def approx_top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's frequent terms with bounded-error counts, from one sketch pass."""
    return sketches.approx_top_terms(_matched(spark, tables_dir))


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted category of every posting, by a model trained on those not held out."""
    documents = classify.posting_documents(_matched(spark, tables_dir))
    model = classify.train_category_model(documents.where(~classify.held_out()))
    return classify.predict_categories(model, documents)


def skill_synonym_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary terms that name one skill: written variants, and terms asked for next to the same others."""
    vocabulary = tokens.vocabulary_terms(tables.skill_terms(spark, tables_dir))
    counts = materialize(_matched(spark, tables_dir).groupBy("job_category", "posting_url", "skill").count())
    amounts = counts.groupBy("job_category", "skill").sum("count").withColumnRenamed("sum(count)", "amount")
    postings = counts.groupBy("skill").count().withColumnRenamed("count", "n_postings")
    all_postings = counts.select("job_category", "posting_url").distinct().count()
    return synonyms.variant_groups(vocabulary, amounts, counting.skill_pairs(counts), postings, all_postings)
