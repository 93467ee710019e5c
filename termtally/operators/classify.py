"""Predicting a posting's job category from its requirement terms.

Each posting becomes a binary bag of its distinct kept vocabulary terms (at most the
vocabulary's size per posting) labelled with its listing category.  A multinomial
naive Bayes model is trained with Spark ML, which aggregates term counts per class
in one distributed pass.  Postings are split into training and held-out sets by a
hash of their URL, so the split is deterministic and never gathers data centrally.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLD_OUT_BUCKETS = 5
# More terms than any vocabulary has, so that none is left out.
MAX_TERMS = 1 << 24


def posting_documents(matched: DataFrame) -> DataFrame:
    """(posting_url, job_category, terms): distinct kept terms of each posting, labelled or not."""
    return matched.groupBy("posting_url", "job_category").agg(F.array_sort(F.collect_set("skill")).alias("terms"))


def held_out(url: str = "posting_url") -> Column:
    """True for the fifth of postings kept out of training."""
    return F.pmod(F.xxhash64(F.col(url)), F.lit(HOLD_OUT_BUCKETS)) == 0


def train_category_model(documents: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit label indexing, term vectors and naive Bayes on the ``documents`` that have a category."""
    indexer = StringIndexer(inputCol="job_category", outputCol="label")
    vectors = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=1.0, vocabSize=MAX_TERMS)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[indexer, vectors, bayes]).fit(documents.where(F.col("job_category").isNotNull()))


def predict_categories(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """(posting_url, job_category, predicted, correct, held_out) for each document.

    Every document gets a prediction, also one without a category (``correct`` is null
    then) or with one that training never saw.
    """
    labels, *steps = model.stages
    scored = PipelineModel(stages=steps).transform(documents)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    return to_name.transform(scored).select(
        "posting_url",
        "job_category",
        "predicted",
        (F.col("predicted") == F.col("job_category")).alias("correct"),
        held_out().alias("held_out"),
    )
