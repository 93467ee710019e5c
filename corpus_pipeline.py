"""Clean a corpus of documents in five stages and encode what is left for training.

Each stage takes (spark, docs, folder) and works on all documents that the one before it
kept; ``folder`` holds the tables ``labels`` and ``benchmark``.  All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtally.llm import benchmark_overlap, piece_codec, pseudonyms, quality_model, simhash
from termtally.llm.jobs import PSEUDONYM_KEY, tokenizer_file
from termtally.sources.tables import read_table
from termtally.workspace import scratch_path

MIN_QUALITY = 0.7


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned quality score accepts."""
    model = quality_model.train(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_model.score(model, docs["text"]) >= MIN_QUALITY)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id."""
    return simhash.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of an evaluation benchmark."""
    return benchmark_overlap.without_overlaps(docs, read_table(spark, folder, "benchmark"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal values in their texts."""
    return pseudonyms.pseudonymised(docs, PSEUDONYM_KEY)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return piece_codec.piece_codes(docs, tokenizer_file("piece_bpe_32k.model"), with_ids=True)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("pseudonyms", with_pseudonyms),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
