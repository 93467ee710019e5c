"""The corpus operations applied to stored tables.

Every job takes the Spark session and the folder that holds the tables as Parquet, one
``<name>.parquet`` each, and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from termtally.sources.tables import read_table
from termtally.workspace import scratch_path

from . import (
    benchmark_overlap,
    bloom_model,
    page_text,
    piece_codec,
    pseudonyms,
    quality_model,
    quality_rules,
    repeated_passages,
    simhash,
    token_files,
)

#: Key of the pseudonyms.  Without one of your own every process draws another, and pseudonyms
#: of different runs can't be linked.
PSEUDONYM_KEY = os.environ.get("TERMTALLY_PSEUDONYM_KEY") or secrets.token_hex(32)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents by SimHash: the smallest id each one reaches."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymised(docs, PSEUDONYM_KEY, count_column="n_replaced")


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for all documents."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def document_piece_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's SentencePiece ids and of their decoded text."""
    return piece_codec.piece_codes(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How far every document overlaps with items of the evaluation benchmarks."""
    return benchmark_overlap.overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier one has already."""
    return repeated_passages.without_repeats(read_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what these hold, read back from them."""
    path = scratch_path(spark, "token-files")
    files = token_files.write_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.read_tokens(files, path)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality score of all documents."""
    return quality_model.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    return page_text.page_texts(read_table(spark, folder, "pages"))


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a two-word model of the corpus itself."""
    return bloom_model.model_scores(read_table(spark, folder, "documents"))
