"""Find and remove training documents that hold passages of evaluation benchmarks.

Texts are lower-cased (A-Z only) and cut into words of letters, digits and non-ASCII
characters.  Every run of ``window`` words of a benchmark item is looked for; an item with
fewer words is one shorter run.  The runs' hashes are broadcast, every document window is
looked up there, and the hash of its first word verifies each hit.

All of it is built-in expressions and joins.  Benchmarks are small beside the corpus; their
size is checked before they are broadcast, and larger ones are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.workspace import bounded_broadcast, materialize

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str) -> Column:
    """Hashes of the normalised words of a text column; none for null."""
    low = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.transform(F.array_remove(F.split(low, BETWEEN_WORDS), ""), lambda word: F.xxhash64(word))


def windows(table: DataFrame, sizes: list[int]) -> DataFrame:
    """One row for every run of each size in the array ``words``: place, size, h, proof.

    ``h`` is the run's hash, ``proof`` that of its first word.  The other columns are kept.
    All sizes come from one pass over the table; runs are made one place at a time.
    """
    runs = F.transform(
        "words",
        lambda first, i: F.struct(
            i.alias("place"),
            first.alias("proof"),
            *[F.when(i + n <= F.size("words"), F.xxhash64(*[F.get("words", i + k) for k in range(n)])).alias(f"h{n}") for n in sizes],
        ),
    )
    others = [c for c in table.columns if c != "words"]
    by_place = table.select(*others, F.inline(runs))
    if len(sizes) == 1:
        sized = by_place.select(*others, "place", F.lit(sizes[0]).alias("size"), F.col(f"h{sizes[0]}").alias("h"), "proof")
    else:
        of_place = F.array(*[F.struct(F.lit(n).alias("size"), F.col(f"h{n}").alias("h")) for n in sizes])
        sized = by_place.select(*others, "place", "proof", F.inline(of_place)).select(*others, "place", "size", "h", "proof")
    return sized.where(F.col("h").isNotNull())


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """item_id, size, h, proof: each distinct run of words that gives an item away."""
    words = items.select("item_id", words_of("text").alias("words"))
    sized = words.withColumn("wanted", F.least(F.size("words"), F.lit(window)))
    found = windows(sized, list(range(1, window + 1))).where(F.col("size") == F.col("wanted"))
    return found.select("item_id", "size", "h", "proof").distinct()


def _text_key() -> list[Column]:
    """Stands for a whole text, so that repeated or missing document ids do no harm."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.xxhash64(text).alias("text_key"), F.hash(text).alias("text_proof")]


def _found_in_texts(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """One stored row for each text with a hit: its key, n_hit, n_items and items_sha256."""
    known = materialize(benchmark_windows(items.where(F.col("item_id").isNotNull()), window))
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect())  # at most ``window`` rows
    runs = known.select("size", "h", "proof").distinct()
    key = ["text_key", "text_proof"]
    texts = docs.select(*_text_key(), words_of("text").alias("words"))
    hits = windows(texts, sizes or [window]).join(bounded_broadcast(runs), ["size", "h", "proof"])
    found = materialize(hits.select(*key, "place", "size", "h", "proof").distinct())
    spans = found.groupBy(*key).agg(F.array_sort(F.collect_set(F.struct("place", "size"))).alias("spans"))
    n_hit = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["place"] + s["size"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), s["place"] + s["size"] - F.greatest(a["end"], s["place"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    named = (
        found.select(*key, "size", "h", "proof").distinct().join(bounded_broadcast(known), ["size", "h", "proof"])
        .groupBy(*key).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    return materialize(
        spans.select(*key, n_hit.alias("n_hit")).join(named, key).select(
            *key, "n_hit", F.size("items").cast("bigint").alias("n_items"), _digest(F.array_join("items", ",")).alias("items_sha256")
        )
    )


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: which benchmark items it holds windows of, and how many words they hit.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window), n_items,
    items_sha256 (of the sorted item ids joined by commas) and contaminated.  Each input
    row gives one row, repeated rows too; ids may be null or repeated.  A null or empty
    text has no words and no hits; items without words or without an id are not looked for.
    Texts are read whole, however long.
    """
    found = _found_in_texts(docs, items, window)
    all_rows = docs.select("doc_id", *_text_key(), F.size(words_of("text")).cast("bigint").alias("n_words"))
    nothing = F.lit(0).cast("bigint")
    return all_rows.join(bounded_broadcast(found), ["text_key", "text_proof"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", nothing).alias("n_hit"),
        F.coalesce("n_items", nothing).alias("n_items"),
        F.coalesce("items_sha256", _digest(F.lit(""))).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any benchmark item, with all their columns.

    Rows go by their text alone: repeated rows stay or go together, and null or empty texts
    stay, with or without an id.  The keys of the texts to remove are broadcast up to a
    checked number, so the documents themselves stay in place.
    """
    key = F.struct(*_text_key())
    dirty = _found_in_texts(docs, items, window).select(F.struct("text_key", "text_proof").alias("__text"))
    return docs.withColumn("__text", key).join(bounded_broadcast(dirty), "__text", "left_anti").drop("__text")
