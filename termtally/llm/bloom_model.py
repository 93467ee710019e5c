"""A two-word language model whose counts are held in a log-frequency Bloom filter.

Words are lower-cased (A-Z) runs without white space; a text ends with an end token.  Counts
of word pairs are quantised on a logarithmic scale, and a pair of level q is put into the
filter q times, under its levels 1 to q.  To read a count, levels are probed one after the
other until one is missing; a false answer is rare and most likely one level too high.

The probability of a word after another is

    (pairs + PRIOR * p(word)) / (count of the word before + PRIOR)

with ``p(word)`` and counts of words exact, and ``pairs`` the least count of its level, so that it
never exceeds the true one but for false answers.  Each word of a text is once the word before
another, so the logarithm falls into a part for every word and one for every pair.

What is sent to all workers has a bound: exact counts of the ``HEAD`` most frequent words at most,
and ``FILTER_BYTES`` of the filter at a time.  Rarer words of a text are listed in its short row and
get their counts by a join.  Texts themselves are never shuffled.  A filter beyond its size is
worked off in several passes over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.workspace import materialize

from .batches import map_texts, slices

HEAD = 500_000
FILTER_BYTES = 256 << 20
PRIOR = 300.0
#: Levels are 1 + log_BASE(count), rounded down; PROBES bits are set for each in BITS bits.
BASE, PROBES, BITS = 1.6, 6, 10
#: Tokens that a task counts together before it sends their pairs on, and text in a segment.
TOGETHER, SEGMENT_BYTES = 3_000_000, 16 << 20
END = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end token after each text, and where each text begins."""
    digest = xxhash.xxh3_64_intdigest
    found = [[digest(w) for w in (t or b"").lower().split()] for t in texts]
    sizes = np.array([len(f) + 1 for f in found], np.int64)
    starts = np.cumsum(sizes) - sizes
    out = np.full(int(sizes.sum()), END, np.uint64)
    inside = np.ones(len(out), bool)
    inside[starts + sizes - 1] = False
    out[inside] = np.array([h for f in found for h in f], np.uint64)
    return out, starts


def pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of each word with the one before it; an end token stands before a text."""
    before = np.concatenate(([END], words[:-1]))
    h = (before ^ (words << np.uint64(31) | words >> np.uint64(33))) * _MIX
    return (h ^ h >> np.uint64(29)) * END


def _places(h: np.ndarray, level: int, bits: np.ndarray) -> Iterator[np.ndarray]:
    """The bits for a level of each pair in a filter segment of ``bits`` bits."""
    a = (h ^ np.uint64(level * 0x2545F4914F6CDD1D & (1 << 64) - 1)) * _MIX
    a ^= a >> np.uint64(32)
    b = a * END >> np.uint64(17) | np.uint64(1)
    for _ in range(PROBES):
        yield a % bits
        a = a + b


def built_segment(h: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter over pairs with these total counts."""
    levels = 1 + np.floor(np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64)
    size = max(64, -(-int(levels.sum()) * BITS // 64) * 64)
    marks = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for place in _places(h[levels >= level], level, np.uint64(size)):
            marks[place.astype(np.int64)] = True
    return np.packbits(marks, bitorder="little").tobytes()


class CountFilter:
    """Some segments of the filter, in the order of the pairs' hashes."""

    def __init__(self, segments: int, parts: dict[int, bytes]):
        self.bits = np.zeros(segments, np.uint64)
        self.starts = np.zeros(segments, np.int64)
        at = 0
        for k, part in parts.items():
            self.bits[k], self.starts[k], at = len(part) * 8, at, at + len(part)
        self.data = np.frombuffer(b"".join(parts.values()), np.uint8)

    def counts(self, h: np.ndarray) -> np.ndarray:
        """The least count of each pair's level, 0 for pairs not met; -1 if its segment is not here."""
        segment = segment_of(h, len(self.bits))
        out = np.where(self.bits[segment] > 0, 0.0, -1.0)
        left = np.flatnonzero(out == 0)
        level = 0
        while len(left):
            level += 1
            bits, start = self.bits[segment[left]], self.starts[segment[left]]
            hit = np.ones(len(left), bool)
            for place in _places(h[left], level, bits):
                place = place.astype(np.int64)
                hit &= (self.data[start + (place >> 3)] >> (place & 7) & 1).astype(bool)
            left = left[hit]
            out[left] = np.ceil(BASE ** (level - 1))
        return out


def segment_of(h: np.ndarray, segments: int) -> np.ndarray:
    return ((h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def held_out() -> Column:
    """Documents that are never learned from; those without an id are."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))


def counts_of(words: np.ndarray, known: np.ndarray, n_known: np.ndarray) -> np.ndarray:
    """The count of each word by a sorted list of known ones; 0 for others."""
    if not len(known):
        return np.zeros(len(words))
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, n_known[at], 0.0)


def finished(scored: DataFrame, tail: DataFrame, mass: float) -> DataFrame:
    """Add what the ``rare`` words of each row give, with their exact counts from ``tail``.

    ``pairs`` has the count of each rare word with the one before; -1 if another pass knows it.
    """
    rows = materialize(scored).withColumn("row", F.monotonically_increasing_id())
    listed = rows.select("row", "first_pass", F.explode(F.arrays_zip("rare", "pairs")).alias("at"))
    known = listed.select("row", "first_pass", F.col("at.rare").alias("word"), F.col("at.pairs").alias("pairs")).join(tail, "word", "left")
    c, nothing = F.coalesce("n", F.lit(0)), F.lit(0.0)
    p = (c + 0.5) / mass
    added = known.groupBy("row").agg(
        F.count_if(F.col("first_pass") & (c > 0)).alias("more_known"),
        F.sum(F.when(F.col("first_pass"), F.log10(p)).otherwise(nothing)).alias("more_base"),
        F.sum(
            F.when(F.col("pairs") >= 0, F.log10(F.col("pairs") + PRIOR * p)).otherwise(nothing)
            - F.when(F.col("first_pass"), F.log10(c + PRIOR)).otherwise(nothing)
        ).alias("more_score"),
    )
    return rows.drop("rare", "pairs").join(added, "row", "left").select(
        "doc_id", "held_out", "text_key", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("more_base", nothing)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", nothing)).alias("score"),
    )


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key in order with its total count."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first) if len(keys) else counts.astype(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))


def learned_segments(docs: DataFrame, segments: int) -> DataFrame:
    """segment, data (its part of the filter over all word pairs), words and n_words.

    ``words`` and ``n_words`` are packed: the hashes of the segment's words and their exact counts.
    Each task first counts by itself, so what is frequent travels once for each task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(texts: list[np.ndarray]) -> pa.RecordBatch:
            columns = [pa.array(range(segments), pa.int32())]
            for found in ([pairs(t) for t in texts], texts):
                h, n = np.unique(np.concatenate(found), return_counts=True)
                n = np.minimum(n, (1 << 32) - 1).astype(np.uint32)
                cuts = np.searchsorted(segment_of(h, segments), np.arange(segments + 1)).tolist()
                for x in (h, n):
                    columns.append(pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))
            return pa.RecordBatch.from_arrays(columns, ["segment", "pairs", "n_pairs", "words", "n_words"])

        texts, size = [], 0
        for batch in batches:
            for part in slices(batch):
                texts.append(tokens(part.column(1).to_pylist())[0])
                size += len(texts[-1])
                if size >= TOGETHER:
                    yield counted(texts)
                    texts, size = [], 0
        if texts:
            yield counted(texts)

    def build(group: pa.Table) -> pa.Table:
        def total(name: str) -> tuple[np.ndarray, np.ndarray]:
            keys = [np.frombuffer(x, np.uint64) for x in group[name].to_pylist()]
            return _summed(keys, [np.frombuffer(x, np.uint32) for x in group[f"n_{name}"].to_pylist()])

        data = built_segment(*total("pairs"))
        words, n = total("words")
        packed = [pa.array([x], pa.binary()) for x in (data, words.tobytes(), n.tobytes())]
        return pa.table([group["segment"][:1], *packed], ["segment", "data", "words", "n_words"])

    counted = _texts(docs).mapInArrow(count, "segment int, pairs binary, n_pairs binary, words binary, n_words binary")
    return counted.groupBy("segment").applyInArrow(build, "segment int, data binary, words binary, n_words binary")


def word_counts(built: DataFrame) -> DataFrame:
    """word (hash) and n: exact counts of all words and of the end token."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, n in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, np.int64)) for x in (words, n)], ["word", "n"])

    return built.select("words", "n_words").mapInArrow(unpack, "word bigint, n bigint")


def model_scores(docs: DataFrame) -> DataFrame:
    """Score every text, learning from all documents that are not held out.

    Returns doc_id, held_out, n_tokens (with the end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by smoothed word counts alone) and score
    (by the two-word model).  A null text counts as empty and has the end token only.  Each
    input row gives one row, repeated rows and rows without an id too.
    """
    spark = docs.sparkSession
    learned = docs.where(~held_out())
    size = learned.agg(F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()[0]
    segments = max(16, -(-size // SEGMENT_BYTES))
    built = materialize(learned_segments(learned, segments))
    words = word_counts(built)
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    mass = total + 0.5 * (different + 1)
    # The lowest count from which all words fit into the head; the rest is joined.
    fitting, lowest = 0, 1 << 62
    by_count = words.groupBy(F.least("n", F.lit(1_000_000)).alias("n")).count().orderBy(F.desc("n"))
    for n, size in by_count.collect():  # few rows: counts that occur, 1,000,000 at most
        fitting += size
        if fitting > HEAD:
            break
        lowest = n
    head = words.where(F.col("n") >= lowest).toArrow()
    order = np.argsort(head["word"].to_numpy())
    head_words, head_counts = head["word"].to_numpy()[order], head["n"].to_numpy()[order].astype(np.float64)
    del head, order
    tail = words.where(F.col("n") < lowest)
    sizes = sorted(built.select("segment", F.length("data").alias("size")).collect())  # one row for 16 MB of text
    passes: list[list[int]] = [[]]
    room = FILTER_BYTES
    for k, n in sizes:
        if n > room:
            passes.append([])
            room = FILTER_BYTES
        passes[-1].append(k)
        room -= n
    counts = spark.sparkContext.broadcast((head_words, head_counts))
    text_key = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    keyed = docs.select(F.struct("doc_id", held_out().alias("held_out"), text_key.alias("text_key")).alias("key"), "text")
    has_tail = not tail.isEmpty()

    def scored(number: int, chosen: list[int]) -> DataFrame:
        parts = built.where(F.col("segment").between(chosen[0], chosen[-1])).select("segment", "data").collect() if chosen else []
        sent = spark.sparkContext.broadcast({r["segment"]: bytes(r["data"]) for r in parts})
        first = number == 0

        def work():
            held = CountFilter(segments, sent.value)

            def do(keys: list, texts: list) -> list[list]:
                found, starts = tokens(texts)
                signed = found.view(np.int64)
                c = counts_of(signed, *counts.value)
                both = held.counts(pairs(found)) if sizes else np.full(len(found), 0.0)
                p = (c + 0.5) / mass
                base = np.log10(p) if first else np.zeros(len(p))
                score = np.where(both >= 0, np.log10(np.maximum(both, 0) + PRIOR * p), 0.0)
                if first:
                    score -= np.log10(c + PRIOR)
                rare, with_before = [[]] * len(keys), [[]] * len(keys)
                if has_tail:
                    left = np.flatnonzero((c == 0) & (first | (both >= 0)))
                    base[left] = score[left] = 0.0
                    bounds = [0, *np.searchsorted(left, starts[1:]).tolist(), len(left)]
                    spans = list(zip(bounds, bounds[1:]))
                    rare = [signed[left[a:b]] for a, b in spans]
                    with_before = [both[left[a:b]].astype(np.int32) for a, b in spans]
                total_of = lambda x: np.add.reduceat(x, starts).tolist()
                return [
                    [k["doc_id"] for k in keys], [k["held_out"] for k in keys], [k["text_key"] for k in keys],
                    np.diff(np.append(starts, len(found))).tolist(), total_of((c > 0).astype(np.int64)),
                    total_of(base), total_of(score), [first] * len(keys), rare, with_before,
                ]

            return do

        kind = docs.schema["doc_id"].dataType.simpleString()
        out = map_texts(
            keyed, work,
            f"doc_id {kind}, held_out boolean, text_key bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
            "first_pass boolean, rare array<bigint>, pairs array<int>",
            "key", "text", as_bytes=True,
        )
        return finished(out, tail, mass) if has_tail else out.drop("first_pass", "rare", "pairs")

    out = scored(0, passes[0])
    if passes[1:]:
        more = [scored(i, chosen).dropDuplicates(["text_key"]).select("text_key", "score") for i, chosen in enumerate(passes[1:], 1)]
        added = reduce(DataFrame.unionByName, more).groupBy("text_key").agg(F.sum("score").alias("more"))
        out = out.join(added, "text_key", "left").withColumn("score", F.col("score") + F.coalesce("more", F.lit(0)))
    return out.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
