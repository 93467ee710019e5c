"""Remove passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text; where its value falls into a fixed pattern, a
chunk ends at the next word, or at the next character where no word begins nearby, as in
Chinese.  The hash sees only the last 21 bytes, so after an insertion
the same text is cut at the same places again.  Chunks are compared by 64-bit digests.

The first document (smallest doc_id) that has a chunk keeps it; elsewhere it is a repeat.
A document is an id with a text: equal rows are one document, different texts of one id are
several, in the order of their hashes.
Chunks are short, so single ones repeat by chance; only neighbouring repeats that add up to
a passage of ``min_bytes`` are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import map_texts

#: A chunk ends after a byte where these bits of the hash are zero: after 32 bytes on average.
ENDS = np.uint32(0b11111 << 16)
LONGEST = 256
#: How far away the next word may be; without one a chunk ends at the next character.
NEARBY = 64
MIN_BYTES = 80
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\f"))


def _moved(places: np.ndarray, words: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Each place moved on to the next word if one begins nearby, else to the next character."""
    next_word = np.append(words, 1 << 62)[np.searchsorted(words, places)]
    far = next_word - places > NEARBY
    if far.any():
        at = places[far]
        for _ in range(3):  # bytes inside a character of UTF-8 start with the bits 10
            inside = at < len(raw)
            inside[inside] = raw[at[inside]] & 0xC0 == 0x80
            at = at + inside
        next_word[far] = at
    return next_word[next_word < len(raw)]


def chunk_starts(text: bytes) -> np.ndarray:
    """Where the chunks of a text begin: at 0, at starts of words, or of characters far from any."""
    raw = np.frombuffer(text, np.uint8)
    starts = [np.zeros(1, np.int64)]
    size, overlap = 1 << 22, 1 << 5
    for first in range(0, len(raw), size):  # keeps memory low for very long texts
        from_ = max(0, first - overlap)
        h = _GEAR[raw[from_ : first + size]]
        for k in (1, 2, 4, 8, 16):
            h[k:] += h[:-k] << np.uint32(k) if len(h) > k else 0
        ends = np.flatnonzero((h & ENDS) == 0) + from_
        starts.append(ends[ends >= first] + 1)
    space = _SPACE[raw]
    words = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    found = np.unique(np.concatenate((starts[0], *[_moved(at, words, raw) for at in starts[1:]])))
    gaps = np.diff(np.append(found, len(raw)))
    if (gaps > LONGEST).any():  # text that repeats itself may never end a chunk
        more = np.concatenate([np.arange(a + LONGEST, a + n, LONGEST) for a, n in zip(found, gaps) if n > LONGEST])
        found = np.unique(np.concatenate((found, _moved(more, words, raw))))
    return found


def chunks(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, span (first byte in the upper and length in the lower 32 bits), again and digest.

    ``again`` marks chunks that the same document, or an earlier one of the same batch, had
    before.  They are repeats for certain and need not be compared any more, so they have their
    doc_id for a digest: a passage in very many documents meets once for each batch only.
    """

    def work():
        def do(keys: list, texts: list) -> list[np.ndarray]:
            documents = {(k["doc_id"], k["text_key"]): t for k, t in zip(keys, texts) if t and k["doc_id"] is not None}
            spans, found = [np.zeros(0, np.int64)], []
            for document in sorted(documents):
                t = documents[document]
                starts = chunk_starts(t)
                stops = np.append(starts[1:], len(t))
                found += [xxhash.xxh3_64_intdigest(t[a:b].rstrip()) for a, b in zip(starts.tolist(), stops.tolist())]
                spans.append(starts << 32 | stops - starts)
            digests = np.array(found, np.uint64).view(np.int64)
            again = np.ones(len(digests), bool)
            again[np.unique(digests, return_index=True)[1]] = False
            sizes = [len(x) for x in spans[1:]]
            doc_ids, text_keys = (np.repeat(np.array([d[i] for d in sorted(documents)], np.int64), sizes) for i in (0, 1))
            return [doc_ids, text_keys, np.concatenate(spans), np.where(again, doc_ids, digests), again]

        return do

    keyed = docs.select(F.struct("doc_id", _text_key().alias("text_key")).alias("key"), "text")
    schema = "doc_id bigint, text_key bigint, span bigint, digest bigint, again boolean"
    return map_texts(keyed, work, schema, "key", as_bytes=True)


def _text_key() -> Column:
    """Tells different texts of one doc_id apart."""
    return F.xxhash64(F.col("text").cast("string"))


def repeats(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and the spans of the chunks that were there before.

    Texts are cut once, and their chunks meet in one shuffle by digest.  Only the spans of
    repeats go on to their document.  Equal rows bring equal spans, which are gathered once.
    """
    document = F.struct("doc_id", "text_key")
    first = F.min(document).over(Window.partitionBy("digest", "again"))
    found = chunks(docs).withColumn("first", first).where(F.col("again") | (document != F.col("first")))
    by_document = found.select("doc_id", "text_key", "span").repartition("doc_id", "text_key")
    return by_document.groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("chunks"))


def removable(chunks: list[int], min_bytes: int) -> list[tuple[int, int]]:
    """Bounds of the passages to remove from one document, in order, by the spans of its repeats."""
    spans: list[list[int]] = []
    for span in sorted(chunks):
        start, size = span >> 32, span & 0xFFFFFFFF
        if spans and spans[-1][1] == start:
            spans[-1][1] += size
        else:
            spans.append([start, start + size])
    return [(a, b) for a, b in spans if b - a >= min_bytes]


def without_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The documents without passages that an earlier document, or they themselves, had before.

    Returns doc_id, text (what is left), n_removed (passages), removed_bytes (of UTF-8) and
    spans (their first and end byte in the old text).  Each input row gives one row; rows with
    the same id and text are one document and are cut alike.  Null texts stay null; rows
    without an id stay whole.
    """

    @F.arrow_udf("struct<text: string, spans: array<struct<start: bigint, end: bigint>>>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        new, spans = [], []
        for t, c in zip(texts.to_pylist(), found.to_pylist()):
            out = removable(c, min_bytes) if t and c else []
            if out:
                kept = [t[a:b] for a, b in zip([0, *(b for _, b in out)], [*(a for a, _ in out), len(t)])]
                t = b"".join(kept)
            new.append(None if t is None else t.decode("utf-8", "replace"))
            spans.append([{"start": a, "end": b} for a, b in out])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(spans, kind)], ["text", "spans"])

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), _text_key().alias("text_key"),
        F.col("text").cast("string").cast("binary").alias("old"),
    )
    done = texts.join(repeats(docs), ["doc_id", "text_key"], "left").select("doc_id", cut("old", "chunks").alias("new"))
    size = F.aggregate("new.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return done.select(
        "doc_id", "new.text", F.size("new.spans").alias("n_removed"), size.alias("removed_bytes"), "new.spans"
    )
