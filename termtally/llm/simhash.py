"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprint: every shingle (four words, lower-cased A-Z) is hashed to 64 bits; a bit is set
if more than half of the shingles have it.  Two documents are linked if their fingerprints
differ in at most four bits; linked documents form classes.

Search for links, without comparing all pairs and without losing any:

1. Equal fingerprints are merged first, so exact copies cost nothing further.
2. Fingerprints are cut into six blocks.  Four differing bits leave at least two blocks
   equal, so fingerprints meet in buckets by each pair of blocks.
3. In a bucket, a table holds each fingerprint's Hamming distances to reference
   fingerprints.  By the triangle inequality two fingerprints can't be linked if any of
   these distances differ by more than four; such pairs are discarded, the rest verified.
4. A bucket gives only as many links as are needed to connect its members.  Very large
   buckets are dealt out as pairs of parts over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.operators.components import components
from termtally.workspace import bounded_broadcast, materialize

from .batches import map_texts

SEED = 42
SHINGLE = 4
MAX_BITS = 4
BLOCKS = (11, 11, 11, 11, 10, 10)
#: Bits of every pair of blocks.
BUCKET_MASKS = [
    sum(((1 << BLOCKS[i]) - 1) << sum(BLOCKS[:i]) for i in pair) for pair in combinations(range(len(BLOCKS)), 2)
]
REFERENCES = 16
#: Members of a bucket above which it is dealt out in parts of at most this size.
PART = 20_000
_LINKS = "a bigint, b bigint"


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a UTF-8 text, unsigned; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and fp (the fingerprint's 64 bits as a signed number), one row per document."""

    def work():
        def do(keys: list, texts: list) -> list[list]:
            found = np.array([fingerprint(t or b"", shingle) for t in texts], np.uint64)
            return [keys, found.view(np.int64).tolist()]

        return do

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, work, f"doc_id {kind}, fp bigint", as_bytes=True)


def _reference_distances(fps: np.ndarray) -> np.ndarray:
    refs = np.random.default_rng(SEED).integers(0, 1 << 64, REFERENCES, np.uint64, endpoint=False)
    return np.bitwise_count(fps[:, None] ^ refs[None, :]).astype(np.int8)


def _connected(fps: np.ndarray, table: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect the members of one bucket as far as any links do.

    Each member in turn is the pivot for those after it that aren't in its group yet.
    """
    columns = np.ascontiguousarray(table.T)
    group, groups = np.arange(len(fps)), len(fps)
    a: list[int] = []
    b: list[int] = []
    for p in range(len(fps) - 1):
        near = np.flatnonzero(np.abs(columns[0, p + 1 :] - columns[0, p]) <= max_bits) + p + 1
        near = near[group[near] != group[p]]
        for column in columns[1:]:
            near = near[np.abs(column[near] - column[p]) <= max_bits]
        near = near[np.bitwise_count(fps[near] ^ fps[p]) <= max_bits]
        if len(near):
            others, at = np.unique(group[near], return_index=True)
            a += [p] * len(at)
            b += near[at].tolist()
            group[np.isin(group, others)] = group[p]
            groups -= len(others)
            if groups == 1:
                break
    return a, b


def linked(fps: np.ndarray, starts: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the members of each bucket as far as any links in it do.

    ``fps`` holds the buckets one after the other, ``starts`` where each begins.  Small
    buckets are searched together, by the members' distance in the order.
    """
    sizes = np.diff(np.append(starts, len(fps)))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(fps)) - 1  # members after this one
    table = _reference_distances(fps)
    out = [(fps[:0], fps[:0])]
    small = 32
    active = np.flatnonzero((left > 0) & (np.repeat(sizes, sizes) <= small))
    for step in range(1, small):
        active = active[left[active] >= step]
        near = active
        for c in range(REFERENCES):
            near = near[np.abs(table[near, c] - table[near + step, c]) <= max_bits]
        near = near[np.bitwise_count(fps[near] ^ fps[near + step]) <= max_bits]
        out.append((fps[near], fps[near + step]))
    for start, size in zip(starts[sizes > small].tolist(), sizes[sizes > small].tolist()):
        part = fps[start : start + size]
        a, b = _connected(part, table[start : start + size], max_bits)
        out.append((part[a], part[b]))
    a, b = (np.concatenate(x) for x in zip(*out))
    return a, b


def _search(max_bits: int):
    """Find links in rows (bucket, fp) that are sorted by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(bucket: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(fps) else np.zeros(0, int)
            a, b = linked(fps.view(np.uint64), starts, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        bucket, fps = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            bucket = np.concatenate((bucket, batch.column(0).to_numpy(zero_copy_only=False)))
            fps = np.concatenate((fps, batch.column(1).to_numpy(zero_copy_only=False)))
            # The last bucket may go on in the next batch.
            ends = np.flatnonzero(bucket[1:] != bucket[:-1])
            cut = int(ends[-1]) + 1 if len(ends) else 0
            if cut:
                yield links(bucket[:cut], fps[:cut])
                bucket, fps = bucket[cut:], fps[cut:]
        yield links(bucket, fps)

    return run


def links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """a, b: enough pairs of the distinct fingerprints ``fp`` within reach to connect them all."""
    if max_bits > 4:
        raise ValueError("the buckets find fingerprints that differ in at most 4 bits")
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(BUCKET_MASKS)])
    dealt = fps.select(F.explode(keys).alias("bucket"), "fp")
    large = dealt.groupBy("bucket").count().where(F.col("count") > PART).select(
        "bucket", F.ceil(F.col("count") / (PART / 2)).cast("int").alias("parts")
    )
    # Members of a large bucket go to every pair of parts that holds their own part.
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("bucket", F.least(part, other), F.greatest(part, other)),
    )
    spread = dealt.join(bounded_broadcast(materialize(large)), "bucket", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(tiles)).alias("bucket"), "fp"
    )
    return spread.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_search(max_bits), _LINKS)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Class every document with all that links of similar fingerprints reach.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id: the smallest
    doc_id that can be reached, itself included.  Each input row gives one row, repeated
    rows too.  Texts without words (null, empty, white space) have fingerprint zero and are
    linked like any other.  A row without doc_id is classed but never names a class; a class
    of such rows only has a null component_id.
    """
    prints = materialize(fingerprints(docs, shingle))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    reached = components(links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    classed = materialize(distinct.join(reached, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("c")))
    # Stored before the join, so that a class of very many fingerprints is split over tasks.
    names = materialize(classed.groupBy("c").agg(F.min("first").alias("component_id")))
    by_print = classed.join(names, "c").select("fp", "component_id")
    return prints.join(by_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each class, with all its columns: the one with the smallest doc_id.

    Of several texts with that id the one with the smallest hash stays, and of rows equal in
    both any one.  A row without an id stays only if its whole class has none.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_key"))
    classes = near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle, max_bits)
    # Rows that are the only one of their class need no mark.
    marks = materialize(
        classes.groupBy(F.col("doc_id").alias("__row")).agg(
            F.first(F.col("doc_id") == F.col("component_id")).alias("__stays"), F.count(F.lit(1)).alias("n")
        ).where("not __stays or n > 1").drop("n")
    )
    keyed = docs.withColumn("__row", row)
    kept = keyed.join(bounded_broadcast(marks), "__row", "left_anti")
    repeated = marks.where("__stays")
    if not repeated.isEmpty():
        several = keyed.join(bounded_broadcast(repeated), "__row", "left_semi")
        kept = kept.unionByName(several.dropDuplicates(["__row"]))
    return kept.drop("__row")
