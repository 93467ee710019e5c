"""Fingerprints of texts from the phrases a Lempel-Ziv compressor finds in them.

A text is parsed into phrases: each is the longest one seen before plus one more byte, as a
dictionary compressor (LZ78) writes them.  Texts that would compress well together share many
phrases.  The phrases are hashed and dealt to a fixed number of places by their hash, and each
place keeps its smallest one.  The share of places where two fingerprints agree estimates how
much of all their phrases two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Places of a fingerprint, four hexadecimal digits each; 0000 is a place without a phrase.
PLACES = 128


def phrase_keys(data: bytes) -> set[int]:
    """A 30-bit key for each distinct phrase of ``data``.

    A key is computed from the key of the phrase without its last byte.  Phrases of up to three
    bytes never share one.  What is left at the end of the data was seen before and adds nothing.
    """
    keys: set[int] = set()
    add, key = keys.add, 0
    for byte in data:
        key = (key * 257 + byte + 1) & 0x3FFFFFFF
        if key not in keys:
            add(key)
            key = 0
    return keys


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD1342543DE82EF95)
    return x ^ (x >> np.uint64(32))


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text, ``4 * PLACES`` hexadecimal digits; null counts as empty."""
    keys = phrase_keys((text or "").encode())
    hashes = _mixed(np.fromiter(keys, np.uint64, len(keys)))
    none = np.uint64(2**64 - 1)
    least = np.full(PLACES, none)
    np.minimum.at(least, (hashes % np.uint64(PLACES)).astype(np.intp), hashes)
    digits = np.where(least == none, 0, _mixed(least) % np.uint64(65535) + np.uint64(1))
    return digits.astype(">u2").tobytes().hex()


def fingerprints(*texts: Column | str) -> Column:
    """The fingerprints of several text columns, as an array of strings in their order.

    Equal texts have equal fingerprints.  A text that comes again in the same batch of rows or
    the one before it, in any of the columns, is parsed once.  Null and empty texts have no
    phrases and all places empty.  Texts are parsed whole, however long.
    """

    @F.pandas_udf("array<string>")
    def parsed(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        before: dict[str | None, str] = {}
        for columns in batches:
            found: dict[str | None, str] = {}
            for column in columns:
                for text in column:
                    if text not in found:
                        found[text] = before.get(text) or fingerprint(text)
            yield pd.Series([[found[text] for text in row] for row in zip(*columns)], dtype=object)
            before = found

    return parsed(*texts)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The estimated share of phrases that two fingerprinted texts have in common, 0 to 1.

    Places that are empty in both say nothing; two texts without phrases are alike (1).
    """
    # Four hexadecimal digits are compared as one number.
    one, other = (np.frombuffer("".join(c).encode(), "<u4").reshape(-1, PLACES) for c in (a, b))
    used = (one != int.from_bytes(b"0000")) | (other != int.from_bytes(b"0000"))
    n = used.sum(axis=1)
    return pd.Series(np.where(n > 0, ((one == other) & used).sum(axis=1) / np.maximum(n, 1), 1.0))
