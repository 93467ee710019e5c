"""Token ids of documents in binary files that give fast access to single short documents.

Each document's ids, with an end id, are compressed on their own, with one zstandard
dictionary that all files share, so that short documents compress well too.  A file is

    magic | SHA-256 of the dictionary | one frame for each document | index | footer

The index holds the id, offset and number of tokens of each document; the footer says
where it starts and how many documents there are.  Files follow each other in ascending
order of doc_id, and so do the documents in them.

Tasks write each file under a new name and report it; only reported files count, so a lost
or repeated task does no harm.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import struct
import sys
import types
import unicodedata
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.workspace import materialize

from .batches import slices

MAGIC = b"TOKENS1\n"
FOOTER = "<QQ8s"
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("tokens", "<u4"), ("size", "<u4")])
NO_ID = -(1 << 63)
END = 0
#: Documents that the dictionary is trained on, how many ids of each, and its size in bytes.
SAMPLE, SAMPLE_IDS, DICTIONARY_BYTES = 1000, 2000, 65536
LEVEL = 3
#: How byte-level tokenizers cut a text into words, and words that a process remembers at most.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 500_000


def arrow_uri(uri: str) -> str:
    """A Hadoop path as a URI that Arrow can open: the same storage under the name that Arrow knows."""
    uri = re.sub(r"^file:/+", "file:///", uri)
    uri = re.sub(r"^s3[an]://", "s3://", uri)
    uri = re.sub(r"^dbfs:/+", "file:///dbfs/", uri)
    return re.sub(r"^wasb(s?)://([^/]*)\.blob\.", r"abfs\1://\2.dfs.", uri)


def opened(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of a URI or local path, as any executor can open it."""
    return pa.fs.FileSystem.from_uri(arrow_uri(uri))


def _characters(kind: str) -> str:
    """The characters of a Unicode kind up to U+FFFF, as ranges for a character class."""
    every = "".join(map(chr, range(0x10000)))
    return "".join(rf"\u{m.start():04x}-\u{m.end() - 1:04x}" for m in regex.finditer(f"{kind}+", every))


@functools.cache
def _plain_words() -> re.Pattern:
    """WORD for texts without characters above U+FFFF, in terms of the standard library.

    It knows no such kinds of characters, so they are written out, but it is twice as fast.
    """
    letter, number, space = map(_characters, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


def words_of(text: str) -> list[str]:
    """The words that a byte-level tokenizer cuts a text into."""
    plain = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
    return _plain_words().findall(text) if plain else regex.findall(WORD, text)


class Encoder:
    """Ids of texts by a tokenizer file's content, as the smallest numbers that hold them.

    A byte-level tokenizer encodes each word by itself, so its model is asked once for each
    word, and its answers are remembered; other kinds get whole texts, as do texts with
    characters too new to be sure where words end.  Added tokens, such as
    <|endoftext|>, have their own id wherever a text holds them, and words end there.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        parts = json.loads(tokenizer)
        split = parts["pre_tokenizer"] or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
            and not parts["normalizer"] and not any(t[k] for t in parts["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
        )
        size = self.tokenizer.get_vocab_size()
        self.words = _Words(self.tokenizer.model, [i.tobytes() for i in np.arange(size, dtype=self.type)])
        self.added = {t["content"]: np.array([t["id"]], self.type).tobytes() for t in parts["added_tokens"]}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.cuts = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self.end = np.array([END], self.type).tobytes()
        self.known = set(map(chr, range(128)))

    def knows_characters(self, text: str) -> bool:
        """Whether this Python's Unicode tables have a kind for every character of a text.

        Other tables may know the kind of newer ones already.  Each character is looked up once.
        """
        fresh = set(text) - self.known
        self.known.update(c for c in fresh if unicodedata.category(c) != "Cn")
        return fresh <= self.known

    def ids(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        for t in texts:
            if self.by_word and (not t or t.isascii() or self.knows_characters(t)):
                if len(self.words) > REMEMBERED:
                    self.words.clear()
                found = b"".join([
                    self.added.get(part) or b"".join(map(self.words.__getitem__, words_of(part))) for part in self.cuts.split(t or "")
                ])
            else:
                ids = self.tokenizer.encode_batch_fast([t or ""], add_special_tokens=False)[0].ids
                found = np.array(ids, self.type).tobytes()
            yield np.frombuffer(found + self.end, self.type)


class _Words(dict):
    """Serialised ids by word; a new word is encoded when it is first asked for."""

    def __init__(self, model: object, serialised: list[bytes]):
        self.tokenize = model.tokenize
        self.serialised = serialised
        # Byte-level models write each byte as one visible character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.space = self.letters[32]

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            written = word.replace(" ", self.space)
        else:
            written = word.encode().decode("latin-1").translate(self.letters)
        serialised = self.serialised
        found = self[word] = b"".join([serialised[token.id] for token in self.tokenize(written)])
        return found


def shared_encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a Python process, so that they share the words it remembers.

    This package is sent to the executors with each task and has new globals there, so the
    encoder is kept in a module of its own.
    """
    kept = sys.modules.setdefault("termtally_encoder", types.ModuleType("termtally_encoder"))
    if getattr(kept, "tokenizer", None) != tokenizer:
        kept.encoder, kept.tokenizer = Encoder(tokenizer), tokenizer
    return kept.encoder


def trained_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary from serialised ids of a bounded sample of the documents, chosen by hash."""
    picked = docs.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE)

    @F.arrow_udf("binary")
    def serialised(texts: pa.Array) -> pa.Array:
        return pa.array([x[:SAMPLE_IDS].tobytes() for x in shared_encoder(tokenizer).ids(texts.to_pylist())], pa.binary())

    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id", "left_semi").limit(SAMPLE)
    samples = [r[0] for r in rows.select(serialised("text")).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few documents to train on: use them as they are
        return b"".join(samples)[-DICTIONARY_BYTES:] or bytes(8)


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Encode all documents and write their ids to new files in ``folder``.

    ``folder`` must be open to all executors.  Returns one row for each file, in the order
    of ``number``: file, n_docs, n_tokens and start, the number of ids in all files before it.
    A null text counts as empty and has the end id only.  Documents of one id follow each
    other in the order of their texts' hashes; those without an id come first.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    dictionary = trained_dictionary(docs, tokenizer)
    digest = hashlib.sha256(dictionary).digest()
    fs, path = opened(folder)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        from pyspark import TaskContext

        encoder = shared_encoder(tokenizer)
        press = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        name = f"{uuid.uuid4().hex}.tokens"
        target, at = opened(folder)
        index: list[tuple[int, int, int, int]] = []
        with target.open_output_stream(f"{at}/{name}") as out:
            out.write(MAGIC + digest)
            offset = len(MAGIC) + len(digest)

            def rest() -> Iterator[pa.RecordBatch]:
                yield first
                yield from batches

            for batch in rest():
                for part in slices(batch):
                    for key, ids in zip(part.column(0).to_pylist(), encoder.ids(part.column(1).to_pylist())):
                        frame = press.compress(ids.tobytes())
                        out.write(frame)
                        index.append((NO_ID if key is None else key, offset, len(ids), len(frame)))
                        offset += len(frame)
            out.write(np.array(index, INDEX).tobytes())
            out.write(struct.pack(FOOTER, offset, len(index), MAGIC))
        yield pa.RecordBatch.from_pylist([{
            "number": TaskContext.get().partitionId(), "file": name,
            "n_docs": len(index), "n_tokens": sum(x[2] for x in index),
        }])

    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    files = materialize(ordered.mapInArrow(write, "number bigint, file string, n_docs bigint, n_tokens bigint"))
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class TokenFile:
    """One file of token ids, open for reading."""

    def __init__(self, folder: str, name: str, id_bytes: int = 2):
        fs, path = opened(folder)
        with fs.open_input_stream(f"{path}/dictionary") as f:
            dictionary = f.read()
        self.file = fs.open_input_file(f"{path}/{name}")
        self.type = np.dtype(f"<u{id_bytes}")
        head = self.file.read_at(len(MAGIC) + 32, 0)
        offset, count, magic = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), self.file.size() - struct.calcsize(FOOTER)))
        if head[: len(MAGIC)] != MAGIC or magic != MAGIC:
            raise ValueError(f"{name} is not a whole file of token ids")
        if head[len(MAGIC) :] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was written with another dictionary")
        self.index = np.frombuffer(self.file.read_at(count * INDEX.itemsize, offset), INDEX)
        self.unpress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at this place of the file, read alone."""
        entry = self.index[place]
        frame = self.file.read_at(int(entry["size"]), int(entry["offset"]))
        return np.frombuffer(self.unpress.decompress(frame), self.type)


def read_tokens(files: DataFrame, folder: str, id_bytes: int = 2) -> DataFrame:
    """What the files hold: doc_id, start, n_tokens and ids_crc32 of each document.

    ``start`` is the number of ids of all documents before it; the checksum is over the ids
    as little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = TokenFile(folder, row["file"], id_bytes)
                n = tokens.index["tokens"].astype(np.int64)
                starts = row["start"] + np.cumsum(n) - n
                for i in range(0, len(n), 10_000):
                    places = range(i, min(i + 10_000, len(n)))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([None if k == NO_ID else k for k in tokens.index["doc_id"][places].tolist()], pa.int64()),
                        "start": starts[places],
                        "n_tokens": n[places],
                        "ids_crc32": pa.array([zlib.crc32(tokens.ids(p).astype("<u4").tobytes()) for p in places], pa.int64()),
                    })

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return files.select("file", "start").repartition(max(1, files.count())).mapInArrow(read, schema)
