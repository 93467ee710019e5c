"""Encode texts with a SentencePiece merge-type (BPE) model, exactly, without a merge queue.

The encoder looks for the one token sequence that merging would give, from left to right:

* an Aho-Corasick pass gives the longest piece that starts at each character;
* a piece may follow another only if merging the two pieces' joined text gives back just
  these two pieces (remembered per pair; each piece's own merges are followed only once);
* when no piece fits, the search steps back, tries shorter pieces, and marks the position
  as failed in a bit field, so that no position is tried twice.

A piece never holds a space mark after another character, so a text falls into words that
merge independently.  Words fall into parts in turn, between characters that no piece joins,
such as letters and full stops.  Parts are encoded once and remembered, as are short words,
for all tasks of a Python process.

Rules of the model that are applied: spaces become U+2581, one is put in front of a text
that is not empty, characters without a piece become byte pieces, and nothing else is
normalised.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import sys
import types
from array import array
from collections.abc import Callable, Iterable

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from .batches import map_texts

SPACE = "▁"
#: Words and pairs that a process remembers before it starts anew.  A Python dictionary takes
#: twice the memory from 174,763 entries on.
REMEMBERED = 170_000
#: Longest word that is remembered, in characters.
REMEMBERED_LENGTH = 64
NEVER = float("-inf")


def joined_runs(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a word into parts, between characters that no chain of pieces joins.

    Space marks stay with the part that follows them.
    """
    group: dict[str, set[str]] = {}
    for t in pieces:
        t = t.lstrip(SPACE)
        for a, b in zip(t, t[1:]):
            small, large = sorted((group.setdefault(a, {a}), group.setdefault(b, {b})), key=len)
            if small is not large:
                large |= small
                group.update(dict.fromkeys(small, large))
    runs = sorted({"".join(sorted(g)) for g in group.values()}, key=len, reverse=True)
    return re.compile("|".join([*(f"{SPACE}*[{re.escape(g)}]+" for g in runs), f"{SPACE}*[^{SPACE}]", f"{SPACE}+"]))


class PieceEncoder:
    """Encodes text with the pieces of one model; ``model`` is the content of its file."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        normal = [
            i
            for i in range(p.get_piece_size())
            if not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i) or p.is_byte(i))
        ]
        self.text_of = {i: p.id_to_piece(i) for i in normal}
        self.id_of = {t: i for i, t in self.text_of.items()}
        self.score = {i: p.get_score(i) for i in normal}
        self.bytes_of = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = p.eos_id()
        if any(SPACE in t.lstrip(SPACE) for t in self.id_of):
            raise ValueError("the model has pieces that go on after a space mark; words can't be taken apart")
        self.characters = {t for t in self.id_of if len(t) == 1}
        self.decimal = [str(i) for i in range(p.get_piece_size())]
        self.automaton = ahocorasick.Automaton()
        for t, i in self.id_of.items():
            self.automaton.add_word(t, (len(t) - 1, i))
        self.automaton.make_automaton()
        self.size = [len(self.text_of.get(i, "")) for i in range(p.get_piece_size())]
        #: The longest piece that is a proper beginning of each piece, or -1.
        self.shorter = [-1] * p.get_piece_size()
        for t, i in self.id_of.items():
            self.shorter[i] = next((self.id_of[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.id_of), -1)
        self.parts = joined_runs(self.id_of)
        self.pairs: dict[int, bool] = {}  # by both ids in one number
        self.edges: dict[int, tuple[tuple[int, ...], tuple[int, ...]] | None] = {}
        self.words: dict[str, bytes] = {}  # ids as 32-bit numbers

    def merged(self, text: str, steps: list[tuple[int, bool, bool]] | None = None) -> list[int]:
        """Ids of ``text`` (characters with pieces only) by merging best pairs, leftmost first.

        ``steps`` gets each merge: the piece it makes, and whether that is now the first and the last one.
        """
        parts: list[str | None] = list(text)
        after = [*range(1, len(parts)), -1]
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (k := self.id_of.get(both := parts[i] + parts[j])) is not None:
                heapq.heappush(queue, (-self.score[k], i, j, both))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, both = heapq.heappop(queue)
            if parts[i] is None or parts[j] is None or after[i] != j or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j] = both, None
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            if steps is not None:
                steps.append((self.id_of[both], i == 0, after[i] < 0))
            offer(before[i], i)
            offer(i, after[i])
        return [self.id_of[t] for t in parts if t is not None]

    def grown(self, piece: int) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
        """What the first and the last character of a piece become, merge by merge, up to the piece.

        None if merging its text gives other pieces, or a later merge has a better score.
        """
        if piece not in self.edges:
            text, steps = self.text_of[piece], []
            whole = self.merged(text, steps) == [piece]
            scores = [self.score[i] for i, _, _ in steps]
            self.edges[piece] = (
                (self.id_of[text[0]], *(i for i, first, _ in steps if first)),
                (self.id_of[text[-1]], *(i for i, _, last in steps if last)),
            ) if whole and scores == sorted(scores, reverse=True) else None
        return self.edges[piece]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives back just these two.

        It does unless, at some time, the parts on both sides of the border make a piece with a
        better score than the next merge of either.
        """
        a, b = self.grown(left), self.grown(right)
        if a is None or b is None:
            return self.merged(self.text_of[left] + self.text_of[right]) == [left, right]
        text_of, score = self.text_of, self.score
        lasts, firsts = iter(a[1]), iter(b[0])
        x, y = next(lasts), next(firsts)
        next_x, next_y = next(lasts, None), next(firsts, None)
        while True:
            of_x = NEVER if next_x is None else score[next_x]
            of_y = NEVER if next_y is None else score[next_y]
            both = self.id_of.get(text_of[x] + text_of[y])
            if both is not None and score[both] > of_x and score[both] >= of_y:
                return False
            if next_x is None and next_y is None:
                return True
            if of_x >= of_y:
                x, next_x = next_x, next(lasts, None)
            else:
                y, next_y = next_y, next(firsts, None)

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves these two neighbours as they are; 0 stands for no left one."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        known = self.pairs[left << 32 | right] = not left or self.stay_apart(left, right)
        return known

    def look_ahead(self, text: str, at: int, longest: list[int]) -> int:
        """The longest piece that starts here; it is noted in ``longest``, as are those that follow it."""
        for last, (before, piece) in self.automaton.iter_long(text, at):
            if longest[last - before] >= 0:
                break
            longest[last - before] = piece
        return longest[at]

    def run(self, text: str) -> list[int]:
        """Ids of a text whose characters all have pieces, by backtracking."""
        n = len(text)
        longest = [-1] * n
        if n < 64:
            self.look_ahead(text, 0, longest)
        else:  # looking ahead takes longer in long texts: find all at once
            for last, (before, piece) in self.automaton.iter(text):
                longest[last - before] = piece  # of pieces with one beginning, the longest ends last
        size_of, pairs, fits, shorter = self.size, self.pairs, self.fits, self.shorter
        failed = 0 if n < 64 else bytearray((n >> 3) + 1)  # one bit for each position
        ids: list[int] = []
        at, piece, left = 0, longest[0], 0
        while True:
            end = at + size_of[piece]
            lost = failed >> end if n < 64 else failed[end >> 3] >> (end & 7)
            if not lost & 1:
                ok = pairs.get(left << 32 | piece)
                if ok or ok is None and fits(left, piece):
                    ids.append(piece)
                    if end == n:
                        return ids
                    at, left, piece = end, piece, longest[end]
                    if piece < 0:
                        piece = self.look_ahead(text, at, longest)
                    continue
            piece = shorter[piece]
            while piece < 0:  # nothing fits here: leave the position for good
                if n < 64:
                    failed |= 1 << at
                else:
                    failed[at >> 3] |= 1 << (at & 7)
                last = ids.pop()
                at -= size_of[last]
                left = ids[-1] if ids else 0
                piece = shorter[last]

    def part(self, text: str) -> bytes:
        """Ids of one part of a word with its leading space marks."""
        if self.characters.issuperset(text):
            return self.remember(text, self.run(text))
        marks = text[:-1]  # a character without a piece is a part of its own
        return self.remember(text, (self.run(marks) if marks else []) + [self.bytes_of[b] for b in text[-1].encode()])

    def word(self, text: str) -> bytes:
        """Ids of one word with its leading space marks."""
        parts = self.parts.findall(text)
        if len(parts) == 1:
            return self.part(text)
        known = self.words
        return b"".join([known.get(t) or self.part(t) for t in parts])

    def remember(self, text: str, ids: list[int]) -> bytes:
        found = array("i", ids).tobytes()
        if len(text) <= REMEMBERED_LENGTH:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[text] = found
        return found

    def ids(self, text: str) -> np.ndarray:
        """Ids of a whole text and an end id."""
        words = _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        known = self.words
        found = [known.get(w) or self.word(w) for w in words]
        found.append(array("i", [self.end]).tobytes())
        return np.frombuffer(b"".join(found), np.int32)

    def encode(self, text: str) -> tuple[list[int], str]:
        """Ids of a whole text and an end id, and the same as decimals joined by spaces."""
        ids = self.ids(text).tolist()
        return ids, " ".join(map(self.decimal.__getitem__, ids))


#: Space marks and what follows them up to the next space mark.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def shared_encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python process, so that they share what it remembers.

    This package is sent to the executors with each task and has new globals there, so the
    encoder is kept in a module of its own.
    """
    kept = sys.modules.setdefault("termtally_pieces", types.ModuleType("termtally_pieces"))
    if getattr(kept, "model", None) != model:
        kept.encoder, kept.model = PieceEncoder(model), model
    return kept.encoder


def piece_codes(docs: DataFrame, model_file: str, with_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again, where the rows are read.

    Returns doc_id, n_tokens (with the end id), ids_sha256 (of the decimal ids joined by a
    space) and decoded_sha256 (of the decoded text), and with ``with_ids`` also ids.  A null text counts as empty: it has the end id only.  Each input row gives
    one row, repeated rows too; the ids need not be unique or set.

    ``model_file`` is read on the driver and sent with the tasks.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def work() -> Callable[[list, list], list[list]]:
        encoder = shared_encoder(model)
        decode = encoder.processor.decode

        def do(keys: list, texts: list) -> list[list]:
            out: list[list] = [keys, [], [], []] + [[]] * with_ids
            for t in texts:
                ids, decimals = encoder.encode(t or "")
                decoded = decode(ids)
                out[1].append(len(ids))
                out[2].append(hashlib.sha256(decimals.encode()).hexdigest())
                out[3].append(hashlib.sha256(decoded.encode()).hexdigest())
                if with_ids:
                    out[4].append(np.array(ids, np.int32))
            return out

        return do

    more = ", ids array<int>" if with_ids else ""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, work, schema + more)
