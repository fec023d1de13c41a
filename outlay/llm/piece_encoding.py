"""Encoding texts with a SentencePiece merge vocabulary, and decoding them again.

A merge vocabulary turns a text into pieces by joining neighbours, best pieces
first. The same pieces are found here from left to right: a sequence is the
result of merging exactly if each two neighbours in it are, so the longest
piece that fits behind the last one is taken, a shorter one if the two
don't stand the test, and the last piece is given up if none does. Positions
that led nowhere are marked, so none is tried twice.

Pieces hold a space at their beginning only, so each word, with the space
before it, is encoded on its own, and frequent words once per worker.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"

# Entries that each Python worker keeps of words and of tested neighbours.
_WORDS, _PAIRS = 300_000, 300_000
# Texts with longer words don't use the kept ones, as theirs would fill the memory.
_LONG_WORD = 64
_ROWS = 256

codecs.register_error("mark-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceVocabulary:
    """The pieces of a model file in the order in which merging prefers them.

    Ranks stand for pieces inside: single characters come first, as nothing
    is merged to get them, then all others from the best score on.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        if model.normalize("ﬁ  A ") != f"{SPACE}ﬁ{SPACE}{SPACE}A{SPACE}":
            raise ValueError("only models that leave texts as they are, with a space before them, are supported")
        names = [model.id_to_piece(i) for i in every]
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.byte_ids = {int(names[i][3:5], 16): i for i in every if model.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no pieces for single bytes")
        own = [i for i in every if i not in special and not model.is_byte(i)]
        if any(SPACE in names[i].lstrip(SPACE) for i in own):
            raise ValueError("the model has pieces that go on after a space")

        single = [i for i in own if len(names[i]) == 1]
        merged = sorted((i for i in own if len(names[i]) > 1), key=lambda i: (-model.get_score(i), i))
        self._characters = len(single)
        ranked = single + merged
        ranks = {names[i]: rank for rank, i in enumerate(ranked)}
        self._ids = [i.to_bytes(4, "little") for i in ranked]
        self._sizes = [len(names[i]) for i in ranked]
        self._longest = max(self._sizes)
        self._joined: dict[tuple[int, int], int] = {}
        self._left, self._right = list(range(len(ranked))), list(range(len(ranked)))
        self.compatible = lru_cache(_PAIRS)(self._compatible)
        self._automaton = Automaton()
        for name, rank in ranks.items():
            # A piece that merging never arrives at is left out.
            if len(name) == 1 or self._learn(name, rank, ranks):
                self._automaton.add_word(name, (len(name), rank))
        self._automaton.make_automaton()
        self._shorter = [-1] * len(ranked)
        for name in self._automaton.keys():
            cuts = (ranks[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self._automaton)
            self._shorter[ranks[name]] = next(cuts, -1)
        self.compatible.cache_clear()
        self._words = self._word_pattern()
        self.word_ids = lru_cache(_WORDS)(self._word_ids)

        texts = [b"" if i in special else names[i].replace(SPACE, " ").encode() for i in every]
        texts[model.unk_id()] = " ⁇ ".encode()
        for byte, i in self.byte_ids.items():
            texts[i] = bytes([byte])
        self._texts = pa.array(texts, pa.large_binary())
        # Pieces that stand for nothing at the beginning of a text, and those whose space is dropped there.
        self._silent = frozenset(special - {model.unk_id()})
        self._spaced = frozenset(i for i in own if names[i].startswith(SPACE))

    def _learn(self, name: str, rank: int, ranks: dict[str, int]) -> bool:
        """Find the two pieces whose merge gives this one."""
        for cut in range(len(name) - 1, 0, -1):
            left, right = ranks.get(name[:cut], rank), ranks.get(name[cut:], rank)
            if left < rank and right < rank and self._compatible(left, right):
                self._joined[left, right] = rank
                self._left[rank], self._right[rank] = left, right
                return True
        return False

    def _word_pattern(self) -> re.Pattern:
        """Cuts a text where no piece goes on, so that fewer different words are left.

        That is before spaces, around characters that are in no longer piece,
        and between a letter and marks that follow no letter in any piece.
        """
        inner = {name[i : i + 2] for name in self._automaton.keys() for i in range(len(name) - 1)}
        alone = "".join(re.escape(c) for c in "\n\r\t" if not any(c in pair for pair in inner))
        marks = "".join(re.escape(c) for c in ".,;:!?" if not any(pair[1] == c and pair[0].isalpha() for pair in inner))
        rest = f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+"
        if alone:
            rest = f"[{alone}]|{rest}"
        return re.compile(f"{SPACE}*[^\\W\\d_{SPACE}]++(?=[{marks}])|{rest}" if marks else rest)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of both pieces ends with these two.

        Undoes their merges, latest first. If at any time the pieces at the
        border could have been joined before the merge undone last, they
        would have been. Of equal merges the left one is made first.
        """
        before = len(self._ids)
        while True:
            if self._joined.get((left, right), before) < before:
                return False
            if max(left, right) < self._characters:
                return True
            if left > right:
                before, left = left, self._right[left]
            else:
                before, right = right + 1, self._left[right]

    def _word_ids(self, word: str) -> bytes:
        longest, reached = {}, 0
        for last, (size, rank) in self._automaton.iter_long(word):
            longest[last + 1 - size] = rank
            reached += size
        if reached == len(word):
            return b"".join([self._ids[rank] for rank in self._merged(word, longest)])
        # Characters without a piece are spelt in bytes, and nothing is merged across them.
        found, first = [], 0
        for i, character in enumerate([*word, ""]):
            if character not in self._automaton:
                if first < i:
                    found.append(self._word_ids(word[first:i]))
                found += [self.byte_ids[b].to_bytes(4, "little") for b in character.encode()]
                first = i + 1
        return b"".join(found)

    def _merged(self, word: str, longest: dict[int, int]) -> list[int]:
        """The merged pieces of a word, given the longest match at some of its characters.

        ``longest`` begins as the row of longest matches, which mostly is the result.
        """
        taken = list(longest.values())
        fits = list(map(self.compatible, taken, taken[1:]))
        if False not in fits:
            return taken
        kept = fits.index(False) + 1
        at, rank = list(longest)[kept], taken[kept]
        del taken[kept:]
        sizes = self._sizes
        failed = bytearray(len(word) // 8 + 1)
        while True:
            after = at + sizes[rank]
            if not failed[after >> 3] >> (after & 7) & 1 and (not taken or self.compatible(taken[-1], rank)):
                taken.append(rank)
                at = after
                if at == len(word):
                    return taken
                if at not in longest:
                    longest[at] = next(self._automaton.iter_long(word[at : at + self._longest]))[1][1]
                rank = longest[at]
                continue
            rank = self._shorter[rank]
            if rank < 0:
                failed[at >> 3] |= 1 << (at & 7)
                rank = taken.pop()
                at -= sizes[rank]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers, with those for begin and end."""
        words = self._words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        usual = max(map(len, words), default=0) < _LONG_WORD
        ids = b"".join(map(self.word_ids if usual else self._word_ids, words))
        return b"".join([self.begin.to_bytes(4, "little"), ids, self.end.to_bytes(4, "little")])

    def decode(self, ids: bytes) -> str:
        """The text of any ids of the vocabulary; bytes that are no UTF-8 become U+FFFD each."""
        numbers = np.frombuffer(ids, dtype="<u4")
        data = self._texts.take(pa.array(numbers)).buffers()[2]
        text = data.to_pybytes().decode(errors="mark-each-byte") if data else ""
        first = next((i for i in map(int, numbers) if i not in self._silent), None)
        return text[1:] if first in self._spaced else text


@lru_cache(maxsize=1)
def vocabulary(path: str) -> PieceVocabulary:
    """The vocabulary, once per Python worker."""
    return PieceVocabulary(path)


def encoded_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ids of each text, as little-endian unsigned 32-bit integers.

    The path must be readable on all executors. Null counts as the empty
    text, which has the ids for begin and end alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model_path)
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                ids = [known.encode(text or "") for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decoded_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids stand for; null ids have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model_path)
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                texts = [None if ids is None else known.decode(ids) for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
