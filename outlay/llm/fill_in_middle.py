"""Moving the middle of a text behind its end, so that models learn to fill gaps.

Texts are cut between units, a unit being a word with the white space before
it, or the white space that ends a text. Whole Arrow buffers of UTF-8 are read
eight bytes at a time: a few additions mark each byte of a machine word that
ends a unit, counting the marks per machine word gives the place of the k-th
unit by a search in the running total, and clearing lower marks finds it
inside its machine word. No text is split into a list of its units.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from outlay.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"


def _each(byte: int) -> np.uint64:
    return np.uint64(0x0101010101010101 * byte)


_ONE, _BYTE, _LAST = np.uint64(1), np.uint64(8), np.uint64(56)


class Marks:
    """One bit for some bytes of a buffer: how many lie before a place, and where the k-th is."""

    def __init__(self, words: np.ndarray) -> None:
        self._words = words
        self._before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))

    def count(self, places: np.ndarray) -> np.ndarray:
        """Marked bytes before each place."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        lower = (_ONE << (byte * _BYTE)) - _ONE
        return self._before[word] + np.bitwise_count(self._words[word] & lower)

    def place(self, ranks: np.ndarray) -> np.ndarray:
        """Place of the mark with each rank, from 0 on; any place for ranks beyond the last."""
        word = np.minimum(np.searchsorted(self._before, ranks, side="right"), len(self._words)) - 1
        found, left = self._words[word], ranks - self._before[word]
        for turn in range(7):
            found = np.where(left > turn, found & (found - _ONE), found)
        lowest = found & (~found + _ONE)
        return word * 8 + (np.bitwise_count(lowest - _ONE) >> 3)


def unit_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """Marks of the bytes that end a unit, and of those that begin a character."""
    padded = np.zeros(len(data) // 8 * 8 + 8, dtype=np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    # Sums of 7-bit values stay in their byte; their highest bit tells whether a value is large enough.
    high, low = _each(0x80), words & _each(0x7F)
    blank = ~((low ^ _each(0x20)) + _each(0x7F)) | ((low + _each(0x80 - 0x09)) & ~(low + _each(0x80 - 0x0E)))
    blank &= ~words & high
    following = (blank >> _BYTE) | (np.append(blank[1:], np.uint64(0)) << _LAST)
    last = np.zeros_like(padded)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = 0x80
    ends = (~blank & following & high) | last.view("<u8")
    begins = (~words | (words << _ONE)) & high
    begins[-1] &= (_ONE << np.uint64(8 * (len(data) % 8))) - _ONE
    return Marks(ends), Marks(begins)


def _joined(data: np.ndarray, form: str, cuts: list[int]) -> bytes:
    prefix, middle, suffix = (data[a:b].tobytes() for a, b in zip(cuts, cuts[1:]))
    if form == PREFIX_FIRST:
        return b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle])
    return b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output of each document.

    ``percent`` of the texts are rearranged, and ``suffix_first_percent`` of
    these begin with their suffix (``spm``), the others with their prefix
    (``psm``). All draws come from a hash of seed and doc_id, so a text of n
    units has the same two cuts in every run. Empty texts and those that hold
    one of the markers stay ``plain`` and have no lengths. Null counts as the
    empty text, and a null doc_id is drawn for as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.stack([batch[f"draw{i}"].to_numpy() for i in range(4)])
            held = pc.fill_null(pc.match_substring_regex(batch["text"], f"{PREFIX}|{SUFFIX}|{MIDDLE}"), False)
            held = held.to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch["text"]):
                own = slice(row, row + len(offsets) - 1)
                ends, begins = unit_marks(data, offsets)
                first = ends.count(offsets)
                count = np.diff(first)
                cuts = np.sort(draws[:2, own] % (count + 1), axis=0)
                # Cut k lies behind unit k - 1; cut 0 is the beginning of the text.
                places = [np.where(k > 0, ends.place(first[:-1] + np.maximum(k, 1) - 1) + 1, offsets[:-1]) for k in cuts]
                lengths = np.diff([begins.count(p) for p in (offsets[:-1], *places)], axis=0)
                plain = (count == 0) | held[own] | (draws[2, own] % 100 >= percent)
                forms = np.where(plain, PLAIN, np.where(draws[3, own] % 100 < suffix_first_percent, SUFFIX_FIRST, PREFIX_FIRST)).tolist()
                edges = np.stack([offsets[:-1], *places, offsets[1:]], axis=1).tolist()
                texts = [data[e[0] : e[3]].tobytes() if f == PLAIN else _joined(data, f, e) for f, e in zip(forms, edges)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, len(count)),
                        pa.array(count, pa.int64()),
                        pa.array(forms, pa.string()),
                        *[pa.array(x, pa.int64(), mask=plain) for x in lengths],
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    digest = F.sha2(key, 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select("doc_id", F.col("text").cast("string"), *draws)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(form: Column, output: Column) -> Column:
    """The text that :func:`fill_in_middle` gave this form and output."""
    before = lambda text, mark: F.substring_index(text, mark, 1)
    after = lambda text, mark: F.substring_index(text, mark, -1)
    moved = after(output, MIDDLE)
    psm = F.concat(after(before(output, SUFFIX), PREFIX), moved, before(after(output, SUFFIX), MIDDLE))
    spm = F.concat(before(after(output, PREFIX), MIDDLE), moved, after(before(output, PREFIX), SUFFIX))
    return F.when(form == PREFIX_FIRST, psm).when(form == SUFFIX_FIRST, spm).otherwise(output)
