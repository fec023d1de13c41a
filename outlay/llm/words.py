"""Words and word shingles of whole Arrow batches of texts, hashed with numpy.

Texts are handled as UTF-8 bytes. Both word rules used here treat every byte
above 0x7F as part of a word, so a rule over characters and the same rule
over bytes give the same words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ROWS = 512
_LONGEST = 4096

_RNG = np.random.default_rng(7)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_POWER = np.cumprod(np.full(_LONGEST, 0x9E3779B97F4A7C15, dtype=np.uint64))

# Bytes that belong to words when only white space separates them.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about SLICE_BYTES: first row, bytes, and each text's offsets in them.

    Null counts as the empty text. A longer text makes a slice of its own.
    """
    for row in range(0, len(column), _ROWS):
        part = pc.fill_null(column.slice(row, _ROWS).cast(pa.large_string()), "")
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        first = 0
        while first < len(part):
            last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
            last = min(max(last, first + 1), len(part))
            yield row + first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def hashed_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with A-Z as a-z, and the offsets of each text's words."""
    held = in_word[data]
    if not held.any():
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    begins = held.copy()
    begins[1:] &= ~held[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = held[edges]
    at = np.flatnonzero(held)
    first = np.flatnonzero(begins[at])
    length = np.diff(np.append(first, len(at)))
    inner = np.arange(len(at)) - np.repeat(first, length)
    hashes = np.add.reduceat(_BYTE[data[at]] * _POWER[np.minimum(inner, _LONGEST - 1)], first)
    starts = at[first]
    for i in np.flatnonzero(length > _LONGEST):
        word = data[starts[i] : starts[i] + length[i]].tobytes().lower()
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return mix(hashes + length.astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles, and their offsets.

    A text with fewer words has its whole sequence as the only shingle.
    """
    joined = np.zeros(len(words), dtype=np.uint64)
    for i in range(size):
        joined[: len(words) - i] = mix(joined[: len(words) - i] * np.uint64(3) + words[i:])
    sets = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= size:
            one = np.sort(joined[a : b - size + 1])
            sets.append(one[np.append(True, one[1:] != one[:-1])])
        elif b > a:
            whole = np.array([b - a], dtype=np.uint64)
            for i in range(a, b):
                whole = mix(whole * np.uint64(5) + words[i])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    ends = np.cumsum([0, *map(len, sets)])
    return (np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)), ends
