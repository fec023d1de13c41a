"""Packing tokenized documents into sequences of a fixed length.

A grouping genetic algorithm works on whole bins: a crossover takes the best
filled bins of one parent into the other, removes the bins there that hold
the same documents, and puts the displaced documents where they fit best.
Documents are dealt to islands of bounded size, each evolved in a task of its
own. After every epoch the well-filled bins, the elite, stay as they are, and
the documents of all others migrate to fewer islands. When most documents would
migrate, more epochs would not fill their bins either, so from then on only the
emptiest bin of each island is emptied. The last island keeps all its bins.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from outlay.llm.scratch import Scratch

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
ISLAND = 2048
# Bins that an epoch keeps.
ELITE, ALL_BUT_EMPTIEST, ALL = range(3)
POPULATION, GENERATIONS = 4, 12

# Ids of parts of words that a task keeps, about 200 bytes each. They go with the task, as
# its Python worker stays and would hold them while later steps need the memory.
_STEMS = 900_000
_ENDINGS = ".,;:!?%#*&$"
# Lower-case letters of most Western European words, each a single code point that normalizing keeps.
_LETTERS = "a-zß-öø-ÿ"
_PLAIN = re.compile(f"[{_LETTERS}]+")


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    """The tokenizer and how its model spells letters, once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    letters = filter(_PLAIN.fullmatch, map(chr, range(256)))
    spelt = {ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0] for letter in letters}
    return tokenizer, spelt


def _parts(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words without the marks that follow their last letter, and those marks.

    The tokenizer splits between a letter and a mark with no letter after it,
    and lower-cases. Only endings after a letter are cut off, and not after the
    one letter that gets a separate dot in lower case.
    """
    bare = pc.ascii_rtrim(words, characters=_ENDINGS)
    cut = pc.match_substring_regex(bare, r"[^\P{L}İ]$")
    stems = pc.if_else(cut, bare, words)
    stems = pc.if_else(pc.match_substring_regex(stems, f"^[A-ZÀ-ÖØ-Þ{_LETTERS}]+$"), pc.utf8_lower(stems), stems)
    return stems, pc.if_else(cut, pc.replace_substring_regex(words, r"(?s)^.*\p{L}", ""), "")


def _part_ids(parts: list[str], path: str, known: dict[str, bytes]) -> list[bytes]:
    tokenizer, spelt = _tokenizer(path)
    if len(known) > _STEMS:
        known.clear()
    new = [part for part in parts if part not in known]
    # Plain letters are one pre-token, which the model takes directly.
    for part in filter(_PLAIN.fullmatch, new):
        ids = [token.id for token in tokenizer.model.tokenize(part if part.isascii() else part.translate(spelt))]
        known[part] = pack(f"<{len(ids)}I", *ids)
    new = [part for part in new if part not in known]
    for part, encoded in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
        known[part] = pack(f"<{len(encoded.ids)}I", *encoded.ids)
    return [known[part] for part in parts]


def token_bytes(texts: pa.Array, path: str, known: dict[str, bytes] | None = None) -> list[bytes]:
    """The texts' ids as little-endian unsigned 32-bit integers.

    ``known`` holds the ids of parts of words met so far and gets the new ones.

    The tokenizer must lower-case, drop white space and never join what white
    space separates or letters with marks after them, so that each part of a
    word is encoded once.
    """
    split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
    words = split.flatten().dictionary_encode()
    stems, endings = _parts(words.dictionary)
    parts = pa.concat_arrays([stems, endings]).dictionary_encode()
    found = _part_ids(parts.dictionary.to_pylist(), path, {} if known is None else known)
    ids = pa.array(found, pa.large_binary()).take(parts.indices)
    both = pc.binary_join_element_wise(ids[: len(stems)], ids[len(stems) :], pa.scalar(b"", pa.large_binary()))
    # The ids of all words in their order; a text's lie between those of its first and last word.
    every = both.take(words.indices)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(every).to_numpy(zero_copy_only=False), dtype=np.int64)])
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    bounds = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
    data = every.buffers()[2] or pa.py_buffer(b"")
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(split), [None, pa.py_buffer(bounds), data]).to_pylist()


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 of each document's ids with END_OF_TEXT after them.

    Only documents longer than ``limit`` are cut, every ``limit`` ids. The
    path must be readable on all executors. Null counts as the empty text.
    """
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.slice(first, 1024)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), token_bytes(part["text"], tokenizer_path, known)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                        own = ids[at : at + 4 * limit]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                columns = list(zip(*rows))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


Bins = list[list[int]]


def _placed(bins: Bins, items: list[int], lengths: list[int], limit: int) -> Bins:
    """Add ``items``, longest first, each to the bin it fills best."""
    room = sorted((limit - sum(lengths[i] for i in own), k) for k, own in enumerate(bins))
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        at = bisect_left(room, (lengths[item], -1))
        if at == len(room):
            left, k = limit, len(bins)
            bins.append([])
        else:
            left, k = room.pop(at)
        bins[k].append(item)
        insort(room, (left - lengths[item], k))
    return bins


def evolved_bins(lengths: list[int], limit: int, seed: int) -> Bins:
    """Items grouped into as few bins of ``limit`` as the search finds."""
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // limit)
    fullness = lambda bins: sum((sum(lengths[i] for i in own) / limit) ** 2 for own in bins) / max(len(bins), 1)
    best = _placed([], list(range(len(lengths))), lengths, limit)
    if len(best) <= least:
        return best
    population = [best]
    for _ in range(POPULATION - 1):
        some = rng.permutation(len(lengths)).tolist()
        half = len(some) // 2
        population.append(_placed(_placed([], some[:half], lengths, limit), some[half:], lengths, limit))
    for _ in range(GENERATIONS):
        population.sort(key=lambda bins: (len(bins), -fullness(bins)))
        if len(population[0]) <= least:
            break
        mother, father = population[0], population[int(rng.integers(1, len(population)))]
        full = sorted(father, key=lambda own: -sum(lengths[i] for i in own))
        injected = full[: max(1, int(len(full) * rng.uniform(0.1, 0.6)))]
        taken = {i for own in injected for i in own}
        kept = [list(own) for own in mother if taken.isdisjoint(own)]
        displaced = [i for own in mother if not taken.isdisjoint(own) for i in own if i not in taken]
        population[-1] = _placed(kept + [list(own) for own in injected], displaced, lengths, limit)
    return min(population, key=lambda bins: (len(bins), -fullness(bins)))


def _island(limit: int, keep: int, epoch: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = table["length"].to_pylist()
        island = table["island"][0].as_py()
        bins = evolved_bins(lengths, limit, seed=island)
        sequence = np.full(len(lengths), -1)
        offset = np.zeros(len(lengths), dtype=np.int64)
        filled = [sum(lengths[i] for i in own) for own in bins]
        emptiest = filled.index(min(filled))
        for k, own in enumerate(bins):
            at = 0
            # The elite: bins with less than a hundredth left over.
            if keep == ALL or (keep == ALL_BUT_EMPTIEST and k != emptiest) or 100 * filled[k] > 99 * limit:
                for i in own:
                    sequence[i], offset[i] = k, at
                    at += lengths[i]
        number = np.where(sequence < 0, 0, -((((epoch << 38) | island) << 13 | sequence) + 1))
        return table.drop_columns(["island"]).append_column("sequence_id", pa.array(number, pa.int64())).append_column("offset", pa.array(offset))

    return run


def packed_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, island: int = ISLAND) -> DataFrame:
    """``pieces`` with sequence_id and offset: no sequence is longer than ``limit`` and none has a gap.

    ``pieces`` holds doc_id, piece, start, length (1 to ``limit``) and ids_crc32.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    pieces = scratch.store(pieces)
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long"
    done = pieces.where(F.col("length") == limit).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    left, epoch = pieces.where(F.col("length") < limit), 0
    count, keep = left.count(), ELITE
    while True:
        islands = max(1, -(-count // island))
        if islands == 1:
            keep = ALL
        spread = F.xxhash64(F.monotonically_increasing_id(), F.lit(epoch))
        dealt = left.withColumn("island", F.pmod(spread, F.lit(islands)))
        settled = scratch.store(
            dealt.groupBy("island").applyInArrow(_island(limit, keep, epoch), f"{fields}, sequence_id long, offset long")
        )
        done = done.union(settled.where("sequence_id < 0"))
        if keep == ALL:
            return done
        left, epoch = settled.where("sequence_id = 0").select(pieces.columns), epoch + 1
        before, count = count, left.count()
        # A quarter of the pieces at least must settle in each epoch, so there are few.
        keep += 4 * count > 3 * before
