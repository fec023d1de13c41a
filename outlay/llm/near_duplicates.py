"""Groups of documents that share most of their word shingles.

Each document's set of shingles gets a fast similarity sketch: rounds of
hashed bin placement, each round filling only bins still empty, then rounds
that place every element in one given bin, so that all coordinates fill.
Bands of the sketch pick candidates and the full sets confirm every link.

Documents with equal sets form one class, and only classes are compared.
Inside a bucket, members are compared with a few hubs first; classes that hubs
connect stay together, and only members of different groups are paired
after that, so a large group of near copies costs its size, not its square.
Groups that merely share a frequent passage drop out before that: a document
with too many shingles that only its own group has is similar to no other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from outlay.llm.components import connected_components
from outlay.llm.scratch import Scratch
from outlay.llm.text_keys import document_key
from outlay.llm.words import NOT_SPACE, hashed_words, mix, shingle_sets, text_slices

# A pair at similarity 0.8 shares no band with probability (1 - 0.8**8)**48,
# about 1.5e-4; at 0.85 it is 2.4e-7.
BANDS, BAND_ROWS = 48, 8
HUBS = 3

# Four bits of each coordinate estimate a pair's similarity; pairs so many
# standard deviations below the asked one aren't compared in full.
_NIBBLES = 16
DEVIATIONS = 4.0

_EMPTY = np.uint64(2**64 - 1)


def fast_sketches(elements: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """A row of ``bins`` coordinates for each non-empty set; equal shares of coordinates estimate similarity."""
    sets = len(offsets) - 1
    sketch = np.full(sets * bins, _EMPTY)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    for turn in range(bins):
        if not len(elements):
            break
        hashed = mix(elements ^ mix(np.array([turn + 1], dtype=np.uint64)))
        slot = owner * bins + ((hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        free = sketch[slot] == _EMPTY
        np.minimum.at(sketch, slot[free], np.uint64(turn << 32) | (hashed[free] & np.uint64(0xFFFFFFFF)))
        left = (sketch.reshape(sets, bins) == _EMPTY).any(axis=1)[owner]
        if not left.all():
            elements, owner = elements[left], owner[left]
    for bin_ in range(bins):
        if not len(elements):
            break
        slot = owner * bins + bin_
        free = sketch[slot] == _EMPTY
        hashed = mix(elements[free] ^ mix(np.array([bins + bin_ + 1], dtype=np.uint64)))
        np.minimum.at(sketch, slot[free], np.uint64(bins + bin_ << 32) | (hashed & np.uint64(0xFFFFFFFF)))
    return sketch.reshape(sets, bins)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(offsets.astype(np.int64), pa.array(values.view(np.int64))).cast(pa.list_(pa.int64()))


def _sketched(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                sets, ends = shingle_sets(*hashed_words(data, offsets, NOT_SPACE), shingle_words)
                sizes = np.diff(ends)
                full = np.flatnonzero(sizes)
                sketch = fast_sketches(sets, np.append(0, np.cumsum(sizes[full])), BANDS * BAND_ROWS)
                keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(full), axis=0)
                for i in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(3) + sketch[:, i::BAND_ROWS])
                shifts = np.arange(_NIBBLES, dtype=np.uint64) * np.uint64(4)
                traits = ((sketch & np.uint64(15)).reshape(len(full), -1, _NIBBLES) << shifts).sum(axis=2, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"].slice(first, len(sizes)),
                        pa.array([_digest(sets[a:b]) if b > a else None for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                        pa.array(sizes.astype(np.int64)),
                        _lists(keys.ravel(), np.append(0, np.cumsum((sizes > 0) * BANDS))),
                        _lists(traits.ravel(), np.append(0, np.cumsum((sizes > 0) * traits.shape[1]))),
                    ],
                    ["key", "node", "n_shingles", "bands", "traits"],
                )

    return run


def _with_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                sets, ends = shingle_sets(*hashed_words(data, offsets, NOT_SPACE), shingle_words)
                nodes = [_digest(sets[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), _lists(sets, ends)], ["node", "shingles"])

    return run


def _may_be_similar(percent: int) -> Column:
    """Whether the sketches behind traits_a and traits_b leave a similarity of ``percent`` possible."""
    bins, asked = BANDS * BAND_ROWS, percent / 100
    equal = asked + (1 - asked) / 16
    most = bins * (1 - equal) + DEVIATIONS * (bins * equal * (1 - equal)) ** 0.5

    def different(a: Column, b: Column) -> Column:
        x = a.bitwiseXOR(b)
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))

    return F.aggregate(F.zip_with("traits_a", "traits_b", different), F.lit(0), lambda n, x: n + x) <= most


def _distinct_pairs(met: DataFrame, percent: int) -> DataFrame:
    """Each pair once, without those whose sizes alone differ too much."""
    close = met.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return close.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` of their union in common."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    # Sizes alone rule out a pair whose smaller set is too small, before the second set is fetched.
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both))
        .select("a", "b")
    )


def _with_possible_partner(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` with own, the shingles of each node that only its group (root) has.

    Nodes with too many of them for a link beyond their group are left out.
    """
    nodes = members.select("node", "root").distinct()
    held = sets.join(nodes, "node").select("node", "root", F.explode("shingles").alias("shingle"))
    own = held.groupBy("shingle").agg(F.min("root").alias("one"), F.max("root").alias("other")).where("one = other")
    apart = held.join(own.select("shingle"), "shingle", "left_semi").groupBy("node").agg(F.count("*").alias("own"))
    known = members.join(apart, "node", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    return known.where(100 * F.col("own") <= (100 - percent) * F.col("n"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: key, doc_id, n_shingles, component_id, first.

    Words are runs of characters other than white space, with A-Z as a-z. Two
    documents are linked when their distinct shingles have at least
    ``percent`` per cent of their union in common; ``component_id`` is the
    smallest doc_id that links reach, and ``first`` is true for one ``key``
    (see ``document_key``) of each group. Null and empty texts have no shingles
    and stay alone. Repeated rows get equal results; rows that share a doc_id
    but not a text are separate documents. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("key", document_key())
    kind = texts.schema["key"].dataType.simpleString()
    sketched = scratch.store(
        texts.select("key", "text").mapInArrow(
            _sketched(shingle_words), f"key {kind}, node binary, n_shingles long, bands array<long>, traits array<long>"
        )
    )
    classes = (
        sketched.where("node is not null")
        .groupBy("node")
        .agg(F.min("key").alias("first_key"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    )
    members = scratch.store(classes.select("node", "first_key", "n", F.explode("bands").alias("bucket")))
    shared = members.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1").select("bucket")
    candidates = scratch.store(members.join(shared, "bucket"))
    scratch.drop(members)

    wanted = candidates.select(F.col("first_key").alias("key")).distinct()
    sets = scratch.store(
        texts.join(wanted, "key", "left_semi")
        .select("text")
        .mapInArrow(_with_sets(shingle_words), "node binary, shingles array<long>")
        .join(candidates.select("node").distinct(), "node", "left_semi")
    )

    # First, a few members of each bucket, the hubs, meet all others; small buckets have fewer.
    picked = [F.min(F.struct(F.xxhash64("node", F.lit(i)), "node", "n")) for i in range(HUBS)]
    hubs = candidates.groupBy("bucket").agg(F.array(*picked).alias("hubs"))
    hubs = hubs.select("bucket", F.explode(F.array_distinct(F.transform("hubs", lambda h: h.dropFields("col1")))).alias("hub"))
    met = candidates.join(hubs, "bucket").select(
        F.col("hub.node").alias("a"), F.col("node").alias("b"), F.col("hub.n").alias("n_a"), F.col("n").alias("n_b")
    )
    joined = connected_components(_links(_distinct_pairs(met.where("a != b"), percent), sets, percent), scratch)

    # Then everything outside a bucket's largest group meets all other groups.
    placed = candidates.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    counted = placed.groupBy("bucket", "root").agg(F.count("*").alias("held"))
    largest = counted.groupBy("bucket").agg(
        F.max(F.struct("held", "root")).alias("top"), F.count("*").alias("groups")
    ).where("groups > 1").select("bucket", F.col("top.root").alias("main"))
    mixed = _with_possible_partner(placed.join(largest, "bucket"), sets, percent)
    traits = sketched.join(mixed.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    mixed = mixed.join(traits.select("node", "traits", "bands"), "node")
    of = lambda side: [F.col(c).alias(f"{c}_{side}") for c in ("root", "n", "own", "traits", "bands")]
    outside = mixed.where("root != main").select("bucket", F.col("node").alias("a"), *of("a"))
    met = outside.join(mixed.select("bucket", F.col("node").alias("b"), *of("b")), "bucket").where("root_a != root_b")
    # Two groups can have no more in common than what either doesn't keep to itself.
    common = F.least(F.col("n_a") - F.col("own_a"), F.col("n_b") - F.col("own_b"))
    enough = 100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)
    # Two nodes can share many buckets, but meet in the first of them only.
    once = F.col("bucket") == F.array_min(F.array_intersect("bands_a", "bands_b"))
    links = _links(_distinct_pairs(met.where(enough & _may_be_similar(percent) & once), percent), sets, percent)
    # What the hubs joined already hangs on its roots, so only new links are left to settle.
    hung, joined = joined, connected_components(links.union(joined), scratch)
    scratch.drop(hung)
    scratch.drop(sets, candidates)

    rooted = sketched.join(joined, "node", "left").select("key", "n_shingles", F.coalesce("root", "node").alias("root"))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("key").alias("first_key"), F.min("key.id").alias("component_id"))
    return rooted.join(least, "root", "left").select(
        "key",
        F.col("key.id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component_id", "key.id").alias("component_id"),
        F.coalesce(F.col("key") == F.col("first_key"), F.lit(True)).alias("first"),
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, and each repeated row once."""
    first = near_duplicate_groups(docs, shingle_words, percent).where("first").select("key")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), document_key().alias("key"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
