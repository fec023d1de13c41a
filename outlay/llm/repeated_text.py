"""Removing every byte covered by a long string that also starts somewhere else.

Sorting the suffixes at all bytes of a corpus is out of reach, and not needed:
every window of the given length has an anchor, the position of its smallest
hashed gram, which depends on nothing but the window's content. Equal windows
have equal anchors at equal offsets, so only suffixes at anchors whose gram
occurs twice are sorted: the text from the anchor on, and the text before it
read backwards. Two windows around anchors are equal when both halves lie in
one interval of common prefixes, which the two suffix arrays tell exactly.

Anchors with equal surroundings are repeated as a whole, so one of them stands
for all before anything is sorted. A gram that still has too many anchors for
one task is split by the offsets that its windows can have: all windows of one
half of the offsets share more text than the gram, and only anchors that agree
on that text can share one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from outlay.llm.scratch import Scratch
from outlay.llm.suffix_sort import sorted_with_prefixes
from outlay.llm.words import mix, text_slices

WINDOW = 400
_DOUBLINGS = 6
GRAM = 1 << _DOUBLINGS

# Anchors sorted in one task. Groups with more of them are split.
BUCKET = 10_000

_BYTES = np.random.default_rng(23).integers(1, 2**63, 256, dtype=np.uint64)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the GRAM bytes from every position on."""
    hashes = _BYTES[data]
    for level in range(_DOUBLINGS):
        half = 1 << level
        hashes = hashes[:-half] * np.uint64(2 * level + 0x9E3779B97F4A7C15) + hashes[half:]
    return mix(hashes)


def anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the smallest gram of every window inside one text, and those grams' hashes."""
    none = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    if len(data) < window:
        return none
    hashes = _gram_hashes(data)
    # Half of the bits tell grams apart. Equal ones count by position, so the leftmost wins in every copy of a window.
    half = np.uint64(32)
    ranked = (hashes >> half << half) | np.arange(len(hashes), dtype=np.uint64)
    width = window - GRAM + 1
    padded = np.concatenate([ranked, np.full(-len(ranked) % width, np.uint64(2**64 - 1))]).reshape(-1, width)
    until = np.minimum.accumulate(padded, axis=1).ravel()
    since = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - window + 1
    least = np.minimum(since[:count], until[width - 1 : width - 1 + count])
    inside = np.zeros(count + 1, dtype=np.int8)
    long = np.flatnonzero(np.diff(offsets) >= window)
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - window + 1, -1)
    least = least[np.cumsum(inside[:-1]) > 0]
    at = (least & np.uint64(2**32 - 1)).astype(np.int64)
    at = at[np.append(True, at[1:] != at[:-1])] if len(at) else at
    return at, hashes[at]


def _anchored(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                at, grams = anchors(data, offsets, window)
                doc = np.searchsorted(offsets, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch["digest"].take(pa.array(first + doc)), pa.array(at - offsets[doc]), pa.array(grams.view(np.int64))],
                    ["digest", "at", "gram"],
                )

    return run


def _contexts(window: int):
    """The text around each anchor that windows with its gram can reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text, places in zip(batch["digest"], batch["text"], batch["places"]):
                data, places = text.as_buffer().to_pybytes(), places.as_py()
                for at in (places[i : i + 4096] for i in range(0, len(places), 4096)):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([digest.as_py()] * len(at), pa.binary()), pa.array(at, pa.int64()),
                            pa.array([data[max(0, a - window + GRAM) : a] for a in at], pa.binary()),
                            pa.array([data[a : a + window] for a in at], pa.binary()),
                        ],
                        ["digest", "at", "before", "after"],
                    )

    return run


def _keyed(rows: DataFrame, window: int) -> DataFrame:
    """Anchors that have a window at an offset from ``low`` to ``high``, with two hashes.

    ``key`` is that of the text which all these windows share, ``same`` that of
    all text they can reach.
    """
    return rows.where(F.length("before") + F.length("after") >= window).withColumns(
        {
            "key": F.expr(f"xxhash64(low, substring(before, -low, low), substring(after, 1, {window} - high))"),
            "same": F.unhex(F.md5(F.concat(F.length("before").cast("string").cast("binary"), F.lit(b":"), "before", "after"))),
        }
    )


def _halved(rows: DataFrame, window: int) -> DataFrame:
    """Each anchor once for either half of its offsets, with the text that windows there can reach."""
    middle = "(low + high) div 2"
    lower = rows.selectExpr(
        "row", "low", f"int({middle}) AS high", f"substring(before, -int({middle}), int({middle})) AS before", "after"
    )
    upper = rows.selectExpr(
        "row", f"int({middle}) + 1 AS low", "high", "before", f"substring(after, 1, {window} - int({middle}) - 1) AS after"
    )
    return _keyed(lower.union(upper), window)


def repeated_reach(before: list[bytes], after: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor the least and the largest offset in a window that two anchors share, or -1."""
    n = len(before)
    least, most = np.full(n, -1), np.full(n, -1)
    backward, forward = np.array(list(map(len, before))), np.array(list(map(len, after)))
    ranks = []
    for strings in ([s[::-1] for s in before], after):
        order, prefixes = sorted_with_prefixes(strings)
        ranks.append((order, prefixes))
    (left_order, left), (right_order, right) = ranks
    left_class, right_class = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    for offset in range(window - GRAM + 1):
        # Rows with equal numbers agree on all bytes of that half of the window.
        left_class[left_order] = np.cumsum(left < offset)
        right_class[right_order] = np.cumsum(right < window - offset)
        rows = np.flatnonzero((backward >= offset) & (forward >= window - offset))
        both = left_class[rows] * (n + 1) + right_class[rows]
        order = np.argsort(both)
        same = both[order[1:]] == both[order[:-1]]
        shared = rows[order[np.append(same, False) | np.append(False, same)]] if len(rows) else rows
        most[shared] = offset
        least[shared[least[shared] < 0]] = offset
    return least, most


def _compared(window: int):
    def run(table: pa.Table) -> pa.Table:
        _, group, held = np.unique(table["key"].to_numpy(), return_inverse=True, return_counts=True)
        table = table.filter(pa.array(held[group] > 1))
        least, most = repeated_reach(table["before"].to_pylist(), table["after"].to_pylist(), window)
        found = most >= 0
        return pa.table(
            {"row": table["row"].filter(pa.array(found)), "start": pa.array(-most[found]), "stop": pa.array(window - least[found])}
        )

    return run


def _repeated_around(anchored: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """row, start, stop: the repeated text around anchors, counted from the anchor.

    ``anchored`` is a stored table of _keyed rows.
    """
    level, spans, small = anchored, [], []
    while True:
        alike = scratch.store(
            level.groupBy("same", "key", "low", "high", "before", "after").agg(F.min("row").alias("row"), F.count("*").alias("held"))
        )
        spans.append(
            level.join(alike.where("held > 1").select("same"), "same", "left_semi").select(
                "row", (-F.length("before")).cast("long").alias("start"), F.length("after").cast("long").alias("stop")
            )
        )
        large = scratch.store(alike.groupBy("key").count().where(F.col("count") > BUCKET).select("key"))
        if large.isEmpty():
            small.append(alike)
            break
        small.append(alike.join(large, "key", "left_anti"))
        level = scratch.store(_halved(alike.join(large, "key", "left_semi"), window))
    few = reduce(DataFrame.union, [rows.select("row", "key", "before", "after") for rows in small])
    buckets = max(1, -(-few.count() // BUCKET))
    compared = (
        few.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
        .groupBy("bucket")
        .applyInArrow(_compared(window), "row long, start long, stop long")
    )
    return reduce(DataFrame.union, spans, compared)


def _merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Maximal runs of spans that are sorted by their start."""
    runs: list[dict[str, int]] = []
    for span in spans:
        if runs and span["start"] <= runs[-1]["stop"]:
            runs[-1]["stop"] = max(runs[-1]["stop"], span["stop"])
        else:
            runs.append(span)
    return runs


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)):
        kept, removed = [], []
        for text, spans in zip(part["text"], part["spans"]):
            data, last, parts = text.as_buffer(), 0, []
            removed.append(_merged(spans.as_py()))
            for span in removed[-1]:
                parts.append(data[last : span["start"]])
                last = span["stop"]
            kept.append(b"".join([*parts, data[last:]]))
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], part["n_bytes"], pa.array(removed, part["spans"].type), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"],
        )


SPANS = "array<struct<start: long, stop: long>>"


def without_repeated_text(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, spans, kept.

    A byte of the UTF-8 text is removed if a string of ``window`` bytes that
    covers it also starts anywhere else, in another row or the same one.
    ``spans`` are the maximal removed runs, ``kept`` the other bytes in order.
    Null counts as the empty text, and repeated rows as copies of each other.
    Other columns are ignored. ``window`` must be above GRAM.
    """
    scratch = Scratch(docs.sparkSession, "repeated-text")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    long = texts.where(F.octet_length("text") >= window)
    copies = scratch.store(
        long.groupBy("digest").agg(F.count("*").alias("rows"), F.min("doc_id").alias("first_id"), F.first(F.octet_length("text")).alias("n"))
    )
    # Copies of a text hold the same places, which count once.
    found = scratch.store(long.select("digest", "text").mapInArrow(_anchored(window), "digest binary, at long, gram long").distinct())
    grams = scratch.store(found.groupBy("gram").count().where("count > 1").select("gram"))
    repeated = found.join(grams, "gram").groupBy("digest").agg(F.collect_list("at").alias("places"))
    # Copies of a text have the same anchors, so one row stands for them.
    wanted = repeated.join(copies.select("digest", "first_id"), "digest")
    inputs = long.join(wanted, (long.digest == wanted.digest) & long.doc_id.eqNullSafe(wanted.first_id)).select(
        long.digest, "text", "places"
    )
    anchored = inputs.mapInArrow(_contexts(window), "digest binary, at long, before binary, after binary").select(
        "*", F.monotonically_increasing_id().alias("row"), F.lit(0).alias("low"), F.lit(window - GRAM).alias("high")
    )
    around = scratch.store(_keyed(anchored, window))
    scratch.drop(found, grams)

    spans = _repeated_around(around, window, scratch).join(around.select("row", "digest", "at"), "row")
    spans = spans.select("digest", F.col("at") + F.col("start"), F.col("at") + F.col("stop")).union(
        copies.where("rows > 1").select("digest", F.lit(0).cast("long"), F.col("n").cast("long"))
    ).toDF("digest", "start", "stop")
    removed = scratch.store(spans.groupBy("digest").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans")))
    scratch.drop_all_but(removed)
    rows = texts.join(removed, "digest", "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.coalesce("spans", F.expr(f"cast(array() as {SPANS})")).alias("spans"), "text"
    )
    result = rows.mapInArrow(_kept, f"doc_id long, n_bytes long, spans {SPANS}, kept binary")
    return result.withColumn("n_removed", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start))
