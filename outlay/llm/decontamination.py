"""Finding benchmark passages inside documents by winnowed fingerprints.

From every run of consecutive k-gram hashes only the smallest is kept, on
both sides, so two texts that share a span as long as a window always share
a fingerprint. Documents that share one are then compared window by window.
All of it is DataFrame work; the benchmark side is stored first, so Spark
knows its size and decides itself whether to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from outlay.llm.scratch import Scratch
from outlay.llm.text_keys import ascii_words, bound, document_key, positions

GRAM_WORDS = 5


def _grams(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, by start; none in a shorter text."""
    return F.transform(
        positions(F.size(words) - (size - 1)), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])
    )


def _fingerprints(words: Column, span: int) -> Column:
    """Hashes such that texts with ``span`` consecutive words in common share at least one."""
    gram = min(GRAM_WORDS, span)
    width = span - gram + 1
    smallest = lambda hashes: F.transform(
        positions(F.size(hashes) - (width - 1), first=1), lambda i: F.array_min(F.slice(hashes, i, width))
    )
    return F.array_distinct(bound(_grams(words, gram), smallest))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """One row per row of ``docs``: key, doc_id, n_words, n_hit, items.

    ``n_hit`` counts the document's words that lie in a run of
    ``window_words`` words also found in an item; an item with fewer words is
    one window of its own length. ``items`` lists the item_ids with such a
    run, sorted as text. Null and empty texts have no words. Repeated rows
    get equal results; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), ascii_words(F.col("text")).alias("words"))
    items = items.where("size(words) > 0").withColumn("span", F.least(F.size("words"), F.lit(window_words)))
    # One row for each window length in use: at most ``window_words`` of them.
    spans = sorted(row.span for row in items.select("span").distinct().collect()) or [window_words]

    def by_span(build):
        cases = None
        for span in spans:
            at = F.col("span") == span
            cases = F.when(at, build(F.col("words"), span)) if cases is None else cases.when(at, build(F.col("words"), span))
        return cases

    windows = scratch.store(
        items.select("item_id", "span", F.explode(F.array_distinct(by_span(_grams))).alias("window")).distinct()
    )
    marks = scratch.store(items.select(F.explode(by_span(_fingerprints)).alias("mark")).distinct().withColumn("known", F.lit(True)))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keyed = texts.select(document_key().alias("key"), ascii_words(F.col("text")).alias("words"))
    prints = F.array_distinct(F.concat(*[_fingerprints(F.col("words"), span) for span in spans]))
    # Each document also has one row without a mark, which carries its size.
    marked = keyed.select("key", F.size("words").cast("long").alias("n_words"), prints.alias("marks")).select(
        "key", "n_words", F.explode(F.concat(F.array(F.lit(None).cast("long")), "marks")).alias("mark")
    )
    seen = scratch.store(
        marked.join(marks, "mark", "left")
        .groupBy("key")
        .agg(
            F.max("n_words").alias("n_words"),
            F.count_if(F.col("mark").isNull()).alias("copies"),
            F.coalesce(F.bool_or("known"), F.lit(False)).alias("suspect"),
        )
    )

    suspects = texts.withColumn("key", document_key()).join(seen.where("suspect").select("key"), "key", "left_semi")
    suspects = suspects.dropDuplicates(["key"]).select("key", ascii_words(F.col("text")).alias("words"))
    places = suspects.select(
        "key", F.explode(F.array(*[F.struct(F.lit(span).alias("span"), _grams(F.col("words"), span).alias("grams")) for span in spans])).alias("of")
    ).select("key", "of.span", F.posexplode("of.grams").alias("start", "window"))
    known = windows.select("span", "window").distinct()
    hits = scratch.store(places.join(known, ["span", "window"]))

    # Windows sorted by start; each adds the words beyond those already covered.
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("span")).alias("stop")))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda so_far, w: F.struct(
            (so_far.n + F.greatest(F.lit(0), w.stop - F.greatest(w.start, so_far.reach))).alias("n"),
            F.greatest(so_far.reach, w.stop).alias("reach"),
        ),
        lambda so_far: so_far.n.cast("long"),
    )
    n_hit = hits.groupBy("key").agg(covered.alias("n_hit"))
    listed = hits.select("key", "span", "window").distinct().join(windows, ["span", "window"])
    listed = listed.groupBy("key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return (
        seen.join(n_hit, "key", "left")
        .join(listed, "key", "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(
            "key",
            F.col("key.id").alias("doc_id"),
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a run of words of the benchmark."""
    leaking = benchmark_hits(docs, benchmark, window_words).where("n_hit > 0").select("key").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), document_key().alias("key"))
    return rows.join(leaking, "key", "left_anti").select("row.*")
