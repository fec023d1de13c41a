"""Deleting repeated runs of lines, keeping the first copy.

The lines of a document are a sequence over the alphabet of distinct lines.
Prefix doubling names the runs of 1, 2, 4, ... lines at every position: a
name of twice the length joins two names of the length before. Names are
hashes, so equal runs get equal names in all tasks. Two overlapping names
then identify a run of any length, and grouping by them brings all copies of a
run together; the first one stays.

Runs qualify from a number of words on. Every line of a maximal repeated run
lies in the shortest qualifying run that starts at some line of it, or in the
shortest one that ends at some line of it, so only those are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from outlay.llm.scratch import Scratch
from outlay.llm.text_keys import document_key

MIN_WORDS = 50


def _qualifying_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """key, start, stop, name of the shortest runs from and up to every line.

    ``lines`` (key, line, name, words) leaves out lines without words, so
    those runs have ``min_words`` lines at most.
    """
    document = Window.partitionBy("key")
    in_order = document.orderBy("line")
    lines = lines.withColumn("after", F.sum("words").over(in_order)).withColumn("before", F.col("after") - F.col("words"))
    # Lines that start before ``min_words`` words have passed.
    size = F.count("*").over(document.orderBy("before").rangeBetween(0, min_words - 1))
    lines = lines.withColumn("size", size.cast("int"))
    levels = min_words.bit_length()
    for level in range(1, levels):
        half = 1 << (level - 1)
        last = "name" if level == 1 else f"name{level - 1}"
        lines = lines.withColumn(f"name{level}", F.xxhash64(last, F.lead(last, half).over(in_order)))
    names = F.array("name", *[f"name{level}" for level in range(1, levels)])
    ahead = F.collect_list(F.struct("line", "after", "size", names.alias("names"))).over(in_order.rowsBetween(0, min_words))
    lines = lines.select("key", "before", "size", ahead.alias("ahead"))
    # Runs that end before the next line's shortest run does have their last start here.
    following = F.get("ahead", F.lit(1))
    follows = F.get("ahead", following["size"])["after"] - F.get("ahead", F.lit(0))["after"] >= min_words
    most = F.when(following.isNull(), F.lit(1)).when(follows, following["size"]).otherwise(following["size"] + 1)
    runs = lines.select("*", F.explode(F.sequence("size", F.greatest("size", most))).alias("lines"))
    level = F.length(F.bin("lines")) - 1
    last = F.get("ahead", F.col("lines") - 1)
    overlap = F.get("ahead", F.col("lines") - F.pow(F.lit(2), level).cast("int"))
    return runs.where(last["after"] - F.col("before") >= min_words).select(
        "key",
        F.get("ahead", F.lit(0))["line"].alias("start"),
        last["line"].alias("stop"),
        F.xxhash64("lines", F.get(F.get("ahead", F.lit(0))["names"], level), F.get(overlap["names"], level)).alias("name"),
    )


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """key and cuts: the stretches of lines (from 0, ends included) that repeat an earlier run.

    Documents are ordered by doc_id, then text. A run that overlaps its own
    first copy loses only the lines beyond it. Rows with equal doc_id and text
    count as one document.
    """
    scratch = Scratch(docs.sparkSession, "line-runs")
    lines = docs.select(document_key().alias("key"), F.posexplode(F.split("text", "\n")).alias("line", "of")).select(
        "key", "line", F.xxhash64("of").alias("name"), F.regexp_count("of", F.lit(r"\S+")).alias("words")
    )
    # Only hashes are shuffled; repeated rows then leave one line for each place.
    lines = lines.where("words > 0").repartition("key").dropDuplicates(["key", "line"])
    runs = scratch.store(_qualifying_runs(lines, min_words))
    first = runs.groupBy("name").agg(F.min(F.struct("key", "start", "stop")).alias("first"), F.count("*").alias("n"))
    later = runs.join(first.where("n > 1"), "name")
    same = F.col("key") == F.col("first.key")
    later = later.where(~same | (F.col("start") > F.col("first.start"))).select(
        "key", F.when(same, F.greatest("start", F.col("first.stop") + 1)).otherwise(F.col("start")).alias("start"), "stop"
    )
    before = Window.partitionBy("key").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    in_order = Window.partitionBy("key").orderBy("start", "stop")
    apart = F.when(F.col("start") <= F.max("stop").over(before) + 1, 0).otherwise(1)
    stretches = (
        later.where("start <= stop")
        .distinct()
        .withColumn("apart", apart)
        .withColumn("stretch", F.sum("apart").over(in_order))
        .groupBy("key", "stretch")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    cuts = stretches.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("cuts"))
    return scratch.store(cuts)


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``: row, text, n_lines, n_removed.

    ``row`` holds all columns of the document as they came, whatever their
    names. A run counts from ``min_words`` words on; lines are compared
    exactly. Null and empty texts stay as they are.
    """
    cuts = repeated_lines(docs, min_words).withColumnRenamed("key", "cut_key")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text"), document_key().alias("key"))
    lines = F.split("text", "\n")
    # The cuts grow with the documents, so both sides are sorted at any size.
    joined = rows.join(cuts.hint("merge"), F.col("key") == F.col("cut_key"), "left").withColumn("lines", F.when(F.col("cuts").isNotNull(), lines))
    # What stands before each cut, then what follows the last one.
    kept = F.flatten(
        F.transform(
            F.concat("cuts", F.array(F.struct(F.size("lines").alias("start"), F.size("lines").alias("stop")))),
            lambda cut, i: F.slice(
                F.col("lines"),
                F.coalesce(F.get("cuts", i - 1).stop, F.lit(-1)) + 2,
                cut.start - F.coalesce(F.get("cuts", i - 1).stop, F.lit(-1)) - 1,
            ),
        )
    )
    removed = F.aggregate("cuts", F.lit(0), lambda n, cut: n + cut.stop - cut.start + 1)
    return joined.select(
        "row",
        F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
    )
