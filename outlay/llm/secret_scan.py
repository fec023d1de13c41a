"""Finding credentials in texts by patterns and by character Markov models.

Patterns find assignments to telling names, access keys and long hexadecimal
strings. Other long tokens are scored by two first-order Markov models of
their characters, one of random strings and one of ordinary identifiers, both
trained from labelled samples: the mean log-likelihood ratio per character
decides. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from outlay.llm.scratch import Scratch
from outlay.llm.text_keys import document_key

# Kinds in their order of report: pattern, group that holds the value, least length of it.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    ("assign", ASSIGNED, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = [kind for kind, *_ in PATTERNS] + [RANDOM]

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def _pieces(pattern: str, group: int) -> Column:
    """Of each match in turn: characters between it and the match before, its own, and its value."""
    return F.when(
        F.rlike("text", F.lit(pattern)),
        F.arrays_zip(
            F.transform(F.split("text", pattern), F.length).alias("gap"),
            F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.length).alias("length"),
            F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("value"),
        ),
    )


def _pairs(token: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: F.substring(token, i, F.lit(2)))


def pair_weights(samples: DataFrame) -> DataFrame:
    """pair, weight: log of how much likelier the second character is after the first in random strings.

    ``samples`` holds token and secret (boolean). Every pair of SYMBOLS has a
    row. A pair's share among those with its first character leans on how
    frequent the second one is at all, which decides where a model has seen
    little; without samples every weight is 0.
    """
    pairs = samples.where("length(token) > 1").groupBy("token", "secret").agg(F.count("*").alias("n"))
    pairs = pairs.select("secret", "n", F.explode(_pairs(F.col("token"))).alias("pair"))
    counted = pairs.groupBy("pair").agg(
        F.sum(F.when(F.col("secret"), F.col("n")).otherwise(0)).alias("random"),
        F.sum(F.when(F.col("secret"), 0).otherwise(F.col("n"))).alias("ordinary"),
    )
    symbols = F.explode(F.array(*map(F.lit, SYMBOLS)))
    every = samples.sparkSession.range(1).select(symbols.alias("a")).select("a", symbols.alias("b"))
    every = every.select("a", "b", F.concat("a", "b").alias("pair")).join(counted, "pair", "left").na.fill(0)
    after, before, size = Window.partitionBy("a"), Window.partitionBy("b"), len(SYMBOLS)

    def share(of: str) -> Column:
        frequent = (F.sum(of).over(before) + 1) / (F.sum(of).over(Window.partitionBy(F.lit(0))) + size)
        return (F.col(of) + size * frequent) / (F.sum(of).over(after) + size)

    return every.select("pair", F.log(share("random") / share("ordinary")).alias("weight"))


def secret_spans(docs: DataFrame, samples: DataFrame | None = None, least_score: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: doc_id, spans.

    ``spans`` lists struct(start, rank, stop, kind, score) by start and kind,
    in code points, ends excluded; kinds are ``KINDS`` in that order. Spans of
    a pattern never overlap each other and have no score. A token becomes a
    ``random`` span when its score reaches ``least_score`` and no pattern span
    touches it. Without ``samples`` (token, secret), the texts supply them: values
    that patterns found are secrets, and long tokens of letters outside them are
    ordinary. Null and empty texts have no spans; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keyed = texts.select("text", document_key().alias("key"))
    kinds = [F.struct(F.lit(i).alias("rank"), F.lit(least).alias("least"), _pieces(pattern, group).alias("pieces"))
             for i, (_, pattern, group, least) in enumerate([*PATTERNS, (RANDOM, TOKEN, 0, 20)])]
    before = Window.partitionBy("key", "rank").orderBy("place")
    found = keyed.select("key", F.explode(F.filter(F.array(*kinds), lambda k: k.pieces.isNotNull())).alias("of"))
    found = (
        found.select("key", "of.rank", "of.least", F.posexplode("of.pieces").alias("place", "piece"))
        # Rows that repeat id and text are one document; what follows the last match has no length.
        .where("piece.length is not null")
        .dropDuplicates(["key", "rank", "place"])
        .withColumn("stop", F.sum(F.col("piece.gap") + F.col("piece.length")).over(before))
        .where(F.length("piece.value") >= F.col("least"))
        .select("key", "rank", (F.col("stop") - F.col("piece.length")).alias("start"), "stop", F.col("piece.value").alias("token"))
    )
    found = scratch.store(found)
    rank = KINDS.index(RANDOM)

    # A token is free if no pattern span starts before its end and ends after its start.
    by_start = Window.partitionBy("key").orderBy("start", "rank")
    base_stop = F.max(F.when(F.col("rank") != rank, F.col("stop"))).over(by_start)
    next_base = F.min(F.when(F.col("rank") != rank, F.col("start"))).over(
        Window.partitionBy("key").orderBy(F.desc("start"), F.desc("rank"))
    )
    placed = found.withColumn("free", (F.coalesce(base_stop, F.lit(0)) <= F.col("start")) & (F.coalesce(next_base, F.col("stop")) >= F.col("stop")))
    tokens = scratch.store(placed.where((F.col("rank") == rank) & F.col("free")).drop("rank", "free"))
    if samples is None:
        samples = found.where(F.col("rank") != rank).select("token", F.lit(True).alias("secret")).union(
            tokens.where(~F.rlike("token", F.lit("[0-9]"))).select("token", F.lit(False))
        )
    # At most one row for each pair of symbols.
    weights = scratch.store(pair_weights(samples))
    distinct = tokens.select("token").distinct()
    scores = (
        distinct.select("token", F.explode(_pairs(F.col("token"))).alias("pair"))
        .join(weights, "pair")
        .groupBy("token")
        .agg((F.sum("weight") / F.first(F.length("token") - 1)).alias("score"))
        .where(F.col("score") >= least_score)
    )
    added = tokens.join(scores, "token").select("key", F.lit(rank).alias("rank"), "start", "stop", "score")
    spans = found.where(F.col("rank") != rank).select("key", "rank", "start", "stop", F.lit(None).cast("double").alias("score")).union(added)
    kind = F.get(F.array(*map(F.lit, KINDS)), F.col("rank"))
    listed = spans.groupBy(F.col("key").alias("found_key")).agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "stop", kind.alias("kind"), "score"))).alias("spans")
    )
    rows = texts.select("doc_id", document_key().alias("key"))
    return rows.join(listed, F.col("key") == F.col("found_key"), "left").select(
        "doc_id", F.coalesce("spans", F.expr("array()").cast(listed.schema["spans"].dataType)).alias("spans")
    )
