"""Exact-size, reproducible random samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.sources.workspace import shared_root

AUDIT_SALT = "audit"
# Leading hash bits that split the rows into buckets for the size count.
BUCKET_BITS = 20


def audit_sample(
    df: DataFrame, fraction: float = 0.03, salt: str = AUDIT_SALT, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Exactly round(fraction * N) rows (halves to even), drawn without replacement.

    Each row gets a 64-bit hash of the salt and all of its values, so the
    draw is the same on every rerun and partitioning and is independent of
    the experiment arm (which hashes the id under another salt). The rows
    with the k smallest hashes form the sample: rows are counted per hash
    bucket, a running sum over the bucket counts finds the bucket holding
    the k-th row, every row below that bucket is kept, and only the rows
    of that one bucket are ranked (see ``_first_rows``). Identical rows
    share a hash and are interchangeable, so the kept multiset is fixed.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction {fraction} is outside [0, 1]")
    columns = df.columns
    hashed = df.withColumn("_h", F.xxhash64(F.lit(salt), *[F.col(c) for c in columns])).withColumn(
        "_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits)
    )
    counts = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = counts.withColumn("_through", F.sum("_rows").over(running)).withColumn(
        "_total", F.sum("_rows").over(Window.partitionBy())
    )
    cut = (
        cumulative.withColumn("_k", F.bround(F.col("_total") * F.lit(float(fraction)), 0).cast("bigint"))
        .where(F.col("_through") >= F.col("_k"))
        .orderBy("_bucket")
        .select("_bucket", "_k", (F.col("_k") - (F.col("_through") - F.col("_rows"))).alias("_need"))
        .limit(1)
        .collect()
    )
    if not cut or cut[0]["_k"] == 0:
        return df.limit(0)
    boundary, need = cut[0]["_bucket"], cut[0]["_need"]
    below = hashed.where(F.col("_bucket") < F.lit(boundary)).select(*columns)
    edge = hashed.where(F.col("_bucket") == F.lit(boundary)).select(*columns, "_h")
    return below.unionByName(_first_rows(edge, columns, need))


def _first_rows(edge: DataFrame, columns: list[str], need: int) -> DataFrame:
    """The ``need`` first rows of ``edge`` in (hash, row values) order.

    The bucket normally holds a tiny share of the rows, but many copies of
    one row may share it. So no window ever sees the rows themselves in one
    task: each row is tagged with its partition and position and this
    placement is checkpointed; copies are counted per (row value,
    partition), a running sum over that small table gives how many copies
    come before each pair, and within a pair rows are numbered in a window
    keyed by the pair, which never holds more than one partition's rows.
    """
    shared_root(edge.sparkSession)
    placed = edge.select(
        F.struct(*columns).alias("_row"),
        "_h",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    ).checkpoint(eager=True)
    pair = ["_h", "_row", "_part"]
    earlier = Window.orderBy(
        "_h", *[F.col(f"_row.{c}").asc_nulls_first() for c in columns], "_part"
    ).rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        placed.groupBy(*pair)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .where(F.col("_before") < F.lit(need))
        .select(*pair, "_before")
    )
    within = Window.partitionBy(*pair).orderBy("_pos")
    return (
        placed.join(quotas, pair)
        .withColumn("_i", F.row_number().over(within))
        .where(F.col("_before") + F.col("_i") <= F.lit(need))
        .select("_row.*")
    )
