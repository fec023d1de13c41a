"""Line numbers and running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.sources.workspace import shared_root


def with_running_total(
    rows: DataFrame, groups: list[str], order: list[str], value: str, number: str = "line_no", total: str = "running_total"
) -> DataFrame:
    """``rows`` with their number, from 1, and the sum of ``value`` so far within their group.

    ``value`` holds whole numbers, so sums are exact. ``order`` decides within
    a group; rows that tie follow each other in any order.

    A window over the groups would put each in one task. Here all rows are
    sorted into ranges of similar size, so a large group spans many of them.
    Rows are numbered and summed within their part of the group, and each
    part's start comes from the counts and sums of the parts before it, of
    which there are few. The placement is checkpointed, as both steps must
    see the same parts, also after a lost executor.
    """
    shared_root(rows.sparkSession)
    keys = ["_group", "_part"]
    # Where a row came from splits even a large block of equal rows.
    sort = [F.col(c).asc_nulls_first() for c in groups + order]
    placed = (
        rows.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*sort, "_tie")
        .select(
            *rows.columns,
            F.struct(*groups).alias("_group"),
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_place"),
        )
        .checkpoint()
    )
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
        .select(*keys, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_rows", "_sum")])
    )
    within = Window.partitionBy(*keys).orderBy("_place")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = placed.withColumns({number: F.row_number().over(within), total: F.coalesce(F.sum(value).over(so_far), F.lit(0))})
    return counted.join(starts, keys).select(
        *rows.columns,
        (F.col(number) + F.col("_rows")).cast("bigint").alias(number),
        (F.col(total) + F.col("_sum")).cast("bigint").alias(total),
    )
