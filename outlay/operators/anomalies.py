"""Outlier detection on the ledger: merchant baselines, z-scores, flags and savings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay import schemas
from outlay.functions.dates import day_name, is_weekend
from outlay.functions.money import added_figures, cent_figures, mean_of_figures, std_of_figures
from outlay.sources.workspace import stored_lookup

DEFAULT_THRESHOLD = 3.0


def calendar_features(df: DataFrame) -> DataFrame:
    """Adds day_of_week ('Saturday'), is_weekend and month (1-12) of ``date``."""
    return (
        df.withColumn("day_of_week", day_name(F.col("date")))
        .withColumn("is_weekend", is_weekend(F.col("date")))
        .withColumn("month", F.month("date"))
    )


def merchant_stats(ledger: DataFrame) -> DataFrame:
    """Rows, mean and sample std of amount per merchant over the whole ledger.

    Merchants are compared exactly; a null merchant has no baseline. A hash
    aggregate with partial combining, so a merchant holding a large share of
    all rows costs one partial row per task rather than one hot task.
    """
    return (
        ledger.where(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("amount").alias("merchant_mean"),
            F.stddev_samp("amount").alias("merchant_std"),
        )
    )


def merchant_figures(ledger: DataFrame) -> DataFrame:
    """Per merchant, the number of rows and exact figures of amount that add up over loads."""
    named = {"rows": F.count(F.lit(1))} | cent_figures("amount")
    return ledger.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(*[c.alias(n) for n, c in named.items()])


def stats_of_figures(figures: DataFrame) -> DataFrame:
    """What ``merchant_stats`` returns for all rows that went into the figures, in any number of loads."""
    named = {"rows": F.sum("rows")} | added_figures()
    merged = figures.groupBy("merchant").agg(*[c.alias(n) for n, c in named.items()])
    return merged.select("merchant", "rows", mean_of_figures().alias("merchant_mean"), std_of_figures().alias("merchant_std"))


def with_merchant_stats(ledger: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Attach merchant_mean and merchant_std to every row (null for unknown merchants).

    The statistics are aggregated and joined back rather than computed with
    a window, which would shuffle every row to one task per merchant. They
    have one row per merchant and are stored before the join, so that Spark
    broadcasts them when they are small and leaves the ledger where it is.
    """
    if stats is None:
        stats = merchant_stats(ledger)
    baselines = stored_lookup(stats.select("merchant", "merchant_mean", "merchant_std"), "merchant_baselines")
    return ledger.join(baselines, "merchant", "left").select(*ledger.columns, "merchant_mean", "merchant_std")


def amount_z_score(df: DataFrame) -> DataFrame:
    """(amount - merchant_mean) / merchant_std; null when a term is null or std is 0."""
    return df.withColumn(
        "amount_z_score",
        F.try_divide(F.col("amount") - F.col("merchant_mean"), F.col("merchant_std")),
    )


def flag_violations(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """is_policy_violation: score strictly above the threshold; false for a null score."""
    return df.withColumn(
        "is_policy_violation",
        F.coalesce(F.col("amount_z_score") > F.lit(float(threshold)), F.lit(False)),
    )


def potential_savings(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Amount above the merchant's ceiling mean + threshold * std for violations, else 0."""
    ceiling = F.col("merchant_mean") + F.lit(float(threshold)) * F.col("merchant_std")
    return df.withColumn(
        "potential_savings",
        F.when(F.col("is_policy_violation"), F.col("amount") - ceiling).otherwise(F.lit(0.0)),
    )


def enrich_ledger(ledger: DataFrame, threshold: float = DEFAULT_THRESHOLD, stats: DataFrame | None = None) -> DataFrame:
    """Calendar features, merchant baseline, z-score, violation flag and savings per row.

    ``stats`` are the merchants' baselines, by default those of ``ledger`` itself.
    """
    scored = amount_z_score(with_merchant_stats(calendar_features(ledger), stats))
    enriched = potential_savings(flag_violations(scored, threshold), threshold)
    return enriched.select(*schemas.ENRICHED_COLUMNS)
