"""Cashback experiment: arms, policy, cashback and the per-arm metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay import schemas
from outlay.functions.hashing import unit_draw
from outlay.functions.money import mean_money

ARM_SALT = "arm"
ARM_KEYS = ["category", "experiment_group"]
# Money is summed exactly in cents before rounding.
CENTS = "decimal(38,2)"


def assign_arm(df: DataFrame, share_a: float = 0.5, salt: str = ARM_SALT) -> DataFrame:
    """Add ``experiment_group``: 'A' when the keyed draw of transaction_id is below share_a.

    The draw is (h + 0.5) / 2^32 with h the first 8 hex digits of
    MD5('arm:' || transaction_id), so an arm depends on the id alone:
    repeated deliveries share it and reruns or repartitioning never move it.
    """
    u = unit_draw(salt, F.col("transaction_id"))
    return df.withColumn(
        "experiment_group", F.when(u < F.lit(share_a), F.lit("A")).otherwise(F.lit("B"))
    )


def join_policy(txns: DataFrame, policy: DataFrame) -> DataFrame:
    """Left join of each transaction to the policy rows of its category and arm.

    Matching is exact text; validity dates are not applied. A transaction
    without a policy keeps one row with null policy columns, and k matching
    policy rows give k rows. Spark broadcasts the policy if its stored size
    allows it.
    """
    lookup = policy.select(*ARM_KEYS, *schemas.POLICY_COLUMNS)
    return txns.join(lookup, ARM_KEYS, "left")


def cashback_amount(df: DataFrame) -> DataFrame:
    """Add ``cashback_amount = amount * cashback_rate``, unrounded; null without a policy."""
    return df.withColumn("cashback_amount", F.col("amount") * F.col("cashback_rate"))


def enrich_silver(bronze: DataFrame, policy: DataFrame, share_a: float = 0.5) -> DataFrame:
    """Bronze rows with their arm, policy and cashback, in the silver column order."""
    joined = cashback_amount(join_policy(assign_arm(bronze, share_a), policy))
    return joined.select(*schemas.SILVER_COLUMNS)


def experiment_metrics(silver: DataFrame) -> DataFrame:
    """Gold metrics per category, arm and experiment name (nulls are their own groups).

    Spend is summed exactly in cents, cashback in double precision; every
    figure is rounded to cents, half away from zero. Partial aggregation runs
    before the shuffle, so the hot categories cost one combined row per task.
    """
    cents = F.col("amount").cast(CENTS)
    return (
        silver.groupBy("category", "experiment_group", "experiment_name")
        .agg(
            F.count("transaction_id").alias("transactions"),
            F.round(F.sum(cents), 2).cast("double").alias("total_spend"),
            mean_money("amount").alias("avg_spend"),
            F.round(F.sum("cashback_amount"), 2).alias("total_cashback"),
            F.round(F.avg("cashback_amount"), 2).alias("avg_cashback"),
        )
        .select(*[f.name for f in schemas.GOLD.fields])
    )


def filter_in_experiment(gold: DataFrame) -> DataFrame:
    """Gold rows that belong to a named experiment."""
    return gold.where(F.col("experiment_name").isNotNull())


def cashback_summary(gold: DataFrame) -> DataFrame:
    """Per category and arm of running experiments: counts, sums and effective rate.

    The totals add up already-rounded gold values; the effective rate is a
    fraction rounded to 4 places and null when spend is 0 or null.
    """
    totals = (
        filter_in_experiment(gold)
        .groupBy(*ARM_KEYS)
        .agg(
            F.sum("transactions").cast("bigint").alias("count_transactions"),
            F.sum("total_cashback").alias("total_cashback"),
            F.sum("total_spend").alias("total_spend"),
        )
    )
    return totals.withColumn(
        "effective_cashback_pct",
        F.round(F.try_divide(F.col("total_cashback"), F.col("total_spend")), 4),
    ).orderBy(*ARM_KEYS)


def arm_spend_by_category(gold: DataFrame, group: str = "A") -> DataFrame:
    """One arm's total spend per category, one row per gold row, not re-aggregated."""
    return gold.where(F.col("experiment_group") == F.lit(group)).select(
        "category", "total_spend"
    )
