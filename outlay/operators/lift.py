"""How much the arms of an experiment differ in spend, and how sure that is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two-sided 95% of the normal distribution.
Z_95 = 1.959964


def spend_lift(silver: DataFrame) -> DataFrame:
    """Per category, arm B's mean spend against arm A's, its standard error and the extra cashback per transaction.

    Only rows with a cashback rate count. Charges of one company are related,
    so the error comes from how companies differ, not single charges: rows are
    summed per category, company and arm, and all else works on those sums.
    Without rows in one arm there is no lift, and with one company no error.
    """
    arm = lambda name, value: F.when(F.col("experiment_group") == name, F.col(value))
    figures = {}
    for name in "AB":
        figures[f"n_{name}"] = F.count(arm(name, "amount"))
        figures[f"spend_{name}"] = F.coalesce(F.sum(arm(name, "amount").cast("decimal(28,2)")).cast("double"), F.lit(0.0))
        figures[f"cashback_{name}"] = F.sum(arm(name, "cashback_amount"))
    companies = (
        silver.where("cashback_rate IS NOT NULL")
        .groupBy("category", "company")
        .agg(*[figure.alias(name) for name, figure in figures.items()])
    )
    mean = lambda sums, n: F.try_divide(F.sum(sums), F.sum(n))
    means = companies.groupBy("category").agg(
        F.sum("n_A").alias("all_A"), F.sum("n_B").alias("all_B"), F.count(F.lit(1)).alias("m"),
        mean("spend_A", "n_A").alias("mean_A"), mean("spend_B", "n_B").alias("mean_B"),
        (mean("cashback_B", "n_B") - mean("cashback_A", "n_A")).alias("cashback_cost"),
    )
    part = lambda name: F.try_divide(F.col(f"spend_{name}") - F.col(f"n_{name}") * F.col(f"mean_{name}"), F.col(f"all_{name}"))
    of_category = ["category", "all_A", "all_B", "m", "mean_A", "mean_B", "cashback_cost"]
    spread = companies.join(means, "category").groupBy(*of_category).agg(F.sum((part("B") - part("A")) ** 2).alias("squares"))
    error = F.sqrt(F.try_divide(F.col("m"), F.col("m") - 1) * F.col("squares"))
    lift = F.col("mean_B") - F.col("mean_A")
    return spread.select(
        "category", F.col("all_A").alias("n_A"), F.col("all_B").alias("n_B"), "mean_A", "mean_B",
        lift.alias("spend_lift"), "cashback_cost", error.alias("std_error"),
        (lift - Z_95 * error).alias("ci_low"), (lift + Z_95 * error).alias("ci_high"),
    )
