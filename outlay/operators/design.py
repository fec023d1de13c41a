"""Experiment design: spend baseline, effect size, sample size and the look plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.money import mean_money
from outlay.functions.normal import boundaries, obrien_fleming_z, pocock_z
from outlay.functions.power import sample_size_col

PLAN_COLUMNS = [
    "category",
    "checkpoint_num",
    "transactions_req",
    "information_frac",
    "efficacy_z",
    "futility_z",
    "harm_z",
]


def category_baseline(silver: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of amount per category, both arms pooled.

    Categories are grouped as stored (null is its own group). The mean is
    taken exactly in cents so its rounding to 2 places does not depend on
    the partitioning; std is null for a single row.
    """
    return silver.groupBy("category").agg(
        mean_money("amount").alias("mean_amount"),
        F.round(F.stddev_samp("amount"), 2).alias("std_amount"),
    )


def effect_size(baseline: DataFrame, effect_percent: float = 0.05) -> DataFrame:
    """Minimum detectable effect and standardized effect from the rounded baseline."""
    mde = F.col("mean_amount") * F.lit(effect_percent)
    return baseline.select(
        "category",
        "mean_amount",
        "std_amount",
        mde.alias("mde"),
        F.try_divide(mde, F.col("std_amount")).alias("effect_size"),
    )


def sample_size(effects: DataFrame, power: float = 0.8, alpha: float = 0.05) -> DataFrame:
    """Adds ``n_per_group`` for a two-sided, equal-arm two-sample t-test."""
    return effects.withColumn("n_per_group", sample_size_col(F.col("effect_size"), power, alpha))


def power_table(
    silver: DataFrame, effect_percent: float = 0.05, power: float = 0.8, alpha: float = 0.05
) -> DataFrame:
    """Baseline, effect and per-arm sample size per category, in one plan."""
    return sample_size(effect_size(category_baseline(silver), effect_percent), power, alpha)


def _check_looks(n_looks: int) -> None:
    if int(n_looks) != n_looks or n_looks < 1:
        raise ValueError(f"n_looks must be a positive integer, got {n_looks}")


def plan_looks(power: DataFrame, n_looks: int = 5) -> DataFrame:
    """Expand each category with a sample size into looks 1..K and their targets.

    transactions_req = floor(n_per_group * (i / K)) in double precision, so 90
    at look 7 of 10 is 62. With n_per_group < K targets repeat across looks.
    """
    _check_looks(n_looks)
    looks = power.where(F.col("n_per_group").isNotNull()).select(
        "category",
        "n_per_group",
        F.explode(
            F.sequence(F.lit(1).cast("bigint"), F.lit(int(n_looks)).cast("bigint"))
        ).alias("checkpoint_num"),
    )
    frac = F.col("checkpoint_num").cast("double") / F.lit(float(n_looks))
    return looks.select(
        "category",
        "checkpoint_num",
        F.floor(F.col("n_per_group").cast("double") * frac).cast("bigint").alias("transactions_req"),
        frac.alias("information_frac"),
    )


def _per_look(values: list[float]) -> Column:
    return F.element_at(
        F.array(*[F.lit(float(v)) for v in values]), F.col("checkpoint_num").cast("int")
    )


def _with_bounds(looks: DataFrame, values: list[float]) -> DataFrame:
    planned = F.col("checkpoint_num") / F.col("information_frac")
    z = F.when(
        F.abs(planned - len(values)) > 1e-6, F.raise_error(F.lit(f"the looks were not planned as {len(values)}"))
    ).otherwise(_per_look(values))
    return looks.withColumn("efficacy_z", z).withColumn(
        "futility_z", -F.col("efficacy_z")
    ).withColumn("harm_z", -F.col("efficacy_z"))


def pocock_bounds(looks: DataFrame, alpha: float, n_looks: int) -> DataFrame:
    """Constant boundary Phi^-1(1 - a/2), a = 1 - (1 - alpha)^(1/K), at every look."""
    return _with_bounds(looks, pocock_z(alpha, n_looks))


def obrien_fleming_bounds(looks: DataFrame, alpha: float, n_looks: int) -> DataFrame:
    """Boundary Phi^-1(1 - (alpha/2)/sqrt(i/K)) per look i, rising across looks."""
    return _with_bounds(looks, obrien_fleming_z(alpha, n_looks))


def sequential_plan(
    power: DataFrame,
    n_looks: int = 5,
    alpha: float = 0.05,
    method: str = "pocock",
    experiment_name: str | None = None,
) -> DataFrame:
    """Looks with targets and efficacy, futility and harm boundaries per category.

    ``method`` is 'pocock' or 'obrien_fleming', ignoring case; any other
    name raises ValueError before any data is read. ``experiment_name``, when
    given, is added as a column.
    """
    values = boundaries(method, alpha, n_looks)
    plan = _with_bounds(plan_looks(power, n_looks), values).select(*PLAN_COLUMNS)
    if experiment_name is not None:
        plan = plan.withColumn("experiment_name", F.lit(experiment_name))
    return plan
