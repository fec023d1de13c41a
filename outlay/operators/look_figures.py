"""Interim experiment decisions from stored figures per day.

A look covers a run of transaction numbers, and numbers follow dates. So most
days lie in one look as a whole, and their count and sums are all that the
look needs of them. Only of days in which a look begins or ends must the rows
themselves be numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay import schemas
from outlay.functions.money import added_figures, cent_figures, cents, mean_of_figures, std_of_figures
from outlay.operators.running import with_running_total
from outlay.operators.sequential import BOUNDARY_COLUMNS, LOOK_KEYS, look_bands, pivot_arms, sequential_decision, z_statistic

DAY_KEYS = ["category", "experiment_group", "date"]
FIGURES = "category string, experiment_group string, n bigint, total decimal(38,0), squares decimal(38,0), date date"


def day_figures(silver: DataFrame) -> DataFrame:
    """Figures of each category, arm and day."""
    return silver.groupBy(*DAY_KEYS).agg(*[c.alias(n) for n, c in cent_figures("amount").items()])


def _days_in_looks(figures: DataFrame, plan: DataFrame) -> DataFrame:
    """Each day with every look that it has a part in; ``_before`` counts the arm's rows of earlier days."""
    earlier = Window.partitionBy("category", "experiment_group").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    placed = figures.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    looks = placed.join(F.broadcast(look_bands(plan)), "category")
    return looks.where("_before < transactions_req and _before + n > _lo").withColumn(
        "_whole", F.expr("_before >= _lo and _before + n <= transactions_req")
    )


def split_days(figures: DataFrame, plan: DataFrame) -> list:
    """Dates in which a look of some arm begins or ends: at most two for each look and arm."""
    return [r.date for r in _days_in_looks(figures, plan).where("not _whole").select("date").distinct().collect()]


def results_from_figures(figures: DataFrame, silver: DataFrame, plan: DataFrame) -> DataFrame:
    """What ``sequential_results`` returns, from the figures of all days and the rows of split days only."""
    days = _days_in_looks(figures, plan)
    dates = split_days(figures, plan)
    rows = silver.where(F.col("date").isin(dates)).join(F.broadcast(days.where("not _whole").select(*DAY_KEYS).distinct()), DAY_KEYS)
    keyed = rows.select(*DAY_KEYS, "transaction_id", "amount", cents("amount").alias("_cents"))
    numbered = with_running_total(keyed, DAY_KEYS, ["transaction_id"], "_cents")
    bands = days.where("not _whole").select(*DAY_KEYS, "checkpoint_num", "_before", "_lo", "transactions_req")
    held = numbered.join(F.broadcast(bands), DAY_KEYS).where("_before + line_no > _lo and _before + line_no <= transactions_req")
    keys = ["category", "checkpoint_num", "experiment_group"]
    parts = held.groupBy(*keys).agg(*[c.alias(n) for n, c in cent_figures("amount").items()]).unionByName(days.where("_whole").select(*keys, "n", "total", "squares"))
    looks = parts.groupBy(*keys).agg(*[c.alias(n) for n, c in added_figures().items()])
    stats = looks.select(*keys, "n", mean_of_figures().alias("mean_spend"), std_of_figures().alias("std_spend"))
    with_plan = stats.join(F.broadcast(plan.select(*LOOK_KEYS, "transactions_req", *BOUNDARY_COLUMNS)), LOOK_KEYS)
    decided = sequential_decision(z_statistic(pivot_arms(with_plan)))
    return decided.select(*schemas.RESULTS_COLUMNS).orderBy(*LOOK_KEYS)
