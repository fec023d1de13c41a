"""Exact aggregates of money amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_money(amount: str) -> Column:
    """Mean of an amount in cents, rounded once to the cent, half away from zero; null without amounts."""
    cents = (F.sum(F.col(amount).cast("decimal(38,2)")) * 100).cast("decimal(38,0)")
    count = F.nullif(F.count(amount), F.lit(0)).cast("decimal(20,0)")
    rounded = F.call_function("div", 2 * F.abs(cents) + count, 2 * count)
    return F.when(cents < 0, -rounded).otherwise(rounded) / 100


WHOLE = "decimal(38,0)"


def cents(amount: str) -> Column:
    return F.round(F.col(amount) * 100).cast("bigint")


def cent_figures(amount: str) -> dict[str, Column]:
    """n, total and squares: count, sum and sum of squares of an amount in whole cents.

    They are exact and add up over any split of the rows, which means and
    spreads don't.
    """
    value = cents(amount).cast("decimal(18,0)")
    return {
        "n": F.count(amount),
        "total": F.coalesce(F.sum(value).cast(WHOLE), F.lit(0).cast(WHOLE)),
        "squares": F.coalesce(F.sum(value * value).cast(WHOLE), F.lit(0).cast(WHOLE)),
    }


def added_figures() -> dict[str, Column]:
    """The figures of all rows from those of their parts."""
    return {"n": F.sum("n"), "total": F.sum("total").cast(WHOLE), "squares": F.sum("squares").cast(WHOLE)}


def mean_of_figures() -> Column:
    return F.try_divide(F.col("total").cast("double"), F.col("n")) / 100


def std_of_figures() -> Column:
    """Sample standard deviation; null below two amounts.

    n * squares - total^2 is a difference of whole numbers, so nothing is lost
    where the mean is large and the spread small.
    """
    total = F.col("total").cast("decimal(19,0)")
    spread = (F.col("n").cast("decimal(12,0)") * F.col("squares").cast("decimal(26,0)")).cast(WHOLE) - (total * total).cast(WHOLE)
    return F.sqrt(F.try_divide(spread.cast("double"), F.col("n").cast("double") * (F.col("n") - 1))) / 100
