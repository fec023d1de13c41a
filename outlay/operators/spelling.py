"""One spelling for each merchant, category and department of the card feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPARTMENTS = ("Engineering", "Marketing", "Sales", "Finance", "HR", "Operations")


def folded(text: Column) -> Column:
    """Text in lower case without spaces at either end; accents and inner spaces count."""
    return F.lower(F.trim(text))


def spellings(known: DataFrame, column: str) -> DataFrame:
    """Each folded text of ``column`` with its known spellings, smallest first."""
    value = F.col(column)
    return (
        known.where(value.isNotNull())
        .groupBy(folded(value).alias("_folded"))
        .agg(F.array_sort(F.collect_set(value)).alias("_known"))
    )


def _conform(rows: DataFrame, column: str, known: DataFrame, flag: str | None = None) -> DataFrame:
    """``rows`` with ``column`` respelt, and whether it is a known spelling then."""
    value = F.col(column)
    best = F.when(F.array_contains("_known", value), value).otherwise(F.coalesce(F.get("_known", F.lit(0)), value))
    respelt = {column: best} | ({flag: F.col("_known").isNotNull()} if flag else {})
    joined = rows.withColumn("_folded", folded(value)).join(known, "_folded", "left")
    return joined.withColumns(respelt).drop("_folded", "_known")


def conform_card_text(cards: DataFrame, merchants: DataFrame, departments: tuple[str, ...] = DEPARTMENTS) -> DataFrame:
    """Card rows with merchants, categories and departments spelt as the lookups do, and merchant_known.

    A known spelling stays. Any other text becomes the known spelling that
    equals it in lower case and without outer spaces, the smallest if there
    are several. What is unknown then, nulls included, stays as it came, so
    doing it again changes nothing. ``merchants`` has merchant and category.

    Each lookup is joined on the folded text. Spark broadcasts merchants if
    they are few, and else splits those with many rows. Categories and
    departments are always few and hold many rows each, so they are broadcast
    and rows are never dealt by them.
    """
    listed = F.array(*[F.lit(d) for d in departments]).cast("array<string>")
    listed = cards.sparkSession.range(1).select(F.explode(listed).alias("department"))
    known = [
        ("merchant", spellings(merchants, "merchant"), "merchant_known"),
        ("category", F.broadcast(spellings(merchants, "category")), None),
        ("department", F.broadcast(spellings(listed, "department")), None),
    ]
    respelt = reduce(lambda rows, step: _conform(rows, *step), known, cards)
    return respelt.select(*cards.columns, "merchant_known")


def unknown_merchants(conformed: DataFrame) -> DataFrame:
    """Merchants that no lookup has, with their number of rows."""
    return (
        conformed.where(~F.col("merchant_known") & F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
