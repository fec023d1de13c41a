"""Spend reports over the (enriched) ledger under company, department and date filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.dates import month_start

FILTER_COLUMNS = ("company", "department", "experiment_group")


def _member_of(column: str, values: Sequence[str] | None) -> Column | None:
    if values is None:
        return None
    if len(values) == 0:
        return F.lit(False)
    return F.col(column).isin(list(values))


def filter_members(
    df: DataFrame,
    companies: Sequence[str] | None = None,
    departments: Sequence[str] | None = None,
) -> DataFrame:
    """Rows whose company and department are in the lists.

    An absent list (None) does not restrict its column; an empty list keeps
    no row. Matching is exact and a null never matches. The predicates are
    plain IN filters, so they reach a Parquet scan.
    """
    for column, values in (("company", companies), ("department", departments)):
        predicate = _member_of(column, values)
        if predicate is not None:
            df = df.where(predicate)
    return df


def _as_date(value) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def filter_date_range(df: DataFrame, start, end) -> DataFrame:
    """Rows with start <= date <= end; a start after the end keeps nothing."""
    return df.where(F.col("date").between(F.lit(_as_date(start)), F.lit(_as_date(end))))


def filter_by_type(df: DataFrame, charge_type: str = "subscription") -> DataFrame:
    """Rows of one charge type, compared exactly."""
    return df.where(F.col("type") == F.lit(charge_type))


def spend_report(
    enriched: DataFrame,
    companies: Sequence[str] | None = None,
    departments: Sequence[str] | None = None,
    start="2025-01-01",
    end="2025-06-30",
) -> DataFrame:
    """Enriched rows under the report's filters.

    Filtering follows enrichment, so merchant baselines and flags always
    come from the whole ledger and no kept value changes.
    """
    return filter_date_range(filter_members(enriched, companies, departments), start, end)


def _spend(column: str = "amount") -> Column:
    return F.coalesce(F.sum(column), F.lit(0.0))


def spend_kpis(rows: DataFrame) -> DataFrame:
    """One row: total spend, transactions, violations and savings; zeros for no rows."""
    return rows.agg(
        _spend().alias("total_spend"),
        F.count(F.lit(1)).alias("num_transactions"),
        F.count_if(F.col("is_policy_violation")).alias("num_violations"),
        _spend("potential_savings").alias("total_savings"),
    )


def spend_over_time(rows: DataFrame) -> DataFrame:
    """Spend per date in ascending order; days without rows are absent."""
    return rows.groupBy("date").agg(_spend().alias("amount")).orderBy("date")


def violations_by_department(rows: DataFrame) -> DataFrame:
    """Violating rows per non-null department, exactly as stored."""
    return (
        rows.where(F.col("is_policy_violation") & F.col("department").isNotNull())
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("violations"))
    )


def spend_rollup(enriched: DataFrame) -> DataFrame:
    """Figures per date, company and department, which the report's filters can be applied to."""
    return enriched.groupBy("date", "company", "department").agg(
        _spend().alias("spend"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_policy_violation")).alias("violations"),
        _spend("potential_savings").alias("savings"),
    )


def rollup_kpis(rollup: DataFrame) -> DataFrame:
    """``spend_kpis`` from rows of the rollup instead of single charges."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return rollup.agg(
        _spend("spend").alias("total_spend"),
        total("transactions").alias("num_transactions"),
        total("violations").alias("num_violations"),
        _spend("savings").alias("total_savings"),
    )


def rollup_over_time(rollup: DataFrame) -> DataFrame:
    """``spend_over_time`` from rows of the rollup."""
    return rollup.groupBy("date").agg(_spend("spend").alias("amount")).orderBy("date")


def rollup_violations(rollup: DataFrame) -> DataFrame:
    """``violations_by_department`` from rows of the rollup."""
    found = rollup.where((F.col("violations") > 0) & F.col("department").isNotNull())
    return found.groupBy("department").agg(F.sum("violations").alias("violations"))


def top_merchants(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the greatest spend; ties go to the earlier name.

    The limit is the report itself; Spark plans it as a top-k that keeps k
    rows per task over the small per-merchant aggregate.
    """
    return (
        rows.where(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(_spend().alias("amount"))
        .orderBy(F.col("amount").desc(), F.col("merchant").asc())
        .limit(int(k))
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-null values of a filter column, as ``value``."""
    if column not in FILTER_COLUMNS:
        raise ValueError(f"column must be one of {FILTER_COLUMNS}, got {column!r}")
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()


def filter_choices(ledger: DataFrame, gold: DataFrame) -> DataFrame:
    """Every distinct non-null value of the report's filters, with the filter it belongs to.

    The ledger is read once for both of its filters, and only distinct pairs
    are shuffled.
    """
    pair = lambda c: F.struct(F.lit(c).alias("filter"), F.col(c).alias("value"))
    own = ledger.select(F.explode(F.array(pair("company"), pair("department"))).alias("_choice"))
    arms = gold.select(pair("experiment_group").alias("_choice"))
    return own.unionByName(arms).select("_choice.*").where("value is not null").distinct()


def date_bounds(df: DataFrame) -> DataFrame:
    """One row with the earliest and latest non-null date (both null when empty)."""
    return df.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows by transaction_id, then every other column, nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(int(n))


def department_monthly_spend(ledger: DataFrame) -> DataFrame:
    """Spend and rows per department, month and charge type (nulls are groups)."""
    return (
        ledger.withColumn("month_start", month_start(F.col("date")))
        .groupBy("department", "month_start", "type")
        .agg(_spend().alias("spend"), F.count(F.lit(1)).alias("rows"))
    )


def violations_by_company_month(enriched: DataFrame) -> DataFrame:
    """Spend, rows, violations and savings per company and month."""
    return (
        enriched.withColumn("month_start", month_start(F.col("date")))
        .groupBy("company", "month_start")
        .agg(
            _spend().alias("spend"),
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(F.col("is_policy_violation")).alias("violations"),
            _spend("potential_savings").alias("savings"),
        )
    )


def savings_by_merchant(enriched: DataFrame) -> DataFrame:
    """Violations, savings and the largest score per merchant, by savings descending."""
    return (
        enriched.where(F.col("is_policy_violation") & F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(
            F.count(F.lit(1)).alias("violations"),
            F.sum("potential_savings").alias("total_savings"),
            F.max("amount_z_score").alias("max_z_score"),
        )
        .orderBy(F.col("total_savings").desc(), F.col("merchant").asc())
    )


def weekend_spend_share(enriched: DataFrame) -> DataFrame:
    """Per company, total and weekend spend and the weekend share (null at zero spend)."""
    totals = enriched.groupBy("company").agg(
        _spend().alias("total_spend"),
        F.coalesce(
            F.sum(F.when(F.col("is_weekend"), F.col("amount"))), F.lit(0.0)
        ).alias("weekend_spend"),
    )
    return totals.withColumn(
        "weekend_share", F.try_divide(F.col("weekend_spend"), F.col("total_spend"))
    )
