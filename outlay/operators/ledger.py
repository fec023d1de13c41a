"""The expense ledger: card rows, recurring subscription charges and corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay import schemas
from outlay.functions.dates import iso_date, month_starts_between

CORRECTED_FIELDS = ("amount", "category", "merchant")
# The January and February files spell the charge type this way.
MISSPELT_SUBSCRIPTION = "subsription"


def card_ledger_rows(bronze: DataFrame) -> DataFrame:
    """Bronze card rows in the ledger's shape."""
    return bronze.select(*schemas.LEDGER_COLUMNS)


def delivered_csv_rows(feed: DataFrame) -> DataFrame:
    """Rows of the subscription feed that came in '.csv' files (case sensitive)."""
    return feed.where(F.col("file_name").endswith(".csv"))


def subscription_ledger_rows(feed: DataFrame) -> DataFrame:
    """Delivered subscription charges as ledger rows.

    The id is ``file_name:line_no``; the amount becomes a double (null stays
    null), the date is parsed from yyyy-MM-dd and the misspelt type is fixed.
    """
    rows = delivered_csv_rows(feed)
    return rows.select(
        F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string")).alias(
            "transaction_id"
        ),
        "employee",
        "company",
        "department",
        "category",
        "merchant",
        F.col("amount").cast("double").alias("amount"),
        iso_date(F.col("date")).alias("date"),
        F.when(F.col("type") == F.lit(MISSPELT_SUBSCRIPTION), F.lit("subscription"))
        .otherwise(F.col("type"))
        .alias("type"),
    )


def union_ledger(card_rows: DataFrame, charges: DataFrame) -> DataFrame:
    """Union all of card rows and recurring charges, by column name; repeats stay."""
    return card_rows.select(*schemas.LEDGER_COLUMNS).unionByName(
        charges.select(*schemas.LEDGER_COLUMNS)
    )


def latest_corrections(
    changes: DataFrame, key: str = "transaction_id", fields=CORRECTED_FIELDS
) -> DataFrame:
    """Per key, each field's value from its latest correction that sets it.

    Latest means greatest corrected_at, then greatest correction_id. A
    correction with the field null does not count for that field. One hash
    aggregation with partial combining; no sort of the corrections.
    """
    order = F.struct("corrected_at", "correction_id")
    return changes.groupBy(key).agg(
        *[
            F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f"_new_{f}")
            for f in fields
        ]
    )


def update_by_key(
    df: DataFrame, changes: DataFrame, key: str = "transaction_id", fields=CORRECTED_FIELDS
) -> DataFrame:
    """Overwrite fields with the latest non-null correction of the row's key.

    A left join: no row is added or removed, unknown keys are ignored, and
    every row with a repeated key is corrected the same way. Adaptive
    execution broadcasts the reduced corrections when they are small.
    """
    latest = latest_corrections(changes, key, fields)
    joined = df.join(latest, key, "left")
    return joined.select(
        *[
            F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in fields else F.col(c)
            for c in df.columns
        ]
    )


def subscription_roster(
    companies: DataFrame, assignments: DataFrame, prices: DataFrame
) -> DataFrame:
    """Every company with every (department, tool) assignment, priced by tool.

    Every pair is asked for, so this is a cross join, of any size on either
    side. An assigned tool without a price fails the job.
    """
    priced = assignments.join(prices, "tool", "left").select(
        "department",
        "tool",
        F.when(
            F.col("monthly_price").isNull(),
            F.raise_error(F.concat(F.lit("tool without a price: "), F.col("tool"))),
        )
        .otherwise(F.col("monthly_price"))
        .cast("bigint")
        .alias("monthly_price"),
    )
    return companies.select(F.col("company_name").alias("company")).crossJoin(priced)


def _date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def recurring_charges(roster: DataFrame, start="2025-01-01", end="2025-06-30") -> DataFrame:
    """Ledger charges for every roster row and first-of-month date in [start, end].

    The billing dates are generated per row with ``sequence``, so the roster
    is expanded in place with no join. The id is fixed by company,
    department, tool and date; a separator inside a name is escaped, so
    different charges never share an id.
    """
    part = lambda name: F.regexp_replace(name, r"([\\|])", r"\\$1")
    billed = roster.select(
        "company",
        "department",
        "tool",
        "monthly_price",
        F.explode(month_starts_between(_date_lit(start), _date_lit(end))).alias("date"),
    )
    return billed.select(
        F.concat_ws(
            "|", F.lit("recurring"), part("company"), part("department"), part("tool"), F.col("date").cast("string")
        ).alias("transaction_id"),
        F.lit(None).cast("string").alias("employee"),
        "company",
        "department",
        F.lit("Software").alias("category"),
        F.col("tool").alias("merchant"),
        F.col("monthly_price").cast("double").alias("amount"),
        "date",
        F.lit("subscription").alias("type"),
    )


def trailing_month_range(as_of, months_back: int = 1) -> tuple[dt.date, dt.date]:
    """The closed range holding the ``months_back`` month starts ending with as_of's month."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if months_back < 1:
        raise ValueError("months_back must be at least 1")
    last = as_of.replace(day=1)
    index = last.year * 12 + last.month - 1 - (months_back - 1)
    first = dt.date(index // 12, index % 12 + 1, 1)
    return first, last


def trailing_month_starts(runs: DataFrame) -> DataFrame:
    """run_id and month_start: the last ``months_back`` month starts up to the run date's own month.

    ``runs`` holds run_id, as_of and months_back; below 1 month a run has no rows.
    """
    own = F.trunc("as_of", "month")
    first = F.add_months(own, (1 - F.col("months_back")).cast("int"))
    months = F.sequence(first, own, F.expr("interval 1 month"))
    return runs.where("months_back >= 1").select("run_id", F.explode(months).alias("month_start"))
