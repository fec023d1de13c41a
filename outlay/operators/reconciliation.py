"""Checking delivered subscription charges against those that should have come."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.dates import iso_date
from outlay.operators.ledger import delivered_csv_rows, recurring_charges

CHARGE_KEYS = ["company", "department", "merchant", "date"]


def delivered_charges(feed: DataFrame) -> DataFrame:
    """Key and amount of every charge in a '.csv' delivery, resent files included."""
    return delivered_csv_rows(feed).select(
        "company", "department", "merchant", iso_date(F.col("date")).alias("date"), F.col("amount").cast("double").alias("amount")
    )


def expected_charges(roster: DataFrame, delivered: DataFrame) -> DataFrame:
    """The roster's charges for every month from the earliest to the latest delivered date.

    A month in between without a delivery is expected too. The two dates are
    one row, so attaching them to the roster moves nothing.
    """
    period = delivered.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    return recurring_charges(roster.crossJoin(F.broadcast(period)), F.col("_first"), F.col("_last"))


def reconcile_charges(expected: DataFrame, delivered: DataFrame) -> DataFrame:
    """Both sides' charges per company, department, merchant and date, with what is wrong about them.

    Charges repeat, so the two sides are compared by count, not row by row:
    each row counts for its side, and one aggregate with partial sums brings
    both together. Nothing is joined, and null keys are keys like any other.
    """
    side = lambda rows, name: rows.select(
        *CHARGE_KEYS,
        *[F.lit(int(name == s)).alias(f"{s}_charges") for s in ("expected", "delivered")],
        *[(F.col("amount") if name == s else F.lit(None).cast("double")).alias(f"{s}_amount") for s in ("expected", "delivered")],
    )
    both = side(expected, "expected").unionByName(side(delivered, "delivered"))
    counts = ["expected_charges", "delivered_charges"]
    amounts = ["expected_amount", "delivered_amount"]
    compared = both.groupBy(*CHARGE_KEYS).agg(
        *[F.sum(c).alias(c) for c in counts], *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in amounts]
    )
    more = F.col("delivered_charges") - F.col("expected_charges")
    return compared.withColumn(
        "status",
        F.when(F.col("expected_charges") == 0, "unexpected")
        .when(more < 0, "missing")
        .when(more > 0, "repeated")
        .when(F.col("expected_amount") != F.col("delivered_amount"), "amount_differs")
        .otherwise("match"),
    )
