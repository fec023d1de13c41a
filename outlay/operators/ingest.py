"""Validation of the raw card feed into bronze rows and quarantined rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay import schemas
from outlay.functions.dates import iso_date, otherwise_written_date

BAD_DATE = "bad_date"
NULL_AMOUNT = "null_amount"
EPOCH = "1970-01-01 00:00:00"
# Order key of a delivery without a load time: after every timed delivery.
LATEST_LAST = 2**63 - 1


def reject_reason(date_text: Column, amount: Column) -> Column:
    """'bad_date' unless the date is a real yyyy-MM-dd day, else 'null_amount'
    for a missing amount, else null for an accepted row."""
    return F.when(iso_date(date_text).isNull(), F.lit(BAD_DATE)).when(
        amount.isNull(), F.lit(NULL_AMOUNT)
    )


def is_valid_card_row(date_text: Column, amount: Column) -> Column:
    return iso_date(date_text).isNotNull() & amount.isNotNull()


def bronze_rows(raw: DataFrame) -> DataFrame:
    """Valid card rows, typed: date as DATE and amount rounded half-even to cents.

    Every delivery is kept; nothing is deduplicated.
    """
    return raw.where(is_valid_card_row(F.col("date"), F.col("amount"))).select(
        *[
            iso_date(F.col("date")).alias("date")
            if c == "date"
            else F.bround(F.col("amount"), 2).alias("amount")
            if c == "amount"
            else F.col(c)
            for c in schemas.BRONZE_COLUMNS
        ]
    )


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Invalid card rows, unchanged, with the reason they were rejected."""
    reason = reject_reason(F.col("date"), F.col("amount"))
    return raw.select(
        *[F.col(f.name) for f in schemas.CARD_TXNS.fields], reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def recoverable_date(date_text: Column, amount: Column) -> Column:
    """The day of a rejected row that only writes its date in another way, else null."""
    return F.when(amount.isNotNull(), otherwise_written_date(date_text))


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """Rejected rows per load day and reason, with their share of the day's load.

    One aggregation computes the day's total and both reject counts together,
    so the feed is read once and no window or join is needed.
    """
    reason = reject_reason(F.col("date"), F.col("amount"))
    per_day = (
        raw.select(F.to_date("ingested_at").alias("load_day"), reason.alias("reason"))
        .groupBy("load_day")
        .agg(
            F.count(F.lit(1)).alias("loaded"),
            F.count_if(F.col("reason") == F.lit(BAD_DATE)).alias(BAD_DATE),
            F.count_if(F.col("reason") == F.lit(NULL_AMOUNT)).alias(NULL_AMOUNT),
        )
    )
    unpivoted = per_day.select(
        "load_day",
        "loaded",
        F.explode(
            F.array(
                F.struct(F.lit(BAD_DATE).alias("reason"), F.col(BAD_DATE).alias("rows")),
                F.struct(F.lit(NULL_AMOUNT).alias("reason"), F.col(NULL_AMOUNT).alias("rows")),
            )
        ).alias("r"),
    )
    return unpivoted.where(F.col("r.rows") > 0).select(
        "load_day",
        F.col("r.reason").alias("reason"),
        F.col("r.rows").cast("bigint").alias("rows"),
        (F.col("r.rows") / F.col("loaded")).cast("double").alias("share"),
    )


def batch_rows(batches: DataFrame) -> DataFrame:
    """Validated end-of-day batches as bronze rows: dated by batch, typed, amounts rounded half to even."""
    return batches.select(
        "transaction_id", "employee", "company", "department", "category", "merchant",
        F.bround("amount", 2).alias("amount"), F.col("batch_date").alias("date"), F.lit("transaction").alias("type"),
    )


def newest_first() -> Column:
    """Order key of a delivery: smaller for later load times, greatest without one."""
    since = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("ingested_at"))
    return F.coalesce(-since, F.lit(LATEST_LAST))


def keep_latest_delivery(rows: DataFrame, *also: str) -> DataFrame:
    """One row per transaction_id: the latest ingested_at, then the smallest of the
    remaining columns in schema order, nulls first.

    The rule picks the same row from any union of deliveries, so merging in
    batches, in any order or twice gives the same table. It is an aggregate
    (the least struct of an order key and the row) with partial combining, so
    many deliveries of one id never meet in one task. ``also`` names columns
    that depend on the id and are kept; the rows of each task come in their order.
    """
    rest = [c for c in schemas.BRONZE_COLUMNS if c not in ("transaction_id", "ingested_at")]
    ranked = F.struct(
        newest_first().alias("_order"), *[F.col(c) for c in rest], F.col("ingested_at")
    )
    picked = rows.groupBy(*also, "transaction_id").agg(F.min(ranked).alias("_pick"))
    return picked.select(
        *[F.col(c) if c == "transaction_id" else F.col(f"_pick.{c}").alias(c) for c in schemas.BRONZE_COLUMNS],
        *also,
    )
