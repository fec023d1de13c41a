"""Charges that someone should look at: paid twice, filed under the wrong category, or changed after the month closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.dates import month_start
from outlay.operators.ingest import keep_latest_delivery
from outlay.operators.running import with_running_total
from outlay.sources.workspace import stored_lookup

ALIKE = ("company", "department", "merchant", "amount")


def repeated_charges(ledger: DataFrame, max_days: int = 3) -> DataFrame:
    """Charges that follow an alike one within ``max_days``, with the first of their row and their place in it.

    Charges are alike if company, department, merchant and amount are equal.
    ``ledger`` should be stored, as it is read twice, and each transaction_id
    be there once. Charges without a merchant, a date or a positive amount
    are left out.

    Days, not charges, are put in order: however many charges are alike, they
    have few different days. Only the repeats found that way are numbered,
    across tasks where there are many.
    """
    wanted = ledger.where("merchant IS NOT NULL AND date IS NOT NULL AND amount > 0")
    charges = wanted.select("transaction_id", "date", "type", F.struct(*ALIKE).alias("_alike"))
    days = charges.groupBy("_alike", "date").agg(F.count(F.lit(1)).alias("_charges"), F.min("transaction_id").alias("_least"))
    by_day = Window.partitionBy("_alike").orderBy("date")
    begins = F.coalesce(F.date_diff("date", F.lag("date").over(by_day)) > max_days, F.lit(True))
    chained = days.withColumn("_begins", begins).withColumn(
        "first_transaction_id", F.last(F.when(F.col("_begins"), F.col("_least")), ignorenulls=True).over(by_day)
    )
    repeats = chained.where("_charges > 1 OR NOT _begins").select("_alike", "date", "first_transaction_id")
    found = charges.join(repeats, ["_alike", "date"]).where("transaction_id <> first_transaction_id")
    found = found.select("transaction_id", "first_transaction_id", "_alike.*", "date", "type", F.lit(1).alias("_one"))
    return with_running_total(found, ["first_transaction_id"], ["date", "transaction_id"], "_one").select(
        "transaction_id", "first_transaction_id", (F.col("line_no") + 1).alias("copy_no"), *ALIKE, "date", "type"
    )


def misfiled_charges(cards: DataFrame) -> DataFrame:
    """Card rows whose category is not the most frequent one of their merchant, with that one and its share.

    Rows without a category count as misfiled, but not towards the share. On a
    tie the smallest category is the usual one. ``cards`` should be stored, as
    it is read twice. The usual categories are stored before the join, so that
    cards aren't dealt by merchant where these are few.
    """
    filed = cards.where("merchant IS NOT NULL AND category IS NOT NULL").groupBy("merchant", "category").agg(F.count(F.lit(1)).alias("n"))
    usual = filed.groupBy("merchant").agg(F.min(F.struct((-F.col("n")).alias("n"), "category")).alias("first"), F.sum("n").alias("n"))
    usual = usual.select(
        "merchant", F.col("first.category").alias("usual_category"), (-F.col("first.n") / F.col("n")).alias("usual_share")
    )
    return cards.join(stored_lookup(usual, "usual_categories"), "merchant").where(~F.col("category").eqNullSafe(F.col("usual_category"))).select(
        "transaction_id", "company", "department", "merchant", "amount", "date", "category", "usual_category", "usual_share"
    )


def closing_month(moment: str) -> Column:
    """The first month whose close knows what came in at ``moment``: a month closes as the 2nd of the next one begins."""
    return month_start(F.to_date(F.col(moment) - F.expr("INTERVAL 1 DAY")))


def _sum(amount: Column) -> Column:
    """Exact to a millionth; null amounts and empty groups give 0."""
    return F.coalesce(F.sum(amount.cast("decimal(28,6)")), F.lit(0))


def restated_months(bronze: DataFrame, corrections: DataFrame) -> DataFrame:
    """Each company's card spend per month as known at the month's close and as known now.

    Of all deliveries of a transaction, the latest that had come in counts,
    corrected by what had been corrected. What is known of a transaction only
    changes from close to close, so one row per transaction and closing month
    tells all states, and no close needs a pass of its own.
    """
    known = keep_latest_delivery(bronze.withColumn("_since", closing_month("ingested_at")), "_since")
    fixes = (
        corrections.where("amount IS NOT NULL")
        .groupBy("transaction_id", closing_month("corrected_at").alias("since"))
        .agg(F.max_by("amount", F.struct("corrected_at", "correction_id")).alias("amount"))
        .groupBy("transaction_id")
        .agg(F.array_sort(F.collect_list(F.struct("since", "amount"))).alias("_fixes"))
    )
    states = Window.partitionBy("transaction_id").orderBy("_since")
    rows = known.withColumns(
        {
            "month_start": month_start(F.col("date")),
            "_until": F.lead("_since").over(states),
            "_first": F.min("_since").over(Window.partitionBy("transaction_id")),
        }
    ).join(fixes, "transaction_id", "left")
    month, now = F.col("month_start"), F.col("_until").isNull()
    at_close = F.filter("_fixes", lambda fix: fix.since <= month)
    fixed = lambda fixes: F.coalesce(F.try_element_at(fixes, F.lit(-1)).amount, F.col("amount"))
    closed = (F.col("_since") <= month) & (now | (month < F.col("_until")))
    late = now & (F.col("_first") > month)
    current = fixed(F.col("_fixes"))
    sums = (
        rows.where(closed | now)
        .groupBy("company", "month_start")
        .agg(
            _sum(F.when(closed, fixed(at_close))).alias("closed"),
            F.count_if(late).alias("late_charges"),
            _sum(F.when(late, current)).alias("late"),
            _sum(F.when(now, current)).alias("current"),
        )
    )
    cents = lambda value: F.round(value, 2).cast("double")
    return sums.select(
        "company",
        "month_start",
        cents(F.col("closed")).alias("closed_spend"),
        "late_charges",
        cents(F.col("late")).alias("late_spend"),
        cents(F.col("current") - F.col("closed") - F.col("late")).alias("revised_spend"),
        cents(F.col("current")).alias("current_spend"),
    )
