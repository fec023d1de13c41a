"""Monthly card statements of companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.dates import month_start
from outlay.operators.cashback import assign_arm, cashback_amount, join_policy
from outlay.operators.ingest import batch_rows
from outlay.operators.running import with_running_total

STATEMENT = ["company", "month_start"]
LINE_COLUMNS = [
    *STATEMENT, "line_no", "transaction_id", "date", "merchant", "amount", "running_spend", "cashback_amount",
]


def card_statements(batches: DataFrame, policy: DataFrame) -> DataFrame:
    """One numbered line per settled transaction, with the month's spend so far and the cashback earned.

    Lines are ordered by date, then transaction id. Spend is summed in whole
    cents. A transaction earns the cashback of its category and experiment
    arm, unrounded; null without a policy.
    """
    earned = cashback_amount(join_policy(assign_arm(batch_rows(batches)), policy))
    lines = earned.select(
        "company",
        month_start(F.col("date")).alias("month_start"),
        "transaction_id",
        "date",
        "merchant",
        "amount",
        "cashback_amount",
        F.round(F.col("amount") * 100).cast("bigint").alias("_cents"),
    )
    running = with_running_total(lines, STATEMENT, ["date", "transaction_id"], "_cents", total="_total")
    return running.withColumn("running_spend", F.col("_total") / 100).select(*LINE_COLUMNS)
