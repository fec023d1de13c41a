"""Ledger jobs: assembling, enriching and exporting the expense ledger, and the
monthly recurring-charge delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay import schemas
from outlay.operators.anomalies import enrich_ledger, merchant_figures, stats_of_figures
from outlay.operators.ingest import bronze_rows
from outlay.operators.ledger import (
    card_ledger_rows,
    recurring_charges,
    subscription_ledger_rows,
    subscription_roster,
    trailing_month_range,
    union_ledger,
    update_by_key,
)
from outlay.operators.reports import spend_rollup
from outlay.sources.sinks import export_csv, read_csv, write_path


def assemble_ledger(card_feed: DataFrame, subscription_feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Valid card rows with corrections applied, plus delivered subscription charges as they are."""
    cards = update_by_key(card_ledger_rows(bronze_rows(card_feed)), corrections)
    return union_ledger(cards, subscription_ledger_rows(subscription_feed))


def write_ledger(ledger: DataFrame, ledger_path: str) -> int:
    """Replace the ledger table."""
    return write_path(ledger, ledger_path, mode="overwrite")


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return spark.read.schema(schemas.LEDGER).parquet(ledger_path)


FIGURES = "merchant string, rows bigint, n bigint, total decimal(38,0), squares decimal(38,0), load_id string"
ROLLUP = "date date, company string, department string, spend double, transactions bigint, violations bigint, savings double"


def add_to_merchant_figures(new_rows: DataFrame, figures_path: str, load_id: str) -> int:
    """Store the merchant figures of one load of ledger rows; a rerun of the load replaces its own."""
    figures = merchant_figures(new_rows).withColumn("load_id", F.lit(load_id))
    return write_path(figures, figures_path, partition_by=["load_id"], dynamic_partitions=True)


def read_merchant_stats(spark: SparkSession, figures_path: str) -> DataFrame:
    """Every merchant's baseline over all loads, without reading the ledger."""
    return stats_of_figures(spark.read.schema(FIGURES).parquet(figures_path))


def write_spend_rollup(enriched: DataFrame, rollup_path: str) -> int:
    return write_path(spend_rollup(enriched), rollup_path)


def read_spend_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    return spark.read.schema(ROLLUP).parquet(rollup_path)


def export_enriched_ledger(ledger: DataFrame, export_path: str, threshold: float = 3.0) -> int:
    """Enrich the ledger and replace the CSV export at ``export_path``."""
    return export_enriched(enrich_ledger(ledger, threshold), export_path)


def export_enriched(enriched: DataFrame, export_path: str) -> int:
    """Replace the CSV export of an enriched ledger; gzipped, as plain text takes several times the ledger's own size."""
    return export_csv(enriched, export_path, compression="gzip")


def read_enriched_export(spark: SparkSession, export_path: str) -> DataFrame:
    return read_csv(spark, export_path, schemas.ENRICHED_LEDGER)


def monthly_delivery_name(as_of) -> str:
    first, last = trailing_month_range(as_of, 1)
    return f"monthly_recurring_{last.strftime('%Y-%m')}"


def publish_monthly_charges(
    companies: DataFrame,
    assignments: DataFrame,
    prices: DataFrame,
    base_uri: str,
    as_of,
    months_back: int = 1,
) -> str:
    """Write the run month's recurring charges as a CSV delivery; returns its folder.

    Billing dates are the ``months_back`` month starts ending with as_of's
    own month. The folder ``monthly_recurring_YYYY-MM`` is replaced, so a
    rerun leaves one copy.
    """
    first, last = trailing_month_range(as_of, months_back)
    charges = recurring_charges(subscription_roster(companies, assignments, prices), first, last)
    target = f"{base_uri.rstrip('/')}/{monthly_delivery_name(as_of)}"
    export_csv(charges, target)
    return target


def read_monthly_charges(spark: SparkSession, folder: str) -> DataFrame:
    return read_csv(spark, folder, schemas.LEDGER)
