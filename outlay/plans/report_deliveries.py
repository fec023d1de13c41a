"""The spend report's data as monthly CSV deliveries, and loading the newest of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay import schemas
from outlay.plans.ledger import export_enriched
from outlay.sources.files import latest_csv_path
from outlay.sources.sinks import read_csv
from outlay.sources.workspace import new_workspace

MONTH = "_delivery_month"


def deliver_months(enriched: DataFrame, directory: str) -> list[str]:
    """Write each month's rows as ``enriched_YYYY-MM.csv`` below ``directory``; returns the names.

    The rows are computed once and stored by month, so each delivery reads
    its own month only. Every task stores its rows where they are, a file for
    each month that it has, so no row is shuffled. A delivery replaces an earlier one of its name as a
    whole, so a rerun leaves one copy, and other months stay as they are.
    Rows without a date belong to no month.
    """
    spark = enriched.sparkSession
    staged = f"{new_workspace(spark, 'report-months')}/rows"
    dated = enriched.where(F.col("date").isNotNull()).withColumn(MONTH, F.date_format("date", "yyyy-MM"))
    dated.write.partitionBy(MONTH).parquet(staged)
    rows = spark.read.schema(dated.schema).parquet(staged)
    names = []
    for month in sorted(row[0] for row in rows.select(MONTH).distinct().collect()):
        names.append(f"enriched_{month}.csv")
        export_enriched(rows.where(F.col(MONTH) == month).select(*enriched.columns), f"{directory}/{names[-1]}")
    return names


def load_latest_report(spark: SparkSession, directory: str) -> DataFrame:
    """Rows of the delivery with the greatest name, a file or a folder; none without a delivery."""
    path = latest_csv_path(spark, directory)
    if path is None:
        return spark.createDataFrame([], schemas.ENRICHED_LEDGER)
    return read_csv(spark, path, schemas.ENRICHED_LEDGER)
