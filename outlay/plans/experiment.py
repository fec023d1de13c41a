"""Experiment jobs: silver, gold, power table, sequential plan and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay import schemas
from outlay.operators.cashback import enrich_silver, experiment_metrics
from outlay.operators.design import power_table, sequential_plan
from outlay.operators.sequential import sequential_results
from outlay.sources.sinks import path_exists, write_path

SILVER_TABLE = "silver_daily_transactions"
WATERMARK_SCHEMA = "refreshed_through timestamp_ntz"


def write_silver(bronze: DataFrame, policy: DataFrame, silver_path: str) -> int:
    """Replace the silver table, partitioned by date; returns rows written."""
    silver = enrich_silver(bronze, policy)
    return write_path(silver, silver_path, mode="overwrite", partition_by=["date"])


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.schema(schemas.SILVER).parquet(silver_path).select(*schemas.SILVER_COLUMNS)


def refresh_silver_incremental(
    spark: SparkSession,
    bronze: DataFrame,
    policy: DataFrame,
    silver_path: str,
    watermark_path: str,
) -> int:
    """Rewrite only the silver date partitions that received new bronze rows.

    New rows are those ingested after the stored high-water mark. Their dates,
    at most one per calendar day, select the partitions to read; all current bronze rows of those dates are enriched again,
    and a dynamic partition overwrite replaces just those partitions. Arms
    depend on transaction_id alone, so untouched partitions stay equal to a
    full rebuild. The mark advances only after the write, so a rerun after a
    stop repeats the same idempotent overwrite. Returns rows rewritten.
    """
    mark = None
    if path_exists(spark, watermark_path):
        mark = spark.read.schema(WATERMARK_SCHEMA).parquet(watermark_path).first()
        mark = mark["refreshed_through"] if mark else None
    fresh = bronze if mark is None else bronze.where(F.col("ingested_at") > F.lit(str(mark)).cast("timestamp_ntz"))
    changed_dates = [row["date"] for row in fresh.select("date").distinct().collect()]
    affected = bronze.where(F.col("date").isin(changed_dates))
    written = write_path(
        enrich_silver(affected, policy),
        silver_path,
        mode="overwrite",
        partition_by=["date"],
        dynamic_partitions=True,
    )
    high = bronze.agg(F.max("ingested_at").alias("refreshed_through"))
    write_path(high, watermark_path, mode="overwrite")
    return written


def write_gold(silver: DataFrame, gold_path: str) -> int:
    return write_path(
        experiment_metrics(silver).orderBy("category", "experiment_group"), gold_path
    )


def write_power(silver: DataFrame, power_path: str, **params) -> int:
    return write_path(power_table(silver, **params), power_path)


def write_plan(power: DataFrame, plan_path: str, **params) -> int:
    return write_path(sequential_plan(power, **params), plan_path)


def write_results(silver: DataFrame, plan: DataFrame, results_path: str) -> int:
    return write_path(sequential_results(silver, plan), results_path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
