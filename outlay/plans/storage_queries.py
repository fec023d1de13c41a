"""Named ingestion and storage queries over a folder of input tables.

Each function takes a Spark session and the folder that holds the input
tables, runs its job against tables below a fresh folder of the shared
checkpoint location and returns what the job stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay import schemas
from outlay.operators.ingest import batch_rows, quarantine_summary
from outlay.plans import inputs
from outlay.plans.catalog import load_cashback_policy, load_reference_tables
from outlay.plans.ingest import (
    append_card_batches,
    conform_bronze,
    ingest_card_feed,
    read_bronze,
    read_bronze_by_id,
    read_conformed,
    read_recovered,
    recover_quarantined,
    upsert_bronze_by_id,
)
from outlay.plans.sql_fragments import ISO_DATE, with_views
from outlay.sources.sinks import append_with_new_columns, create_database, save_table
from outlay.sources.tables import read_source, table_scan as scan_source
from outlay.sources.workspace import new_workspace

REFERENCE_TABLES = ("merchant_ref", "company_ref", "tool_prices", "tool_assignments")
SPLIT_AT = "2025-04-01 00:00:00"


def _database(spark: SparkSession, root: str) -> str:
    name = f"outlay_{uuid.uuid4().hex[:12]}"
    create_database(spark, name, f"{root}/{name}.db")
    return name


def _before_split() -> object:
    return F.col("ingested_at") < F.lit(SPLIT_AT).cast("timestamp_ntz")


def table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The raw card feed, whole, against its declared schema."""
    return scan_source(spark, tables, "card_txns")


def bronze_daily_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Append the day's valid rows to bronze, quarantine the rest; return this load's rows."""
    root = new_workspace(spark, "bronze")
    # Every run is a load of its own; only a resumed one would pass its old id.
    load_id = f"load-{uuid.uuid4().hex}"
    ingest_card_feed(inputs.card_feed(spark, tables), f"{root}/bronze", f"{root}/quarantine", load_id)
    return read_bronze(spark, f"{root}/bronze", load_id)


def bronze_append(spark: SparkSession, tables: str) -> DataFrame:
    """Append all card batches to bronze, then the latest once more, as a rerun of its day does."""
    path = f"{new_workspace(spark, 'bronze-append')}/bronze"
    batches = read_source(spark, tables, "card_batches")
    append_card_batches(batches, path)
    latest = batches.agg(F.max("batch_date")).first()[0]
    append_card_batches(batches.where(F.col("batch_date") == F.lit(latest)), path)
    columns = batch_rows(batches)
    return spark.read.schema(columns.schema).parquet(path).select(*columns.columns)


def bronze_upsert_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the feed into bronze by id in two loads, then merge everything again."""
    root = new_workspace(spark, "bronze-by-id")
    feed = inputs.card_feed(spark, tables)
    table, quarantine = f"{root}/bronze_by_id", f"{root}/quarantine"
    upsert_bronze_by_id(spark, feed.where(~_before_split()), table, quarantine, "late")
    upsert_bronze_by_id(spark, feed.where(_before_split()), table, quarantine, "early")
    upsert_bronze_by_id(spark, feed, table, quarantine, "all")
    return read_bronze_by_id(spark, table)


def card_text_conform(spark: SparkSession, tables: str) -> DataFrame:
    """Respell the card feed's merchants, categories and departments and list unknown merchants."""
    root = new_workspace(spark, "conformed")
    merchants = read_source(spark, tables, "merchant_ref")
    conform_bronze(inputs.bronze(spark, tables), merchants, f"{root}/cards", f"{root}/unknown_merchants")
    return read_conformed(spark, f"{root}/cards")


def ingest_quarantine_summary(spark: SparkSession, tables: str) -> DataFrame:
    return quarantine_summary(inputs.card_feed(spark, tables))


def quarantine_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the card feed, then bring rows whose date is merely written otherwise from quarantine into bronze."""
    root = new_workspace(spark, "recovery")
    bronze, quarantine = f"{root}/bronze", f"{root}/quarantine"
    ingest_card_feed(inputs.card_feed(spark, tables), bronze, quarantine, "feed")
    recover_quarantined(spark, bronze, quarantine)
    return read_recovered(spark, bronze)


def table_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """Write early bronze rows to a date-partitioned named table, then overwrite it whole."""
    root = new_workspace(spark, "overwrite")
    name = f"{_database(spark, root)}.bronze_daily_transactions"
    path = f"{root}/bronze_daily_transactions"
    bronze = inputs.bronze(spark, tables)
    save_table(bronze.where(_before_split()), name, path, partition_by=["date"])
    save_table(bronze, name, path, partition_by=["date"])
    return spark.table(name).select(*schemas.BRONZE_COLUMNS)


def schema_merge_write(spark: SparkSession, tables: str) -> DataFrame:
    """Write early bronze rows without memo, then append the rest with memo,
    widening the table's schema."""
    root = new_workspace(spark, "merge-schema")
    name = f"{_database(spark, root)}.bronze_daily_transactions"
    bronze = inputs.bronze(spark, tables)
    save_table(bronze.where(_before_split()).drop("memo"), name, f"{root}/bronze_daily_transactions")
    append_with_new_columns(spark, bronze.where(~_before_split()), name)
    return spark.table(name).select(*schemas.BRONZE_COLUMNS)


def reference_tables_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the lookup tables into catalog tables twice; the rerun leaves them unchanged."""
    root = new_workspace(spark, "reference")
    database = f"outlay_{uuid.uuid4().hex[:12]}"
    sources = {name: read_source(spark, tables, name) for name in REFERENCE_TABLES}
    load_reference_tables(spark, sources, database, f"{root}/{database}.db")
    return load_reference_tables(spark, sources, database, f"{root}/{database}.db")


def cashback_policy_load(spark: SparkSession, tables: str) -> DataFrame:
    """Store the typed cashback policy, replacing the previous one (run twice)."""
    root = new_workspace(spark, "policy")
    database = f"outlay_{uuid.uuid4().hex[:12]}"
    policy = inputs.policy(spark, tables)
    load_cashback_policy(spark, policy, database, f"{root}/{database}.db")
    return load_cashback_policy(spark, policy, database, f"{root}/{database}.db")


# Reference SQL (DuckDB) of the ingestion and storage queries.
_BRONZE_COLS = (
    "transaction_id, employee, company, department, category, merchant, amount, date, type, "
    "ingested_at, memo"
)
TABLE_SCAN_SQL = "SELECT * FROM card_txns"
BRONZE_SQL = with_views("SELECT * FROM bronze", "bronze")
BRONZE_APPEND_SQL = """WITH runs AS (
  SELECT * FROM card_batches
  UNION ALL SELECT * FROM card_batches WHERE batch_date = (SELECT max(batch_date) FROM card_batches))
SELECT transaction_id, employee, company, department, category, merchant,
       round_even(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 6)), 2)::DOUBLE AS amount,
       batch_date AS date, 'transaction' AS type
FROM runs"""
SCHEMA_MERGE_SQL = with_views(
    "SELECT "
    + _BRONZE_COLS.replace(
        "memo", f"CASE WHEN ingested_at < TIMESTAMP '{SPLIT_AT}' THEN NULL ELSE memo END AS memo"
    )
    + " FROM bronze",
    "bronze",
)
UPSERT_BY_ID_SQL = with_views(f"SELECT {_BRONZE_COLS} FROM latest", "latest")
# Dates in the two other formats that are read; a deviating text gives null.
_OTHER_DATE = """CASE WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(date, '%Y/%m/%d') AS DATE)
            WHEN regexp_full_match(date, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE) END"""
QUARANTINE_RECOVERY_SQL = f"""SELECT transaction_id, employee, company, department, category, merchant,
       round_even(amount, 2) AS amount, {_OTHER_DATE} AS date, type, ingested_at, memo
FROM card_txns WHERE amount IS NOT NULL AND {_OTHER_DATE} IS NOT NULL"""
_DEPARTMENTS = "SELECT unnest(['Engineering', 'Marketing', 'Sales', 'Finance', 'HR', 'Operations']) AS v"


def _respelt(column: str, known: str) -> str:
    return f"""coalesce((SELECT min(v) FROM ({known}) WHERE v = b.{column}),
         (SELECT min(v) FROM ({known}) WHERE lower(trim(v, ' ')) = lower(trim(b.{column}, ' '))), b.{column})"""


CARD_TEXT_CONFORM_SQL = with_views(
    f"""SELECT transaction_id, employee, company, {_respelt("department", _DEPARTMENTS)} AS department,
       {_respelt("category", "SELECT category AS v FROM merchant_ref")} AS category,
       {_respelt("merchant", "SELECT merchant AS v FROM merchant_ref")} AS merchant,
       amount, date, type, ingested_at, memo,
       EXISTS (SELECT 1 FROM merchant_ref WHERE lower(trim(merchant, ' ')) = lower(trim(b.merchant, ' '))) AS merchant_known
FROM bronze b""",
    "bronze",
)
QUARANTINE_SUMMARY_SQL = f"""WITH tagged AS (
  SELECT CAST(ingested_at AS DATE) AS load_day,
         CASE WHEN date IS NULL OR NOT regexp_full_match(date, '{ISO_DATE}')
                   OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
              WHEN amount IS NULL THEN 'null_amount' END AS reason
  FROM card_txns),
days AS (SELECT load_day, count(*) AS loaded FROM tagged GROUP BY load_day)
SELECT t.load_day, t.reason, count(*) AS rows, count(*) / any_value(d.loaded) AS share
FROM tagged t JOIN days d ON t.load_day = d.load_day
WHERE t.reason IS NOT NULL
GROUP BY t.load_day, t.reason"""
REFERENCE_TABLES_LOAD_SQL = """SELECT 'merchant_ref' AS table_name, count(*) AS rows FROM merchant_ref
UNION ALL SELECT 'company_ref', count(*) FROM company_ref
UNION ALL SELECT 'tool_prices', count(*) FROM tool_prices
UNION ALL SELECT 'tool_assignments', count(*) FROM tool_assignments"""
CASHBACK_POLICY_LOAD_SQL = "SELECT * FROM cashback_policy"
