"""Catalog jobs: lookup tables and the cashback policy as typed, replaceable tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outlay import schemas
from outlay.sources.sinks import count_rows_of, create_database

COUNT_SCHEMA = "table_name string, rows bigint"


def _create_if_absent(spark: SparkSession, table: str, schema: StructType, path: str) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{path}'")


def replace_contents(spark: SparkSession, df: DataFrame, table: str, path: str) -> int:
    """Create ``table`` if absent, then replace its whole contents with ``df``.

    Returns the rows stored, counted during the write. A rerun leaves the
    same contents, never duplicated rows.
    """
    _create_if_absent(spark, table, df.schema, path)
    target = [f.name for f in spark.table(table).schema.fields]
    counted, observation = count_rows_of(df.select(*target))
    counted.write.insertInto(table, overwrite=True)
    return int(observation.get.get("rows", 0))


def load_reference_tables(
    spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str
) -> DataFrame:
    """Copy each lookup table unchanged into ``database``; one (table_name, rows) per table."""
    create_database(spark, database, location)
    counts = [
        (name, replace_contents(spark, df, f"{database}.{name}", f"{location}/{name}"))
        for name, df in tables.items()
    ]
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def typed_policy(policy: DataFrame) -> DataFrame:
    """The policy with its declared column types (text, double, dates, text)."""
    return policy.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CASHBACK_POLICY.fields]
    )


def load_cashback_policy(
    spark: SparkSession, policy: DataFrame, database: str, location: str, table: str = "ref_cashback_policy"
) -> DataFrame:
    """Replace the stored policy with the typed input rows; returns the stored table."""
    create_database(spark, database, location)
    name = f"{database}.{table}"
    replace_contents(spark, typed_policy(policy), name, f"{location}/{table}")
    return spark.table(name)
