"""Scans of the input tables against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from outlay import schemas


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def check_schema(actual: StructType, declared: StructType, name: str) -> None:
    """Raise unless every declared column is stored with exactly its declared type."""
    stored = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name!r} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is stored as "
                f"{stored[field.name].simpleString()}, declared "
                f"{field.dataType.simpleString()}"
            )


def read_parquet_table(
    spark: SparkSession, path: str, declared: StructType, name: str | None = None
) -> DataFrame:
    """Read a Parquet table whole, verify its schema and project the declared columns.

    A column stored with another type is an error rather than a silent cast,
    so a changed upstream feed stops the job instead of corrupting it.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, name or path)
    return df.select(*[f.name for f in declared.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the named input tables from a folder of Parquet tables."""
    return read_parquet_table(
        spark, table_path(base_dir, name), schemas.SOURCES[name], name
    )


def table_scan(spark: SparkSession, base_dir: str, name: str = "card_txns") -> DataFrame:
    """Every row of a named input table, exactly as stored."""
    return read_source(spark, base_dir, name)
