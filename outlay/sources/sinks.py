"""Writing result tables: overwrite, append, schema evolution and CSV export.

Fact tables are Parquet folders, optionally registered in the catalog as
external tables over the same folder. Row counts come from an observed
metric of the write itself, so no second pass over the data is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


# The folder beside a table's own that holds every second of its contents.
SECOND_FOLDER = "__next"
# Tasks that write one partition where Spark can't choose their number.
SPREAD = 4


def _gathered(df: DataFrame, partition_by: Sequence[str] | None) -> DataFrame:
    """``df`` with the rows of one partition in few tasks, and those of a large one in more.

    The number of files then follows the size of the data. Rows are counted
    after this step, as the count of an empty result is lost before it.

    Spark ignores the hint without adaptive execution, which it turns off for
    micro-batches of streams. Every task would then write a file for each
    partition; so there each partition goes to at most SPREAD tasks.
    """
    if not partition_by:
        return df
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", *partition_by)
    rest = [c for c in df.columns if c not in partition_by]
    return df.repartition(*partition_by, F.pmod(F.xxhash64(*rest), F.lit(SPREAD)))


def _writer(df: DataFrame, mode: str, partition_by: Sequence[str] | None, fmt: str):
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def count_rows_of(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with an observed row count that its next action fills in."""
    observation = Observation()
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def write_path(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    dynamic_partitions: bool = False,
    gather: bool = True,
) -> int:
    """Write ``df`` to a folder and return the number of rows the write stored.

    With ``dynamic_partitions`` an overwrite replaces only the partitions
    present in ``df`` and leaves every other partition as it is. ``gather``
    is for rows of one partition that lie in many tasks; it shuffles them.
    """
    counted, observation = count_rows_of(_gathered(df, partition_by) if gather else df)
    writer = _writer(counted, mode, partition_by, fmt)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return int(observation.get.get("rows", 0))


def save_table(
    df: DataFrame,
    table: str,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> int:
    """Write ``df`` as the catalog table ``table`` stored at ``path``; return rows stored.

    In overwrite mode the table's whole contents and its schema are replaced,
    partitions absent from ``df`` included. The new contents go to a second
    folder beside ``path``, and back to the first one the next time. The
    catalog points to them once they are complete, so a write that fails leaves
    the table as it was.
    """
    spark = df.sparkSession
    counted, observation = count_rows_of(_gathered(df, partition_by))
    if mode != "overwrite" or not spark.catalog.tableExists(table):
        _writer(counted, mode, partition_by, fmt).option("path", path).saveAsTable(table)
        return int(observation.get.get("rows", 0))
    idle = path if _location(spark, table).endswith(SECOND_FOLDER) else f"{path}{SECOND_FOLDER}"
    _writer(counted, mode, partition_by, fmt).save(idle)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    divided = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING {fmt} {divided} LOCATION '{idle}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return int(observation.get.get("rows", 0))


def _location(spark: SparkSession, table: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return details.first()["data_type"]


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def add_missing_columns(spark: SparkSession, table: str, df: DataFrame) -> list[str]:
    """Widen ``table``'s schema with the columns of ``df`` it lacks; older rows read null."""
    existing = {f.name for f in spark.table(table).schema.fields}
    added = [f for f in df.schema.fields if f.name not in existing]
    if added:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns})")
    return [f.name for f in added]


def append_with_new_columns(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Append rows that may carry new columns, widening the table's schema first."""
    add_missing_columns(spark, table, df)
    target = [f.name for f in spark.table(table).schema.fields]
    aligned = df.select(
        *[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in target]
    )
    counted, observation = count_rows_of(aligned)
    counted.write.mode("append").insertInto(table)
    return int(observation.get.get("rows", 0))


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a table of the format exists at ``path``.

    False only for a missing folder or one without data files, as a write
    that never finished leaves it; any other problem is raised.
    """
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException as problem:
        if problem.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def export_csv(df: DataFrame, path: str, compression: str = "none") -> int:
    """Replace ``path`` with a CSV export: one header line, dates as yyyy-MM-dd,
    empty fields for nulls and quoting for text with separators or line breaks.

    With ``compression`` "gzip" the part files end in ``.csv.gz``; ``read_csv``
    and other CSV readers take them as they are.
    """
    counted, observation = count_rows_of(df)
    (
        counted.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", compression)
        .csv(path)
    )
    return int(observation.get.get("rows", 0))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV export back with declared types.

    An unquoted empty field is null and a quoted one (``""``) is the empty
    string. The parser hands unquoted empty fields over as ``nullValue`` and
    quoted ones as ``emptyValue``, so ``nullValue`` is a marker no export
    contains rather than the empty string, which would turn both into null.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
