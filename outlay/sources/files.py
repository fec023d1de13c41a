"""Delivered files: choosing the most recent delivery by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outlay.functions.dates import iso_date

DELIVERY_SUFFIX = ".csv"
DELIVERY_COLUMNS = ["employee", "company", "department", "category", "merchant", "amount", "date", "type"]


def latest_delivery_rows(feed: DataFrame, suffix: str = DELIVERY_SUFFIX) -> DataFrame:
    """Rows of the delivered file with the greatest name among '<suffix>' files.

    Names compare in plain character order ('x_9.csv' beats 'x_10.csv'),
    the suffix test is case sensitive, and no candidate gives no rows. The
    greatest name is a one-row aggregate joined back on file_name, which is
    planned as a broadcast hash join.
    """
    candidates = feed.where(F.col("file_name").endswith(suffix))
    latest = candidates.agg(F.max("file_name").alias("file_name"))
    chosen = candidates.join(F.broadcast(latest), "file_name", "inner")
    return chosen.select(
        *[iso_date(F.col("date")).alias("date") if c == "date" else F.col(c) for c in DELIVERY_COLUMNS]
    )


def latest_csv_path(spark: SparkSession, directory: str, suffix: str = DELIVERY_SUFFIX) -> str | None:
    """Path of the file or folder directly below ``directory`` with the greatest
    name ending in ``suffix``, or None when there is none or no such directory."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(directory)
    storage = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not storage.exists(folder):
        return None
    paths = {entry.getPath().getName(): entry.getPath().toString() for entry in storage.listStatus(folder)}
    # Names with these first characters are unfinished or internal to Spark.
    names = [name for name in paths if name.endswith(suffix) and name[0] not in "._"]
    return paths[max(names)] if names else None


def latest_csv_scan(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Read only the most recent CSV delivery in ``directory``, with a header.

    With no delivery the result is empty with the given schema.
    """
    path = latest_csv_path(spark, directory)
    if path is None:
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
