"""Loading the raw card feed into bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from outlay import schemas
from outlay.operators.ingest import (
    batch_rows,
    bronze_rows,
    keep_latest_delivery,
    newest_first,
    quarantine_rows,
    recoverable_date,
)
from outlay.operators.spelling import conform_card_text, unknown_merchants
from outlay.sources.sinks import path_exists, write_path

# Each load goes to its own sub-partition below the date, so replaying a
# load replaces exactly the files that load wrote.
LOAD_COLUMN = "load_id"
BRONZE_ON_DISK = StructType(schemas.BRONZE.fields + [StructField(LOAD_COLUMN, StringType(), True)])
CONFORMED = StructType(schemas.BRONZE.fields + [StructField("merchant_known", BooleanType(), True)])
# The bronze-by-id table lies in hash buckets of transaction_id.
BUCKET_COLUMN = "id_bucket"
BY_ID_ON_DISK = StructType(schemas.BRONZE.fields + [StructField(BUCKET_COLUMN, StringType(), True)])
# A merge deals the rows of each bucket into this many parts, again by id.
PART_COLUMN, PARTS = "id_part", 4
# Marks the bronze partitions of rows that came from a load's quarantine.
RECOVERED = "-recovered"
QUARANTINE_ON_DISK = StructType(
    schemas.QUARANTINE.fields + [StructField(LOAD_COLUMN, StringType(), True)]
)


def ingest_card_feed(
    raw: DataFrame, bronze_path: str, quarantine_path: str, load_id: str
) -> dict[str, int]:
    """Append the valid rows of one feed load to bronze and quarantine the rest.

    Bronze is partitioned by date, and each load writes below its own
    ``load_id`` partition with dynamic overwrite: a new load id appends,
    while re-running the same load id (a resume after a failure) replaces
    what that load wrote before, so no row is stored twice.
    """
    tagged = F.lit(load_id).alias(LOAD_COLUMN)
    bronze = write_path(
        bronze_rows(raw).select("*", tagged),
        bronze_path,
        mode="overwrite",
        partition_by=["date", LOAD_COLUMN],
        dynamic_partitions=True,
    )
    quarantined = write_path(
        quarantine_rows(raw).select("*", tagged),
        quarantine_path,
        mode="overwrite",
        partition_by=[LOAD_COLUMN],
        dynamic_partitions=True,
    )
    return {"bronze": bronze, "quarantine": quarantined}


def append_card_batches(batches: DataFrame, bronze_path: str) -> int:
    """Append end-of-day batches to bronze as they are; a batch given again is stored again."""
    return write_path(batch_rows(batches), bronze_path, mode="append", partition_by=["date"])


def read_bronze(spark: SparkSession, bronze_path: str, load_id: str | None = None) -> DataFrame:
    """Bronze rows, optionally of one load only (pruned to that partition)."""
    df = spark.read.schema(BRONZE_ON_DISK).parquet(bronze_path)
    if load_id is not None:
        df = df.where(F.col(LOAD_COLUMN) == F.lit(load_id))
    return df.select(*schemas.BRONZE_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rejected rows. A row without a reason only marks a load that has none left."""
    df = spark.read.schema(QUARANTINE_ON_DISK).parquet(quarantine_path).where("reason IS NOT NULL")
    return df.select(*[f.name for f in schemas.QUARANTINE.fields])


def recover_quarantined(spark: SparkSession, bronze_path: str, quarantine_path: str) -> int:
    """Move rejected rows whose date is only written in another way into bronze; returns their number.

    The rows of each load go to bronze partitions of their own, and only then
    does the load's quarantine lose them. A run that stops anywhere can be
    started again: loads still in quarantine replace what they wrote to bronze
    before, and finished loads have nothing left to move.
    """
    rejected = spark.read.schema(QUARANTINE_ON_DISK).parquet(quarantine_path).where("reason IS NOT NULL")
    day = recoverable_date(F.col("date"), F.col("amount"))
    moved = rejected.where(day.isNotNull())
    loads = [r[0] for r in moved.select(LOAD_COLUMN).distinct().collect()]
    count = 0
    for load in loads:
        of_load = F.col(LOAD_COLUMN) == F.lit(load)
        rows = bronze_rows(moved.where(of_load).withColumn("date", day.cast("string")))
        count += write_path(
            rows.withColumn(LOAD_COLUMN, F.lit(f"{load}{RECOVERED}")),
            bronze_path,
            partition_by=["date", LOAD_COLUMN],
            dynamic_partitions=True,
        )
        # The marking row makes Spark replace the partition even if nothing else is left in it.
        mark = spark.createDataFrame([(load,)], f"{LOAD_COLUMN} string")
        left = rejected.where(of_load & day.isNull()).unionByName(mark, allowMissingColumns=True)
        write_path(left, quarantine_path, partition_by=[LOAD_COLUMN], dynamic_partitions=True)
    return count


def read_recovered(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze rows that came out of quarantine."""
    df = spark.read.schema(BRONZE_ON_DISK).parquet(bronze_path)
    return df.where(F.col(LOAD_COLUMN).endswith(RECOVERED)).select(*schemas.BRONZE_COLUMNS)


def conform_bronze(bronze: DataFrame, merchants: DataFrame, conformed_path: str, unknown_path: str) -> int:
    """Store card rows spelt as the lookups do, and the unknown merchants with their row counts.

    The counts are read from the stored rows, so the rows are respelt once.
    """
    stored = write_path(conform_card_text(bronze, merchants), conformed_path)
    write_path(unknown_merchants(read_conformed(bronze.sparkSession, conformed_path)), unknown_path)
    return stored


def read_conformed(spark: SparkSession, conformed_path: str) -> DataFrame:
    return spark.read.schema(CONFORMED).parquet(conformed_path)


def _bucket(id_hash: Column, buckets: int) -> Column:
    """The bucket of an id: its number and the number of all buckets."""
    return F.format_string(f"%05d-of-{buckets:05d}", F.pmod(id_hash, F.lit(buckets)))


def _by_id(spark: SparkSession, table_path: str) -> DataFrame:
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], BY_ID_ON_DISK)
    return spark.read.schema(BY_ID_ON_DISK).parquet(table_path)


def read_bronze_by_id(spark: SparkSession, table_path: str) -> DataFrame:
    """The bronze-by-id table; empty before the first load."""
    return _by_id(spark, table_path).select(*schemas.BRONZE_COLUMNS)


def _changed_buckets(stored: DataFrame, incoming: DataFrame, buckets: int) -> list[str]:
    """Buckets to which a load brings a new id or a delivery that may replace the stored one.

    Only hashes of the ids and rows are shuffled, with the load times. Of two
    deliveries loaded at the same time the hashes don't tell which one is kept,
    so a different one counts as a change.
    """
    rest = [c for c in schemas.BRONZE_COLUMNS if c not in ("transaction_id", "ingested_at")]
    # Hashes skip nulls, so where they stand is hashed as well.
    content = F.xxhash64(*[part for c in rest for part in (F.col(c), F.col(c).isNull())])
    ids = [F.xxhash64("transaction_id").alias("id_hash"), F.hash("transaction_id").alias("id_check")]
    order = newest_first().alias("at")
    known = stored.select(*ids, F.struct(order, content.alias("row")).alias("kept"))
    # The least and the greatest hash among the load's latest deliveries of an id.
    new = incoming.select(
        *ids,
        F.struct(order, content.alias("row")).alias("least"),
        F.struct(order, F.bitwise_not(content).alias("row")).alias("greatest"),
    )
    per_id = (
        new.unionByName(known, allowMissingColumns=True)
        .groupBy("id_hash", "id_check")
        .agg(*[F.min(c).alias(c) for c in ("least", "greatest", "kept")])
    )
    same = (F.col("least") == F.col("kept")) & (F.bitwise_not("greatest.row") == F.col("kept.row"))
    settled = F.col("kept").isNotNull() & ((F.col("least.at") > F.col("kept.at")) | same)
    changed = per_id.where(F.col("least").isNotNull() & ~settled)
    return [r[0] for r in changed.select(_bucket(F.col("id_hash"), buckets)).distinct().collect()]


def upsert_bronze_by_id(
    spark: SparkSession, incoming_raw: DataFrame, table_path: str, quarantine_path: str, load_id: str, buckets: int = 64
) -> int:
    """Merge a feed load into the bronze-by-id table; returns the table's row count.

    Valid rows are merged by transaction_id: an incoming row replaces the
    stored one when the keep-latest rule prefers it, new ids are inserted and
    nothing is deleted. Invalid rows are quarantined under the load id.

    The table lies in hash buckets of the id, ``buckets`` of them if the load
    is its first. Only buckets whose rows may change are replaced, so a small
    load leaves most files untouched and a repeated one all of them. Spark replaces buckets one by one once
    all new files are written, so a load that fails before leaves the table as
    it was. If the driver is lost at that very moment, the rows of the bucket
    in hand are still in the table's ``.spark-staging`` folder.
    """
    write_path(
        quarantine_rows(incoming_raw).withColumn(LOAD_COLUMN, F.lit(load_id)),
        quarantine_path,
        mode="overwrite",
        partition_by=[LOAD_COLUMN],
        dynamic_partitions=True,
    )
    stored = _by_id(spark, table_path)
    some = stored.select(BUCKET_COLUMN).first()
    buckets = int(some[0][-5:]) if some else buckets
    bucket = _bucket(F.xxhash64("transaction_id"), buckets).alias(BUCKET_COLUMN)
    part = F.pmod(F.hash("transaction_id"), F.lit(PARTS)).alias(PART_COLUMN)
    incoming = bronze_rows(incoming_raw).select("*", bucket)
    if some:
        changed = F.col(BUCKET_COLUMN).isin(_changed_buckets(stored, incoming, buckets))
        stored, incoming = stored.where(changed), incoming.where(changed)
    sizes = [r["count"] for r in incoming.groupBy(BUCKET_COLUMN, part).count().collect()]
    if sizes:
        rows = stored.unionByName(incoming).select("*", part)
        # One shuffle does for merging and writing, unless a few ids have so many
        # deliveries that these must be combined before they meet.
        even = max(sizes) * buckets * PARTS <= 2 * sum(sizes)
        if even:
            rows = rows.repartition(BUCKET_COLUMN, PART_COLUMN)
        merged = keep_latest_delivery(rows, BUCKET_COLUMN, PART_COLUMN).drop(PART_COLUMN)
        write_path(merged, table_path, partition_by=[BUCKET_COLUMN], dynamic_partitions=True, gather=not even)
    return read_bronze_by_id(spark, table_path).count()
