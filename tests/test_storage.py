"""Sources and sinks: schema checks, CSV round trips, reruns and resumes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from outlay import schemas
from outlay.plans import experiment_queries
from outlay.plans.ingest import (
    ingest_card_feed,
    keep_latest_delivery,
    read_bronze_by_id,
    read_quarantine,
    upsert_bronze_by_id,
)
from outlay.plans.ledger import export_enriched, read_enriched_export
from outlay.sources import files, sinks, tables
from tests.compare import assert_same_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="outlay-test-")


def test_schema_mismatch_is_an_error(spark):
    path = os.path.join(_scratch(), "t")
    spark.createDataFrame([(1, "x")], "transaction_id bigint, employee string").write.parquet(path)
    with pytest.raises(tables.SchemaMismatch):
        tables.read_parquet_table(spark, path, schemas.CARD_TXNS, "card_txns")


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with separators, quotes, line breaks and edge spaces.
    texts = ['plain', 'a, b', 'say "hi"', 'two\nlines', ' padded ', '', None, 'Café 😀 中文']
    df = spark.createDataFrame(
        [(t, float(i) / 3, dt.date(2025, 1, 1 + i), i % 2 == 0) for i, t in enumerate(texts)],
        "memo string, amount double, date date, flag boolean",
    )
    path = os.path.join(_scratch(), "export")
    sinks.export_csv(df, path)
    assert sinks.export_csv(df, path) == len(texts)
    back = sinks.read_csv(spark, path, df.schema).collect()
    assert sorted(back, key=lambda r: r.date) == sorted(df.collect(), key=lambda r: r.date)


def test_enriched_export_is_gzipped_and_reads_back(spark):
    # Made-up merchants with separators, quotes and line breaks.
    merchants = [f' a, "b"\n\r\n{i} ' for i in range(50)]
    rows = [tuple({"merchant": m, "month": 2}.get(c) for c in schemas.ENRICHED_COLUMNS) for m in merchants]
    path = os.path.join(_scratch(), "export")
    for _ in range(2):
        assert export_enriched(spark.createDataFrame(rows, schemas.ENRICHED_LEDGER), path) == 50
    parts = [name for name in os.listdir(path) if name.startswith("part-")]
    assert parts and all(name.endswith(".csv.gz") for name in parts)
    assert sorted(map(str, read_enriched_export(spark, path).collect())) == sorted(map(str, spark.createDataFrame(rows, schemas.ENRICHED_LEDGER).collect()))


def test_latest_csv_file_by_name(spark):
    folder = _scratch()
    for name in ("x_9.csv", "x_10.csv", "z.txt"):
        with open(os.path.join(folder, name), "w") as handle:
            handle.write(f"file\n{name}\n")
    assert files.latest_csv_path(spark, folder).endswith("x_9.csv")
    rows = files.latest_csv_scan(spark, folder, "file string").collect()
    assert [r.file for r in rows] == ["x_9.csv"]


def test_latest_csv_delivery_may_be_a_folder(spark):
    folder = _scratch()
    assert files.latest_csv_path(spark, folder) is None
    for month in ("2025-06", "2025-07"):
        sinks.export_csv(spark.createDataFrame([(month,)], "month string"), os.path.join(folder, f"monthly_{month}.csv"))
    rows = files.latest_csv_scan(spark, folder, "month string").collect()
    assert [r.month for r in rows] == ["2025-07"]


def test_latest_delivery_rows_without_candidates(spark):
    feed = spark.createDataFrame([("a.txt", 1, None, "c", "d", "Software", "t", 1, "2025-01-01", "subscription")],
                                 schemas.SUBSCRIPTION_FEED)
    assert files.latest_delivery_rows(feed).count() == 0


def test_observed_row_count(spark):
    df = spark.range(123)
    assert sinks.write_path(df, os.path.join(_scratch(), "t")) == 123


def test_schema_merge_reads_new_column_as_null(spark):
    root = _scratch()
    sinks.create_database(spark, "merge_test", os.path.join(root, "db"))
    first = spark.createDataFrame([(1, "a")], "id bigint, name string")
    sinks.save_table(first, "merge_test.t", os.path.join(root, "t"))
    second = spark.createDataFrame([(2, "b", "memo")], "id bigint, name string, memo string")
    sinks.append_with_new_columns(spark, second, "merge_test.t")
    got = sorted(tuple(r) for r in spark.table("merge_test.t").collect())
    assert got == [(1, "a", None), (2, "b", "memo")]
    assert spark.table("merge_test.t").where(F.col("memo").isNull()).count() == 1


def test_keep_latest_delivery_matches_brute_force(spark):
    # Made-up deliveries: ties on load time broken by later columns, nulls
    # in those columns, and a large block of copies of one id.
    t = dt.datetime(2025, 3, 1, 8)
    base = ["e", "acme", "Sales", "Meals", "m", 1.0, dt.date(2025, 3, 1), "transaction", t, None]
    rows = [("dup", *base)] * 1500
    rows += [
        ("a", "e", "acme", None, "Meals", "m", 5.0, dt.date(2025, 3, 1), "transaction", t, None),
        ("a", "e", "acme", "Ops", "Meals", "m", 4.0, dt.date(2025, 3, 1), "transaction", t, "x"),
        ("a", "e", "acme", "Ops", "Meals", "m", 9.0, dt.date(2025, 3, 2), "transaction", t - dt.timedelta(hours=1), None),
        ("b", None, "acme", "Ops", "Meals", "m", 2.0, dt.date(2025, 3, 1), "transaction", t + dt.timedelta(hours=1), None),
        ("b", "z", "acme", "Ops", "Meals", "m", 1.0, dt.date(2025, 3, 1), "transaction", t + dt.timedelta(hours=1), None),
    ]
    df = spark.createDataFrame(rows, schemas.BRONZE).repartition(6)
    got = sorted(tuple(r) for r in keep_latest_delivery(df).collect())

    def order(row):
        rest = [row[i] for i in range(1, 9)] + [row[10]]
        return (-(row[9] - dt.datetime(1970, 1, 1)).total_seconds(), [(v is not None, v) for v in rest])

    best = {}
    for row in (tuple(r) for r in df.collect()):
        if row[0] not in best or order(row) < order(best[row[0]]):
            best[row[0]] = row
    assert got == sorted(best.values())


def test_a_small_merge_rewrites_few_files(spark, tmp_path):
    def feed(ids, day: str):
        # Made-up card rows; only the load time and a few columns matter.
        rows = spark.createDataFrame([(str(i), float(i), "2025-01-01", dt.datetime.fromisoformat(day)) for i in ids],
                                     "transaction_id string, amount double, date string, ingested_at timestamp_ntz")
        return rows.select(*[
            F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CARD_TXNS.fields
        ])

    table, bad = f"{tmp_path}/by_id", f"{tmp_path}/quarantine"
    files = lambda: {str(p) for p in (tmp_path / "by_id").rglob("*.parquet")}
    assert upsert_bronze_by_id(spark, feed(range(1000), "2025-01-02"), table, bad, "a", buckets=16) == 1000
    first = files()
    # The table keeps its buckets, whatever a later load asks for.
    assert upsert_bronze_by_id(spark, feed([5, 2000], "2025-01-03"), table, bad, "b", buckets=64) == 1001
    assert len(first - files()) <= 2 and len(files()) <= len(first) + 1
    assert upsert_bronze_by_id(spark, feed([5], "2025-01-01"), table, bad, "c") == 1001
    kept = {r.transaction_id: r.ingested_at.day for r in read_bronze_by_id(spark, table).collect()}
    assert kept["5"] == 3 and kept["2000"] == 3 and kept["6"] == 2


def test_a_merge_that_changes_nothing_rewrites_nothing(spark, tmp_path):
    def feed(ids: int, day: int, memo: str | None, id_sql: str = "cast(id as string)"):
        # Made-up card rows; only the load time and a few columns matter.
        values = {"transaction_id": id_sql, "amount": "1.5D", "date": "'2025-01-01'", "ingested_at": f"timestamp_ntz'2025-01-0{day}'"}
        rows = spark.range(ids).select("*", F.lit(memo).alias("memo"))
        return rows.select(*[
            F.expr("memo" if f.name == "memo" else values.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in schemas.CARD_TXNS.fields
        ])

    table, bad = f"{tmp_path}/by_id", f"{tmp_path}/quarantine"
    files = lambda: {str(p) for p in (tmp_path / "by_id").rglob("*.parquet")}
    memos = lambda: {(r.memo, r["count"]) for r in read_bronze_by_id(spark, table).groupBy("memo").count().collect()}
    merge = lambda rows: upsert_bronze_by_id(spark, rows, table, bad, "load", buckets=4)
    assert merge(feed(4000, 2, "b")) == 4000
    first = files()
    for unchanged in (feed(4000, 2, "b"), feed(4000, 1, "a"), feed(9, 2, "b").union(feed(9, 1, "c"))):
        assert merge(unchanged) == 4000 and files() == first
    # Of deliveries loaded at the same time the smaller stays, nulls first.
    assert merge(feed(2000, 2, "a").union(feed(4000, 2, "c")).union(feed(3000, 2, "b"))) == 4000
    assert memos() == {("a", 2000), ("b", 2000)}
    assert merge(feed(1000, 2, None)) == 4000 and memos() == {(None, 1000), ("a", 1000), ("b", 2000)}
    # Many deliveries without an id count as one transaction.
    assert merge(feed(5000, 3, "d", "if(id < 4500, null, cast(id as string))")) == 4501
    assert memos() == {(None, 1000), ("a", 1000), ("b", 2000), ("d", 501)}


@pytest.mark.parametrize("partition_by", [None, ["day"]])
def test_a_failed_overwrite_leaves_the_old_table(spark, partition_by):
    root = _scratch()
    name = f"replaced_{'days' if partition_by else 'whole'}"
    sinks.create_database(spark, name, os.path.join(root, "db"))
    rows = lambda n: spark.range(n).selectExpr("id", "date_add(DATE '2025-01-01', cast(id % 3 as int)) as day")
    save = lambda df: sinks.save_table(df, f"{name}.t", os.path.join(root, "t"), partition_by=partition_by)
    assert save(rows(9)) == 9
    broken = rows(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("lost input"))).otherwise(F.col("id")))
    for n in (2, 7, 1):
        with pytest.raises(Exception, match="lost input"):
            save(broken)
        assert save(rows(n)) == n
        assert sorted(map(tuple, spark.table(f"{name}.t").select("id", "day").collect())) == sorted(map(tuple, rows(n).collect()))
    # Replacing takes over the new schema as well.
    assert sinks.save_table(spark.range(3).toDF("other"), f"{name}.t", os.path.join(root, "t")) == 3
    assert spark.table(f"{name}.t").columns == ["other"] and spark.table(f"{name}.t").count() == 3


def test_results_replace_the_plan_stored_under_their_name(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    stored, results = experiment_queries.replace_table_as(spark, tables_dir), experiment_queries.sequential_results(spark, tables_dir)
    assert stored.columns == results.columns
    assert_same_rows(stored.columns, stored.collect(), results.columns, results.collect())


QUARANTINE_SQL = """SELECT *, CASE WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date' ELSE 'null_amount' END AS reason
FROM card_txns WHERE reason = 'bad_date' OR amount IS NULL"""
