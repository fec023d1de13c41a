"""Tables with many rows are shuffled only where a job needs it."""

from __future__ import annotations

import os

import pytest

from outlay import schemas
from outlay.operators.anomalies import enrich_ledger
from outlay.operators.charge_reviews import misfiled_charges
from outlay.operators.spelling import conform_card_text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _stored(df, path):
    df.coalesce(1).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@pytest.fixture
def broadcast_limit(spark):
    """Sets the size below which Spark broadcasts a table, until the test ends."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    yield lambda size: spark.conf.set(key, size)
    spark.conf.set(key, old)


def _cards(spark, path):
    # Made-up rows: many charges of few merchants.
    values = {"transaction_id": "sha2(string(id), 256)", "merchant": "string(id % 5)", "category": "string(id % 3)", "amount": "double(id)"}
    columns = [f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in schemas.LEDGER.fields]
    return _stored(spark.range(5000).selectExpr(*columns), f"{path}/cards")


def test_cards_are_respelt_where_they_lie(spark, tmp_path):
    merchants = _stored(spark.createDataFrame([("Meals", "Acme")], "category string, merchant string"), f"{tmp_path}/merchants")
    assert "SortMergeJoin" not in _plan(conform_card_text(_cards(spark, tmp_path), merchants))


def test_cards_meet_usual_categories_where_they_lie(spark, tmp_path, broadcast_limit):
    broadcast_limit("20k")
    found = misfiled_charges(_cards(spark, tmp_path))
    assert "SortMergeJoin" not in _plan(found)
    assert found.count() > 0


def test_ledger_meets_merchant_baselines_where_it_lies(spark, tmp_path, broadcast_limit):
    broadcast_limit("20k")
    enriched = enrich_ledger(_cards(spark, tmp_path))
    assert "SortMergeJoin" not in _plan(enriched)
    assert enriched.where("merchant_mean is not null").count() == 5000
