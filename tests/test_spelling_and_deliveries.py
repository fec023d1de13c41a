"""Respelling the card feed, and monthly deliveries of the spend report's data."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from outlay import schemas
from outlay.operators.spelling import conform_card_text, unknown_merchants
from outlay.plans.report_deliveries import deliver_months, load_latest_report

MERCHANTS = [("Meals", "Café Uno"), ("Meals", "ACME"), ("Travel", "Acme"), ("Travel", " Padded")]


def _cards(spark, rows):
    return spark.createDataFrame(rows, "id int, merchant string, category string, department string")


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_known_spellings_stay_and_others_follow_them(spark, threshold):
    # Lookups are joined alike whether they can be broadcast or not.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        merchants = spark.createDataFrame(MERCHANTS, "category string, merchant string")
        cards = _cards(spark, [
            (0, "CAFÉ UNO ", "meals", " hr"), (1, "Acme", "Travel", "HR"), (2, " acmE", " TRAVEL ", "sales"),
            (3, "Cafe Uno", "Misc", "Legal"), (4, None, None, None), (5, "Café  Uno", "Meals\t", "H R"),
            (6, "padded", "", ""), (7, "Cafe Uno", "Meals", "HR"),
        ])
        once = conform_card_text(cards, merchants)
        assert sorted(map(tuple, once.collect())) == [
            (0, "Café Uno", "Meals", "HR", True), (1, "Acme", "Travel", "HR", True), (2, "ACME", "Travel", "Sales", True),
            (3, "Cafe Uno", "Misc", "Legal", False), (4, None, None, None, False), (5, "Café  Uno", "Meals\t", "H R", False),
            (6, " Padded", "", "", True), (7, "Cafe Uno", "Meals", "HR", False),
        ]
        assert {tuple(r) for r in unknown_merchants(once).collect()} == {("Cafe Uno", 2), ("Café  Uno", 1)}
        twice = conform_card_text(once.drop("merchant_known"), merchants)
        assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _row(i: int, day: str | None, **texts) -> tuple:
    row = {"transaction_id": str(i), "date": day and dt.date.fromisoformat(day), "amount": 1.5, "is_policy_violation": False} | texts
    return tuple(row.get(c) for c in schemas.ENRICHED_COLUMNS)


def test_each_month_is_one_delivery_and_the_newest_is_loaded(spark, tmp_path):
    folder = f"{tmp_path}/deliveries"
    assert load_latest_report(spark, folder).collect() == []
    odd = _row(2, "2025-02-03", merchant='a "b",\n\r\nc', employee=" spaced ", company="", department=None)
    rows = [_row(1, "2025-01-31"), odd, odd, _row(3, None)]
    frame = spark.createDataFrame(rows, schemas.ENRICHED_LEDGER)
    names = ["enriched_2025-01.csv", "enriched_2025-02.csv"]
    assert deliver_months(frame, folder) == names and deliver_months(frame, folder) == names
    assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == names
    assert list(map(tuple, load_latest_report(spark, folder).collect())) == [odd, odd]
    # A later month replaces nothing, and names with another ending don't count.
    deliver_months(spark.createDataFrame([_row(4, "2025-03-01")], schemas.ENRICHED_LEDGER), folder)
    (tmp_path / "deliveries" / "zzz.CSV").write_text("not a delivery")
    assert [r.transaction_id for r in load_latest_report(spark, folder).collect()] == ["4"]
    # A single file is a delivery as well.
    header = ",".join(schemas.ENRICHED_COLUMNS)
    (tmp_path / "deliveries" / "enriched_2025-04.csv").write_text(f"{header}\n5{',' * (len(schemas.ENRICHED_COLUMNS) - 1)}\n")
    assert [r.transaction_id for r in load_latest_report(spark, folder).collect()] == ["5"]


def test_deliveries_are_gzipped_parts(spark, tmp_path):
    rows = spark.createDataFrame([_row(i, f"2025-0{1 + i % 2}-01") for i in range(20)], schemas.ENRICHED_LEDGER)
    for name in deliver_months(rows, f"{tmp_path}/deliveries"):
        parts = [part for part in os.listdir(tmp_path / "deliveries" / name) if part.startswith("part-")]
        assert parts and all(part.endswith(".csv.gz") for part in parts)
    assert load_latest_report(spark, f"{tmp_path}/deliveries").count() == 10
