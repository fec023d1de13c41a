"""Charges paid twice or filed wrongly, and rejected rows that come back into bronze."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from outlay import schemas
from outlay.operators.charge_reviews import misfiled_charges, repeated_charges
from outlay.plans import ingest

LEDGER = "transaction_id string, company string, department string, merchant string, amount double, date date, type string"


def _followed(rows, max_days):
    """The repeats among ``rows``, found by walking through each row of alike charges."""
    found, last = {}, {}
    for tid, *alike, day, _ in sorted((r for r in rows if r[3] and r[5] and (r[4] or 0) > 0), key=lambda r: (r[5], r[0])):
        first, copy, before = last.get(tuple(alike), (None, 0, dt.date.min))
        if first and (day - before).days <= max_days:
            found[tid] = first, copy + 1
            last[tuple(alike)] = first, copy + 1, day
        else:
            last[tuple(alike)] = tid, 1, day
    return found


@pytest.mark.parametrize("max_days", [0, 3])
def test_repeats_equal_a_walk_through_all_charges(spark, max_days):
    rng = random.Random(4)
    day = lambda: rng.choice([None, *[dt.date(2025, 1, 1) + dt.timedelta(rng.randint(0, 90)) for _ in range(20)]])
    rows = [
        (f"t{i}", rng.choice("AB"), rng.choice(["Sales", None]), rng.choice(["Mail", "Chat", None]), rng.choice([5.0, 7.5, -1.0, None]), day(), "x")
        for i in range(600)
    ]
    # Most charges are alike and of one day.
    rows += [(f"u{i}", "A", None, "Taxi", 9.0, dt.date(2025, 2, 1), "x") for i in range(2000)]
    rng.shuffle(rows)
    found = repeated_charges(spark.createDataFrame(rows, LEDGER), max_days).collect()
    assert {r.transaction_id: (r.first_transaction_id, r.copy_no) for r in found} == _followed(rows, max_days)
    assert len(found) == len({r.transaction_id for r in found}) > 1999


def test_the_usual_category_is_the_most_frequent_then_the_smallest(spark):
    filed = [("Mail", "Software")] * 3 + [("Mail", "Misc"), ("Mail", None), ("Taxi", "Travel"), ("Taxi", "Misc"), (None, "Misc"), ("New", None)]
    rows = [(f"t{i}", "A", "Sales", m, 1.0, None, "x", c) for i, (m, c) in enumerate(filed)]
    found = misfiled_charges(spark.createDataFrame(rows, f"{LEDGER}, category string")).collect()
    assert sorted((r.transaction_id, r.category or "", r.usual_category, r.usual_share) for r in found) == [
        ("t3", "Misc", "Software", 0.75), ("t4", "", "Software", 0.75), ("t5", "Travel", "Misc", 0.5)
    ]


def _feed(spark, dates):
    """Made-up card rows with the given dates and amounts."""
    at = dt.datetime(2025, 4, 1)
    names = [f.name for f in schemas.CARD_TXNS.fields]
    row = lambda i, d, a: {"transaction_id": f"t{i}", "company": "A", "date": d, "amount": a, "type": "transaction", "ingested_at": at}
    return spark.createDataFrame([tuple(row(i, d, a).get(n) for n in names) for i, (d, a) in enumerate(dates)], schemas.CARD_TXNS)


def test_recovery_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    bronze, quarantine = f"{tmp_path}/bronze", f"{tmp_path}/quarantine"
    first = [("2025-03-01", 1.0), ("2025/03/09", 2.0), ("09.03.2025", 3.0), ("31.02.2025", 4.0), ("9.3.2025", 5.0), ("2025/03/09", None)]
    ingest.ingest_card_feed(_feed(spark, first), bronze, quarantine, "one")
    # Nothing of this load stays in quarantine.
    ingest.ingest_card_feed(_feed(spark, [("01.04.2025", 6.0)]), bronze, quarantine, "two")
    write, calls = ingest.write_path, []

    def stopping(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped between bronze and quarantine")
        return write(*args, **kwargs)

    monkeypatch.setattr(ingest, "write_path", stopping)
    with pytest.raises(RuntimeError, match="stopped between"):
        ingest.recover_quarantined(spark, bronze, quarantine)
    monkeypatch.undo()
    assert ingest.recover_quarantined(spark, bronze, quarantine) == 3
    assert ingest.recover_quarantined(spark, bronze, quarantine) == 0
    amounts = lambda rows: sorted((r.amount or 0, str(r.date)) for r in rows.collect())
    assert amounts(ingest.read_recovered(spark, bronze)) == [(2.0, "2025-03-09"), (3.0, "2025-03-09"), (6.0, "2025-04-01")]
    assert amounts(ingest.read_bronze(spark, bronze)) == [(1.0, "2025-03-01"), (2.0, "2025-03-09"), (3.0, "2025-03-09"), (6.0, "2025-04-01")]
    left = ingest.read_quarantine(spark, quarantine)
    assert amounts(left) == [(0, "2025/03/09"), (4.0, "31.02.2025"), (5.0, "9.3.2025")]
    assert {r.reason for r in left.collect()} == {"bad_date"}
