"""Charges that were delivered against those expected, and running totals in large groups."""

from __future__ import annotations

import datetime as dt
import random

from outlay import schemas
from outlay.operators.reconciliation import delivered_charges, expected_charges, reconcile_charges
from outlay.operators.running import with_running_total

ROSTER = "company string, department string, tool string, monthly_price bigint"


def _feed(spark, rows):
    """Made-up deliveries; rows are (file, company, tool, amount, date)."""
    full = [(f, i, None, c, "Sales", "Software", t, a, d, "subscription") for i, (f, c, t, a, d) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.SOURCES["subscription_feed"])


def _reconciled(spark, roster, rows):
    delivered = delivered_charges(_feed(spark, rows))
    found = reconcile_charges(expected_charges(spark.createDataFrame(roster, ROSTER), delivered), delivered).collect()
    return {(r.company, r.merchant, r.date and r.date.isoformat()): tuple(r)[4:] for r in found}


def test_every_kind_of_wrong_charge_is_found(spark):
    roster = [("A", "Sales", "Mail", 10), ("A", "Sales", "Chat", 5), ("B", "Sales", "Mail", 10)]
    found = _reconciled(spark, roster, [
        ("jan.csv", "A", "Mail", 10, "2025-01-01"),
        ("jan.csv", "A", "Chat", 4, "2025-01-01"),
        ("jan.csv", "A", "Wiki", 7, "2025-01-01"),
        ("jan.csv", "B", "Mail", None, "2025-01-01"),
        ("jan_resend.csv", "A", "Mail", 10, "2025-01-01"),
        ("stray.txt", "B", "Mail", 10, "2025-01-01"),
        # Nothing came for February.
        ("mar.csv", "A", "Mail", 10, "2025-03-01"),
        ("mar.csv", None, "Mail", 10, "2025-03-01"),
        ("mar.csv", "A", "Mail", 10, "soon"),
    ])
    feb = {(c, t, "2025-02-01"): (1, 0, p, 0.0, "missing") for c, _, t, p in roster}
    assert found == feb | {
        ("A", "Mail", "2025-01-01"): (1, 2, 10.0, 20.0, "repeated"),
        ("A", "Chat", "2025-01-01"): (1, 1, 5.0, 4.0, "amount_differs"),
        ("A", "Wiki", "2025-01-01"): (0, 1, 0.0, 7.0, "unexpected"),
        ("B", "Mail", "2025-01-01"): (1, 1, 10.0, 0.0, "amount_differs"),
        ("A", "Mail", "2025-03-01"): (1, 1, 10.0, 10.0, "match"),
        ("A", "Chat", "2025-03-01"): (1, 0, 5.0, 0.0, "missing"),
        ("B", "Mail", "2025-03-01"): (1, 0, 10.0, 0.0, "missing"),
        (None, "Mail", "2025-03-01"): (0, 1, 0.0, 10.0, "unexpected"),
        ("A", "Mail", None): (0, 1, 0.0, 10.0, "unexpected"),
    }


def test_nothing_is_expected_without_a_delivery(spark):
    assert _reconciled(spark, [("A", "Sales", "Mail", 10)], [("stray.txt", "A", "Mail", 10, "2025-01-01")]) == {}


def test_running_totals_of_a_group_with_most_rows(spark):
    rng = random.Random(8)
    day = lambda: dt.date(2025, 1, rng.randint(1, 28))
    rows = [("big" if rng.random() < 0.9 else rng.choice(["small", None]), day(), i, rng.randint(-500, 5000)) for i in range(20_000)]
    rows += [("copies", dt.date(2025, 1, 1), 7, 3)] * 3000
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "company string, day date, id int, cents bigint").repartition(5)
    found = with_running_total(frame, ["company"], ["day", "id"], "cents")
    # The group with most rows is summed in several tasks.
    plan = found._jdf.queryExecution().toString()
    assert "hashpartitioning(_group" in plan and "hashpartitioning(company" not in plan
    expected, last = [], {}
    for company, d, i, cents in sorted(rows, key=lambda r: (r[0] or "", r[1], r[2])):
        n, total = last.get(company, (0, 0))
        last[company] = n + 1, total + cents
        expected.append((company, d, i, cents, *last[company]))
    order = lambda r: (r[0] or "", r[4])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected, key=order)
    assert with_running_total(frame.limit(0), ["company"], ["day"], "cents").collect() == []
