"""Stored figures answer what the rows themselves would."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from outlay.operators import anomalies
from outlay.plans.ledger import add_to_merchant_figures, read_merchant_stats
from tests.compare import assert_same_rows


def _same(a, b, ordered=False):
    assert_same_rows(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()], ordered=ordered)


def test_figures_of_loads_add_up_to_a_full_rebuild(spark, tmp_path):
    # Large means with a small spread, where sums of squares in floating point go wrong.
    rows = spark.range(60_000).selectExpr(
        "id", "if(id % 7 = 0, 'far', 'near') as merchant", "if(id % 11 = 0, null, if(id % 7 = 0, 9e8, -3.0) + (id % 3) / 100) as amount"
    ).unionByName(spark.sql("select 0L as id, 'once' as merchant, 1.5D as amount union all select 0L, 'none', null union all select 0L, null, 2D"))
    path = f"{tmp_path}/figures"
    for load in (0, 1, 2, 1):
        add_to_merchant_figures(rows.where(F.col("id") % 3 == load), path, str(load))
    found = {r.merchant: r for r in read_merchant_stats(spark, path).collect()}
    expected = {r.merchant: r for r in anomalies.merchant_stats(rows).collect()}
    assert found.keys() == expected.keys()
    for merchant, r in expected.items():
        assert found[merchant].rows == r.rows
        assert found[merchant].merchant_mean == (r.merchant_mean and pytest.approx(r.merchant_mean, rel=1e-12))
    assert found["near"].merchant_std == pytest.approx(expected["near"].merchant_std, rel=1e-9)
    # Every third amount is a cent higher than the one before.
    assert found["far"].merchant_std == pytest.approx(0.00816, rel=0.01)
    assert found["once"].merchant_std is None and found["none"].merchant_mean is None
