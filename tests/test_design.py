"""Sample sizes and boundaries against independently computed values."""

from __future__ import annotations

import pytest

from outlay.functions.normal import obrien_fleming_z, pocock_z
from outlay.functions.power import exact_sample_size
from outlay.operators import design

# Exact per-arm n at alpha 0.05 and power 0.8, by direct integration of the
# noncentral t distribution.
EXACT_N = {0.05: 6280.0489, 0.1: 1570.7330, 0.125: 1005.6154, 1 / 6: 566.0799,
           0.2: 393.4057, 0.5: 63.7656, 0.8: 25.5246}


@pytest.mark.parametrize("d", sorted(EXACT_N))
def test_exact_sample_size(d):
    assert exact_sample_size(d) == pytest.approx(EXACT_N[d], abs=1e-3)


def test_sample_size_column_rounds_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", 0.05), ("b", 0.1), ("c", 0.125), ("d", 0.2), ("e", 0.5), ("f", 0.8), ("g", None),
         ("h", 0.0), ("i", -0.2)],
        "category string, effect_size double",
    )
    got = {r.category: r.n_per_group for r in design.sample_size(df).collect()}
    assert got == {"a": 6280, "b": 1571, "c": 1006, "d": 393, "e": 64, "f": 26, "g": None,
                   "h": None, "i": 393}


def test_boundaries():
    assert pocock_z(0.05, 5) == pytest.approx([2.568763] * 5, abs=1e-6)
    assert obrien_fleming_z(0.05, 5) == pytest.approx(
        [1.590139, 1.756184, 1.848364, 1.911801, 1.959964], abs=1e-6
    )
    with pytest.raises(ValueError):
        pocock_z(1.5, 5)


def test_baseline_effect_and_rounding(spark):
    silver = spark.createDataFrame(
        [("Meals", 10.0), ("Meals", 20.0), ("Meals", 30.0), ("Solo", 5.0), (None, 1.0), (None, 3.0)],
        "category string, amount double",
    )
    rows = {r.category: r for r in design.effect_size(design.category_baseline(silver)).collect()}
    assert rows["Meals"].mean_amount == 20.0 and rows["Meals"].std_amount == 10.0
    assert rows["Meals"].mde == pytest.approx(1.0) and rows["Meals"].effect_size == pytest.approx(0.1)
    assert rows["Solo"].std_amount is None and rows["Solo"].effect_size is None
    assert rows[None].mean_amount == 2.0
