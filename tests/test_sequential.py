"""Sequential analysis on hand-built rows: disjoint looks, all three decisions,
a missing arm and zero variance."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from outlay.operators import design, sequential

ARM_A = [10, 12, 20, 22, 10, 12, 5, 5, 7, 9, 99]
ARM_B = [20, 22, 10, 12, 11, 13, 5, 5]


def _silver(spark):
    start = dt.date(2025, 1, 1)
    rows = [
        (f"a{i:02d}", "Meals", "A", start + dt.timedelta(days=i), float(v))
        for i, v in enumerate(ARM_A)
    ] + [
        (f"b{i:02d}", "Meals", "B", start + dt.timedelta(days=i), float(v))
        for i, v in enumerate(ARM_B)
    ]
    return spark.createDataFrame(
        rows, "transaction_id string, category string, experiment_group string, date date, amount double"
    )


def _plan(spark, method):
    power = spark.createDataFrame([("Meals", 10)], "category string, n_per_group bigint")
    return design.sequential_plan(power, n_looks=5, alpha=0.05, method=method)


@pytest.mark.parametrize("method", ["pocock", "obrien_fleming", "POCOCK"])
def test_five_look_fixture(spark, method):
    out = sequential.sequential_results(_silver(spark), _plan(spark, method)).collect()
    assert [r.checkpoint_num for r in out] == [1, 2, 3, 4, 5]
    assert [(r.n_A, r.n_B) for r in out] == [(2, 2), (2, 2), (2, 2), (2, 2), (2, None)]
    assert [r.mean_A for r in out] == [11, 21, 11, 5, 8]
    assert [r.mean_B for r in out] == [21, 11, 12, 5, None]
    z = [r.z_statistic for r in out]
    assert z[0] == pytest.approx(7.071068, abs=1e-6)
    assert z[1] == pytest.approx(-7.071068, abs=1e-6)
    assert z[2] == pytest.approx(0.707107, abs=1e-6)
    assert z[3] is None and z[4] is None
    assert [r.decision for r in out] == ["efficacy", "futility", "continue", "continue", "continue"]


def test_rows_enter_at_most_one_look(spark):
    plan = _plan(spark, "pocock")
    matched = sequential.match_checkpoint(sequential.txn_number(_silver(spark)), plan)
    rows = matched.collect()
    assert len(rows) == len(ARM_A) + len(ARM_B)
    reqs = {r.checkpoint_num: r.transactions_req for r in plan.collect()}
    for r in rows:
        if r.checkpoint_num is None:
            assert r.txn_number > 10
        else:
            low = reqs.get(r.checkpoint_num - 1, 0)
            assert low < r.txn_number <= reqs[r.checkpoint_num]


def test_repeated_targets_go_to_earliest_look(spark):
    power = spark.createDataFrame([("Meals", 3)], "category string, n_per_group bigint")
    plan = design.sequential_plan(power, n_looks=5, method="pocock")
    assert [r.transactions_req for r in plan.orderBy("checkpoint_num").collect()] == [0, 1, 1, 2, 3]
    matched = sequential.match_checkpoint(sequential.txn_number(_silver(spark)), plan)
    looks = {(r.experiment_group, r.txn_number): r.checkpoint_num for r in matched.collect()}
    assert looks[("A", 1)] == 2 and looks[("A", 2)] == 4 and looks[("A", 3)] == 5
    assert looks[("A", 4)] is None


def test_numbering_equals_plain_window_under_skew(spark):
    # Made-up rows: one hot category and day holding most rows, with repeats.
    rows = [(f"{i % 700:04x}-{i}", "Meals", "A" if i % 3 else "B", dt.date(2025, 1, 1 + (i % 2)), float(i))
            for i in range(3000)]
    rows += [(f"x{i}", None, "A", dt.date(2025, 1, 5), 1.0) for i in range(20)]
    rows += [(f"txn-{i:06d}", "Travel", "B", dt.date(2025, 1, 3), 2.0) for i in range(500)]
    df = spark.createDataFrame(
        rows, "transaction_id string, category string, experiment_group string, date date, amount double"
    ).repartition(7)
    ours = {(r.transaction_id, r.amount): r.txn_number for r in sequential.txn_number(df).collect()}
    window = Window.partitionBy("category", "experiment_group").orderBy("date", "transaction_id")
    plain = df.withColumn("n", F.row_number().over(window)).collect()
    assert ours == {(r.transaction_id, r.amount): r.n for r in plain}


def test_numbering_spreads_a_block_of_copies(spark):
    # Made-up rows: one repeated delivery making up most of an arm, among distinct rows.
    copies = [("same-id", "Meals", "A", dt.date(2025, 1, 2), 5.0)] * 2000
    others = [(f"id{i:04d}", "Meals", "A", dt.date(2025, 1, 1 + i % 3), float(i)) for i in range(600)]
    df = spark.createDataFrame(
        copies + others,
        "transaction_id string, category string, experiment_group string, date date, amount double",
    ).repartition(5)
    numbered = sorted((r.txn_number, r.date, r.transaction_id) for r in sequential.txn_number(df).collect())
    assert [n for n, _, _ in numbered] == list(range(1, 2601))
    keys = [(d, t) for _, d, t in numbered]
    assert keys == sorted(keys)


def test_only_days_that_reach_a_look_are_numbered(spark):
    # Made-up rows: a hot day, days out of order, a missing date, a missing arm and a category without a plan.
    days = [dt.date(2025, 1, 1 + d) for d in (3, 0, 1, 1, 1, 2, 9, 8)]
    rows = [(f"{i:03d}", "Meals", "AB"[i % 2], days[i // 2 % len(days)], float(i % 13)) for i in range(64)]
    rows += [("none", "Meals", "A", None, 50.0), ("no-arm", "Meals", None, days[0], 7.0), ("t", "Travel", "A", days[0], 1.0)]
    df = spark.createDataFrame(
        rows, "transaction_id string, category string, experiment_group string, date date, amount double"
    )
    plan = _plan(spark, "pocock")
    kept = sequential.rows_up_to_last_look(df, plan)
    # The first day holds 4 rows of each arm and the second 12, which passes the last target of 10.
    assert {r.date for r in kept.where("experiment_group is not null").collect()} == {None, days[1], days[2]}
    window = Window.partitionBy("category", "experiment_group").orderBy("date", "transaction_id")
    numbered = df.withColumn("txn_number", F.row_number().over(window))
    looks = sequential.attach_boundaries(sequential.match_checkpoint(numbered, plan), plan)
    plain = sequential.sequential_decision(sequential.z_statistic(sequential.pivot_arms(sequential.arm_stats(looks))))
    results = sequential.sequential_results(df, plan)
    assert results.count() == 5
    assert results.collect() == plain.select(*results.columns).orderBy("category", "checkpoint_num").collect()


def test_plan_uses_band_join_without_nested_loop(spark):
    plan = _plan(spark, "pocock")
    matched = sequential.match_checkpoint(sequential.txn_number(_silver(spark)), plan)
    physical = matched._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in physical or "SortMergeJoin" in physical
    assert "NestedLoop" not in physical


def test_unknown_method_fails_before_reading(spark):
    empty = spark.createDataFrame([], "category string, n_per_group bigint")
    with pytest.raises(ValueError):
        design.sequential_plan(empty, method="haybittle")


def test_look_target_truncates_product(spark):
    power = spark.createDataFrame([("Meals", 90)], "category string, n_per_group bigint")
    looks = design.plan_looks(power, n_looks=10).where("checkpoint_num = 7").collect()
    assert looks[0].transactions_req == 62
