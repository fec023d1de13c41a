"""Ledger, outlier and report operators on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outlay import schemas
from outlay.operators import anomalies, cashback, design, ledger, reports, sampling
from outlay.plans.ingest import read_bronze_by_id, upsert_bronze_by_id

LEDGER_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.LEDGER.fields)


def _ledger(spark, merchant_amounts):
    rows = []
    for merchant, amounts in merchant_amounts.items():
        for i, amount in enumerate(amounts):
            rows.append((f"{merchant}-{i}", None, "co", "Sales", "Misc", merchant, float(amount),
                         dt.date(2025, 7, 5), "transaction"))
    return spark.createDataFrame(rows, LEDGER_DDL)


def test_violation_fixtures(spark):
    data = {
        "m1": [10] * 15 + [170],
        "m2": [10] * 17 + [4, 16],
        "m3": [10] * 9 + [1000],
        "m4": [170] * 15 + [10],
        "m5": [120] * 3,
        "m6": [50],
    }
    out = {r.transaction_id: r for r in anomalies.enrich_ledger(_ledger(spark, data)).collect()}
    last = {m: out[f"{m}-{len(v) - 1}"] for m, v in data.items()}
    assert (last["m1"].merchant_mean, last["m1"].merchant_std) == (20.0, 40.0)
    assert last["m1"].amount_z_score == pytest.approx(3.75)
    assert last["m1"].is_policy_violation and last["m1"].potential_savings == pytest.approx(30.0)
    assert last["m2"].merchant_mean == pytest.approx(10.0) and last["m2"].merchant_std == pytest.approx(2.0)
    assert not last["m2"].is_policy_violation and last["m2"].potential_savings == 0.0
    assert last["m3"].merchant_std == pytest.approx(313.065488, abs=1e-6)
    assert last["m3"].amount_z_score == pytest.approx(2.846050, abs=1e-6)
    assert not last["m3"].is_policy_violation
    assert last["m4"].amount_z_score == pytest.approx(-3.75) and not last["m4"].is_policy_violation
    assert last["m5"].merchant_std == 0.0 and last["m5"].amount_z_score is None
    assert last["m6"].merchant_std is None and last["m6"].amount_z_score is None
    assert all(r.potential_savings >= 0.0 for r in out.values())
    assert (last["m1"].day_of_week, last["m1"].is_weekend, last["m1"].month) == ("Saturday", True, 7)


def test_score_of_exactly_three_is_not_flagged(spark):
    df = spark.createDataFrame([(16.0, 10.0, 2.0)], "amount double, merchant_mean double, merchant_std double")
    flagged = anomalies.flag_violations(anomalies.amount_z_score(df)).first()
    assert flagged.amount_z_score == 3.0 and flagged.is_policy_violation is False


def test_cashback_arms_fixture(spark):
    bronze = spark.createDataFrame(
        [("t1", "Meals", 100.0), ("t2", "Meals", 50.0), ("t3", "Meals", 100.0), ("t4", "Software", 80.0)],
        "transaction_id string, category string, amount double",
    )
    arms = spark.createDataFrame(
        [("t1", "B"), ("t2", "B"), ("t3", "A"), ("t4", "A")], "transaction_id string, experiment_group string"
    )
    policy = spark.createDataFrame(
        [("Meals", "A", 0.01, "test_meals"), ("Meals", "B", 0.05, "test_meals")],
        "category string, experiment_group string, cashback_rate double, experiment_name string",
    ).withColumn("valid_from", F.lit(None).cast("date")).withColumn("valid_to", F.lit(None).cast("date"))
    silver = cashback.cashback_amount(cashback.join_policy(bronze.join(arms, "transaction_id"), policy))
    gold = {(r.category, r.experiment_group): r for r in cashback.experiment_metrics(silver).collect()}
    assert gold[("Meals", "B")].total_cashback == 7.5
    assert gold[("Meals", "A")].total_cashback == 1.0
    assert gold[("Software", "A")].total_cashback is None
    summary = {(r.category, r.experiment_group) for r in cashback.cashback_summary(
        spark.createDataFrame(list(gold.values()))).collect()}
    assert ("Software", "A") not in summary and ("Meals", "B") in summary


def test_arm_is_stable_under_repartitioning(spark):
    ids = spark.range(2000).select(F.concat(F.lit("id-"), F.col("id").cast("string")).alias("transaction_id"))
    one = {r.transaction_id: r.experiment_group for r in cashback.assign_arm(ids).collect()}
    other = {r.transaction_id: r.experiment_group for r in cashback.assign_arm(ids.repartition(13)).collect()}
    assert one == other
    share = sum(1 for g in one.values() if g == "A") / len(one)
    assert 0.45 < share < 0.55


def test_empty_filters_give_zero_kpis(spark):
    enriched = anomalies.enrich_ledger(_ledger(spark, {"m": [1, 2, 3]}))
    kpis = reports.spend_kpis(reports.filter_members(enriched, companies=[])).collect()
    assert [tuple(r) for r in kpis] == [(0.0, 0, 0, 0.0)]
    everything = reports.filter_members(enriched, companies=None, departments=None)
    assert everything.count() == 3


def test_top_merchants_break_ties_by_name(spark):
    rows = _ledger(spark, {"c": [5], "a": [5], "b": [5]})
    assert [r.merchant for r in reports.top_merchants(rows, k=2).collect()] == ["a", "b"]


def test_month_starts_and_trailing_months(spark):
    roster = spark.createDataFrame([("co", "Eng", "tool", 10)],
                                   "company string, department string, tool string, monthly_price bigint")
    dates = [r.date for r in ledger.recurring_charges(roster, "2025-01-15", "2025-03-31").collect()]
    assert sorted(dates) == [dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
    assert ledger.recurring_charges(roster, "2025-03-31", "2025-01-01").count() == 0
    assert ledger.trailing_month_range("2025-07-20", 1) == (dt.date(2025, 7, 1), dt.date(2025, 7, 1))
    assert ledger.trailing_month_range("2025-02-10", 3) == (dt.date(2024, 12, 1), dt.date(2025, 2, 1))


def test_roster_pairs_every_company_with_every_assignment(spark):
    prices = spark.createDataFrame([("chat", 7), ("wiki", 30)], "tool string, monthly_price bigint")
    assignments = spark.range(120_000).selectExpr("concat('team ', id) as department", "if(id % 3 = 0, 'chat', 'wiki') as tool")
    companies = spark.createDataFrame([(1, "one"), (2, "two")], "company_id bigint, company_name string")
    roster = ledger.subscription_roster(companies, assignments, prices)
    assert tuple(roster.agg(F.count("*"), F.sum("monthly_price")).first()) == (240_000, 2 * (40_000 * 7 + 80_000 * 30))


def test_charge_ids_differ_where_names_hold_the_separator(spark):
    roster = spark.createDataFrame(
        [("a|b", "c", "t", 1), ("a", "b|c", "t", 1), ("a\\", "b|c", "t", 1)],
        "company string, department string, tool string, monthly_price bigint",
    )
    charges = ledger.recurring_charges(roster, "2025-01-01", "2025-01-31")
    assert charges.select("transaction_id").distinct().count() == 3


def test_means_are_rounded_once(spark):
    rows = spark.range(100_000).selectExpr("'m' as category", "if(id < 49999, 0.01D, 0D) as amount")
    assert design.category_baseline(rows).first()["mean_amount"] == 0.0
    rows = spark.createDataFrame([("m", -0.01), ("m", 0.0)], "category string, amount double")
    assert design.category_baseline(rows).first()["mean_amount"] == -0.01


def test_a_failed_merge_leaves_the_stored_table(spark, tmp_path):
    feed = lambda *ids: spark.createDataFrame(
        [(i, 1.0, "2025-01-01") for i in ids], "transaction_id string, amount double, date string"
    ).selectExpr(*[
        f.name if f.name in ("transaction_id", "amount", "date") else f"cast(null as {f.dataType.simpleString()}) as {f.name}"
        for f in schemas.CARD_TXNS.fields
    ])
    table, bad = str(tmp_path / "table"), str(tmp_path / "quarantine")
    assert upsert_bronze_by_id(spark, feed("1", "2"), table, bad, "a") == 2
    broken = feed("3").withColumn("employee", F.raise_error(F.lit("lost input")).cast("string"))
    with pytest.raises(Exception, match="lost input"):
        upsert_bronze_by_id(spark, broken, table, bad, "b")
    assert read_bronze_by_id(spark, table).count() == 2
    assert upsert_bronze_by_id(spark, feed("3"), table, bad, "b") == 3


def test_unpriced_tool_fails(spark):
    prices = spark.createDataFrame([("t1", 1)], "tool string, monthly_price bigint")
    assignments = spark.createDataFrame([("Eng", "t1"), ("Eng", "missing")], "department string, tool string")
    companies = spark.createDataFrame([(1, "co")], "company_id bigint, company_name string")
    with pytest.raises(Exception, match="tool without a price"):
        ledger.subscription_roster(companies, assignments, prices).collect()


def test_update_by_key_fixture(spark):
    rows = spark.createDataFrame([("t1", 10.0, "Meals", "m"), ("t1", 10.0, "Meals", "m"), ("t2", 5.0, "Misc", "n")],
                                 "transaction_id string, amount double, category string, merchant string")
    changes = spark.createDataFrame(
        [
            (1, "t1", dt.datetime(2025, 1, 1), 20.0, None, None),
            (2, "t1", dt.datetime(2025, 1, 2), None, "Travel", None),
            (3, "t1", dt.datetime(2025, 1, 2), 30.0, None, None),
            (4, "zz", dt.datetime(2025, 1, 3), 99.0, "X", "Y"),
            (5, "t2", dt.datetime(2025, 1, 3), None, None, None),
        ],
        "correction_id bigint, transaction_id string, corrected_at timestamp_ntz, amount double, "
        "category string, merchant string",
    )
    out = sorted(tuple(r) for r in ledger.update_by_key(rows, changes).collect())
    assert out == [("t1", 30.0, "Travel", "m"), ("t1", 30.0, "Travel", "m"), ("t2", 5.0, "Misc", "n")]


def test_audit_sample_is_exact_and_partition_free(spark):
    # Made-up rows with exact repeats.
    df = spark.range(1000).select(
        (F.col("id") % 997).cast("string").alias("transaction_id"), F.col("id").alias("n")
    ).withColumn("n", F.col("n") % 997)
    a = sorted(tuple(r) for r in sampling.audit_sample(df, 0.03).collect())
    b = sorted(tuple(r) for r in sampling.audit_sample(df.repartition(17), 0.03).collect())
    assert len(a) == 30 and a == b
    population = sorted(tuple(r) for r in df.collect())
    remaining = list(population)
    for row in a:
        remaining.remove(row)
    assert sampling.audit_sample(df, 0.0).count() == 0
    assert sampling.audit_sample(df, 1.0).count() == 1000


def test_audit_sample_cuts_inside_a_block_of_copies(spark):
    # Made-up rows: a block of 3,000 copies of one row (a null field included)
    # among distinct rows. With two hash buckets, the cut falls in a bucket
    # holding many rows; the sample must equal the rows with the smallest
    # (hash read as unsigned, values) under any partitioning.
    copies = spark.range(3000).select(F.lit("dup").alias("transaction_id"), F.lit(None).cast("long").alias("n"))
    distinct = spark.range(2000).select(F.col("id").cast("string").alias("transaction_id"), F.col("id").alias("n"))
    df = copies.unionByName(distinct)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(sampling.AUDIT_SALT), "transaction_id", "n"))
    for fraction in (0.03, 0.4, 0.61):
        k = round(fraction * 5000)
        expected = sorted(
            (r.transaction_id, r.n)
            for r in hashed.orderBy(F.col("_h") < 0, "_h", "transaction_id", F.col("n").asc_nulls_first())
            .limit(k)
            .collect()
        )
        for parts in (1, 9):
            got = sampling.audit_sample(df.repartition(parts), fraction, bucket_bits=1).collect()
            assert sorted((r.transaction_id, r.n) for r in got) == expected


def test_preview_orders_by_all_columns(spark):
    rows = _ledger(spark, {"b": [2, 1], "a": [3]})
    got = [r.transaction_id for r in reports.preview_rows(rows, 2).collect()]
    assert got == ["a-0", "b-0"]


def test_distinct_values_rejects_other_columns(spark):
    with pytest.raises(ValueError):
        reports.distinct_values(_ledger(spark, {"a": [1]}), "merchant")
