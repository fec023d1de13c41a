"""Every query with reference SQL returns what the SQL returns, on the smallest
scale and on the copy of the tables with nulls, repeats and dirty text."""

from __future__ import annotations

import os

import pytest

from outlay.plans import billing_queries as bq
from outlay.plans import experiment_queries as xq
from outlay.plans import ledger_queries as lq
from outlay.plans import storage_queries as sq
from tests.compare import check_query, run_reference

# name: (query, reference SQL, result order matters)
CASES = {
    "violations_by_company_month": (lq.violations_by_company_month, lq.VIOLATIONS_BY_COMPANY_MONTH_SQL, False),
    "savings_by_merchant": (lq.savings_by_merchant, lq.SAVINGS_BY_MERCHANT_SQL, True),
    "department_monthly_spend": (lq.department_monthly_spend, lq.DEPARTMENT_MONTHLY_SPEND_SQL, False),
    "weekend_spend_share": (lq.weekend_spend_share, lq.WEEKEND_SPEND_SHARE_SQL, False),
    "cashback_summary_report": (xq.cashback_summary_report, xq.CASHBACK_SUMMARY_SQL, True),
    "experiment_viewer_spend": (xq.experiment_viewer_spend, xq.EXPERIMENT_VIEWER_SPEND_SQL, False),
    "category_baseline": (xq.category_baseline, xq.CATEGORY_BASELINE_SQL, False),
    "effect_size": (xq.effect_size, xq.EFFECT_SIZE_SQL, False),
    "reference_tables_load": (sq.reference_tables_load, sq.REFERENCE_TABLES_LOAD_SQL, False),
    "cashback_policy_load": (sq.cashback_policy_load, sq.CASHBACK_POLICY_LOAD_SQL, False),
    "bronze_daily_ingest": (sq.bronze_daily_ingest, sq.BRONZE_SQL, False),
    "bronze_append": (sq.bronze_append, sq.BRONZE_APPEND_SQL, False),
    "trailing_month_starts": (lq.trailing_month_starts, lq.TRAILING_MONTH_STARTS_SQL, False),
    "bronze_upsert_by_id": (sq.bronze_upsert_by_id, sq.UPSERT_BY_ID_SQL, False),
    "ingest_quarantine_summary": (sq.ingest_quarantine_summary, sq.QUARANTINE_SUMMARY_SQL, False),
    "silver_enrich": (xq.silver_enrich, xq.SILVER_SQL, False),
    "silver_incremental_refresh": (xq.silver_incremental_refresh, xq.SILVER_SQL, False),
    "gold_experiment_metrics": (xq.gold_experiment_metrics, xq.GOLD_SQL, False),
    "union_ledger": (lq.union_ledger, lq.UNION_LEDGER_SQL, False),
    "update_by_key": (lq.update_by_key, lq.UPDATE_BY_KEY_SQL, False),
    "ledger_assemble": (lq.ledger_assemble, lq.LEDGER_SQL, False),
    "ledger_enrich": (lq.ledger_enrich, lq.ENRICHED_LEDGER_SQL, False),
    "ledger_enrich_by_load": (lq.ledger_enrich_by_load, lq.ENRICHED_LEDGER_SQL, False),
    "spend_report_detail": (lq.spend_report_detail, lq.SPEND_REPORT_DETAIL_SQL, False),
    "latest_csv_scan": (lq.latest_csv_scan, lq.LATEST_CSV_SCAN_SQL, False),
    "subscription_roster": (lq.subscription_roster, lq.SUBSCRIPTION_ROSTER_SQL, False),
    "recurring_charges": (lq.recurring_charges, lq.RECURRING_CHARGES_SQL, False),
    "subscription_monthly_run": (lq.subscription_monthly_run, lq.SUBSCRIPTION_MONTHLY_RUN_SQL, False),
    "spend_kpis": (lq.spend_kpis, lq.SPEND_KPIS_SQL, False),
    "spend_over_time": (lq.spend_over_time, lq.SPEND_OVER_TIME_SQL, True),
    "violations_by_department": (lq.violations_by_department, lq.VIOLATIONS_BY_DEPARTMENT_SQL, False),
    "top_merchants": (lq.top_merchants, lq.TOP_MERCHANTS_SQL, True),
    "distinct_values": (lq.distinct_departments, lq.DISTINCT_DEPARTMENTS_SQL, False),
    "distinct_companies": (lq.distinct_companies, lq.DISTINCT_COMPANIES_SQL, False),
    "distinct_arms": (lq.distinct_arms, lq.DISTINCT_ARMS_SQL, False),
    "filter_choices": (lq.filter_choices, lq.FILTER_CHOICES_SQL, False),
    "latest_report_load": (lq.latest_report_load, lq.LATEST_REPORT_SQL, False),
    "card_text_conform": (sq.card_text_conform, sq.CARD_TEXT_CONFORM_SQL, False),
    "subscription_reconciliation": (bq.subscription_reconciliation, bq.SUBSCRIPTION_RECONCILIATION_SQL, False),
    "company_card_statement": (bq.company_card_statement, bq.COMPANY_CARD_STATEMENT_SQL, False),
    "duplicate_charge_review": (bq.duplicate_charge_review, bq.DUPLICATE_CHARGE_REVIEW_SQL, False),
    "misfiled_charge_review": (bq.misfiled_charge_review, bq.MISFILED_CHARGE_REVIEW_SQL, False),
    "month_close_restatement": (bq.month_close_restatement, bq.MONTH_CLOSE_RESTATEMENT_SQL, False),
    "experiment_lift_report": (xq.experiment_lift_report, xq.EXPERIMENT_LIFT_REPORT_SQL, False),
    "quarantine_recovery": (sq.quarantine_recovery, sq.QUARANTINE_RECOVERY_SQL, False),
    "date_bounds": (lq.date_bounds, lq.DATE_BOUNDS_SQL, False),
    "filter_members": (lq.filter_members, lq.FILTER_MEMBERS_SQL, False),
    "filter_date_range": (lq.filter_date_range, lq.FILTER_DATE_RANGE_SQL, False),
    "preview_rows": (lq.preview_rows, lq.PREVIEW_ROWS_SQL, True),
    "assign_arm": (xq.assign_arm, xq.ASSIGN_ARM_SQL, False),
    "join_policy": (xq.join_policy, xq.JOIN_POLICY_SQL, False),
    "cashback_amount": (xq.cashback_amount, xq.CASHBACK_AMOUNT_SQL, False),
    "filter_in_experiment": (xq.filter_in_experiment, xq.FILTER_IN_EXPERIMENT_SQL, False),
    "filter_by_type": (lq.filter_by_type, lq.FILTER_BY_TYPE_SQL, False),
    "amount_z_score": (lq.amount_z_score, lq.AMOUNT_Z_SCORE_SQL, False),
    "flag_violations": (lq.flag_violations, lq.FLAG_VIOLATIONS_SQL, False),
    "potential_savings": (lq.potential_savings, lq.POTENTIAL_SAVINGS_SQL, False),
    "calendar_features": (lq.calendar_features, lq.CALENDAR_FEATURES_SQL, False),
    "merchant_stats": (lq.merchant_stats, lq.MERCHANT_STATS_SQL, False),
    "table_scan": (sq.table_scan, sq.TABLE_SCAN_SQL, False),
    "table_overwrite": (sq.table_overwrite, sq.BRONZE_SQL, False),
    "schema_merge_write": (sq.schema_merge_write, sq.SCHEMA_MERGE_SQL, False),
    "csv_export": (lq.csv_export, lq.ENRICHED_LEDGER_SQL, False),
    "written_row_count": (xq.written_row_count, xq.WRITTEN_ROW_COUNT_SQL, False),
}

# Money rounded to cents may differ by a cent at an exact half-cent tie.
CENT_ROUNDED = {"gold_experiment_metrics", "cashback_summary_report", "experiment_viewer_spend",
                "filter_in_experiment", "category_baseline", "effect_size"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    fn, sql, ordered = CASES[name]
    tol = 0.0100001 if name in CENT_ROUNDED else 1e-6
    check_query(spark, fn, sql, os.path.join(data_dir, scale), ordered=ordered, abs_tol=tol)


def _numbers_by_delivery(rows):
    """Per (id, category, arm, date): sorted amounts and sorted numbers. Repeated
    deliveries of one id on one day tie, so only these sets are fixed."""
    groups = {}
    for tid, cat, arm, day, amount, number in rows:
        amounts, numbers = groups.setdefault((tid, cat, arm, day), ([], []))
        amounts.append(amount)
        numbers.append(number)
    return {k: (sorted(a, key=lambda v: (v is None, v)), sorted(n)) for k, (a, n) in groups.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_txn_number_matches_plain_window(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    actual = [tuple(r) for r in xq.txn_number(spark, tables).collect()]
    _, expected = run_reference(xq.TXN_NUMBER_SQL, tables)
    assert len(actual) == len(expected)
    assert _numbers_by_delivery(actual) == _numbers_by_delivery(expected)
