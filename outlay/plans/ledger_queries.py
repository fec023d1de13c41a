"""Named ledger and spend-report queries over a folder of input tables.

Each function takes a Spark session and the folder that holds the input
tables and returns the query's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay import schemas
from outlay.operators import anomalies, ledger, reports, sampling
from outlay.plans import inputs
from outlay.plans.ledger import (
    add_to_merchant_figures,
    export_enriched,
    publish_monthly_charges,
    read_enriched_export,
    read_merchant_stats,
    read_monthly_charges,
    read_spend_rollup,
    write_spend_rollup,
)
from outlay.plans.report_deliveries import deliver_months, load_latest_report
from outlay.plans.sql_fragments import ISO_DATE, with_views
from outlay.sources.files import latest_delivery_rows
from outlay.sources.tables import read_source
from outlay.sources.workspace import new_workspace

# Filters of the standard spend report.
REPORT_COMPANIES = None
REPORT_DEPARTMENTS = ("Engineering", "Sales", "Finance")
REPORT_START = "2025-02-01"
REPORT_END = "2025-05-31"
TOP_K = 10
PREVIEW_ROWS = 5
AUDIT_FRACTION = 0.03
BILLING_START = "2025-01-01"
BILLING_END = "2025-06-30"
RUN_AS_OF = "2025-07-20"
SECOND_LOAD = "2025-06-01"


def _report_rows(spark: SparkSession, tables: str) -> DataFrame:
    return reports.spend_report(
        inputs.enriched(spark, tables), REPORT_COMPANIES, REPORT_DEPARTMENTS, REPORT_START, REPORT_END
    )


def _report_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """The stored figures per date, company and department under the report's filters."""
    path = f"{new_workspace(spark, 'rollup')}/spend_rollup"
    write_spend_rollup(inputs.enriched(spark, tables), path)
    return reports.spend_report(read_spend_rollup(spark, path), REPORT_COMPANIES, REPORT_DEPARTMENTS, REPORT_START, REPORT_END)


def union_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Valid card rows and delivered subscription charges, every row kept."""
    return ledger.union_ledger(
        ledger.card_ledger_rows(inputs.bronze(spark, tables)),
        ledger.subscription_ledger_rows(read_source(spark, tables, "subscription_feed")),
    )


def update_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows with the latest non-null correction of each field applied."""
    return ledger.update_by_key(
        inputs.bronze(spark, tables), read_source(spark, tables, "ledger_corrections")
    ).select(*schemas.BRONZE_COLUMNS)


def ledger_assemble(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the ledger table with the corrected ledger and return it."""
    return inputs.stored_ledger(spark, tables)


def ledger_enrich(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich the ledger, export it as CSV and return the export read back."""
    path = f"{new_workspace(spark, 'enriched')}/enriched_ledger_csv"
    export_enriched(inputs.enriched(spark, tables), path)
    return read_enriched_export(spark, path)


def ledger_enrich_by_load(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich the ledger with merchant baselines kept up to date load by load.

    The charges up to a date are the first load and the later ones the
    second. Only figures are stored of each, and baselines come from them.
    """
    figures = f"{new_workspace(spark, 'figures')}/merchant_figures"
    ledger_rows = inputs.stored_ledger(spark, tables)
    later = F.coalesce(F.col("date") >= F.lit(SECOND_LOAD).cast("date"), F.lit(False))
    add_to_merchant_figures(ledger_rows.where(~later), figures, "first")
    add_to_merchant_figures(ledger_rows.where(later), figures, "second")
    return anomalies.enrich_ledger(ledger_rows, stats=read_merchant_stats(spark, figures))


def csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the enriched ledger twice to one path (the rerun replaces the first)."""
    path = f"{new_workspace(spark, 'export')}/enriched_ledger_csv"
    enriched = inputs.enriched(spark, tables)
    export_enriched(enriched, path)
    export_enriched(enriched, path)
    return read_enriched_export(spark, path)


def calendar_features(spark: SparkSession, tables: str) -> DataFrame:
    return anomalies.calendar_features(inputs.ledger(spark, tables)).select(
        "transaction_id", "date", "day_of_week", "is_weekend", "month"
    )


def merchant_stats(spark: SparkSession, tables: str) -> DataFrame:
    return anomalies.merchant_stats(inputs.ledger(spark, tables))


def amount_z_score(spark: SparkSession, tables: str) -> DataFrame:
    scored = anomalies.amount_z_score(anomalies.with_merchant_stats(inputs.stored_ledger(spark, tables)))
    return scored.select("transaction_id", "amount", "merchant_mean", "merchant_std", "amount_z_score")


def _scored(spark: SparkSession, tables: str) -> DataFrame:
    return anomalies.flag_violations(
        anomalies.amount_z_score(anomalies.with_merchant_stats(inputs.stored_ledger(spark, tables)))
    )


def flag_violations(spark: SparkSession, tables: str) -> DataFrame:
    return _scored(spark, tables).select("transaction_id", "amount_z_score", "is_policy_violation")


def potential_savings(spark: SparkSession, tables: str) -> DataFrame:
    return anomalies.potential_savings(_scored(spark, tables)).select(
        "transaction_id", "is_policy_violation", "potential_savings"
    )


def spend_report_detail(spark: SparkSession, tables: str) -> DataFrame:
    return _report_rows(spark, tables)


def spend_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return reports.rollup_kpis(_report_rollup(spark, tables))


def spend_over_time(spark: SparkSession, tables: str) -> DataFrame:
    return reports.rollup_over_time(_report_rollup(spark, tables))


def violations_by_department(spark: SparkSession, tables: str) -> DataFrame:
    return reports.rollup_violations(_report_rollup(spark, tables))


def top_merchants(spark: SparkSession, tables: str) -> DataFrame:
    return reports.top_merchants(_report_rows(spark, tables), TOP_K)


def distinct_departments(spark: SparkSession, tables: str) -> DataFrame:
    return reports.distinct_values(inputs.enriched(spark, tables), "department")


def distinct_companies(spark: SparkSession, tables: str) -> DataFrame:
    return reports.distinct_values(inputs.enriched(spark, tables), "company")


def distinct_arms(spark: SparkSession, tables: str) -> DataFrame:
    return reports.distinct_values(inputs.gold(spark, tables), "experiment_group")


def filter_choices(spark: SparkSession, tables: str) -> DataFrame:
    """What the report's company, department and arm filters offer."""
    return reports.filter_choices(inputs.ledger(spark, tables), inputs.gold(spark, tables))


def latest_report_load(spark: SparkSession, tables: str) -> DataFrame:
    """Deliver the enriched ledger month by month (twice: the rerun replaces it) and load the newest month."""
    directory = f"{new_workspace(spark, 'report')}/deliveries"
    enriched = inputs.enriched(spark, tables)
    deliver_months(enriched, directory)
    deliver_months(enriched, directory)
    return load_latest_report(spark, directory)


def date_bounds(spark: SparkSession, tables: str) -> DataFrame:
    return reports.date_bounds(inputs.enriched(spark, tables))


def filter_members(spark: SparkSession, tables: str) -> DataFrame:
    return reports.filter_members(inputs.ledger(spark, tables), REPORT_COMPANIES, REPORT_DEPARTMENTS)


def filter_date_range(spark: SparkSession, tables: str) -> DataFrame:
    return reports.filter_date_range(inputs.ledger(spark, tables), REPORT_START, REPORT_END)


def filter_by_type(spark: SparkSession, tables: str) -> DataFrame:
    return reports.filter_by_type(inputs.ledger(spark, tables), "subscription")


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    return reports.preview_rows(inputs.ledger(spark, tables), PREVIEW_ROWS)


def audit_sample(spark: SparkSession, tables: str) -> DataFrame:
    return sampling.audit_sample(inputs.stored_ledger(spark, tables), AUDIT_FRACTION)


def department_monthly_spend(spark: SparkSession, tables: str) -> DataFrame:
    return reports.department_monthly_spend(inputs.ledger(spark, tables))


def violations_by_company_month(spark: SparkSession, tables: str) -> DataFrame:
    return reports.violations_by_company_month(inputs.enriched(spark, tables))


def savings_by_merchant(spark: SparkSession, tables: str) -> DataFrame:
    return reports.savings_by_merchant(inputs.enriched(spark, tables))


def weekend_spend_share(spark: SparkSession, tables: str) -> DataFrame:
    return reports.weekend_spend_share(inputs.enriched(spark, tables))


def _roster(spark: SparkSession, tables: str) -> DataFrame:
    return ledger.subscription_roster(
        read_source(spark, tables, "company_ref"),
        read_source(spark, tables, "tool_assignments"),
        read_source(spark, tables, "tool_prices"),
    )


def subscription_roster(spark: SparkSession, tables: str) -> DataFrame:
    return _roster(spark, tables)


def recurring_charges(spark: SparkSession, tables: str) -> DataFrame:
    return ledger.recurring_charges(_roster(spark, tables), BILLING_START, BILLING_END)


def subscription_monthly_run(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the run month's charges as a CSV delivery (twice: the rerun replaces it)."""
    base = new_workspace(spark, "deliveries")
    args = (
        read_source(spark, tables, "company_ref"),
        read_source(spark, tables, "tool_assignments"),
        read_source(spark, tables, "tool_prices"),
        base,
        RUN_AS_OF,
    )
    publish_monthly_charges(*args)
    folder = publish_monthly_charges(*args)
    return read_monthly_charges(spark, folder)


def latest_csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the delivered subscription CSV file with the greatest name."""
    return latest_delivery_rows(read_source(spark, tables, "subscription_feed"))


# Reference SQL (DuckDB) of the ledger and report queries, with the same
# parameters as the functions above.
_REPORT_FILTER = (
    "department IN ('Engineering', 'Sales', 'Finance') "
    "AND date BETWEEN DATE '2025-02-01' AND DATE '2025-05-31'"
)
_LEDGER_COLS = "transaction_id, employee, company, department, category, merchant, amount, date, type"

UNION_LEDGER_SQL = with_views("SELECT * FROM union_rows", "union_rows")
UPDATE_BY_KEY_SQL = with_views(
    """SELECT b.transaction_id, b.employee, b.company, b.department,
       coalesce(f.new_category, b.category) AS category,
       coalesce(f.new_merchant, b.merchant) AS merchant,
       coalesce(f.new_amount, b.amount) AS amount, b.date, b.type, b.ingested_at, b.memo
FROM bronze b LEFT JOIN fixes f ON b.transaction_id = f.transaction_id""",
    "bronze",
    "fixes",
)
LEDGER_SQL = with_views("SELECT * FROM ledger", "ledger")
ENRICHED_LEDGER_SQL = with_views("SELECT * FROM enriched", "enriched")
CALENDAR_FEATURES_SQL = with_views(
    "SELECT transaction_id, date, day_of_week, is_weekend, month FROM scored", "scored"
)
MERCHANT_STATS_SQL = with_views("SELECT * FROM mstats", "mstats")
AMOUNT_Z_SCORE_SQL = with_views(
    "SELECT transaction_id, amount, merchant_mean, merchant_std, amount_z_score FROM scored",
    "scored",
)
FLAG_VIOLATIONS_SQL = with_views(
    "SELECT transaction_id, amount_z_score, is_policy_violation FROM enriched", "enriched"
)
POTENTIAL_SAVINGS_SQL = with_views(
    "SELECT transaction_id, is_policy_violation, potential_savings FROM enriched", "enriched"
)
SPEND_REPORT_DETAIL_SQL = with_views(f"SELECT * FROM enriched WHERE {_REPORT_FILTER}", "enriched")
SPEND_KPIS_SQL = with_views(
    f"""SELECT coalesce(sum(amount), 0.0) AS total_spend, count(*) AS num_transactions,
       count(*) FILTER (WHERE is_policy_violation) AS num_violations,
       coalesce(sum(potential_savings), 0.0) AS total_savings
FROM enriched WHERE {_REPORT_FILTER}""",
    "enriched",
)
SPEND_OVER_TIME_SQL = with_views(
    f"""SELECT date, coalesce(sum(amount), 0.0) AS amount FROM enriched
WHERE {_REPORT_FILTER} GROUP BY date ORDER BY date""",
    "enriched",
)
VIOLATIONS_BY_DEPARTMENT_SQL = with_views(
    f"""SELECT department, count(*) AS violations FROM enriched
WHERE {_REPORT_FILTER} AND is_policy_violation AND department IS NOT NULL
GROUP BY department""",
    "enriched",
)
TOP_MERCHANTS_SQL = with_views(
    f"""SELECT merchant, coalesce(sum(amount), 0.0) AS amount FROM enriched
WHERE {_REPORT_FILTER} AND merchant IS NOT NULL
GROUP BY merchant ORDER BY amount DESC, merchant ASC LIMIT 10""",
    "enriched",
)
DISTINCT_DEPARTMENTS_SQL = with_views(
    "SELECT DISTINCT department AS value FROM enriched WHERE department IS NOT NULL", "enriched"
)
DISTINCT_COMPANIES_SQL = with_views(
    "SELECT DISTINCT company AS value FROM enriched WHERE company IS NOT NULL", "enriched"
)
DISTINCT_ARMS_SQL = with_views(
    "SELECT DISTINCT experiment_group AS value FROM gold WHERE experiment_group IS NOT NULL", "gold"
)
FILTER_CHOICES_SQL = with_views(
    """SELECT DISTINCT * FROM (
  SELECT 'company' AS filter, company AS value FROM enriched
  UNION ALL SELECT 'department', department FROM enriched
  UNION ALL SELECT 'experiment_group', experiment_group FROM gold)
WHERE value IS NOT NULL""",
    "enriched",
    "gold",
)
LATEST_REPORT_SQL = with_views(
    "SELECT * FROM enriched WHERE date_trunc('month', date) = (SELECT date_trunc('month', max(date)) FROM enriched)",
    "enriched",
)
DATE_BOUNDS_SQL = with_views(
    "SELECT min(date) AS min_date, max(date) AS max_date FROM enriched", "enriched"
)
FILTER_MEMBERS_SQL = with_views(
    "SELECT * FROM ledger WHERE department IN ('Engineering', 'Sales', 'Finance')", "ledger"
)
FILTER_DATE_RANGE_SQL = with_views(
    "SELECT * FROM ledger WHERE date BETWEEN DATE '2025-02-01' AND DATE '2025-05-31'", "ledger"
)
FILTER_BY_TYPE_SQL = with_views("SELECT * FROM ledger WHERE type = 'subscription'", "ledger")
PREVIEW_ROWS_SQL = with_views(
    f"""SELECT * FROM ledger
ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in _LEDGER_COLS.split(", "))} LIMIT 5""",
    "ledger",
)
DEPARTMENT_MONTHLY_SPEND_SQL = with_views(
    """SELECT department, date_trunc('month', date)::DATE AS month_start, type,
       coalesce(sum(amount), 0.0) AS spend, count(*) AS rows
FROM ledger GROUP BY ALL""",
    "ledger",
)
VIOLATIONS_BY_COMPANY_MONTH_SQL = with_views(
    """SELECT company, date_trunc('month', date)::DATE AS month_start,
       coalesce(sum(amount), 0.0) AS spend, count(*) AS transactions,
       count(*) FILTER (WHERE is_policy_violation) AS violations,
       coalesce(sum(potential_savings), 0.0) AS savings
FROM enriched GROUP BY ALL""",
    "enriched",
)
SAVINGS_BY_MERCHANT_SQL = with_views(
    """SELECT merchant, count(*) AS violations, sum(potential_savings) AS total_savings,
       max(amount_z_score) AS max_z_score
FROM enriched WHERE is_policy_violation AND merchant IS NOT NULL
GROUP BY merchant ORDER BY total_savings DESC, merchant ASC""",
    "enriched",
)
WEEKEND_SPEND_SHARE_SQL = with_views(
    """SELECT company, total_spend, weekend_spend, weekend_spend / NULLIF(total_spend, 0) AS weekend_share
FROM (SELECT company, coalesce(sum(amount), 0.0) AS total_spend,
             coalesce(sum(amount) FILTER (WHERE is_weekend), 0.0) AS weekend_spend
      FROM enriched GROUP BY company)""",
    "enriched",
)
_ROSTER = """SELECT c.company_name AS company, a.department, a.tool, p.monthly_price
FROM company_ref c, tool_assignments a JOIN tool_prices p ON a.tool = p.tool"""
SUBSCRIPTION_ROSTER_SQL = _ROSTER


def _charges_sql(first: str, last: str) -> str:
    return f"""SELECT concat_ws('|', 'recurring', company, department, tool, CAST(d AS DATE)::VARCHAR)
         AS transaction_id,
       CAST(NULL AS VARCHAR) AS employee, company, department, 'Software' AS category,
       tool AS merchant, CAST(monthly_price AS DOUBLE) AS amount, CAST(d AS DATE) AS date,
       'subscription' AS type
FROM ({_ROSTER}) r,
     generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 MONTH) g(d)"""


RECURRING_CHARGES_SQL = _charges_sql("2025-01-01", "2025-06-01")
SUBSCRIPTION_MONTHLY_RUN_SQL = _charges_sql("2025-07-01", "2025-07-01")
LATEST_CSV_SCAN_SQL = f"""SELECT employee, company, department, category, merchant, amount,
       CASE WHEN regexp_full_match(date, '{ISO_DATE}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, type
FROM subscription_feed
WHERE file_name = (SELECT max(file_name) FROM subscription_feed WHERE suffix(file_name, '.csv'))"""


def trailing_month_starts(spark: SparkSession, tables: str) -> DataFrame:
    """The months that every billing run charges."""
    return ledger.trailing_month_starts(read_source(spark, tables, "billing_runs"))


TRAILING_MONTH_STARTS_SQL = """SELECT run_id, CAST(date_trunc('month', as_of) - to_months(CAST(i AS INTEGER)) AS DATE) AS month_start
FROM (SELECT *, unnest(range(months_back)) AS i FROM billing_runs WHERE months_back >= 1)"""
