"""Named billing queries over a folder of input tables: statements and checks of what was charged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.charge_reviews import misfiled_charges, repeated_charges, restated_months
from outlay.operators.ledger import subscription_roster
from outlay.operators.reconciliation import delivered_charges, expected_charges, reconcile_charges
from outlay.operators.statements import card_statements
from outlay.plans import inputs
from outlay.plans.sql_fragments import ISO_DATE, with_views
from outlay.plans.storage_queries import CARD_TEXT_CONFORM_SQL, card_text_conform
from outlay.sources.tables import read_source


def subscription_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Missing, repeated, unexpected and wrongly priced subscription charges."""
    roster = subscription_roster(*[read_source(spark, tables, t) for t in ("company_ref", "tool_assignments", "tool_prices")])
    delivered = delivered_charges(read_source(spark, tables, "subscription_feed"))
    return reconcile_charges(expected_charges(roster, delivered), delivered)


def company_card_statement(spark: SparkSession, tables: str) -> DataFrame:
    """Every company's monthly card statement, line by line."""
    return card_statements(read_source(spark, tables, "card_batches"), inputs.policy(spark, tables))


def duplicate_charge_review(spark: SparkSession, tables: str) -> DataFrame:
    """Charges that were probably paid twice, with the charge that they repeat."""
    return repeated_charges(inputs.stored_single_ledger(spark, tables))


def misfiled_charge_review(spark: SparkSession, tables: str) -> DataFrame:
    """Card charges that aren't filed under their merchant's usual category."""
    return misfiled_charges(card_text_conform(spark, tables))


def month_close_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Card spend per company and month as known at the month's close against what is known now."""
    return restated_months(inputs.bronze(spark, tables), read_source(spark, tables, "ledger_corrections"))


# Reference SQL (DuckDB) of the queries above.
SUBSCRIPTION_RECONCILIATION_SQL = f"""WITH delivered AS (
  SELECT company, department, merchant, CAST(amount AS DOUBLE) AS amount,
         CASE WHEN regexp_full_match(date, '{ISO_DATE}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date
  FROM subscription_feed WHERE suffix(file_name, '.csv')),
months AS (
  SELECT CAST(unnest(generate_series(
    date_trunc('month', min(date) + INTERVAL 1 MONTH - INTERVAL 1 DAY), max(date), INTERVAL 1 MONTH)) AS DATE) AS date
  FROM delivered),
expected AS (
  SELECT c.company_name AS company, a.department, a.tool AS merchant, CAST(p.monthly_price AS DOUBLE) AS amount, m.date
  FROM company_ref c, tool_assignments a JOIN tool_prices p ON a.tool = p.tool, months m),
e AS (SELECT company, department, merchant, date, count(*) AS n, coalesce(sum(amount), 0.0) AS total FROM expected GROUP BY ALL),
d AS (SELECT company, department, merchant, date, count(*) AS n, coalesce(sum(amount), 0.0) AS total FROM delivered GROUP BY ALL)
SELECT coalesce(e.company, d.company) AS company, coalesce(e.department, d.department) AS department,
       coalesce(e.merchant, d.merchant) AS merchant, coalesce(e.date, d.date) AS date,
       coalesce(e.n, 0) AS expected_charges, coalesce(d.n, 0) AS delivered_charges,
       coalesce(e.total, 0.0) AS expected_amount, coalesce(d.total, 0.0) AS delivered_amount,
       CASE WHEN e.n IS NULL THEN 'unexpected' WHEN coalesce(d.n, 0) < e.n THEN 'missing' WHEN d.n > e.n THEN 'repeated'
            WHEN e.total <> d.total THEN 'amount_differs' ELSE 'match' END AS status
FROM e FULL JOIN d ON e.company IS NOT DISTINCT FROM d.company AND e.department IS NOT DISTINCT FROM d.department
  AND e.merchant IS NOT DISTINCT FROM d.merchant AND e.date IS NOT DISTINCT FROM d.date"""
COMPANY_CARD_STATEMENT_SQL = """WITH lines AS (
  SELECT *, date_trunc('month', batch_date)::DATE AS month_start,
         round_even(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 6)), 2) AS rounded,
         CASE WHEN ((('0x' || substr(md5('arm:' || transaction_id), 1, 8))::BIGINT + 0.5) / 4294967296.0) < 0.5
              THEN 'A' ELSE 'B' END AS experiment_group
  FROM card_batches)
SELECT company, month_start, row_number() OVER line AS line_no, transaction_id, batch_date AS date, merchant,
       CAST(rounded AS DOUBLE) AS amount, CAST(sum(rounded) OVER line AS DOUBLE) AS running_spend,
       CAST(rounded AS DOUBLE) * p.cashback_rate AS cashback_amount
FROM lines LEFT JOIN cashback_policy p USING (category, experiment_group)
WINDOW line AS (PARTITION BY company, month_start ORDER BY batch_date, transaction_id ROWS UNBOUNDED PRECEDING)"""
DUPLICATE_CHARGE_REVIEW_SQL = with_views(
    """, charges AS (
  SELECT u.transaction_id, u.company, u.department, coalesce(f.new_merchant, u.merchant) AS merchant,
         coalesce(f.new_amount, u.amount) AS amount, u.date, u.type
  FROM (SELECT transaction_id, company, department, merchant, amount, date, type FROM latest
        UNION ALL SELECT transaction_id, company, department, merchant, amount, date, type FROM subs) u
  LEFT JOIN fixes f ON u.transaction_id = f.transaction_id),
marked AS (
  SELECT *, coalesce(date - lag(date) OVER (
           PARTITION BY company, department, merchant, amount ORDER BY date NULLS FIRST, transaction_id) <= 3, false) AS again
  FROM charges WHERE merchant IS NOT NULL AND amount > 0),
chained AS (
  SELECT *, last_value(CASE WHEN NOT again THEN transaction_id END IGNORE NULLS) OVER (
           PARTITION BY company, department, merchant, amount ORDER BY date NULLS FIRST, transaction_id
           ROWS UNBOUNDED PRECEDING) AS first_transaction_id
  FROM marked)
SELECT transaction_id, first_transaction_id, copy_no, company, department, merchant, amount, date, type
FROM (SELECT *, row_number() OVER (PARTITION BY first_transaction_id ORDER BY date, transaction_id) AS copy_no FROM chained)
WHERE again""",
    "latest",
    "subs",
    "fixes",
)
MISFILED_CHARGE_REVIEW_SQL = f"""WITH cards AS ({CARD_TEXT_CONFORM_SQL}),
filed AS (SELECT merchant, category, count(*) AS n FROM cards WHERE category IS NOT NULL AND merchant IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT merchant, category AS usual_category, n / sum(n) OVER (PARTITION BY merchant) AS usual_share,
         row_number() OVER (PARTITION BY merchant ORDER BY n DESC, category) AS place
  FROM filed)
SELECT transaction_id, company, department, c.merchant, amount, date, category, usual_category, usual_share
FROM cards c JOIN ranked r ON c.merchant = r.merchant AND r.place = 1
WHERE category IS DISTINCT FROM usual_category"""
# Every close is worked out on its own, from all that had come in by then.
MONTH_CLOSE_RESTATEMENT_SQL = with_views(
    """, months AS (SELECT DISTINCT date_trunc('month', date)::DATE AS month_start FROM bronze),
closes AS (
  SELECT month_start, month_start + INTERVAL 1 MONTH + INTERVAL 1 DAY AS moment FROM months
  UNION ALL SELECT NULL, TIMESTAMP '9999-01-01'),
picked AS (
  SELECT c.month_start AS closed_month, c.moment, b.*, date_trunc('month', b.date)::DATE AS month_start
  FROM closes c JOIN bronze b ON b.ingested_at < c.moment
  QUALIFY row_number() OVER (
    PARTITION BY c.moment, transaction_id
    ORDER BY ingested_at DESC, employee NULLS FIRST, company NULLS FIRST, department NULLS FIRST, category NULLS FIRST,
             merchant NULLS FIRST, amount NULLS FIRST, date NULLS FIRST, type NULLS FIRST, memo NULLS FIRST) = 1),
fixed AS (
  SELECT c.moment, l.transaction_id, max_by(l.amount, (l.corrected_at, l.correction_id)) AS new_amount
  FROM closes c JOIN ledger_corrections l ON l.corrected_at < c.moment AND l.amount IS NOT NULL GROUP BY ALL),
states AS (
  SELECT p.closed_month, p.month_start, p.company, p.transaction_id, coalesce(f.new_amount, p.amount) AS spend
  FROM picked p LEFT JOIN fixed f ON p.moment = f.moment AND p.transaction_id = f.transaction_id),
now AS (
  SELECT s.*, NOT EXISTS (SELECT 1 FROM states k WHERE k.closed_month = s.month_start AND k.transaction_id = s.transaction_id) AS late
  FROM states s WHERE s.closed_month IS NULL),
parts AS (
  SELECT company, month_start, spend AS closed, 0 AS late_charges, 0 AS late, 0 AS current FROM states WHERE closed_month = month_start
  UNION ALL SELECT company, month_start, 0, late::INT, CASE WHEN late THEN spend ELSE 0 END, spend FROM now)
SELECT company, month_start, round(sum(closed), 2) AS closed_spend, sum(late_charges)::BIGINT AS late_charges,
       round(sum(late), 2) AS late_spend, round(sum(current) - sum(closed) - sum(late), 2) AS revised_spend,
       round(sum(current), 2) AS current_spend
FROM parts GROUP BY company, month_start""",
    "bronze",
)
