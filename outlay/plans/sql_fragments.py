"""Shared DuckDB views that state the standard inputs in SQL.

The named queries keep reference SQL beside their code as an independent
statement of what they compute; tests run that SQL in DuckDB over the same
Parquet tables and compare the results with the Spark jobs. These are the
common steps (bronze, silver, gold, ledger, enriched ledger) the reference
statements build on.
"""

from __future__ import annotations

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

_CTES: dict[str, tuple[tuple[str, ...], str]] = {
    "bronze": (
        (),
        f"""bronze AS (
  SELECT transaction_id, employee, company, department, category, merchant,
         round_even(amount, 2) AS amount,
         CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
         type, ingested_at, memo
  FROM card_txns
  WHERE amount IS NOT NULL
    AND regexp_full_match(date, '{ISO_DATE}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)""",
    ),
    "latest": (
        ("bronze",),
        """latest AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY ingested_at DESC, employee ASC NULLS FIRST, company ASC NULLS FIRST,
               department ASC NULLS FIRST, category ASC NULLS FIRST, merchant ASC NULLS FIRST,
               amount ASC NULLS FIRST, date ASC NULLS FIRST, type ASC NULLS FIRST,
               memo ASC NULLS FIRST) AS pick
    FROM bronze) WHERE pick = 1)""",
    ),
    "armed": (
        ("bronze",),
        """armed AS (
  SELECT *,
         CASE WHEN ((('0x' || substr(md5('arm:' || transaction_id), 1, 8))::BIGINT + 0.5)
                    / 4294967296.0) < 0.5 THEN 'A' ELSE 'B' END AS experiment_group
  FROM bronze)""",
    ),
    "silver": (
        ("armed",),
        """silver AS (
  SELECT a.transaction_id, a.employee, a.company, a.department, a.category, a.merchant,
         a.amount, a.date, a.type, a.ingested_at, a.memo, a.experiment_group,
         p.cashback_rate, p.valid_from, p.valid_to, p.experiment_name,
         a.amount * p.cashback_rate AS cashback_amount
  FROM armed a
  LEFT JOIN cashback_policy p
    ON a.category = p.category AND a.experiment_group = p.experiment_group)""",
    ),
    "gold": (
        ("silver",),
        """gold AS (
  SELECT category, experiment_group, experiment_name,
         count(transaction_id) AS transactions,
         round(sum(amount), 2) AS total_spend,
         round(avg(amount), 2) AS avg_spend,
         round(sum(cashback_amount), 2) AS total_cashback,
         round(avg(cashback_amount), 2) AS avg_cashback
  FROM silver
  GROUP BY category, experiment_group, experiment_name)""",
    ),
    "subs": (
        (),
        f"""subs AS (
  SELECT file_name || ':' || CAST(line_no AS VARCHAR) AS transaction_id,
         employee, company, department, category, merchant,
         CAST(amount AS DOUBLE) AS amount,
         CASE WHEN regexp_full_match(date, '{ISO_DATE}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN type = 'subsription' THEN 'subscription' ELSE type END AS type
  FROM subscription_feed
  WHERE suffix(file_name, '.csv'))""",
    ),
    "union_rows": (
        ("bronze", "subs"),
        """union_rows AS (
  SELECT transaction_id, employee, company, department, category, merchant, amount, date, type
  FROM bronze
  UNION ALL
  SELECT transaction_id, employee, company, department, category, merchant, amount, date, type
  FROM subs)""",
    ),
    "fixes": (
        (),
        """fixes AS (
  SELECT transaction_id,
         max_by(amount, (corrected_at, correction_id)) FILTER (WHERE amount IS NOT NULL) AS new_amount,
         max_by(category, (corrected_at, correction_id)) FILTER (WHERE category IS NOT NULL) AS new_category,
         max_by(merchant, (corrected_at, correction_id)) FILTER (WHERE merchant IS NOT NULL) AS new_merchant
  FROM ledger_corrections
  GROUP BY transaction_id)""",
    ),
    "ledger": (
        ("union_rows", "fixes"),
        """ledger AS (
  SELECT u.transaction_id, u.employee, u.company, u.department,
         coalesce(f.new_category, u.category) AS category,
         coalesce(f.new_merchant, u.merchant) AS merchant,
         coalesce(f.new_amount, u.amount) AS amount,
         u.date, u.type
  FROM union_rows u
  LEFT JOIN fixes f ON u.transaction_id = f.transaction_id)""",
    ),
    "mstats": (
        ("ledger",),
        """mstats AS (
  SELECT merchant, count(*) AS rows, avg(amount) AS merchant_mean,
         stddev_samp(amount) AS merchant_std
  FROM ledger
  WHERE merchant IS NOT NULL
  GROUP BY merchant)""",
    ),
    "scored": (
        ("ledger", "mstats"),
        """scored AS (
  SELECT l.*, dayname(l.date) AS day_of_week, isodow(l.date) IN (6, 7) AS is_weekend,
         CAST(month(l.date) AS INTEGER) AS month, m.merchant_mean, m.merchant_std,
         (l.amount - m.merchant_mean) / NULLIF(m.merchant_std, 0) AS amount_z_score
  FROM ledger l
  LEFT JOIN mstats m ON l.merchant = m.merchant)""",
    ),
    "enriched": (
        ("scored",),
        """enriched AS (
  SELECT transaction_id, employee, company, department, category, merchant, amount, date, type,
         day_of_week, is_weekend, month, merchant_mean, merchant_std, amount_z_score,
         coalesce(amount_z_score > 3, false) AS is_policy_violation,
         CASE WHEN coalesce(amount_z_score > 3, false)
              THEN amount - (merchant_mean + 3 * merchant_std) ELSE 0.0 END AS potential_savings
  FROM scored)""",
    ),
}


def with_views(body: str, *views: str) -> str:
    """``body`` preceded by the named views and everything they build on."""
    ordered: list[str] = []

    def visit(name: str) -> None:
        if name in ordered:
            return
        for dep in _CTES[name][0]:
            visit(dep)
        ordered.append(name)

    for view in views:
        visit(view)
    if not ordered:
        return body
    return "WITH " + ",\n".join(_CTES[name][1] for name in ordered) + "\n" + body
