"""Named experiment queries over a folder of input tables.

Each function takes a Spark session and the folder that holds the input
tables and returns the query's result as a DataFrame. Jobs that store a
table write it below a fresh folder of the shared checkpoint location and
return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay import schemas
from outlay.operators import cashback, design, sequential
from outlay.operators.lift import spend_lift
from outlay.plans import inputs
from outlay.plans.experiment import (
    SILVER_TABLE,
    read_silver,
    refresh_silver_incremental,
    write_gold,
    write_plan,
    write_power,
    write_results,
)
from outlay.plans.ingest import read_bronze, ingest_card_feed
from outlay.plans.nightly import nightly_experiment_refresh
from outlay.plans.sql_fragments import with_views
from outlay.sources.sinks import save_table, write_path
from outlay.sources.workspace import new_workspace

VIEWER_GROUP = "A"
REFRESH_CUTOFF = "2025-04-01 00:00:00"


def assign_arm(spark: SparkSession, tables: str) -> DataFrame:
    """Arm of every card row, valid or not, from its transaction id alone."""
    return cashback.assign_arm(inputs.card_feed(spark, tables)).select(
        "transaction_id", "experiment_group"
    )


def join_policy(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows with their arm and the matching cashback policy rows."""
    with_arm = cashback.assign_arm(inputs.bronze(spark, tables))
    return cashback.join_policy(with_arm, inputs.policy(spark, tables)).select(
        "transaction_id", "category", "experiment_group", "amount", *schemas.POLICY_COLUMNS
    )


def cashback_amount(spark: SparkSession, tables: str) -> DataFrame:
    """Cashback earned per transaction under its attached policy."""
    return cashback.cashback_amount(join_policy(spark, tables)).select(
        "transaction_id", "amount", "cashback_rate", "cashback_amount"
    )


def silver_enrich(spark: SparkSession, tables: str) -> DataFrame:
    """Write silver (arm, policy, cashback) partitioned by date; return the stored rows."""
    path = f"{new_workspace(spark, 'silver')}/{SILVER_TABLE}"
    write_path(
        cashback.enrich_silver(inputs.bronze(spark, tables), inputs.policy(spark, tables)),
        path,
        partition_by=["date"],
    )
    return read_silver(spark, path)


def written_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Rows stored by the silver write, counted by the write itself."""
    path = f"{new_workspace(spark, 'silver-count')}/{SILVER_TABLE}"
    rows = write_path(inputs.silver(spark, tables), path, partition_by=["date"])
    return spark.createDataFrame([(SILVER_TABLE, rows)], "table_name string, rows bigint")


def silver_incremental_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Build silver from the rows loaded before a cutoff, then refresh it with all of
    bronze, rewriting only the dates that received new rows."""
    root = new_workspace(spark, "silver-refresh")
    bronze_path, quarantine_path = f"{root}/bronze", f"{root}/quarantine"
    silver_path, mark_path = f"{root}/{SILVER_TABLE}", f"{root}/_silver_mark"
    feed = inputs.card_feed(spark, tables)
    policy = inputs.policy(spark, tables)
    cutoff = F.lit(REFRESH_CUTOFF).cast("timestamp_ntz")
    ingest_card_feed(feed.where(F.col("ingested_at") < cutoff), bronze_path, quarantine_path, "early")
    refresh_silver_incremental(spark, read_bronze(spark, bronze_path), policy, silver_path, mark_path)
    ingest_card_feed(feed.where(F.col("ingested_at") >= cutoff), bronze_path, quarantine_path, "late")
    refresh_silver_incremental(spark, read_bronze(spark, bronze_path), policy, silver_path, mark_path)
    return read_silver(spark, silver_path)


def gold_experiment_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the gold table with per-category, per-arm metrics; return it ordered."""
    path = f"{new_workspace(spark, 'gold')}/gold_experiment_metrics"
    write_gold(inputs.silver(spark, tables), path)
    return spark.read.schema(schemas.GOLD).parquet(path).orderBy("category", "experiment_group")


def cashback_summary_report(spark: SparkSession, tables: str) -> DataFrame:
    return cashback.cashback_summary(inputs.gold(spark, tables))


def experiment_viewer_spend(spark: SparkSession, tables: str) -> DataFrame:
    return cashback.arm_spend_by_category(inputs.gold(spark, tables), VIEWER_GROUP)


def filter_in_experiment(spark: SparkSession, tables: str) -> DataFrame:
    return cashback.filter_in_experiment(inputs.gold(spark, tables))


def experiment_lift_report(spark: SparkSession, tables: str) -> DataFrame:
    """What arm B's cashback changed in the spend per transaction of each category, and what it cost."""
    return spend_lift(silver_enrich(spark, tables))


def category_baseline(spark: SparkSession, tables: str) -> DataFrame:
    return design.category_baseline(inputs.silver(spark, tables))


def effect_size(spark: SparkSession, tables: str) -> DataFrame:
    return design.effect_size(category_baseline(spark, tables), inputs.EFFECT_PERCENT)


def sample_size(spark: SparkSession, tables: str) -> DataFrame:
    return design.sample_size(effect_size(spark, tables), inputs.POWER, inputs.ALPHA).select(
        "category", "effect_size", "n_per_group"
    )


def experiment_power_table(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the power table and return it."""
    path = f"{new_workspace(spark, 'power')}/ref_experiment_power"
    write_power(
        inputs.silver(spark, tables),
        path,
        effect_percent=inputs.EFFECT_PERCENT,
        power=inputs.POWER,
        alpha=inputs.ALPHA,
    )
    return spark.read.schema(schemas.POWER).parquet(path)


def plan_looks(spark: SparkSession, tables: str) -> DataFrame:
    return design.plan_looks(inputs.power(spark, tables), inputs.N_LOOKS)


def pocock_bounds(spark: SparkSession, tables: str) -> DataFrame:
    return design.pocock_bounds(plan_looks(spark, tables), inputs.ALPHA, inputs.N_LOOKS).select(
        "category", "checkpoint_num", "efficacy_z", "futility_z", "harm_z"
    )


def obrien_fleming_bounds(spark: SparkSession, tables: str) -> DataFrame:
    return design.obrien_fleming_bounds(
        plan_looks(spark, tables), inputs.ALPHA, inputs.N_LOOKS
    ).select("category", "checkpoint_num", "efficacy_z", "futility_z", "harm_z")


def sequential_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the plan table (looks, targets, boundaries) and return it."""
    return _stored_plan(spark, tables)


def txn_number(spark: SparkSession, tables: str) -> DataFrame:
    return sequential.txn_number(inputs.silver(spark, tables))


def _stored_plan(spark: SparkSession, tables: str) -> DataFrame:
    """The sequential plan written as a table and read back, as the pipeline keeps it.

    Its steps (baseline, pandas sample size, looks) then run once instead of
    once per size check and per join that uses the plan.
    """
    path = f"{new_workspace(spark, 'plan')}/experiment_sequential_plan"
    write_plan(inputs.power(spark, tables), path, n_looks=inputs.N_LOOKS, alpha=inputs.ALPHA, method=inputs.METHOD)
    return spark.read.schema(schemas.PLAN).parquet(path)


def match_checkpoint(spark: SparkSession, tables: str) -> DataFrame:
    return sequential.match_checkpoint(txn_number(spark, tables), _stored_plan(spark, tables))


def attach_boundaries(spark: SparkSession, tables: str) -> DataFrame:
    plan = _stored_plan(spark, tables)
    return sequential.attach_boundaries(
        sequential.match_checkpoint(txn_number(spark, tables), plan), plan
    )


def arm_stats(spark: SparkSession, tables: str) -> DataFrame:
    return sequential.arm_stats(attach_boundaries(spark, tables))


def pivot_arms(spark: SparkSession, tables: str) -> DataFrame:
    return sequential.pivot_arms(arm_stats(spark, tables))


def z_statistic(spark: SparkSession, tables: str) -> DataFrame:
    return sequential.z_statistic(pivot_arms(spark, tables)).select(
        "category", "checkpoint_num", "efficacy_z", "futility_z", "z_statistic"
    )


def sequential_decision(spark: SparkSession, tables: str) -> DataFrame:
    return sequential.sequential_decision(z_statistic(spark, tables)).select(
        "category", "checkpoint_num", "z_statistic", "decision"
    )


def sequential_results(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the results table with the decision per category and look; return it ordered."""
    path = f"{new_workspace(spark, 'results')}/experiment_sequential_results"
    write_results(inputs.silver(spark, tables), _stored_plan(spark, tables), path)
    return spark.read.parquet(path).select(*schemas.RESULTS_COLUMNS).orderBy("category", "checkpoint_num")


def replace_table_as(spark: SparkSession, tables: str) -> DataFrame:
    """Store the results under a name that first held the plan, replacing data and schema."""
    root = new_workspace(spark, "replace")
    database = f"outlay_{root.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/{database}'")
    name = f"{database}.experiment_sequential_results"
    path = f"{root}/experiment_sequential_results"
    save_table(inputs.plan(spark, tables), name, path)
    results = sequential.sequential_results(inputs.silver(spark, tables), inputs.plan(spark, tables))
    save_table(results, name, path)
    return spark.table(name)


def nightly_experiment_refresh_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the nightly chain, stopping after silver, then resume it to the end."""
    root = new_workspace(spark, "nightly")
    feed, policy = inputs.card_feed(spark, tables), inputs.policy(spark, tables)
    nightly_experiment_refresh(spark, feed, policy, root, "nightly", stop_after="silver")
    return nightly_experiment_refresh(spark, feed, policy, root, "nightly")


# Reference SQL (DuckDB) of the experiment queries that do not depend on the
# t-test sample size, which SQL cannot state.
ASSIGN_ARM_SQL = """SELECT transaction_id,
       CASE WHEN ((('0x' || substr(md5('arm:' || transaction_id), 1, 8))::BIGINT + 0.5)
                  / 4294967296.0) < 0.5 THEN 'A' ELSE 'B' END AS experiment_group
FROM card_txns"""
JOIN_POLICY_SQL = with_views(
    """SELECT transaction_id, category, experiment_group, amount, cashback_rate, valid_from,
       valid_to, experiment_name FROM silver""",
    "silver",
)
CASHBACK_AMOUNT_SQL = with_views(
    "SELECT transaction_id, amount, cashback_rate, cashback_amount FROM silver", "silver"
)
SILVER_SQL = with_views("SELECT * FROM silver", "silver")
WRITTEN_ROW_COUNT_SQL = with_views(
    "SELECT 'silver_daily_transactions' AS table_name, count(*) AS rows FROM silver", "silver"
)
GOLD_SQL = with_views("SELECT * FROM gold ORDER BY category, experiment_group", "gold")
CASHBACK_SUMMARY_SQL = with_views(
    """SELECT category, experiment_group, count_transactions, total_cashback, total_spend,
       round(total_cashback / NULLIF(total_spend, 0), 4) AS effective_cashback_pct
FROM (SELECT category, experiment_group, sum(transactions) AS count_transactions,
             sum(total_cashback) AS total_cashback, sum(total_spend) AS total_spend
      FROM gold WHERE experiment_name IS NOT NULL GROUP BY category, experiment_group)
ORDER BY category, experiment_group""",
    "gold",
)
EXPERIMENT_VIEWER_SPEND_SQL = with_views(
    "SELECT category, total_spend FROM gold WHERE experiment_group = 'A'", "gold"
)
FILTER_IN_EXPERIMENT_SQL = with_views(
    "SELECT * FROM gold WHERE experiment_name IS NOT NULL", "gold"
)
CATEGORY_BASELINE_SQL = with_views(
    """SELECT category, round(avg(amount), 2) AS mean_amount,
       round(stddev_samp(amount), 2) AS std_amount
FROM silver GROUP BY category""",
    "silver",
)
EFFECT_SIZE_SQL = f"""SELECT category, mean_amount, std_amount, mean_amount * 0.05 AS mde,
       mean_amount * 0.05 / NULLIF(std_amount, 0) AS effect_size
FROM ({CATEGORY_BASELINE_SQL})"""
TXN_NUMBER_SQL = with_views(
    """SELECT transaction_id, category, experiment_group, date, amount,
       row_number() OVER (PARTITION BY category, experiment_group
                          ORDER BY date, transaction_id) AS txn_number
FROM silver""",
    "silver",
)
EXPERIMENT_LIFT_REPORT_SQL = with_views(
    """, paid AS (SELECT * FROM silver WHERE cashback_rate IS NOT NULL),
figures AS (
  SELECT category, count(*) FILTER (WHERE experiment_group = 'A') AS n_A, count(*) FILTER (WHERE experiment_group = 'B') AS n_B,
         avg(amount) FILTER (WHERE experiment_group = 'A') AS mean_A, avg(amount) FILTER (WHERE experiment_group = 'B') AS mean_B,
         avg(cashback_amount) FILTER (WHERE experiment_group = 'B')
           - avg(cashback_amount) FILTER (WHERE experiment_group = 'A') AS cashback_cost,
         count(DISTINCT company) AS m
  FROM paid GROUP BY category),
influence AS (
  SELECT p.category, p.company,
         sum(CASE WHEN experiment_group = 'B' THEN (amount - mean_B) / n_B ELSE -(amount - mean_A) / n_A END) AS u
  FROM paid p JOIN figures f USING (category) WHERE n_A > 0 AND n_B > 0 GROUP BY p.category, p.company),
errors AS (SELECT category, sum(u * u) AS squares FROM influence GROUP BY category),
lifts AS (
  SELECT f.*, mean_B - mean_A AS spend_lift, CASE WHEN m > 1 THEN sqrt(m / (m - 1) * squares) END AS std_error
  FROM figures f LEFT JOIN errors USING (category))
SELECT category, n_A, n_B, mean_A, mean_B, spend_lift, cashback_cost, std_error,
       spend_lift - 1.959964 * std_error AS ci_low, spend_lift + 1.959964 * std_error AS ci_high
FROM lifts""",
    "silver",
)
