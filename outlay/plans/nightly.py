"""The nightly chain from the raw card feed to experiment decisions.

Steps run in order and each writes its table: bronze (with quarantine),
silver, gold, power table, sequential plan and sequential results. After a
step's table is written, a one-row marker with its row count is stored.
A rerun skips every step whose marker exists and resumes at the first
unfinished one; each step's write is idempotent (overwrite, or the load's
own bronze partitions), so a stop between a write and its marker never
stores a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.plans.experiment import (
    SILVER_TABLE,
    read_silver,
    write_gold,
    write_plan,
    write_power,
    write_results,
    write_silver,
)
from outlay.plans.ingest import ingest_card_feed, read_bronze
from outlay.sources.sinks import path_exists, write_path
from outlay.schemas import PLAN, POWER

STEP_TABLES = (
    ("bronze", "bronze_daily_transactions"),
    ("silver", SILVER_TABLE),
    ("gold", "gold_experiment_metrics"),
    ("power", "ref_experiment_power"),
    ("plan", "experiment_sequential_plan"),
    ("results", "experiment_sequential_results"),
)
MARKER_SCHEMA = "table_name string, rows bigint"


def nightly_paths(root: str) -> dict[str, str]:
    paths = {step: f"{root}/{table}" for step, table in STEP_TABLES}
    paths["quarantine"] = f"{root}/bronze_quarantine"
    return paths


def nightly_experiment_refresh(
    spark: SparkSession,
    card_feed: DataFrame,
    policy: DataFrame,
    root: str,
    run_id: str,
    effect_percent: float = 0.05,
    power: float = 0.8,
    alpha: float = 0.05,
    n_looks: int = 5,
    method: str = "obrien_fleming",
    stop_after: str | None = None,
) -> DataFrame:
    """Run or resume the chain for one load; returns (table_name, rows) per step.

    ``stop_after`` ends the run after the named step, as a stop would; a
    later call with the same ``run_id`` resumes from the next step.
    """
    paths = nightly_paths(root)
    markers = f"{root}/_steps/{run_id}"

    def run(step: str) -> int:
        if step == "bronze":
            ingest_card_feed(card_feed, paths["bronze"], paths["quarantine"], run_id)
            return read_bronze(spark, paths["bronze"]).count()
        if step == "silver":
            return write_silver(read_bronze(spark, paths["bronze"]), policy, paths["silver"])
        silver = read_silver(spark, paths["silver"])
        if step == "gold":
            return write_gold(silver, paths["gold"])
        if step == "power":
            return write_power(
                silver, paths["power"], effect_percent=effect_percent, power=power, alpha=alpha
            )
        power_df = spark.read.schema(POWER).parquet(paths["power"])
        if step == "plan":
            return write_plan(power_df, paths["plan"], n_looks=n_looks, alpha=alpha, method=method)
        plan_df = spark.read.schema(PLAN).parquet(paths["plan"])
        return write_results(silver, plan_df, paths["results"])

    for step, table in STEP_TABLES:
        marker = f"{markers}/{step}"
        if path_exists(spark, marker):
            continue
        rows = run(step)
        write_path(spark.createDataFrame([(table, rows)], MARKER_SCHEMA), marker)
        if stop_after == step:
            break
    done = [
        spark.read.schema(MARKER_SCHEMA).parquet(f"{markers}/{step}")
        for step, _ in STEP_TABLES
        if path_exists(spark, f"{markers}/{step}")
    ]
    out = done[0]
    for df in done[1:]:
        out = out.unionByName(df)
    return out
