"""Sequential analysis of the cashback experiment.

Transactions are numbered within category and arm by date, then id; each
number falls into exactly one look of its category's plan, the slice
(req[i-1], req[i]]. Looks are disjoint slices, not cumulative samples.
Per look and arm the slice's mean and spread give an unpooled z statistic
of B against A, which is compared with the look's boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay import schemas
from outlay.sources.sinks import write_path
from outlay.sources.workspace import new_workspace, shared_root

ARMS = ("A", "B")
BOUNDARY_COLUMNS = ["information_frac", "efficacy_z", "futility_z", "harm_z"]
LOOK_KEYS = ["category", "checkpoint_num"]

NUMBERING_ORDER = ["category", "experiment_group", "date", "transaction_id"]


def _stored(small: DataFrame, label: str) -> DataFrame:
    """``small`` as a written table: Spark then knows its size before it plans a join,
    and can broadcast it instead of moving the rows on the other side."""
    path = new_workspace(small.sparkSession, label)
    write_path(small, path)
    return small.sparkSession.read.schema(small.schema).parquet(path)


def rows_up_to_last_look(silver: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``silver`` that can enter a look of ``plan``.

    Rows are counted per arm and day. Once the days before a day hold as many
    rows as the arm's last look needs, that day and all later ones belong to
    no look, so they need no sorting and numbering. Categories without a plan
    have no looks at all.
    """
    arm = F.struct("category", "experiment_group")
    last = plan.groupBy("category").agg(F.max("transactions_req").alias("_last"))
    before = Window.partitionBy("_arm").orderBy(F.col("date").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    until = (
        silver.groupBy(arm.alias("_arm"), "date")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_arm", "_arm.category", "date", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_earlier"))
        .join(last, "category")
        .where("_earlier < _last")
        .groupBy("_arm")
        .agg(F.max("date").alias("_until"))
    )
    return (
        silver.withColumn("_arm", arm)
        .join(_stored(until, "last-look-dates"), "_arm")
        .where(F.col("date").isNull() | (F.col("date") <= F.col("_until")))
        .drop("_arm", "_until")
    )


def txn_number(silver: DataFrame) -> DataFrame:
    """Number rows 1, 2, ... within (category, experiment_group) by date, then id.

    A plain window over (category, arm) would put each arm of a category in
    one task. Instead the rows are sorted globally: Spark range-partitions
    them on the order keys from a sample, so every task gets a similar
    share whatever the key distribution. A tie-breaker from each row's
    input position splits even a large block of identical rows over many
    tasks; ties get consecutive numbers in any order, as they may.

    Each sorted row records its partition and position, and this placement
    is checkpointed into the shared checkpoint folder so that both uses
    below read one fixed placement, also after a lost executor. Rows are
    counted per (arm, partition); a running sum over that small table gives
    each partition's offset within the arm, and a row's number is that
    offset plus its position among the arm's rows in its partition.
    """
    shared_root(silver.sparkSession)
    keyed = silver.select(
        "transaction_id",
        "category",
        "experiment_group",
        "date",
        "amount",
        F.monotonically_increasing_id().alias("_tie"),
    )
    placed = (
        keyed.orderBy(*[F.col(c).asc_nulls_first() for c in NUMBERING_ORDER], "_tie")
        .select(
            F.struct("category", "experiment_group").alias("_arm"),
            "transaction_id",
            "category",
            "experiment_group",
            "date",
            "amount",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_pos"),
        )
        .checkpoint(eager=True)
    )
    before = Window.partitionBy("_arm").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        placed.groupBy("_arm", "_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
        .select(
            "_arm",
            "_part",
            "_first",
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        )
    )
    return placed.join(_stored(offsets, "arm-offsets"), ["_arm", "_part"]).select(
        "transaction_id",
        "category",
        "experiment_group",
        "date",
        "amount",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("txn_number"),
    )


def look_bands(plan: DataFrame) -> DataFrame:
    """Plan rows with the exclusive lower end of each look's slice.

    In (transactions_req, checkpoint_num) order, a look covers numbers above
    the previous look's target up to its own; a repeated target leaves the
    later look an empty slice, so the earliest look wins ties.
    """
    order = Window.partitionBy("category").orderBy("transactions_req", "checkpoint_num")
    return plan.where(F.col("category").isNotNull()).select(
        "category",
        "checkpoint_num",
        "transactions_req",
        F.coalesce(F.lag("transactions_req").over(order), F.lit(0)).alias("_lo"),
    )


def match_checkpoint(numbered: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the first look whose target covers each row's number (forward as-of join).

    A broadcast hash join on category with the band condition
    ``lo < txn_number <= transactions_req``; rows past the last look or of a
    category without a plan keep null look columns.
    """
    bands = look_bands(plan)
    n = numbered.alias("n")
    b = bands.alias("b")
    joined = n.join(
        b,
        (F.col("n.category") == F.col("b.category"))
        & (F.col("n.txn_number") > F.col("b._lo"))
        & (F.col("n.txn_number") <= F.col("b.transactions_req")),
        "left",
    )
    return joined.select(
        "n.*", F.col("b.checkpoint_num"), F.col("b.transactions_req")
    )


def attach_boundaries(matched: DataFrame, plan: DataFrame) -> DataFrame:
    """Inner join to the plan row of the matched look, adding fraction and boundaries."""
    lookup = plan.select(*LOOK_KEYS, *BOUNDARY_COLUMNS)
    return matched.join(lookup, LOOK_KEYS, "inner").select(
        "transaction_id",
        "category",
        "experiment_group",
        "amount",
        "checkpoint_num",
        "transactions_req",
        *BOUNDARY_COLUMNS,
    )


def arm_stats(with_plan: DataFrame) -> DataFrame:
    """Rows, mean and sample std of amount per category, look and arm."""
    return with_plan.groupBy(
        "category", "checkpoint_num", "experiment_group", "transactions_req", *BOUNDARY_COLUMNS
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("amount").alias("mean_spend"),
        F.stddev_samp("amount").alias("std_spend"),
    ).select(
        "category",
        "checkpoint_num",
        "experiment_group",
        "transactions_req",
        *BOUNDARY_COLUMNS,
        "n",
        "mean_spend",
        "std_spend",
    )


def pivot_arms(stats: DataFrame) -> DataFrame:
    """Arms A and B side by side per look; an absent arm gives nulls, n included."""
    picks = []
    for arm in ARMS:
        is_arm = F.col("experiment_group") == F.lit(arm)
        picks += [
            F.max(F.when(is_arm, F.col("n"))).alias(f"n_{arm}"),
            F.max(F.when(is_arm, F.col("mean_spend"))).alias(f"mean_{arm}"),
            F.max(F.when(is_arm, F.col("std_spend"))).alias(f"std_{arm}"),
        ]
    return stats.groupBy(*LOOK_KEYS, "transactions_req", *BOUNDARY_COLUMNS).agg(*picks)


def z_statistic(pivoted: DataFrame) -> DataFrame:
    """Adds the unpooled z of B against A; null when a term is null or the spread is 0."""
    spread = F.sqrt(
        F.try_divide(F.pow("std_A", 2), F.col("n_A")) + F.try_divide(F.pow("std_B", 2), F.col("n_B"))
    )
    return pivoted.withColumn(
        "z_statistic", F.try_divide(F.col("mean_B") - F.col("mean_A"), spread)
    )


def sequential_decision(df: DataFrame) -> DataFrame:
    """'efficacy' at or above the efficacy boundary, 'futility' at or below the
    futility boundary, else 'continue' (a null z included). harm_z is not tested."""
    z = F.col("z_statistic")
    return df.withColumn(
        "decision",
        F.when(z >= F.col("efficacy_z"), F.lit("efficacy"))
        .when(z <= F.col("futility_z"), F.lit("futility"))
        .otherwise(F.lit("continue")),
    )


def sequential_results(silver: DataFrame, plan: DataFrame) -> DataFrame:
    """Decision per category and look that holds rows, ordered by category and look."""
    plan = plan.select(*LOOK_KEYS, "transactions_req", *BOUNDARY_COLUMNS)
    numbered = txn_number(rows_up_to_last_look(silver, plan))
    with_plan = attach_boundaries(match_checkpoint(numbered, plan), plan)
    decided = sequential_decision(z_statistic(pivot_arms(arm_stats(with_plan))))
    return decided.select(*schemas.RESULTS_COLUMNS).orderBy(*LOOK_KEYS)
