"""Declared schemas of the input feeds and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw daily card-transaction feed, as delivered.
CARD_TXNS = _struct(
    ("transaction_id", StringType()),
    ("employee", StringType()),
    ("company", StringType()),
    ("department", StringType()),
    ("category", StringType()),
    ("merchant", StringType()),
    ("amount", DoubleType()),
    ("date", StringType()),
    ("type", StringType()),
    ("ingested_at", TimestampNTZType()),
    ("memo", StringType()),
)

# Rows of the monthly recurring-charge files.
SUBSCRIPTION_FEED = _struct(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("employee", StringType()),
    ("company", StringType()),
    ("department", StringType()),
    ("category", StringType()),
    ("merchant", StringType()),
    ("amount", LongType()),
    ("date", StringType()),
    ("type", StringType()),
)

LEDGER_CORRECTIONS = _struct(
    ("correction_id", LongType()),
    ("transaction_id", StringType()),
    ("corrected_at", TimestampNTZType()),
    ("amount", DoubleType()),
    ("category", StringType()),
    ("merchant", StringType()),
    ("reason", StringType()),
)

COMPANY_REF = _struct(
    ("company_id", LongType()),
    ("company_name", StringType()),
    ("industry", StringType()),
    ("country", StringType()),
    ("onboarded_on", DateType()),
)

MERCHANT_REF = _struct(("category", StringType()), ("merchant", StringType()))

CASHBACK_POLICY = _struct(
    ("category", StringType()),
    ("experiment_group", StringType()),
    ("cashback_rate", DoubleType()),
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("experiment_name", StringType()),
)

TOOL_PRICES = _struct(("tool", StringType()), ("monthly_price", LongType()))

TOOL_ASSIGNMENTS = _struct(("department", StringType()), ("tool", StringType()))

CARD_BATCHES = _struct(
    ("transaction_id", StringType()),
    ("batch_date", DateType()),
    ("employee", StringType()),
    ("company", StringType()),
    ("department", StringType()),
    ("category", StringType()),
    ("merchant", StringType()),
    ("amount", DoubleType()),
)

BILLING_RUNS = _struct(("run_id", LongType()), ("as_of", DateType()), ("months_back", LongType()))

# Input tables by name.
SOURCES: dict[str, StructType] = {
    "card_txns": CARD_TXNS,
    "subscription_feed": SUBSCRIPTION_FEED,
    "ledger_corrections": LEDGER_CORRECTIONS,
    "company_ref": COMPANY_REF,
    "merchant_ref": MERCHANT_REF,
    "cashback_policy": CASHBACK_POLICY,
    "tool_prices": TOOL_PRICES,
    "tool_assignments": TOOL_ASSIGNMENTS,
    "card_batches": CARD_BATCHES,
    "billing_runs": BILLING_RUNS,
}

# Bronze: valid card rows with a typed date and a rounded amount.
BRONZE = _struct(
    ("transaction_id", StringType()),
    ("employee", StringType()),
    ("company", StringType()),
    ("department", StringType()),
    ("category", StringType()),
    ("merchant", StringType()),
    ("amount", DoubleType()),
    ("date", DateType()),
    ("type", StringType()),
    ("ingested_at", TimestampNTZType()),
    ("memo", StringType()),
)
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

QUARANTINE = StructType(CARD_TXNS.fields + [StructField("reason", StringType(), True)])

POLICY_COLUMNS = ["cashback_rate", "valid_from", "valid_to", "experiment_name"]

SILVER = StructType(
    BRONZE.fields
    + [StructField("experiment_group", StringType(), True)]
    + [f for f in CASHBACK_POLICY.fields if f.name in POLICY_COLUMNS]
    + [StructField("cashback_amount", DoubleType(), True)]
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

GOLD = _struct(
    ("category", StringType()),
    ("experiment_group", StringType()),
    ("experiment_name", StringType()),
    ("transactions", LongType()),
    ("total_spend", DoubleType()),
    ("avg_spend", DoubleType()),
    ("total_cashback", DoubleType()),
    ("avg_cashback", DoubleType()),
)

# Expense ledger: card transactions and recurring charges in one shape.
LEDGER = _struct(
    ("transaction_id", StringType()),
    ("employee", StringType()),
    ("company", StringType()),
    ("department", StringType()),
    ("category", StringType()),
    ("merchant", StringType()),
    ("amount", DoubleType()),
    ("date", DateType()),
    ("type", StringType()),
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

ENRICHED_LEDGER = StructType(
    LEDGER.fields
    + [
        StructField("day_of_week", StringType(), True),
        StructField("is_weekend", BooleanType(), True),
        StructField("month", IntegerType(), True),
        StructField("merchant_mean", DoubleType(), True),
        StructField("merchant_std", DoubleType(), True),
        StructField("amount_z_score", DoubleType(), True),
        StructField("is_policy_violation", BooleanType(), True),
        StructField("potential_savings", DoubleType(), True),
    ]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_LEDGER.fields]

POWER = _struct(
    ("category", StringType()),
    ("mean_amount", DoubleType()),
    ("std_amount", DoubleType()),
    ("mde", DoubleType()),
    ("effect_size", DoubleType()),
    ("n_per_group", LongType()),
)

PLAN = _struct(
    ("category", StringType()),
    ("checkpoint_num", LongType()),
    ("transactions_req", LongType()),
    ("information_frac", DoubleType()),
    ("efficacy_z", DoubleType()),
    ("futility_z", DoubleType()),
    ("harm_z", DoubleType()),
)

RESULTS_COLUMNS = [
    "category",
    "checkpoint_num",
    "transactions_req",
    "information_frac",
    "n_A",
    "n_B",
    "mean_A",
    "mean_B",
    "std_A",
    "std_B",
    "z_statistic",
    "efficacy_z",
    "futility_z",
    "harm_z",
    "decision",
]
