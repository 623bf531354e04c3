"""Declared staging schemas, keys and column widths of the raw extracts.

Every extract is read by column name into these types; nothing is inferred.
Free text and anything a job must parse (dates, timestamps, amounts, flags,
rates) stays text at this stage.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, I, H = StringType(), LongType(), IntegerType(), ShortType()
MONEY = DecimalType(18, 2)

BRANCHES = _schema(
    ("branch_id", L), ("branch_code", S), ("branch_name", S), ("city", S), ("province", S),
    ("region", S), ("branch_type", S), ("open_date", S), ("is_active", S),
)
CHANNELS = _schema(
    ("channel_id", L), ("channel_code", S), ("channel_name", S), ("channel_category", S),
    ("is_digital", S), ("description", S),
)
CALENDAR = _schema(
    ("date_id", L), ("full_date", S), ("year", I), ("quarter", H), ("month", H),
    ("month_name", S), ("week_of_year", I), ("day_of_month", I), ("day_of_week", H),
    ("day_name", S), ("is_weekend", S), ("is_holiday", S),
)
CUSTOMERS = _schema(
    ("customer_id", L), ("customer_code", S), ("full_name", S), ("gender", S),
    ("birth_date", S), ("email", S), ("phone", S), ("segment", S), ("job_segment", S),
    ("city", S), ("province", S), ("registration_date", S), ("branch_id", L),
    ("is_active", S), ("credit_score", H), ("estimated_salary", MONEY),
)
ACCOUNTS = _schema(
    ("account_id", L), ("account_no", S), ("account_type", S), ("product_name", S),
    ("currency", S), ("open_date", S), ("close_date", S), ("status", S),
    ("interest_rate", S), ("customer_id", L), ("branch_id", L),
)
TRANSACTIONS = _schema(
    ("transaction_id", L), ("transaction_code", S), ("account_id", L), ("customer_id", L),
    ("branch_id", L), ("channel_id", L), ("transaction_date", S), ("transaction_at", S),
    ("transaction_type", S), ("amount", S), ("balance_before", S), ("balance_after", S),
    ("status", S), ("reference_no", S),
)
FRAUDS = _schema(
    ("transaction_id", L), ("transaction_code", S), ("is_fraud", S), ("fraud_type", S),
    ("fraud_score", S), ("flagged_at", S),
)
CHURN = _schema(
    ("RowNumber", L), ("CustomerId", L), ("Surname", S), ("CreditScore", H),
    ("Geography", S), ("Gender", S), ("Age", H), ("Tenure", H), ("Balance", MONEY),
    ("NumOfProducts", H), ("HasCrCard", H), ("IsActiveMember", H),
    ("EstimatedSalary", MONEY), ("Exited", H),
)
FEED = _schema(
    ("TransactionID", S), ("AccountID", S), ("TransactionAmount", S), ("TransactionDate", S),
    ("TransactionType", S), ("Location", S), ("DeviceID", S), ("IPAddress", S),
    ("MerchantID", S), ("Channel", S), ("CustomerAge", S), ("CustomerOccupation", S),
    ("TransactionDuration", S), ("LoginAttempts", S), ("AccountBalance", S),
    ("PreviousTransactionDate", S),
)
LEDGER = _schema(
    ("posting_id", L), ("transaction_id", L), ("account_id", L), ("posted_at", S), ("direction", S),
    ("amount", S), ("balance_before", S), ("balance_after", S),
)

# Extract name -> staging schema.
STAGING = {
    "bank_branches": BRANCHES,
    "bank_channels": CHANNELS,
    "bank_calendar": CALENDAR,
    "bank_customers": CUSTOMERS,
    "bank_accounts": ACCOUNTS,
    "bank_txns": TRANSACTIONS,
    "fraud_flags": FRAUDS,
    "churn_records": CHURN,
    "trx_feed": FEED,
    "bank_ledger": LEDGER,
}

# Extract name -> the column that identifies a row (the loads' primary key).
RAW_KEYS = {
    "bank_branches": "branch_id",
    "bank_channels": "channel_id",
    "bank_calendar": "date_id",
    "bank_customers": "customer_id",
    "bank_accounts": "account_id",
    "bank_txns": "transaction_id",
    "fraud_flags": "transaction_id",
    "churn_records": "CustomerId",
    "trx_feed": "TransactionID",
}

# Declared VARCHAR widths of the database targets, in characters.
WIDTHS = {
    "bank_branches": {"branch_code": 20, "branch_name": 150, "city": 100},
    "bank_customers": {
        "customer_code": 20, "full_name": 150, "email": 150, "phone": 20,
        "segment": 20, "job_segment": 100, "city": 100,
    },
    "bank_accounts": {"account_no": 20, "product_name": 100, "currency": 100},
    "bank_txns": {
        "transaction_code": 50, "transaction_type": 50, "status": 20, "reference_no": 50,
    },
    "trx_feed": {
        "TransactionID": 20, "AccountID": 20, "DeviceID": 20, "MerchantID": 20,
        "IPAddress": 45, "Location": 100,
    },
}

# Star table -> the raw extract it is built from.
STAR_SOURCES = {
    "dim_branches": "bank_branches",
    "dim_channels": "bank_channels",
    "dim_dates": "bank_calendar",
    "dim_customers": "bank_customers",
    "dim_accounts": "bank_accounts",
    "fact_transactions": "bank_txns",
    "dim_frauds": "fraud_flags",
}

# Star table -> its primary key.
STAR_KEYS = {
    "dim_branches": "branch_id",
    "dim_channels": "channel_id",
    "dim_dates": "date_id",
    "dim_customers": "customer_id",
    "dim_accounts": "account_id",
    "fact_transactions": "transaction_id",
    "dim_frauds": "transaction_id",
}

# Foreign keys among the star tables: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("dim_accounts", "customer_id", "dim_customers", "customer_id"),
    ("dim_accounts", "branch_id", "dim_branches", "branch_id"),
    ("fact_transactions", "transaction_date_id", "dim_dates", "date_id"),
    ("fact_transactions", "account_id", "dim_accounts", "account_id"),
    ("fact_transactions", "branch_id", "dim_branches", "branch_id"),
    ("fact_transactions", "customer_id", "dim_customers", "customer_id"),
    ("fact_transactions", "channel_id", "dim_channels", "channel_id"),
]

# Build order of the star: parents before children.
STAR_ORDER = [
    "dim_branches", "dim_channels", "dim_dates", "dim_customers",
    "dim_accounts", "fact_transactions", "dim_frauds",
]
