"""Data-quality reports over the raw extracts and the built star.

Each returns the violations (empty when clean), so a load can be blocked or a
steward can act on exactly the offending keys and values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasira.functions.codes import account_number, customer_code, expected_balance_after, reference_no, transaction_code
from kasira.functions.parse import (
    is_valid_decimal,
    is_valid_rounded_decimal,
    parse_date,
    parse_timestamp,
)
from kasira.operators import checks
from kasira.sources.extracts import FILE_ORDER, Extracts
from kasira.sources.schemas import FOREIGN_KEYS, RAW_KEYS, STAGING, WIDTHS

# Columns the warehouse requires besides every table's key.
REQUIRED_EXTRA = {"bank_calendar": ["full_date"], "bank_customers": ["is_active"]}


def _valid_date(c: str):
    return parse_date(F.col(c)).isNotNull()


def _valid_ts(c: str):
    return parse_timestamp(F.col(c), fraction=True).isNotNull()


def cast_rules() -> dict:
    """Staged text columns a strict load converts, with the test each value must pass."""
    return {
        "bank_branches": {"open_date": _valid_date("open_date")},
        "bank_customers": {
            "birth_date": _valid_date("birth_date"),
            "registration_date": _valid_date("registration_date"),
        },
        "bank_accounts": {"open_date": _valid_date("open_date"), "close_date": _valid_date("close_date")},
        "bank_calendar": {"full_date": _valid_date("full_date")},
        "bank_txns": {
            "transaction_date": _valid_date("transaction_date"),
            "transaction_at": _valid_ts("transaction_at"),
            "amount": is_valid_decimal(F.col("amount"), 18, 2),
            "balance_before": is_valid_decimal(F.col("balance_before"), 18, 2),
            "balance_after": is_valid_decimal(F.col("balance_after"), 18, 2),
        },
        "fraud_flags": {
            "flagged_at": _valid_ts("flagged_at"),
            "fraud_score": is_valid_rounded_decimal(F.col("fraud_score"), 5, 4),
        },
    }


def _tagged(df: DataFrame, table: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), *df.columns)


def check_primary_keys(x: Extracts) -> DataFrame:
    """Raw keys that are NULL or repeated, per extract."""
    parts = [_tagged(checks.repeated_or_null_keys(x(t), key), t) for t, key in RAW_KEYS.items()]
    return checks.union_all(parts)


def check_required_columns(x: Extracts) -> DataFrame:
    """NULL and total row counts of every required column."""
    parts = []
    for t, key in RAW_KEYS.items():
        cols = [key, *REQUIRED_EXTRA.get(t, [])]
        parts.append(_tagged(checks.null_counts(x(t), cols), t))
    return checks.union_all(parts)


def check_widths(x: Extracts) -> DataFrame:
    """Distinct over-wide text values per extract column."""
    parts = [_tagged(checks.too_long_values(x(t), widths), t) for t, widths in WIDTHS.items()]
    return checks.union_all(parts)


def check_casts(x: Extracts) -> DataFrame:
    """Distinct staged values a strict load cannot convert, per extract column."""
    parts = [_tagged(checks.failed_values(x(t), rules), t) for t, rules in cast_rules().items()]
    return checks.union_all(parts)


def dedupe_conflicts(x: Extracts) -> DataFrame:
    """Keys whose repeated raw rows differ in some column, per extract."""
    parts = []
    for t, key in RAW_KEYS.items():
        cols = [f.name for f in STAGING[t].fields]
        parts.append(_tagged(checks.conflicting_keys(x(t).drop(*FILE_ORDER), key, cols), t))
    return checks.union_all(parts)


def check_account_no_unique(accounts: DataFrame) -> DataFrame:
    """Account numbers held by two or more accounts, with the sorted account ids."""
    dup = checks.duplicate_values(accounts, "account_no", "account_id")
    return dup.select("account_no", F.col("owner_count").alias("account_count"), F.col("owners").alias("account_ids"))


def issue_account_numbers(accounts: DataFrame) -> DataFrame:
    """New numbers in the bank's form for accounts without one of their own.

    An account has no number of its own if it has none or shares it with an account
    of smaller id, which keeps it. ``is_taken`` marks new numbers that an account
    already keeps, so that they are not given out twice.
    """
    held = accounts.select("account_id", "account_no").join(
        checks.first_holders(accounts, "account_no", "account_id"), "account_no", "left")
    needs = F.col("account_no").isNull() | F.coalesce(F.col("account_id") > F.col("first_holder"), F.lit(False))
    issued = held.where(needs).select("account_id", F.col("account_no").alias("old_account_no"),
                                      account_number(F.col("account_id")).alias("new_account_no"))
    kept = held.where(~needs).select(F.col("account_no").alias("new_account_no"), F.lit(True).alias("_kept"))
    return issued.join(kept, "new_account_no", "left").select(
        "account_id", "old_account_no", "new_account_no", F.coalesce("_kept", F.lit(False)).alias("is_taken"))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans of the seven star relations; ``tables`` maps star table names to DataFrames.

    Each child table is read once: its foreign-key columns are stacked and checked together.
    """
    parts = []
    for child in dict.fromkeys(c for c, _, _, _ in FOREIGN_KEYS):
        relations = [(f"{c}.{col}", col, tables[parent], key) for c, col, parent, key in FOREIGN_KEYS if c == child]
        parts.append(checks.stacked_orphans(tables[child], relations))
    return checks.union_all(parts)


def balance_after_mismatch(fact: DataFrame) -> DataFrame:
    """Transactions whose stored balance_after differs from the expected one."""
    f = fact.where(
        F.col("balance_before").isNotNull() & F.col("amount").isNotNull() & F.col("balance_after").isNotNull()
    )
    expected = expected_balance_after(F.col("balance_before"), F.col("amount"), F.col("transaction_type"))
    return f.select(
        "transaction_id", "transaction_type", "balance_before", "amount", "balance_after",
        expected.cast("decimal(19,2)").alias("expected_balance_after"),
    ).where(F.col("balance_after") != F.col("expected_balance_after")).withColumn(
        "difference", (F.col("balance_after") - F.col("expected_balance_after")).cast("decimal(20,2)")
    )


def business_code_format(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Codes that differ from the form their ids imply; the fact is read once for both of its codes."""
    tid, tdate = F.col("transaction_id"), F.col("transaction_date")
    cust = customers.where(F.col("customer_code").isNotNull()).select(
        F.lit("dim_customers").alias("table_name"), F.col("customer_id").alias("entity_id"),
        F.lit("customer_code").alias("column_name"), F.col("customer_code").alias("actual"),
        customer_code(F.col("customer_id")).alias("expected"),
    )
    pairs = F.array(
        F.struct(F.lit("transaction_code").alias("column_name"), F.col("transaction_code").alias("actual"),
                 transaction_code(tid).alias("expected")),
        F.struct(F.lit("reference_no").alias("column_name"), F.col("reference_no").alias("actual"),
                 reference_no(tdate, tid).alias("expected")),
    )
    txn = fact.select(F.lit("fact_transactions").alias("table_name"), tid.alias("entity_id"),
                      F.explode(pairs).alias("_c")).select("table_name", "entity_id", "_c.*")
    both = cust.unionByName(txn)
    return both.where(F.col("actual").isNotNull() & ~F.col("actual").eqNullSafe(F.col("expected")))


def account_branch_mismatch(accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Accounts booked at a branch other than their owner's home branch, per region of the account's branch.

    Only accounts whose owner is a known customer with a home branch are judged;
    ``accounts`` counts them and ``mismatched`` those whose branch differs. Both
    sides have one row per key, so the joins carry no skew.
    """
    owned = accounts.select("account_id", "customer_id", F.col("branch_id").alias("account_branch")).join(
        customers.where(F.col("branch_id").isNotNull()).select("customer_id", F.col("branch_id").alias("home_branch")),
        "customer_id", "inner",
    )
    tagged = owned.join(branches.select(F.col("branch_id").alias("account_branch"), "region"), "account_branch", "left")
    differs = ~F.col("account_branch").eqNullSafe(F.col("home_branch"))
    out = tagged.groupBy("region").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(differs).alias("mismatched"),
    )
    return out.withColumn("mismatch_rate", F.col("mismatched") / F.col("accounts"))
