"""Star-schema table builds from the raw extracts.

Every build has the same shape: drop rows with a NULL key, keep one row per key
(the key's last row in file order, i.e. its latest correction), parse the staged
text into typed columns and derive the recomputed attributes. The only shuffle is
the deduplication. Time (``as_of``, ``loaded_at``) is always a parameter so a
rerun gives the same rows.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasira.functions import calendar as cal
from kasira.functions import classify as cls
from kasira.functions.parse import parse_date, parse_rounded_decimal, parse_timestamp, parse_unrounded
from kasira.functions.parse import parse_decimal
from kasira.operators.dedupe import keep_last, require_key
from kasira.operators.ordered import sequence_numbers
from kasira.sources.extracts import FILE_ORDER, Extracts

DEFAULT_AS_OF = date(2026, 1, 1)
DEFAULT_LOADED_AT = datetime(2026, 1, 1, 0, 0, 0)


def loaded_at_col(loaded_at: datetime | None) -> Column:
    """The batch load time as a timestamp without zone; the current local time when None."""
    if loaded_at is None:
        return F.localtimestamp().cast("timestamp_ntz")
    return F.expr(f"TIMESTAMP_NTZ'{loaded_at.strftime('%Y-%m-%d %H:%M:%S')}'")


def as_of_col(as_of: date | None) -> Column:
    """The reference date as a date literal; today when None."""
    if as_of is None:
        return F.current_date()
    return F.expr(f"DATE'{as_of.isoformat()}'")


def latest_rows(raw: DataFrame, key: str) -> DataFrame:
    """The last row of every non-NULL key, in file order."""
    return keep_last(require_key(raw, key), [key]).drop(*FILE_ORDER)


def branch_columns(loaded_at: datetime | None) -> list[Column]:
    """Branch type from the code, typed open date and flag, load stamp."""
    return [
        *map(F.col, ("branch_id", "branch_code", "branch_name", "city", "province", "region")),
        cls.branch_type(F.col("branch_code")).alias("branch_type"),
        parse_date(F.col("open_date")).alias("open_date"),
        cls.text_flag(F.col("is_active")).alias("is_active"),
        loaded_at_col(loaded_at).alias("etl_loaded_at"),
    ]


def channel_columns() -> list[Column]:
    """Code from the name; category and digital flag from the STAGED code and category (one select)."""
    return [
        F.col("channel_id"),
        cls.channel_code(F.col("channel_name")).alias("channel_code"),
        F.col("channel_name"),
        cls.channel_category(F.col("channel_code")).alias("channel_category"),
        cls.is_digital(F.col("channel_category")).alias("is_digital"),
        F.col("description"),
    ]


def customer_columns(as_of: date | None, loaded_at: datetime | None) -> list[Column]:
    """Typed dates and flag, age at ``as_of``, score and salary bands."""
    birth = parse_date(F.col("birth_date"))
    return [
        *map(F.col, ("customer_id", "customer_code", "full_name", "gender")),
        birth.alias("birth_date"),
        *map(F.col, ("email", "phone", "segment", "job_segment", "city", "province")),
        parse_date(F.col("registration_date")).alias("registration_date"),
        F.col("branch_id"),
        cls.text_flag(F.col("is_active")).alias("is_active"),
        F.col("credit_score"), F.col("estimated_salary"),
        cal.age_years(birth, as_of_col(as_of)).alias("age"),
        cls.credit_score_segment(F.col("credit_score")).alias("credit_score_segment"),
        cls.salary_segment(F.col("estimated_salary")).alias("salary_segment"),
        loaded_at_col(loaded_at).alias("etl_loaded_at"),
    ]


def account_columns() -> list[Column]:
    """Account type from the product name, typed dates."""
    return [
        F.col("account_id"), F.col("account_no"),
        cls.account_type(F.col("product_name")).alias("account_type"),
        F.col("product_name"), F.col("currency"),
        parse_date(F.col("open_date")).alias("open_date"),
        parse_date(F.col("close_date")).alias("close_date"),
        *map(F.col, ("status", "interest_rate", "customer_id", "branch_id")),
    ]


def fraud_columns(loaded_at: datetime | None) -> list[Column]:
    """Typed label; the level is banded on the unrounded score, the stored score is rounded to 4 places."""
    return [
        F.col("transaction_id"), F.col("transaction_code"),
        cls.text_flag(F.col("is_fraud")).alias("is_fraud"),
        F.col("fraud_type"),
        parse_rounded_decimal(F.col("fraud_score"), 5, 4).alias("fraud_score"),
        cls.fraud_level(parse_unrounded(F.col("fraud_score"))).alias("fraud_level"),
        parse_timestamp(F.col("flagged_at"), fraction=True).alias("flagged_at"),
        loaded_at_col(loaded_at).alias("etl_loaded_at"),
    ]


def build_dim_branches(raw: DataFrame, loaded_at: datetime | None = DEFAULT_LOADED_AT) -> DataFrame:
    """Branch dimension, one row per branch."""
    return latest_rows(raw, "branch_id").select(*branch_columns(loaded_at))


def build_dim_channels(raw: DataFrame) -> DataFrame:
    """Channel dimension, one row per channel."""
    return latest_rows(raw, "channel_id").select(*channel_columns())


def build_dim_dates(raw: DataFrame) -> DataFrame:
    """Every attribute recomputed from ``full_date``; one row per distinct date."""
    d = raw.select(parse_date(F.col("full_date")).alias("d")).where(F.col("d").isNotNull()).distinct()
    return d.select(*cal.calendar_columns(F.col("d")))


def build_dim_customers(
    raw: DataFrame, as_of: date | None = DEFAULT_AS_OF, loaded_at: datetime | None = DEFAULT_LOADED_AT
) -> DataFrame:
    """Customer dimension, one row per customer."""
    return latest_rows(raw, "customer_id").select(*customer_columns(as_of, loaded_at))


def build_dim_accounts(raw: DataFrame) -> DataFrame:
    """Account dimension, one row per account."""
    return latest_rows(raw, "account_id").select(*account_columns())


def typed_transactions(rows: DataFrame) -> list[Column]:
    """Typed fact columns from staged transaction rows (no load stamp)."""
    tdate = parse_date(F.col("transaction_date"))
    return [
        F.col("transaction_id"), F.col("transaction_code"), F.col("account_id"),
        F.col("customer_id"), F.col("branch_id"), F.col("channel_id"),
        cal.date_key(tdate).alias("transaction_date_id"),
        tdate.alias("transaction_date"),
        parse_timestamp(F.col("transaction_at"), fraction=True).alias("transaction_at"),
        F.col("transaction_type"),
        parse_decimal(F.col("amount")).alias("amount"),
        parse_decimal(F.col("balance_before")).alias("balance_before"),
        parse_decimal(F.col("balance_after")).alias("balance_after"),
        F.col("status"), F.col("reference_no"),
    ]


def fact_columns(rows: DataFrame, loaded_at: datetime | None) -> list[Column]:
    """Typed transaction with the yyyyMMdd date key and load stamp."""
    return [*typed_transactions(rows), loaded_at_col(loaded_at).alias("etl_loaded_at")]


def build_fact_transactions(raw: DataFrame, loaded_at: datetime | None = DEFAULT_LOADED_AT) -> DataFrame:
    """Transaction fact, one row per transaction."""
    t = latest_rows(raw, "transaction_id")
    return t.select(*fact_columns(t, loaded_at))


def number_frauds(labels: DataFrame) -> DataFrame:
    """Put a ``fraud_id`` in front, which numbers labels by ascending transaction id."""
    numbered = sequence_numbers(labels, "transaction_id", "fraud_id")
    return numbered.select("fraud_id", *labels.columns)


def build_fraud_labels(raw: DataFrame, loaded_at: datetime | None = DEFAULT_LOADED_AT) -> DataFrame:
    """One label per transaction, not numbered."""
    return latest_rows(raw, "transaction_id").select(*fraud_columns(loaded_at))


def build_dim_frauds(raw: DataFrame, loaded_at: datetime | None = DEFAULT_LOADED_AT) -> DataFrame:
    """One numbered label per transaction."""
    return number_frauds(build_fraud_labels(raw, loaded_at))


# Delivered churn headers -> snake_case names.
CHURN_NAMES = {
    "CustomerId": "customer_id", "Surname": "surname", "CreditScore": "credit_score",
    "Geography": "geography", "Gender": "gender", "Age": "age", "Tenure": "tenure",
    "Balance": "balance", "NumOfProducts": "num_of_products", "HasCrCard": "has_cr_card",
    "IsActiveMember": "is_active_member", "EstimatedSalary": "estimated_salary", "Exited": "exited",
}


def build_churn_clean(raw: DataFrame, loaded_at: datetime | None = DEFAULT_LOADED_AT) -> DataFrame:
    """Churn table: snake_case names, integer flags as booleans, three bands, load stamp."""
    renamed = raw.drop("RowNumber").withColumnsRenamed(CHURN_NAMES)
    c = latest_rows(renamed, "customer_id")
    return c.select(
        "customer_id", "surname", "credit_score", "geography", "gender", "age", "tenure",
        "balance", "num_of_products",
        cls.int_flag(F.col("has_cr_card")).alias("has_cr_card"),
        cls.int_flag(F.col("is_active_member")).alias("is_active_member"),
        "estimated_salary",
        cls.int_flag(F.col("exited")).alias("exited"),
        cls.age_group(F.col("age")).alias("age_group"),
        cls.balance_segment(F.col("balance")).alias("balance_segment"),
        cls.credit_score_segment(F.col("credit_score")).alias("credit_score_segment"),
        loaded_at_col(loaded_at).alias("etl_loaded_at"),
    )


class Star:
    """The star tables built lazily from one extract root.

    Each property returns a fresh lazy DataFrame; Spark plans the reads, so a
    report that needs two columns of the fact scans only those columns' inputs.
    """

    def __init__(self, extracts: Extracts, as_of: date | None = DEFAULT_AS_OF,
                 loaded_at: datetime | None = DEFAULT_LOADED_AT):
        self.x = extracts
        self.as_of = as_of
        self.loaded_at = loaded_at

    @property
    def branches(self) -> DataFrame:
        return build_dim_branches(self.x("bank_branches"), self.loaded_at)

    @property
    def channels(self) -> DataFrame:
        return build_dim_channels(self.x("bank_channels"))

    @property
    def dates(self) -> DataFrame:
        return build_dim_dates(self.x("bank_calendar"))

    @property
    def customers(self) -> DataFrame:
        return build_dim_customers(self.x("bank_customers"), self.as_of, self.loaded_at)

    @property
    def accounts(self) -> DataFrame:
        return build_dim_accounts(self.x("bank_accounts"))

    @property
    def fact(self) -> DataFrame:
        return build_fact_transactions(self.x("bank_txns"), self.loaded_at)

    @property
    def frauds(self) -> DataFrame:
        return build_dim_frauds(self.x("fraud_flags"), self.loaded_at)

    @property
    def churn(self) -> DataFrame:
        return build_churn_clean(self.x("churn_records"), self.loaded_at)

    def table(self, name: str) -> DataFrame:
        return {
            "dim_branches": lambda: self.branches,
            "dim_channels": lambda: self.channels,
            "dim_dates": lambda: self.dates,
            "dim_customers": lambda: self.customers,
            "dim_accounts": lambda: self.accounts,
            "fact_transactions": lambda: self.fact,
            "dim_frauds": lambda: self.frauds,
        }[name]()
