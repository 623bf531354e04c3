"""Customer, account and behaviour analytics over the built star.

Designed for a fact far larger than any dimension, with hot keys (a corporate
payroll account can carry a large share of all rows):

* aggregations rely on partial (map-side) aggregation, so a hot key costs one
  row per task across the shuffle;
* per-account time windows split each account's rows into time buckets;
* ordered computations (ranks, running totals, "seen before" maxima) use the
  bucketed operators in ``kasira.operators.ordered`` instead of a window without
  ``partitionBy`` or one partitioned only by a possibly hot group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kasira.functions import calendar as cal
from kasira.functions import classify as cls
from kasira.functions.codes import is_outgoing, signed_amount
from kasira.functions.parse import parse_timestamp
from kasira.operators.dedupe import keep_first
from kasira.operators.ordered import (
    file_blocks,
    growth_percentage,
    previous_value,
    rank_values,
    running_aggregate,
)
from kasira.operators.windows import forward_window_totals
from kasira.plans.reports import money_sum, rows
from kasira.sources.extracts import FILE_ORDER, SRC_FILE, SRC_ROW

DORMANT_AS_OF = date(2025, 12, 31)
RFM_AS_OF = date(2026, 1, 1)


def _date(d: date):
    return F.expr(f"DATE'{d.isoformat()}'")


def customer_360(customers: DataFrame, accounts: DataFrame, fact: DataFrame, labels: DataFrame) -> DataFrame:
    """One profile row per customer from one pass over the fact.

    ``labels`` holds ``transaction_id, confirmed`` (one label per transaction). The
    confirmed labels are joined onto the fact by transaction id, which the fact is
    already partitioned by after its deduplication, and every per-customer figure
    comes out of a single aggregation before the customer join.
    """
    acc = accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.countDistinct("product_name").alias("products")
    )
    confirmed = labels.where(F.col("confirmed")).select("transaction_id", F.lit(True).alias("_confirmed"))
    tx = (
        fact.where(F.col("customer_id").isNotNull())
        .select("transaction_id", "customer_id", "amount", "transaction_at")
        .join(confirmed, "transaction_id", "left")
        .groupBy("customer_id")
        .agg(
            rows().alias("transaction_count"),
            money_sum("amount").alias("transaction_value"),
            F.min("transaction_at").alias("first_transaction_at"),
            F.max("transaction_at").alias("last_transaction_at"),
            F.count_if(F.coalesce(F.col("_confirmed"), F.lit(False))).alias("confirmed_frauds"),
        )
    )
    out = customers.select("customer_id", "segment", "age").join(acc, "customer_id", "left") \
        .join(tx, "customer_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "customer_id", "segment", "age",
        F.coalesce("accounts", zero).alias("accounts"),
        F.coalesce("products", zero).alias("products"),
        F.coalesce("transaction_count", zero).alias("transaction_count"),
        "transaction_value", "first_transaction_at", "last_transaction_at",
        F.coalesce("confirmed_frauds", zero).alias("confirmed_frauds"),
    )


def account_monthly_summary(fact: DataFrame) -> DataFrame:
    """Per account and month: count, incoming and outgoing value (0 when none) and net flow."""
    out_flag = is_outgoing(F.col("transaction_type"))
    zero = F.lit(0).cast("decimal(28,2)")
    agg = fact.where(F.col("account_id").isNotNull()).groupBy(
        "account_id", cal.month_start(F.col("transaction_date")).alias("month_start")
    ).agg(
        rows().alias("transaction_count"),
        F.coalesce(money_sum(F.when(~out_flag, F.col("amount"))), zero).alias("incoming_value"),
        F.coalesce(money_sum(F.when(out_flag, F.col("amount"))), zero).alias("outgoing_value"),
    )
    return agg.withColumn("net_flow", (F.col("incoming_value") - F.col("outgoing_value")).cast("decimal(28,2)"))


def dormant_accounts(accounts: DataFrame, fact: DataFrame, as_of: date = DORMANT_AS_OF) -> DataFrame:
    """Accounts with no transaction in the 180 days up to and including ``as_of`` (one fact pass)."""
    asof = _date(as_of)
    d = F.col("transaction_date")
    per = fact.where(F.col("account_id").isNotNull() & (d <= asof)).groupBy("account_id").agg(
        F.max(d).alias("last_transaction_date"),
        F.max(d >= F.date_sub(asof, 179)).alias("_recent"),
    )
    return (
        accounts.select("account_id", "customer_id", "product_name")
        .join(per, "account_id", "left")
        .where(~F.coalesce(F.col("_recent"), F.lit(False)))
        .select(
            "account_id", "customer_id", "product_name", "last_transaction_date",
            F.datediff(asof, F.col("last_transaction_date")).cast("int").alias("days_since_last"),
        )
    )


def channel_failure_rate(fact: DataFrame) -> DataFrame:
    """Failed and pending shares per channel and month (status of each transaction's latest row)."""
    agg = fact.groupBy("channel_id", cal.month_start(F.col("transaction_date")).alias("month_start")).agg(
        rows().alias("total"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "PENDING").alias("pending"),
    )
    return agg.withColumn("failure_rate", F.col("failed") / F.col("total"))


def hourly_activity_profile(fact: DataFrame) -> DataFrame:
    """Volume and value by ISO weekday and hour of the transaction time."""
    ts = F.col("transaction_at")
    return fact.where(ts.isNotNull()).groupBy(
        (F.weekday(ts) + 1).cast("int").alias("day_of_week"), F.hour(ts).cast("int").alias("hour")
    ).agg(rows().alias("transaction_volume"), money_sum("amount").alias("transaction_value"))


def weekend_holiday_volume(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Average daily volume on holidays, weekends and working days (calendar with holidays marked)."""
    day_type = F.when(F.col("is_holiday"), "holiday").when(F.col("is_weekend"), "weekend").otherwise("weekday")
    per_day = fact.groupBy("transaction_date_id").agg(rows().alias("_vol"), money_sum("amount").alias("_val"))
    days = calendar.select("date_id", day_type.alias("day_type")).join(
        per_day, F.col("date_id") == F.col("transaction_date_id"), "left"
    )
    out = days.groupBy("day_type").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("_vol"), F.lit(0)).cast("long").alias("transaction_volume"),
        money_sum("_val").alias("transaction_value"),
    )
    return out.withColumn("avg_daily_volume", F.col("transaction_volume") / F.col("days"))


def transaction_type_mix_monthly(fact: DataFrame) -> DataFrame:
    """Monthly volume and value per type with its share of the month's volume."""
    agg = fact.groupBy(cal.month_start(F.col("transaction_date")).alias("month_start"), "transaction_type").agg(
        rows().alias("transaction_volume"), money_sum("amount").alias("transaction_value")
    )
    month_total = F.sum("transaction_volume").over(Window.partitionBy("month_start"))
    return agg.withColumn("share_of_volume", F.col("transaction_volume") / month_total)


def currency_exposure(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with transactions, volume and value per account currency and type."""
    per = fact.groupBy("account_id").agg(rows().alias("_vol"), money_sum("amount").alias("_val"))
    joined = per.join(accounts.select("account_id", "currency", "account_type"), "account_id", "inner")
    return joined.groupBy("currency", "account_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("_vol").cast("long").alias("transaction_volume"),
        money_sum("_val").alias("transaction_value"),
    )


def customer_rfm(fact: DataFrame, as_of: date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value, each scored 1-5 by rank among all customers."""
    per = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.datediff(_date(as_of), F.max("transaction_date")).cast("int").alias("recency_days"),
        rows().alias("frequency"),
        F.coalesce(money_sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("monetary"),
    )
    # One row per customer, reused by three rank passes: cut the lineage to the fact here.
    per = per.checkpoint()
    n = per.count()
    ranked = rank_values(per, "recency_days", "_r", ascending=False)
    ranked = rank_values(ranked, "frequency", "_f")
    ranked = rank_values(ranked, "monetary", "_m")

    def score(r: str):
        return (F.floor(F.lit(5) * (F.col(r) - 1) / F.lit(max(n, 1))) + 1).cast("int")

    return ranked.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"),
    )


ACTIVITY_YEARS = (2023, 2024, 2025)


def registration_cohort_activity(customers: DataFrame, fact: DataFrame,
                                 years: tuple[int, ...] = ACTIVITY_YEARS) -> DataFrame:
    """Share of each registration-year cohort with transactions in each activity year."""
    cohorts = customers.where(F.col("registration_date").isNotNull()).select(
        "customer_id", F.year("registration_date").cast("int").alias("cohort_year")
    )
    active = fact.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.year("transaction_date").cast("int").alias("activity_year")
    ).where(F.col("activity_year").isin(*years)).distinct()
    sizes = cohorts.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size")).withColumn(
        "activity_year", F.explode(F.array(*[F.lit(y) for y in years]))
    )
    act = cohorts.join(active, "customer_id", "inner").groupBy("cohort_year", "activity_year").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    out = sizes.join(act, ["cohort_year", "activity_year"], "left").select(
        "cohort_year", "activity_year", "cohort_size",
        F.coalesce("active_customers", F.lit(0).cast("long")).alias("active_customers"),
    )
    return out.withColumn("activity_rate", F.col("active_customers") / F.col("cohort_size"))


def branch_customer_mix(customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Customers per home branch and segment, with branch name and region when known."""
    counts = customers.groupBy("branch_id", "segment").agg(F.count(F.lit(1)).alias("customers"))
    return counts.join(branches.select("branch_id", "branch_name", "region"), "branch_id", "left").select(
        "branch_id", "branch_name", "region", "segment", "customers"
    )


def product_holding_matrix(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers per combination of held account families (savings, current, deposit)."""
    held = accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *[F.max(F.col("account_type") == t).alias(f"has_{t.lower()}") for t in ("TABUNGAN", "GIRO", "DEPOSITO")]
    )
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_tabungan", "has_giro", "has_deposito")]
    per = customers.select("customer_id").join(held, "customer_id", "left").select(*flags)
    return per.groupBy("has_tabungan", "has_giro", "has_deposito").agg(F.count(F.lit(1)).alias("customers"))


def amount_outliers_by_account(fact: DataFrame, min_rows: int = 10, threshold: float = 3.0) -> DataFrame:
    """Amounts more than ``threshold`` population standard deviations above the account mean."""
    f = fact.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull()).select(
        "transaction_id", "account_id", "amount"
    )
    x = F.col("amount").cast("double")
    stats = f.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(x).alias("mean_amount"), F.stddev_pop(x).alias("stddev_amount")
    ).where((F.col("_n") >= min_rows) & (F.col("stddev_amount") > 0)).drop("_n")
    z = (F.col("amount").cast("double") - F.col("mean_amount")) / F.col("stddev_amount")
    return f.join(stats, "account_id", "inner").withColumn("z_score", z).where(F.col("z_score") > threshold) \
        .select("transaction_id", "account_id", "amount", "mean_amount", "stddev_amount", "z_score")


def velocity_alerts(fact: DataFrame, min_count: int = 5, width_seconds: int = 600) -> DataFrame:
    """Windows ``[t, t + 10 min)`` starting at an account's transaction time with 5+ of its rows."""
    f = fact.where(F.col("account_id").isNotNull() & F.col("transaction_at").isNotNull()).select(
        "account_id", "transaction_at", "amount"
    )
    w = forward_window_totals(f, ["account_id"], "transaction_at", "amount", width_seconds)
    return (
        w.where(F.col("txn_count") >= min_count)
        .select("account_id", F.col("transaction_at").alias("window_start"), "txn_count",
                F.col("window_value").cast("decimal(28,2)").alias("window_value"))
        .dropDuplicates(["account_id", "window_start"])
    )


def repeated_payment_detection(fact: DataFrame, max_seconds: int = 300) -> DataFrame:
    """Pairs with equal account, type and amount at most ``max_seconds`` apart.

    Rows join only within their own and the next time bucket of ``max_seconds``,
    so candidates are the rows that are actually close in time; each pair is
    found exactly once.
    """
    f = fact.where(
        F.col("account_id").isNotNull() & F.col("amount").isNotNull() & F.col("transaction_at").isNotNull()
    ).select(
        "transaction_id", "account_id", "transaction_type", "amount",
        F.floor(cal.epoch_micros(F.col("transaction_at")) / 1_000_000).alias("_s"),
    ).withColumn("_b", F.floor(F.col("_s") / max_seconds))
    keys = ["account_id", "transaction_type", "amount", "_b"]
    a = f.select(*[F.col(c) for c in keys], F.col("transaction_id").alias("_ida"), F.col("_s").alias("_sa"))
    b = f.withColumn("_b", F.explode(F.array(F.col("_b"), F.col("_b") - 1))).select(
        *[F.col(c) for c in keys], F.col("transaction_id").alias("_idb"), F.col("_s").alias("_sb")
    )
    gap = F.col("_sb") - F.col("_sa")
    pairs = a.join(b, keys, "inner").where(
        (gap >= 0) & (gap <= max_seconds) & ((gap > 0) | (F.col("_ida") < F.col("_idb")))
    )
    return pairs.select(
        F.col("_ida").alias("first_transaction_id"), F.col("_idb").alias("second_transaction_id"),
        "account_id", "transaction_type", "amount", gap.cast("long").alias("seconds_apart"),
    )


def late_arrivals_report(raw_txns: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Transactions whose first row arrived over a day behind the latest time already seen.

    ``max_seen_before`` is a running maximum over the whole extract in file order,
    computed over blocks of consecutive rows rather than in one ordered task.
    """
    r = raw_txns.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", parse_timestamp(F.col("transaction_at")).alias("transaction_at"), *FILE_ORDER
    ).where(F.col("transaction_at").isNotNull())
    blocks = [F.col(SRC_FILE), file_blocks(SRC_ROW)]
    seen = running_aggregate(r, "transaction_at", list(FILE_ORDER), "max_seen_before", blocks, "max", inclusive=False)
    first = keep_first(seen, ["transaction_id"])
    delay = cal.epoch_micros(F.col("max_seen_before")) - cal.epoch_micros(F.col("transaction_at"))
    return first.where(delay > F.lit(max_delay_hours * 3600 * 1_000_000)).select(
        "transaction_id", "transaction_at", "max_seen_before",
        F.floor(delay / F.lit(3600 * 1_000_000)).cast("long").alias("delay_hours"),
    )


def branch_monthly_growth(fact: DataFrame, branches: DataFrame) -> DataFrame:
    """Monthly value per booking branch with growth against the branch's previous month."""
    per = fact.groupBy("branch_id", cal.month_start(F.col("transaction_date")).alias("month_start")).agg(
        money_sum("amount").alias("total_value")
    )
    per = per.join(branches.select("branch_id"), "branch_id", "inner")
    prev = previous_value("total_value", ["month_start"], partition_by=["branch_id"])
    return per.withColumn("previous_value", prev).withColumn(
        "growth_percentage", growth_percentage(F.col("total_value"), F.col("previous_value"))
    ).select("branch_id", "month_start", "total_value", "previous_value", "growth_percentage")


def account_running_net_flow(fact: DataFrame) -> DataFrame:
    """Running signed total of successful transactions per account in time order.

    The running sum is bucketed by day, so one busy account's rows are spread over
    as many tasks as it has days of activity.
    """
    f = fact.where(
        (F.col("status") == "SUCCESS") & F.col("account_id").isNotNull() & F.col("transaction_at").isNotNull()
    ).select(
        "transaction_id", "account_id", "transaction_at",
        F.coalesce(signed_amount(F.col("amount"), F.col("transaction_type")), F.lit(0))
        .cast("decimal(18,2)").alias("signed_amount"),
    )
    days = [F.to_date(F.col("transaction_at"))]
    out = running_aggregate(
        f, "signed_amount", ["transaction_at", "transaction_id"], "running_net_flow", days, "sum",
        partition_by=["account_id"],
    )
    return out.select(
        "transaction_id", "account_id", "transaction_at", "signed_amount",
        F.col("running_net_flow").cast("decimal(28,2)").alias("running_net_flow"),
    )


def age_group_activity(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, volume and value per age band of the transacting customers."""
    per = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        rows().alias("_vol"), money_sum("amount").alias("_val")
    )
    joined = per.join(customers.select("customer_id", "age"), "customer_id", "inner")
    return joined.groupBy(cls.age_group(F.col("age")).alias("age_group")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_vol").cast("long").alias("transaction_volume"),
        money_sum("_val").alias("transaction_value"),
    )
