"""Job entry points: each takes ``(spark, extract_root)`` and returns the job's DataFrame.

``extract_root`` is the folder that holds the raw extracts as ``<table>.parquet``
(``bank_txns``, ``bank_customers``, ...). Jobs that write tables place them under
the shared folder named by the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kasira.plans import analytics, churn, enrich, exports, feed, fraud, loads, models, quality, reports, sketches
from kasira.plans import delivery, forecast, history, ledger, report_set, warehouse
from kasira.session import job_dir
from kasira.sources.extracts import Extracts, extract_path
from kasira.sources.files import DERBY_DRIVER
from kasira.streaming import flows

log = logging.getLogger(__name__)


def star(spark: SparkSession, root: str) -> loads.Star:
    """The star tables of one extract root, built lazily."""
    return loads.Star(Extracts(spark, root))


# Table builds: each job builds its table, checks it, publishes it under the shared
# folder when the checks pass (the previous version stays readable otherwise) and
# returns the rows it wrote.

def _refresh(spark: SparkSession, root: str, name: str) -> DataFrame:
    written, _ = warehouse.refresh_table(spark, root, job_dir(spark, "star"), name)
    return written


def load_dim_branches(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and publish the branch dimension (typed, one row per branch, branch type recomputed)."""
    return _refresh(spark, root, "dim_branches")


def load_dim_channels(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and publish the channel dimension (code, category and digital flag recomputed)."""
    return _refresh(spark, root, "dim_channels")


def load_dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and publish the calendar dimension, every attribute recomputed from the date."""
    return _refresh(spark, root, "dim_dates")


def load_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and publish the customer dimension with age and score/salary bands."""
    return _refresh(spark, root, "dim_customers")


def load_dim_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and publish the account dimension with the account type recomputed."""
    return _refresh(spark, root, "dim_accounts")


def load_fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and publish the month-partitioned transaction fact."""
    return _refresh(spark, root, "fact_transactions")


def load_dim_frauds(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and publish the fraud-label dimension with reproducible ids and levels."""
    return _refresh(spark, root, "dim_frauds")


def load_churn_clean(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and publish the cleaned churn table."""
    written, _ = warehouse.publish_checked(
        spark, star(spark, root).churn, "customer_id", job_dir(spark, "star"), "churn_clean",
        warehouse.version_name(loads.DEFAULT_LOADED_AT),
    )
    return written


# Reports.

def daily_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction volume and value per calendar day."""
    s = star(spark, root)
    return reports.daily_transactions(s.fact, s.dates)


def weekly_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Volume and value per calendar year and ISO week."""
    s = star(spark, root)
    return reports.weekly_transactions(s.fact, s.dates)


def weekly_transactions_iso(spark: SparkSession, root: str) -> DataFrame:
    """Volume and value per ISO week-numbering year and ISO week."""
    s = star(spark, root)
    return reports.weekly_transactions(s.fact, s.dates, iso_year=True)


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volume and value with growth against the previous month that has rows."""
    s = star(spark, root)
    return reports.monthly_growth(s.fact, s.dates)


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every transacting customer ranked by value."""
    s = star(spark, root)
    return reports.top_customers(s.fact, s.customers)


def top_100_customers(spark: SparkSession, root: str) -> DataFrame:
    """The hundred customers with the highest transaction value."""
    s = star(spark, root)
    return reports.top_customers(s.fact, s.customers, limit=100)


def segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers, volume and value per customer segment, idle customers included."""
    s = star(spark, root)
    return reports.segment_distribution(s.fact, s.customers)


def branch_performance(spark: SparkSession, root: str) -> DataFrame:
    """Volume and value per booking branch."""
    s = star(spark, root)
    return reports.branch_performance(s.fact, s.branches)


def region_performance(spark: SparkSession, root: str) -> DataFrame:
    """Volume and value per branch region."""
    s = star(spark, root)
    return reports.region_performance(s.fact, s.branches)


def channel_usage(spark: SparkSession, root: str) -> DataFrame:
    """Volume and value per channel, ordered by volume."""
    s = star(spark, root)
    return reports.channel_usage(s.fact, s.channels)


def digital_migration(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volume and value on digital versus non-digital channels."""
    s = star(spark, root)
    return reports.digital_migration(s.fact, s.dates, s.channels)


def branch_digital_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Digital share of each branch's monthly transactions."""
    s = star(spark, root)
    return reports.branch_digital_adoption(s.fact, s.channels, s.branches)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Volume, value and average post-transaction balance per product."""
    s = star(spark, root)
    return reports.product_performance(s.fact, s.accounts)


def fraud_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed fraud labels with score and level, highest score first."""
    return reports.fraud_watchlist(loads.build_fraud_labels(Extracts(spark, root)("fraud_flags")))


# Customer, account and behaviour analytics.

def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per customer: accounts, products, activity and confirmed fraud."""
    s = star(spark, root)
    return analytics.customer_360(s.customers, s.accounts, s.fact, _labels(spark, root))


def account_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per account and month: count, incoming, outgoing and net value."""
    return analytics.account_monthly_summary(star(spark, root).fact)


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts without transactions in the 180 days before the reference date."""
    s = star(spark, root)
    return analytics.dormant_accounts(s.accounts, s.fact)


def channel_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly failed and pending shares per channel."""
    return analytics.channel_failure_rate(star(spark, root).fact)


def hourly_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volume and value by ISO weekday and hour."""
    return analytics.hourly_activity_profile(star(spark, root).fact)


def flag_holidays(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension with holidays marked from the calendar extract."""
    s = star(spark, root)
    return enrich.flag_holidays(s.dates, enrich.holiday_list(s.x("bank_calendar")))


def date_spine(spark: SparkSession, root: str, start: date = date(2023, 1, 1),
               end: date = date(2025, 12, 31)) -> DataFrame:
    """A calendar without gaps from ``start`` to ``end``, with the extract's holidays marked."""
    holidays = enrich.holiday_list(Extracts(spark, root)("bank_calendar"))
    return enrich.flag_holidays(enrich.date_spine(spark, start, end), holidays)


def weekend_holiday_volume(spark: SparkSession, root: str) -> DataFrame:
    """Average daily activity on holidays, weekends and working days."""
    return analytics.weekend_holiday_volume(star(spark, root).fact, flag_holidays(spark, root))


def transaction_type_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volume, value and volume share per transaction type."""
    return analytics.transaction_type_mix_monthly(star(spark, root).fact)


def currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, volume and value per account currency and type, unconverted."""
    s = star(spark, root)
    return analytics.currency_exposure(s.fact, s.accounts)


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 to 5."""
    return analytics.customer_rfm(star(spark, root).fact)


def registration_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Share of each registration-year cohort active in each calendar year."""
    s = star(spark, root)
    return analytics.registration_cohort_activity(s.customers, s.fact)


def branch_customer_mix(spark: SparkSession, root: str) -> DataFrame:
    """Customers per home branch and segment."""
    s = star(spark, root)
    return analytics.branch_customer_mix(s.customers, s.branches)


def product_holding_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Customers by the account families they hold."""
    s = star(spark, root)
    return analytics.product_holding_matrix(s.customers, s.accounts)


def amount_outliers_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Transactions more than three standard deviations above their account's mean."""
    return analytics.amount_outliers_by_account(star(spark, root).fact)


def velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of five or more transactions on one account within ten minutes."""
    return analytics.velocity_alerts(star(spark, root).fact)


def repeated_payment_detection(spark: SparkSession, root: str) -> DataFrame:
    """Likely double submissions: same account, type and amount within five minutes."""
    return analytics.repeated_payment_detection(star(spark, root).fact)


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that arrived more than a day behind later-dated rows."""
    return analytics.late_arrivals_report(Extracts(spark, root)("bank_txns"))


def branch_monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly value per booking branch with growth against its previous month."""
    s = star(spark, root)
    return analytics.branch_monthly_growth(s.fact, s.branches)


def account_running_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Running signed total of successful transactions per account."""
    return analytics.account_running_net_flow(star(spark, root).fact)


def age_group_activity(spark: SparkSession, root: str) -> DataFrame:
    """Customers, volume and value per customer age band."""
    s = star(spark, root)
    return analytics.age_group_activity(s.fact, s.customers)


def attach_account_owner(spark: SparkSession, root: str) -> DataFrame:
    """Transactions on active accounts with the owner copied from the account."""
    s = star(spark, root)
    return enrich.attach_account_owner(s.fact, s.x("bank_accounts"))


# Data-quality checks.

def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw keys that are NULL or repeated, per extract."""
    return quality.check_primary_keys(Extracts(spark, root))


def check_account_no_unique(spark: SparkSession, root: str) -> DataFrame:
    """Account numbers shared by different accounts."""
    return quality.check_account_no_unique(star(spark, root).accounts)


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required columns of every extract."""
    return quality.check_required_columns(Extracts(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphan foreign keys among the built star tables."""
    s = star(spark, root)
    names = ["dim_branches", "dim_channels", "dim_dates", "dim_customers", "dim_accounts", "fact_transactions"]
    return quality.check_foreign_keys({n: s.table(n) for n in names})


def check_widths(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their declared column width."""
    return quality.check_widths(Extracts(spark, root))


def check_casts(spark: SparkSession, root: str) -> DataFrame:
    """Staged text a strict load could not convert."""
    return quality.check_casts(Extracts(spark, root))


def balance_after_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose stored balance disagrees with the signed amount."""
    return quality.balance_after_mismatch(star(spark, root).fact)


def business_code_format(spark: SparkSession, root: str) -> DataFrame:
    """Customer codes, transaction codes and reference numbers that differ from their ids."""
    s = star(spark, root)
    return quality.business_code_format(s.customers, s.fact)


def account_branch_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Accounts booked away from their owner's home branch, per region."""
    s = star(spark, root)
    return quality.account_branch_mismatch(s.accounts, s.customers, s.branches)


def dedupe_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose repeated raw rows disagree, per extract."""
    return quality.dedupe_conflicts(Extracts(spark, root))


def issue_account_numbers(spark: SparkSession, root: str) -> DataFrame:
    """New numbers for accounts that have none or share one with an older account."""
    return quality.issue_account_numbers(star(spark, root).accounts)


# Core ledger.

def _postings(spark: SparkSession, root: str) -> DataFrame:
    return ledger.build_postings(Extracts(spark, root)("bank_ledger"))


def balance_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose balance does not carry on from the account's previous posting."""
    return ledger.balance_continuity(_postings(spark, root))


def monthly_account_balance(spark: SparkSession, root: str) -> DataFrame:
    """Closing and average daily balance per account and month, quiet months included."""
    return ledger.monthly_account_balance(_postings(spark, root))


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Successful transactions and ledger postings that disagree, with the issue."""
    return ledger.ledger_reconciliation(star(spark, root).fact, _postings(spark, root))


# Fraud.

def transaction_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known about the account just before each transaction."""
    s = star(spark, root)
    return history.transaction_history_features(s.fact, s.x("fraud_flags"))


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return fraud.latest_labels(Extracts(spark, root)("fraud_flags"))


def fraud_rate_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Share and value of confirmed fraud among successful transactions per channel."""
    s = star(spark, root)
    return fraud.fraud_rate_by_channel(s.fact, s.channels, _labels(spark, root))


def fraud_by_type_month(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed fraud cases and value per fraud type and month."""
    return fraud.fraud_by_type_month(_labels(spark, root), star(spark, root).fact)


def fraud_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed fraud cases, value and rate per branch region."""
    s = star(spark, root)
    return fraud.fraud_by_region(s.fact, s.branches, _labels(spark, root))


def fraud_level_precision(spark: SparkSession, root: str) -> DataFrame:
    """How often each fraud score level is confirmed."""
    return fraud.fraud_level_precision(_labels(spark, root))


def fraud_flag_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hours from transaction to fraud-desk flag per fraud type and channel."""
    s = star(spark, root)
    return fraud.fraud_flag_latency(s.x("fraud_flags"), s.fact, s.channels)


def fraud_review_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible ~1.2% sample of successful transactions for review."""
    return fraud.fraud_review_sample(star(spark, root).fact)


# Churn.

def churn_rate_by_age_products(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per age band and number of products."""
    return churn.churn_rate_by_age_products(star(spark, root).churn)


def churn_by_geography_gender(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per geography and gender as delivered."""
    return churn.churn_by_geography_gender(star(spark, root).churn)


def churn_by_credit_activity(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate and mean balance per credit band and activity flag."""
    return churn.churn_by_credit_activity(star(spark, root).churn)


# Transaction feed.

def _feed(spark: SparkSession, root: str) -> DataFrame:
    return feed.clean_transaction_feed(Extracts(spark, root)("trx_feed"))


def feed_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, NULL keys, duplicates removed and rows loaded by the feed cleaner."""
    return feed.feed_load_audit(Extracts(spark, root)("trx_feed"))


def feed_device_sharing(spark: SparkSession, root: str) -> DataFrame:
    """Feed devices used by three or more accounts."""
    return feed.feed_device_sharing(_feed(spark, root))


def feed_login_risk(spark: SparkSession, root: str) -> DataFrame:
    """Feed accounts with transactions after more than three login attempts."""
    return feed.feed_login_risk(_feed(spark, root))


def feed_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily feed totals per channel and transaction type."""
    return feed.feed_daily_totals(_feed(spark, root))


def device_account_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Feed accounts grouped into clusters linked by shared devices or addresses."""
    return feed.device_account_clusters(_feed(spark, root))


# Approximate statistics.

def approx_distinct_customers_by_branch_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per booking branch and month."""
    return sketches.approx_distinct_customers_by_branch_month(star(spark, root).fact)


def approx_amount_percentiles_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th amount percentiles per channel."""
    return sketches.approx_amount_percentiles_by_channel(star(spark, root).fact)


def heavy_hitter_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts carrying an outsized share of all transactions."""
    return sketches.heavy_hitter_accounts(star(spark, root).fact)


# Feed sample table.

def clean_transaction_feed(spark: SparkSession, root: str) -> DataFrame:
    """Clean the feed, replace the ``trx_sample`` table with it and log the load counts."""
    raw = Extracts(spark, root)("trx_feed")
    audit = feed.feed_load_audit(raw).first()
    log.info("feed load: %s", audit.asDict())
    cleaned = feed.clean_transaction_feed(raw)
    return feed.replace_sample_table(spark, cleaned, f"{job_dir(spark, 'trx_sample')}/trx_sample",
                                     warehouse.version_name(loads.DEFAULT_LOADED_AT))


# Warehouse refresh and exports.

def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the whole star in key order, check every table and publish the clean ones."""
    return warehouse.build_warehouse(spark, root, job_dir(spark, "warehouse"))


def resume_warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stop a refresh after the customers are published, then run it again into the same folder.

    The second run takes over what is published and builds the rest.
    """
    class Stopped(Exception):
        pass

    def stop(table: str) -> None:
        if table == "dim_customers":
            raise Stopped

    out = job_dir(spark, "warehouse")
    with suppress(Stopped):
        warehouse.build_warehouse(spark, root, out, on_published=stop)
    return warehouse.build_warehouse(spark, root, out)


def load_valid_star(spark: SparkSession, root: str) -> DataFrame:
    """Load and publish the acceptable rows of all seven star tables; return the refused keys with their reasons."""
    return delivery.load_delivery(Extracts(spark, root), job_dir(spark, "valid_star")).refused


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Load a delivery, publish its eleven reports together and return their sizes and totals."""
    loaded = delivery.load_delivery(Extracts(spark, root), job_dir(spark, "valid_star"))
    return report_set.publish_reports(loaded, job_dir(spark, "reports"))


def transaction_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """Write one wide table of all transactions with their customer, account, branch, channel and fraud label."""
    s, path = star(spark, root), f"{job_dir(spark, 'wide_table')}/transactions"
    enrich.transaction_wide_table(s.fact, s.customers, s.accounts, s.branches, s.channels,
                                  _labels(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def export_warehouse_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven star tables as CSV folders and return the fact read back with its types."""
    s = star(spark, root)
    tables = {name: s.table(name) for name in ["dim_branches", "dim_channels", "dim_dates", "dim_customers",
                                                "dim_accounts", "fact_transactions", "dim_frauds"]}
    paths = exports.export_tables_csv(tables, job_dir(spark, "csv_export"))
    return exports.read_back_csv(spark, tables, paths)["fact_transactions"]


def export_to_database(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load the cleaned churn table into an embedded Derby database and read it back."""
    url = f"jdbc:derby:{job_dir(spark, 'database')}/bank;create=true"
    return exports.export_to_database(star(spark, root).churn, url, "churn_clean", driver=DERBY_DRIVER)


def forecast_branch_volume(spark: SparkSession, root: str, month: date = date(2025, 12, 1)) -> DataFrame:
    """Forecast every branch's transactions per day of a month; store the forecast and its error and log the error."""
    s, out = star(spark, root), job_dir(spark, "forecast")
    forecast.daily_volumes(s.fact).write.parquet(f"{out}/daily")
    daily = spark.read.parquet(f"{out}/daily")
    forecast.with_actual_volume(forecast.forecast_branch_volume(daily, s.branches, month), daily).write.parquet(
        f"{out}/forecast")
    scored = spark.read.parquet(f"{out}/forecast")
    forecast.forecast_error(scored, daily, month).write.parquet(f"{out}/error")
    log.info("forecast for %s: %s", month, spark.read.parquet(f"{out}/error").first().asDict())
    return scored


# Streaming.

def stream_fact_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Upsert streamed transaction rows into the fact, the latest row per id winning."""
    return flows.stream_fact_ingest(spark, extract_path(root, "bank_txns"), job_dir(spark, "stream_fact"))


def stream_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-day totals of the streamed fact, kept current per batch."""
    return flows.stream_daily_totals(spark, extract_path(root, "bank_txns"), job_dir(spark, "stream_totals"))


def stream_velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Burst alerts over the streamed fact, kept current per batch."""
    return flows.stream_velocity_alerts(spark, extract_path(root, "bank_txns"), job_dir(spark, "stream_alerts"))


def stream_feed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Clean the streamed feed and upsert it into the sample table."""
    return flows.stream_feed_upsert(spark, extract_path(root, "trx_feed"), job_dir(spark, "stream_feed"))


def stream_fraud_label_join(spark: SparkSession, root: str) -> DataFrame:
    """Attach streamed fraud labels to their transactions."""
    fact = star(spark, root).fact
    return flows.stream_fraud_label_join(spark, extract_path(root, "fraud_flags"), fact,
                                         job_dir(spark, "stream_labels"))


# Models.

def fraud_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Score every transaction's fraud probability with a model fitted on the train split."""
    s = star(spark, root)
    scored = models.fraud_classifier(s.fact, s.accounts, s.customers, s.channels, _labels(spark, root),
                                     f"{job_dir(spark, 'models')}/fraud")
    return scored.scores


def churn_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Score every churn record's exit probability with a model fitted on the train split."""
    scored = models.churn_classifier(star(spark, root).churn, f"{job_dir(spark, 'models')}/churn")
    return scored.scores


def customer_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """Behavioural customer segments from k-means on activity and profile features."""
    s = star(spark, root)
    return models.customer_kmeans_segments(s.customers, s.accounts, s.fact, f"{job_dir(spark, 'models')}/segments")
