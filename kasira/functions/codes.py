"""Money movement and business-code rules for transactions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types that take money out of the account; every other type adds.
OUTGOING_TYPES = ("DEBIT", "TRANSFER_OUT", "PEMBAYARAN", "TARIK_TUNAI")


def is_outgoing(transaction_type: Column) -> Column:
    """TRUE for an outgoing type; any other type, NULL included, is incoming."""
    return F.coalesce(transaction_type.isin(*OUTGOING_TYPES), F.lit(False))


def signed_amount(amount: Column, transaction_type: Column) -> Column:
    """Negative for outgoing types, positive otherwise."""
    return F.when(is_outgoing(transaction_type), -amount).otherwise(amount)


def expected_balance_after(before: Column, amount: Column, transaction_type: Column) -> Column:
    """Balance after a transaction: before minus the amount when outgoing, else plus."""
    return F.when(is_outgoing(transaction_type), before - amount).otherwise(before + amount)


def customer_code(customer_id: Column) -> Column:
    """``CST`` and the id left-padded with zeros to at least 6 digits."""
    return F.format_string("CST%06d", customer_id)


def account_number(account_id: Column) -> Column:
    """``000`` and the id left-padded with zeros to at least 8 digits."""
    return F.format_string("000%08d", account_id)


def transaction_code(transaction_id: Column) -> Column:
    """``TRX`` and the id left-padded with zeros to at least 10 digits."""
    return F.format_string("TRX%010d", transaction_id)


def reference_no(transaction_date: Column, transaction_id: Column) -> Column:
    """``REF``, the date as ``yyyyMMdd`` and the last 8 digits of the id."""
    return F.concat(
        F.lit("REF"),
        F.date_format(transaction_date, "yyyyMMdd"),
        F.format_string("%08d", F.pmod(transaction_id, F.lit(100_000_000))),
    )


def md5_bucket(seed: int, key: Column, buckets: int = 10_000) -> Column:
    """First 8 hex digits of MD5(``seed:key``) as an unsigned integer, modulo ``buckets``.

    Depends only on the seed and the key, never on partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))
