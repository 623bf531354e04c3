"""Business classifications, flags and bands as Column expressions.

Each rule is an ordered ``CASE``: the first matching branch wins, and input
that matches nothing (NULL included) takes the default. Several defaults are the
four-letter text ``'NULL'`` rather than a real NULL, as the warehouse stores it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "NULL"


def band(value: Column, rules: list[tuple[str, float, str]], default: str) -> Column:
    """Ordered bands. Each rule is ``(op, bound, label)`` with op one of ``<``, ``=``, ``<=``."""
    expr = None
    for op, bound, label in rules:
        if op == "<":
            cond = value < F.lit(bound)
        elif op == "<=":
            cond = value <= F.lit(bound)
        elif op == "=":
            cond = value == F.lit(bound)
        else:
            raise ValueError(op)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def classify_contains(text: Column, rules: list[tuple[str, str]], default: str = NULL_TEXT) -> Column:
    """First rule whose token the text contains (case-sensitive) gives the label."""
    expr = None
    for token, label in rules:
        cond = text.contains(token)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def map_values(value: Column, mapping: dict[str, str], default: str | None = NULL_TEXT) -> Column:
    """Exact-value lookup; unmatched values and NULL take ``default``."""
    expr = None
    for key, label in mapping.items():
        cond = value == F.lit(key)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default))


def text_flag(text: Column) -> Column:
    """TRUE only when the lower-cased, untrimmed text is ``true``; NULL, ``1`` and ``t`` are FALSE."""
    return F.lower(text).eqNullSafe(F.lit("true"))


def int_flag(value: Column) -> Column:
    """Non-zero is TRUE, zero FALSE, NULL stays NULL."""
    return value != F.lit(0)


def credit_score_segment(score: Column) -> Column:
    """<580 Poor, <670 Fair, <740 Good, <800 Very Good, else (NULL too) Exceptional."""
    return band(
        score,
        [("<", 580, "Poor"), ("<", 670, "Fair"), ("<", 740, "Good"), ("<", 800, "Very Good")],
        "Exceptional",
    )


def salary_segment(salary: Column) -> Column:
    """<5M Low, <15M Lower Middle, <30M Middle, <50M Upper Middle, else (NULL too) High."""
    return band(
        salary,
        [("<", 5_000_000, "Low"), ("<", 15_000_000, "Lower Middle"), ("<", 30_000_000, "Middle"),
         ("<", 50_000_000, "Upper Middle")],
        "High",
    )


def age_group(age: Column) -> Column:
    """<30 Young, 30-45 Middle, 46-60 Senior, else (NULL too) Elder."""
    return band(age, [("<", 30, "Young"), ("<=", 45, "Middle"), ("<=", 60, "Senior")], "Elder")


def balance_segment(balance: Column) -> Column:
    """=0 Zero, <50,000 Low (negatives too), <100,000 Medium, <150,000 High, else Very High."""
    return band(
        balance,
        [("=", 0, "Zero"), ("<", 50_000, "Low"), ("<", 100_000, "Medium"), ("<", 150_000, "High")],
        "Very High",
    )


def fraud_level(score: Column) -> Column:
    """Level of an UNROUNDED fraud score: >=0.90 HIGH, >=0.75 MEDIUM, else (NULL too) LOW."""
    return (
        F.when(score >= F.lit(Decimal("0.90")), "HIGH")
        .when(score >= F.lit(Decimal("0.75")), "MEDIUM")
        .otherwise("LOW")
    )


# Product-name tokens and the account type each marks, in the order they are tried.
ACCOUNT_TYPE_RULES = [("Tabungan", "TABUNGAN"), ("Deposito", "DEPOSITO"), ("Giro", "GIRO")]

# Branch-code tokens and the branch type each marks, in the order they are tried.
BRANCH_TYPE_RULES = [("KCU", "KCU"), ("KK", "KK"), ("KCP", "KCP")]

# Channel name -> channel code. The call-centre entry expects the name with ",DIGITAL"
# appended, so the delivered name 'Call Center / IVR' matches nothing and gets 'NULL'.
CHANNEL_CODES = {
    "ATM": "ATM",
    "Mobile Banking": "MB",
    "Internet Banking": "IB",
    "Teller": "TELLER",
    "EDC / Mesin Kasir": "EDC",
    "Call Center / IVR,DIGITAL": "CS",
}

# Staged channel code -> channel category.
CHANNEL_CATEGORIES = {
    "ATM": "PHYSICAL", "TELLER": "PHYSICAL", "EDC": "PHYSICAL",
    "MB": "DIGITAL", "IB": "DIGITAL", "CS": "DIGITAL",
}


def account_type(product_name: Column) -> Column:
    """TABUNGAN, DEPOSITO or GIRO by the product name's token, else the text 'NULL'."""
    return classify_contains(product_name, ACCOUNT_TYPE_RULES)


def branch_type(branch_code: Column) -> Column:
    """KCU, KK or KCP by the branch code's token, else the text 'NULL'."""
    return classify_contains(branch_code, BRANCH_TYPE_RULES)


def channel_code(channel_name: Column) -> Column:
    """Channel code from the exact channel name, else the text 'NULL'."""
    return map_values(channel_name, CHANNEL_CODES)


def channel_category(staged_code: Column) -> Column:
    """Category from the STAGED code; unknown codes give a real NULL."""
    return map_values(staged_code, CHANNEL_CATEGORIES, default=None)


def is_digital(staged_category: Column) -> Column:
    """TRUE exactly when the STAGED category is ``DIGITAL``."""
    return staged_category.eqNullSafe(F.lit("DIGITAL"))
