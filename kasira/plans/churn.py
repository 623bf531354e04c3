"""Churn-rate breakdowns over the cleaned churn table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rates(churn: DataFrame, *keys: str, extra=()) -> DataFrame:
    per = churn.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("exited")).alias("exited"),
        *extra,
    )
    return per.withColumn("churn_rate", F.col("exited") / F.col("customers"))


def churn_rate_by_age_products(churn: DataFrame) -> DataFrame:
    """Customers, exits and churn rate per age band and number of products."""
    return _rates(churn, "age_group", "num_of_products")


def churn_by_geography_gender(churn: DataFrame) -> DataFrame:
    """Groups exactly as delivered: case differences make separate groups."""
    return _rates(churn, "geography", "gender")


def churn_by_credit_activity(churn: DataFrame) -> DataFrame:
    """Churn rate and mean balance per credit-score band and active-member flag."""
    out = _rates(churn, "credit_score_segment", "is_active_member",
                 extra=[F.sum("balance").alias("_bal"), F.count("balance").alias("_nbal")])
    mean = F.when(F.col("_nbal") > 0, F.col("_bal").cast("double") / F.col("_nbal"))
    return out.select("credit_score_segment", "is_active_member", "customers", "exited", "churn_rate",
                      mean.alias("mean_balance"))
