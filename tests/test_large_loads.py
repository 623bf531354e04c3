"""Work that must not grow faster than the tables: one parse of a file, no partition for a busy key."""

from __future__ import annotations

from pyspark.sql import functions as F

from kasira.plans import models


def test_rows_of_a_busy_key_are_spread_for_the_fit(spark, scratch):
    rows = spark.range(2000).select("id", F.lit(1).alias("account"), (F.col("id") % 3 == 0).cast("double").alias("label"),
                                    F.lit("a").alias("kind"), (F.col("id") % 7).cast("double").alias("x"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")   # so few rows would be joined again
    try:
        scored = models._fit_and_score(rows.repartition(4, "account"), "id", "label", ["kind"], ["x"],
                                       f"{scratch}/model", "probability")
        sizes = [r["count"] for r in scored.scores.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 2000 and max(sizes) < 1000
