"""Property tests: idempotent upserts, partition-independent results, reports that total to the fact."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kasira import jobs
from kasira.operators.dedupe import keep_last
from kasira.operators.merge import upsert
from kasira.operators.ordered import running_aggregate
from tests.helpers import assert_same_rows

ROWS = st.lists(
    st.tuples(st.integers(0, 5), st.integers(-100, 100) | st.none(), st.integers(0, 30)),
    min_size=1, max_size=40,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_keep_last_and_running_sum_do_not_depend_on_partitioning(spark, rows, parts):
    data = [(k, v, t, i) for i, (k, v, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, v int, t int, _src_row long").withColumn("_src_file", F.lit(0))
    one = keep_last(df.coalesce(1), ["k"]).collect()
    many = keep_last(df.repartition(parts), ["k"]).collect()
    assert_same_rows(one, many)
    last = {}
    for k, v, t, i in data:
        last[k] = (k, v, t, i)
    assert {r.k: r.v for r in one} == {k: v for k, (_, v, _, _) in last.items()}

    run = running_aggregate(df.repartition(parts), "v", ["t", "_src_row"], "s", [F.floor(F.col("t") / 4)],
                            partition_by=["k"]).collect()
    for r in run:
        prior = [v for k, v, t, i in data if k == r.k and (t, i) <= (r.t, r._src_row) and v is not None]
        assert r.s == (sum(prior) if prior else None)


@SETTINGS
@given(target=st.dictionaries(st.integers(0, 9), st.integers(0, 5), max_size=8),
       updates=st.dictionaries(st.integers(0, 9), st.integers(6, 9), max_size=8))
def test_upsert_is_idempotent(spark, target, updates):
    schema = "k int, v int"
    t = spark.createDataFrame(list(target.items()), schema)
    u = spark.createDataFrame(list(updates.items()), schema)
    once = upsert(t, u, ["k"])
    twice = upsert(once, u, ["k"])
    assert_same_rows(once.collect(), twice.collect())
    assert {r.k: r.v for r in once.collect()} == {**target, **updates}


def test_reports_total_to_the_fact(spark, sf001):
    fact = jobs.star(spark, sf001).fact
    total = fact.agg(F.count(F.lit(1)), F.sum("amount")).first()
    branches = jobs.branch_performance(spark, sf001).agg(F.sum("transaction_volume"), F.sum("total_transaction_value")).first()
    regions = jobs.region_performance(spark, sf001).agg(F.sum("transaction_volume"), F.sum("total_value")).first()
    assert tuple(branches) == tuple(regions)
    known = fact.join(jobs.star(spark, sf001).branches.select("branch_id"), "branch_id").agg(
        F.count(F.lit(1)), F.sum("amount")).first()
    assert tuple(known) == tuple(branches)
    daily = jobs.daily_transactions(spark, sf001).agg(F.sum("transaction_volume"), F.sum("total_transaction_value")).first()
    monthly = jobs.monthly_growth(spark, sf001).agg(F.sum("transaction_volume"), F.sum("total_value")).first()
    weekly = jobs.weekly_transactions(spark, sf001).agg(F.sum("transaction_volume"), F.sum("total_transaction_value")).first()
    assert tuple(daily) == tuple(monthly) == tuple(weekly)
    assert daily[0] <= total[0] and Decimal(daily[1]) <= Decimal(total[1])
    segments = jobs.segment_distribution(spark, sf001).agg(F.sum("total_customer")).first()[0]
    assert segments == jobs.star(spark, sf001).customers.count()
