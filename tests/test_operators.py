"""Operators against brute-force versions on small hand-built rows, hot groups and odd rows included."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from kasira.operators.dedupe import keep_first, keep_last
from kasira.operators.graph import connected_components
from kasira.operators.merge import upsert
from kasira.operators.ordered import rank_values, running_aggregate, sequence_numbers
from kasira.operators.windows import forward_window_totals
from tests.helpers import assert_same_rows


def _positioned(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("_src_file", F.lit("part-0")).withColumnRenamed("pos", "_src_row")


def test_keep_first_and_last_follow_file_order(spark):
    rows = [("a", 1, 0), (None, 2, 1), ("a", 3, 2), (None, 4, 3), ("b", 5, 4), ("a", 6, 5)]
    df = _positioned(spark, rows, "k string, v int, pos long")
    first = {r.k: r.v for r in keep_first(df.where("k is not null"), ["k"]).collect()}
    last = {r.k: r.v for r in keep_last(df.where("k is not null"), ["k"]).collect()}
    assert first == {"a": 1, "b": 5}
    assert last == {"a": 6, "b": 5}


def _brute_running(pdf, group, order, value, func, inclusive):
    out = {}
    for _, g in pdf.groupby(group, dropna=False) if group else [(None, pdf)]:
        g = g.sort_values(order)
        acc = None
        for _, row in g.iterrows():
            if not inclusive:
                out[row["id"]] = acc
            v = row[value]
            if v is not None and not pd.isna(v):
                acc = v if acc is None else (acc + v if func == "sum" else max(acc, v))
            if inclusive:
                out[row["id"]] = acc
    return out


def test_running_aggregates_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        g = 1 if i % 3 else rnd.randint(2, 9)  # group 1 holds two thirds of the rows
        v = None if i % 17 == 0 else rnd.randint(-50, 50)
        rows.append((i, g, rnd.randint(0, 60), v))
    df = spark.createDataFrame(rows, "id long, g long, t long, v long")
    pdf = pd.DataFrame(rows, columns=["id", "g", "t", "v"]).astype(object)
    for func in ("sum", "max"):
        for inclusive in (True, False):
            got = running_aggregate(df, "v", ["t", "id"], "r", [F.floor(F.col("t") / 7)], func,
                                    partition_by=["g"], inclusive=inclusive)
            got = {r.id: r.r for r in got.collect()}
            want = _brute_running(pdf, ["g"], ["t", "id"], "v", func, inclusive)
            assert got == want, (func, inclusive)


def test_rank_and_sequence_numbers(spark):
    vals = [5, 3, 3, None, 9, 5, 5, 1]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v long")
    asc = {r.id: r.r for r in rank_values(df, "v", "r", buckets=3).collect()}
    desc = {r.id: r.r for r in rank_values(df, "v", "r", ascending=False, buckets=3).collect()}
    present = [(i, v) for i, v in enumerate(vals) if v is not None]
    for i, v in present:
        assert asc[i] == 1 + sum(1 for _, w in present if w < v) + 1  # the NULL sorts first
        assert desc[i] == 1 + sum(1 for _, w in present if w > v) + 1
    seq = sequence_numbers(spark.range(0, 50).withColumn("id", F.col("id") * 7 % 50), "id", "n", buckets=4)
    assert sorted((r.id, r.n) for r in seq.collect()) == [(i, i + 1) for i in range(50)]


def test_forward_windows_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1, 0, 55, 0)
    rows = []
    for i in range(300):
        acct = 1 if i % 2 else rnd.randint(2, 4)
        at = base + dt.timedelta(seconds=rnd.randint(0, 3 * 3600))
        rows.append((i, acct, at, Decimal(rnd.randint(1, 9))))
    rows.append((999, 1, rows[1][2], Decimal(5)))  # two rows at one time
    df = spark.createDataFrame(rows, "id long, a long, at timestamp_ntz, amt decimal(18,2)")
    got = forward_window_totals(df, ["a"], "at", "amt", 600, bucket_seconds=1800)
    got = {r.id: (r.txn_count, r.window_value) for r in got.collect()}
    for i, a, at, _ in rows:
        inside = [x for x in rows if x[1] == a and at <= x[2] < at + dt.timedelta(minutes=10)]
        assert got[i] == (len(inside), sum(x[3] for x in inside)), i


def test_window_totals_with_ties_and_missing_values(spark):
    at = dt.datetime(2025, 3, 1, 12)
    rows = [(0, at, None), (1, at, Decimal("2.50")), (2, at + dt.timedelta(minutes=5), Decimal("1.00")),
            (3, at + dt.timedelta(minutes=20), None)]
    df = spark.createDataFrame([(i, "a", t, v) for i, t, v in rows], "id int, a string, at timestamp, amt decimal(18,2)")
    got = forward_window_totals(df, ["a"], "at", "amt", 600)
    assert {r.id: (r.txn_count, r.window_value) for r in got.collect()} == {
        0: (3, Decimal("3.50")), 1: (3, Decimal("3.50")), 2: (1, Decimal("1.00")), 3: (1, None)}


def test_sequence_numbers_with_an_outlying_key(spark):
    keys = [*range(5, 505), 10**15]
    got = sequence_numbers(spark.createDataFrame([(k,) for k in keys], "k long"), "k", "n")
    assert {r.k: r.n for r in got.collect()} == {k: i for i, k in enumerate(keys, 1)}
    assert sequence_numbers(spark.createDataFrame([], "k long"), "k", "n").count() == 0


def test_connected_components_match_union_find(spark):
    edges = [("a", "d1"), ("b", "d1"), ("c", "d2"), ("d", "d2"), ("d", "i9"), ("e", "i9"),
             ("f", "d3"), ("g", "d4"), ("h", "d5"), ("h", "d6"), ("i", "d6"), ("AA", "d5")]
    comps = connected_components(spark.createDataFrame(edges, "node string, token string"))
    got = {r.node: (r.component, r.component_size) for r in comps.collect()}
    assert got["a"] == got["b"] == ("a", 2)
    assert got["c"] == got["d"] == got["e"] == ("c", 3)
    assert got["f"] == ("f", 1)
    assert got["h"] == got["i"] == got["AA"] == ("AA", 3)  # binary order: upper case first


def test_connected_components_on_a_long_chain(spark):
    # A chain of 301 nodes with the two smallest ids at opposite ends.
    order = [0, *range(2, 301), 1]
    edges = [(f"n{order[i + k]:04d}", f"t{i}") for i in range(300) for k in (0, 1)]
    comps = connected_components(spark.createDataFrame(edges, "node string, token string"))
    got = {(r.component, r.component_size) for r in comps.collect()}
    assert got == {("n0000", 301)}


def test_upsert_replaces_matching_keys_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    updates = spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int")
    once = upsert(target, updates, ["k"])
    twice = upsert(once, updates, ["k"])
    assert_same_rows(once.collect(), [("a", 1), ("b", 2), ("c", 2)])
    assert_same_rows(twice.collect(), once.collect())
