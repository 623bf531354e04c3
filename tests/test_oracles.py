"""Each job with expected-result SQL returns exactly what the SQL computes over the same extracts."""

from __future__ import annotations

import duckdb
import pytest

from kasira import jobs
from kasira.plans.oracles import oracle_queries
from tests.helpers import assert_same_rows

TABLES = ["bank_branches", "bank_channels", "bank_calendar", "bank_customers", "bank_accounts",
          "bank_txns", "fraud_flags", "churn_records", "trx_feed"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_expected_sql(spark, sf001, duck, name):
    sql = oracle_queries()[name]
    expected_df = duck.execute(sql)
    expected_cols = [d[0] for d in expected_df.description]
    expected = expected_df.fetchall()
    result = getattr(jobs, name)(spark, sf001)
    assert result.columns == expected_cols
    assert_same_rows(result.collect(), expected, name)
