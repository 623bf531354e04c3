"""The wide table keeps every transaction and takes attributes from the latest rows."""

from __future__ import annotations

from kasira import jobs
from kasira.plans.loads import Star
from kasira.sources.extracts import FILE_ORDER, Extracts


def test_wide_table_equals_lookups(spark, data_dir):
    root = str(data_dir / "sf0.001")
    x = Extracts(spark, root)
    star = Star(x)
    flags = {r.transaction_id: r for r in x("fraud_flags").orderBy(*FILE_ORDER).collect()}
    tables = {"customer_id": star.customers, "account_id": star.accounts, "branch_id": star.branches,
              "channel_id": star.channels}
    known = {key: {r[key]: r.asDict() for r in table.collect()} for key, table in tables.items()}
    wanted = {"customer_id": ("segment", "credit_score_segment"), "account_id": ("product_name", "account_type"),
              "branch_id": ("branch_name", "region"), "channel_id": ("channel_name", "is_digital")}
    fact = {r.transaction_id: r for r in star.fact.collect()}
    got = jobs.transaction_wide_table(spark, root).collect()
    assert len(got) == len(fact)
    for row in got:
        txn = fact[row.transaction_id]
        for key, columns in wanted.items():
            source = known[key].get(txn[key], {})
            assert [row[c] for c in columns] == [source.get(c) for c in columns]
        flag = flags.get(row.transaction_id)
        fraud = flag is not None and (flag.is_fraud or "").lower() == "true"
        assert (row.is_fraud, row.fraud_type) == (fraud, flag.fraud_type if fraud else None)
        assert (row.amount, row.status, row.transaction_at) == (txn.amount, txn.status, txn.transaction_at)
