"""Models reach their held-out quality bars and never fit on the test split."""

from __future__ import annotations

from kasira.plans import fraud, models
from kasira.sources.extracts import Extracts
from kasira.plans.loads import Star


def test_fraud_and_churn_models_beat_their_bars(spark, sf001, scratch):
    s = Star(Extracts(spark, sf001))
    labels = fraud.latest_labels(s.x("fraud_flags"))
    scored = models.fraud_classifier(s.fact, s.accounts, s.customers, s.channels, labels, f"{scratch}/fraud")
    assert scored.test_auc >= 0.70
    rows = scored.scores.collect()
    assert len(rows) == s.fact.count()
    assert all(0.0 <= r.fraud_probability <= 1.0 for r in rows)
    assert all((r.split == "test") == (r.transaction_id % 5 == 0) for r in rows)

    churn = models.churn_classifier(s.churn, f"{scratch}/churn")
    assert churn.test_auc >= 0.72
    assert churn.scores.count() == s.churn.where("exited is not null").count()


def test_customer_segments_cover_every_customer(spark, sf001, scratch):
    s = Star(Extracts(spark, sf001))
    seg = models.customer_kmeans_segments(s.customers, s.accounts, s.fact, f"{scratch}/seg", k=4)
    rows = seg.select("customer_id", "segment_id").collect()
    assert len(rows) == s.customers.count()
    assert {r.segment_id for r in rows} <= set(range(4))
