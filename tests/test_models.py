"""Models checked against brute-force versions on the landed sf0.001 tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tillroll.operators import customer_models
from tillroll.sources.tables import read_landed_warehouse


def test_repeat_features_match_per_customer_scan(spark, sf0001):
    wh = read_landed_warehouse(spark, sf0001)
    got = customer_models._repeat_features(wh).toPandas().set_index("invoice_no")
    orders = customer_models._customer_orders(wh).toPandas().sort_values(["customer_id", "invoice_date", "invoice_no"])
    for _, g in orders.groupby("customer_id"):
        times = list(g["invoice_date"])
        for i, inv in enumerate(g["invoice_no"]):
            row = got.loc[inv]
            assert row["prior_orders"] == i
            gap = (times[i] - times[i - 1]).total_seconds() / 86400 if i else 365.0
            assert abs(row["days_since_prior"] - gap) < 1e-9
            later = i + 1 < len(times) and (times[i + 1] - times[i]).total_seconds() / 86400 <= 90
            assert row["label"] == (1.0 if later else 0.0)


def test_rfm_scores_and_segments(spark, sf0001):
    wh = read_landed_warehouse(spark, sf0001)
    seg = customer_models.customer_rfm_segments(wh)
    rows = seg.collect()
    known = wh.orders.where("customer_id IS NOT NULL AND invoice_no IS NOT NULL AND invoice_date IS NOT NULL").select("customer_id").distinct().count()
    assert len(rows) == known
    assert all(1 <= r[c] <= 5 for r in rows for c in ("r_score", "f_score", "m_score"))
    assert all(r["segment"] for r in rows)


def test_recommendations_are_ranked(spark, sf0001):
    wh = read_landed_warehouse(spark, sf0001)
    recs = customer_models.product_recommendations(wh.orders, wh.order_items).toPandas()
    for _, g in recs.groupby("customer_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1)) and len(g) <= 5
        assert list(g["score"]) == sorted(g["score"], reverse=True)


def test_dense_ids_for_customer_numbers_beyond_int_range(spark):
    big = spark.createDataFrame([(2**40 + i,) for i in (5, 1, 3)], "customer_id bigint")
    ids = {r["customer_id"]: r["user"] for r in customer_models._dense_ids(big, "customer_id", "user").collect()}
    assert ids == {2**40 + 1: 0, 2**40 + 3: 1, 2**40 + 5: 2}
