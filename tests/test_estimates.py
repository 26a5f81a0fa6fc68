"""The sketch-based estimates against exact answers computed by brute force
on the same models: distinct customers within 5% (exact below 100), quantile
ranks within 1% of n, and heavy hitters complete, sound and within
0.05% of n."""

from __future__ import annotations

import math

import pytest

from conftest import data_dir
from tiffin.plans import jobs

FOLDERS = ["sf0.001", "odd"]


def _fact_rows(spark, root):
    m = jobs.models(spark, root)
    fact = m.fct_orders.join(m.dim_restaurant, "restaurant_id").select("restaurant_name", "customer_id", "amount")
    return fact.toPandas()


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_stated_error(spark, folder):
    root = data_dir(folder)
    rows = _fact_rows(spark, root)
    got = {r.restaurant_name: r for r in jobs.approx_distinct_customers_by_restaurant(spark, root).collect()}
    exact = rows.groupby("restaurant_name", dropna=False).agg(n=("amount", "size"), d=("customer_id", "nunique"))
    assert set(got) == set(exact.index)
    for name, e in exact.iterrows():
        g = got[name]
        assert g.order_count == e.n
        if e.d < 100:
            assert g.approx_customers == e.d
        else:
            assert abs(g.approx_customers - e.d) <= 0.05 * e.d


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantile_ranks_within_stated_error(spark, folder):
    root = data_dir(folder)
    rows = _fact_rows(spark, root)
    got = {r.restaurant_name: r for r in jobs.approx_amount_quantiles(spark, root).collect()}
    for name, grp in rows.groupby("restaurant_name", dropna=False):
        amounts = sorted(a for a in grp.amount if a is not None and not (isinstance(a, float) and math.isnan(a)))
        g = got[name]
        assert g.order_count == len(grp)
        if not amounts:
            continue
        n = len(amounts)
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert v in amounts
            lo = sum(a < v for a in amounts) + 1
            hi = sum(a <= v for a in amounts)
            target = math.ceil(q * n)
            dist = 0 if lo <= target <= hi else min(abs(target - lo), abs(target - hi))
            assert dist <= tol, (name, q, v, target, lo, hi)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_complete_and_sound(spark, folder):
    root = data_dir(folder)
    fb = jobs.models(spark, root).stg_orders.select("feedback").toPandas().feedback
    n = len(fb)
    true = fb.value_counts(dropna=False).to_dict()
    got = {r.feedback: r.est_count for r in jobs.approx_feedback_heavy_hitters(spark, root).collect()}
    for text, c in true.items():
        if c >= 0.001 * n:
            assert text in got, text
    for text, est in got.items():
        assert true.get(text, 0) >= 0.0005 * n, text
        assert abs(est - true[text]) <= 0.0005 * n
