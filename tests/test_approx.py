"""Estimating jobs stay within their stated error against exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from spokewise.plans import basket, reports


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_distinct_customers_estimate(spark, folder):
    keys = ["store_id", "year", "quarter"]
    est = reports.approx_distinct_customers_by_store_quarter(spark, folder)
    exact = reports.store_customer_reach(spark, folder)
    rows = est.join(exact, keys).collect()
    assert len(rows) == exact.count() == est.count()
    within5 = sum(abs(r["est_customers"] - r["customers"]) <= 0.05 * r["customers"] for r in rows)
    assert within5 >= 0.95 * len(rows)
    assert all(abs(r["est_customers"] - r["customers"]) <= max(0.10 * r["customers"], 2) for r in rows)


def test_quartile_bounds_rank_error(spark, folder):
    from spokewise.plans import rfm
    values = sorted(float(r["monetary"]) for r in rfm.rfm_metrics(spark, folder).collect()
                    if r["monetary"] is not None)
    m = len(values)
    for r in reports.approx_monetary_quartile_bounds(spark, folder).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks, "bound must be an input value"
        assert min(abs(k - r["quantile"] * m) for k in ranks) <= 0.01 * m + 1


def test_sampled_itemsets_error(spark, folder):
    from spokewise.operators import basket as mb
    sets = mb.frequent_itemsets(basket.category_baskets(spark, folder), 0.05)
    exact = {tuple(r["items"]): r["support"] for r in sets.collect()}
    got = {tuple(r["items"]): r["support"] for r in basket.sampled_category_itemsets(spark, folder).collect()}
    assert all(s >= 0.08 for s in (exact.get(k, 0.0) for k in got))
    assert all(k in got for k, s in exact.items() if s >= 0.12)
    assert all(abs(got[k] - exact.get(k, 0.0)) <= 0.02 for k in got)


def test_frequent_products_cover_threshold(spark, folder):
    from spokewise.plans import star
    fact = star.sales_fact(spark, folder)
    total = fact.count()
    counts = {r["product_id"]: r["n"] for r in fact.groupBy("product_id").agg(F.count("*").alias("n")).collect()}
    got = {r["product_id"]: r["est_lines"] for r in reports.approx_frequent_products(spark, folder).collect()}
    assert set(got) == {p for p, n in counts.items() if n >= 0.01 * total}
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)
