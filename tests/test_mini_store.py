"""Star schema and RFM on a hand-sized store whose answers are worked out
by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokewise.plans import rfm, star
from tests.minidata import mini_store_rows, write_tables


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return write_tables(spark, mini_store_rows(), str(tmp_path_factory.mktemp("mini")))


def test_row_counts(spark, store):
    assert star.time_dim(spark, store).count() == 15
    assert star.customer_dim(spark, store).count() == 9
    assert star.product_dim(spark, store).count() == 3
    assert star.store_dim(spark, store).count() == 2
    assert star.sales_fact(spark, store).count() == 16
    assert rfm.rfm_factless(spark, store).count() == 13


def test_fact_total_and_anchor(spark, store):
    total = star.sales_fact(spark, store).agg(F.sum("sales_amount")).first()[0]
    assert total == Decimal("8499.600000")
    assert str(rfm.recency_anchor(spark, store).first()[0]) == "2018-04-01"


def test_percent_discount_and_line_price(spark, store):
    fact = {r["order_id"]: r for r in star.sales_fact(spark, store).collect()}
    assert fact[8]["sales_amount"] == Decimal("199.600000")   # 0.20 takes off 0.2 %
    assert fact[7]["sales_amount"] == Decimal("900.000000")   # the line's price, not the catalog's
    assert 15 not in fact and 16 not in fact                  # guest sale, unknown store


def test_fraction_discount(spark, store):
    fact = {r["order_id"]: r for r in star.sales_fact_fraction_discount(spark, store).collect()}
    assert fact[8]["sales_amount"] == Decimal("160.000000")
    assert fact[9]["sales_amount"] == Decimal("-4000.000000")


EXPECTED_RFM = [
    (1, 15, 1, "100.00", 1, 1, 1, "1-1-1", "Lost"),
    (2, 10, 2, "550.00", 1, 2, 2, "1-2-2", "Lost"),
    (3, 6, 2, "1500.00", 2, 3, 3, "2-3-3", "Could be lost"),
    (4, 4, 2, "1900.00", 2, 3, 4, "2-3-4", "Could be lost"),
    (5, 2, 1, "199.60", 3, 1, 1, "3-1-1", "New Customer"),
    (6, 1, 1, "950.00", 3, 2, 3, "3-2-3", "Normal"),
    (7, 0, 2, "300.00", 4, 4, 2, "4-4-2", "Loyal Customer"),
    (8, 0, 2, "3000.00", 4, 4, 4, "4-4-4", "Special Customer"),
]


def test_rfm_fact_golden(spark, store):
    got = sorted(tuple(r) for r in rfm.rfm_fact(spark, store).collect())
    want = [(c, rec, f, Decimal(m), r, fs, ms, code, seg)
            for c, rec, f, m, r, fs, ms, code, seg in EXPECTED_RFM]
    assert got == want


def test_three_customers_score_one_to_three(spark, tmp_path):
    rows = mini_store_rows()
    keep = {1, 2, 3}
    rows["sales_orders"] = [o for o in rows["sales_orders"] if o[1] in keep]
    folder = write_tables(spark, rows, str(tmp_path))
    scores = sorted(r["r_score"] for r in rfm.rfm_fact(spark, folder).collect())
    assert scores == [1, 2, 3]


def test_all_null_discounts_rank_lowest(spark, tmp_path):
    rows = mini_store_rows()
    rows["sales_order_items"] = [
        (o, i, p, q, price, None if o in (13, 14) else disc)
        for o, i, p, q, price, disc in rows["sales_order_items"]]
    rows["sales_order_items"] = [r for r in rows["sales_order_items"] if r[0] != 12]
    folder = write_tables(spark, rows, str(tmp_path))
    by_id = {r["customer_id"]: r for r in rfm.rfm_fact(spark, folder).collect()}
    assert by_id[8]["monetary"] is None
    assert by_id[8]["m_score"] == 1


def test_customer_listed_twice_doubles_nothing(spark, tmp_path):
    rows = mini_store_rows()
    rows["sales_customers"] = rows["sales_customers"] + rows["sales_customers"][:1]
    folder = write_tables(spark, rows, str(tmp_path))
    assert star.sales_fact(spark, folder).count() == 16
    assert star.customer_dim(spark, folder).count() == 9


def test_superseded_version_replaced(spark, tmp_path):
    import datetime as dt
    rows = mini_store_rows()
    first = rows["sales_orders"][0]
    newer = (first[0], 2, first[2], first[3], first[4], first[5], first[6], first[7],
             first[8] + dt.timedelta(days=3))
    rows["sales_orders"] = rows["sales_orders"] + [newer]
    folder = write_tables(spark, rows, str(tmp_path))
    fact = star.sales_fact(spark, folder).where("order_id = 1").collect()
    assert {r["customer_id"] for r in fact} == {2}
    latest = star.orders_latest_version(spark, folder).where("order_id = 1").first()
    assert latest["versions"] == 2 and latest["customer_id"] == 2
