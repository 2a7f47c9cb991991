"""Reporting, customer-history and data-quality jobs over the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import quality, reports, restatements, rfm
from spokewise.operators.current import latest_orders
from spokewise.operators.forecast import demand_forecast
from spokewise.operators.star import (fact_tasks, fact_with_brand, fact_with_store_state,
                                      product_dim, sales_fact_from)
from spokewise.session import work_dir, join_path
from spokewise.sources.tables import Staging


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return sales_fact_from(Staging(spark, folder))


def sales_rollup_by_year_state_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue cube by year, store state and category with all subtotals."""
    s = Staging(spark, folder)
    return reports.sales_rollup(fact_with_store_state(_fact(spark, folder), s.stores))


def sales_by_quarter_store(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly lines, orders, customers, units and revenue per store."""
    return reports.sales_by_quarter_store(_fact(spark, folder), Staging(spark, folder).stores)


def sales_by_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly orders, customers and revenue per salesperson."""
    s = Staging(spark, folder)
    return reports.sales_by_staff(sales_fact_from(s, header_columns=["staff_id"]), s.table("sales_staffs"))


def sales_by_month_category(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, units and orders per category."""
    return reports.sales_by_month_category(_fact(spark, folder))


def sales_by_brand_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue per brand and its share of the year's revenue."""
    s = Staging(spark, folder)
    return reports.sales_by_brand_year(
        fact_with_brand(_fact(spark, folder), s.products, s.brands, s.categories))


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-revenue products of each category."""
    s = Staging(spark, folder)
    return reports.top_products_by_category(
        _fact(spark, folder), product_dim(s.products, s.brands, s.categories))


def discount_impact_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Gross value, net revenue and discount given per category."""
    return reports.discount_impact_by_category(_fact(spark, folder))


def store_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct customers per store and quarter."""
    return reports.store_customer_reach(_fact(spark, folder))


def approx_distinct_customers_by_store_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per store and quarter (HyperLogLog++)."""
    return reports.approx_store_customer_reach(_fact(spark, folder))


def approx_monetary_quartile_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartile cut points of customer spend."""
    metrics = rfm.rfm_metrics(rfm.customer_days(_fact(spark, folder)))
    return reports.approx_quantile_bounds(metrics, "monetary")


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products on at least one percent of fact lines, with line counts."""
    return reports.frequent_products(_fact(spark, folder), 0.01)


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime purchase summary of every customer."""
    s = Staging(spark, folder)
    return reports.customer_purchase_summary(s.customers, _fact(spark, folder), fact_tasks(s))


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and longest gap between purchase days of repeat customers."""
    return reports.purchase_gaps(_fact(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly retention of first-purchase-quarter cohorts."""
    return reports.cohort_retention(_fact(spark, folder), fact_tasks(Staging(spark, folder)))


def rfm_quarterly_history(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores and segments as of every quarter end."""
    return rfm.quarterly_history(_fact(spark, folder))


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Customers moving between segments from quarter end to quarter end."""
    history = rfm.quarterly_history(_fact(spark, folder)).checkpoint()
    return rfm.segment_migration(history)


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines, current lines, fact lines and revenue against spend."""
    fact = _fact(spark, folder)
    metrics = rfm.rfm_metrics(rfm.customer_days(fact))
    return quality.reconcile(Staging(spark, folder).items, fact, metrics)


def dropped_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines left out of the fact, by first excluding reason."""
    s = Staging(spark, folder)
    return quality.dropped_lines(s.orders, s.items, s.customers, s.stores,
                                 s.products, s.brands, s.categories)


def customer_duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Emails registered under two or more customer ids."""
    return quality.duplicate_emails(Staging(spark, folder).customers)


def quarantine_order_lines(spark: SparkSession, folder: str,
                           out_dir: str | None = None) -> DataFrame:
    """Validate staged lines: write clean lines and quarantined lines with
    their reason to ``out_dir`` (a fresh work folder by default) and return
    the stored quarantine table."""
    s = Staging(spark, folder)
    clean, bad = quality.validate_lines(s.items, s.orders, s.products)
    out_dir = out_dir or work_dir(spark, "quarantine")
    clean.write.mode("overwrite").parquet(join_path(out_dir, "clean_order_lines"))
    bad.write.mode("overwrite").parquet(join_path(out_dir, "quarantined_order_lines"))
    return spark.read.parquet(join_path(out_dir, "quarantined_order_lines"))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per store and year by lines and distinct categories."""
    return reports.basket_size_distribution(_fact(spark, folder))


def late_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Order versions changed 30 or more days after the order date."""
    return reports.late_order_versions(Staging(spark, folder).orders)


def order_fulfilment_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Completed, rejected, open and late orders per quarter and store."""
    columns = ["order_date", "order_status", "store_id", "required_date", "shipped_date"]
    return reports.order_fulfilment_by_store(latest_orders(Staging(spark, folder).orders, columns))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of each sales quarter's orders and revenue from one quarterly
    refresh to the next, as late and corrected orders arrived."""
    return restatements.revenue_restatements(Staging(spark, folder))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units per category and month of the latest and the next quarter."""
    return demand_forecast(_fact(spark, folder))
