"""Star-schema jobs: dimensions, the sales fact and current order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import star
from spokewise.operators.current import latest_orders
from spokewise.sources.tables import Staging


def time_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension of the dates on which orders were placed."""
    return star.time_dim(Staging(spark, folder).orders)


def order_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """yyyyMMdd integer key of every calendar-dimension date."""
    return star.order_date_keys(Staging(spark, folder).orders)


def customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension, one row per customer."""
    return star.customer_dim(Staging(spark, folder).customers)


def product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Products with known brand and category, with their names."""
    s = Staging(spark, folder)
    return star.product_dim(s.products, s.brands, s.categories)


def store_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Store dimension, one row per store."""
    return star.store_dim(Staging(spark, folder).stores)


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact; discount read as a percentage."""
    return star.sales_fact_from(Staging(spark, folder))


def sales_fact_fraction_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact with discount read as a fraction of the price."""
    return star.sales_fact_from(Staging(spark, folder), discount_unit="fraction")


def orders_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of each order header with its number of versions."""
    orders = Staging(spark, folder).orders
    cols = [c for c in orders.columns if c != "order_id"]
    return latest_orders(orders, cols, with_versions=True)
