"""The sales star schema: four dimensions and the sales fact.

Dimensions use natural keys and keep no history.  The fact keeps one row
per valid current order line; lines whose order, customer, date, store,
product, brand or category is missing or unknown are dropped silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import calendar_parts, date_key
from spokewise.functions.money import sales_amount
from spokewise.operators.current import (by_order, current_customers, current_lines,
                                         latest_orders, order_tasks)
from spokewise.operators.joins import checked_broadcast, join_small

CUSTOMER_DIM_COLUMNS = ("customer_id", "first_name", "last_name", "phone",
                        "email", "city", "state")
STORE_DIM_COLUMNS = ("store_id", "store_name", "city", "state")
PRODUCT_DIM_COLUMNS = ("product_id", "product_name", "brand_name",
                       "category_name", "model_year", "list_price")
#: Most customer ids broadcast for the customer check (8 bytes each).
CUSTOMER_BROADCAST_MAX = 5_000_000
#: Most order ids broadcast to pick their lines (8 bytes each).
ORDER_BROADCAST_MAX = 5_000_000

SALES_FACT_COLUMNS = ("order_id", "item_id", "order_date", "customer_id",
                      "product_id", "store_id", "category_name", "quantity",
                      "list_price", "discount", "sales_amount")


def time_dim(orders: DataFrame) -> DataFrame:
    """Calendar of the observed order dates, all versions and rows included.

    Gaps are not filled.  A NULL date gives exactly one all-NULL row.
    """
    return (orders.select("order_date").distinct()
            .select("order_date", *calendar_parts("order_date")))


def order_date_keys(orders: DataFrame) -> DataFrame:
    """Integer key yyyyMMdd for every date of the calendar dimension."""
    return (orders.select("order_date").distinct()
            .select("order_date", date_key("order_date").alias("date_key")))


def customer_dim(customers: DataFrame) -> DataFrame:
    """One row per customer, columns copied unchanged."""
    return current_customers(customers.select(*CUSTOMER_DIM_COLUMNS))


def store_dim(stores: DataFrame) -> DataFrame:
    """One row per store with its name and place."""
    return stores.select(*STORE_DIM_COLUMNS).dropDuplicates(["store_id"])


def product_dim(products: DataFrame, brands: DataFrame,
                categories: DataFrame) -> DataFrame:
    """Products whose brand and category are known, with their names.

    All three are catalog tables; Spark's planner and AQE pick the join
    strategy from their sizes.  Where the result meets order lines it is
    broadcast only after an explicit size check (see :func:`sales_fact`).
    """
    p = products.select("product_id", "product_name", "brand_id",
                        "category_id", "model_year", "list_price")
    b = brands.select("brand_id", "brand_name").dropDuplicates(["brand_id"])
    c = (categories.select("category_id", "category_name")
         .dropDuplicates(["category_id"]))
    return (p.join(b, "brand_id").join(c, "category_id")
            .select(*PRODUCT_DIM_COLUMNS))


def valid_orders(orders: DataFrame, customers: DataFrame,
                 stores: DataFrame, more: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Current order headers with a date, a known customer and a known store.

    The customer check is a left-semi join on customer_id over the narrow
    header rows, not the lines.  The distinct customer ids are broadcast
    when a count proves them few enough; beyond that bound the join
    shuffles both sides and AQE's skew handling splits the partitions of
    very large accounts.  Stores are broadcast after a size check.

    ``tasks`` deals the headers out by order into so many tasks before their
    versions are compared.  A join to lines dealt out alike then needs no
    further shuffle, and no task holds more than its share of the orders.
    """
    columns = ["order_date", "customer_id", "store_id", *more]
    if tasks is not None:
        orders = by_order(orders.select(*dict.fromkeys(["order_id", "updated_at", *columns])), tasks)
    cur = (latest_orders(orders, columns)
           .where(F.col("order_date").isNotNull()
                  & F.col("customer_id").isNotNull()))
    known_stores = stores.select("store_id").distinct()
    cur = cur.join(checked_broadcast(known_stores, bound=stores), "store_id", "left_semi")
    known_customers = customers.select("customer_id").distinct()
    # Distinct ids are never more than customer rows: count the plain scan.
    return cur.join(checked_broadcast(known_customers, CUSTOMER_BROADCAST_MAX,
                                      bound=customers.select("customer_id")),
                    "customer_id", "left_semi")


def sales_fact(orders: DataFrame, items: DataFrame, customers: DataFrame,
               stores: DataFrame, products: DataFrame, brands: DataFrame,
               categories: DataFrame, discount_unit: str = "percent",
               product_lookup: DataFrame | None = None,
               header_columns: Sequence[str] = (), line_count: int | None = None) -> DataFrame:
    """One row per valid current order line with its net amount.

    Plan: the lines are hashed by order_id once, which serves both the removal
    of copies and the join to the headers; the product lookup (id → category) is broadcast after a size check, so the
    largest table meets the catalog without a shuffle; headers are reduced
    to their latest version and checked against customers and stores as
    narrow rows before they meet the lines in a join on order_id.  Each task
    keeps its share of the headers in a hash table and passes its lines by it,
    so lines are never sorted.  ``header_columns`` adds further columns of the
    order; ``line_count`` tells roughly how many lines there are, where counting
    them would be dear.
    """
    dims = product_lookup if product_lookup is not None else product_dim(
        products, brands, categories)
    lookup = dims.select("product_id", "category_name")
    tasks = order_tasks(items.select("order_id").count() if line_count is None else line_count)
    lines = current_lines(by_order(items.select("order_id", "item_id", "product_id",
                                                "quantity", "list_price", "discount"), tasks))
    # Each product matches at most one brand and one category, so the
    # lookup has no more rows than the catalog scan.
    lines = join_small(lines, lookup, "product_id",
                       bound=products.select("product_id") if product_lookup is None else None)
    headers = valid_orders(orders, customers, stores, header_columns, tasks)
    fact = lines.join(headers.hint("shuffle_hash"), "order_id")
    return fact.select(
        "order_id", "item_id", "order_date", "customer_id", "product_id",
        "store_id", "category_name", "quantity", "list_price", "discount",
        sales_amount(discount_unit=discount_unit).alias("sales_amount"),
        *header_columns)


def sales_fact_from(staging, discount_unit: str = "percent",
                    header_columns: Sequence[str] = ()) -> DataFrame:
    """``sales_fact`` over a :class:`~spokewise.sources.tables.Staging`."""
    return sales_fact(staging.orders, staging.items, staging.customers,
                      staging.stores, staging.products, staging.brands,
                      staging.categories, discount_unit=discount_unit,
                      header_columns=header_columns)


def fact_tasks(staging) -> int | None:
    """Tasks among which the orders of the fact over ``staging`` are dealt out."""
    return order_tasks(staging.items.count())


def fact_with_store_state(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Fact lines with the state of their store (stores are broadcast)."""
    return join_small(fact, store_dim(stores).select("store_id", "state"),
                      "store_id")


def fact_with_brand(fact: DataFrame, products: DataFrame, brands: DataFrame,
                    categories: DataFrame) -> DataFrame:
    """Fact lines with the brand name of their product."""
    lookup = product_dim(products, brands, categories).select(
        "product_id", "brand_name")
    return join_small(fact, lookup, "product_id")
