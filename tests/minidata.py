"""Hand-sized input tables built in the tests.  All names, prices and ids are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

ORDERS_SCHEMA = ("order_id bigint, customer_id bigint, order_status int, order_date date, "
                 "required_date date, shipped_date date, store_id bigint, staff_id bigint, "
                 "updated_at timestamp")
ITEMS_SCHEMA = ("order_id bigint, item_id int, product_id bigint, quantity int, "
                "list_price decimal(10,2), discount decimal(5,2)")
CUSTOMERS_SCHEMA = ("customer_id bigint, first_name string, last_name string, phone string, "
                    "email string, street string, city string, state string, zip_code string")
STORES_SCHEMA = ("store_id bigint, store_name string, phone string, email string, street string, "
                 "city string, state string, zip_code string")
PRODUCTS_SCHEMA = ("product_id bigint, product_name string, brand_id bigint, category_id bigint, "
                   "model_year int, list_price decimal(10,2)")

T0 = dt.datetime(2019, 1, 1, 12, 0, 0)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def mini_store_rows() -> dict[str, list]:
    """A store chain of two stores, nine customers and seventeen orders."""
    brands = [(1, "Alder"), (2, "Birch")]
    categories = [(1, "Road"), (2, "Mountain"), (3, "Kids")]
    products = [(1, "Road 100", 1, 1, 2017, Decimal("1000.00")),
                (2, "Trail 200", 2, 2, 2018, Decimal("500.00")),
                (3, "Mini 12", 1, 3, 2018, Decimal("100.00")),
                (4, "Orphan", 99, 1, 2018, Decimal("50.00"))]
    stores = [(1, "North", "555-0001", "n@example.com", "1 Main St", "Albany", "NY", "12201"),
              (2, "South", "555-0002", "s@example.com", "2 Main St", "Austin", "TX", "73301")]
    phones = {2: "555-0102", 5: "555-0105", 8: "555-0108"}
    cities = {1: "Albany", 2: "Albany", 3: "Albany", 4: "Austin", 5: "Albany", 6: "Austin",
              7: "Albany", 8: "Austin", 9: "Albany"}
    customers = [(i, f"F{i}", f"L{i}", phones.get(i), f"c{i}@example.com", f"{i} Elm St",
                  cities[i], "NY" if cities[i] == "Albany" else "TX", "00123")
                 for i in range(1, 10)]
    order_rows = [(1, 1, "2017-01-15", 1), (2, 2, "2017-02-10", 1), (3, 2, "2017-06-30", 2),
                  (4, 3, "2017-03-05", 1), (5, 3, "2017-10-01", 1), (6, 4, "2017-04-20", 2),
                  (7, 4, "2017-12-31", 2), (8, 5, "2018-02-14", 1), (9, 6, "2018-03-31", 2),
                  (10, 7, "2017-08-08", 1), (11, 7, "2018-04-01", 1), (12, 8, "2018-01-10", 2),
                  (13, 8, "2018-04-01", 2), (14, 8, "2018-04-01", 1), (15, None, "2018-05-05", 1),
                  (16, 1, "2018-06-06", 99), (17, 9, "2018-07-07", 1)]
    orders = [(o, c, 4, d(day), d(day), d(day), s, 1, T0) for o, c, day, s in order_rows]
    line_rows = [(1, 3, 1, "100.00", "0"), (1, 4, 1, "50.00", "0"), (2, 2, 1, "500.00", "10"),
                 (3, 3, 1, "100.00", "0"), (4, 1, 1, "1000.00", "0"), (5, 2, 1, "500.00", "0"),
                 (6, 1, 1, "1000.00", "0"), (7, 1, 1, "900.00", "0"), (8, 3, 2, "100.00", "0.20"),
                 (9, 1, 1, "1000.00", "5"), (10, 3, 1, "100.00", "0"), (11, 3, 1, "100.00", "0"),
                 (11, 3, 1, "100.00", "0"), (12, 1, 2, "1000.00", "0"), (12, 2, 1, "500.00", "0"),
                 (13, 2, 1, "500.00", "20"), (14, 3, 1, "100.00", "0"), (15, 1, 1, "1000.00", "0"),
                 (16, 1, 1, "1000.00", "0")]
    items, seen = [], {}
    for o, p, q, price, disc in line_rows:
        seen[o] = seen.get(o, 0) + 1
        items.append((o, seen[o], p, q, Decimal(price), Decimal(disc)))
    return {"sales_orders": orders, "sales_order_items": items, "sales_customers": customers,
            "sales_stores": stores, "production_products": products,
            "production_brands": brands, "production_categories": categories}


SCHEMAS = {"sales_orders": ORDERS_SCHEMA, "sales_order_items": ITEMS_SCHEMA,
           "sales_customers": CUSTOMERS_SCHEMA, "sales_stores": STORES_SCHEMA,
           "production_products": PRODUCTS_SCHEMA,
           "production_brands": "brand_id bigint, brand_name string",
           "production_categories": "category_id bigint, category_name string"}


def write_tables(spark: SparkSession, rows: dict[str, list], folder: str) -> str:
    """Write the tables as ``<folder>/<name>.parquet``."""
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
