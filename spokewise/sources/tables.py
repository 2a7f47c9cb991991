"""The staged operational tables, read from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokewise.session import join_path

#: Staged tables of the store chain's operational database.
STAGED_TABLES = ("sales_orders", "sales_order_items", "sales_customers",
                 "sales_stores", "sales_staffs", "production_products", "production_brands",
                 "production_categories")

SOURCE_CATALOG = "source_catalog"


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One staged table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Staging:
    """Lazy handles on the staged tables of one folder.

    Every attribute is a fresh DataFrame over Parquet, so column pruning and
    filter pushdown reach the scan of each query that uses it.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def orders(self) -> DataFrame:
        return self.table("sales_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("sales_order_items")

    @property
    def customers(self) -> DataFrame:
        return self.table("sales_customers")

    @property
    def stores(self) -> DataFrame:
        return self.table("sales_stores")

    @property
    def products(self) -> DataFrame:
        return self.table("production_products")

    @property
    def brands(self) -> DataFrame:
        return self.table("production_brands")

    @property
    def categories(self) -> DataFrame:
        return self.table("production_categories")

    @property
    def catalog(self) -> DataFrame:
        return self.table(SOURCE_CATALOG)
