"""CSV round trips, source staging and the warehouse refresh."""

import os

import pytest

from spokewise.sources import catalog
from spokewise.sources.warehouse import Warehouse
from spokewise.plans import warehouse

TRICKY = [  # made-up customer rows with characters that break naive CSV
    (1, 'Ann "Quote"', " Outer ", "007", "a@example.com", "1 Elm St, Apt 2; rear", "Łódź", "ny", "00501"),
    (2, "Bo\nNewline", "Doubled  Space", None, "", "x" * 400, None, "TX", "07030"),
    (2, "Bo\nNewline", "Doubled  Space", None, "", "x" * 400, None, "TX", "07030"),
]
SCHEMA = ("customer_id bigint, first_name string, last_name string, phone string, email string, "
          "street string, city string, state string, zip_code string")


def test_staged_name_collision_refused(spark, tmp_path):
    rows = [("a", "b_c", "BASE TABLE"), ("a_b", "c", "BASE TABLE"), ("s", "t", "BASE TABLE"),
            ("s", "v", "VIEW"), ("s", "u", "base table")]
    spark.createDataFrame(rows, "table_schema string, table_name string, table_type string") \
        .write.parquet(str(tmp_path / "source_catalog.parquet"))
    spark.range(3).write.parquet(str(tmp_path / "s_t.parquet"))
    spark.range(5).write.parquet(str(tmp_path / "a_b_c.parquet"))
    src = catalog.FolderSource(spark, str(tmp_path))
    out = {r["source_table"]: r for r in catalog.stage_tables(src, str(tmp_path / "stg")).collect()}
    assert set(out) == {"a.b_c", "a_b.c", "s.t"}
    assert out["a.b_c"]["status"] == out["a_b.c"]["status"] == "collision"
    assert out["s.t"]["status"] == "staged" and out["s.t"]["row_count"] == 3
    assert not os.path.exists(tmp_path / "stg" / "a_b_c.parquet")


class RecordingSource:
    """Stands for a database: serves a made-up table and records how it is read."""

    def __init__(self, spark):
        self.spark, self.reads = spark, {}

    def catalog(self):
        return self.spark.createDataFrame(
            [("sales", "orders", "BASE TABLE"), ("sales", "stores", "BASE TABLE")],
            "table_schema string, table_name string, table_type string")

    def has_table(self, schema, table):
        return True

    def read_table(self, schema, table, partitioning=None):
        self.reads[f"{schema}.{table}"] = partitioning
        return self.spark.range(5)


def test_large_tables_are_staged_in_key_ranges(spark, scratch):
    source = RecordingSource(spark)
    ranges = catalog.RangePartitioning("order_id", 0, 1000, 4)
    report = catalog.stage_tables(source, scratch, {"sales.orders": ranges}).collect()
    assert source.reads == {"sales.orders": ranges, "sales.stores": None}
    assert [r["row_count"] for r in report] == [5, 5]


def test_source_query_leaves_catalog_tables_alone(spark, sf0001, scratch):
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS sales LOCATION '{scratch}'")
    spark.range(3).write.saveAsTable("sales.orders")
    got = {r["order_status"]: r["order_versions"] for r in warehouse.source_query(spark, sf0001).collect()}
    want = spark.read.parquet(f"{sf0001}/sales_orders.parquet").groupBy("order_status").count().collect()
    assert got == {r["order_status"]: r["count"] for r in want}
    assert spark.table("sales.orders").count() == 3
    quoted = catalog.FolderSource(spark, sf0001).query("SELECT 'sales.stores' AS name, count(*) AS n FROM sales.stores")
    assert quoted.first()["name"] == "sales.stores"
    spark.sql("DROP TABLE sales.orders")


def test_stored_tables_survive_leftovers_and_new_roots(spark, scratch):
    first = Warehouse(spark, "store_a", f"{scratch}/one")
    first.replace("t", spark.range(3))
    # Files of a build that stopped before its table was switched.
    spark.range(9).write.parquet(f"{scratch}/one/t/version-stopped")
    assert first.table("t").count() == 3
    # Another catalog over the same folder, as a new process has.
    again = Warehouse(spark, "store_b", f"{scratch}/one")
    assert again.replace("t", spark.range(4)) == 4 and first.table("t").count() == 3
    # The folder given last is used, also for a namespace that exists.
    moved = Warehouse(spark, "store_a", f"{scratch}/two")
    moved.replace("t", spark.range(5))
    assert moved.table("t").count() == 5 and "/two/t/" in moved.table("t").inputFiles()[0]
    moved.replace("t", spark.range(2).selectExpr("id", "id AS other"))
    assert moved.table("t").columns == ["id", "other"]


@pytest.mark.parametrize("schema,table,expected", [("sales", "orders", "sales_orders"),
                                                   ("archive", "orders.2015", "archive_orders_2015")])
def test_staged_name(schema, table, expected):
    assert catalog.staged_name_of(schema, table) == expected
