"""Load, build and export jobs: the quarterly warehouse refresh and its
stages, source discovery and CSV input and output."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spokewise.operators import rfm, star
from spokewise.session import join_path, work_dir
from spokewise.sources import catalog, csv
from spokewise.sources.tables import STAGED_TABLES, Staging
from spokewise.sources.warehouse import Warehouse, read_namespace

DIMENSIONS = ("time_dim", "customer_dim", "product_dim", "store_dim")
FACTS = ("sales_fact", "rfm_factless", "rfm_fact")
WAREHOUSE_TABLES = DIMENSIONS + FACTS

REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                              T.StructField("row_count", T.LongType(), False)])
REFRESH_SCHEMA = T.StructType([T.StructField("stage", T.StringType(), False),
                               T.StructField("table_name", T.StringType(), False),
                               T.StructField("row_count", T.LongType(), False)])

TOTALS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                              *[T.StructField(name, T.LongType()) for name in
                                ("row_count", "distinct_keys", "min_key", "max_key")]])
#: Ranges in which a large source table is read at the same time.
RANGES = 8

#: Sample query a caller might send to the source database.
ORDERS_BY_STATUS_SQL = """
SELECT o.order_status, o.order_versions, o.orders, coalesce(p.products, 0) AS products
FROM (SELECT order_status, count(*) AS order_versions, count(DISTINCT order_id) AS orders
      FROM sales.orders GROUP BY order_status) o
LEFT JOIN (SELECT h.order_status, count(DISTINCT i.product_id) AS products
           FROM sales.orders h JOIN sales.order_items i ON h.order_id = i.order_id
           GROUP BY h.order_status) p ON o.order_status = p.order_status
"""


def dimension_frames(staging: Staging) -> dict[str, DataFrame]:
    """The four dimensions over staged tables."""
    return {
        "time_dim": star.time_dim(staging.orders),
        "customer_dim": star.customer_dim(staging.customers),
        "product_dim": star.product_dim(staging.products, staging.brands, staging.categories),
        "store_dim": star.store_dim(staging.stores),
    }


def write_dimensions(staging: Staging, warehouse: Warehouse) -> list[tuple[str, int]]:
    """Store the four dimensions, replacing old contents."""
    return [(name, warehouse.replace(name, df))
            for name, df in dimension_frames(staging).items()]


def write_facts(staging: Staging, warehouse: Warehouse) -> list[tuple[str, int]]:
    """Store sales_fact, then rfm_factless and rfm_fact derived from the
    stored fact, each replacing old contents."""
    out = [("sales_fact", warehouse.replace("sales_fact", star.sales_fact_from(staging)))]
    days = rfm.customer_days(warehouse.table("sales_fact"))
    out.append(("rfm_factless", warehouse.replace("rfm_factless", days)))
    out.append(("rfm_fact", warehouse.replace(
        "rfm_fact", rfm.rfm_fact(warehouse.table("rfm_factless")))))
    return out


def _default_warehouse(spark: SparkSession, namespace: str = "olap") -> Warehouse:
    return Warehouse(spark, namespace, work_dir(spark, namespace))


def build_dimensions(spark: SparkSession, folder: str,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Build and store the four dimensions; report rows written."""
    rows = write_dimensions(Staging(spark, folder), warehouse or _default_warehouse(spark))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def build_fact_tables(spark: SparkSession, folder: str,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Build and store the fact and the two RFM tables; report rows written."""
    rows = write_facts(Staging(spark, folder), warehouse or _default_warehouse(spark))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def warehouse_frames(staging: Staging) -> dict[str, DataFrame]:
    """The seven warehouse tables computed from staging."""
    frames = dimension_frames(staging)
    fact = star.sales_fact_from(staging)
    days = rfm.customer_days(fact)
    frames.update({"sales_fact": fact, "rfm_factless": days, "rfm_fact": rfm.rfm_fact(days)})
    return frames


def export_warehouse_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the seven warehouse tables to ``<out_dir>/<table>.csv``."""
    out_dir = out_dir or work_dir(spark, "export")
    rows = csv.export_csv(warehouse_frames(Staging(spark, folder)), out_dir)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def export_stored_tables(spark: SparkSession, namespace: str, out_dir: str) -> DataFrame:
    """Export every stored table of ``namespace`` as it is to
    ``<out_dir>/<table>.csv``; report the rows written."""
    return spark.createDataFrame(csv.export_csv(read_namespace(spark, namespace), out_dir), REPORT_SCHEMA)


def refresh(source, root: str, namespace: str = "olap") -> list[tuple[str, str, int]]:
    """Quarterly full refresh under ``root``: staging, dimensions, facts,
    export, each stage only after the previous one succeeded.

    Every stage replaces what it writes, so rerunning after a failure at
    any point ends with the same tables and files as an uninterrupted run.
    A failure raises at once; nothing is retried.
    """
    spark = source.spark
    staging_dir = join_path(root, "staging")
    manifest = catalog.stage_tables(source, staging_dir).collect()
    report = [("staging", r["staged_table"], r["row_count"])
              for r in manifest if r["status"] == "staged"]
    staging = Staging(spark, staging_dir)
    warehouse = Warehouse(spark, namespace, join_path(root, namespace))
    dims = write_dimensions(staging, warehouse)
    facts = write_facts(staging, warehouse)
    report += [("dimensions", n, c) for n, c in dims]
    report += [("facts", n, c) for n, c in facts]
    stored = {name: warehouse.table(name) for name in WAREHOUSE_TABLES}
    exported = csv.export_csv(stored, join_path(root, "export"), known_rows=dict(dims + facts))
    report += [("export", n, c) for n, c in exported]
    return report


def warehouse_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Full refresh from the source tables in ``folder``; one report row per
    (stage, table written)."""
    root = root or work_dir(spark, "refresh")
    rows = refresh(catalog.FolderSource(spark, folder), root)
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def list_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Base tables of the source database, views left out."""
    return catalog.base_tables(catalog.FolderSource(spark, folder))


def staged_table_names(spark: SparkSession, folder: str) -> DataFrame:
    """Staging name of each source base table and whether names collide."""
    return catalog.staged_table_names(catalog.FolderSource(spark, folder))


def stage_source_tables(spark: SparkSession, folder: str,
                        staging_dir: str | None = None) -> DataFrame:
    """Snapshot every source base table into staging; one manifest row each."""
    return catalog.stage_tables(catalog.FolderSource(spark, folder),
                                staging_dir or work_dir(spark, "staging"))


def scan_source_table(spark: SparkSession, folder: str,
                      partitioning: catalog.RangePartitioning | None = None) -> DataFrame:
    """sales.order_items read in parallel ranges of order_id (by default
    between its least and greatest value); every row once."""
    source = catalog.FolderSource(spark, folder)
    return source.read_table("sales", "order_items", partitioning or catalog.key_ranges(
        source, "sales", "order_items", "order_id", RANGES))


def stage_database_parallel(spark: SparkSession, folder: str, staging_dir: str | None = None) -> DataFrame:
    """Stage the eight source tables, the three that grow in parallel key
    ranges, and compare control totals with the source.

    One row per table with the totals of what was staged; a difference fails
    the job.
    """
    source = catalog.FolderSource(spark, folder)
    ranges = {f"{schema}.{table}": catalog.key_ranges(source, schema, table, column, RANGES)
              for schema, table, column in (("sales", "orders", "order_id"), ("sales", "order_items", "order_id"),
                                            ("sales", "customers", "customer_id"))}
    report = catalog.stage_verified(source, [tuple(name.split("_", 1)) for name in STAGED_TABLES],
                                    staging_dir or work_dir(spark, "staging"), ranges)
    columns = TOTALS_SCHEMA.fieldNames()[1:]
    return spark.createDataFrame([(name, *(totals[c] for c in columns)) for name, totals in report], TOTALS_SCHEMA)


def source_query(spark: SparkSession, folder: str, sql: str = ORDERS_BY_STATUS_SQL) -> DataFrame:
    """A caller's SQL run against the source tables, named schema.table."""
    return catalog.FolderSource(spark, folder).query(sql)


def csv_round_trip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """sales_customers written as CSV and read back with its own schema."""
    out_dir = out_dir or work_dir(spark, "csv")
    return csv.round_trip(Staging(spark, folder).customers,
                          join_path(out_dir, "sales_customers.csv"))


def stage_csv_folder(spark: SparkSession, csv_dir: str, staging_dir: str,
                     multi_line: Collection[str] = ()) -> DataFrame:
    """Stage every ``*.csv`` of a folder (header, inferred types) as
    ``<staging_dir>/<stem>.parquet``; report rows staged per table.

    ``multi_line`` names the tables whose quoted values may hold line breaks,
    at the price of one task per file."""
    rows = []
    for stem, df in sorted(csv.read_csv_folder(spark, csv_dir, multi_line=multi_line).items()):
        wh_rows = _write_counted(df, join_path(staging_dir, f"{stem}.parquet"))
        rows.append((stem, wh_rows))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _write_counted(df: DataFrame, path: str) -> int:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def csv_folder_summary(spark: SparkSession, csv_dir: str, multi_line: Collection[str] = ()) -> DataFrame:
    """(table_name, row_count, column_count) of every ``*.csv`` entry."""
    rows = [(stem, df.count(), len(df.columns))
            for stem, df in sorted(csv.read_csv_folder(spark, csv_dir, multi_line=multi_line).items())]
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("row_count", T.LongType(), False),
                           T.StructField("column_count", T.IntegerType(), False)])
    return spark.createDataFrame(rows, schema)


def namespace_summary(spark: SparkSession, namespace: str) -> DataFrame:
    """(table_name, row_count) of every stored table of a namespace."""
    rows = [(name, df.count()) for name, df in read_namespace(spark, namespace).items()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
