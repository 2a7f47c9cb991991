"""The sales fact and its daily-store and per-customer aggregates, kept
current while order header versions stream in.

Each micro-batch (``foreachBatch``) is applied in four idempotent steps:

1. the batch's header versions and their fact lines are stored under the batch
   id (:class:`~spokewise.plans.incremental.IncrementalSalesFact`): the newest
   version wins, older or repeated versions change nothing;
2. the change that this makes per customer, day and store — new lines minus the
   lines that they replace — is stored under the batch id;
3. its sums per (order_date, store_id) are added to the store-day table, each
   row remembering the last batch applied to it;
4. per-customer metrics are recomputed from the stored changes of the customers
   touched.

The stream's checkpoint records which files were read, so a stopped job
resumes without losing or repeating rows; no event-time watermark is set,
so late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.incremental import BatchLog, KeyedTable, apply_deltas
from spokewise.plans.incremental import IncrementalSalesFact
from spokewise.session import join_path, path_exists
from spokewise.sources.tables import Staging

MEASURES = ("orders", "revenue", "amounts")


def _day_number(col: str = "order_date"):
    return F.datediff(F.col(col), F.lit("1970-01-01").cast("date"))


def _order_totals(lines: DataFrame, sign: int) -> DataFrame:
    """Per order with lines: 1, its revenue (NULL amounts as 0) and the number
    of its non-NULL amounts, each times ``sign``."""
    totals = lines.groupBy("order_id", "order_date", "store_id", "customer_id").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("revenue"), F.count("sales_amount").alias("amounts"))
    return totals.select("order_date", "store_id", "customer_id", F.lit(sign).alias("orders"),
                         (F.col("revenue") * sign).cast("decimal(38,6)").alias("revenue"),
                         (F.col("amounts") * sign).alias("amounts"))


def _sums(totals: DataFrame, keys: list[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
        F.sum("amounts").cast("long").alias("amounts"))


class SalesStreamState:
    """Tables maintained by the order-header stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, staging: Staging,
                 range_size: int = 100_000):
        self.spark, self.root = spark, root
        self.fact = IncrementalSalesFact(spark, join_path(root, "fact"), staging)
        self.store_day = KeyedTable(spark, join_path(root, "store_day"), "day_number", 32)
        self.day_changes = BatchLog(spark, join_path(root, "day_changes"))
        self.customers = KeyedTable(spark, join_path(root, "customer_metrics"), "customer_id",
                                    range_size)
        self.applied = join_path(root, "applied")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of order header rows."""
        done = join_path(self.applied, f"batch={batch_id}")
        if path_exists(self.spark, join_path(done, "_SUCCESS")) or batch.isEmpty():
            return
        self.fact.merge_batch(batch, batch_id)
        new, old = self.fact.changes(batch_id)
        totals = _order_totals(new, 1).unionByName(_order_totals(old, -1))
        self.day_changes.write(_sums(totals, ["customer_id", "order_date", "store_id"]), batch_id)
        change = self.day_changes.read([batch_id])

        store_keys = ["order_date", "store_id"]
        apply_deltas(self.store_day, _sums(change, store_keys).withColumn("day_number", _day_number()),
                     ["day_number", *store_keys], MEASURES, batch_id)

        touched = change.select("customer_id").distinct()
        upto = self.day_changes.read([n for n in self.day_changes.batches() if n <= batch_id])
        # The customers of a task fit in a hash table; the changes pass by it unsorted.
        days = _sums(upto.join(touched.hint("shuffle_hash"), "customer_id", "left_semi"), ["customer_id", "order_date"])
        metrics = days.where(F.col("orders") > 0).groupBy("customer_id").agg(
            F.max("order_date").alias("last_purchase"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("revenue").alias("revenue"), F.sum("amounts").alias("amounts"))
        metrics = metrics.select(
            "customer_id", "last_purchase", "frequency",
            F.when(F.col("amounts") > 0, F.col("revenue")).cast("decimal(38,6)").alias("monetary"))
        self.customers.merge(touched, lambda current: current.join(touched, "customer_id", "left_anti")
                             .unionByName(metrics), empty=metrics)

        self.spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").json(done)

    def sales_fact(self) -> DataFrame:
        return self.fact.read()

    def daily_store_revenue(self) -> DataFrame:
        rows = self.store_day.read().where(F.col("orders") > 0)
        return rows.select("order_date", "store_id", "orders",
                           F.when(F.col("amounts") > 0, F.col("revenue")).alias("revenue"))

    def customer_metrics(self) -> DataFrame:
        return self.customers.read().select("customer_id", "last_purchase", "frequency", "monetary")


def run_order_stream(spark: SparkSession, source_dir: str, schema, state: SalesStreamState,
                     checkpoint: str, files_per_batch: int = 4):
    """Read every header file that has landed in ``source_dir`` in batches
    of ``files_per_batch`` files, apply them, and stop (available-now)."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    query = (stream.writeStream.foreachBatch(state.process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
