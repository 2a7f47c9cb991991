"""Incremental upkeep of staged headers, the sales fact and the customer
dimension, merging changes instead of rebuilding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators import star
from spokewise.operators.current import latest_orders
from spokewise.operators.incremental import BatchLog, KeyedTable, upsert_rows
from spokewise.operators.joins import checked_broadcast
from spokewise.session import checkpoint_dir, join_path
from spokewise.sources.tables import Staging


HEADER_COLUMNS = ("updated_at", "order_date", "customer_id", "store_id")


class IncrementalSalesFact:
    """The stored sales fact, kept current by merging batches of changed
    order headers.

    A merge stores what its batch changes and rewrites nothing: the header
    versions that are newer than those stored before, each with the batch that
    it replaces for its order, and the fact lines that these versions yield
    under the sales-fact rules (none if they yield none).  Readers leave out
    the replaced lines.  Older and repeated versions change nothing, so merging
    a batch again changes nothing either.
    """

    def __init__(self, spark: SparkSession, root: str, staging: Staging):
        checkpoint_dir(spark)
        self.spark, self.staging = spark, staging
        # The catalog lookup is small and static across batches: build it once.
        self.lookup = star.product_dim(staging.products, staging.brands,
                                       staging.categories).persist()
        self.headers = BatchLog(spark, join_path(root, "order_headers"))
        self.lines = BatchLog(spark, join_path(root, "sales_fact"))
        self.lines_per_order = staging.items.count() / max(staging.orders.count(), 1)

    def _newer(self, batch: DataFrame, stored: list[int]) -> DataFrame:
        """The newest version of each order in ``batch`` unless one as new is
        stored, with the batch that it ``replaces``."""
        newest = latest_orders(batch, HEADER_COLUMNS)
        if not stored:
            return newest.withColumn("replaces", F.lit(None).cast("long"))
        changed = checked_broadcast(batch.select("order_id").distinct(), star.ORDER_BROADCAST_MAX, bound=batch)
        earlier = (self.headers.read(stored).select("order_id", "updated_at", "batch")
                   .join(changed, "order_id", "left_semi").groupBy("order_id")
                   .agg(F.max("updated_at").alias("stored_at"), F.max("batch").alias("replaces")))
        return (newest.join(earlier.hint("shuffle_hash"), "order_id", "left")
                .where(F.col("stored_at").isNull() | (F.col("updated_at") > F.col("stored_at"))).drop("stored_at"))

    def merge_batch(self, batch: DataFrame, number: int | None = None) -> None:
        """Apply one batch of header rows (any versions, any order).

        ``number`` names the batch, by default the next one; numbers ascend,
        and a batch stored under its number is not merged again.
        """
        stored = self.lines.batches()
        number = max(stored, default=-1) + 1 if number is None else number
        if number in stored:
            return
        batch = batch.select("order_id", *HEADER_COLUMNS).persist()
        self.headers.write(self._newer(batch, stored), number)
        batch.unpersist()
        headers = self.headers.read([number])
        orders, s = headers.count(), self.staging
        # The staged lines of other orders are left out before any shuffle.
        changed = checked_broadcast(headers.select("order_id"), star.ORDER_BROADCAST_MAX, bound=headers)
        lines = star.sales_fact(headers, s.items.join(changed, "order_id", "left_semi"), s.customers, s.stores,
                                s.products, s.brands, s.categories, product_lookup=self.lookup,
                                line_count=int(orders * self.lines_per_order))
        self.lines.write(lines, number)

    def initial_load(self, orders: DataFrame) -> None:
        """Store the fact of a first set of header rows."""
        self.merge_batch(orders)

    def _replaced(self, numbers: list[int]) -> DataFrame:
        """(order_id, batch) of the lines that the given batches replace."""
        return (self.headers.read(numbers).where(F.col("replaces").isNotNull())
                .select("order_id", F.col("replaces").alias("batch")))

    def changes(self, number: int) -> tuple[DataFrame, DataFrame]:
        """The fact lines that a batch brought, and those that it replaced."""
        brought, before = self.lines.read([number]), [n for n in self.lines.batches() if n < number]
        if not before:
            return brought, brought.limit(0)
        return brought, self.lines.read(before).join(checked_broadcast(self._replaced([number])),
                                                     ["order_id", "batch"], "left_semi")

    def read(self) -> DataFrame:
        """Current contents."""
        numbers = self.lines.batches()
        return (self.lines.read(numbers).join(checked_broadcast(self._replaced(numbers)),
                                              ["order_id", "batch"], "left_anti").select(*star.SALES_FACT_COLUMNS))


def customer_dim_table(spark: SparkSession, path: str, range_size: int = 100_000) -> KeyedTable:
    """The stored customer dimension, partitioned by customer-id range."""
    return KeyedTable(spark, path, "customer_id", range_size)


def upsert_customer_dim(table: KeyedTable, changes: DataFrame) -> DataFrame:
    """Upsert a customer change set: known customers are replaced by their
    change row, new ones inserted, others kept.  Returns the stored table."""
    upsert_rows(table, star.customer_dim(changes), ["customer_id"])
    return table.read().select(*star.CUSTOMER_DIM_COLUMNS)
