"""Current data: the latest version of each order and one copy of each
repeated row.

The extracts carry history and copies: an order appears once per
extracted version, and lines and customers may be stored twice.  These
operators reduce them with hash aggregates, which combine partially on
the map side, so a heavily repeated key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_KEY = "order_id"
VERSION_COL = "updated_at"
#: Rows that one task holds when lines are dealt out by order.
LINES_PER_TASK = 250_000
#: Up to so many lines the session's own number of partitions will do.
FEW_LINES = 2_000_000


def latest_orders(orders: DataFrame, columns: Sequence[str] | None = None,
                  with_versions: bool = False) -> DataFrame:
    """One row per order_id: the version with the greatest ``updated_at``.

    ``columns`` limits the carried columns (the scan then reads only those).
    Versions sharing order_id and updated_at are identical copies, so the
    pick among them does not matter.  ``with_versions`` adds ``versions``,
    the number of distinct ``updated_at`` values of the order.
    """
    if columns is None:
        columns = [c for c in orders.columns if c != ORDER_KEY]
    carried = [c for c in columns if c != ORDER_KEY]
    # One max_by per column keeps every aggregation buffer fixed-width, so
    # Spark plans a hash aggregate with map-side combine instead of sorting.
    aggs = [(F.max(VERSION_COL) if c == VERSION_COL
             else F.max_by(c, VERSION_COL)).alias(c) for c in carried]
    if with_versions:
        aggs.append(F.count_distinct(VERSION_COL).alias("versions"))
    return orders.groupBy(ORDER_KEY).agg(*aggs)


def order_tasks(lines: int) -> int | None:
    """Tasks among which so many order lines are dealt out by order; None if the
    session's own number of partitions will do."""
    return None if lines <= FEW_LINES else -(-lines // LINES_PER_TASK)


def by_order(df: DataFrame, tasks: int | None) -> DataFrame:
    """``df`` hash-partitioned by order_id."""
    return df.repartition(ORDER_KEY) if tasks is None else df.repartition(tasks, ORDER_KEY)


def by_customer(orders: DataFrame, tasks: int | None) -> DataFrame:
    """Rows of single orders, hash-partitioned by customer_id into ``tasks``
    tasks, so that aggregates per customer need no further shuffle and hold a
    bounded share each; as they are if ``tasks`` is None."""
    return orders if tasks is None else orders.repartition(tasks, "customer_id")


def current_lines(items: DataFrame, prepartition: bool = False) -> DataFrame:
    """One row per (order_id, item_id); repeated rows are copies.

    By default copies collapse in a map-side partial aggregate before any
    shuffle, so even a group of copies holding a large share of all rows
    never reaches one task whole.  ``prepartition=True`` instead
    hash-partitions the lines by order_id first; the join to the order
    headers then reuses that partitioning and the lines shuffle once, which
    is cheaper when copies are known to be rare and small.
    """
    if prepartition:
        items = by_order(items, order_tasks(items.select(ORDER_KEY).count()))
    return items.dropDuplicates([ORDER_KEY, "item_id"])


def current_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id; repeated rows are identical copies."""
    return customers.dropDuplicates(["customer_id"])
