"""How reported figures changed from refresh to refresh, in one pass.

Every version of an order is the current one for a span of refreshes: from the
first refresh after its ``updated_at`` until the first one after that of the
next version.  So a version adds its order to a sales quarter at one refresh
and takes it away at another.  The sums of these changes are the restatements;
no refresh is ever rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import quarter_start, utc_wall_clock
from spokewise.functions.money import AMOUNT_TYPE, sales_amount
from spokewise.operators.current import current_lines
from spokewise.operators.joins import checked_broadcast, join_small
from spokewise.operators.star import CUSTOMER_BROADCAST_MAX, product_dim


def version_spans(orders: DataFrame) -> DataFrame:
    """Order versions with the first quarterly refresh that sees each
    (``seen``) and the first that sees a newer one (``replaced``, or NULL).

    Refreshes run at 00:00 UTC on the first day of a quarter and see rows
    changed before that moment.  Versions no refresh sees are left out.
    """
    versions = orders.select("order_id", "order_date", "customer_id", "store_id", "updated_at",
                             F.add_months(quarter_start(F.to_date(utc_wall_clock("updated_at"))), 3).alias("seen"))
    # Only the newest version before each refresh counts; copies are equal.
    kept = versions.groupBy("order_id", "seen").agg(F.max_by(
        F.struct("order_date", "customer_id", "store_id"), "updated_at").alias("v"))
    later = Window.partitionBy("order_id").orderBy("seen")
    return kept.select("order_id", "seen", F.lead("seen").over(later).alias("replaced"), "v.*")


def revenue_restatements(staging) -> DataFrame:
    """One row per refresh and sales quarter whose orders or revenue differ
    from those at the refresh before, with the values before and after."""
    lookup = product_dim(staging.products, staging.brands, staging.categories).select("product_id")
    lines = current_lines(staging.items.select("order_id", "item_id", "product_id", "quantity", "list_price", "discount"),
                          prepartition=True)
    lines = join_small(lines, lookup, "product_id", bound=staging.products.select("product_id"))
    totals = lines.groupBy("order_id").agg(F.sum(sales_amount()).alias("amount"))

    stores, customers = staging.stores.select("store_id"), staging.customers.select("customer_id")
    spans = (version_spans(staging.orders).where("order_date IS NOT NULL")
             .join(checked_broadcast(stores.distinct(), bound=stores), "store_id", "left_semi")
             .join(checked_broadcast(customers.distinct(), CUSTOMER_BROADCAST_MAX, bound=customers),
                   "customer_id", "left_semi"))
    change = lambda when, sign: F.struct(F.col(when).alias("refresh_date"), F.lit(sign).alias("sign"))
    steps = (spans.join(totals, "order_id")
             .select(quarter_start("order_date").alias("quarter_start"), "amount",
                     F.inline(F.array(change("seen", 1), change("replaced", -1))))
             .where("refresh_date IS NOT NULL")
             .groupBy("refresh_date", "quarter_start")
             .agg(F.sum("sign").alias("more_orders"),
                  F.coalesce(F.sum(F.col("amount") * F.col("sign")), F.lit(0)).cast(AMOUNT_TYPE).alias("more_revenue")))
    # One row per refresh and quarter: history grows with the calendar only.
    so_far = Window.partitionBy("quarter_start").orderBy("refresh_date")
    return (steps.withColumn("orders", F.sum("more_orders").over(so_far))
            .withColumn("revenue", F.sum("more_revenue").over(so_far).cast(AMOUNT_TYPE))
            .where("more_orders != 0 OR more_revenue != 0")
            .select("refresh_date", "quarter_start", "orders", "revenue",
                    (F.col("orders") - F.col("more_orders")).alias("prev_orders"),
                    (F.col("revenue") - F.col("more_revenue")).cast(AMOUNT_TYPE).alias("prev_revenue")))
