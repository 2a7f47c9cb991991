"""Data-quality operators: validation, drop reasons and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.current import current_customers, current_lines, latest_orders
from spokewise.operators.joins import join_small
from spokewise.session import checkpoint_dir

LINE_COLUMNS = ("order_id", "item_id", "product_id", "quantity", "list_price", "discount")

#: Reasons a current order line is left out of the sales fact, in the order
#: they are tested.
DROP_REASONS = ("order missing", "order date null", "customer null",
                "customer unknown", "store unknown", "product unknown",
                "brand unknown", "category missing")

#: Reasons a staged order line is quarantined, in the order they are tested.
QUARANTINE_REASONS = ("repeated row", "null quantity", "null list_price",
                      "null discount", "unknown order", "unknown product")

#: Copies of one row generated per task when repeated rows are re-emitted.
COPIES_PER_TASK = 100_000


def replicate(df: DataFrame, times: str, chunk: int = COPIES_PER_TASK) -> DataFrame:
    """Each row of ``df`` repeated ``times`` times (a count column).

    Rows are first split into chunks of at most ``chunk`` copies and the
    chunks spread over tasks, so a row repeated millions of times is not
    generated by one task.
    """
    chunks = df.select("*", F.explode(F.sequence(
        F.lit(0), F.floor((F.col(times) - 1) / chunk).cast("int"))).alias("_chunk"))
    chunks = chunks.where(F.col(times) > 0).repartition("_chunk", *df.columns)
    size = F.least(F.lit(chunk), F.col(times) - F.col("_chunk") * chunk)
    out = chunks.select("*", F.explode(F.sequence(F.lit(1), size.cast("int"))).alias("_copy"))
    return out.drop("_chunk", "_copy")


def validate_lines(items: DataFrame, orders: DataFrame, products: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) staged order lines.

    Identical rows are grouped with their count; one copy is validated and
    the other count − 1 copies are quarantined as 'repeated row'.  The
    remaining checks run once per distinct row: NULL quantity, list_price
    and discount, then an order_id absent from the order headers and a
    product_id absent from the catalog.  Clean plus quarantined rows are
    the input, row for row.
    """
    grouped = items.select(*LINE_COLUMNS).groupBy(*LINE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"))
    order_ids = orders.select("order_id").distinct().withColumn("_order_ok", F.lit(True))
    product_ids = products.select("product_id").distinct().withColumn("_product_ok", F.lit(True))
    checked = grouped.join(order_ids, "order_id", "left")
    checked = join_small(checked, product_ids, "product_id", "left")
    reason = (F.when(F.col("quantity").isNull(), QUARANTINE_REASONS[1])
              .when(F.col("list_price").isNull(), QUARANTINE_REASONS[2])
              .when(F.col("discount").isNull(), QUARANTINE_REASONS[3])
              .when(F.col("_order_ok").isNull(), QUARANTINE_REASONS[4])
              .when(F.col("_product_ok").isNull(), QUARANTINE_REASONS[5]))
    # Clean and quarantined rows both come from this table: validate once.
    checkpoint_dir(items.sparkSession)
    checked = checked.select(*LINE_COLUMNS, "_n", reason.alias("reason")).checkpoint(eager=True)
    clean = checked.where(F.col("reason").isNull()).select(*LINE_COLUMNS)
    failed_first = checked.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")
    repeats = replicate(
        checked.where(F.col("_n") > 1).select(*LINE_COLUMNS, (F.col("_n") - 1).alias("_times")),
        "_times").select(*LINE_COLUMNS, F.lit(QUARANTINE_REASONS[0]).alias("reason"))
    return clean, failed_first.unionByName(repeats)


def dropped_lines(orders: DataFrame, items: DataFrame, customers: DataFrame,
                  stores: DataFrame, products: DataFrame, brands: DataFrame,
                  categories: DataFrame) -> DataFrame:
    """(reason, lines): current lines left out of the sales fact, by the
    first reason that excludes them.

    Order-level checks (date, customer, store) are resolved on the order
    headers before they meet the lines; product-level checks on the
    broadcast catalog.
    """
    heads = latest_orders(orders, ["order_date", "customer_id", "store_id"])
    known_c = current_customers(customers.select("customer_id")).withColumn("_c_ok", F.lit(True))
    heads = heads.join(known_c, "customer_id", "left")
    known_s = stores.select("store_id").distinct().withColumn("_s_ok", F.lit(True))
    heads = join_small(heads, known_s, "store_id", "left").withColumn("_o_ok", F.lit(True))
    b = brands.select("brand_id").distinct().withColumn("_b_ok", F.lit(True))
    c = categories.select("category_id").distinct().withColumn("_k_ok", F.lit(True))
    prod = products.select("product_id", "brand_id", "category_id").withColumn("_p_ok", F.lit(True))
    prod = join_small(join_small(prod, b, "brand_id", "left"), c, "category_id", "left")
    lines = current_lines(items.select("order_id", "item_id", "product_id"))
    lines = lines.join(heads, "order_id", "left")
    lines = join_small(lines, prod.select("product_id", "_p_ok", "_b_ok", "_k_ok"),
                       "product_id", "left")
    r = DROP_REASONS
    reason = (F.when(F.col("_o_ok").isNull(), r[0])
              .when(F.col("order_date").isNull(), r[1])
              .when(F.col("customer_id").isNull(), r[2])
              .when(F.col("_c_ok").isNull(), r[3])
              .when(F.col("_s_ok").isNull(), r[4])
              .when(F.col("_p_ok").isNull(), r[5])
              .when(F.col("_b_ok").isNull(), r[6])
              .when(F.col("_k_ok").isNull(), r[7]))
    return (lines.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("lines")))


def reconcile(items: DataFrame, fact: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row comparing staged lines, current lines, fact lines and revenue
    with total customer spend.

    Each source is aggregated in its own single pass into a partial row;
    the partial rows are unioned and folded into one row, so no input is
    scanned twice and no cross join is needed.
    """
    fields = ["staged_lines", "current_lines", "fact_lines", "fact_revenue", "rfm_monetary"]
    types = {"staged_lines": "long", "current_lines": "long", "fact_lines": "long",
             "fact_revenue": "decimal(38,6)", "rfm_monetary": "decimal(38,6)"}

    def partial(df: DataFrame, **aggs) -> DataFrame:
        cols = [aggs[f].cast(types[f]).alias(f) if f in aggs
                else F.lit(None).cast(types[f]).alias(f) for f in fields]
        return df.agg(*cols)

    parts = (partial(items, staged_lines=F.count(F.lit(1)))
             .unionByName(partial(items.select("order_id", "item_id").distinct(),
                                  current_lines=F.count(F.lit(1))))
             .unionByName(partial(fact, fact_lines=F.count(F.lit(1)),
                                  fact_revenue=F.sum("sales_amount")))
             .unionByName(partial(metrics, rfm_monetary=F.sum("monetary"))))
    row = parts.agg(*[F.max(f).alias(f) for f in fields])
    same = F.coalesce(F.col("fact_revenue") == F.col("rfm_monetary"),
                      F.col("fact_revenue").isNull() & F.col("rfm_monetary").isNull())
    return row.select(*fields, same.alias("matches"))


def email_key(email) -> F.Column:
    """Email with outer white space removed and letters lower-cased."""
    col = F.col(email) if isinstance(email, str) else email
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Email keys held by two or more distinct customer ids.

    (key, id) pairs are de-duplicated before grouping, so repeated rows of
    one customer never enlarge a group.
    """
    pairs = (customers.where(F.col("email").isNotNull())
             .select(email_key("email").alias("email_key"), "customer_id").distinct())
    grouped = pairs.groupBy("email_key").agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        F.count(F.lit(1)).alias("n_customers"))
    return grouped.where(F.col("n_customers") >= 2)
