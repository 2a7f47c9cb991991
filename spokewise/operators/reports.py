"""Dashboard aggregates over the sales fact.

Distinct counts are computed on pre-aggregated rows: lines are first
reduced to one row per order (or per customer and day) with their sums,
so a count of orders becomes a plain count and at most one DISTINCT is
left per aggregate, which Spark plans as two hash aggregates instead of
expanding every line once per distinct column.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import quarter_start, quarters_between, utc_wall_clock
from spokewise.functions.money import gross_amount
from spokewise.operators.current import by_customer
from spokewise.operators.joins import join_small
from spokewise.session import checkpoint_dir

ROLLUP_LEVELS = ("year, state, category", "year, state", "year", "all")


def sales_rollup(fact_with_state: DataFrame) -> DataFrame:
    """Revenue, lines and orders by (year, state, category) with every
    subtotal level ('year, state', 'year') and a grand total ('all').

    An order has one date and one store, so below the category level each
    order is counted once by summing per-order rows.
    """
    per_order_cat = (fact_with_state
                     .groupBy(F.year("order_date").alias("year"), "state",
                              "category_name", "order_id")
                     .agg(F.sum("sales_amount").alias("revenue"),
                          F.count(F.lit(1)).alias("lines")))
    # Both levels read this aggregate; keep it so the fact is computed once.
    checkpoint_dir(fact_with_state.sparkSession)
    per_order_cat = per_order_cat.checkpoint(eager=True)
    detail = per_order_cat.groupBy("year", "state", "category_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"))
    per_order = per_order_cat.groupBy("year", "state", "order_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    upper = (per_order.rollup("year", "state")
             .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"),
                  F.count(F.lit(1)).alias("orders"),
                  F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, ROLLUP_LEVELS[1])
             .when(F.col("_gid") == 1, ROLLUP_LEVELS[2]).otherwise(ROLLUP_LEVELS[3]))
    upper = upper.select(level.alias("level"), "year", "state",
                         F.lit(None).cast("string").alias("category_name"),
                         "revenue", "lines", "orders")
    detail = detail.select(F.lit(ROLLUP_LEVELS[0]).alias("level"), "year", "state",
                           "category_name", "revenue", "lines", "orders")
    return detail.unionByName(upper)


def sales_by_staff(fact: DataFrame, staffs: DataFrame) -> DataFrame:
    """Orders, customers and revenue per quarter and salesperson.

    ``fact`` carries the ``staff_id`` of each order.  Sales without a known
    salesperson are counted too, without a name.
    """
    per_order = fact.groupBy(
        F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
        "staff_id", "order_id", "customer_id").agg(F.sum("sales_amount").alias("revenue"))
    out = per_order.groupBy("year", "quarter", "staff_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").alias("revenue"))
    names = staffs.select("staff_id", "first_name", "last_name",
                          F.col("store_id").alias("home_store_id")).dropDuplicates(["staff_id"])
    return join_small(out, names, "staff_id", "left").select(
        "year", "quarter", "staff_id", "first_name", "last_name", "home_store_id",
        "orders", "customers", F.col("revenue").cast("decimal(38,6)").alias("revenue"))


def sales_by_quarter_store(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Lines, orders, customers, units and revenue per quarter and store."""
    per_order = fact.groupBy(
        F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
        "store_id", "order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("sales_amount").alias("revenue"))
    out = per_order.groupBy("year", "quarter", "store_id").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    names = stores.select("store_id", "store_name").dropDuplicates(["store_id"])
    out = join_small(out, names, "store_id", "left")
    return out.select("year", "quarter", "store_id", "store_name", "lines", "orders",
                      "customers", F.col("units").cast("long").alias("units"), "revenue")


def sales_by_month_category(fact: DataFrame) -> DataFrame:
    """Revenue, units and orders per month and category."""
    per_order = fact.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"),
        "category_name", "order_id").agg(
        F.sum("sales_amount").alias("revenue"), F.sum("quantity").alias("units"))
    return per_order.groupBy("year", "month", "category_name").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("orders"))


def sales_by_brand_year(fact_with_brand: DataFrame) -> DataFrame:
    """Yearly lines and revenue per brand and its share of the year."""
    per = fact_with_brand.groupBy("brand_name", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("year"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return per.select("brand_name", "year", "lines", "revenue", share.alias("share"))


def top_products_by_category(fact: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products by revenue in each category, ties by product_id."""
    rev = (fact.groupBy("category_name", "product_id")
           .agg(F.sum("sales_amount").alias("revenue"))
           .where(F.col("revenue").isNotNull()))
    w = Window.partitionBy("category_name").orderBy(F.col("revenue").desc(),
                                                    F.col("product_id").asc())
    ranked = rev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    names = products.select("product_id", "product_name")
    ranked = join_small(ranked, names, "product_id", "left")
    return ranked.select("category_name", F.col("rank").cast("int").alias("rank"),
                         "product_id", "product_name", "revenue")


def discount_impact_by_category(fact: DataFrame) -> DataFrame:
    """Gross value, net revenue and discount given per category."""
    full = fact.where(F.col("quantity").isNotNull() & F.col("list_price").isNotNull()
                      & F.col("discount").isNotNull())
    out = full.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(gross_amount()).alias("gross"), F.sum("sales_amount").alias("net"))
    return out.select("category_name", "lines", "gross", "net",
                      (F.col("gross") - F.col("net")).cast("decimal(38,6)").alias("discount_given"))


def _store_quarter_customers(fact: DataFrame) -> DataFrame:
    return fact.select("store_id", F.year("order_date").alias("year"),
                       F.quarter("order_date").alias("quarter"), "customer_id")


def store_customer_reach(fact: DataFrame) -> DataFrame:
    """Exact distinct customers per store and quarter."""
    return (_store_quarter_customers(fact).distinct()
            .groupBy("store_id", "year", "quarter")
            .agg(F.count(F.lit(1)).alias("customers")))


def approx_store_customer_reach(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per store and quarter;
    sketches merge partially, so no customer list is ever gathered."""
    return (_store_quarter_customers(fact).groupBy("store_id", "year", "quarter")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("est_customers")))


def approx_quantile_bounds(df: DataFrame, col: str,
                           quantiles: tuple[float, ...] = (0.25, 0.5, 0.75),
                           accuracy: int = 10_000) -> DataFrame:
    """(quantile, value): approximate quantiles of ``col`` (NULLs left out),
    each an input value whose rank error is at most 1/``accuracy``."""
    q = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(col, list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("quantile"),
                         F.col("v").alias("value"))
    return q.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").cast("double").alias("quantile"),
        F.col("p.value").cast("double").alias("value"))


def frequent_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of fact lines with their line counts.

    One scan with a map-side-combined count per product; the total line
    count is a sum over those per-product rows.  Counts are exact, which
    is within any error bound an estimate would allow.
    """
    per = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines")).persist()
    total = per.select(F.sum("est_lines")).scalar()
    need = F.lit(Decimal(str(min_share))) * total.cast("decimal(20,0)")
    return per.where(F.col("est_lines") >= need).select("product_id", "est_lines")


def customer_purchase_summary(customers: DataFrame, fact: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lifetime summary for every customer, buyers or not.

    ``tasks`` deals the orders out by customer into so many tasks."""
    per_order = fact.groupBy("customer_id", "order_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("revenue"))
    per_cust = by_customer(per_order, tasks).groupBy("customer_id").agg(
        F.min("order_date").alias("first_purchase"), F.max("order_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("orders"), F.count_distinct("order_date").alias("purchase_days"),
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    ids = customers.select("customer_id").distinct()
    out = ids.join(per_cust, "customer_id", "left")
    bought = F.col("lines").isNotNull()
    return out.select(
        "customer_id", "first_purchase", "last_purchase",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("purchase_days", F.lit(0)).cast("long").alias("purchase_days"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.when(bought, F.col("revenue")).otherwise(F.lit(0).cast("decimal(38,6)")).alias("revenue"))


def purchase_days(fact: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_date) purchase days."""
    return fact.select("customer_id", "order_date").distinct()


def purchase_gaps(fact: DataFrame) -> DataFrame:
    """Mean and longest gap in days between purchase days, repeat buyers only.

    The window runs over purchase days, at most one row per customer and
    calendar day, so even the largest account's partition stays small.
    """
    days = purchase_days(fact)
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.select("customer_id", "order_date",
                       F.datediff("order_date", F.lag("order_date").over(w)).alias("gap"))
    out = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
        F.max("gap").alias("max_gap_days"))
    out = out.where(F.col("purchase_days") >= 2)
    return out.select(
        "customer_id", "purchase_days",
        (F.datediff("_last", "_first") / (F.col("purchase_days") - 1)).cast("double")
        .alias("mean_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"))


def cohort_retention(fact: DataFrame, tasks: int | None = None) -> DataFrame:
    """Active customers per first-purchase quarter cohort and quarter offset.

    ``tasks`` deals the orders out by customer into so many tasks."""
    active = fact.select("order_id", "customer_id", quarter_start("order_date").alias("q"))
    if tasks is not None:
        active = by_customer(active.distinct(), tasks)
    active = active.select("customer_id", "q").distinct()
    checkpoint_dir(fact.sparkSession)
    active = active.checkpoint(eager=True)
    first = active.groupBy("customer_id").agg(F.min("q").alias("cohort_start"))
    sized = first.groupBy("cohort_start").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(first, "customer_id")
    counts = (joined.groupBy("cohort_start",
                             quarters_between("q", "cohort_start").alias("quarters_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    out = join_small(counts, sized, "cohort_start")
    return out.select("cohort_start", "quarters_since", "active_customers", "cohort_size")


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders per store and year by their number of fact lines and of
    distinct categories."""
    per_order = fact.groupBy("store_id", F.year("order_date").alias("year"), "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("category_name").alias("categories"))
    return per_order.groupBy("store_id", "year", "lines", "categories").agg(
        F.count(F.lit(1)).alias("orders"))


def late_order_versions(orders: DataFrame, min_days: int = 30) -> DataFrame:
    """Extracted order versions changed at least ``min_days`` after the
    order date, per store and UTC month of change, with the typical and
    longest delay; a monitor of how late corrections reach the extract."""
    changed = utc_wall_clock("updated_at").cast("date")
    delay = F.datediff(changed, F.col("order_date"))
    late = (orders.dropDuplicates(["order_id", "updated_at"])
            .select("store_id", F.trunc(changed, "month").alias("change_month"),
                    delay.alias("delay_days"))
            .where(F.col("delay_days") >= min_days))
    return late.groupBy("store_id", "change_month").agg(
        F.count(F.lit(1)).alias("versions"),
        F.avg("delay_days").cast("double").alias("mean_delay_days"),
        F.max("delay_days").cast("int").alias("max_delay_days"))


def order_fulfilment_by_store(current_orders: DataFrame) -> DataFrame:
    """Orders per quarter and store by how they ended, how many were late
    and how many days they took to ship.

    ``current_orders`` holds one row per order.  Orders without a date are left
    out; a completed order is late when it shipped after its required date.
    """
    completed = F.col("order_status") == 4
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    return (current_orders.where("order_date IS NOT NULL")
            .groupBy(F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"), "store_id")
            .agg(F.count(F.lit(1)).alias("orders"), count(completed, "completed"),
                 count(F.col("order_status") == 3, "rejected"), count(F.col("order_status").isin(1, 2), "open"),
                 count(completed & (F.col("shipped_date") > F.col("required_date")), "late"),
                 F.avg(F.when(completed, F.datediff("shipped_date", "order_date"))).alias("mean_days_to_ship")))
