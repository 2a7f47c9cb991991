"""Did customers buy what was suggested to them?"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import quarter_start


def suggestion_backtest(lines: DataFrame, suggest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Purchase rates, per category, of customers with and without a
    suggestion for it that had not bought it before.

    ``lines`` (customer_id, order_id, order_date, category_name) are cut at the
    start of their latest quarter.  ``suggest`` sees the lines before the cut
    only and returns (customer_id, category_name).  Customers with lines on
    both sides take part.

    Customers without a suggestion are never listed per category: their number
    is what remains of all taking part.
    """
    cut = quarter_start(F.lit(lines.agg(F.max("order_date")).first()[0]).cast("date"))
    before, after = lines.where(F.col("order_date") < cut), lines.where(F.col("order_date") >= cut)
    taking_part = (before.select("customer_id").distinct()
                   .join(after.select("customer_id").distinct(), "customer_id", "left_semi"))
    marked = lambda frame, name: frame.select("customer_id", "category_name", F.lit(1).alias(name)).distinct()
    key = ["customer_id", "category_name"]
    each = (marked(before, "owned").join(marked(after, "bought"), key, "full")
            .join(marked(suggest(before), "suggested"), key, "full").join(taking_part, "customer_id", "left_semi"))
    new = F.col("owned").isNull()
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    found = each.groupBy("category_name").agg(
        count(~new, "owners"), count(new & F.col("suggested").isNotNull(), "suggested"),
        count(new & F.col("suggested").isNotNull() & F.col("bought").isNotNull(), "suggested_bought"),
        count(new & F.col("suggested").isNull() & F.col("bought").isNotNull(), "others_bought"))
    none = F.lit(0).cast("long")
    of = lambda name: F.coalesce(name, none).alias(name)
    rate = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).alias(f"{whole}_rate")
    everyone = taking_part.count()
    return (before.select("category_name").distinct().join(found, "category_name", "left")
            .select("category_name", of("suggested"), of("suggested_bought"),
                    (everyone - F.coalesce("owners", none) - F.coalesce("suggested", none)).alias("others"), of("others_bought"))
            .where("suggested > 0 OR others > 0")
            .select("category_name", "suggested", "suggested_bought", rate("suggested_bought", "suggested"),
                    "others", "others_bought", rate("others_bought", "others")))
