"""Monthly demand per category: the season of all, the share of each.

A category sells too little in a month for a steady season of its own.  So the
expected units of a month are last year's total of that month over all
categories, times the yearly growth, times the category's share of the last
twelve months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import month_diff
from spokewise.session import checkpoint_dir


def _months_after(month: dt.date, n: int) -> dt.date:
    at = month.year * 12 + month.month - 1 + n
    return dt.date(at // 12, at % 12 + 1, 1)


def _expected(monthly: DataFrame, starts: list[dt.date]) -> DataFrame:
    """(start, category_name, month, forecast) for the three months from each
    of ``starts``, from the months before it alone."""
    before = monthly.select("*", F.explode(F.filter(
        F.array(*map(F.lit, starts)), lambda start: F.col("month") < start)).alias("start"))
    before = before.withColumn("back", month_diff("start", "month"))
    recent = F.sum(F.when(F.col("back") <= 12, F.col("units")))
    total = before.groupBy("start").agg(
        recent.alias("recent"), F.max("back").alias("history"),
        F.sum(F.when(F.col("back").between(13, 24), F.col("units"))).alias("earlier"),
        *[F.sum(F.when(F.col("back") == 12 - k, F.col("units"))).alias(f"season_{k}") for k in range(3)])
    growth = F.when((F.col("history") >= 24) & (F.col("earlier") > 0), F.col("recent") / F.col("earlier")).otherwise(1.0)
    mean = F.col("recent") / F.least("history", F.lit(12))  # for a month that has no last year
    months = F.array(*[F.struct(F.add_months("start", k).cast("date").alias("month"),
                                F.coalesce(F.when(F.col("history") >= 12 - k, F.coalesce(f"season_{k}", F.lit(0))) * growth, mean)
                                .alias("all")) for k in range(3)])
    shares = before.groupBy("start", "category_name").agg(recent.alias("own"))
    return (total.select("start", "recent", F.inline(months)).join(shares, "start")
            .select("start", "month", "category_name", F.when(F.col("recent") > 0, F.greatest(
                F.col("all") * F.col("own") / F.col("recent"), F.lit(0.0))).alias("forecast")))


def demand_forecast(fact: DataFrame) -> DataFrame:
    """(month, category_name, forecast, units) for the latest quarter with
    sales, forecast from what was known before it, and for the next one.

    ``units`` is what was sold, NULL in the next quarter.  A category without
    earlier sales is expected to sell nothing.  No lines give no rows.
    """
    checkpoint_dir(fact.sparkSession)
    # One row per month and category from here on.
    monthly = (fact.groupBy(F.trunc("order_date", "month").alias("month"), "category_name")
               .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")).checkpoint(eager=True))
    last = monthly.agg(F.max("month")).first()[0] or dt.date(1970, 1, 1)
    quarter = _months_after(last, -((last.month - 1) % 3))
    following = _months_after(quarter, 3)
    months = F.array(*[F.lit(_months_after(quarter, k)) for k in range(6)])
    rows = monthly.select("category_name").distinct().select("category_name", F.explode(months).alias("month"))
    known = F.when(F.col("month") < following, F.coalesce("units", F.lit(0)))
    return (rows.join(_expected(monthly, [quarter, following]), ["month", "category_name"], "left")
            .join(monthly, ["month", "category_name"], "left")
            .select("month", "category_name", F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
                    known.cast("long").alias("units")))
