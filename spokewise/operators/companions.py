"""Items most typically bought together, from sparse pair counts.

Only pairs that really share a basket are ever counted: each basket lists its
own pairs once, tasks combine their counts before the shuffle, and no
item-by-item matrix exists.  A basket is one order, so its pairs are bounded by
the order's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.joins import join_small
from spokewise.session import checkpoint_dir


def fraction_digits(numerator: str, denominator: str) -> list[Column]:
    """Sort keys that order fractions of at most one exactly.

    The two columns hold the first 12 and the next 12 decimal digits.
    Different fractions with denominators up to 10^12 differ within these 24
    digits, while a double would tie some of them.
    """
    scaled = f"cast({numerator} AS decimal(19, 0)) * cast(1000000000000 AS decimal(13, 0))"
    rest = f"cast({scaled} % {denominator} AS decimal(19, 0)) * cast(1000000000000 AS decimal(13, 0))"
    return [F.expr(f"({scaled}) div {denominator}"), F.expr(f"({rest}) div {denominator}")]


def pair_counts(basket_df: DataFrame) -> DataFrame:
    """(item, other, together) for every pair of items in one basket, item
    first in sort order; a pair of an item with itself counts its baskets."""
    firsts = basket_df.select("items", F.posexplode("items").alias("at", "item"))
    pairs = firsts.select("item", F.explode(F.slice("items", F.col("at") + 1, F.size("items"))).alias("other"))
    return pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("together"))


def companions(basket_df: DataFrame, top: int = 5) -> DataFrame:
    """(item, rank, companion, together, similarity): for each item, the
    ``top`` others by the share of baskets with either that hold both.

    Shares are compared exactly; ties go to the smaller companion.  Items
    never sold with another have no rows.
    """
    checkpoint_dir(basket_df.sparkSession)
    counts = pair_counts(basket_df).checkpoint(eager=True)  # read three times below
    alone = counts.where("item = other").select("item", F.col("together").alias("baskets"))
    pairs = counts.where("item != other")
    both_ways = pairs.unionByName(pairs.select(F.col("other").alias("item"), F.col("item").alias("other"), "together"))
    both_ways = join_small(both_ways, alone, "item")
    both_ways = join_small(both_ways, alone.withColumnsRenamed({"item": "other", "baskets": "other_baskets"}), "other")
    shares = both_ways.withColumn("either", F.expr("baskets + other_baskets - together"))
    best = Window.partitionBy("item").orderBy(*[k.desc() for k in fraction_digits("together", "either")], "other")
    return (shares.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("item", "rank", F.col("other").alias("companion"), "together",
                    (F.col("together") / F.col("either")).alias("similarity")))
