"""What customers buy one after another: sequential patterns over purchase days."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import checkpoint_dir

#: Patterns may be of any length.
UNLIMITED = 2 ** 31 - 1
#: Items in the rests of all histories behind one pattern, up to which a single task
#: extends the pattern; longer ones are extended by all tasks together.
LOCAL_ITEMS = 1_000_000


def purchase_histories(fact: DataFrame, customer_col: str = "customer_id", day_col: str = "order_date",
                       item_col: str = "category_name") -> DataFrame:
    """(customer, sequence): a set of items per purchase day, in time order.

    Copies collapse before the shuffle.  A history has at most one set per
    calendar day, however many orders the customer placed.
    """
    days = (fact.where(F.col(item_col).isNotNull()).groupBy(customer_col, day_col)
            .agg(F.sort_array(F.collect_set(item_col)).alias("items")))
    return (days.groupBy(customer_col).agg(F.sort_array(F.collect_list(F.struct(day_col, "items"))).alias("days"))
            .select(customer_col, F.col("days.items").alias("sequence")))


def purchase_sequences(histories: DataFrame, min_support: float = 0.2, min_steps: int = 2,
                       local_items: int = LOCAL_ITEMS) -> DataFrame:
    """(pattern, freq, support) of every sequence of ``min_steps`` or more
    item sets that at least ``min_support`` of the histories contain.

    The steps of a pattern lie on different days, others may lie between.
    The threshold is exact: the smallest count that meets it in decimal
    arithmetic is handed to the miner half a history below.
    """
    checkpoint_dir(histories.sparkSession)
    histories = histories.select("sequence").checkpoint(eager=True)
    n = histories.count()
    least = max(1, ceil(Decimal(str(min_support)) * n))
    found = PrefixSpan(minSupport=(least - 0.5) / max(n, 1), maxPatternLength=UNLIMITED,
                       maxLocalProjDBSize=local_items, sequenceCol="sequence").findFrequentSequentialPatterns(histories)
    return (found.where(F.size("sequence") >= min_steps)
            .select(F.transform("sequence", lambda step: F.sort_array(step)).alias("pattern"), "freq",
                    (F.col("freq") / F.lit(n)).alias("support")))
