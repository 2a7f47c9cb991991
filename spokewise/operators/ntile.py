"""Exact NTILE over a total order without a single-partition window.

``F.ntile(n).over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned on the sort key, sorted within each
partition and numbered; the numbers are fixed by a reliable checkpoint
(range bounds come from sampling, so a recomputation could move them).
Per-partition counts, one small row per partition and group, then give
each partition its offset, and the global rank gives the bucket with
NTILE's rule: n rows split into consecutive buckets whose sizes differ by
at most one, the first n mod k buckets holding the extra rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.joins import join_small
from spokewise.session import checkpoint_dir

_P, _I, _C, _FIRST, _OFF, _N, _R = ("_nt_p", "_nt_i", "_nt_c", "_nt_first",
                                    "_nt_off", "_nt_n", "_nt_rank")


def _bucket(rank: Column, n: Column, buckets: int) -> Column:
    """NTILE bucket (1-based) of 0-based ``rank`` among ``n`` rows."""
    q = F.floor(n / buckets).cast("long")
    r = (n % buckets).cast("long")
    big = r * (q + 1)
    return F.when(rank < big, F.floor(rank / (q + 1)) + 1).otherwise(
        r + F.floor((rank - big) / F.greatest(q, F.lit(1))) + 1).cast("int")


def global_rank(df: DataFrame, order_by: Sequence[Column],
                partition_by: Sequence[str] = (),
                num_partitions: int | None = None) -> DataFrame:
    """``df`` with ``_nt_rank`` (0-based row number in the order, within each
    group of ``partition_by``) and ``_nt_n`` (rows in the group).

    ``order_by`` must make the order total (end it with a unique key).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in partition_by] + list(order_by)
    ordered = (df.repartitionByRange(num_partitions, *keys)
               .sortWithinPartitions(*keys)
               .withColumn(_P, F.spark_partition_id())
               .withColumn(_I, F.monotonically_increasing_id()
                           - F.shiftleft(F.col(_P).cast("long"), 33)))
    ordered = ordered.checkpoint(eager=True)
    group = list(partition_by)
    stats = ordered.groupBy(_P, *group).agg(F.count(F.lit(1)).alias(_C),
                                            F.min(_I).alias(_FIRST))
    before = Window.partitionBy(*group).orderBy(_P).rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.select(
        _P, *group, _FIRST,
        F.coalesce(F.sum(_C).over(before), F.lit(0)).alias(_OFF),
        F.sum(_C).over(Window.partitionBy(*group)).alias(_N))
    # Without groups the stats hold one row per partition, a bound known in
    # advance; with groups their size is checked before broadcasting.
    ranked = (ordered.join(F.broadcast(stats), [_P]) if not group
              else join_small(ordered, stats, [_P, *group]))
    return ranked.select(
        *[c for c in df.columns],
        (F.col(_I) - F.col(_FIRST) + F.col(_OFF)).alias(_R), F.col(_N))


def ntile(df: DataFrame, buckets: int, order_by: Sequence[Column],
          out: str, partition_by: Sequence[str] = (),
          num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out``, the exact NTILE(``buckets``) bucket of each row in
    the total order ``order_by`` (within each ``partition_by`` group)."""
    ranked = global_rank(df, order_by, partition_by, num_partitions)
    return ranked.select(*df.columns,
                         _bucket(F.col(_R), F.col(_N), buckets).alias(out))
