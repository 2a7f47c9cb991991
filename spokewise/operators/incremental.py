"""Keyed Parquet tables that take merges instead of full rewrites.

A :class:`KeyedTable` is cut into ranges of a numeric key
(``key_range = floor(key / range_size)``).  Order ids ascend with time, so
a batch of changed orders touches few ranges, and a merge reads and
rewrites only those.  Every merge writes the new contents of its ranges
into a folder of its own, which counts once Spark has marked it complete;
a range is read from the latest complete merge that wrote it.  A run that
stops half-way therefore leaves the table as it was.  Merges are idempotent
as well — the rows a batch yields do not depend on whether it was applied
before — so running the batch again completes it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import utc_wall_clock
from spokewise.operators.current import latest_orders
from spokewise.session import delete_path, join_path, list_dir, path_exists

RANGE_COL = "key_range"
DEFAULT_RANGE_SIZE = 100_000


class KeyedTable:
    """A Parquet table at ``path``, stored by ranges of ``range_key``.

    Rows without a ``range_key`` are not kept.  Any number of readers may run
    beside one writer.  Copies of a range that a later merge has replaced are
    removed during the writer's next merge if this object wrote them; those
    of earlier runs stay until someone removes what :meth:`superseded` lists.
    """

    def __init__(self, spark: SparkSession, path: str, range_key: str,
                 range_size: int = DEFAULT_RANGE_SIZE):
        self.spark, self.path, self.range_key, self.range_size = spark, path, range_key, range_size
        self._merges: dict[str, list[int]] = {}   # ranges in each complete merge
        self._own: set[str] = set()               # merges written by this object

    def _with_range(self, df: DataFrame) -> DataFrame:
        return df.withColumn(RANGE_COL, F.floor(F.col(self.range_key) / self.range_size).cast("long"))

    def _folder(self, merge: str, key_range: int) -> str:
        return join_path(self.path, merge, f"{RANGE_COL}={key_range}")

    def _ranges(self) -> dict[int, str]:
        """The folder that holds each range now."""
        for merge, _ in list_dir(self.spark, self.path):
            if merge.startswith("merge=") and merge not in self._merges:
                inside = [name for name, _ in list_dir(self.spark, join_path(self.path, merge))]
                if "_SUCCESS" in inside:
                    self._merges[merge] = [int(name.split("=")[1]) for name in inside
                                           if name.startswith(f"{RANGE_COL}=")]
        return {r: self._folder(merge, r) for merge in sorted(self._merges) for r in self._merges[merge]}

    def exists(self) -> bool:
        return bool(self._ranges())

    def _live(self, df: DataFrame) -> DataFrame:
        """Rows that are not range markers (a marker has a NULL range key)."""
        return df.where(F.col(self.range_key).isNotNull())

    def read(self) -> DataFrame:
        """Current contents."""
        return self._live(self.spark.read.parquet(*self._ranges().values()))

    def _read_ranges(self, ranges: list[int]) -> DataFrame:
        stored = self._ranges()
        folders = [stored[r] for r in ranges if r in stored]
        if folders:
            return self._live(self.spark.read.parquet(*folders))
        return self.spark.read.parquet(next(iter(stored.values()))).where(F.lit(False))

    def ranges_of(self, keys: DataFrame) -> list[int]:
        """Range numbers holding the ``range_key`` values of ``keys``."""
        return sorted(r[0] for r in self._with_range(self._live(keys.select(self.range_key)))
                      .select(RANGE_COL).distinct().collect())

    def within(self, ranges: list[int]) -> Column:
        """Whether a row's ``range_key`` lies in the given sorted ranges, as
        comparisons that a Parquet scan can test on its statistics."""
        spans: list[list[int]] = []
        for r in ranges:
            if spans and spans[-1][1] == r:
                spans[-1][1] = r + 1
            else:
                spans.append([r, r + 1])
        inside = F.lit(False)
        for first, end in spans:
            key = F.col(self.range_key)
            inside = inside | ((key >= first * self.range_size) & (key < end * self.range_size))
        return inside

    def read_for(self, keys: DataFrame) -> DataFrame:
        """Rows whose ``range_key`` appears in ``keys``, reading only the
        ranges that hold them."""
        key = keys.select(self.range_key).distinct()
        return self._read_ranges(self.ranges_of(keys)).join(key, self.range_key, "left_semi")

    def superseded(self) -> list[str]:
        """Folders of ranges that a later merge has replaced."""
        current = set(self._ranges().values())
        stored = [self._folder(merge, r) for merge, ranges in self._merges.items() for r in ranges]
        return [folder for folder in stored if folder not in current]

    def _remove_own_superseded(self) -> None:
        replaced = set(self.superseded())
        for merge in self._own:
            for r in [r for r in self._merges[merge] if self._folder(merge, r) in replaced]:
                delete_path(self.spark, self._folder(merge, r))
                self._merges[merge].remove(r)

    def _write(self, rows: DataFrame, ranges: list[int]) -> None:
        """Make ``rows`` the whole contents of ``ranges`` in one step."""
        self._remove_own_superseded()
        taken = [int(name.split("=")[1]) for name, _ in list_dir(self.spark, self.path)
                 if name.startswith("merge=")]
        merge = f"merge={max(taken, default=0) + 1:012d}"
        # A marker row per range, which readers skip, stands for ranges left empty.
        markers = self.spark.createDataFrame([(r,) for r in ranges], f"{RANGE_COL} long").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields], RANGE_COL)
        (self._with_range(self._live(rows)).unionByName(markers).hint("rebalance", RANGE_COL)
         .write.partitionBy(RANGE_COL).parquet(join_path(self.path, merge)))
        self._ranges()
        self._own.add(merge)

    def create(self, df: DataFrame) -> None:
        """Replace the whole contents by ``df``, which may come from the table
        itself: ``create(read())`` gathers the ranges of many merges in one."""
        self._write(df, sorted({0, *self._ranges()}))

    def merge(self, touched: DataFrame,
              rewrite: Callable[[DataFrame], DataFrame],
              empty: DataFrame | None = None) -> int:
        """Rewrite the ranges holding any ``range_key`` value of ``touched``.

        ``rewrite`` receives the current rows of those ranges and returns
        their new rows; returns the number of ranges rewritten.  Before the
        table exists it receives ``empty`` (a frame with the table's columns
        and no rows).
        """
        ranges = self.ranges_of(touched)
        if not ranges:
            return 0
        if self.exists():
            current = self._read_ranges(ranges)
        elif empty is not None:
            current = empty.limit(0)
        else:
            raise ValueError(f"no table at {self.path} and no empty frame given")
        self._write(rewrite(current), ranges)
        return len(ranges)

    def replace_rows(self, changed_keys: DataFrame, new_rows: DataFrame,
                     on: Sequence[str]) -> int:
        """Delete rows matching ``changed_keys`` on ``on`` and add ``new_rows``."""
        keys = changed_keys.select(*on).distinct()
        touched = keys.select(self.range_key).union(new_rows.select(self.range_key))

        def rewrite(current: DataFrame) -> DataFrame:
            return current.join(keys, list(on), "left_anti").unionByName(new_rows)
        return self.merge(touched, rewrite, empty=new_rows)


class BatchLog:
    """A Parquet table that only grows: every batch of rows has a folder of its
    own, named for its number, which counts once Spark has marked it complete.
    Writing a batch again replaces an attempt that stopped half-way."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _folder(self, number: int) -> str:
        return join_path(self.path, f"batch={number}")

    def batches(self) -> list[int]:
        """Numbers of the complete batches, in order."""
        numbers = (int(name.split("=")[1]) for name, _ in list_dir(self.spark, self.path)
                   if name.startswith("batch="))
        return sorted(n for n in numbers if path_exists(self.spark, join_path(self._folder(n), "_SUCCESS")))

    def write(self, rows: DataFrame, number: int) -> None:
        """Store ``rows`` as a batch; each row carries its number as ``batch``."""
        rows.withColumn("batch", F.lit(number).cast("long")).write.mode("overwrite").parquet(self._folder(number))

    def read(self, numbers: Sequence[int]) -> DataFrame:
        """The rows of the given batches, of which there is at least one."""
        return self.spark.read.parquet(*[self._folder(n) for n in numbers])


def upsert_latest_orders(table: KeyedTable, changes: DataFrame) -> int:
    """Merge order header versions: per order_id the version with the
    greatest updated_at wins, new orders are inserted, copies count once."""
    cols = [c for c in changes.columns if c != "order_id"]

    def rewrite(current: DataFrame) -> DataFrame:
        return latest_orders(current.unionByName(changes), cols)
    return table.merge(changes.select("order_id"), rewrite, empty=changes)


def apply_deltas(table: KeyedTable, deltas: DataFrame, key: Sequence[str],
                 measures: Sequence[str], batch_id: int) -> int:
    """Add per-key ``measures`` deltas of micro-batch ``batch_id``, once.

    Each stored row carries ``last_batch``, the latest batch applied to it;
    a key already at ``batch_id`` is left alone, so replaying a batch after
    a failure never counts twice.  Rows whose measures fall to zero are
    kept (as markers) and filtered out by readers.
    """
    key = list(key)
    d = deltas.select(*key, *[F.col(m).alias(f"_d_{m}") for m in measures])
    empty = deltas.select(*key, *measures, F.lit(0).cast("long").alias("last_batch"))

    def rewrite(current: DataFrame) -> DataFrame:
        both = current.join(d, key, "full_outer")
        fresh = F.coalesce(F.col("last_batch"), F.lit(-1)) < batch_id
        has_delta = F.col(f"_d_{measures[0]}").isNotNull()
        cols = [F.when(fresh & has_delta,
                       F.coalesce(F.col(m), F.lit(0)) + F.coalesce(F.col(f"_d_{m}"), F.lit(0)))
                .otherwise(F.col(m)).cast(deltas.schema[m].dataType).alias(m) for m in measures]
        last = F.when(fresh & has_delta, F.lit(batch_id)).otherwise(F.col("last_batch"))
        return both.select(*key, *cols, last.cast("long").alias("last_batch"))
    return table.merge(deltas.select(table.range_key), rewrite, empty=empty)


def upsert_rows(table: KeyedTable, changes: DataFrame, key: Sequence[str]) -> int:
    """Replace the row of every key in ``changes`` by its change row (copies
    count once) and insert unknown keys; other rows stay."""
    dedup = changes.dropDuplicates(list(key))
    return table.replace_rows(dedup, dedup, key)


class WatermarkedStage:
    """Staged order headers kept current by merging rows changed since the
    last load.  The watermark, the greatest updated_at staged, is stored beside
    the table after each merge: one small folder per mark, named for its value,
    which counts once Spark has marked it complete.  A run stopped at any point
    resumes from the last complete mark; rows at or below it are never taken
    again, and re-merging rows already staged changes nothing."""

    def __init__(self, spark: SparkSession, path: str, range_size: int = DEFAULT_RANGE_SIZE):
        self.spark = spark
        self.table = KeyedTable(spark, join_path(path, "orders"), "order_id", range_size)
        self.mark_path = join_path(path, "_watermark")

    def watermark(self) -> int | None:
        """Greatest staged updated_at in microseconds, None before the first load."""
        marks = [int(name) for name, is_folder in list_dir(self.spark, self.mark_path) if is_folder]
        for mark in sorted(marks, reverse=True):
            if path_exists(self.spark, join_path(self.mark_path, str(mark), "_SUCCESS")):
                return mark
        return None

    def _store_mark(self, micros: int) -> None:
        (self.spark.createDataFrame([(micros,)], "updated_at_micros long").coalesce(1)
         .write.mode("overwrite").json(join_path(self.mark_path, str(micros))))

    def above_watermark(self, arrived: DataFrame) -> DataFrame:
        """The arrived rows that no earlier run has taken."""
        mark = self.watermark()
        return arrived if mark is None else arrived.where(
            F.col("updated_at") > F.timestamp_micros(F.lit(mark)))

    def run(self, arrived: DataFrame) -> int:
        """Merge the arrived rows above the watermark; returns rows taken."""
        rows = self.above_watermark(arrived).persist()
        stats = rows.agg(F.count(F.lit(1)).alias("n"),
                         F.max(F.unix_micros("updated_at")).alias("m")).first()
        if stats["n"] == 0:
            rows.unpersist()
            return 0
        if self.table.exists():
            upsert_latest_orders(self.table, rows)
        else:
            cols = [c for c in rows.columns if c != "order_id"]
            self.table.create(latest_orders(rows, cols))
        self._store_mark(int(stats["m"]))
        rows.unpersist()
        return int(stats["n"])

    def read(self) -> DataFrame:
        return self.table.read()


def before(ts_col: str, boundary: str):
    """``ts_col`` earlier than a UTC wall-clock boundary such as '2018-01-01'."""
    return utc_wall_clock(ts_col) < F.lit(boundary).cast("timestamp_ntz")


def utc_month(ts_col: str):
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_wall_clock(ts_col).cast("date"), "month")


def utc_day(ts_col: str):
    """UTC calendar day of a timestamp."""
    return utc_wall_clock(ts_col).cast("date")


__all__ = ["BatchLog", "KeyedTable", "WatermarkedStage", "upsert_latest_orders", "upsert_rows",
           "before", "utc_month", "utc_day"]
