"""The operational source database: table discovery, full and partitioned
reads, ad-hoc queries and snapshots into staging.

Two sources share one interface.  :class:`JdbcSource` talks to a real
database through Spark's JDBC reader, whose executors read partitions in
parallel.  :class:`FolderSource` stands for a source whose tables have been
extracted as Parquet under their staged names (``schema_table``) next to a
``source_catalog`` table listing the source's tables; it serves tests and
air-gapped runs with the same code path.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.functions.labels import staged_name
from spokewise.session import join_path, path_exists

BASE_TABLE = "BASE TABLE"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType(), False),
    T.StructField("staged_table", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("row_count", T.LongType(), True),
])


@dataclass(frozen=True)
class RangePartitioning:
    """Read a table in ``num_partitions`` parallel ranges of a numeric
    column.  Bounds only set the stride: rows outside them, and NULLs,
    are read too."""

    column: str
    lower: int
    upper: int
    num_partitions: int

    def predicates(self) -> list[str]:
        """One condition per range; together they hold for every row once."""
        width = max(1, -(-(self.upper - self.lower) // self.num_partitions))
        cuts = [self.lower + k * width for k in range(1, self.num_partitions)]
        name = f"`{self.column}`"
        if not cuts:
            return ["true"]
        return [f"{name} < {cuts[0]} OR {name} IS NULL",
                *[f"{name} >= {a} AND {name} < {b}" for a, b in zip(cuts, cuts[1:])],
                f"{name} >= {cuts[-1]}"]


def staged_name_of(schema: str, table: str) -> str:
    """Python twin of :func:`spokewise.functions.labels.staged_name`."""
    return f"{schema}_{table}".replace(".", "_")


@dataclass
class JdbcSource:
    """A database reached through JDBC (driver jar on the classpath)."""

    spark: SparkSession
    url: str
    properties: dict = field(default_factory=dict)

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader

    def catalog(self) -> DataFrame:
        """(table_schema, table_name, table_type) from INFORMATION_SCHEMA."""
        df = self._reader().option(
            "query", "SELECT TABLE_SCHEMA, TABLE_NAME, TABLE_TYPE FROM INFORMATION_SCHEMA.TABLES").load()
        return df.toDF("table_schema", "table_name", "table_type")

    def has_table(self, schema: str, table: str) -> bool:
        return True

    def read_table(self, schema: str, table: str,
                   partitioning: RangePartitioning | None = None) -> DataFrame:
        reader = self._reader().option("dbtable", f"{schema}.{table}")
        if partitioning is not None:
            reader = (reader.option("partitionColumn", partitioning.column)
                      .option("lowerBound", str(partitioning.lower))
                      .option("upperBound", str(partitioning.upper))
                      .option("numPartitions", str(partitioning.num_partitions)))
        return reader.load()

    def query(self, sql: str) -> DataFrame:
        """Run ``sql`` at the database; Spark reads the result in parallel."""
        return self._reader().option("query", sql).load()


@dataclass
class FolderSource:
    """Source tables extracted as ``<folder>/<schema>_<table>.parquet``."""

    spark: SparkSession
    folder: str
    catalog_table: str = "source_catalog"

    def catalog(self) -> DataFrame:
        return self.spark.read.parquet(join_path(self.folder, f"{self.catalog_table}.parquet"))

    def _path(self, schema: str, table: str) -> str:
        return join_path(self.folder, f"{staged_name_of(schema, table)}.parquet")

    def has_table(self, schema: str, table: str) -> bool:
        return path_exists(self.spark, self._path(schema, table))

    def read_table(self, schema: str, table: str,
                   partitioning: RangePartitioning | None = None) -> DataFrame:
        """The whole table.  With ``partitioning`` each range is a scan of its
        own, whose condition skips row groups by their statistics."""
        whole = self.spark.read.parquet(self._path(schema, table))
        if partitioning is None:
            return whole
        return reduce(DataFrame.union, [whole.where(condition) for condition in partitioning.predicates()])

    def query(self, sql: str) -> DataFrame:
        """Run ``sql`` naming tables as ``schema.table``.

        The names are bound to private views for the length of the call, so
        catalog tables of the same names are neither read nor changed.
        """
        private = f"source_{uuid.uuid4().hex}"
        views = {}
        for schema, table in base_tables(self).collect():
            if self.has_table(schema, table):
                views[f"{schema}.{table}"] = view = f"{private}_{staged_name_of(schema, table)}"
                self.read_table(schema, table).createOrReplaceTempView(view)
        names = "|".join(re.escape(name) for name in sorted(views, key=len, reverse=True))
        try:
            # Quoted text is matched first and left as it is.
            return self.spark.sql(re.sub(rf"'(?:[^'\\]|\\.)*'|(?<![\w.])(?:{names})(?![\w.])",
                                         lambda m: views.get(m[0], m[0]), sql))
        finally:
            for view in views.values():
                self.spark.catalog.dropTempView(view)


def base_tables(source) -> DataFrame:
    """(table_schema, table_name) of every base table; views are left out.

    The type must equal 'BASE TABLE' exactly.
    """
    cat = source.catalog()
    return (cat.where(F.col("table_type") == F.lit(BASE_TABLE))
            .select("table_schema", "table_name").distinct())


def staged_table_names(source) -> DataFrame:
    """Base tables with their staging name and whether another base table
    would get the same name."""
    tables = base_tables(source).withColumn("staged_name", staged_name("table_schema", "table_name"))
    shared = (tables.groupBy("staged_name").agg(F.count(F.lit(1)).alias("_n")))
    return (tables.join(shared, "staged_name")
            .select("table_schema", "table_name", "staged_name",
                    (F.col("_n") > 1).alias("collides")))


def stage_tables(source, staging_dir: str,
                 partitioning: Mapping[str, RangePartitioning] | None = None) -> DataFrame:
    """Snapshot every base table into ``<staging_dir>/<staged>.parquet``.

    Colliding staged names are refused before anything is written, and
    none of the tables sharing a name is staged.  Each table replaces its
    old copy; its rows are counted from the written files' metadata.
    ``partitioning`` names, by ``schema.table``, the ranges in which large
    database tables are read in parallel.  The
    first failed load raises, so a run never continues on a mix of old and
    new staging; rerunning rewrites the same tables.  Returns one manifest row per base table.
    """
    spark = source.spark
    listed = sorted(tuple(r) for r in base_tables(source).collect())
    names = {t: staged_name_of(*t) for t in listed}
    counts = Counter(names.values())
    rows = []
    for schema, table in listed:
        name = names[(schema, table)]
        src = f"{schema}.{table}"
        if counts[name] > 1:
            rows.append((src, name, "collision", None))
            continue
        if not source.has_table(schema, table):
            rows.append((src, name, "absent", None))
            continue
        try:
            target = join_path(staging_dir, f"{name}.parquet")
            source.read_table(schema, table, (partitioning or {}).get(src)).write.mode("overwrite").parquet(target)
            rows.append((src, name, "staged", spark.read.parquet(target).count()))
        except Exception as exc:
            raise RuntimeError(f"staging {src} failed; later tables were not loaded") from exc
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def key_ranges(source, schema: str, table: str, column: str, num_partitions: int) -> RangePartitioning:
    """Ranges between the least and the greatest value of ``column``."""
    low, high = source.query(f"SELECT min({column}), max({column}) FROM {schema}.{table}").first()
    return RangePartitioning(column, int(low or 0), int(high or 0) + 1, num_partitions)


def control_totals(table: DataFrame) -> dict[str, int | None]:
    """Totals that differ when rows are lost, doubled or changed.

    Keys are the values of the first column; ``checksum`` adds up a hash of
    every whole row, so neither the order of rows nor their files matter.
    """
    key = F.col(table.columns[0])
    each = table.groupBy(key.alias("key")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)")).alias("checksum"))
    return each.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"), F.count("key").alias("distinct_keys"),
                    F.min("key").alias("min_key"), F.max("key").alias("max_key"), F.sum("checksum").alias("checksum")).first().asDict()


def stage_verified(source, tables: Sequence[tuple[str, str]], staging_dir: str,
                   partitioning: Mapping[str, RangePartitioning] | None = None) -> list[tuple[str, dict]]:
    """Stage ``tables`` (schema, name) and prove that each arrived whole.

    Tables named in ``partitioning`` (by ``schema.table``) are read in parallel
    ranges, the others as one.  Each replaces its old copy.  The control totals
    of what was staged are compared with the source's own; a difference raises
    an error that names it.  Returns the staged name and totals of each table.
    """
    report = []
    for schema, table in tables:
        name = staged_name_of(schema, table)
        path = join_path(staging_dir, f"{name}.parquet")
        source.read_table(schema, table, (partitioning or {}).get(f"{schema}.{table}")).write.mode("overwrite").parquet(path)
        wanted, staged = (control_totals(t) for t in (source.read_table(schema, table), source.spark.read.parquet(path)))
        wrong = [f"{k} {staged[k]} instead of {wanted[k]}" for k in wanted if staged[k] != wanted[k]]
        if wrong:
            raise RuntimeError(f"staged {schema}.{table} differs from its source: {', '.join(wrong)}")
        report.append((name, staged))
    return report
