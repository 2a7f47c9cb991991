"""Warehouse namespaces: stored tables replaced by each build.

Each build of a table is written to a new folder; only when it is complete
does the catalog entry move to it.  A build that stops at any point leaves
the table as it was, and running it again never meets old files.  Folders of
earlier versions stay until the store's retention rules remove them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokewise.session import join_path


@dataclass
class Warehouse:
    """Stored tables of one namespace."""

    spark: SparkSession
    namespace: str
    location: str | None = None
    create: bool = True

    def __post_init__(self):
        if self.create:
            loc = f" LOCATION '{self.location}'" if self.location else ""
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}`{loc}")

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def replace(self, name: str, df: DataFrame) -> int:
        """Store ``df`` as ``name``, replacing earlier contents; returns the
        rows written, read from the stored files' metadata."""
        root = self.location or self.spark.catalog.getDatabase(self.namespace).locationUri
        path = join_path(root, name, f"version-{uuid.uuid4().hex}")
        df.write.parquet(path)
        self._point(name, path)
        return self.spark.table(self.qualified(name)).count()

    def _point(self, name: str, path: str) -> None:
        """Make the table ``name`` read the files under ``path``."""
        catalog, table = self.spark.catalog, self.qualified(name)
        if catalog.tableExists(table):
            if self.table(name).schema == self.spark.read.parquet(path).schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
                catalog.refreshTable(table)
                return
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} has other columns and owns its files; drop it first")
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def table_names(self) -> list[str]:
        """Stored tables of the namespace; temporary views are not listed."""
        return sorted(t.name for t in self.spark.catalog.listTables(self.namespace)
                      if not t.isTemporary)


def read_namespace(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """{name: DataFrame} for every stored table of a namespace."""
    wh = Warehouse(spark, namespace, create=False)
    return {name: wh.table(name) for name in wh.table_names()}
