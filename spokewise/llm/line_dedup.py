"""Removal of lines that many documents share, with levelled runs of line hashes.

What is known of lines lies in runs: tables sorted by line hash, with the
number of documents that hold the line and the largest of their ids.
Documents come in batches of falling id ranges.  A batch is merged against
the runs: lines already known from enough documents are settled (their last
document has been seen) and are left out by an anti-join; for the others the
batch adds a run of its own.  When a level has ``FANOUT`` runs they are
compacted into one run of the next level, so a hash is rewritten only a
logarithmic number of times.

A line's key is the line without ASCII white space at its ends and with A-Z
in lower case.

Odd input: a null text counts as one empty line, and a null id as the
smallest; rows that repeat an id count as one document; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.joins import join_small
from spokewise.session import join_path, work_dir

_SPACE = b" \t\n\x0b\x0c\r"
FANOUT = 4
SMALLEST = -(1 << 63)


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line's key, or None if it has under ``min_chars`` code points."""
    key = line.strip(_SPACE)
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.lower())


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, line): the distinct keys of each document's long lines."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = {line_key(x, min_chars) for x in (text or "").encode().split(b"\n")} - {None}
                ids += [doc] * len(found)
                lines += found
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())],
                                  names=["doc_id", "line"])

    return docs.select("doc_id", "text").mapInArrow(keys, "doc_id long, line binary")


class LineRuns:
    """Levelled runs of (line, n_docs, last_doc) in a shared folder."""

    def __init__(self, spark, folder: str, min_docs: int):
        self.spark, self.folder, self.min_docs = spark, folder, min_docs
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _store(self, run: DataFrame, level: int) -> None:
        self._written += 1
        path = join_path(self.folder, f"run-{self._written}-level-{level}")
        run.sortWithinPartitions("line").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def lines(self, paths: list[str] | None = None) -> DataFrame | None:
        """What the runs know of each line, merged."""
        paths = paths if paths is not None else [p for level in self.levels for p in level]
        if not paths:
            return None
        return self.spark.read.parquet(*paths).groupBy("line").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, batch: DataFrame) -> None:
        """Add the (doc_id, line) pairs of a batch whose ids lie below all earlier ones."""
        known = self.lines()
        own = batch.groupBy("line").agg(F.countDistinct("doc_id").alias("n_docs"),
                                        F.max("doc_id").alias("last_doc"))
        if known is not None:
            settled = known.where(F.col("n_docs") >= self.min_docs).select("line")
            own = own.join(settled, "line", "left_anti")
        self._store(own, 0)
        level = 0
        while len(self.levels[level]) >= FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._store(self.lines(full), level + 1)
            level += 1


def common_lines(docs: DataFrame, min_chars: int, min_docs: int, batches: int) -> DataFrame:
    """(doc_id, drop): keys of the lines that each of ``docs`` (doc_id, text) has to lose."""
    spark = docs.sparkSession
    folder = work_dir(spark, "lines")
    bounds = docs.select(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)], 1000)
                         ).first()[0] or []
    later = sum((F.when(F.col("doc_id") <= b, 1).otherwise(0) for b in bounds), F.lit(0))
    pairs_path = join_path(folder, "pairs")
    (_line_keys(docs, min_chars).withColumn("batch", later)
     .write.partitionBy("batch").parquet(pairs_path))
    pairs = spark.read.schema("doc_id long, line binary, batch int").parquet(pairs_path)
    runs = LineRuns(spark, folder, min_docs)
    for batch in range(batches):
        runs.add(pairs.where(F.col("batch") == batch).select("doc_id", "line"))
    common = join_path(folder, "common")
    runs.lines().where(F.col("n_docs") >= min_docs).select("line", "last_doc").write.parquet(common)
    # One line may stand in a third of all documents: where few lines are common they go to the pairs.
    return (join_small(pairs, spark.read.schema("line binary, last_doc long").parquet(common), "line").where(F.col("doc_id") < F.col("last_doc"))
            .groupBy("doc_id").agg(F.collect_set("line").alias("drop")))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    Such a line of ``min_chars`` code points or more stays only in the largest
    id that holds it.  Returns a row for each row of ``docs`` with its columns as
    the struct ``row``, and ``text`` (the lines that stay), ``n_lines`` (before
    dropping) and ``n_dropped``.
    """
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def strip(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, drops):
            lines = (text or "").encode().split(b"\n")
            drop = set() if drop is None else set(drop)
            kept = [x for x in lines if line_key(x, min_chars) not in drop] if drop else lines
            out.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    rows = docs.select(F.struct(*docs.columns).alias("row"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(SMALLEST)).alias("doc_id"))
    text = F.col("row").getField(text_col)
    drops = common_lines(rows.select("doc_id", text.alias("text")), min_chars, min_docs, batches)
    return (rows.join(drops, "doc_id", "left").withColumn("kept", strip(text, "drop"))
            .select("row", "kept.*"))


def replace_common_lines(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars",
                         **options) -> DataFrame:
    """``docs`` with all its columns, ``text_col`` without common lines and
    ``length_col``, if there is one, brought up to date."""
    cleaned = drop_common_lines(docs, text_col=text_col, **options)
    new = {text_col: F.col("text"), length_col: F.length("text").cast("long")}
    return cleaned.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
