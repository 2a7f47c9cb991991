"""Benchmark items inside documents, by size-partitioned containment search.

An item is contained in a document when the document has at least a given
share of the item's word shingles.  Items are partitioned by the size of
their shingle sets.  Each partition keeps a MinHash sketch per item: its
smallest shingle hashes, one more than an item of that size may miss.  So a
document that contains an item has at least one hash of its sketch, however
long the document is, and no item is overlooked.  Documents with such a hash
are candidates; for them the shared shingles are counted exactly.

The documents meet the sketches through a bit table of fixed size, whatever
the size of the benchmark, and only shingles that are in it leave a task.

An item of fewer words than a shingle is one shingle as a whole.  For such items
documents are also cut into shingles of the items' own lengths, so they are
found wherever their words stand in a row.

Odd input: a null or blank text has no shingles, is never found and contains
nothing; rows that repeat an id count as one; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.shingles import shingle_set
from spokewise.session import join_path, work_dir

#: Bits of a table, as a power of two: 8 MB.
TABLE_BITS = 26


def sketch_size(n: int, percent: int) -> int:
    """Hashes to keep for an item of ``n`` shingles: as many as the largest item
    of its partition (sizes up to the next power of two) may miss, and one."""
    largest = 1 << (n - 1).bit_length()
    return min(n, largest * (100 - percent) // 100 + 1)


def _item_shingles(items: DataFrame, words: int, percent: int) -> DataFrame:
    """(item_id, n, length, shingle, sketch) with ``length`` the words of a shingle
    and ``sketch`` true for the smallest hashes."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if n := len(found := shingle_set(text, words)):
                    yield pa.record_batch(
                        [pa.array([item] * n, pa.int64()), pa.array([n] * n, pa.int64()),
                         pa.array([min(words, len(text.encode().split()))] * n, pa.int64()),
                         pa.array(found.view(np.int64)),
                         pa.array(np.arange(n) < sketch_size(n, percent))],
                        names=["item_id", "n", "length", "shingle", "sketch"])

    return items.mapInArrow(explode, "item_id long, n long, length long, shingle long, sketch boolean")


def _bit_table(shingles: DataFrame) -> np.ndarray:
    """A table with the bits set that the low bits of the ``shingle`` hashes name."""
    at = F.col("shingle").bitwiseAND((1 << TABLE_BITS) - 1)
    words = (shingles.select(F.shiftright(at, 6).alias("word"),
                             F.expr("shiftleft(1L, int(shingle & 63))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def _in_table(table: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    at = shingles & np.uint64((1 << TABLE_BITS) - 1)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80,
               id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` of every item in ``items`` with at
    least ``percent`` hundredths of its ``words``-word shingles in a document."""
    spark = docs.sparkSession
    folder = work_dir(spark, "benchmark")
    items = items.select(F.col(item_id_col).cast("long"), F.col(item_text_col)).dropDuplicates([item_id_col])
    _item_shingles(items, words, percent).write.parquet(join_path(folder, "items"))
    index = spark.read.parquet(join_path(folder, "items"))
    sketches = spark.sparkContext.broadcast(_bit_table(index.where("sketch")))
    everything = spark.sparkContext.broadcast(_bit_table(index))
    lengths = [r["length"] for r in index.select("length").distinct().collect()]  # at most ``words``

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hits = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shingles = np.concatenate([np.empty(0, np.uint64), *(shingle_set(text, k) for k in lengths)])
                if _in_table(sketches.value, shingles).any():
                    hits.append(shingles[_in_table(everything.value, shingles)].view(np.int64))
                    ids += [doc] * len(hits[-1])
            yield pa.record_batch([pa.array(ids, pa.int64()),
                                   pa.array(np.concatenate([np.empty(0, np.int64), *hits]))],
                                  names=["doc_id", "shingle"])

    found = (docs.select(F.col(id_col).cast("long"), F.col(text_col))
             .mapInArrow(search, "doc_id long, shingle long").distinct())
    return (found.join(index.select("item_id", "n", "shingle"), "shingle")
            .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("shared"), F.first("n").alias("n"))
            .where(100 * F.col("shared") >= percent * F.col("n"))
            .select("doc_id", "item_id", (F.col("shared") / F.col("n")).alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that contain none of ``items``."""
    found = find_items(docs, items, id_col=id_col, **options).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(found, id_col, "left_anti")
