"""Packing tokenized documents into training sequences of fixed length.

Sequences are planned on the histogram of piece lengths, never on the
pieces.  Patterns are combinations of at most three lengths that fill a
sequence exactly; non-negative least squares finds how often to repeat each
pattern so that together they use up the histogram.  The counts are rounded
down, short of what was fitted, so that pieces of all lengths are left over;
these are packed best-fit by decreasing length, again in groups of equal length.  The plan has a size bounded by the sequence length,
whatever the corpus.  Each piece is then numbered among those of its length
and looks up its place in the plan.

Odd input: a null text counts as empty and becomes a piece with only the end
token; repeated rows are packed once each; an empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.tokens import Encoder
from spokewise.session import work_dir

#: Share of its fitted repeats that each pattern gets; the rest keeps the left-over pieces mixed.
FITTED_SHARE = 0.7

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens: full ones after a first
    piece that holds the rest."""
    first = n % size or min(n, size)
    return [(0, first), *((at, size) for at in range(first, n, size))]


def pieces(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2,
           id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """The token pieces of each document, its end token included.

    ``ids`` holds little-endian unsigned 32-bit ids; with ``digest`` their
    CRC-32 stands in column ``ids_crc32`` instead.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids += end
                for k, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    part = ids[4 * start:4 * (start + length)]
                    for column, value in zip(columns, (doc, k, start, length,
                                                       zlib.crc32(part) if digest else part)):
                        column.append(value)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64() if digest else pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["doc_id", "piece", "start", "length", last])

    last = "ids_crc32" if digest else "ids"
    schema = PIECE_SCHEMA.replace("ids binary", "ids_crc32 long") if digest else PIECE_SCHEMA
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(encode, schema)


def full_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Rows (a, b, c), a >= b >= c, of ``lengths`` that sum to ``size``; 0 is no piece."""
    there = np.zeros(size + 1, bool)
    there[[0, *lengths]] = True
    a, b = np.meshgrid(np.flatnonzero(there), np.flatnonzero(there), indexing="ij")
    c = size - a - b
    good = (a >= b) & (b >= c) & (c >= 0) & there[np.clip(c, 0, size)]
    return np.stack([a[good], b[good], c[good]], axis=1)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeats whose total use of lengths is closest to ``histogram``.

    Long pieces weigh more, as short ones still fit anywhere.  Accelerated
    projected gradient on the sparse least-squares problem.
    """
    used, weights = patterns > 0, np.arange(len(histogram)) / len(histogram)
    def use(x):
        return np.bincount(patterns.ravel(), (x[:, None] * used).ravel(), len(histogram))

    def gradient(x):
        return ((weights * (use(x) - histogram))[patterns] * used).sum(1)

    probe = np.ones(len(patterns))
    for _ in range(15):  # largest eigenvalue, which bounds the step
        probe = ((weights * use(probe))[patterns] * used).sum(1)
        norm = np.linalg.norm(probe) or 1.0
        probe /= norm
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        following = np.maximum(0, y - gradient(y) / (1.05 * norm))
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        y, x = following + (before - 1) / t * (following - x), following
    return x


def plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of the sequences that hold a histogram of piece lengths.

    ``histogram[n]`` counts the pieces of ``n`` tokens; its last index is the
    sequence length.
    """
    size, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    found: list[tuple[tuple[int, ...], int]] = []
    patterns = full_patterns(np.flatnonzero(left), size)
    if len(patterns):
        whole = (FITTED_SHARE * repeat_counts(patterns, histogram.astype(float))).astype(np.int64)
        for k in np.argsort(-whole, kind="stable")[:np.count_nonzero(whole)]:
            parts = tuple(int(n) for n in patterns[k] if n)
            times = min(int(whole[k]), *(int(left[n]) // parts.count(n) for n in parts))
            if times:
                found.append((parts, times))
                for n in parts:
                    left[n] -= times
    return found + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on counts: equal sequences are filled together."""
    size = len(left) - 1
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for n in range(size, 0, -1):
        count = int(left[n])
        while count:
            room = next((r for r in range(n, size) if rooms.get(r)), size)
            if room == size:
                each = min(size // n, count)
                parts, there = (), count // each
            else:
                each = 1
                parts, there = rooms[room].pop()
            each = min(room // n, count)
            times = min(there, count // each)
            if room < size and there > times:
                rooms[room].append((parts, there - times))
            rooms.setdefault(room - each * n, []).append((parts + (n,) * each, times))
            count -= each * times
    return [group for groups in rooms.values() for group in groups]


def pack(items: DataFrame, size: int = 1024, order_by: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``items`` (with a ``length`` of 1 to ``size``) plus their ``sequence_id``
    and ``offset``: gapless places in sequences of at most ``size`` tokens.

    ``order_by`` names columns that tell the items apart.  ``items`` is read
    three times and should be a stored table.
    """
    spark = items.sparkSession
    histogram = np.zeros(size + 1, np.int64)
    for row in items.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect():
        histogram[row["length"]] = row["n"]
    slots, sequence = [], 0
    used = np.zeros(size + 1, np.int64)
    for parts, times in plan(histogram):
        offset = 0
        for n in parts:
            slots.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    # Each slot takes a run of the pieces of its length, one for each repeat.
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    # Rows of one length are numbered in shares, so that none is sorted by one task.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64(*order_by), F.lit(shares))
    dealt = items.withColumn("_share", share)
    before = (dealt.groupBy("length", "_share").agg(F.count(F.lit(1)).alias("_n"))
              .select("length", "_share", (F.sum("_n").over(Window.partitionBy("length").orderBy("_share"))
                                           - F.col("_n")).alias("_before")))
    within = Window.partitionBy("length", "_share").orderBy(*order_by)
    ranked = (dealt.withColumn("_rank", F.row_number().over(within) - 1)
              .join(before, ["length", "_share"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + rank.to_numpy() - table[at, 1],
                             "offset": table[at, 3]})

    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*items.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 1024,
                   end_id: int = 2, digest: bool = False) -> DataFrame:
    """Tokenize ``docs`` and pack their pieces; see ``pieces`` and ``pack``.

    ``tokenizer`` defaults to the byte-level BPE file in ``$TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = docs.sparkSession
    stored = work_dir(spark, "pieces")
    pieces(docs, tokenizer, size, end_id, digest=digest).write.parquet(stored)
    return pack(spark.read.parquet(stored), size)
