"""Periodic runs: stretches of text in which the same words come round again and again.

A run is a stretch of consecutive words with smallest period q (words q apart
are identical) that cannot be extended on either side.  Two places i < j of a
text whose following words agree for n words, but neither the word before them
nor the one after the n, form a maximal pair.  If n is at least twice the
distance q = j - i, the words from i to j + n repeat with period q, and the pair's
own bounds are those of the run.

The pairs come from the tree of intervals of the suffix array that share a
prefix, from the bottom up.  Each node keeps the places of its suffixes in
order, in classes by the word to the left.  Where two children meet, only places
that become neighbours can be a smallest period apart: a third place between
them would make the period shorter.  So every place is compared with its two
neighbours in the other child, and the smaller child is merged into the larger.

Each document is searched as a whole within one task; all documents are spread
over the cluster.  Time grows with n log n of its words.

Odd input: a null or blank text has no words, no runs and an empty collapsed
text.  Rows that repeat an id are treated each on its own, a null id is passed
through, and an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _ranks(words: np.ndarray) -> Iterator[np.ndarray]:
    """The order of the stretches of 1, 2, 4, ... words from each place, until no two are equal."""
    n, size = len(words), 1
    rank = np.unique(words, return_inverse=True)[1]
    while True:
        yield rank
        if rank.max() == n - 1:
            return
        after = np.zeros(n, np.int64)
        after[:n - size] = rank[size:] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
        size *= 2


def _shared(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """How many words each suffix in ``order`` shares with the next one."""
    a, b = order[:-1].copy(), order[1:].copy()
    n, total = len(order), np.zeros(len(order) - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.maximum(a, b) + (1 << k) <= n
        step = np.where(inside, levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)], False) * (1 << k)
        a, b, total = a + step, b + step, total + step
    return total


def find_runs(words: Sequence[int], min_length: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in ``words``, sorted by start and period.

    Runs have at least ``min_length`` words and ``min_repeats`` (2 or more) periods.
    """
    least = min_length - min_length // min_repeats  # words that the ends of such a pair share
    if len(words) < min_length:
        return []
    words, levels = np.asarray(words), []
    for rank in _ranks(words):
        levels.append(rank)
    if 1 << (len(levels) - 1) <= least:  # all stretches of ``least`` words differ
        return []
    order = np.argsort(levels[-1])
    shared = np.append(_shared(levels, order), 0)
    near = np.flatnonzero((shared >= least) | (np.roll(shared, 1) >= least))
    left = [-1, *words.tolist()]
    found: dict[tuple[int, int], int] = {}

    def merge(one: list[int], two: list[int], depth: int) -> list[int]:
        """All places of two children of a node whose suffixes share ``depth`` words."""
        if len(one) < len(two):
            one, two = two, one
        for place in two:
            k = bisect_left(one, place)
            for i, j in ((one[k - 1], place) if k else (0, 0), (place, one[k]) if k < len(one) else (0, 0)):
                period, length = j - i, j - i + depth
                if i < j and length >= max(min_length, min_repeats * period) and left[i] != left[j]:
                    found[i, length] = min(period, found.get((i, length), period))
        for place in two:
            insort(one, place)
        return one

    open_nodes: list[tuple[list[int], int]] = []
    for place, after in zip(order[near].tolist(), shared[near].tolist()):
        places = [place]
        while open_nodes and open_nodes[-1][1] >= after:
            other, depth = open_nodes.pop()
            places = merge(other, places, depth)
        if after >= least:
            open_nodes.append((places, after))
    return sorted((start, length, period) for (start, length), period in found.items())


def _first_rounds(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words are in no run after its first period."""
    keep = np.ones(n, bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return keep


def periodic_runs(docs: DataFrame, min_length: int = 24, min_repeats: int = 3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of each row of ``docs``.

    ``runs`` lists start, length and period of every run in words, which are
    parted by ASCII white space and numbered from 0.  ``collapsed`` is the text
    with only the first round of each run, its words joined by one space.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                numbers = defaultdict(count().__next__)
                found = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)),
                                  min_length, min_repeats)
                if found:
                    words = [words[k] for k in np.flatnonzero(_first_rounds(len(words), found))]
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(b" ".join(words).decode())
            yield pa.record_batch([batch.column(0), pa.array(runs, pa.list_(_RUN)), pa.array(texts, pa.string())],
                                  names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarise(found: DataFrame) -> DataFrame:
    """One row of figures for each row of ``periodic_runs``.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of
    length / period, rounded down) are those of the run with the most rounds,
    the first of equals, and null without runs.  The digests are SHA-256 of all
    runs, one ``start,length,period`` a line, and of the collapsed text.
    """
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    return (found.withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    sha256(F.array_join(lines, "")).alias("runs_sha256"),
                    sha256(F.col("collapsed")).alias("collapsed_sha256")))
