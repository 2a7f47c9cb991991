"""Phrases whose words stand together far more often than apart, per language.

Every task counts the word sequences of its texts in weighted acyclic automata:
paths of up to four words, built from the sorted sequences, in which the weight
of a state is how often its phrase occurs.  An automaton holds a few million
characters of one language.  It is cut into ranges of prefixes and each range is
shuffled to the task that unites all automata of that range and sums their
weights.  The ranges hold about equally many sequences each, by quantiles of a
sample, so that a frequent word or phrase is spread over as many ranges as it
needs; they change only who does the work.  A phrase whose sequences span
several ranges has a part of its weight in each, and these are added last.

Composing the phrases with the counts of their own parts gives the scores.

Odd input: null texts count as empty, null languages as ``und``; rows that
repeat an id count each; an empty table gives an empty result.  A single text
is counted within one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.shingles import mix
from spokewise.session import join_path, work_dir

LONGEST = 4
#: Characters that one automaton counts, and sequences in a range of prefixes.
SHARD_CHARS, RANGE_PATHS = 8_000_000, 1_000_000
#: Documents from which the bounds of the ranges are estimated, and every how many words.
SAMPLE_DOCS, SAMPLE_STEP = 20_000, 8
#: Parts in which the phrases of a language are ranked before the best of each are ranked together.
RANKED_PARTS = 64
#: Bits of each word in the 63-bit key that orders sequences.
_BITS = (20, 16, 16, 11)
#: Lower-case letters for A-Z and a full stop for whatever ends a piece of text.
_SIGNS = bytes(ord(".") if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


class Counts(NamedTuple):
    """Sorted word sequences (columns of word numbers, 0 for none) and how often each occurs."""

    words: list[bytes]
    paths: np.ndarray
    weights: np.ndarray


def _unite(words: list[bytes], paths: np.ndarray, weights: np.ndarray) -> Counts:
    """Sort ``paths`` (one column each) and add up the weights of equal ones."""
    high, low = (paths[k].astype(np.int64) << 32 | paths[k + 1] for k in (0, 2))
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[:len(order)])
    total = np.add.reduceat(weights[order], first) if len(first) else weights[:0]
    return Counts(words, paths[:, order[first]], total)


def count_sequences(texts: list[str]) -> Counts:
    """Every word of ``texts`` with up to three words that follow it in the same piece."""
    numbers = defaultdict(count(1).__next__, {b".": 0})
    tokens = b".".join(text.encode() for text in texts).translate(_SIGNS).replace(b".", b" . ").split()
    ids = np.zeros(len(tokens) + LONGEST - 1, np.int32)
    ids[:len(tokens)] = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
    paths = np.stack([ids[k:len(tokens) + k] for k in range(LONGEST)])
    for k in range(1, LONGEST):
        paths[k][paths[k - 1] == 0] = 0
    paths = paths[:, paths[0] > 0]
    return _unite(list(numbers), paths, np.ones(paths.shape[1], np.int64))


def sort_keys(lang: str, counts: Counts) -> np.ndarray:
    """A 63-bit key for each sequence; those with equal first words are neighbours."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, counts.words), np.uint64, len(counts.words))
    hashes[:1] = 0
    first = mix(hashes, xxhash.xxh32_intdigest(lang.encode()))
    key = np.zeros(counts.paths.shape[1], np.uint64)
    for k, bits in enumerate(_BITS):
        key = key << np.uint64(bits) | (hashes if k else first)[counts.paths[k]] >> np.uint64(64 - bits)
    return key.astype(np.int64)


def _changes(paths: np.ndarray) -> Iterator[np.ndarray]:
    """For each number of words, where a new prefix of so many words begins."""
    new = np.zeros(paths.shape[1], bool)
    new[:1] = True
    for column in paths:
        new[1:] |= column[1:] != column[:-1]
        yield np.flatnonzero(new)


def to_automaton(counts: Counts) -> bytes:
    """The tree of states behind sorted sequences: labels of all arcs, how many leave each state, weights."""
    used, numbers = np.unique(np.append(0, counts.paths), return_inverse=True)
    paths = numbers[1:].reshape(counts.paths.shape)
    starts = [np.zeros(1, np.int64), *_changes(paths)]
    arrays = [counts.weights]
    for k in range(LONGEST):
        arrays += [paths[k][starts[k + 1]],
                   np.diff(np.append(np.searchsorted(starts[k + 1], starts[k]), len(starts[k + 1])))]
    words = b" ".join(counts.words[k] for k in used.tolist())
    sizes = np.array([len(words), *map(len, arrays)], "<i8")
    return zstandard.ZstdCompressor(1).compress(
        sizes.tobytes() + words + b"".join(a.astype("<i8" if a is arrays[0] else "<i4").tobytes() for a in arrays))


def from_automaton(data: bytes) -> Counts:
    """The sorted sequences that an automaton accepts, with their weights."""
    data = zstandard.ZstdDecompressor().decompress(data)
    sizes = np.frombuffer(data, "<i8", 2 * LONGEST + 2).tolist()
    at = 8 * len(sizes)
    words = data[at:at + sizes[0]].split(b" ")
    at += sizes[0]
    weights = np.frombuffer(data, "<i8", sizes[1], at)
    at += 8 * sizes[1]
    arrays = []
    for size in sizes[2:]:
        arrays.append(np.frombuffer(data, "<i4", size, at))
        at += 4 * size
    paths = np.zeros((0, 1), np.int32)
    for labels, leaving in zip(arrays[::2], arrays[1::2]):
        paths = np.vstack([np.repeat(paths, leaving, axis=1), labels])
    return Counts(words, paths, weights)


def unite(automata: list[bytes]) -> Counts:
    """All sequences of several automata with their weights added up."""
    numbers = defaultdict(count(1).__next__, {b".": 0})
    parts = []
    for data in automata:
        words, paths, weights = from_automaton(data)
        parts.append((np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))[paths], weights))
    return _unite(list(numbers), np.concatenate([p for p, _ in parts], axis=1), np.concatenate([w for _, w in parts]))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Languages with texts of theirs, as many as are counted together."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            waiting[lang].append(text.as_py())
            size += len(waiting[lang][-1])
            if size > SHARD_CHARS:
                yield from waiting.items()
                waiting, size = defaultdict(list), 0
    yield from waiting.items()


def _range_bounds(texts: DataFrame, folder: str) -> np.ndarray:
    """Keys that part the sequences of all ``texts`` into ranges of about ``RANGE_PATHS``."""
    share = min(1.0, SAMPLE_DOCS / max(1, texts.count()))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, some in _shards(batches):
            counts = count_sequences(some)
            found = np.repeat(sort_keys(lang, counts), counts.weights)
            yield pa.record_batch([pa.array(np.random.default_rng(len(found)).permutation(found)[::SAMPLE_STEP])],
                                  names=["key"])

    texts.sample(share, seed=1).mapInArrow(keys, "key long").write.parquet(join_path(folder, "sample"))
    sample = texts.sparkSession.read.schema("key long").parquet(join_path(folder, "sample"))
    parts = int(sample.count() * SAMPLE_STEP / share / RANGE_PATHS) + 1
    places = [k / parts for k in range(1, parts)]
    found = sample.agg(F.percentile_approx("key", places, 20 * parts)).first()[0] if places else None
    return np.unique(np.array(found or [], np.int64))


def _phrases(lang: str, counts: Counts, bounds: np.ndarray, min_count: int) -> Iterator[tuple[str, int]]:
    """Frequent phrases of one range, and those that other ranges may hold too, with their weights."""
    yield "", int(counts.weights.sum())
    keys = sort_keys(lang, counts)
    for size, first in enumerate(_changes(counts.paths), 1):
        total = np.add.reduceat(counts.weights, first)
        rest = sum(_BITS[size:])
        low = keys[first] >> rest << rest
        shared = bounds.searchsorted(low, "right") != bounds.searchsorted(low + (1 << rest) - 1, "right")
        for k in np.flatnonzero((counts.paths[size - 1][first] > 0) & (shared | (total >= min_count))).tolist():
            yield b" ".join(counts.words[w] for w in counts.paths[:size, first[k]].tolist()).decode(), int(total[k])


def count_phrases(docs: DataFrame, min_count: int = 30, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to four words that occur ``min_count`` times.

    Pieces of text end at ``.,;:!?`` and line ends, words at spaces and tabs;
    A-Z are lower-cased.  The empty phrase has the number of words of its language.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where(
        "text is not null")
    bounds = _range_bounds(texts, folder)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, some in _shards(batches):
            counts = count_sequences(some)
            part = bounds.searchsorted(sort_keys(lang, counts), "right")
            order = np.argsort(part, kind="stable")
            for number, places in zip(np.unique(part), np.split(order, np.flatnonzero(np.diff(part[order])) + 1)):
                automaton = to_automaton(Counts(counts.words, counts.paths[:, places], counts.weights[places]))
                yield pa.record_batch([pa.array([int(number)]), pa.array([lang]), pa.array([automaton], pa.binary())],
                                      names=["part", "lang", "automaton"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (_, lang), same in groupby(rows, lambda row: row[:2]):
            found = list(_phrases(lang, unite([row[2] for row in same]), bounds, min_count))
            yield pa.record_batch([pa.array([lang] * len(found)), pa.array([phrase for phrase, _ in found]),
                                   pa.array([n for _, n in found])], names=["lang", "phrase", "n"])

    ranges = (texts.mapInArrow(shard, "part long, lang string, automaton binary")
              .repartition(len(bounds) + 1, "part").sortWithinPartitions("part", "lang"))
    counts = (ranges.mapInArrow(add_up, "lang string, phrase string, n long")
              .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == "")))
    counts.write.parquet(join_path(folder, "phrases"))
    return spark.read.schema(counts.schema).parquet(join_path(folder, "phrases"))


def _stretch(start, size):
    """``size`` words of the phrase from word ``start`` (from 1) on."""
    return F.array_join(F.slice("words", start, size), " ")


def mine(docs: DataFrame, top: int = 2000, min_count: int = 30, contained_percent: int = 80,
         text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    A phrase that occurs a times, cut in two parts that occur l and r times,
    scores 2000000 * a / (l + r), rounded down; its lowest cut counts, the first
    of equals.  Phrases of which a longer one makes up ``contained_percent``
    hundredths are left out.  Ties go to the more frequent, then to the first in
    byte order.  ``n`` is the number of words of the language.
    """
    counts = count_phrases(docs, min_count, text_col, lang_col)
    phrases = (counts.where("phrase != ''").withColumn("words", F.split("phrase", " ", -1))
               .withColumn("size", F.size("words")).where("size > 1"))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"),
                          _stretch(1, F.col("k")).alias("head"), _stretch(F.col("k") + 1, F.col("size")).alias("tail"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = (cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
              .withColumn("score", F.expr("2000000 * cast(a AS decimal(20)) div (cast(l AS decimal(20)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inside = (phrases.where("size > 2").select("lang", "n", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"))
              .select("lang", "n", "words", "part", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("start"))
              .groupBy("lang", _stretch(F.col("start"), F.col("part")).alias("phrase")).agg(F.max("n").alias("longer")))
    order = F.desc("score"), F.desc("a"), "phrase"
    part_of_lang = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))).orderBy(*order)
    return (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.expr(f"longer is null or 100 * cast(longer AS decimal(20)) < {contained_percent} * cast(a AS decimal(20))"))
            .join(counts.where("phrase = ''").select("lang", "n"), "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(part_of_lang)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
