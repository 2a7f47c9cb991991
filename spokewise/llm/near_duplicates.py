"""Groups of near-duplicate documents, by a chosen-path similarity join.

Each document is the set of its word shingles.  In every tree, documents are
parted by their minwise tokens: the smallest shingle hashes under random
permutations that belong to the tree.  Those that agree on all tokens share a
node.  Two sets of similarity J agree on a token with probability J, so similar
documents tend to stay together and others part.

In every node, all members are compared with up to 64 pivots first, and in
larger nodes with the members closest to all pivots: copies that each changed
one text in another way are similar to that text, not to each other.  What is
then not connected with the node's largest group are its strays.  A node with
few strays, as every small one, is finished by comparing each of them with all
members outside of its own group.  The members of other nodes go on to the next
level, where new trees part them by more tokens.  Pivots and strays of a node
are held in one row that meets each member once, so the work grows with the
number of members and not with its square.  The more tokens, the more trees a
level has, so that of the pairs that are just similar enough at most one in a
thousand never meets, however many levels there are.  Nodes that are still
crowded at the last level are finished in the same way, with a row for every 64
of their strays.

Documents with equal sets are one vertex from the start, however many they
are.  A print of each set, one bit of 1024 more minwise hashes, tells which
pairs differ far more than similar sets do; these are left out (fewer than one
pair in ten thousand of J = 0.8, hardly any of closer ones).  Of its pivots, each document
is confirmed against the first that is probably similar and the closest one;
of the pairs with strays, all that are not yet connected are confirmed.
Confirming compares the two full shingle sets.  Groups are connected
components.

Odd input: a null or blank text has no shingles and is a group of its own;
rows that repeat an id form one document; a null id is passed through with a
null group and kept; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.shingles import mix, shingle_set
from spokewise.operators.graph import connected_components
from spokewise.session import join_path, work_dir

#: Tokens that each level adds to the paths of its trees.
TOKENS = 3
#: Share of the pairs at the least similarity that may never meet, all levels together.
MISSED = 0.001
#: A level that would need more trees than this is left out; the one before it is the last.
MOST_TREES = 1000
#: Members of a node that all others are compared with first.
PIVOTS = 64
#: Members of a larger node that are closest to its pivots and are compared with all others, too.
HUBS = 8
#: Nodes with up to this many strays are finished, members of others go on.
FEW_STRAYS = 512
#: Minwise hashes in a print, which keeps one bit of each.
PRINT_HASHES = 1024


def odd_factors(seeds: np.ndarray, seed: int) -> np.ndarray:
    """An odd 32-bit factor for each of ``seeds``."""
    return (mix(seeds, seed) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


_PRINT_FACTORS = odd_factors(np.arange(PRINT_HASHES, dtype=np.uint64), 6)


def minwise(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of the set under the permutation of each odd factor."""
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), 512):
        part = (mix(shingles[at:at + 512], 3) >> np.uint64(32)).astype(np.uint32)
        least = np.minimum(least, np.multiply.outer(part, factors).min(axis=0))
    return mix(least.astype(np.uint64), 4)


def tree_count(level: int, percent: int) -> int:
    """Trees that ``level`` needs for pairs with a similarity of ``percent`` hundredths.

    The first level may miss four fifths of ``MISSED`` and each other level a
    fifth of what the one before it may, which adds up to ``MISSED``.
    """
    together = (min(percent, 99) / 100) ** (TOKENS * (level + 1))
    return math.ceil(math.log(MISSED * 0.8 * 0.2 ** level) / math.log1p(-together))


def plant(level: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The trees of ``level``: their roots, and the factors for the tokens of each in turn."""
    roots = mix(np.arange(tree_count(level, percent), dtype=np.uint64) + np.uint64(level << 32), 1)
    return roots, odd_factors(np.add.outer(roots, np.arange(TOKENS * (level + 1), dtype=np.uint64)).ravel(), 2)


def nodes_of(tokens: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """The node in each tree of ``roots`` of the set with these minwise ``tokens``."""
    tokens = tokens.reshape(len(roots), -1)
    places = np.arange(tokens.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return mix(roots + (tokens * places).sum(axis=1), 5).view(np.int64)


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """One bit of each of the print's minwise hashes, packed into 64-bit integers."""
    return np.packbits((hashes & np.uint64(1)).astype(bool)).view(np.int64)


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, same, nodes, print): ``same`` is equal for equal sets."""
    roots, factors = plant(0, percent)
    factors = np.concatenate([factors, _PRINT_FACTORS])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, nodes, marks = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                same.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                least = minwise(shingles, factors) if len(shingles) else None
                nodes.append(None if least is None else nodes_of(least[:-PRINT_HASHES], roots))
                marks.append(None if least is None else fingerprint(least[-PRINT_HASHES:]))
            longs = pa.list_(pa.int64())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                                   pa.array(nodes, longs), pa.array(marks, longs)],
                                  names=["doc_id", "n_shingles", "same", "nodes", "print"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, same binary, nodes array<long>, print array<long>")


def _next_nodes(ids: DataFrame, texts: DataFrame, words: int, level: int, percent: int) -> DataFrame:
    """(id, node): the nodes of the documents ``ids`` in the trees of ``level``."""
    roots, factors = plant(level, percent)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                chosen = nodes_of(minwise(shingle_set(text, words), factors), roots)
                yield pa.record_batch([pa.array(np.full(len(chosen), doc, np.int64)),
                                       pa.array(chosen)], names=["id", "node"])

    return (ids.join(texts.withColumnRenamed("doc_id", "id"), "id")
            .select("id", "text").mapInArrow(choose, "id long, node long"))


def _expected(percent: int, deviations: int) -> int:
    """Differing bits expected at a similarity of ``percent``, plus standard deviations."""
    apart = (1 - percent / 100) / 2
    return math.ceil(PRINT_HASHES * apart + deviations * math.sqrt(PRINT_HASHES * apart * (1 - apart)))


def _differing(print_: Column) -> Column:
    """How many bits of ``print_`` differ from the row's own ``print``."""
    bits = [F.bit_count(F.get("print", F.lit(k)).bitwiseXOR(F.get(print_, F.lit(k)))) for k in range(PRINT_HASHES // 64)]
    return sum(bits[1:], bits[0])


def plausible(others: Column, percent: int, wanted: Callable[[Column], Column]) -> Column:
    """(differing, id) of the ``wanted`` ones of an array of documents whose sizes and
    prints allow the similarity with the row's own ``n`` and ``print``."""
    compared = lambda other: F.struct(_differing(other["print"]).alias("differing"), other["id"].alias("id"))
    sizes = lambda other: 100 * F.least("n", other["n"]) >= percent * F.greatest("n", other["n"])
    close = F.transform(F.filter(others, lambda other: wanted(other) & sizes(other)), compared)
    return F.filter(close, lambda found: found["differing"] <= _expected(percent, 4))


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The (src, dst) ``pairs`` whose full shingle sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, one = None, None
        for batch in batches:
            good = []
            for a, text_a, text_b in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if a != last:
                    last, one = a, shingle_set(text_a, words)
                other = shingle_set(text_b, words)
                both = len(np.intersect1d(one, other, assume_unique=True))
                good.append(100 * both >= percent * (len(one) + len(other) - both))
            keep = pa.array(good, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)],
                                             names=["src", "dst"]).filter(keep)

    of = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return (pairs.join(of("dst"), "dst").join(of("src"), "src")
            .select("src", "dst", "text_src", "text_dst").mapInArrow(check, "src long, dst long"))


def group(docs: DataFrame, words: int = 5, percent: int = 80,
          id_col: str = "doc_id", text_col: str = "text", few_strays: int = FEW_STRAYS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths.  ``component_id`` is
    the smallest id of the linked group, and only that document is ``kept``.
    Nodes with more than ``few_strays`` strays are crowded.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(join_path(folder, name))
        return spark.read.schema(frame.schema).parquet(join_path(folder, name))

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(docs, words, percent), "sketches")
    sets = stored(sketches.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("nodes").alias("nodes"),
        F.first("print").alias("print")), "sets")
    facts = ("id", "n", "print")

    def shared(chosen: DataFrame, name: str) -> DataFrame:
        """Members of the nodes that at least two documents share."""
        sizes = chosen.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        return stored(chosen.join(sizes, "node"), name)

    members = shared(sets.select(*facts, F.explode("nodes").alias("node")), "level-0")
    vertices = members.select("id").distinct()
    texts = stored(docs.join(vertices.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]), "texts")
    links = spark.createDataFrame([], "src long, dst long")
    parts = None

    def in_groups(rows: DataFrame) -> DataFrame:
        """``rows`` with the group that each id is known to be in so far."""
        return rows.withColumn("component", F.col("id")) if parts is None else rows.join(parts, "id")

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs.select(
            F.least("id", "id_2").alias("src"), F.greatest("id", "id_2").alias("dst")).distinct(), f"{name}-pairs")
        return stored(confirm(pairs, texts, words, percent), f"{name}-links")

    for level in itertools.count():
        last = tree_count(level + 1, percent) > MOST_TREES
        here = in_groups(members)
        member = F.struct(*facts, "component")
        pivots = (here.groupBy("node", F.pmod(F.xxhash64("id"), F.lit(PIVOTS))).agg(F.min(member).alias("pivot"))
                  .groupBy("node").agg(F.collect_list("pivot").alias("pivots")))
        far = F.aggregate("pivots", F.lit(0), lambda total, pivot: total + _differing(pivot["print"]))
        hubs = (here.where(F.col("size") > PIVOTS).join(pivots, "node")
                .groupBy("node", F.pmod(F.xxhash64("id"), F.lit(HUBS))).agg(F.min(F.struct(far.alias("far"), member.alias("hub"))).alias("best"))
                .groupBy("node").agg(F.collect_list("best.hub").alias("hubs")))
        pivots = stored(pivots.join(hubs, "node", "left").select(
            "node", F.when(F.col("hubs").isNull(), F.col("pivots")).otherwise(F.concat("pivots", "hubs")).alias("pivots")),
            f"compared-{level}")
        near = here.join(pivots, "node").select("id", plausible(
            F.col("pivots"), percent, lambda other: F.col("component") != other["component"]).alias("near"))
        unlikely = lambda found: F.struct(found["differing"] > _expected(percent, 0), found["id"].alias("id_2"))
        best = near.where(F.size("near") > 0).groupBy("id").agg(
            F.min(F.array_min(F.transform("near", unlikely))).alias("first"),
            F.min(F.array_min("near")).alias("closest"))
        links = links.unionByName(similar(
            best.select("id", F.explode(F.array("first.id_2", "closest.id")).alias("id_2")), f"pivots-{level}"))
        parts = stored(connected_components(vertices, links), f"groups-{level}")

        here = in_groups(members)
        groups = here.groupBy("node", "component").agg(F.count(F.lit(1)).alias("in_group"))
        nodes = stored(groups.groupBy("node").agg(
            F.max(F.struct("in_group", "component")).alias("main"), F.sum("in_group").alias("all"))
            .select("node", F.col("main.component").alias("main"),
                    (F.col("all") - F.col("main.in_group")).alias("strays")).where("strays > 0"), f"nodes-{level}")
        ready = here.join(nodes if last else nodes.where(F.col("strays") <= few_strays), "node")
        part = F.pmod(F.xxhash64("id"), F.ceil(F.col("strays") / PIVOTS))
        strays = ready.where("component != main").groupBy("node", part).agg(F.collect_list(member).alias("others"))
        apart = lambda other: (F.col("component") != other["component"]) & (
            (F.col("component") == F.col("main")) | (F.col("id") < other["id"]))
        found = (ready.join(strays.select("node", "others"), "node")
                 .select("id", plausible(F.col("others"), percent, apart)["id"].alias("others")).where(F.size("others") > 0))
        if not last:  # few strays in each of a few nodes: leave out those met before
            found = found.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))
        links = links.unionByName(similar(found.select("id", F.explode("others").alias("id_2")), f"strays-{level}"))
        crowded = nodes.where(F.col("strays") > few_strays).select("node")
        if last or crowded.isEmpty():
            break
        going_on = members.join(crowded, "node").select("id").distinct()
        chosen = _next_nodes(going_on, texts, words, level + 1, percent)
        members = shared(chosen.join(sets.select(*facts), "id"), f"level-{level + 1}")
    parts = stored(connected_components(vertices, links), "groups")

    groups = (sets.join(parts, "id", "left")
              .select("same", F.coalesce("component", "id").alias("component")))
    return (sketches.select("doc_id", "n_shingles", "same").join(groups, "same", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, of one document per group.

    Rows that repeat the id of a document that stays all stay.
    """
    extra = group(docs, words, percent, id_col, text_col).where("not kept")
    return docs.join(extra.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti")
