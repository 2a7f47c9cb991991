"""Graph algorithms on vertex and edge DataFrames, by iterated joins.

Each iteration is a join of the current vertex state with the edges and a
group-by on the destination; lineage is cut with a reliable checkpoint
every few iterations so long runs neither grow their plans nor depend on
recomputing lost shuffle output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import checkpoint_dir

CHECKPOINT_EVERY = 5


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): component is the smallest id reachable from each
    vertex when edges are taken as undirected.

    Alternates two steps until nothing changes: every vertex hangs its larger
    neighbours below the smallest id among its neighbours and itself, then
    does the same with its smaller neighbours and itself.  Long chains fold
    up, so a component of n vertices takes a number of rounds that grows with
    log n, not with its diameter.
    """
    checkpoint_dir(vertices.sparkSession)

    def below_smallest(links: DataFrame, larger: bool) -> DataFrame:
        """``links`` holds (a, b); each a offers its smallest b or itself."""
        least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = links.join(least, "a")
        if larger:
            return moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(least.select("a", F.col("m").alias("b"))))

    def both_ways(links: DataFrame) -> DataFrame:
        return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))

    links = (edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
             .where(F.col("a") != F.col("b")).distinct().checkpoint())
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        hung = below_smallest(both_ways(links), larger=True).distinct()
        links = (below_smallest(hung, larger=False).where(F.col("a") != F.col("b"))
                 .distinct().checkpoint())
    roots = links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return vertices.select("id").join(roots, "id", "left").select(
        "id", F.coalesce("root", "id").alias("component"))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-9) -> DataFrame:
    """(id, rank): weighted PageRank, ranks summing to 1.

    rank(v) = (1-d)/N + d·(Σ_{u→v} rank(u)·w(u,v)/out(u) + Σ_{u dangling} rank(u)/N),
    iterated until the L1 change falls below ``tol``.  Each round shrinks the
    change by the factor d < 1, so the ranks returned have always converged.  Parallel edges add
    their weights.
    """
    spark = vertices.sparkSession
    checkpoint_dir(spark)
    ids = vertices.select("id").distinct().checkpoint()
    n = ids.count()
    if n == 0:
        return ids.withColumn("rank", F.lit(0.0).cast("double"))
    w = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = w.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = (w.join(out, "src")
             .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
             .checkpoint())
    has_out = out.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = ids.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    while True:
        state = ranks.join(has_out, "id", "left")
        dangling = state.where(F.col("has_out").isNull()).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flow = (trans.join(ranks.withColumnRenamed("id", "src"), "src")
                .groupBy(F.col("dst").alias("id"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        new = (ids.join(flow, "id", "left").select(
            "id", ((1 - damping) / n + damping * (F.coalesce("inflow", F.lit(0.0))
                                                  + dangling / n)).alias("rank")))
        new = new.checkpoint()
        delta = (new.join(ranks.withColumnRenamed("rank", "old"), "id")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
        ranks = new
        if delta is not None and delta < tol:
            break
    return ranks
