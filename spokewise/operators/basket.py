"""Market-basket analysis: baskets, frequent itemsets and association rules.

Itemsets are mined with Spark's parallel FP-Growth, whose threshold is made
exact here: the minimum basket count is ``ceil(min_support * n)`` computed
in decimal arithmetic, so a set lying exactly on the threshold is kept.
Rules are derived by this module, not by FP-Growth's own rule generator,
which only produces single-item consequents: a frequent set Z of k items is
split into each of its 2^k - 2 (antecedent, consequent) pairs and both
halves are looked up among the frequent sets with equi-joins.  For long sets
the consequents are grown item by item instead, and only those that still
meet the confidence go on: moving an item from the antecedent to the
consequent never raises it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.functions.labels import describe_rule, itemset_label
from spokewise.operators.frames import require_columns
from spokewise.operators.joins import checked_broadcast, join_small
from spokewise.operators.ntile import global_rank
from spokewise.session import checkpoint_dir

#: Longest frequent itemset whose 2^k - 2 splits are all enumerated.
MOST_SPLIT_ITEMS = 12

RULE_COLUMNS = ("antecedents", "consequents", "support", "confidence", "lift")


def baskets(lines: DataFrame, basket_col: str = "order_id",
            item_col: str = "category_name",
            group_cols: Sequence[str] = ()) -> DataFrame:
    """One basket of distinct items per ``basket_col``, sorted ascending.

    Rows with a NULL basket id or item are dropped; quantities and repeated
    lines do not matter.  A basket holds one order's items, so no group is
    larger than an order.
    """
    require_columns(lines, [basket_col, item_col, *group_cols])
    kept = lines.where(F.col(basket_col).isNotNull() & F.col(item_col).isNotNull())
    return kept.groupBy(*group_cols, basket_col).agg(
        F.sort_array(F.collect_set(item_col)).alias("items"))


def _bit(i):
    """Bit ``i`` of the split mask: 1 puts item ``i`` in the antecedent."""
    return F.when(F.col("mask").bitwiseAND(F.pow(F.lit(2), i).cast("int")) != 0, 1).otherwise(0)


def _count(name: str):
    """A basket count as an exact DECIMAL for threshold comparisons."""
    return F.col(name).cast("decimal(19,0)")


def _min_count(min_support: float, n: int) -> int:
    """Smallest basket count meeting ``min_support`` of ``n``, exactly."""
    return max(1, math.ceil(Decimal(str(min_support)) * n))


def _check_fraction(value: float, name: str) -> None:
    if not 0 < value <= 1:
        raise ValueError(f"{name} must lie in (0, 1], got {value}")


def _itemset_schema(item_type: T.DataType, group_fields: list[T.StructField]) -> T.StructType:
    return T.StructType([*group_fields,
                         T.StructField("items", T.ArrayType(item_type, False), False),
                         T.StructField("freq", T.LongType(), False),
                         T.StructField("n_baskets", T.LongType(), False),
                         T.StructField("support", T.DoubleType(), False)])


def frequent_itemsets(basket_df: DataFrame, min_support: float = 0.2,
                      group_cols: Sequence[str] = (),
                      num_partitions: int | None = None) -> DataFrame:
    """Every itemset held by at least ``min_support`` of the baskets.

    Returns (group columns..., items, freq, n_baskets, support), items
    sorted.  With ``group_cols`` each group (e.g. a store state) is mined
    on its own baskets and threshold: items are tagged with their group, so
    no itemset crosses groups.  Groups share an FP-Growth run when their
    thresholds lie within the same power of four; it uses the lowest of them
    and each set is then held to its own group's.  So a tiny group never makes
    a large one mine rare sets, and the number of runs grows with the
    logarithm of the largest group.
    """
    _check_fraction(min_support, "min_support")
    spark = basket_df.sparkSession
    item_type = basket_df.schema["items"].dataType.elementType
    group_fields = [basket_df.schema[c] for c in group_cols]
    empty = spark.createDataFrame([], _itemset_schema(item_type, group_fields))
    group_cols = list(group_cols)

    counts = basket_df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_baskets"))
    def mine(item_sets: DataFrame, min_count: int, n: int) -> DataFrame:
        fp = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0)
        if num_partitions:
            fp = fp.setNumPartitions(num_partitions)
        return fp.fit(item_sets).freqItemsets

    if group_cols:
        tiers: dict[int, list] = {}
        for row in counts.collect():  # one row per group: the threshold table stays small
            tiers.setdefault(_min_count(min_support, row["n_baskets"]).bit_length() // 2, []).append(row)
        if not tiers:
            return empty
        found = None
        for rows in tiers.values():
            these = spark.createDataFrame([tuple(r) for r in rows], counts.schema).select(*group_cols)
            same = [F.col(f"b.{c}").eqNullSafe(F.col(f"t.{c}")) for c in group_cols]
            tagged = basket_df.alias("b").join(checked_broadcast(these).alias("t"), same, "left_semi").select(F.transform(
                "items", lambda x: F.struct(*[F.col(c).alias(c) for c in group_cols], x.alias("item"))).alias("items"))
            part = mine(tagged, min(_min_count(min_support, r["n_baskets"]) for r in rows), sum(r["n_baskets"] for r in rows))
            found = part if found is None else found.unionByName(part)
    else:
        n_total = basket_df.count()
        if n_total == 0:
            return empty
        found = mine(basket_df.select("items"), _min_count(min_support, n_total), n_total)

    if group_cols:
        found = found.select(
            *[F.col("items")[0][c].alias(c) for c in group_cols],
            F.sort_array(F.transform("items", lambda x: x["item"])).alias("items"),
            "freq")
        found = join_small(found, counts, group_cols)
        need = F.ceil(F.lit(Decimal(str(min_support))) * F.col("n_baskets").cast("decimal(20,0)"))
        found = found.where(F.col("freq") >= F.greatest(need, F.lit(1)))
    else:
        found = found.select(F.sort_array("items").alias("items"), "freq",
                             F.lit(n_total).cast("long").alias("n_baskets"))
    found = found.select(*group_cols, "items", "freq", "n_baskets",
                         (F.col("freq") / F.col("n_baskets")).alias("support"))
    # FP-Growth's result is recomputed by every action on it; the itemsets
    # are small, so mine once and keep them in the checkpoint folder.
    checkpoint_dir(spark)
    return found.checkpoint(eager=True)


def association_rules(itemsets: DataFrame, min_confidence: float = 0.2,
                      group_cols: Sequence[str] = (),
                      keep_counts: bool = False,
                      most_split: int = MOST_SPLIT_ITEMS) -> DataFrame:
    """All rules X → Y, Y = Z − X, over frequent sets Z of two or more items.

    support = freq(Z)/n, confidence = freq(Z)/freq(X) and
    lift = freq(Z)·n/(freq(X)·freq(Y)).  A rule is kept when
    freq(Z) ≥ min_confidence × freq(X), compared in decimal arithmetic.
    Itemsets and consequents may have any size.  ``keep_counts`` adds freq_z,
    freq_x, freq_y and n_baskets for exact downstream tests.  Itemsets of more
    than ``most_split`` items grow their consequents; the rules are the same.
    """
    _check_fraction(min_confidence, "min_confidence")
    group_cols = list(group_cols)
    z = itemsets.where(F.size("items") >= 2).select(
        *group_cols, F.col("items").alias("z"), F.col("freq").alias("freq_z"),
        "n_baskets")
    longest = itemsets.agg(F.max(F.size("items"))).first()[0] or 0
    splits = z.where(F.size("z") <= most_split).select(
        "*", F.explode(F.expr("sequence(1, shiftleft(1, size(z)) - 2)")).alias("mask"))
    splits = splits.select(
        *group_cols, "z", "freq_z", "n_baskets",
        F.filter("z", lambda x, i: _bit(i) == 1).alias("antecedents"),
        F.filter("z", lambda x, i: _bit(i) == 0).alias("consequents"))
    lookup = itemsets.select(*group_cols, "items", "freq")
    x = lookup.withColumnRenamed("items", "antecedents").withColumnRenamed("freq", "freq_x")
    y = lookup.withColumnRenamed("items", "consequents").withColumnRenamed("freq", "freq_y")
    confident = _count("freq_z") >= F.lit(Decimal(str(min_confidence))) * _count("freq_x")
    rules = join_small(splits, x, [*group_cols, "antecedents"]).where(confident)
    if longest > most_split:
        for grown in _grown_splits(z.where(F.size("z") > most_split), x, group_cols, confident):
            rules = rules.unionByName(grown)
    rules = join_small(rules, y, [*group_cols, "consequents"])
    extra = ["freq_z", "freq_x", "freq_y", "n_baskets"] if keep_counts else []
    return rules.select(
        *group_cols, "antecedents", "consequents",
        (F.col("freq_z") / F.col("n_baskets")).alias("support"),
        (F.col("freq_z") / F.col("freq_x")).alias("confidence"),
        (F.col("freq_z") * F.col("n_baskets").cast("double")
         / (F.col("freq_x") * F.col("freq_y").cast("double"))).alias("lift"),
        *extra)


def _grown_splits(z: DataFrame, x: DataFrame, group_cols: list[str], confident) -> Iterator[DataFrame]:
    """Splits of the itemsets ``z`` that are ``confident``, by the size of their
    consequents.  Each is grown from one with an item less, the last in order."""
    checkpoint_dir(z.sparkSession)
    found = z.withColumn("consequents", F.slice("z", 1, 0)).withColumn("last", F.lit(-1))
    while True:
        longer = (found.select("*", F.posexplode("z").alias("at", "item"))
                  .where((F.col("at") > F.col("last")) & (F.size("consequents") + 1 < F.size("z")))
                  .withColumn("consequents", F.concat("consequents", F.array("item")))
                  .withColumn("antecedents", F.array_except("z", "consequents"))
                  .withColumn("last", F.col("at")).drop("at", "item"))
        found = join_small(longer, x, [*group_cols, "antecedents"]).where(confident).checkpoint(eager=True)
        if found.isEmpty():
            return
        yield found.drop("last")
        found = found.drop("antecedents", "freq_x")


def strong_rules(rules_with_counts: DataFrame, drop_counts: bool = True) -> DataFrame:
    """Rules with lift strictly above one, tested exactly on the counts:
    freq(Z)·n > freq(X)·freq(Y), so exact independence never passes."""
    kept = rules_with_counts.where(_count("freq_z") * _count("n_baskets")
                                   > _count("freq_x") * _count("freq_y"))
    if drop_counts:
        kept = kept.drop("freq_z", "freq_x", "freq_y", "n_baskets")
    return kept


def mine_rules(lines: DataFrame, min_support: float = 0.2,
               min_confidence: float = 0.2, basket_col: str = "order_id",
               item_col: str = "category_name") -> DataFrame:
    """Order lines to rules: check columns, build baskets, mine, derive."""
    require_columns(lines, [basket_col, item_col])
    b = baskets(lines.select(basket_col, item_col), basket_col, item_col)
    sets = frequent_itemsets(b.persist(), min_support)
    return association_rules(sets, min_confidence).select(*RULE_COLUMNS)


def rule_descriptions(rules: DataFrame) -> DataFrame:
    """One readable sentence per rule."""
    return rules.select("antecedents", "consequents",
                        describe_rule("antecedents", "consequents", "support",
                                      "confidence", "lift").alias("description"))


def rule_graph(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices(id), edges(src, dst, weight)) of a directed rule graph.

    A vertex is a whole itemset, labelled by its sorted items joined by
    ', '; an edge goes from a rule's antecedents to its consequents,
    weighted by lift.
    """
    edges = rules.select(itemset_label("antecedents").alias("src"),
                         itemset_label("consequents").alias("dst"),
                         F.col("lift").alias("weight"))
    vertices = (edges.select(F.explode(F.array("src", "dst")).alias("id"))
                .distinct())
    return vertices, edges


def category_suggestions(fact: DataFrame, rules: DataFrame, top: int = 3,
                         customer_col: str = "customer_id",
                         item_col: str = "category_name") -> DataFrame:
    """Up to ``top`` items per customer suggested by rules their purchases
    trigger.

    B is the set of a customer's items.  A rule fires when all its
    antecedents are in B; each of its consequents outside B becomes a
    candidate scored by the best confidence among fired rules.  Matching is
    an equi-join of (customer, item) rows to (rule, antecedent item) rows,
    counting matched antecedents per (customer, rule); no customer is paired
    with every rule.
    """
    bought = (fact.where(F.col(item_col).isNotNull())
              .groupBy(customer_col).agg(F.collect_set(item_col).alias("_b")))
    # Rule numbers must agree everywhere they are used: number once and keep.
    checkpoint_dir(fact.sparkSession)
    indexed = rules.select("antecedents", "consequents", "confidence").withColumn(
        "_rule", F.monotonically_increasing_id()).checkpoint(eager=True)
    ante = indexed.select("_rule", F.size("antecedents").alias("_k"),
                          F.explode("antecedents").alias(item_col))
    per_item = bought.select(customer_col, "_b", F.explode("_b").alias(item_col))
    matched = join_small(per_item, ante, item_col)
    fired = (matched.groupBy(customer_col, "_rule", "_k")
             .agg(F.count(F.lit(1)).alias("_hits"), F.first("_b").alias("_b"))
             .where(F.col("_hits") == F.col("_k")))
    fired = join_small(fired, indexed.select("_rule", "consequents", "confidence"), "_rule")
    cand = (fired.select(customer_col, "_b", "confidence",
                         F.explode("consequents").alias(item_col))
            .where(~F.array_contains("_b", F.col(item_col))))
    scored = cand.groupBy(customer_col, item_col).agg(F.max("confidence").alias("score"))
    w = Window.partitionBy(customer_col).orderBy(F.col("score").desc(), F.col(item_col).asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(customer_col, F.col("rank").cast("int").alias("rank"),
                         item_col, "score")


#: Largest vocabulary a one-hot matrix may have (one column per item).
MAX_ONE_HOT_ITEMS = 1000


def one_hot(basket_df: DataFrame, vocabulary: Sequence[str] | None = None,
            basket_col: str = "order_id",
            max_items: int = MAX_ONE_HOT_ITEMS) -> DataFrame:
    """Baskets as a boolean matrix: one column per item, in sorted order.

    Without ``vocabulary`` the distinct items of the baskets are used; the
    vocabulary is metadata (one name per column) and is refused above
    ``max_items``; :func:`one_hot_positions` takes any number.  Each cell is an ``array_contains`` test, evaluated in
    the JVM with no further shuffle.
    """
    if vocabulary is None:
        items = (basket_df.select(F.explode("items").alias("i")).distinct()
                 .limit(max_items + 1).collect())
        vocabulary = [r["i"] for r in items]
    vocabulary = sorted(set(vocabulary))
    if len(vocabulary) > max_items:
        raise ValueError(f"more than {max_items} distinct items for a one-hot matrix")
    cells = [F.array_contains("items", F.lit(v)).alias(str(v)) for v in vocabulary]
    return basket_df.select(basket_col, *cells)


def item_positions(basket_df: DataFrame) -> DataFrame:
    """(item, position, width): every distinct item with its place from 0 in
    sort order, numbered without moving all items to one task."""
    items = basket_df.select(F.explode("items").alias("item")).distinct()
    return global_rank(items, [F.col("item").asc()]).toDF("item", "position", "width")


def one_hot_positions(basket_df: DataFrame, basket_col: str = "order_id") -> DataFrame:
    """Baskets as sparse one-hot rows for a vocabulary of any width.

    ``positions`` are the sorted places of the basket's items among ``width``
    columns (see :func:`item_positions`), all other cells are 0.
    """
    found = join_small(basket_df.select(basket_col, F.explode("items").alias("item")), item_positions(basket_df), "item")
    return found.groupBy(basket_col).agg(F.first("width").alias("width"), F.sort_array(F.collect_list("position")).alias("positions"))
