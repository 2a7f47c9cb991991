"""Market-basket jobs over the sales fact.

Categories are mined at a tenth of the baskets unless a job says
otherwise; brands and single products use lower thresholds because each
basket holds fewer of them per order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators import basket as mb
from spokewise.operators import companions, sequences
from spokewise.operators.backtest import suggestion_backtest as backtest
from spokewise.operators.frames import preview
from spokewise.operators.graph import connected_components, pagerank
from spokewise.operators.star import (fact_with_brand, fact_with_store_state,
                                      sales_fact_from)
from spokewise.session import checkpoint_dir
from spokewise.sources.csv import read_csv
from spokewise.sources.tables import Staging

CATEGORY_SUPPORT = 0.1
CATEGORY_CONFIDENCE = 0.2


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return sales_fact_from(Staging(spark, folder))


def _category_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return mb.baskets(_fact(spark, folder).select("order_id", "category_name"))


def category_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One basket of distinct categories per order."""
    return _category_baskets(spark, folder)


def basket_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five baskets with the smallest order ids."""
    return preview(_category_baskets(spark, folder), 5, ["order_id"])


def basket_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Category baskets as a boolean matrix, one column per category."""
    return mb.one_hot(_category_baskets(spark, folder).persist())


def category_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Category sets bought together in at least a tenth of orders."""
    return mb.frequent_itemsets(_category_baskets(spark, folder).persist(),
                                CATEGORY_SUPPORT)


def _category_rules(spark, folder, support, confidence, keep_counts=False):
    sets = mb.frequent_itemsets(_category_baskets(spark, folder).persist(), support)
    return mb.association_rules(sets, confidence, keep_counts=keep_counts)


def category_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """All category rules at support 0.05 and confidence 0.2."""
    return _category_rules(spark, folder, 0.05, 0.2).select(*mb.RULE_COLUMNS)


def strong_category_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Category rules (support 0.1, confidence 0.2) with lift above one."""
    rules = _category_rules(spark, folder, CATEGORY_SUPPORT, CATEGORY_CONFIDENCE,
                            keep_counts=True)
    return mb.strong_rules(rules).select(*mb.RULE_COLUMNS)


def rule_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """A readable sentence per category rule (support 0.1, confidence 0.2)."""
    rules = _category_rules(spark, folder, CATEGORY_SUPPORT, CATEGORY_CONFIDENCE)
    return mb.rule_descriptions(rules)


def rule_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Itemset vertices of the strong-rule graph."""
    return mb.rule_graph(strong_category_rules(spark, folder))[0]


def rule_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Lift-weighted edges of the strong-rule graph."""
    return mb.rule_graph(strong_category_rules(spark, folder))[1]


def rule_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected clusters of the strong-rule graph, direction ignored."""
    vertices, edges = mb.rule_graph(strong_category_rules(spark, folder))
    return connected_components(vertices, edges)


def rule_graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Lift-weighted PageRank of the strong-rule graph's itemsets."""
    vertices, edges = mb.rule_graph(strong_category_rules(spark, folder))
    return pagerank(vertices, edges)


def _suggestions(lines: DataFrame) -> DataFrame:
    """Suggestions from the strong rules of ``lines`` to their customers."""
    sets = mb.frequent_itemsets(mb.baskets(lines.select("order_id", "category_name")).persist(),
                                CATEGORY_SUPPORT)
    rules = mb.strong_rules(mb.association_rules(sets, CATEGORY_CONFIDENCE, keep_counts=True))
    return mb.category_suggestions(lines, rules.select(*mb.RULE_COLUMNS))


def rule_based_category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three unbought categories per customer from strong rules.

    Rules and purchases come from one materialised projection of the fact.
    """
    checkpoint_dir(spark)
    return _suggestions(_fact(spark, folder).select("customer_id", "order_id", "category_name")
                        .checkpoint(eager=True))


def suggestion_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Whether customers bought suggested categories more often than others:
    suggestions from before the latest quarter, purchases within it."""
    checkpoint_dir(spark)
    lines = (_fact(spark, folder).select("customer_id", "order_id", "order_date", "category_name")
             .checkpoint(eager=True))
    return backtest(lines, _suggestions)


def category_purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Categories bought one after another by at least a fifth of customers."""
    histories = sequences.purchase_histories(_fact(spark, folder))
    return sequences.purchase_sequences(histories, 0.2)


def brand_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Brand sets bought together in at least 2% of orders."""
    return mb.frequent_itemsets(_brand_baskets(spark, folder).persist(), 0.02)


def _brand_baskets(spark: SparkSession, folder: str) -> DataFrame:
    s = Staging(spark, folder)
    lines = fact_with_brand(_fact(spark, folder), s.products, s.brands, s.categories)
    return mb.baskets(lines.select("order_id", "brand_name"), item_col="brand_name")


def brand_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Brand rules at support 0.02 and confidence 0.1."""
    sets = mb.frequent_itemsets(_brand_baskets(spark, folder).persist(), 0.02)
    return mb.association_rules(sets, 0.1)


def _product_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return mb.baskets(_fact(spark, folder).select("order_id", "product_id"),
                      item_col="product_id")


def product_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Product baskets as sparse one-hot rows, one column per product sold."""
    return mb.one_hot_positions(_product_baskets(spark, folder).persist())


def frequently_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most typically bought in the same order, per product."""
    found = companions.companions(_product_baskets(spark, folder), top=5)
    return found.withColumnsRenamed({"item": "product_id", "companion": "companion_id"})


def product_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Product sets bought together in at least 0.5% of orders."""
    return mb.frequent_itemsets(_product_baskets(spark, folder).persist(), 0.005)


def product_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Product rules at support 0.005 and confidence 0.1."""
    sets = mb.frequent_itemsets(_product_baskets(spark, folder).persist(), 0.005)
    return mb.association_rules(sets, 0.1)


def category_rules_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Category rules mined separately for each store state's orders."""
    s = Staging(spark, folder)
    lines = fact_with_store_state(_fact(spark, folder), s.stores)
    b = mb.baskets(lines.select("state", "order_id", "category_name"),
                   group_cols=["state"]).persist()
    sets = mb.frequent_itemsets(b, CATEGORY_SUPPORT, group_cols=["state"])
    return mb.association_rules(sets, CATEGORY_CONFIDENCE, group_cols=["state"])


def sampled_category_itemsets(spark: SparkSession, folder: str,
                              seed: int = 17) -> DataFrame:
    """Frequent category sets estimated from a uniform sample of orders.

    The sample holds at least a tenth of the baskets and at least 20,000 of
    them (all if fewer): Bernoulli sampling with a five-sigma margin, drawn
    again with a new seed in the unlikely case it falls short.
    """
    b = _category_baskets(spark, folder).persist()
    n = b.count()
    need = min(n, max(math.ceil(n / 10), 20_000))
    if need >= n:
        sample = b
    else:
        frac = min(1.0, (need + 5 * math.sqrt(need) + 10) / n)
        while True:
            sample = b.sample(fraction=frac, seed=seed).checkpoint(eager=True)
            if sample.count() >= need:
                break
            seed += 1
    sets = mb.frequent_itemsets(sample, CATEGORY_SUPPORT)
    return sets.select("items", "support")


def mine_category_rules_from_csv(spark: SparkSession, path: str,
                                 min_support: float = CATEGORY_SUPPORT,
                                 min_confidence: float = CATEGORY_CONFIDENCE) -> DataFrame:
    """Rules from an uploaded order-line CSV with a header row.

    Only order_id and category_name are used; the job fails with an error
    naming a missing one.  No itemset or no rule gives an empty result with
    the rule columns.
    """
    lines = read_csv(spark, path)
    return mb.mine_rules(lines, min_support, min_confidence)


def category_rules_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Category rules mined separately for each quarter of the year (all
    years pooled), to show seasonal co-purchase."""
    lines = _fact(spark, folder).select(F.quarter("order_date").alias("quarter"),
                                        "order_id", "category_name")
    b = mb.baskets(lines, group_cols=["quarter"]).persist()
    sets = mb.frequent_itemsets(b, CATEGORY_SUPPORT, group_cols=["quarter"])
    return mb.association_rules(sets, CATEGORY_CONFIDENCE, group_cols=["quarter"])
