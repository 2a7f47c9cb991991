"""spokewise: retail analytics on Spark.

Stages a store chain's operational tables, builds a sales star schema,
scores customers by recency, frequency and monetary value, mines
association rules from order baskets and exports the warehouse, all as
DataFrame-in, DataFrame-out operators that run unchanged from a laptop
to a large cluster.
"""

__version__ = "0.1.0"
