"""Recency-frequency-monetary jobs over the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators import rfm
from spokewise.operators.star import fact_tasks, sales_fact_from
from spokewise.sources.tables import Staging


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return sales_fact_from(Staging(spark, folder))


def recency_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """The latest order date among sales-fact lines."""
    return _fact(spark, folder).agg(F.max("order_date").alias("anchor_date"))


def _days(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.customer_days(_fact(spark, folder), tasks=fact_tasks(Staging(spark, folder)))


def rfm_factless(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and month-based recency per customer and purchase day."""
    return _days(spark, folder)


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with a sale."""
    return rfm.rfm_metrics(_days(spark, folder))


def rfm_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile scores and segment of every customer with a sale."""
    return rfm.rfm_fact(_days(spark, folder))


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, spend and purchase frequency of each segment."""
    return rfm.segment_summary(rfm_fact(spark, folder))
