"""The distributed NTILE equals Spark's single-partition NTILE."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokewise.operators.ntile import ntile


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=60),
       st.integers(1, 7), st.integers(2, 5), st.booleans())
def test_equals_window_ntile(spark, values, parts, buckets, grouped):
    rows = [(i, (i % 3) if grouped else 0, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, g int, v int").repartition(3)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    by = ["g"] if grouped else []
    got = ntile(df, buckets, order, "b", by, num_partitions=parts)
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    want = df.withColumn("b", F.ntile(buckets).over(w))
    assert sorted(got.select("id", "b").collect()) == sorted(want.select("id", "b").collect())


def test_ten_rows_fill_earlier_buckets(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    got = ntile(df, 4, [F.col("k").asc()], "b", num_partitions=3)
    sizes = [r["count"] for r in got.groupBy("b").count().orderBy("b").collect()]
    assert sizes == [3, 3, 2, 2]
