"""Merges into keyed tables are exact and idempotent."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise.operators.current import latest_orders
from spokewise.operators.incremental import KeyedTable, WatermarkedStage, upsert_latest_orders, upsert_rows
from tests.minidata import ORDERS_SCHEMA

T = dt.datetime(2020, 1, 1)


def orders(spark, rows):
    return spark.createDataFrame(
        [(o, c, 1, None, None, None, 1, 1, T + dt.timedelta(hours=h)) for o, c, h in rows],
        ORDERS_SCHEMA)


def test_latest_version_wins_in_any_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "order_id", range_size=2)
    table.create(latest_orders(orders(spark, [(1, 10, 0), (2, 20, 0)])))
    upsert_latest_orders(table, orders(spark, [(1, 11, 5), (3, 30, 1)]))
    upsert_latest_orders(table, orders(spark, [(1, 12, 2), (3, 30, 1)]))
    again = sorted(table.read().select("order_id", "customer_id").collect())
    upsert_latest_orders(table, orders(spark, [(1, 12, 2), (3, 30, 1)]))
    got = sorted(table.read().select("order_id", "customer_id").collect())
    assert got == again == [(1, 11), (2, 20), (3, 30)]


def test_replace_rows_empties_ranges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", range_size=10)
    table.create(spark.createDataFrame([(1, "a"), (15, "b")], "k long, v string"))
    empty = spark.createDataFrame([], "k long, v string")
    table.replace_rows(spark.createDataFrame([(15,)], "k long"), empty, ["k"])
    assert sorted(table.read().collect()) == [(1, "a")]


def stop_after_some_files(spark, path):
    """Leave what a merge leaves that stopped while moving its files into place."""
    folder = path / "merge=000000000099" / "key_range=0"
    spark.createDataFrame([(1, "half")], "k long, v string").write.parquet(str(folder))


def test_stopped_merge_loses_nothing(spark, tmp_path):
    rows = [(1, "a"), (2, "b"), (15, "c")]
    table = KeyedTable(spark, str(tmp_path / "t"), "k", range_size=10)
    table.create(spark.createDataFrame(rows, "k long, v string"))
    stop_after_some_files(spark, tmp_path / "t")
    later = KeyedTable(spark, str(tmp_path / "t"), "k", range_size=10)
    assert sorted(map(tuple, later.read().collect())) == rows
    upsert_rows(later, spark.createDataFrame([(1, "new")], "k long, v string"), ["k"])
    assert sorted(map(tuple, later.read().collect())) == [(1, "new"), (2, "b"), (15, "c")]


def test_failed_merge_leaves_the_table_as_it_was(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", range_size=10)
    table.create(spark.createDataFrame([(1, "a"), (15, "b")], "k long, v string"))
    failing = F.when(F.col("k") == 15, F.raise_error(F.lit("stopped"))).otherwise(F.col("v"))
    with pytest.raises(Exception, match="stopped"):
        table.merge(table.read(), lambda current: current.withColumn("v", failing.cast("string")))
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (15, "b")]


def test_replaced_ranges(spark, tmp_path):
    """Replaced copies go if the same object wrote them; those of earlier runs are listed."""
    change = lambda v: spark.createDataFrame([(1, v), (None, "no key")], "k long, v string")
    table = KeyedTable(spark, str(tmp_path / "t"), "k", range_size=10)
    table.create(spark.createDataFrame([(1, "a"), (15, "b")], "k long, v string"))
    for v in "cde":
        upsert_rows(table, change(v), ["k"])
    assert len(table.superseded()) == 1
    later = KeyedTable(spark, str(tmp_path / "t"), "k", range_size=10)
    for v in "fg":
        upsert_rows(later, change(v), ["k"])
    assert len(later.superseded()) == 3
    later.create(later.read())
    assert sorted(map(tuple, later.read().collect())) == [(1, "g"), (15, "b")]
    later.create(later.read().limit(0))
    assert later.read().columns == ["k", "v"] and later.read().count() == 0


def test_merge_reads_lines_of_changed_ranges_only(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", range_size=10)
    spark.range(100).withColumnRenamed("id", "k").write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines")).where(table.within([-1, 2, 3, 7]))
    assert "GreaterThanOrEqual(k,20)" in lines._jdf.queryExecution().toString()
    assert sorted(r["k"] for r in lines.collect()) == [*range(20, 40), *range(70, 80)]


def test_watermark_resumes(spark, tmp_path):
    stage = WatermarkedStage(spark, str(tmp_path / "s"), range_size=2)
    first = orders(spark, [(1, 10, 0), (2, 20, 1)])
    assert stage.run(first) == 2
    both = first.unionByName(orders(spark, [(1, 11, 3), (4, 40, 4)]))
    assert stage.run(both) == 2            # only rows above the watermark
    assert stage.run(both) == 0            # rerunning changes nothing
    assert sorted(stage.read().select("order_id", "customer_id").collect()) == [(1, 11), (2, 20), (4, 40)]
    assert stage.watermark() == int((T + dt.timedelta(hours=4)).replace(
        tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_unfinished_watermark_is_ignored(spark, tmp_path):
    stage = WatermarkedStage(spark, str(tmp_path / "s"), range_size=2)
    first = orders(spark, [(1, 10, 0), (2, 20, 1)])
    stage.run(first)
    mark = stage.watermark()
    (tmp_path / "s" / "_watermark" / str(mark + 10 ** 12)).mkdir()   # a write that stopped half-way
    assert stage.watermark() == mark
    assert stage.run(first.unionByName(orders(spark, [(3, 30, 5)]))) == 1


def test_only_new_rows_are_read(spark, tmp_path):
    """The watermark reaches the Parquet scan as a filter on the change time."""
    stage = WatermarkedStage(spark, str(tmp_path / "s"), range_size=2)
    stage.run(orders(spark, [(1, 10, 0)]))
    orders(spark, [(1, 10, 0), (2, 20, 3)]).write.parquet(str(tmp_path / "landed"))
    new = stage.above_watermark(spark.read.parquet(str(tmp_path / "landed")))
    assert "GreaterThan(updated_at" in new._jdf.queryExecution().toString()
    assert [r["order_id"] for r in new.collect()] == [2]


def test_utc_month_ignores_session_zone(spark):
    from spokewise.operators.incremental import utc_month
    late = dt.datetime(2018, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("Asia/Tokyo", "America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", other)
            df = spark.range(1).select(F.timestamp_seconds(F.lit(int(late.timestamp()))).alias("ts"))
            assert str(df.select(utc_month("ts")).first()[0]) == "2018-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
