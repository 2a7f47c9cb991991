"""Companions, purchase sequences, restatements, forecast and backtest."""

import datetime as dt
import itertools
import os
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from spokewise.operators import backtest, basket, companions, forecast, sequences
from spokewise.plans import reports, star
from spokewise.sources import catalog
from tests.minidata import mini_store_rows, write_tables


# -- bought together -----------------------------------------------------------

def test_companions_equal_plain_counts(spark):
    dice = random.Random(3)
    orders = [(k, item) for k in range(400) for item in {dice.choice("aabcdefgh") for _ in range(dice.randint(0, 5))}]
    found = companions.companions(basket.baskets(spark.createDataFrame(orders, "order_id int, item string"), item_col="item"), top=3)
    held = {item: {k for k, x in orders if x == item} for _, item in orders}
    want = []
    for item, mine in held.items():
        shares = sorted((-Fraction(len(mine & theirs), len(mine | theirs)), other) for other, theirs in held.items()
                        if other != item and mine & theirs)
        want += [(item, rank, other, len(mine & held[other]), float(-share)) for rank, (share, other) in enumerate(shares[:3], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_fractions_that_doubles_cannot_tell_apart(spark):
    pairs = [(99_999_999_998, 99_999_999_999), (99_999_999_997, 99_999_999_998), (1, 3), (2, 6), (5, 5)]
    rows = spark.createDataFrame(pairs, "t long, u long").select("t", "u", *companions.fraction_digits("t", "u")).collect()
    key = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert key[1, 3] == key[2, 6] < key[pairs[1]] < key[pairs[0]] < key[5, 5]


# -- one after another -----------------------------------------------------------

def holds(history, pattern):
    days = iter(history)
    return all(any(set(step) <= day for day in days) for step in pattern)


def test_sequences_equal_a_plain_search(spark):
    dice = random.Random(4)
    lines = [(c, dt.date(2018, 1, dice.randint(1, 4)), dice.choice("ABC")) for c in range(30) for _ in range(dice.randint(1, 12))]
    found = sequences.purchase_sequences(sequences.purchase_histories(
        spark.createDataFrame(lines * 2, "customer_id int, order_date date, category_name string")), 0.2)
    days = {c: sorted({d for k, d, _ in lines if k == c}) for c, *_ in lines}
    histories = [[{x for k, e, x in lines if k == c and e == d} for d in dates] for c, dates in days.items()]
    steps = [s for n in (1, 2, 3) for s in itertools.combinations("ABC", n)]
    want = {}
    for pattern in itertools.chain(*(itertools.product(steps, repeat=n) for n in (2, 3, 4))):
        freq = sum(holds(h, pattern) for h in histories)
        if 5 * freq >= len(histories):
            want[pattern] = freq
    got = {tuple(map(tuple, r["pattern"])): r["freq"] for r in found.collect()}
    assert got == want and any(len(p) > 2 for p in got)


def test_sequences_mined_by_all_tasks_together_are_the_same(spark):
    """However few items one task may take, no pattern is lost."""
    dice = random.Random(9)
    lines = [(c, dt.date(2018, 1, dice.randint(1, 4)), dice.choice("ABC")) for c in range(20) for _ in range(8)]
    histories = sequences.purchase_histories(
        spark.createDataFrame(lines, "customer_id int, order_date date, category_name string"))
    alone, together = (sorted(map(str, sequences.purchase_sequences(histories, 0.3, local_items=n).collect()))
                       for n in (sequences.LOCAL_ITEMS, 1))
    assert alone == together and alone


def test_long_sequences_are_found(spark):
    """Twelve purchase days in a row are more items than the miner looks for by default."""
    days = [(c, dt.date(2018, 1, d), "A") for c in (1, 2) for d in range(1, 13)]
    lines = spark.createDataFrame(days, "customer_id int, order_date date, category_name string")
    found = sequences.purchase_sequences(sequences.purchase_histories(lines), 1.0)
    assert sorted(len(r["pattern"]) for r in found.collect()) == list(range(2, 13))
    assert sequences.purchase_sequences(sequences.purchase_histories(lines.limit(0))).count() == 0


# -- restatements ----------------------------------------------------------------

def test_newest_restatements_equal_the_fact(spark, sf0001):
    newest = (reports.revenue_restatements(spark, sf0001).groupBy("quarter_start")
              .agg(F.max_by(F.struct("orders", "revenue"), "refresh_date").alias("v")).select("quarter_start", "v.*"))
    fact = (star.sales_fact(spark, sf0001).groupBy(F.trunc("order_date", "quarter").alias("quarter_start"))
            .agg(F.count_distinct("order_id"), F.sum("sales_amount")))
    assert sorted(map(tuple, newest.collect())) == sorted(map(tuple, fact.collect()))


def test_a_moved_order_is_restated_in_both_quarters(spark, tmp_path):
    rows = mini_store_rows()
    first = rows["sales_orders"][0]
    moved = (*first[:3], dt.date(2017, 5, 1), *first[4:8], dt.datetime(2019, 4, 1))  # seen from July on
    rows["sales_orders"] = [first, moved]
    got = reports.revenue_restatements(spark, write_tables(spark, rows, str(tmp_path))).collect()
    day = dt.date
    assert sorted(tuple(r)[:3] + (r["prev_orders"],) for r in got) == [
        (day(2019, 4, 1), day(2017, 1, 1), 1, 0), (day(2019, 7, 1), day(2017, 1, 1), 0, 1), (day(2019, 7, 1), day(2017, 4, 1), 1, 0)]


# -- forecast and backtest -------------------------------------------------------

def monthly_lines(spark, growth):
    """Made-up sales of three categories with a summer peak and yearly growth."""
    dice, rows = random.Random(6), []
    for year, month, (name, size) in itertools.product(range(2015, 2019), range(1, 13), {"A": 400, "B": 90, "C": 12}.items()):
        season = 1 + 0.5 * (month in (6, 7, 8))
        units = round(size * season * growth ** (year - 2015) * dice.uniform(0.9, 1.1))
        rows.append((dt.date(year, month, dice.randint(1, 28)), name, units))
    return spark.createDataFrame(rows, "order_date date, category_name string, quantity int")


def test_forecast_follows_growth_and_season(spark):
    lines = monthly_lines(spark, 1.3)
    sold = {(r["order_date"].replace(day=1), r["category_name"]): r["quantity"] for r in lines.collect()}
    rows = forecast.demand_forecast(lines).collect()
    assert len(rows) == 18 and sum(r["units"] is None for r in rows) == 9
    known = [r for r in rows if r["units"] is not None]
    assert all(r["units"] == sold[r["month"], r["category_name"]] for r in known)
    last_year = lambda r: sold[r["month"].replace(year=2017), r["category_name"]]
    assert 2 * sum(abs(r["forecast"] - r["units"]) for r in known) < sum(abs(last_year(r) - r["units"]) for r in known)
    unseen = forecast.demand_forecast(lines.withColumn("quantity", F.when(F.col("order_date") < "2018-10-01", F.col("quantity")).otherwise(9)))
    before = {(r["month"], r["category_name"]): r["forecast"] for r in known}
    assert all(r["forecast"] == pytest.approx(before[r["month"], r["category_name"]]) for r in unseen.where("month < '2019-01-01'").collect())


def test_forecast_of_little_history(spark):
    rows = [(dt.date(2018, 5, 3), "A", 4), (dt.date(2018, 5, 9), "B", None), (dt.date(2018, 2, 1), "A", -7)]
    got = forecast.demand_forecast(spark.createDataFrame(rows, "order_date date, category_name string, quantity int")).collect()
    assert len(got) == 12 and all(r["forecast"] >= 0 for r in got)
    assert {r["units"] for r in got if r["month"] == dt.date(2018, 5, 1)} == {4, 0}
    assert forecast.demand_forecast(monthly_lines(spark, 1).limit(0)).count() == 0


def test_suggestions_see_nothing_of_the_last_quarter(spark):
    seen = []

    def suggest(lines):
        seen.append(lines.agg(F.max("order_date"), F.count(F.lit(1))).first())
        return spark.createDataFrame([(1, "B"), (2, "B"), (9, "B")], "customer_id int, category_name string")

    day = lambda month: dt.date(2018, month, 5)
    rows = [(1, 1, day(9), "A"), (2, 2, day(9), "A"), (3, 3, day(8), "A"), (4, 4, day(8), "B"), (5, 5, day(8), "A"),
            (1, 6, day(10), "B"), (2, 7, day(11), "A"), (3, 8, day(12), "B"), (4, 9, day(12), "A"), (6, 10, day(12), "B")]
    found = backtest.suggestion_backtest(
        spark.createDataFrame(rows, "customer_id int, order_id int, order_date date, category_name string"), suggest)
    assert [tuple(s) for s in seen] == [(day(9), 5)]
    assert sorted(map(tuple, found.collect())) == [("A", 0, 0, None, 1, 1, 1.0), ("B", 2, 1, 0.5, 1, 1, 1.0)]


# -- staging with control totals ---------------------------------------------------

class SmallSource(catalog.FolderSource):
    """A made-up table whose rows lie within, outside and beside the key ranges."""

    keys = [None, None, -5, 0, 1, 1, 5, 9, 10, 99]
    lost = "false"

    def read_table(self, schema, table, partitioning=None):
        whole = self.spark.createDataFrame([(k, "x") for k in self.keys], "id long, name string")
        if partitioning is None:
            return whole
        parts = [whole.where(f"({condition}) AND NOT ({self.lost})") for condition in partitioning.predicates()]
        return parts[0].union(parts[1]).union(parts[2])


def test_ranges_read_every_row_once(spark, tmp_path):
    source, ranges = SmallSource(spark, ""), {"s.t": catalog.RangePartitioning("id", 0, 10, 3)}
    (name, totals), = catalog.stage_verified(source, [("s", "t")], str(tmp_path), ranges)
    assert name == "s_t" and (totals["row_count"], totals["distinct_keys"], totals["min_key"], totals["max_key"]) == (10, 7, -5, 99)
    staged = Counter(r["id"] for r in spark.read.parquet(os.path.join(str(tmp_path), "s_t.parquet")).collect())
    assert staged == Counter(SmallSource.keys)


@pytest.mark.parametrize("lost", ["id = 5", "id IS NULL", "id = 99"])
def test_a_lost_row_fails_the_run(spark, tmp_path, lost):
    source = SmallSource(spark, "")
    source.lost = f"coalesce({lost}, false)"
    with pytest.raises(RuntimeError, match="row_count"):
        catalog.stage_verified(source, [("s", "t")], str(tmp_path), {"s.t": catalog.RangePartitioning("id", 0, 10, 3)})
