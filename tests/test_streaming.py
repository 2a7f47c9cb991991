"""Stream operators: pair emission and replay-safe micro-batches."""

import itertools

import pandas as pd
from spokewise.operators.incremental import apply_deltas
from spokewise.streaming.sales import SalesStreamState
from spokewise.plans import star
from spokewise.sources.tables import Staging
from tests.minidata import mini_store_rows, write_tables


class FakeState:
    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, v):
        self.value = v


def test_replayed_batch_counts_once(spark, tmp_path):
    folder = write_tables(spark, mini_store_rows(), str(tmp_path / "src"))
    staging = Staging(spark, folder)
    state = SalesStreamState(spark, str(tmp_path / "state"), staging, range_size=5)
    orders = staging.orders
    state.process(orders.where("order_id <= 8"), 0)
    state.process(orders.where("order_id > 8"), 1)
    state.process(orders.where("order_id > 8"), 1)      # a replay of the same batch id
    snapshot = sorted(state.daily_store_revenue().collect())
    assert sorted(state.sales_fact().collect()) == sorted(star.sales_fact(spark, folder).collect())
    # Deltas of a batch already applied to a row are skipped, so a replay that
    # got past the journal step adds nothing either.
    keys = ["day_number", "order_date", "store_id"]
    measures = ["orders", "revenue", "amounts"]
    touched = state.store_day.read().where("last_batch = 1 AND orders > 0")
    delta = touched.select(*keys, *measures).checkpoint()
    before = {(r["order_date"], r["store_id"]): r["orders"] for r in touched.collect()}
    assert before
    apply_deltas(state.store_day, delta, keys, measures, 1)
    assert sorted(state.daily_store_revenue().collect()) == snapshot
    apply_deltas(state.store_day, delta, keys, measures, 2)
    after = {(r["order_date"], r["store_id"]): r["orders"] for r in state.daily_store_revenue().collect()}
    assert all(after[k] == 2 * n for k, n in before.items())


def test_batches_store_only_what_they_change(spark, tmp_path):
    """A correction adds the lines of its orders and leaves every stored file as it was."""
    folder = write_tables(spark, mini_store_rows(), str(tmp_path / "src"))
    state = SalesStreamState(spark, str(tmp_path / "state"), Staging(spark, folder), range_size=5)
    orders = state.fact.staging.orders
    newest = orders.groupBy("order_id").agg({"updated_at": "max"}).toDF("order_id", "updated_at")
    late = orders.join(newest.where("order_id = 1"), ["order_id", "updated_at"], "left_semi")
    moved = late.selectExpr(*[c if c != "updated_at" else "updated_at + INTERVAL 1 DAY AS updated_at"
                              for c in orders.columns])
    state.process(orders, 0)
    files = lambda: {f: f.stat().st_mtime_ns for f in (tmp_path / "state" / "fact").rglob("*.parquet")}
    before, expected = files(), sorted(state.sales_fact().collect())
    totals = sorted(state.daily_store_revenue().collect()), sorted(state.customer_metrics().collect())
    state.process(moved, 1)
    state.process(orders, 2)        # older and repeated versions
    assert before.items() <= files().items()
    assert {r["order_id"] for r in state.fact.lines.read([1]).collect()} == {1}
    assert state.fact.lines.read([2]).count() == 0
    assert sorted(state.sales_fact().collect()) == expected
    assert totals == (sorted(state.daily_store_revenue().collect()), sorted(state.customer_metrics().collect()))
