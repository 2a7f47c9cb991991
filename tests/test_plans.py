"""Physical-plan checks: no Python in the warehouse plans, no global
NTILE window, pruned scans."""

from spokewise.operators import current
from spokewise.plans import reports, rfm, star


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_jvm_only_and_pruned(spark, sf0001):
    plan = plan_text(star.sales_fact(spark, sf0001))
    assert "Python" not in plan
    assert "staff_id" not in plan and "required_date" not in plan


def test_fact_lines_are_not_sorted_for_the_join(spark, sf0001):
    """Each task keeps its headers in a hash table, also where none may be broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = plan_text(star.sales_fact(spark, sf0001))
    finally:
        spark.conf.set(key, usual)
    assert "ShuffledHashJoin [order_id" in plan and "SortMergeJoin [order_id" not in plan


def test_rfm_scores_without_global_ntile(spark, sf0001):
    plan = plan_text(rfm.rfm_fact(spark, sf0001))
    assert "ntile" not in plan.lower()
    assert "Python" not in plan


def test_partitions_follow_the_number_of_lines(spark, monkeypatch):
    """A task of the fact holds a bounded number of lines, however many there are."""
    monkeypatch.setattr(current, "FEW_LINES", 100)
    monkeypatch.setattr(current, "LINES_PER_TASK", 50)
    lines = spark.range(1000).selectExpr("id AS order_id", "1 AS item_id")
    assert current.current_lines(lines.unionAll(lines), prepartition=True).rdd.getNumPartitions() == 40
    assert current.current_lines(lines.unionAll(lines), prepartition=True).count() == 1000


def test_number_of_tasks_has_a_bound():
    """There are just as many as bound the lines, and so the memory, of each."""
    assert current.order_tasks(current.FEW_LINES) is None
    assert (current.order_tasks(66_000_000), current.order_tasks(400_000_000)) == (264, 1600)


def test_rows_dealt_out_by_order_and_customer_give_the_same(spark, sf0001, monkeypatch):
    jobs = (star.sales_fact, rfm.rfm_metrics, reports.cohort_retention, reports.customer_purchase_summary)
    rows = lambda: [sorted(map(str, job(spark, sf0001).collect())) for job in jobs]
    few = rows()
    monkeypatch.setattr(current, "FEW_LINES", 100)
    monkeypatch.setattr(current, "LINES_PER_TASK", 1000)
    assert current.order_tasks(5000) == 5
    assert rows() == few and all(few)
