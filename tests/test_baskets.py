"""Itemsets and rules on hand-sized baskets, and brute-force checks."""

import itertools
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spokewise.operators import basket as mb

LINES = [(1, "A"), (1, "B"), (1, "C"), (1, "A"), (2, "A"), (2, "B"), (2, "C"), (3, "A"),
         (3, "B"), (4, "A"), (4, "D"), (5, "D"), (5, None), (None, "B")]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "order_id bigint, category_name string")


def as_sets(df):
    return {tuple(r["items"]): r["freq"] for r in df.collect()}


def test_itemsets_on_threshold(spark):
    b = mb.baskets(lines_df(spark, LINES))
    got = as_sets(mb.frequent_itemsets(b, 0.2))
    assert got == {("A",): 4, ("B",): 3, ("C",): 2, ("D",): 2, ("A", "B"): 3, ("A", "C"): 2,
                   ("A", "D"): 1, ("B", "C"): 2, ("A", "B", "C"): 2}


EXPECTED_RULES = """A,B,0.6,0.75,1.25
A,C,0.4,0.5,1.25
A,D,0.2,0.25,0.625
A,BC,0.4,0.5,1.25
B,A,0.6,1.0,1.25
B,C,0.4,0.6667,1.6667
B,AC,0.4,0.6667,1.6667
C,A,0.4,1.0,1.25
C,B,0.4,1.0,1.6667
C,AB,0.4,1.0,1.6667
D,A,0.2,0.5,0.625
AB,C,0.4,0.6667,1.6667
AC,B,0.4,1.0,1.6667
BC,A,0.4,1.0,1.25"""


def test_rules_with_multi_item_consequents(spark):
    rules = mb.mine_rules(lines_df(spark, LINES), 0.2, 0.2)
    got = {("".join(r["antecedents"]), "".join(r["consequents"])):
           (round(r["support"], 4), round(r["confidence"], 4), round(r["lift"], 4))
           for r in rules.collect()}
    want = {}
    for line in EXPECTED_RULES.splitlines():
        a, c, s, conf, lift = line.split(",")
        want[(a, c)] = (float(s), float(conf), float(lift))
    assert got == want


def test_strong_rules_and_graph(spark):
    b = mb.baskets(lines_df(spark, LINES))
    rules = mb.association_rules(mb.frequent_itemsets(b, 0.2), 0.2, keep_counts=True)
    strong = mb.strong_rules(rules)
    assert strong.count() == 12
    vertices, edges = mb.rule_graph(strong)
    assert vertices.count() == 6 and edges.count() == 12


def test_support_threshold_is_exact(spark):
    rows = [(i, "A") for i in range(55)] + [(i, "B") for i in range(55, 100)]
    got = as_sets(mb.frequent_itemsets(mb.baskets(lines_df(spark, rows)), 0.55))
    assert got == {("A",): 55}


def test_independence_is_not_strong(spark):
    rows = [(1, "A"), (1, "B"), (2, "A"), (3, "B"), (4, "C")]
    b = mb.baskets(lines_df(spark, rows))
    rules = mb.association_rules(mb.frequent_itemsets(b, 0.25), 0.2, keep_counts=True)
    assert rules.where("lift = 1.0").count() == 2
    assert mb.strong_rules(rules).count() == 0


def test_empty_input_keeps_schema(spark):
    rules = mb.mine_rules(lines_df(spark, []), 0.2, 0.2)
    assert rules.count() == 0
    assert rules.columns == list(mb.RULE_COLUMNS)
    none_frequent = mb.mine_rules(lines_df(spark, [(1, "A"), (2, "B")]), 0.9, 0.2)
    assert none_frequent.count() == 0


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1, "A")], "order_id bigint, category string")
    with pytest.raises(ValueError, match="category_name"):
        mb.mine_rules(df, 0.2, 0.2)


def brute_force_rules(baskets, min_support, min_conf):
    n = len(baskets)
    items = sorted(set().union(*baskets)) if baskets else []
    freq = {}
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            c = sum(1 for b in baskets if set(combo) <= b)
            if c > 0 and Fraction(c) >= Fraction(str(min_support)) * n:
                freq[combo] = c
    rules = {}
    for z, fz in freq.items():
        if len(z) < 2:
            continue
        for r in range(1, len(z)):
            for x in itertools.combinations(z, r):
                y = tuple(i for i in z if i not in x)
                if Fraction(fz) >= Fraction(str(min_conf)) * freq[x]:
                    rules[(x, y)] = (fz, freq[x], freq[y])
    return freq, rules


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sets(st.sampled_from("ABCDE"), min_size=1, max_size=4), min_size=1, max_size=25),
       st.sampled_from([0.1, 0.2, 0.3]), st.sampled_from([0.2, 0.5]))
def test_rules_equal_brute_force(spark, baskets, min_support, min_conf):
    rows = [(i, item) for i, b in enumerate(baskets) for item in b]
    sets = mb.frequent_itemsets(mb.baskets(lines_df(spark, rows)), min_support)
    rules = mb.association_rules(sets, min_conf, keep_counts=True).collect()
    freq, want = brute_force_rules(baskets, min_support, min_conf)
    assert as_sets(sets) == freq
    got = {(tuple(r["antecedents"]), tuple(r["consequents"])): (r["freq_z"], r["freq_x"], r["freq_y"])
           for r in rules}
    assert got == want


def test_one_hot_round_trip(spark):
    b = mb.baskets(lines_df(spark, LINES))
    matrix = mb.one_hot(b)
    assert matrix.columns == ["order_id", "A", "B", "C", "D"]
    back = {r["order_id"]: sorted(c for c in "ABCD" if r[c]) for r in matrix.collect()}
    assert back == {r["order_id"]: list(r["items"]) for r in b.collect()}


def test_one_hot_refuses_huge_vocabulary(spark):
    b = mb.baskets(lines_df(spark, [(i, f"item{i}") for i in range(12)]))
    with pytest.raises(ValueError):
        mb.one_hot(b, max_items=10)


def test_sparse_one_hot_of_many_items(spark):
    rows = [(k // 2, f"item{k:05d}") for k in range(5000)] + [(0, "item04999")]
    baskets = mb.baskets(lines_df(spark, rows))
    places = {r["item"]: r["position"] for r in mb.item_positions(baskets).collect()}
    assert places == {f"item{k:05d}": k for k in range(5000)}
    got = {r["order_id"]: r for r in mb.one_hot_positions(baskets).collect()}
    assert got[0]["positions"] == [0, 1, 4999] and got[7]["positions"] == [14, 15] and got[7]["width"] == 5000


def test_grown_consequents_equal_all_splits(spark):
    rows = [(k, item) for k in range(60) for item in "ABCDE" if (k * ord(item)) % 7 > 0]
    sets = mb.frequent_itemsets(mb.baskets(lines_df(spark, rows)), 0.05)
    rules = lambda most: sorted(map(tuple, mb.association_rules(sets, 0.6, keep_counts=True, most_split=most).collect()))
    assert rules(2) == rules(12) and any(len(r[1]) > 2 for r in rules(2))


def test_rules_of_a_set_of_21_items(spark):
    """Made-up counts: the whole set and, of its parts, those that its rules with confidence 0.9 need."""
    whole = [f"i{k:02d}" for k in range(21)]
    sets = [(whole, 90)] + [([x for x in whole if x != y], 95 if y in ("i00", "i05") else 900) for y in whole]
    sets += [([x for x in whole if x not in ("i00", "i05")], 100)] + [([y], 1000) for y in whole] + [(["i00", "i05"], 950)]
    table = spark.createDataFrame([(s, n, 2000, n / 2000) for s, n in sets],
                                  "items array<string>, freq long, n_baskets long, support double")
    found = mb.association_rules(table, 0.9)
    long_ones = {tuple(r["consequents"]) for r in found.where("size(antecedents) + size(consequents) = 21").collect()}
    assert long_ones == {("i00",), ("i05",), ("i00", "i05")}


def test_a_tiny_group_does_not_lower_the_threshold_of_a_large_one(spark, monkeypatch):
    supports = []
    miner = mb.FPGrowth
    monkeypatch.setattr(mb, "FPGrowth", lambda **k: supports.append(k["minSupport"]) or miner(**k))
    rows = [("big", k, item) for k in range(200) for item in ("A", "B" if k % 2 else "C", f"rare{k}")]
    rows += [("tiny", 900 + k, "Z") for k in range(3)] + [(None, 950, "N")]
    lines = spark.createDataFrame(rows, "state string, order_id int, category_name string")
    sets = mb.frequent_itemsets(mb.baskets(lines, group_cols=["state"]), 0.1, group_cols=["state"])
    got = {(r["state"], *r["items"]): r["freq"] for r in sets.collect() if r["state"]}
    assert got == {("big", "A"): 200, ("big", "B"): 100, ("big", "C"): 100, ("big", "A", "B"): 100, ("big", "A", "C"): 100,
                   ("tiny", "Z"): 3}
    assert len(supports) == 2 and min(supports) > 0.09
