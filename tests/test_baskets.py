"""Baskets, itemsets, rules and completion: SQL oracles, small exact cases, brute force."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from oracle_compare import assert_same_rows, duck_for

from quarry.operators import baskets as B
from quarry.plans import basket_jobs as bj

ORACLE_CASES = [
    (bj.build_baskets, bj.BUILD_BASKETS_SQL),
    (bj.collect_invoice_items, bj.COLLECT_INVOICE_ITEMS_SQL),
    (bj.frequent_itemsets, bj.FREQUENT_ITEMSETS_SQL),
    (bj.association_rules, bj.ASSOCIATION_RULES_SQL),
    (bj.complete_baskets, bj.COMPLETE_BASKETS_SQL),
    (bj.complete_new_baskets, bj.COMPLETE_NEW_BASKETS_SQL),
    (bj.complete_new_baskets_low, bj.COMPLETE_NEW_BASKETS_LOW_SQL),
    (bj.threshold_sweep, bj.THRESHOLD_SWEEP_SQL),
    (bj.describe_probe_items, bj.DESCRIBE_PROBE_ITEMS_SQL),
    (bj.rule_item_descriptions, bj.RULE_ITEM_DESCRIPTIONS_SQL),
    (bj.basket_rule_mining, bj.BASKET_RULE_MINING_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_basket_queries_match_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_for(sf001), sql)


@pytest.mark.parametrize(
    "query,sql",
    [(bj.build_baskets, bj.BUILD_BASKETS_SQL), (bj.association_rules, bj.ASSOCIATION_RULES_SQL),
     (bj.complete_new_baskets_low, bj.COMPLETE_NEW_BASKETS_LOW_SQL), (bj.describe_probe_items, bj.DESCRIBE_PROBE_ITEMS_SQL)],
    ids=["build_baskets", "association_rules", "complete_new_baskets_low", "describe_probe_items"],
)
def test_basket_queries_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), duck_for(odd), sql)


def _basket_df(spark, baskets):
    return spark.createDataFrame([(str(i), b) for i, b in enumerate(baskets)], "id string, items array<string>")


def test_small_itemsets_and_rules(spark):
    lines = spark.createDataFrame(
        [("1", "a"), ("1", "b"), ("1", "a"), ("2", "a"), ("2", "b"), ("2", "c"), ("3", "a"), ("3", "c"), ("4", "b"), ("5", None)],
        "id string, item string",
    )
    basket_df = B.baskets(lines, "id", "item")
    assert {r.id: r["items"] for r in basket_df.collect()} == {
        "1": ["a", "b"], "2": ["a", "b", "c"], "3": ["a", "c"], "4": ["b"], "5": [],
    }
    patterns = B.mine(basket_df, 0.5)  # 5 baskets: a set needs 3
    assert {tuple(r["items"]): r.freq for r in patterns.itemsets.collect()} == {("a",): 3, ("b",): 3}
    patterns = B.mine(basket_df, 0.4)  # needs 2
    got = {tuple(r["items"]): r.freq for r in patterns.itemsets.collect()}
    assert got == {("a",): 3, ("b",): 3, ("c",): 2, ("a", "b"): 2, ("a", "c"): 2}
    rules = {(tuple(r.antecedent), r.consequent[0]): (r.confidence, r.lift, r.support) for r in patterns.rules(0.6).collect()}
    assert rules.keys() == {(("a",), "b"), (("b",), "a"), (("a",), "c"), (("c",), "a")}
    assert rules[(("a",), "b")] == pytest.approx((2 / 3, (2 / 3) / (3 / 5), 2 / 5))
    assert rules[(("c",), "a")] == pytest.approx((1.0, 1.0 / (3 / 5), 2 / 5))


def test_completion_of_new_carts(spark):
    basket_df = _basket_df(spark, [["a", "b"], ["a", "b", "c"], ["a", "c"], ["b"]])
    rules = B.mine(basket_df, 0.5).rules(0.6)
    carts = spark.createDataFrame(
        [("p1", ["a"]), ("p2", ["c"]), ("p3", ["a", "b", "c"]), ("p4", ["z"]), ("p5", []), ("p6", None), ("p7", ["a", "a", None])],
        "probe_id string, items array<string>",
    )
    got = {r.probe_id: r.prediction for r in B.complete(carts, rules, "probe_id").collect()}
    assert got == {"p1": ["b", "c"], "p2": ["a"], "p3": [], "p4": [], "p5": [], "p6": [], "p7": ["b", "c"]}


def _brute_itemsets(baskets, min_freq):
    items = sorted({i for b in baskets for i in b})
    found = {}
    for size in range(1, len(items) + 1):
        any_found = False
        for combo in itertools.combinations(items, size):
            f = sum(1 for b in baskets if set(combo) <= set(b))
            if f >= min_freq:
                found[combo] = f
                any_found = True
        if not any_found:
            break
    return found


def test_itemsets_and_sweep_against_brute_force(spark):
    rng = random.Random(7)
    baskets = [sorted(set(rng.sample("abcdefg", rng.randint(0, 5)))) for _ in range(60)]
    basket_df = _basket_df(spark, baskets)
    thresholds = [(0.5, 0.6), (0.2, 0.3), (0.1, 0.2)]
    low = B.mine(basket_df, 0.1)
    sweep = {(r.min_support, r.min_confidence): r for r in B.sweep(low, thresholds).collect()}
    for support, confidence in thresholds:
        m = math.ceil(support * 60 - 1e-9)
        expected = _brute_itemsets(baskets, m)
        got = {tuple(r["items"]): r.freq for r in B.mine(basket_df, support).itemsets.collect()}
        assert got == expected
        n_rules = sum(
            1
            for s, f in expected.items()
            if len(s) >= 2
            for y in s
            if f / expected[tuple(x for x in s if x != y)] >= confidence
        )
        row = sweep[(support, confidence)]
        assert (row.itemsets, row.rules) == (len(expected), n_rules)
        assert row.largest_itemset == (max(map(len, expected)) if expected else None)


def test_min_count_is_exact():
    assert B.min_count(0.02, 1450) == 29
    assert B.min_count(0.01, 100) == 1
    assert B.min_count(0.5, 5) == 3


def test_completion_keeps_a_null_id_basket(spark):
    basket_df = _basket_df(spark, [["a", "b"], ["a", "b", "c"], ["a", "c"], ["b"]])
    rules = B.mine(basket_df, 0.5).rules(0.6)
    carts = spark.createDataFrame([(None, ["a"]), ("p2", ["c"])], "probe_id string, items array<string>")
    got = {r.probe_id: r.prediction for r in B.complete(carts, rules, "probe_id").collect()}
    assert got == {None: ["b", "c"], "p2": ["a"]}


def test_completion_against_brute_force(spark):
    rng = random.Random(11)
    baskets = [sorted(set(rng.sample("abcdefgh", rng.randint(0, 6)))) for _ in range(80)]
    basket_df = _basket_df(spark, baskets)
    rules = B.mine(basket_df, 0.1).rules(0.3)
    rule_list = [(set(r.antecedent), r.consequent[0]) for r in rules.collect()]
    expected = {
        str(i): sorted({y for x, y in rule_list if x <= set(b)} - set(b)) for i, b in enumerate(baskets)
    }
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for limit in (threshold, "-1"):  # with broadcast rules, and with shuffled ones
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        try:
            got = {r.id: r.prediction for r in B.complete(basket_df, rules, "id").collect()}
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert got == expected


def test_itemsets_with_shuffled_extensions(spark, monkeypatch):
    rng = random.Random(5)
    baskets = [sorted(set(rng.choices("abcdefghij", k=rng.randint(0, 9)))) for _ in range(60)]
    monkeypatch.setattr(B, "SMALL_SETS", 0)
    got = {tuple(r["items"]): r.freq for r in B.mine(_basket_df(spark, baskets), 0.1).itemsets.collect()}
    assert got == _brute_itemsets(baskets, 6)


def test_shared_items_are_worked_out_once(spark, monkeypatch, capsys):
    cut_lineage = B.cut_lineage

    def explained(df, name):
        if name == "held_itemsets":
            df.explain()
        return cut_lineage(df, name)

    monkeypatch.setattr(B, "cut_lineage", explained)
    patterns = B.mine(spark.createDataFrame([(["a", "b", "c"],), (["a", "b"],)], "items array<string>"), 0.5)
    assert patterns.itemsets.count() == 7
    plans = capsys.readouterr().out
    assert plans.count("array_intersect(") == plans.count("== Physical Plan ==") > 0


def test_what_is_kept_of_long_baskets_grows_with_their_length(spark, monkeypatch):
    # Every item lies in two baskets, and no two items lie together in more than one.
    baskets = [[f"{min(i, j)}-{max(i, j)}" for j in range(40) if j != i] for i in range(40)]
    cut_lineage, kept = B.cut_lineage, []

    def measured(df, name):
        table = cut_lineage(df, name)
        if name == "held_itemsets":
            kept.append(sum(len(repr(tuple(row))) for row in table.collect()))
        return table

    monkeypatch.setattr(B, "cut_lineage", measured)
    assert B.mine(_basket_df(spark, baskets), 0.05).itemsets.count() == 780
    assert 0 < sum(kept) < 60 * 40 * 39
