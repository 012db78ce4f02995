"""Frequent itemsets and association rules against hand counts and brute force."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import basket
from tillroll.plans import products
from tillroll.plans.inputs import warehouse


def _baskets(spark, texts):
    return spark.createDataFrame([(str(i), sorted(set(t))) for i, t in enumerate(texts)],
                                 "invoice_id string, items array<string>")


def test_ten_baskets_itemsets_and_rules(spark):
    b = _baskets(spark, "ABC ABC ABC AB A C D D DE E".split())
    itemsets = basket.frequent_itemsets(b, 0.2)
    got = {"".join(r["items"]): r["basket_count"] for r in itemsets.collect()}
    assert got == {"A": 5, "B": 4, "C": 4, "D": 3, "E": 2, "AB": 4, "AC": 3, "BC": 3, "ABC": 3}
    strong = basket.strong_rules(basket.association_rules(itemsets, 10, 0.1), 10)
    rules = {("".join(r["antecedents"]), "".join(r["consequents"])): (r["confidence"], r["lift"])
             for r in strong.collect()}
    expected = {("A", "B"): (0.8, 2.0), ("B", "A"): (1.0, 2.0), ("A", "C"): (0.6, 1.5), ("C", "A"): (0.75, 1.5),
                ("B", "C"): (0.75, 1.875), ("C", "B"): (0.75, 1.875), ("AB", "C"): (0.75, 1.875),
                ("AC", "B"): (1.0, 2.5), ("BC", "A"): (1.0, 2.0), ("A", "BC"): (0.6, 2.0),
                ("B", "AC"): (0.75, 2.5), ("C", "AB"): (0.75, 1.875)}
    assert rules.keys() == expected.keys()
    for k, (c, lift) in expected.items():
        assert math.isclose(rules[k][0], c) and math.isclose(rules[k][1], lift)


def test_two_published_rules_metrics(spark):
    # 36,457 baskets: 1,137 with X and Y, 3,718 with X alone, 471 with Y alone, the rest a filler item
    rows = ([["X", "Y"]] * 1137 + [["X"]] * 3718 + [["Y"]] * 471 + [["F"]] * 31131)
    b = spark.createDataFrame([(str(i), r) for i, r in enumerate(rows)], "invoice_id string, items array<string>")
    n = len(rows)
    itemsets = basket.frequent_itemsets(b, 0.01, basket_count=n)
    rules = {(r["antecedents"][0], r["consequents"][0]): r.asDict()
             for r in basket.association_rules(itemsets, n, 0.1).collect()}
    xy, yx = rules[("X", "Y")], rules[("Y", "X")]
    expected_xy = dict(antecedent_support=0.133171, consequent_support=0.044107, support=0.031187,
                       confidence=0.234192, lift=5.309653, representativity=1.0, leverage=0.025314,
                       conviction=1.248215, zhangs_metric=0.936359, jaccard=0.213481, certainty=0.198856,
                       kulczynski=0.470641)
    expected_yx = dict(confidence=0.707090, conviction=2.959367, zhangs_metric=0.849115, certainty=0.662090)
    for k, v in expected_xy.items():
        assert round(xy[k], 6) == pytest.approx(v, abs=1e-6), k
    for k, v in expected_yx.items():
        assert round(yx[k], 6) == pytest.approx(v, abs=1e-6), k
    strong = basket.strong_rules(basket.association_rules(itemsets, n, 0.1), n).collect()
    assert [(r["antecedents"], r["consequents"]) for r in strong] == [(["Y"], ["X"])]


def test_rules_match_brute_force_on_random_baskets(spark):
    rng = random.Random(3)
    items = list("ABCDEFG")
    texts = [rng.sample(items, rng.randint(1, 5)) for _ in range(120)]
    b = _baskets(spark, texts)
    itemsets = basket.frequent_itemsets(b, 0.1)
    got = {tuple(r["items"]): r["basket_count"] for r in itemsets.collect()}
    sets = [set(t) for t in texts]
    expected = {}
    for size in range(1, len(items) + 1):
        for combo in itertools.combinations(items, size):
            count = sum(1 for s in sets if set(combo) <= s)
            if count * 10 >= len(sets):
                expected[combo] = count
    assert got == expected
    rules = basket.association_rules(itemsets, len(sets), 0.1).collect()
    n_rules = sum(1 for combo in expected if len(combo) >= 2 for k in range(1, len(combo))
                  for a in itertools.combinations(combo, k) if expected[combo] * 10 >= expected[a])
    assert len(rules) == n_rules


def test_lattice_and_pairs_at_one_basket(spark):
    texts = "ABC ABC ABC AB A C D D DE E".split()
    b = _baskets(spark, texts)
    got = {"".join(r["items"]) for r in basket.frequent_itemsets(b, 0.1).collect()}
    assert got == {"A", "B", "C", "D", "E", "AB", "AC", "BC", "ABC", "DE"}
    pairs = {r["item_a"] + r["item_b"]: r["basket_count"] for r in basket.frequent_pairs(b, 10, 0.1).collect()}
    assert pairs == {"AB": 4, "AC": 3, "BC": 3, "DE": 1}


def test_one_to_one_rules_agree_with_rules_from_itemsets(spark):
    rng = random.Random(8)
    b = _baskets(spark, [rng.sample("ABCDEFGH", rng.randint(1, 6)) for _ in range(200)])
    rows = lambda rules: sorted((r["antecedents"][0], r["consequents"][0], r["n_ac"], round(r["lift"], 9)) for r in basket.strong_rules(rules, 200).collect()
                                if len(r["antecedents"]) == len(r["consequents"]) == 1)
    from_pairs = rows(basket.pair_rules(basket.frequent_pairs(b, 200, 0.05), b, 200))
    assert from_pairs and from_pairs == rows(basket.association_rules(basket.frequent_itemsets(b, 0.05), 200, 0.1))


def test_rules_of_an_itemset_of_21_items(spark):
    # one long itemset whose every proper subset is much more frequent, bar the largest ones
    items = [f"i{k:02d}" for k in range(21)]
    sets = [(items, 10)] + [(items[:k] + items[k + 1:], 10 if k == 0 else 1000) for k in range(21)] + [([i], 2000) for i in items]
    table = spark.createDataFrame([(s, len(s), n) for s, n in sets], "items array<string>, size int, basket_count long")
    rules = basket.association_rules(table, 5000, 0.5).where("size(antecedents) = 20").collect()
    assert [(r["antecedents"], r["consequents"]) for r in rules] == [(items[1:], items[:1])]


def test_pairs_counted_within_small_summaries(spark, monkeypatch):
    monkeypatch.setattr(basket, "PAIRS_AT_ONCE", 50)
    draw = random.Random(6)
    items = [f"item{n:03}" for n in range(200)]
    found = [draw.sample(items, draw.randint(0, 6)) + draw.sample(["a", "b", "c", "é"], draw.randint(0, 4)) for _ in range(600)]
    exact = Counter(pair for one in found for pair in itertools.combinations(sorted(one), 2))
    table = spark.createDataFrame([(one,) for one in found], "items array<string>").repartition(5)
    pairs = basket.frequent_pairs(table, 600, 0.05).collect()
    assert {(r.item_a, r.item_b): r.basket_count for r in pairs} == {p: n for p, n in exact.items() if n >= 30} and pairs
    # few counters: every count stays within its bound
    keys, counts, seen = np.zeros(0, np.int64), np.zeros(0), []
    for _ in range(40):
        more = np.array(draw.choices(range(300), weights=[300 / (n + 1) for n in range(300)], k=100))
        seen += more.tolist()
        keys, counts = basket.heavy_pairs(keys, counts, more, 60)
        assert len(keys) <= 60
    held = dict(zip(keys.tolist(), counts.tolist()))
    assert all(0 <= n - held.get(key, 0) <= len(seen) / 60 for key, n in Counter(seen).items())
    assert basket.frequent_pairs(table.limit(0), 0).collect() == []


def test_rules_by_quarter_use_its_baskets_alone(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = products.basket_rules_by_month(spark, folder).collect()
    w = warehouse(spark, folder)
    listed = Counter((tuple(r.antecedents), tuple(r.consequents)) for r in found)
    assert found and all(r.strong_quarters == listed[tuple(r.antecedents), tuple(r.consequents)] for r in found)
    for quarter in {r.quarter for r in found}:
        own = basket.baskets(w.fact.where(F.quarter("invoice_date") == quarter), w.dim_product)
        sets = [set(r["items"]) for r in own.collect()]
        for r in [r for r in found if r.quarter == quarter]:
            a, c = sum(s.issuperset(r.antecedents) for s in sets), sum(s.issuperset(r.consequents) for s in sets)
            both = sum(s.issuperset(r.antecedents + r.consequents) for s in sets)
            assert both * 100 >= len(sets) and both * 2 >= a
            assert (r.support, r.confidence, r.lift) == pytest.approx((both / len(sets), both / a, both * len(sets) / (a * c)))


def test_groups_are_mined_at_the_same_time(spark, monkeypatch):
    from threading import Barrier

    mine, together = basket.frequent_itemsets, Barrier(2, timeout=60)

    def waits_for_another(*args, **options):
        together.wait()
        return mine(*args, **options)

    monkeypatch.setattr(basket, "frequent_itemsets", waits_for_another)
    # made-up baskets for the test: cups and plates go together in one group only
    rows = [("a", ["CUP", "PLATE"])] * 3 + [("a", ["JUG"])] * 2 + [("b", ["CUP"])] * 3 + [("b", ["PLATE"])] * 2
    baskets = spark.createDataFrame(rows, "place string, items array<string>").persist()
    rules = basket.grouped_strong_rules(baskets, "place", min_baskets=5).collect()
    assert sorted((r["place"], r["antecedents"], r["consequents"], r["confidence"]) for r in rules) == [
        ("a", ["CUP"], ["PLATE"], 1.0), ("a", ["PLATE"], ["CUP"], 1.0)]
