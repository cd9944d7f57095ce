"""Pairs, frequent itemsets and co-purchase components against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from mercato.operators import baskets
from mercato.plans.layers import Layers


def _baskets(items_df):
    out: dict[str, set] = {}
    for r in items_df.select("order_id", "product_id").collect():
        if r["product_id"] is not None:
            out.setdefault(r["order_id"], set()).add(r["product_id"])
    return out


def test_frequent_itemsets_match_brute_force(spark, small_dir):
    items = Layers(spark, small_dir).fact_order_items
    found = {tuple(r["items"]): (r["size"], r["orders"]) for r in baskets.frequent_itemsets(items, min_orders=2).collect()}
    counts: Counter = Counter()
    for products in _baskets(items).values():
        ps = sorted(products)
        for k in range(2, len(ps) + 1):
            for combo in combinations(ps, k):
                counts[combo] += 1
    expected = {c: (len(c), n) for c, n in counts.items() if n >= 2}
    assert found == expected
    assert found, "the test data should hold at least one frequent pair"


def test_itemsets_made_up_baskets(spark):
    rows = [("a", "p1"), ("a", "p2"), ("a", "p3"), ("b", "p1"), ("b", "p2"), ("b", "p3"), ("c", "p1"), ("c", "p2"), ("c", "p2"), ("d", None)]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {tuple(r["items"]): r["orders"] for r in baskets.frequent_itemsets(items, min_orders=2).collect()}
    assert got == {("p1", "p2"): 3, ("p1", "p3"): 2, ("p2", "p3"): 2, ("p1", "p2", "p3"): 2}
    pairs = {(r["product_a"], r["product_b"]): r["orders"] for r in baskets.market_basket_pairs(items).collect()}
    assert pairs == {("p1", "p2"): 3, ("p1", "p3"): 2, ("p2", "p3"): 2}


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    members: dict[str, list] = {}
    for n, c in comp.items():
        members.setdefault(c, []).append(n)
    return {n: (min(members[c]), len(members[c])) for n, c in comp.items()}


def test_components_match_union_find(spark, small_dir):
    items = Layers(spark, small_dir).fact_order_items
    bk = _baskets(items)
    nodes = set().union(*bk.values())
    edges = [(a, b) for ps in bk.values() for a, b in combinations(sorted(ps), 2)]
    expected = _union_find(edges, nodes)
    got = {r["product_id"]: (r["component_id"], r["component_size"]) for r in baskets.product_co_purchase_components(items).collect()}
    assert got == expected
    assert max(s for _, s in got.values()) > 1


def test_components_chain_needs_many_rounds(spark):
    # A long chain 0-1-2-...-n: labels must travel the whole way.
    n = 40
    rows = [(f"o{i}", f"p{i:03d}") for i in range(n)] + [(f"o{i}", f"p{i + 1:03d}") for i in range(n)]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {r["product_id"]: (r["component_id"], r["component_size"]) for r in baskets.product_co_purchase_components(items).collect()}
    assert set(got.values()) == {("p000", n + 1)}
