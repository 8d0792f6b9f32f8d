"""Tests that compare co-purchase analysis with brute-force itemset counts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from marketflow.operators import baskets, graph
from tests.builders import sort_rows, order, make_orders_df, rows, table

TILE_SIZE = 4


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(3)
    products = [f"p{n}" for n in range(30)]
    sizes = [1, 2, 2, 3, 4] * 12 + [5, 6, 9, 9, 12, 14, 17, 17, 20, 25]
    large_bundle = [f"k{n}" for n in range(9)]
    small_bundle = [f"s{n}" for n in range(5)]
    bundle_baskets = [[*large_bundle, "p1", *small_bundle]] * 5 + [
        [*large_bundle, "p2"],
        large_bundle[:2],
        *[["p7", *small_bundle]] * 3,
    ]
    return (
        [sorted(rng.sample(products, size)) for size in sizes]
        + [["p1", "p2", "p3"]] * 4
        + bundle_baskets
    )


@pytest.fixture(scope="module")
def members(spark, contents):
    orders = [
        order(n, "c", [*items, None])
        for n, basket in enumerate(contents)
        for items in (basket[:2], basket[1:])
    ]
    return baskets.get_basket_items(
        make_orders_df(spark, [*orders, order("empty", "c", [None])])
    )


def count_itemsets(contents, size):
    return Counter(
        itemset for basket in contents for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize("tile", [1, TILE_SIZE])
def test_top_copurchased_products(members, contents, tile):
    item_counts = count_itemsets(contents, 1)
    expected = []
    pair_counts = Counter(
        pair for basket in contents for pair in permutations(basket, 2)
    )
    for (product,) in item_counts:
        top_partners = sorted(
            (-count, partner)
            for (source, partner), count in pair_counts.items()
            if source == product
        )[:5]
        for rank, (neg_count, partner) in enumerate(top_partners, 1):
            expected.append(
                (
                    product,
                    rank,
                    partner,
                    -neg_count,
                    -neg_count
                    / (item_counts[product,] + item_counts[partner,] + neg_count),
                )
            )
    assert rows(
        baskets.get_top_copurchased_products(members, tile_size=tile)
    ) == sorted(expected)


def test_association_rules(members, contents):
    counts = (
        count_itemsets(contents, 1)
        + count_itemsets(contents, 2)
        + count_itemsets(contents, 3)
    )
    expected = []
    for itemset, count in counts.items():
        for consequent in itemset:
            antecedent = tuple(product for product in itemset if product != consequent)
            if antecedent and count >= 5 and count * 5 >= counts[antecedent]:
                lift = (
                    count / counts[antecedent] / (counts[consequent,] / len(contents))
                )
                expected.append(
                    (
                        *(*antecedent, None)[:2],
                        consequent,
                        count,
                        count / counts[antecedent],
                        pytest.approx(lift),
                    )
                )
    assert any(rule[1] for rule in expected)
    assert rows(
        baskets.mine_association_rules(members, tile_size=TILE_SIZE)
    ) == sort_rows(expected)


def test_centrality(members, contents):
    edge_weights = Counter(
        pair for basket in contents for pair in permutations(basket, 2)
    )
    weighted_degree = Counter(src for src, _ in edge_weights.elements())
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(6):
        next_scores = dict.fromkeys(weighted_degree, 0.15 / len(weighted_degree))
        for (src, dst), weight in edge_weights.items():
            next_scores[dst] += 0.85 * scores[src] * weight / weighted_degree[src]
        scores = next_scores
    assert rows(baskets.compute_product_centrality(members, iterations=6)) == [
        (product, weighted_degree[product], pytest.approx(scores[product], rel=1e-12))
        for product in sorted(scores)
    ]


def test_large_basket_avoids_pair_explosion(spark):
    products = [f"{n:05d}" for n in range(20_000)]
    basket_items_df = baskets.get_basket_items(
        make_orders_df(spark, [order(1, "c", products), order(2, "c", products[-2:])])
    )
    partners = rows(
        baskets.get_top_copurchased_products(basket_items_df),
        "product_id",
        "rank",
        "partner_id",
        "baskets",
    )
    assert len(partners) == 100_000
    assert [row[2:] for row in partners[-5:]] == [
        ("19998", 2),
        *((product, 1) for product in products[:4]),
    ]


def test_identical_large_baskets_avoid_pair_explosion(spark):
    products = [f"{n:05d}" for n in range(20_000)]
    transactions = [products, products, *zip(products[::2], products[1::2])]
    basket_items_df = baskets.get_basket_items(
        make_orders_df(
            spark, [order(n, "c", basket) for n, basket in enumerate(transactions)]
        )
    )
    partners = rows(
        baskets.get_top_copurchased_products(basket_items_df),
        "product_id",
        "rank",
        "partner_id",
        "baskets",
    )
    assert len(partners) == 100_000
    assert [row[2:] for row in partners[-5:]] == [
        ("19998", 3),
        *((product, 2) for product in products[:4]),
    ]
    assert rows(baskets.find_product_groups(basket_items_df)) == [
        (product, "00000", 20_000, 19_999) for product in products
    ]


@pytest.mark.parametrize("tile", [1, TILE_SIZE])
def test_product_groups(members, contents, tile):
    item_counts = count_itemsets(contents, 1)
    edges = [
        (a, b)
        for (a, b), n in count_itemsets(contents, 2).items()
        if n >= 2 and 2 * n >= max(item_counts[a,], item_counts[b,])
    ]
    groups = {product: {product} for (product,) in item_counts}
    for a, b in edges:
        groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    expected = [
        (product, min(group), len(group), sum(product in edge for edge in edges))
        for product, group in groups.items()
    ]
    assert rows(
        baskets.find_product_groups(members, min_share=Fraction(1, 2), tile_size=tile)
    ) == sorted(expected)


def test_pairs_below_thresholds_do_not_merge_groups(spark):
    transactions = (
        [["a", "b"]] * 2
        + [["b", "c"]] * 2
        + [["c", "d"]]
        + [["a", "star"]] * 2
        + [["star"]] * 39
    )
    basket_items_df = baskets.get_basket_items(
        make_orders_df(
            spark, [order(n, "c", basket) for n, basket in enumerate(transactions)]
        )
    )
    assert rows(baskets.find_product_groups(basket_items_df)) == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("d", "d", 1, 0),
        ("star", "star", 1, 0),
    ]


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((n, n + 1) for n in range(1000, 1200)),
        *((500, n) for n in range(400, 450)),
    ]
    components_df = graph.connected_components(
        table(spark, "a int, b int", [*edges, edges[0]])
    )
    expected_components = {
        node: 0 if node < 300 else 400 if node < 1000 else 1000
        for edge in edges
        for node in edge
    }
    assert rows(components_df) == sorted(expected_components.items())
