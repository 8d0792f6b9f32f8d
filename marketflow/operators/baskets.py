"""Market basket analysis. A basket is the set of products that share an order id.

Counts are exact and include baskets of any size; ``frequent_sets`` avoids exploding large baskets into pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.operators.frequent_sets import (
    TILE_SIZE,
    FrequentItemsets,
    PairsAndClasses,
    find_equivalence_classes,
    compute_product_support,
    with_basket_sizes,
    with_support,
)
from marketflow.operators.graph import connected_components, membership_pagerank
from marketflow.operators.joins import join_lookup
from marketflow.operators.ordering import top_k_per_group
from marketflow.operators.orders import select_line_fields
from marketflow.workspace import materialize

_RULE_PRODUCT_COLUMNS = ("given_1", "given_2", "then_product")


def get_basket_items(orders: DataFrame) -> DataFrame:
    """Return one row per distinct (``basket``, ``product_id``), with the ``basket_size``."""
    lines = select_line_fields(orders, "product_id").filter(
        F.col("product_id").isNotNull()
    )
    return with_basket_sizes(
        lines.select(F.col("order_id").alias("basket"), "product_id").distinct()
    )


def _meets_min_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _symmetrize_pairs(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    directions = [
        F.struct(F.col(src).alias(src_col), F.col(dst).alias(dst_col))
        for src, dst in ("ab", "ba")
    ]
    return pairs.select(F.inline(F.array_distinct(F.array(*directions))), "baskets")


def get_top_copurchased_products(
    basket_items: DataFrame, k: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each product's top ``k`` co-purchased products by shared basket count, breaking ties by id.

    Partners that co-occur only once are ranked by id alone, so only a basket's lowest ``k + 1`` ids are candidates.
    The same applies to the products in an equivalence class.
    """
    supports = compute_product_support(basket_items)
    rank_order = [F.desc("baskets"), "partner_id"]
    frequent = PairsAndClasses(basket_items, supports, 2, tile_size)
    classes = frequent.classes.select("class_id", "product_id")
    top_in_class = (
        top_k_per_group(classes, ["class_id"], ["product_id"], k + 1)
        .drop("rank")
        .toDF("other", "partner_id")
    )
    class_candidates = join_lookup(
        _symmetrize_pairs(frequent.class_pairs(), "class_id", "other"),
        top_in_class,
        "other",
    )
    class_partners = join_lookup(
        classes,
        top_k_per_group(class_candidates, ["class_id"], rank_order, k + 1),
        "class_id",
    )
    frequent_pairs = _symmetrize_pairs(
        frequent.pairs(), "product_id", "partner_id"
    ).union(
        class_partners.select("product_id", "partner_id", "baskets").filter(
            "product_id != partner_id"
        )
    )

    multi_item_baskets = basket_items.filter(F.col("basket_size") > 1)
    first_ids = (
        top_k_per_group(multi_item_baskets, ["basket"], ["product_id"], k + 1)
        .groupBy("basket")
        .agg(F.collect_list("product_id").alias("first_ids"))
    )
    fallback_pairs = (
        join_lookup(multi_item_baskets, first_ids, "basket")
        .select(
            "product_id",
            F.explode("first_ids").alias("partner_id"),
            F.lit(1).alias("baskets"),
        )
        .filter(F.col("product_id") != F.col("partner_id"))
    )
    partners = (
        frequent_pairs.unionByName(fallback_pairs)
        .groupBy("product_id", "partner_id")
        .agg(F.max("baskets").alias("baskets"))
    )
    top_partners = top_k_per_group(partners, ["product_id"], rank_order, k)
    union_size = (
        F.col("product_id_support") + F.col("partner_id_support") - F.col("baskets")
    )
    return with_support(top_partners, supports, "product_id", "partner_id").select(
        "product_id",
        "rank",
        "partner_id",
        "baskets",
        (F.col("baskets") / union_size).alias("jaccard"),
    )


def find_product_groups(
    basket_items: DataFrame,
    min_baskets: int = 2,
    min_share: Fraction = Fraction(1, 20),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Two products have an edge if they share at least ``min_baskets`` baskets, making up at least ``min_share``
    of each product's baskets. A group's id is its smallest product id.
    """
    supports = compute_product_support(basket_items)
    frequent = PairsAndClasses(basket_items, supports, min_baskets, tile_size)

    def meets_thresholds(count_col: str) -> Column:
        pair_count = F.col(count_col)
        return (pair_count >= min_baskets) & _meets_min_ratio(
            pair_count, min_share, F.greatest("a_support", "b_support")
        )

    # Edges that qualify on huge baskets alone connect entire classes, so count them without enumerating product pairs.
    pairs = with_support(frequent.pairs(), supports, "a", "b")
    product_edges = materialize(
        pairs.filter(meets_thresholds("baskets") & ~meets_thresholds("huge")).select(
            "a", "b"
        )
    )
    class_edges = materialize(
        with_support(frequent.class_pairs(), supports, "a", "b").filter(
            meets_thresholds("baskets")
        )
    )
    class_neighbors = _symmetrize_pairs(class_edges, "own", "product_id").join(
        frequent.classes, "product_id"
    )
    neighbor_count = F.sum(
        F.col("class_size") - (F.col("own") == F.col("class_id")).cast("int")
    )
    member_degrees = join_lookup(
        frequent.classes,
        class_neighbors.groupBy("own").agg(neighbor_count).toDF("class_id", "count"),
        "class_id",
    )

    endpoints = product_edges.select(
        F.explode(F.array("a", "b")).alias("product_id"), F.lit(1).alias("count")
    )
    degrees = (
        endpoints.union(member_degrees.select("product_id", "count"))
        .groupBy("product_id")
        .agg(F.sum("count").alias("count"))
    )
    edges = product_edges.union(class_edges.select("a", "b")).union(
        member_degrees.select("product_id", "class_id")
    )
    components = materialize(connected_components(edges).toDF("product_id", "group_id"))
    with_sizes = join_lookup(
        components,
        components.groupBy("group_id").agg(F.count("*").alias("group_size")),
        "group_id",
    )
    return supports.join(
        with_sizes.join(degrees, "product_id"), "product_id", "left"
    ).select(
        "product_id",
        F.coalesce("group_id", "product_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("count", F.lit(0)).alias("links"),
    )


def compute_product_centrality(
    basket_items: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute PageRank on the co-purchase graph, with edges weighted by shared basket count."""
    memberships = basket_items.withColumnsRenamed(
        {"product_id": "node", "basket": "group", "basket_size": "group_size"}
    )
    return membership_pagerank(memberships, iterations).withColumnRenamed(
        "node", "product_id"
    )


def mine_association_rules(
    basket_items: DataFrame,
    min_baskets: int = 5,
    min_confidence: Fraction = Fraction(1, 5),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Mine association rules with one or two antecedent products and one consequent.

    A rule has at most three products, so mining uses three representatives of each equivalence class (products
    that occur in the same baskets). Only rules that meet ``min_confidence`` are expanded to the rest of the class.
    """
    supports = compute_product_support(basket_items)
    frequent_items = materialize(
        basket_items.join(
            supports.filter(F.col("support") >= min_baskets), "product_id", "left_semi"
        )
    )
    classes = (
        find_equivalence_classes(frequent_items)
        .filter(F.col("class_size") > len(_RULE_PRODUCT_COLUMNS))
        .select("product_id", "class_id")
    )
    if classes.isEmpty():
        rules = _mine_confident_rules(
            frequent_items, supports, min_baskets, min_confidence, tile_size
        )
    else:
        redundant_products = classes.subtract(
            top_k_per_group(
                classes, ["class_id"], ["product_id"], len(_RULE_PRODUCT_COLUMNS)
            ).drop("rank")
        )
        pruned_items = with_basket_sizes(
            frequent_items.join(redundant_products, "product_id", "left_anti")
        )
        rules = _expand_rules_to_classes(
            _mine_confident_rules(
                pruned_items, supports, min_baskets, min_confidence, tile_size
            ),
            classes,
        )
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("baskets") / F.col("given")
    lift = confidence * total_baskets / F.col("then_product_support")
    return with_support(rules, supports, "then_product").select(
        *_RULE_PRODUCT_COLUMNS,
        "baskets",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _mine_confident_rules(
    basket_items: DataFrame,
    supports: DataFrame,
    min_baskets: int,
    min_confidence: Fraction,
    tile_size: int,
) -> DataFrame:
    frequent = FrequentItemsets(basket_items, min_baskets, tile_size)
    pairs = materialize(frequent.pairs())
    pair_rules = _symmetrize_pairs(pairs, "given_1", "then_product").join(
        supports.toDF("given_1", "given"), "given_1"
    )
    rule_structs = [
        F.struct(
            *(F.col(src).alias(dst) for src, dst in zip(order, _RULE_PRODUCT_COLUMNS))
        )
        for order in ("abc", "acb", "bca")
    ]
    triple_rules = (
        frequent.triples(pairs, supports)
        .select(F.inline(F.array(*rule_structs)), "baskets")
        .join(pairs.toDF("given_1", "given_2", "given"), ["given_1", "given_2"])
    )
    rules = triple_rules.unionByName(pair_rules, allowMissingColumns=True)
    return rules.filter(
        _meets_min_ratio(F.col("baskets"), min_confidence, F.col("given"))
    )


def _expand_rules_to_classes(rules: DataFrame, classes: DataFrame) -> DataFrame:
    """Expand rules mined on representatives to every product in their equivalence classes."""

    def remap_products(df: DataFrame, mapping: DataFrame) -> DataFrame:
        for col_name in _RULE_PRODUCT_COLUMNS:
            joined = df.join(mapping.toDF(col_name, "substitute"), col_name, "left")
            df = joined.withColumn(col_name, F.coalesce("substitute", col_name)).drop(
                "substitute"
            )
        return df

    lhs_1, lhs_2, rhs = map(F.col, _RULE_PRODUCT_COLUMNS)
    sorted_lhs = {
        "given_1": F.least(lhs_1, lhs_2),
        "given_2": F.when(lhs_2.isNotNull(), F.greatest(lhs_1, lhs_2)),
    }
    class_rules = remap_products(rules, classes).withColumns(sorted_lhs).distinct()
    class_rules = class_rules.withColumn("one_class", lhs_1.eqNullSafe(lhs_2))
    product_rules = remap_products(
        class_rules, classes.select("class_id", "product_id")
    )
    is_valid = (
        (~F.col("one_class") | (lhs_1 < lhs_2))
        & (rhs != lhs_1)
        & ~rhs.eqNullSafe(lhs_2)
    )
    return product_rules.filter(is_valid).withColumns(sorted_lhs).drop("one_class")
