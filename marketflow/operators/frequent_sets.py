"""Exact product co-occurrence counts, without expanding large baskets into all their pairs.

This relies on two optimizations. The first is prefix filtering (Chaudhuri et al., 2006): products that
share at least ``s`` baskets also share one that is not among the ``s - 1`` largest of any of them. Each
product's largest baskets are therefore excluded from candidate generation and added to the counts
afterwards. The second is equivalence classes: products that appear in the same baskets are
interchangeable, so one can represent the whole class.

``basket_items`` always has the columns ``basket``, ``product_id`` and ``basket_size``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.operators.joins import join_lookup
from marketflow.operators.ordering import top_k_per_group
from marketflow.workspace import materialize

# Baskets up to this size are paired directly. Larger ones are prefix-filtered or split into tiles of this size.
TILE_SIZE = 32
# Baskets with more tiles than this count as huge. Their products are only paired by equivalence class.
MAX_TILES_PER_BASKET = 8


def with_basket_sizes(df: DataFrame) -> DataFrame:
    """Add ``basket_size`` to rows of ``basket`` and ``product_id``, which must already be distinct."""
    basket_sizes = df.groupBy("basket").agg(F.count("product_id").alias("basket_size"))
    return materialize(
        join_lookup(df.select("basket", "product_id"), basket_sizes, "basket")
    )


def compute_product_support(basket_items: DataFrame) -> DataFrame:
    """Compute each product's ``support``: the number of baskets that contain it."""
    return materialize(
        basket_items.groupBy("product_id").agg(F.count("*").alias("support"))
    )


def with_support(df: DataFrame, supports: DataFrame, *product_cols: str) -> DataFrame:
    """Add a ``<column>_support`` column for each of ``product_cols``."""
    for product_col in product_cols:
        df = df.join(supports.toDF(product_col, f"{product_col}_support"), product_col)
    return df


def find_equivalence_classes(basket_items: DataFrame, *extra_keys: str) -> DataFrame:
    """Group products into equivalence classes by their set of baskets and any ``extra_keys``.

    Returns each product with its ``baskets`` count, ``class_id`` (the class's minimum product id) and
    ``class_size``. Basket sets are compared by a 128-bit digest to avoid collecting them into one row.
    """
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2))
    ).alias("digest")
    products = basket_items.groupBy("product_id", *extra_keys).agg(
        digest, F.count("*").alias("baskets")
    )
    class_keys = ["digest", "baskets", *extra_keys]
    classes = products.groupBy(*class_keys).agg(
        F.min("product_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return materialize(
        join_lookup(products, classes, class_keys).drop("digest", *extra_keys)
    )


class FrequentItemsets:
    """Find the product pairs and triples that co-occur in at least ``min_support`` baskets."""

    def __init__(
        self, basket_items: DataFrame, min_support: int, tile_size: int = TILE_SIZE
    ) -> None:
        self._min_baskets = min_support
        self._tile_size = tile_size
        self._small = basket_items.filter(F.col("basket_size") <= tile_size)
        self._large = basket_items.filter(F.col("basket_size") > tile_size)
        largest = top_k_per_group(
            self._large,
            ["product_id"],
            [F.desc("basket_size"), "basket"],
            min_support - 1,
        )
        self._sat_out = materialize(
            largest.select("basket", "product_id", "basket_size")
        )

    def pairs(self) -> DataFrame:
        """Return the frequent pairs ``a < b`` with their ``baskets`` count."""
        return self._counted(self._meetings(), ["a", "b"]).filter(
            F.col("baskets") >= self._min_baskets
        )

    def triples(self, pairs: DataFrame, supports: DataFrame) -> DataFrame:
        """Return the frequent triples ``a < b < c`` with their ``baskets`` count.

        Candidates extend the frequent ``pairs`` within each basket. The self-join is keyed on the
        lowest-support product to avoid fan-out on best sellers.
        """
        swapped = F.col("b_support") < F.col("a_support")
        oriented = with_support(pairs, supports, "a", "b").select(
            "a", "b", swapped.alias("swapped")
        )
        pivot_exprs = "basket", "if(swapped, b, a) AS pivot", "if(swapped, a, b) AS a"
        cooccurrences = materialize(
            self._meetings().join(oriented, ["a", "b"]).selectExpr(*pivot_exprs)
        )
        candidates = cooccurrences.join(
            cooccurrences.withColumnRenamed("a", "b"), ["basket", "pivot"]
        ).filter("a < b")
        product_cols = (
            F.sort_array(F.array("pivot", "a", "b"))[i].alias(name)
            for i, name in enumerate("abc")
        )
        pruned_candidates = candidates.join(pairs, ["a", "b"], "left_semi").select(
            *product_cols
        )
        return self._counted(pruned_candidates, ["a", "b", "c"]).filter(
            F.col("baskets") >= self._min_baskets
        )

    def _meetings(self) -> DataFrame:
        """Return the product pairs ``a < b`` that co-occur in each ``basket`` after prefix filtering."""
        products = F.collect_list("product_id").alias("left")
        small_baskets = (
            self._small.groupBy("basket")
            .agg(products)
            .withColumn("right", F.col("left"))
        )

        tile_count = F.ceil(F.col("basket_size") / self._tile_size)
        tiles = (
            self._large.join(self._sat_out, ["basket", "product_id"], "left_anti")
            .groupBy(
                "basket",
                tile_count.alias("tiles"),
                F.pmod(F.xxhash64("product_id"), tile_count).alias("tile"),
            )
            .agg(products)
            .select(
                "basket",
                "tile",
                F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("partner"),
                "left",
            )
        )
        tile_pairs = tiles.join(
            tiles.toDF("basket", "partner", "tile", "right"),
            ["basket", "tile", "partner"],
        )
        return (
            small_baskets.unionByName(tile_pairs.drop("tile", "partner"))
            .select("basket", F.explode("left").alias("a"), "right")
            .select("basket", "a", F.explode("right").alias("b"))
            .filter(F.col("a") < F.col("b"))
        )

    def _counted(self, cooccurrences: DataFrame, product_cols: list[str]) -> DataFrame:
        """Count each candidate's support, adding back the shared baskets excluded by prefix filtering."""
        candidates = materialize(
            cooccurrences.groupBy(*product_cols).agg(F.count("*").alias("baskets"))
        )
        exploded_product = F.explode(F.array(*product_cols))
        excluded = (
            candidates.withColumn("product_id", exploded_product)
            .join(self._sat_out, "product_id")
            .select(*product_cols, "basket")
        )
        for product_col in product_cols:
            product_baskets = self._large.select(
                "basket", F.col("product_id").alias(product_col)
            )
            excluded = excluded.join(
                product_baskets, ["basket", product_col], "left_semi"
            )
        combined = candidates.unionByName(
            excluded.distinct().select(*product_cols, F.lit(1).alias("baskets"))
        )
        return combined.groupBy(*product_cols).agg(F.sum("baskets").alias("baskets"))


class PairsAndClasses(FrequentItemsets):
    """Find frequent pairs without expanding huge baskets into product pairs, however much they overlap.

    ``pairs`` returns those that share at least one non-huge basket. The rest are covered by
    ``class_pairs``, which counts only huge baskets. ``classes`` groups the products that appear in the
    same huge baskets and have the same support.
    """

    def __init__(
        self,
        basket_items: DataFrame,
        supports: DataFrame,
        min_support: int,
        tile_size: int = TILE_SIZE,
    ) -> None:
        super().__init__(basket_items, min_support, tile_size)
        is_huge = F.col("basket_size") > tile_size * MAX_TILES_PER_BASKET
        self._huge = basket_items.filter(is_huge)
        self._large, self._sat_out = self._large.filter(~is_huge), self._sat_out.filter(
            ~is_huge
        )
        self.classes = find_equivalence_classes(
            self._huge.join(supports, "product_id"), "support"
        )

    def pairs(self) -> DataFrame:
        """Return the frequent pairs ``a < b`` with their total ``baskets`` count and ``huge`` basket count."""
        pair_counts = materialize(self._counted(self._meetings(), ["a", "b"]))
        # Probe from whichever product in the pair has fewer huge baskets.
        probes = with_support(
            pair_counts, self.classes.select("product_id", "baskets"), "a", "b"
        ).selectExpr(
            "a",
            "b",
            "if(a_support <= b_support, a, b) AS product_id",
            "if(a_support <= b_support, b, a) AS other",
        )
        other_baskets = self._huge.select("basket", F.col("product_id").alias("other"))
        shared = probes.join(self._huge, "product_id").join(
            other_baskets, ["basket", "other"], "left_semi"
        )
        combined = pair_counts.withColumn("huge", F.lit(0)).union(
            shared.select("a", "b", F.lit(1), F.lit(1))
        )
        totals = combined.groupBy("a", "b").agg(
            F.sum("baskets").alias("baskets"), F.sum("huge").alias("huge")
        )
        return totals.filter(F.col("baskets") >= self._min_baskets)

    def class_pairs(self) -> DataFrame:
        """Return class pairs ``a <= b`` with the number of huge ``baskets`` each of their product pairs shares."""
        representatives = self.classes.filter("product_id = class_id")
        basket_items = with_basket_sizes(
            self._huge.join(representatives, "product_id", "left_semi")
        )
        inter_class = FrequentItemsets(
            basket_items, self._min_baskets, self._tile_size
        ).pairs()
        intra_class = representatives.filter(
            (F.col("class_size") > 1) & (F.col("baskets") >= self._min_baskets)
        )
        return inter_class.union(intra_class.select("class_id", "class_id", "baskets"))
