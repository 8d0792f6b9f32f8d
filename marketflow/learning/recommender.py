"""Recommend products that customers have not purchased yet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.learning.table_model import TableModel
from marketflow.operators.joins import join_lookup
from marketflow.operators.ordering import with_group_rank, top_k_per_group
from marketflow.operators.orders import select_line_fields
from marketflow.workspace import materialize

_ALL_CATEGORIES = "all"
_RANKS_PER_ROW = 1_000


@dataclass(frozen=True)
class CategoryMixtureRecommender(TableModel):
    """A mixture model in which a customer first picks a product group, and then a product within it.

    A group (the ``shelf`` column) is a category or the whole catalog. ``tastes`` holds the probability
    that a customer picks a group, and ``shelves`` holds each product's share of its group's buyers.
    A product's score is the maximum of probability times share across its groups.
    """

    shelves: DataFrame
    tastes: DataFrame
    purchases: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame) -> CategoryMixtureRecommender:
        """Fit the model on all order lines that have a product id."""
        lines = select_line_fields(orders, "product_id", "category").filter(
            F.col("product_id").isNotNull()
        )
        user_products = materialize(
            lines.groupBy(F.col("customer_id").alias("user_id"), "product_id").agg(
                F.max("category").alias("category")
            )
        )
        modal_category = F.mode("category", deterministic=True).alias("category")
        products = materialize(
            user_products.groupBy("product_id").agg(
                F.count("*").alias("buyers"), modal_category
            )
        )
        group_keys = F.array_compact(
            F.array(F.lit(_ALL_CATEGORIES), F.concat(F.lit("category:"), "category"))
        )
        product_groups = products.select(
            "product_id", "buyers", F.explode(group_keys).alias("shelf")
        )
        ranked = with_group_rank(
            product_groups, ["shelf"], [-F.col("buyers"), "product_id"], "place"
        )
        group_totals = product_groups.groupBy("shelf").agg(
            F.sum("buyers").alias("shelf_buyers")
        )
        popularity = join_lookup(ranked, group_totals, "shelf").select(
            "shelf",
            "place",
            "product_id",
            (F.col("buyers") / F.col("shelf_buyers")).alias("share"),
        )

        purchases = user_products.select("user_id", "product_id")
        user_group_counts = (
            purchases.join(product_groups, "product_id")
            .groupBy("user_id", "shelf")
            .agg(F.count("*").alias("owned"))
        )
        user_totals = purchases.groupBy("user_id").agg(F.count("*").alias("products"))
        # Add a pseudocount to the denominator so a single purchase does not dominate a customer's preferences.
        probability = F.when(F.col("shelf") == _ALL_CATEGORIES, 1.0).otherwise(
            F.col("owned") / (F.col("products") + 1)
        )
        preferences = user_group_counts.join(user_totals, "user_id").select(
            "user_id", "shelf", "owned", probability.alias("chance")
        )
        return cls(popularity, preferences, purchases)

    def recommend(self, k: int = 10) -> DataFrame:
        """Return each customer's top ``k`` unpurchased products, without scoring every customer-product pair.

        If a customer has purchased ``n`` products in a group, only its top ``n + k`` products are candidates.
        """
        max_rank = F.col("owned") + k
        start_rank = F.col("first_place")
        candidate_ranks = self.tastes.withColumn(
            "first_place",
            F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW))),
        ).withColumn(
            "place",
            F.explode(
                F.sequence(
                    start_rank, F.least(start_rank + _RANKS_PER_ROW - 1, max_rank)
                )
            ),
        )
        scores = (
            join_lookup(candidate_ranks, self.shelves, ["shelf", "place"])
            .groupBy("user_id", "product_id")
            .agg(F.max(F.col("chance") * F.col("share")).alias("score"))
            .join(self.purchases, ["user_id", "product_id"], "left_anti")
        )
        recommendations = top_k_per_group(
            scores, ["user_id"], [F.desc("score"), "product_id"], k
        )
        return recommendations.select("user_id", "rank", "product_id", "score")
