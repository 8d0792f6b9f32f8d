"""Co-purchase queries: top product pairs, product groups, centrality and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import baskets
from marketflow.plans.dataset import Dataset


def _load_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.get_basket_items(Dataset(spark, data_dir).orders())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often co-purchased with each product."""
    return baskets.get_top_copurchased_products(_load_basket_items(spark, data_dir))


def copurchase_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of products connected by frequent co-purchases."""
    return baskets.find_product_groups(_load_basket_items(spark, data_dir))


def copurchase_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return baskets.compute_product_centrality(_load_basket_items(spark, data_dir))


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with one or two antecedent products and a single consequent."""
    return baskets.mine_association_rules(_load_basket_items(spark, data_dir))
