"""Queries that train a model, save it, and return results from the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.learning.cancellation import CancellationModel
from marketflow.learning.categories import CategoryModel, evaluation_split
from marketflow.learning.recommender import CategoryMixtureRecommender
from marketflow.learning.segments import CustomerSegments
from marketflow.operators.orders import parse_order_timestamps
from marketflow.plans.dataset import HOLDOUT_START, Dataset


def _split_train_holdout(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    orders = parse_order_timestamps(dataset.orders())
    is_train = F.col("sent_at") < F.lit(HOLDOUT_START)
    return orders.filter(is_train), orders.filter(~is_train)


def learn_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding those they purchased before the holdout period."""
    dataset = Dataset(spark, data_dir)
    train_orders, _ = _split_train_holdout(dataset)
    return (
        CategoryMixtureRecommender.fit(train_orders)
        .save(dataset.output("recommender"))
        .recommend()
    )


def learn_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every catalogue entry using a model fitted only on the training split."""
    dataset = Dataset(spark, data_dir)
    entries = dataset.table("catalog_entries").withColumn("split", evaluation_split())
    model = CategoryModel.fit(entries.filter(F.col("split") == "train")).save(
        dataset.output("category-model")
    )
    return model.predict(entries).select(
        "entry_no", "split", "category", "predicted", "confidence"
    )


def learn_cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability for every order in the holdout period."""
    dataset = Dataset(spark, data_dir)
    train_orders, holdout_orders = _split_train_holdout(dataset)
    model_path = dataset.output("cancellation-model")
    CancellationModel.fit(train_orders).save(model_path)
    scored_orders = CancellationModel.load(spark, model_path).score(holdout_orders)
    return scored_orders.select("order_id", "customer_id", "timestamp", "state", "risk")


def learn_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight segments and return each customer's segment and distance to its centroid."""
    dataset = Dataset(spark, data_dir)
    return (
        CustomerSegments.fit(dataset.orders()).save(dataset.output("segments")).members
    )
