"""Predict the probability that an order is cancelled."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.operators.joins import join_lookup
from marketflow.schemas import CANCELLED, COMPLETED
from marketflow.workspace import materialize

_NUM_FOLDS = 5
_NUM_CATEGORY_FEATURES = 1024

# Smoothing strength: at this many orders, a customer's cancellation rate and the global rate have equal weight.
_PRIOR_ORDERS = 10


@dataclass(frozen=True)
class CancellationModel:
    """Logistic regression on order size, category mix, and the customer's cancellation history.

    ``customers`` holds the target encoding: each customer's smoothed cancellation rate minus the global rate.
    """

    regression: LogisticRegressionModel
    customers: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame) -> CancellationModel:
        """Fit the model on cancelled and completed orders."""
        labeled = materialize(
            _with_line_features(
                orders.filter(F.col("state").isin(CANCELLED, COMPLETED))
            ).select(
                "customer_id",
                "categories",
                "size",
                F.pmod(F.xxhash64("order_id"), F.lit(_NUM_FOLDS)).alias("fold"),
                (F.col("state") == CANCELLED).cast("double").alias("label"),
            )
        )
        global_rate = labeled.agg(F.avg("label")).first()[0] or 0.0
        fold_stats = labeled.groupBy("customer_id", "fold").agg(
            F.sum(F.col("label") - global_rate).alias("excess"),
            F.count("*").alias("orders"),
        )
        excess_rate = F.sum("excess") / (F.sum("orders") + _PRIOR_ORDERS)
        customers = fold_stats.groupBy("customer_id").agg(excess_rate.alias("record"))

        # Train on out-of-fold target encodings to avoid leaking an order's own label.
        customer_window = Window.partitionBy("customer_id")
        excess, count = (
            F.sum(name).over(customer_window) - F.col(name)
            for name in ("excess", "orders")
        )
        encodings = fold_stats.select(
            "customer_id", "fold", (excess / (count + _PRIOR_ORDERS)).alias("record")
        )
        # Add one dummy row per class so the fit is well defined when the data lacks one of them.
        dummy_rows = orders.sparkSession.range(2, numPartitions=1).select(
            F.array().alias("categories"),
            F.lit(0.0).alias("size"),
            F.lit(0.0).alias("record"),
            F.col("id").cast("double").alias("label"),
        )
        training = (
            join_lookup(labeled, encodings, ["customer_id", "fold"])
            .select(dummy_rows.columns)
            .union(dummy_rows)
        )
        regression = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(
            materialize(_assemble_features(training))
        )
        return cls(regression, customers)

    def save(self, path: str) -> None:
        """Write the model to a new location."""
        self.regression.save(f"{path}/regression")
        self.customers.write.parquet(f"{path}/customers")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CancellationModel:
        """Read a saved model."""
        return cls(
            LogisticRegressionModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/customers"),
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add each order's cancellation probability as ``risk``. The order state is not used."""
        enriched = join_lookup(
            _with_line_features(orders), self.customers, "customer_id", "left"
        ).fillna({"record": 0.0})
        scored = self.regression.transform(_assemble_features(enriched))
        return scored.select(
            *orders.columns, vector_to_array("probability")[1].alias("risk")
        )


def _with_line_features(orders: DataFrame) -> DataFrame:
    categories = F.coalesce(F.col("items.category"), F.array())
    return orders.withColumns(
        {"categories": F.array_compact(categories), "size": F.log1p(F.size(categories))}
    )


def _assemble_features(orders: DataFrame) -> DataFrame:
    hashed = HashingTF(
        inputCol="categories", outputCol="counts", numFeatures=_NUM_CATEGORY_FEATURES
    ).transform(orders)
    normalized = Normalizer(
        inputCol="counts", outputCol="category_mix", p=1.0
    ).transform(hashed)
    return VectorAssembler(
        inputCols=["size", "record", "category_mix"], outputCol="features"
    ).transform(normalized)
