"""Segment customers by the mix of categories they buy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketflow.learning.table_model import TableModel
from marketflow.operators.joins import join_lookup
from marketflow.operators.ordering import with_row_number
from marketflow.operators.orders import select_line_fields
from marketflow.workspace import materialize


@dataclass(frozen=True)
class CustomerSegments(TableModel):
    """K-means segmentation of customers by their share of order lines in each category.

    ``profiles`` holds each segment's centroid (mean ``share`` per category) and number of ``customers``.
    ``members`` holds each customer's segment and squared ``distance`` from its centroid.
    """

    profiles: DataFrame
    members: DataFrame

    @classmethod
    def fit(
        cls, orders: DataFrame, num_segments: int = 8, seed: int = 1
    ) -> CustomerSegments:
        """Cluster the customers who have at least one order line with a category."""
        lines = select_line_fields(orders, "category").filter(
            F.col("category").isNotNull()
        )
        counts = materialize(
            lines.groupBy("customer_id", "category").agg(F.count("*").alias("lines"))
        )
        assignments = materialize(_cluster_customers(counts, num_segments, seed))
        shares = counts.join(assignments, "customer_id").withColumn(
            "own", F.col("lines") / F.col("units")
        )
        segment_sizes = assignments.groupBy("segment").agg(
            F.count("*").alias("customers")
        )
        profiles = materialize(
            shares.groupBy("segment", "category")
            .agg(F.sum("own").alias("total"))
            .join(F.broadcast(segment_sizes), "segment")
            .select(
                "segment",
                "customers",
                "category",
                (F.col("total") / F.col("customers")).alias("share"),
            )
        )
        # Start from the centroid's squared norm, so the distance needs only the customer's nonzero categories.
        customer_share = F.col("own")
        mean_share = F.col("share")
        squared_norms = profiles.groupBy("segment").agg(
            F.sum(mean_share * mean_share).alias("from_empty")
        )
        members = (
            join_lookup(shares, profiles, ["segment", "category"])
            .join(F.broadcast(squared_norms), "segment")
            .groupBy("customer_id", "units", "segment")
            .agg(
                F.greatest(
                    F.max("from_empty")
                    + F.sum(customer_share * (customer_share - 2 * mean_share)),
                    F.lit(0.0),
                ).alias("distance")
            )
        )
        return cls(profiles, members)


def _cluster_customers(counts: DataFrame, num_segments: int, seed: int) -> DataFrame:
    categories = with_row_number(
        counts.select("category").distinct(), ["category"], "category_no"
    )
    num_features = categories.count()
    if not num_features:
        return counts.select(
            "customer_id", F.col("lines").alias("units"), F.lit(0).alias("segment")
        )
    category_counts = F.sort_array(
        F.collect_list(F.struct((F.col("category_no") - 1).alias("axis"), "lines"))
    )
    shares = F.transform("bought.lines", lambda line_count: line_count / F.col("units"))
    features = materialize(
        join_lookup(counts, categories, "category")
        .groupBy("customer_id")
        .agg(F.sum("lines").alias("units"), category_counts.alias("bought"))
        .select(
            "customer_id",
            "units",
            _sparse_vector(num_features, F.col("bought.axis"), shares).alias(
                "features"
            ),
        )
    )
    # The block solver fails when there are fewer distinct feature vectors than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=15,
        tol=1e-2,
        solver="row",
        predictionCol="segment",
    ).fit(features)
    return model.transform(features).drop("features")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector by parsing its serialized form from JSON, as no built-in function creates one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
