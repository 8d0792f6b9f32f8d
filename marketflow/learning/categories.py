"""Predict a product's category from its name, description and tags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.text import tokens
from marketflow.learning.table_model import TableModel
from marketflow.operators.joins import join_lookup
from marketflow.operators.search_index import PRODUCT_FIELDS
from marketflow.workspace import materialize

# Decimal sums do not depend on summation order, so identical texts always get identical scores.
_LOG_ODDS_TYPE = "decimal(8,6)"


def evaluation_split() -> Column:
    """Assign ``train``, ``test`` or ``unlabelled``. Splitting by id keeps a product's revisions in the same split."""
    is_holdout = F.col("product_id").endswith("0") | F.col("product_id").endswith("5")
    return (
        F.when(F.col("category").isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )


def _text() -> Column:
    return F.concat_ws(" ", *PRODUCT_FIELDS)


def _words(text: Column) -> Column:
    return F.explode(F.array_distinct(tokens(F.upper(text)))).alias("word")


@dataclass(frozen=True)
class CategoryModel(TableModel):
    """Sparse Naive Bayes classifier over the distinct words of an entry.

    ``evidence`` stores only observed (word, category) pairs, so neither a large vocabulary nor
    thousands of categories require a dense matrix. ``categories`` holds each category's ``prior``
    and the log-probability it assigns to an ``unseen`` word.
    """

    evidence: DataFrame
    categories: DataFrame

    @classmethod
    def fit(cls, entries: DataFrame, smoothing: float = 0.1) -> CategoryModel:
        """Fit the model on labeled entries. Every entry must have a category."""
        counts = materialize(
            entries.select("category", _words(_text()))
            .groupBy("word", "category")
            .count()
        )
        vocab_size = counts.agg(F.greatest(F.count_distinct("word"), F.lit(1))).scalar()
        word_totals = counts.groupBy("category").agg(F.sum("count").alias("words"))
        categories = (
            entries.groupBy("category")
            .count()
            .join(word_totals, "category", "left")
            .select(
                "category",
                (F.col("count") / entries.groupBy().count().scalar()).alias("prior"),
                F.log(
                    smoothing / (F.coalesce("words", F.lit(0)) + smoothing * vocab_size)
                ).alias("unseen"),
            )
        )
        gain = F.log1p(F.col("count") / smoothing).cast(_LOG_ODDS_TYPE)
        return cls(counts.select("word", "category", gain.alias("gain")), categories)

    def predict(self, entries: DataFrame) -> DataFrame:
        """Add ``predicted`` and its ``confidence``, normalized over the categories that share a word with the entry.

        Entries with no known words fall back to the most frequent category. Duplicate texts are scored once.
        """
        join_key = "_text_id"
        entries = entries.withColumn(join_key, F.unhex(F.md5(_text())))
        texts = entries.select(join_key, _text().alias("text")).distinct()
        gains = (
            join_lookup(
                texts.select(join_key, _words(F.col("text"))), self.evidence, "word"
            )
            .groupBy(join_key, "category")
            .agg(
                F.sum("gain").cast("double").alias("gain"), F.count("*").alias("words")
            )
        )
        text_window = Window.partitionBy(join_key)
        score = (
            F.log("prior")
            + F.col("gain")
            + F.col("unseen") * F.max("words").over(text_window)
        )
        relative_probability = F.exp(
            F.col("score") - F.max("score").over(text_window)
        ).cast(_LOG_ODDS_TYPE)
        predictions = (
            join_lookup(gains, self.categories, "category")
            .withColumn("score", score)
            .withColumn("relative", relative_probability)
            .groupBy(join_key)
            .agg(
                F.min_by("category", F.struct(-F.col("score"), "category")).alias(
                    "predicted"
                ),
                (1 / F.sum("relative").cast("double")).alias("confidence"),
            )
        )
        most_frequent = self.categories.orderBy(F.desc("prior"), "category").first()
        fallback = (
            {"predicted": most_frequent.category, "confidence": most_frequent.prior}
            if most_frequent
            else {"confidence": 0}
        )
        return (
            join_lookup(entries, predictions, join_key, "left")
            .drop(join_key)
            .fillna(fallback)
        )
