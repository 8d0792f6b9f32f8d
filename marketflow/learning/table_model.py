"""Base class for models whose parameters grow with the data, and are stored as tables rather than in memory."""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TableModel:
    """A model whose fields are all DataFrames."""

    def save(self, path: str) -> Self:
        """Write the model to a new location, and return the model reloaded from there."""
        for field in fields(self):
            table = getattr(self, field.name)
            table.write.parquet(f"{path}/{field.name}")
        return self.load(table.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        return cls(
            *(spark.read.parquet(f"{path}/{field.name}") for field in fields(cls))
        )
