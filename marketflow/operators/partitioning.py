"""Repartitioning based on row count rather than compressed size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int, rows_per_partition: int
) -> DataFrame:
    """Repartition by ``keys``, targeting at most ``rows_per_partition`` each. Inputs within that limit are unchanged.

    Adaptive query execution sizes partitions by shuffle bytes, which underestimates the memory needed by
    highly compressible rows. Windows and aggregations on these keys, or a superset, reuse this shuffle.
    """
    if row_count <= rows_per_partition:
        return df
    num_partitions = max(
        math.ceil(row_count / rows_per_partition),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)
