"""Merge rules that reduce a keyed table's appended rows to one row per key.

Rewriting stored rows would make the cost of every small batch proportional to the table size. Keyed
tables are therefore merge-on-read: writes only append, and rows are aggregated on read or compaction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Metadata columns of a revisioned table: the version that wrote a row, and whether it is active (not soft-deleted).
REVISION, STANDS = "_revision", "_stands"


@dataclass(frozen=True)
class MergeSpec:
    """Defines how rows are merged per ``key``. ``aggregates`` maps columns to functions such as ``sum`` or ``min``.

    All other columns come from the single row selected by ``pick`` (``max_by`` or ``min_by``) over ``order``.
    """

    key: Sequence[str]
    aggregates: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()
    pick: str = "max_by"

    def apply(self, df: DataFrame) -> DataFrame:
        """Return one row per key. The result has the same columns and can be merged again with new rows."""
        agg_exprs = [
            F.call_function(function, F.col(name)).alias(name)
            for name, function in self.aggregates.items()
        ]
        picked_columns = [
            name for name in df.columns if name not in (*self.key, *self.aggregates)
        ]
        if picked_columns:
            agg_exprs.append(
                F.call_function(
                    self.pick, F.struct(*picked_columns), F.struct(*self.order)
                ).alias("_picked")
            )
        merged_df = df.groupBy(*self.key).agg(*agg_exprs)
        return merged_df.select(
            *(
                F.col("_picked")[c].alias(c) if c in picked_columns else c
                for c in df.columns
            )
        )


def sum_by_key(key: Sequence[str], *columns: str, **extra_aggregates: str) -> MergeSpec:
    """Build a spec that sums ``columns`` per key. ``extra_aggregates`` maps other columns to aggregate functions."""
    return MergeSpec(key, dict.fromkeys(columns, "sum") | extra_aggregates)


def latest_revision_by_key(*key: str) -> MergeSpec:
    """Build a spec that keeps the latest revision of each key, which may be a tombstone."""
    return MergeSpec(key, order=(REVISION, STANDS))
