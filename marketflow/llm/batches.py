"""Helpers for rebatching the Arrow record batches that a task receives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by an integer ``key`` so that no group spans two batches."""
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches(
            [batch] if pending is None else [*pending.to_batches(), batch]
        )
        last_group_start = run_starts(table[key].to_numpy())[-1]
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start)
    if pending is not None:
        yield pending
