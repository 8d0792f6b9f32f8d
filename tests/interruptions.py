"""Stopping a job at its most awkward moments: right after each of its writes has taken effect."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar
from unittest import mock

from pyspark.errors import StreamingQueryException

from marketflow.sources.folders import Folder

Result = TypeVar("Result")


class StoppedOnPurpose(Exception):
    """Stands in for a crash."""


def run_with_crashes(run: Callable[[], Result], most_writes: int = 40) -> Result:
    """Call ``run`` again and again, letting each call commit one write, until it has none left to do."""
    rename = Folder.rename

    def rename_then_stop(folder: Folder, name: str, new_name: str) -> None:
        rename(folder, name, new_name)
        raise StoppedOnPurpose

    with mock.patch.object(Folder, "rename", rename_then_stop):
        for _ in range(most_writes):
            try:
                return run()
            except StoppedOnPurpose:
                continue
            except StreamingQueryException as error:
                if StoppedOnPurpose.__name__ not in str(error):
                    raise
    raise AssertionError("The job keeps repeating its writes.")
