"""Staging area for a folder whose contents are published and replaced using single renames.

::

    <folder>/_staging/...    in-progress or interrupted writes
    <folder>/_replaced/...   superseded data

A process deletes its own folders as soon as they are no longer needed. It never deletes those of another process:
they stay hidden and are listed by `StagingArea.leftovers` for the deployment to expire.
"""

from collections.abc import Callable, Iterable
from typing import TypeVar
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from arrivalcast.storage.files import FileSystem

_STAGING, _REPLACED = "_staging", "_replaced"

_Seen = TypeVar("_Seen")
_Result = TypeVar("_Result")


class StagingArea:
    """Manages staged and superseded data under ``folder``. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files = FileSystem(spark, folder)

    def stage(self) -> str:
        """Create a staging folder and return its path. It is hidden from readers until moved into place."""
        path = f"{self._folder}/{_STAGING}/{uuid4().hex}"
        self._files.make_own_folder(path)
        return path

    def retire(self, path: str) -> None:
        """Move a folder to ``_replaced`` with a single rename, so readers never see it partially deleted."""
        self._files.move(path, f"{self._folder}/{_REPLACED}/{uuid4().hex}")

    def set_aside(self, paths: Iterable[str]) -> None:
        """Archive files that are no longer read in a folder that `leftovers` lists but `sweep` never deletes."""
        archive_folder = f"{self._folder}/{_REPLACED}/{uuid4().hex}"
        for path in paths:
            self._files.move(path, f"{archive_folder}/{path.rpartition('/')[2]}")

    def sweep(self) -> None:
        """Delete the `leftovers` owned by this process. Only call this when no write is in progress."""
        for path in self.leftovers():
            self._files.remove_own(path)

    def leftovers(self) -> list[str]:
        """List the staged and superseded folders. They are safe to delete when no writer is active."""
        listings = (
            self._files.children(f"{self._folder}/{subfolder}")
            for subfolder in (_REPLACED, _STAGING)
        )
        return [
            entry.path for entries in listings for entry in entries if entry.is_folder
        ]


def retry_on_concurrent_write(
    get_state: Callable[[], _Seen], action: Callable[[_Seen], _Result]
) -> _Result:
    """Run ``action`` on the result of ``get_state``, retrying whenever a concurrent write changes that state."""
    state_after = get_state()
    while True:
        state_before = state_after
        try:
            result = action(state_before)
        except (PySparkException, Py4JJavaError, FileNotFoundError):
            if (state_after := get_state()) == state_before:
                raise
        else:
            if (state_after := get_state()) == state_before:
                return result
