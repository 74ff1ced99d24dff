"""Markers that record a store's completed work and are retained indefinitely."""

import copy
import hashlib
from contextlib import suppress
from typing import Any

from pyspark.sql import SparkSession

from ratingloop.sources import files

# Approximate number of "<kind>/<date>" markers per kind that a store version lists inline.
MAX_LISTED_PER_KIND = 400


class Marks(dict):
    """A store version's inline markers. Lookups fall back to ``archive_dir``, which has one directory per older marker."""

    def __init__(
        self, spark: SparkSession, archive_dir: str, inline_markers: dict[str, Any]
    ):
        super().__init__(copy.deepcopy(dict(inline_markers)))
        self._spark, self._archive = spark, archive_dir

    def __missing__(self, name: str) -> Any:
        if not (path := self._archived(name)):
            raise KeyError(name)
        return files.read_json(self._spark, path)[name]

    def __contains__(self, name: str) -> bool:
        return super().__contains__(name) or bool(self._archived(name))

    def get(self, name: str, default: Any = None) -> Any:
        return self[name] if name in self else default

    def listing(self, inline_markers: dict[str, Any]) -> "Marks":
        """Return a new instance with a copy of ``inline_markers``, backed by the same archive."""
        return Marks(self._spark, self._archive, inline_markers)

    def archive_oldest(self, committed_markers: dict[str, Any], version: int) -> None:
        """Move the oldest inline markers of each kind to the archive.

        Only markers already committed in ``version`` are moved, so a crash cannot expose uncommitted ones.
        """
        for kind in {name.partition("/")[0] for name in self}:
            for name in self._of_kind(kind)[:-MAX_LISTED_PER_KIND]:
                if (name, self[name]) in committed_markers.items():
                    path = files.join(self._folder(name), f"{version:012d}.json")
                    with suppress(FileExistsError):
                        files.publish_json(self._spark, path, {name: self.pop(name)})

    def _archived(self, name: str) -> str | None:
        if len(self._of_kind(name.partition("/")[0])) < MAX_LISTED_PER_KIND:
            return None
        version_files = [
            file
            for file in files.list_names(self._spark, self._folder(name))
            if file.endswith(".json")
        ]
        return (
            files.join(self._folder(name), version_files[-1]) if version_files else None
        )

    def _of_kind(self, kind: str) -> list[str]:
        return [name for name in self if name.startswith(f"{kind}/")]

    def _folder(self, name: str) -> str:
        return files.join(self._archive, hashlib.sha256(name.encode()).hexdigest())
