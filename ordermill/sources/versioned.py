"""Versioned Parquet tables with atomic commits, so an interrupted write leaves either the old or the new version."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordermill.sources.storage import PARQUET_OPTIONS, Folder, OwnedFolder

RETAINED_OLD_VERSIONS = 8

_PREFIX = "version-"
_COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class Version:
    """A single table version. ``facts`` holds the metadata committed atomically with the data."""

    number: int
    path: str
    schema: StructType
    facts: dict[str, Any]


class VersionedTable:
    """A table stored as numbered version folders, supporting a single writer and concurrent readers.

    A version becomes visible once its commit file exists, and that file is written after the data.
    Uncommitted versions left by an interrupted writer are ignored.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._written: dict[int, OwnedFolder] = {}
        self._committed: dict[int, Version] = {}

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in sorted(self._numbers(), reverse=True):
            if version := self._version(number):
                yield version

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self.versions())

    def latest(self) -> Version:
        """Return the latest committed version."""
        for version in self.versions():
            return version
        raise FileNotFoundError(f"Nothing has been committed to {self.folder.path}")

    def read(self, *versions: Version) -> DataFrame:
        """Read the union of the given versions, defaulting to the latest version."""
        versions = versions or (self.latest(),)
        return self.folder.spark.read.schema(versions[0].schema).parquet(
            *(version.path for version in versions)
        )

    def draft(self, schema: StructType) -> Version:
        """Create an empty, uncommitted version that is not visible to readers."""
        number = max(self._numbers(), default=0) + 1
        folder = self._written[number] = self.folder.create(_folder_name(number))
        return Version(number, folder.path, schema, {})

    def write(self, rows: DataFrame) -> Version:
        """Write ``rows``, which may derive from an earlier version, as an uncommitted version."""
        draft = self.draft(rows.schema)
        rows.write.options(**PARQUET_OPTIONS).mode("append").parquet(draft.path)
        return draft

    def commit(self, draft: Version, **facts: Any) -> Version:
        """Commit ``draft`` as the latest version, with ``facts`` as its commit metadata."""
        commit_info = {"schema": draft.schema.jsonValue(), "facts": facts}
        (self.folder / _folder_name(draft.number)).write_note(_COMMIT_FILE, commit_info)
        return replace(draft, facts=facts)

    def publish(self, rows: DataFrame, **facts: Any) -> Version:
        """Write ``rows`` as a new version and commit it."""
        return self.commit(self.write(rows), **facts)

    def refresh(self, rows: DataFrame, **facts: Any) -> None:
        """Publish a new version and prune old ones, retaining ``RETAINED_OLD_VERSIONS`` for slow readers."""
        self.prune(before=self.publish(rows, **facts).number - RETAINED_OLD_VERSIONS)

    def prune(self, before: int, sparing: int | None = None) -> None:
        """Delete the versions written by this instance that are numbered below ``before``, except ``sparing``."""
        for number in [
            number for number in self._written if number < before and number != sparing
        ]:
            self._committed.pop(number, None)
            self._written.pop(number).remove()

    def superseded(
        self,
        get_dependencies: Callable[[Version], Iterable[Version]] = lambda version: (),
    ) -> list[str]:
        """Return the paths of expired versions, regardless of which process wrote them.

        Excludes the latest version, the retained versions before it, and any versions they depend on
        according to ``get_dependencies``.
        """
        retained = list(islice(self.versions(), RETAINED_OLD_VERSIONS + 1))
        referenced = {
            dependency.number
            for version in retained
            for dependency in get_dependencies(version)
        }
        candidates = (
            number
            for number in sorted(self._numbers())
            if retained and number < retained[-1].number
        )
        return [
            (self.folder / _folder_name(number)).path
            for number in candidates
            if number not in referenced
        ]

    def size(self, *versions: Version) -> int:
        """Return the total size of the given versions in bytes."""
        return sum(
            (self.folder / _folder_name(version.number)).usage()[1]
            for version in versions
        )

    def _numbers(self) -> list[int]:
        return [int(name.removeprefix(_PREFIX)) for name in self.folder.names(_PREFIX)]

    def _version(self, number: int) -> Version | None:
        """Return a version, or None if it is uncommitted. Commit files are immutable, so they are cached."""
        if number not in self._committed:
            folder = self.folder / _folder_name(number)
            if commit_info := folder.read_note(_COMMIT_FILE):
                schema = StructType.fromJson(commit_info["schema"])
                self._committed[number] = Version(
                    number, folder.path, schema, commit_info["facts"]
                )
        return self._committed.get(number)


def _folder_name(number: int) -> str:
    return f"{_PREFIX}{number:08d}"
