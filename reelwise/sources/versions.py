"""Versioned multi-table outputs that are published atomically and never overwritten in place.

Each version is written to its own numbered subfolder and committed with a manifest. Readers use
the latest committed version, so the last good output stays readable while the next write is in
progress or if it fails. Nothing is renamed, since object stores lack atomic renames, and nothing
is deleted: older versions are no longer read and can be archived.

Spark silently reads tables with missing files. The manifest therefore records each table's size,
and a version that no longer matches it is rejected.

A complete but incorrect version can be rolled back with a withdrawal marker. Readers then skip it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.folders import TableFolder, output_folder
from reelwise.sources.tables import create_literal_df

BEGUN_NOTE = "_begun"
FINISHED_NOTE = "_finished"
WITHDRAWN_NOTE = "_withdrawn"
HISTORY_SCHEMA = "version string, state string, detail string, is_current boolean"


class CorruptVersionError(OSError):
    """Raised when a version's files were removed, added or resized after it was committed."""


@dataclass(frozen=True)
class Version:
    """A version's subfolder and the metadata (``facts``) recorded when it was created."""

    folder: TableFolder
    facts: Mapping[str, Any]

    def is_finished(self) -> bool:
        return self.folder.read_note(FINISHED_NOTE) is not None

    def withdrawal(self) -> str | None:
        """Return the reason this version was withdrawn, or None if it wasn't."""
        return (self.folder.read_note(WITHDRAWN_NOTE) or {}).get("reason")

    def state(self) -> tuple[str, str | None]:
        """Return the state ("withdrawn", "unfinished", "damaged" or "finished") and any detail."""
        if (reason := self.withdrawal()) is not None:
            return "withdrawn", reason
        if changed := self.damage():
            return "damaged", ", ".join(changed)
        return "finished" if self.is_finished() else "unfinished", None

    def require_intact(self) -> Version:
        if changed := self.damage():
            raise CorruptVersionError(
                f"{self.folder.path} has changed in: {', '.join(changed)}"
            )
        return self

    def damage(self) -> list[str]:
        """Return the subfolders that no longer match this version's manifest."""
        return self.folder.changed_since(self.folder.read_note(FINISHED_NOTE) or {})

    def finish(self) -> None:
        """Commit this version, making it visible to readers. All tables must be written first."""
        if not self.is_finished() or self.damage():
            self.folder.seal(FINISHED_NOTE)


@dataclass(frozen=True)
class VersionStore:
    """Manages the versions stored under one folder."""

    folder: TableFolder

    def begin(self, **metadata: Any) -> Version:
        """Reserve the next version number. If two writers race for it, the second fails."""
        last_name = next(self._names(), "version-0")
        version_folder = (
            self.folder / f"version-{int(last_name.partition('-')[2]) + 1:06d}"
        )
        version_folder.write_note(BEGUN_NOTE, metadata, overwrite=False)
        return Version(version_folder, metadata)

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically publish related tables, such as a model's, as the next version."""
        version = self.begin()
        version.folder.write_all(tables)
        version.finish()

    def newest(self) -> Version | None:
        """Return the latest version that hasn't been withdrawn, committed or not."""
        return next(self._standing(), None)

    def current(self) -> Version | None:
        """Return the latest committed version that hasn't been withdrawn."""
        return next(filter(Version.is_finished, self._standing()), None)

    def require_current(self) -> Version:
        """Return the current version. Raise if it is missing or corrupt, with no fallback."""
        if (version := self.current()) is None:
            raise FileNotFoundError(
                f"{self.folder.path} holds no completely written version"
            )
        return version.require_intact()

    def roll_back(self, reason: str) -> Version:
        """Withdraw the current version and return the previous one, which becomes current.

        Raises without making changes if the previous version is missing or corrupt.
        """
        committed = filter(Version.is_finished, self._standing())
        current = next(committed, None)
        previous = next(committed, None)
        if previous is None:
            raise FileNotFoundError(
                f"{self.folder.path} holds no earlier version to go back to"
            )
        previous.require_intact()
        current.folder.write_note(WITHDRAWN_NOTE, {"reason": reason})
        return previous

    def was_withdrawn(self, metadata: Mapping[str, Any]) -> bool:
        """Return whether the latest committed version with this metadata was withdrawn."""
        matching = (
            version for version in self._newest_first() if version.facts == metadata
        )
        latest = next(filter(Version.is_finished, matching), None)
        return latest is not None and latest.withdrawal() is not None

    def history(self) -> DataFrame:
        """Return every version and its ``state``, newest first, without reading table data."""
        current = self.current()
        rows = [
            (
                version.folder.path.rpartition("/")[2],
                *version.state(),
                version == current,
            )
            for version in self._newest_first()
        ]
        return create_literal_df(self.folder.spark, rows, HISTORY_SCHEMA)

    def _standing(self) -> Iterator[Version]:
        return (
            version for version in self._newest_first() if version.withdrawal() is None
        )

    def _names(self) -> Iterator[str]:
        return self.folder.last_children_with(f"{BEGUN_NOTE}.json")

    def _newest_first(self) -> Iterator[Version]:
        for name in self._names():
            if (metadata := (self.folder / name).read_note(BEGUN_NOTE)) is not None:
                yield Version(self.folder / name, metadata)


@contextmanager
def publishing(
    spark: SparkSession, output_dir: str | None, label: str
) -> Iterator[TableFolder]:
    """Yield a new version folder under ``<output_dir>/<label>`` for a job's output tables.

    The new version atomically supersedes the previous one, but only if the block succeeds.
    """
    version = VersionStore(output_folder(spark, output_dir, label) / label).begin()
    yield version.folder
    version.finish()


def get_published_tables(folder: TableFolder) -> TableFolder:
    """Return the output folder of a job's last successful run under ``<output_dir>/<label>``."""
    return VersionStore(folder).require_current().folder
