"""Atomic, versioned publishing of job output, without deleting existing data.

Each run writes to a new ``version-<number>`` directory under the output folder and commits by creating a marker
file in it. The current output is the highest committed version. An interrupted or failed run therefore leaves the
previous output current, readers never see a mix of versions, and a mistyped path causes no data loss. Assumes a
single writer per folder.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from visitprep.runtime import files

log = logging.getLogger(__name__)

COMMIT_MARKER = "_FINISHED.json"

_PENDING_MARKER = "_PLEDGED.json"
_PREFIX = "version-"
_DIGITS = 8


class NoPublishedVersionError(FileNotFoundError):
    """Raised when a folder has no committed version."""


@dataclass(frozen=True)
class Version:
    """One run's output. ``notes`` is the commit marker's metadata; ``notes["uses"]`` lists versions it depends on."""

    folder: str
    name: str
    notes: dict = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def __truediv__(self, child: str) -> str:
        return f"{self.path}/{child}"


@contextmanager
def publish(spark: SparkSession, folder: str, **notes) -> Iterator[Version]:
    """Yield a new version to write to, and commit it if the block exits without an error."""
    next_number = (
        int(next(_iter_versions_descending(spark, folder), "0").removeprefix(_PREFIX))
        + 1
    )
    version = Version(str(folder), f"{_PREFIX}{next_number:0{_DIGITS}d}", notes)
    yield version
    files.write_json(spark, version / COMMIT_MARKER, version.notes)
    log.info("published %s", version.path)


@contextmanager
def publish_both(
    spark: SparkSession, folder: str, other: str, **notes
) -> Iterator[tuple[Version, Version]]:
    """Yield new versions of two folders, both committed atomically by the first version's commit marker.

    The second version gets a pending marker pointing to that marker beforehand, and its own commit marker afterwards.
    """
    with publish(spark, other) as secondary, publish(spark, folder, **notes) as primary:
        yield primary, secondary
        pending_commit = {
            "marker": files.qualify_path(spark, primary / COMMIT_MARKER),
            "notes": secondary.notes,
        }
        files.write_json(spark, secondary / _PENDING_MARKER, pending_commit)


def find_current_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    for name in _iter_versions_descending(spark, folder):
        marker_path = f"{folder}/{name}/{COMMIT_MARKER}"
        if files.exists(spark, marker_path):
            return Version(str(folder), name, files.read_json(spark, marker_path))
        if files.exists(spark, f"{folder}/{name}/{_PENDING_MARKER}"):
            pending_commit = files.read_json(
                spark, f"{folder}/{name}/{_PENDING_MARKER}"
            )
            if files.exists(spark, pending_commit["marker"]):
                return Version(str(folder), name, pending_commit["notes"])
    return None


def get_current_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest committed version, or raise :class:`NoPublishedVersionError`."""
    version = find_current_version(spark, folder)
    if version is None:
        raise NoPublishedVersionError(
            f"{folder} is missing or holds no finished version"
        )
    return version


def list_superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of earlier versions that the current one does not reference, for a retention job to delete."""
    version = get_current_version(spark, folder)
    earlier_names = (
        name for name in _iter_versions_descending(spark, folder) if name < version.name
    )
    return sorted(
        f"{folder}/{name}"
        for name in earlier_names
        if name not in version.notes.get("uses", ())
    )


def _iter_versions_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    return files.iter_names_descending(spark, folder, _PREFIX + "[0-9]" * _DIGITS)
