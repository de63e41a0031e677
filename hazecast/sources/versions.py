"""Replace stored outputs atomically.

An output is written to a new folder and becomes current when a small numbered manifest pointing
to it is committed. An interrupted job therefore leaves the previous output intact. Nothing is
ever deleted, so a mistyped location cannot destroy data. Each location has one writer at a time.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from hazecast.sources import storage

_VERSIONS_FOLDER = "_versions"


@dataclass(frozen=True)
class Version:
    """A location's committed state. Version 0 has an empty record and precedes the first commit."""

    spark: SparkSession
    location: str
    number: int
    record: dict[str, Any]

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> "Version":
        folder = storage.join_path(location, _VERSIONS_FOLDER)
        names = [
            name for name in storage.list_names(spark, folder) if name.endswith(".json")
        ]
        if not names:
            return cls(spark, location, 0, {})
        return cls._read(spark, location, int(names[-1].removesuffix(".json")))

    @classmethod
    def _read(cls, spark: SparkSession, location: str, number: int) -> "Version":
        text = storage.read_text(spark, _version_record_path(location, number))
        return cls(spark, location, number, json.loads(text))

    def caught_up(self) -> "Version":
        """Return the latest version, probing forward to avoid listing a long history."""
        number = self.number
        while storage.exists(
            self.spark, _version_record_path(self.location, number + 1)
        ):
            number += 1
        return (
            self
            if number == self.number
            else self._read(self.spark, self.location, number)
        )

    def commit_next(self, record: dict[str, Any]) -> None:
        """Commit ``record`` as the next version. Fails if another writer committed first."""
        path = _version_record_path(self.location, self.number + 1)
        storage.create_text(self.spark, path, json.dumps(record))

    def next_folder_name(self) -> str:
        """Generate a folder name for the next version that won't collide with a failed attempt."""
        return f"v{self.number + 1:06d}-{uuid.uuid4().hex[:8]}"


def _version_record_path(location: str, number: int) -> str:
    return storage.join_path(location, _VERSIONS_FOLDER, f"{number:012d}.json")


def publish(spark: SparkSession, location: str, write: Callable[[str], None]) -> str:
    """Call ``write`` with a new folder under ``location`` and commit it as the current output."""
    version = Version.latest(spark, location)
    name = version.next_folder_name()
    write(storage.join_path(location, name))
    version.commit_next({"folder": name})
    return storage.join_path(location, name)


def export(spark: SparkSession, location: str, write: Callable[[str], None]) -> str:
    """Like :func:`publish`, but put the output directly in ``location``, for any tool to read.

    Files are written to a hidden staging folder and moved into place after the commit. The previous
    export's files are moved back to their own staging folder, and other files are left untouched.
    """
    version = Version.latest(spark, location)
    _finish_export(version)
    staging_name = f"_{version.next_folder_name()}"
    write(storage.join_path(location, staging_name))
    staged_names = storage.list_names(spark, storage.join_path(location, staging_name))
    names = [name for name in staged_names if not name.startswith(("_", "."))]
    previous = {key: version.record.get(key, []) for key in ("draft", "names")}
    if conflicts := set(names) & set(storage.list_names(spark, location)) - set(
        previous["names"]
    ):
        raise FileExistsError(
            f"{location} already holds {min(conflicts)}, from another writer"
        )
    version.commit_next({"draft": staging_name, "names": names, "before": previous})
    _finish_export(version.caught_up())
    return str(location)


def current(spark: SparkSession, location: str) -> str:
    """Return the folder last published at ``location``, falling back to ``location`` itself."""
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"nothing is stored at {location}")
    version = Version.latest(spark, location)
    _finish_export(version)
    name = version.record.get("folder")
    return storage.join_path(location, name) if name else str(location)


def _finish_export(version: Version) -> None:
    """Complete any pending file moves of a committed export."""
    spark = version.spark
    location = version.location
    record = version.record
    if "draft" not in record:
        return
    staging = storage.join_path(location, record["draft"])
    pending = set(record["names"]) & set(storage.list_names(spark, staging))
    if len(pending) == len(record["names"]):
        for name in set(record["before"]["names"]) & set(
            storage.list_names(spark, location)
        ):
            archive = storage.join_path(location, record["before"]["draft"])
            storage.make_folder(spark, archive)
            storage.move(
                spark,
                storage.join_path(location, name),
                storage.join_path(archive, name),
            )
    for name in pending:
        storage.move(
            spark, storage.join_path(staging, name), storage.join_path(location, name)
        )
