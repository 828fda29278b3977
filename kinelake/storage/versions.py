"""Immutable versioned directories, and a write-ahead log built on them."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from kinelake.storage import files

_VERSION_DIR_PATTERN = re.compile(r"v(\d+)")
_COMMIT_MARKER = "_published.json"


@dataclass(frozen=True)
class Version:
    """A published directory and the metadata (``note``) committed with it."""

    number: int
    folder: str
    note: Mapping[str, Any]


class VersionedDirectory:
    """Replace data atomically by publishing a new version, so readers never see a partial write.

    A version is visible once its commit marker exists, which is written last. Versions that are no
    longer read can be expired, oldest first.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._highest = 0

    def latest(self) -> Version | None:
        """Return the latest published version, skipping directories left by interrupted writers."""
        return next(self._published(range(self._highest_number(), 0, -1)), None)

    def after(self, version_number: int) -> list[Version]:
        """Return the published versions newer than ``version_number``, oldest first."""
        return list(
            self._published(range(version_number + 1, self._highest_number() + 1))
        )

    def folder(self, version_number: int) -> str:
        return f"{self.location}/v{version_number:08d}"

    def publish(
        self, write_fn: Callable[[str], None] | None = None, **metadata: Any
    ) -> Version:
        """Populate a new directory with ``write_fn``, then commit it as the latest version."""
        version_number = self._highest_number() + 1
        version = Version(version_number, self.folder(version_number), metadata)
        if write_fn is not None:
            write_fn(version.folder)
        files.write_text(
            self.spark, f"{version.folder}/{_COMMIT_MARKER}", json.dumps(metadata)
        )
        return version

    def _published(self, version_numbers: Iterable[int]) -> Iterator[Version]:
        for version_number in version_numbers:
            metadata_json = files.read_text(
                self.spark, f"{self.folder(version_number)}/{_COMMIT_MARKER}"
            )
            if metadata_json is not None:
                yield Version(
                    version_number,
                    self.folder(version_number),
                    json.loads(metadata_json),
                )

    def _highest_number(self) -> int:
        """Return the highest version number, whether committed or not.

        Lists the directories once and then only probes forward, so long-running streams stay fast.
        """
        if not files.exists(self.spark, self.folder(self._highest)):
            matches = map(
                _VERSION_DIR_PATTERN.fullmatch,
                files.list_names(self.spark, self.location),
            )
            self._highest = max(
                (int(match[1]) for match in matches if match), default=0
            )
        while files.exists(self.spark, self.folder(self._highest + 1)):
            self._highest += 1
        return self._highest


class WriteAheadLog:
    """Persist each change in full before applying it, so that it can be replayed after a failure.

    ``apply_fn`` receives the staged directory and metadata of a change, and must be idempotent.
    """

    def __init__(
        self, spark: SparkSession, location: str, apply_fn: Callable[[Version], None]
    ):
        self._notes = VersionedDirectory(spark, location)
        self._carry_out = apply_fn

    def unfinished(self) -> Version | None:
        """Return the change that was logged but not marked complete, if there is one."""
        latest = self._notes.latest()
        if latest is None or not latest.note:
            return None
        return replace(latest, folder=f"{self._notes.location}/{latest.note['staged']}")

    def finish(self) -> None:
        """Apply the pending change, if there is one, and mark it complete."""
        if pending_change := self.unfinished():
            self._carry_out(pending_change)
            self._notes.publish()

    def make(self, write_fn: Callable[[str], None], **metadata: Any) -> None:
        """Stage a change with ``write_fn``, log it and apply it. No other change may be pending."""
        with files.staging_folder(
            self._notes.spark, self._notes.location
        ) as staging_dir:
            write_fn(f"{staging_dir}/rows")
            self._notes.publish(
                staged=f"{staging_dir.rpartition('/')[2]}/rows", **metadata
            )
            self.finish()
