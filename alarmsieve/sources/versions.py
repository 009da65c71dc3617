"""Versioned output folders whose contents are replaced atomically and never deleted.

Each write goes to a new subfolder and is committed by an empty marker file of the same name in
``_versions``. Readers use the latest committed subfolder. As a result, a rerun replaces what
readers see, an interrupted run has no visible effect, and a mistyped output path cannot cause
data loss. Concurrent writers to the same folder are not supported.

For external tools, the text file ``_current`` holds the name of the latest subfolder.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from alarmsieve.settings import require
from alarmsieve.sources import storage

log = logging.getLogger(__name__)

_MARKERS, _POINTER = "_versions", "_current"
_VERSION_NAME_PATTERN = re.compile(
    r"v(?P<number>\d+)-[0-9a-f]{8}(?:-(?P<tag>[\w.-]+))?"
)


@dataclass(frozen=True, order=True)
class Version:
    """A committed write. The tag is a writer-supplied label describing its contents."""

    number: int
    path: str
    tag: str


@dataclass(frozen=True)
class VersionedFolder:
    """An output folder that stores each committed write as a separate version."""

    spark: SparkSession
    path: str

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        marker_names = storage.list_names(self.spark, f"{self.path}/{_MARKERS}")
        return sorted(
            Version(int(match["number"]), f"{self.path}/{match[0]}", match["tag"] or "")
            for match in map(_VERSION_NAME_PATTERN.fullmatch, marker_names)
            if match
        )

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max(self.versions(), default=None)

    @contextmanager
    def new_version(self, tag: str = "") -> Iterator[str]:
        """Yield a new path, and commit it as the current version if the block succeeds."""
        current = self.current()
        next_version = current.number + 1 if current else 1
        name = f"v{next_version:06d}-{uuid.uuid4().hex[:8]}" + (
            f"-{tag}" if tag else ""
        )
        require(
            bool(_VERSION_NAME_PATTERN.fullmatch(name)),
            f"{tag!r} may hold only letters, digits and _.-",
        )
        yield f"{self.path}/{name}"
        storage.write_bytes(self.spark, f"{self.path}/{_MARKERS}/{name}", b"")
        storage.write_bytes(self.spark, f"{self.path}/{_POINTER}", name.encode())
        log.info("Wrote %s/%s", self.path, name)


def resolve_data_path(spark: SparkSession, path: str) -> str:
    """Return the current version's path, or ``path`` itself if it has no committed versions."""
    current = VersionedFolder(spark, path).current()
    return current.path if current else path
