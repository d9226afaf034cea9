"""Atomic writes on a plain file system or object store.

Each write goes to a new directory and becomes visible only once a marker under ``_commits``
references it. Readers never see a partial write, and an interrupted job leaves the previous output
intact. Markers are named by log position and are never overwritten, so only one of two concurrent
writers can commit.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# DELTA adds to earlier commits, MERGED supersedes some of them, and FULL is a complete snapshot.
DELTA = "delta"
MERGED = "merged"
FULL = "full"

_COMMIT_NAME_PATTERN = rf"([0-9]+)-([0-9]+)-({DELTA}|{MERGED}|{FULL})-[0-9a-f]+"


class Commit(NamedTuple):
    """A committed write. Rewrites of the same data keep the version and increment the revision."""

    version: int
    revision: int
    kind: str
    path: str


class CommitLog:
    """Log of committed writes under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_markers: dict[str, str] = {}

    def _glob(self, pattern: str) -> str:
        """Return matching paths under the root as one string to avoid per-path JVM calls."""
        # Check the root first, because HDFS fails when globbing under a regular file.
        if not self._files.isDirectory(self._path(self.root)):
            return ""
        escaped_root = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.root)
        statuses = self._files.globStatus(self._path(f"{escaped_root}/{pattern}"))
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return self._apache.commons.lang3.ArrayUtils.toString(paths)

    def history(self) -> list[Commit]:
        """Return all unexpired commits, oldest first."""
        matches = re.findall(
            rf"/_commits/[0-9-]+/({_COMMIT_NAME_PATTERN})", self._glob("_commits/*/*")
        )
        return sorted(
            Commit(int(version), int(revision), kind, f"{self.root}/{name}")
            for name, version, revision, kind in matches
        )

    def current(self) -> list[Commit]:
        """Return the latest full commit and all later commits. Older ones are no longer read."""
        history = self.history()
        full_indices = [
            index for index, commit in enumerate(history) if commit.kind == FULL
        ]
        return history[max(full_indices, default=0) :]

    def partitions(self) -> list[tuple[str, str]]:
        """Return a (parent path, partition name) pair for each ``part=<name>`` directory."""
        matches = re.findall(
            rf"/({_COMMIT_NAME_PATTERN})/part=([\w-]+)", self._glob("*/part=*")
        )
        return [(f"{self.root}/{commit_dir}", name) for commit_dir, *_, name in matches]

    def _position(self) -> tuple[int, int]:
        return max((commit[:2] for commit in self.history()), default=(0, 0))

    def version(self) -> int:
        """Return the current version, which is the number of committed data changes."""
        return self._position()[0]

    def latest_path(self) -> str:
        """Return the directory of the latest commit."""
        history = self.history()
        if not history:
            raise FileNotFoundError(f"Nothing has been stored under {self.root}.")
        return history[-1].path

    @contextmanager
    def commit(self, kind: str = FULL, *, is_change: bool = True) -> Iterator[str]:
        """Yield a new output directory and commit it if the block succeeds.

        Pass ``is_change=False`` when rewriting the same data to keep the version number.
        """
        version, revision = start_position = self._position()
        position = (
            f"{version + 1:010d}-000"
            if is_change
            else f"{version:010d}-{revision + 1:03d}"
        )
        name = f"{position}-{kind}-{uuid.uuid4().hex[:12]}"
        yield f"{self.root}/{name}"

        # The marker is a directory containing a file named after the commit. If the log position
        # is already taken, the rename either fails or nests it inside the existing marker.
        staging_dir = f"{self.root}/_commits/_{name}"
        marker = f"{self.root}/_commits/{position}"
        if self._position() == start_position:
            self._files.create(self._path(staging_dir, name), False).close()
            self._files.rename(self._path(staging_dir), self._path(marker))
        if not self._files.exists(self._path(marker, name)):
            raise RuntimeError(
                f"Another job wrote to {self.root} first. This write is dropped."
            )
        self._own_markers[f"{self.root}/{name}"] = marker

    def expire(self, paths: Iterable[str]) -> None:
        """Delete superseded commits or their partitions, but only if this instance wrote them."""
        for path in paths:
            commit_path = re.sub(r"/part=[\w-]+$", "", path)
            if commit_path in self._own_markers:
                if commit_path == path:
                    self._files.delete(
                        self._path(self._own_markers.pop(commit_path)), True
                    )
                self._files.delete(self._path(path), True)
