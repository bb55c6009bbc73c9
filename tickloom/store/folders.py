"""Atomic writes on a plain file system: each write goes to a new folder that becomes visible once committed.

    market_data/
        000001-overwrite-5c1e09aa/  period=2021-11-01/  period=2021-12-01/
        000002-replace-77b0d3f1/    period=2021-12-01/  period=2022-01-01/
        _done/000002/write.json     commit marker listing the table's folders at that version
        _tags/batch-7/000002/       version attempted under a tag

Nothing is modified in place or deleted. A failed job leaves an uncommitted folder, which readers ignore, and a
DataFrame created before a write can still recompute lost partitions after it.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from enum import StrEnum
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tickloom.errors import ConcurrentWriteError

PERIOD = "period"

# Name of the single partition of an unpartitioned table.
UNPARTITIONED = ""


class WriteMode(StrEnum):
    """Whether a write appends rows, replaces only the partitions it contains, or overwrites the whole table."""

    APPEND = "append"
    REPLACE = "replace"
    OVERWRITE = "overwrite"


class PartitionLayout(NamedTuple):
    """Partitioning by time grain (week, month, quarter or year) and ticker hash bucket."""

    grain: str
    buckets: int = 1


@dataclass(frozen=True)
class Commit:
    """A committed write and the resulting table snapshot: each partition's folders and the row id high-water mark.

    Commit number 0 represents a table that has never been written.
    """

    number: int = 0
    name: str = ""
    tag: str | None = None
    last_id: int = 0
    layout: PartitionLayout | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)


class OutputFolder:
    """The folder that holds the data and commit log of one table or export."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def latest(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so a binary search finds it without listing files."""

        def is_uncommitted(version: int) -> bool:
            return not self._files.exists(self._at(_commit_marker_path(version)))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return self._finished(
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def has_tag(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(
            self._finished(int(version)).tag == tag
            for version in self._names(f"{_tag_folder(tag)}/*")
        )

    def write(
        self,
        base_commit: Commit,
        mode: WriteMode,
        write_files: Callable[[str], int | None],
        tag: str | None = None,
        layout: PartitionLayout | None = None,
    ) -> None:
        """Call `write_files` on a new folder, then commit it. The callback returns the highest row id, if any.

        Raises:
            ConcurrentWriteError: if another write has been committed since `base_commit`.
        """
        version = base_commit.number + 1
        write_name = f"{version:06d}-{mode}-{uuid.uuid4().hex[:8]}"
        if tag is not None:
            self._files.mkdirs(self._at(f"{_tag_folder(tag)}/{version:06d}"))
        last_id = write_files(f"{self.path}/{write_name}") or 0

        partitions = {} if mode is WriteMode.OVERWRITE else dict(base_commit.parts)
        for partition, folder in self._folders_of(write_name, layout).items():
            partitions[partition] = (
                [*partitions.get(partition, ()), folder]
                if mode is WriteMode.APPEND
                else [folder]
            )
        if not self._claim(
            Commit(version, write_name, tag, last_id, layout, partitions)
        ):
            raise ConcurrentWriteError(f"another job wrote {self.path} meanwhile")

    def superseded(self) -> list[str]:
        """List the folders replaced or orphaned by other commits. They can be deleted once no job is reading them."""
        latest = self.latest()
        active_folders = {
            folder for folders in latest.parts.values() for folder in folders
        }
        candidates = []
        for name in self._names("[0-9]*-*-*"):
            version = int(name.partition("-")[0])
            if version <= latest.number:
                commit = self._finished(version)
                candidates += (
                    self._folders_of(name, commit.layout).values()
                    if commit.name == name
                    else [name]
                )
        return [
            f"{self.path}/{folder}"
            for folder in candidates
            if folder not in active_folders
        ]

    def _claim(self, commit: Commit) -> bool:
        """Try to commit a version by renaming a staging folder that already contains its commit marker.

        Only one rename can create the destination. Any other fails or ends up nested inside the committed folder.
        """
        staging_folder = f"_done/draft-{commit.name}"
        stream = self._files.create(self._at(f"{staging_folder}/write.json"))
        try:
            stream.write(json.dumps(asdict(commit)).encode())
        finally:
            stream.close()
        self._files.rename(
            self._at(staging_folder),
            self._at(_commit_marker_path(commit.number)).getParent(),
        )
        return self._finished(commit.number).name == commit.name

    def _finished(self, version: int) -> Commit:
        marker = self._at(_commit_marker_path(version))
        if not self._files.exists(marker):
            return Commit()
        stream = self._files.open(marker)
        try:
            fields = json.loads(stream.readAllBytes())
        finally:
            stream.close()
        return Commit(
            **fields
            | {"layout": fields["layout"] and PartitionLayout(*fields["layout"])}
        )

    def _folders_of(self, name: str, layout: PartitionLayout | None) -> dict[str, str]:
        if layout is None:
            return {UNPARTITIONED: name}
        return {
            folder.removeprefix(f"{PERIOD}="): f"{name}/{folder}"
            for folder in self._names(f"{name}/{PERIOD}=*")
        }

    def _names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern)) or ()
        ]

    def _at(self, relative_path: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{relative_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`. Raises if the file system is unreachable."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _commit_marker_path(version: int) -> str:
    return f"_done/{version:06d}/write.json"


def _tag_folder(tag: str) -> str:
    if not re.fullmatch(r"\w[\w.-]*", tag):
        raise ValueError(f"a tag becomes a folder name, which rules out {tag!r}")
    return f"_tags/{tag}"
