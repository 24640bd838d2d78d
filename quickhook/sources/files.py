"""Directory listing and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from contextlib import closing
from dataclasses import dataclass
from itertools import count
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"can't create {path}")


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exact_path(address: str) -> str:
    """Decode a `_metadata.file_path` URI and escape its glob characters, so a reader matches only that file."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", unquote(address))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value from a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value to a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(json.dumps(value).encode())


@dataclass(frozen=True)
class AppendOnlyLog:
    """A log of small immutable values, versioned from 1. If two writers commit the same version, only one succeeds."""

    spark: SparkSession
    path: str

    def latest(self) -> int:
        """Return the latest version, or 0 if the log is empty. Versions are contiguous, allowing exponential search."""

        def is_unused(version: int) -> bool:
            return not find(self.spark, self._folder(version))

        upper_bound = next(2**power for power in count() if is_unused(2**power))
        return bisect_left(range(1, upper_bound), True, upper_bound // 2, key=is_unused)

    def get(self, version: int) -> Any:
        """Return the value stored at `version`."""
        return read_json(self.spark, f"{self._folder(version)}/record.json")["value"]

    def add(self, version: int, value: Any) -> bool:
        """Atomically commit `value` at `version`. Return True on success, or False if that version already exists.

        The record is written to a staging directory, which is then renamed. Renaming onto an existing directory fails
        or moves into it, depending on the file system. Either way the first write wins; a read-back identifies it.
        """
        write_id = uuid.uuid4().hex
        write_json(
            self.spark,
            f"{self.path}/_{write_id}/record.json",
            {"mark": write_id, "value": value},
        )
        fs, staging_path = _get_fs_and_path(self.spark, f"{self.path}/_{write_id}")
        fs.rename(staging_path, _get_fs_and_path(self.spark, self._folder(version))[1])
        return (
            read_json(self.spark, f"{self._folder(version)}/record.json")["mark"]
            == write_id
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:06}"


@dataclass(frozen=True)
class DoubleBufferedValue:
    """A small single-writer value. Writes alternate between two files, so the previous value survives a torn write."""

    spark: SparkSession
    path: str
    default: Any = None

    def get(self) -> Any:
        """Return the last fully written value."""
        return self._newest()[1]

    def set(self, value: Any) -> None:
        """Replace the value, skipping the write if it is unchanged."""
        version, current_value = self._newest()
        if json.dumps(value) != json.dumps(current_value):
            write_json(
                self.spark,
                f"{self.path}/{(version + 1) % 2}.json",
                [version + 1, value],
            )

    def _newest(self) -> list:
        records = [
            self._unless_torn(f"{self.path}/{name}")
            for name in find(self.spark, f"{self.path}/[01].json")
        ]
        return max(filter(None, records), default=[0, self.default])

    def _unless_torn(self, path: str) -> list | None:
        try:
            return read_json(self.spark, path)
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in (
                "ChecksumException",
                "EOFException",
            ):
                return None
            raise


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
