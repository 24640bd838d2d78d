"""Divide archives that are too large for one task into frame-aligned splits.

Spark can only read binary files whole, so these archives are opened through PyArrow file systems. One task scans an
archive's frames without decompressing them, so split boundaries are exact even when a payload looks like a frame.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from quickhook.llm import warc_format
from quickhook.llm.warc_format import CorruptDataError, TruncatedDataError

# Maps Hadoop URI schemes to their PyArrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

MAX_FRAME_HEADER_BYTES = 18


class ArchiveSplit(NamedTuple):
    """A byte range of consecutive frames in an archive, plus the range of their dictionary frame, if any."""

    path: str
    start: int
    size: int
    dictionary_start: int
    dictionary_size: int

    def as_archive(self) -> tuple[memoryview, int]:
        """Return the frames prefixed with their dictionary, and the base offset from buffer to file positions."""
        with _open(self.path) as file:
            content = file.read_at(
                self.dictionary_size, self.dictionary_start
            ) + file.read_at(self.size, self.start)
        return memoryview(content), self.start - self.dictionary_size


def split_archives(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split each `path` into `ArchiveSplit` rows of at most `split_bytes`. A larger frame gets its own split."""

    def compute_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            yield from (
                pa.RecordBatch.from_pylist([split._asdict()])
                for split in iter_splits(path, split_bytes)
            )

    schema = "path string, start long, size long, dictionary_start long, dictionary_size long"
    return files.select("path").mapInArrow(compute_splits, schema)


def iter_splits(path: str, split_bytes: int) -> Iterator[ArchiveSplit]:
    """Yield an archive's splits. If corruption stops the scan, the last split starts there so its reader reports it."""
    target_size = max(split_bytes, MAX_FRAME_HEADER_BYTES)
    start = 0
    read_size = target_size
    dictionary_range = (0, 0)
    with _open(path) as file:
        while start < file.size():
            buffer = memoryview(
                file.read_at(min(read_size, file.size() - start), start)
            )
            size, next_dictionary_range, error_type = 0, dictionary_range, None
            try:
                for magic, frame in warc_format.iter_frames(buffer):
                    if size and size + len(frame) > target_size:
                        break
                    if magic == warc_format.DICTIONARY_MAGIC:
                        warc_format.create_decoder(frame)
                        next_dictionary_range = (start + size, len(frame))
                    size += len(frame)
            except (CorruptDataError, zstandard.ZstdError) as error:
                error_type = type(error)
            if size:
                yield ArchiveSplit(path, start, size, *dictionary_range)
                start, read_size, dictionary_range = (
                    start + size,
                    target_size,
                    next_dictionary_range,
                )
            elif error_type is TruncatedDataError and start + read_size < file.size():
                read_size *= 2
            else:
                yield ArchiveSplit(path, start, len(buffer), *dictionary_range)
                return


def _open(path: str) -> pa.NativeFile:
    scheme, _, rest = path.partition(":")
    fs, fs_path = FileSystem.from_uri(
        f"{SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )
    return fs.open_input_file(fs_path)
