"""Read and write web pages as zstandard-compressed WARC archives on any file system Spark supports."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from quickhook.functions.expressions import aggregate, derive
from quickhook.llm import warc_format
from quickhook.llm.selection import bounded_sample
from quickhook.llm.texts import BATCH_BYTES, limit_arrow_batch_size
from quickhook.llm.warc_format import CorruptDataError
from quickhook.llm.warc_stretches import ArchiveSplit, split_archives
from quickhook.operators.lookup import Lookup
from quickhook.session import MAX_CONCURRENT_ACTIONS, run_concurrently

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
TYPICAL_HEADER_BYTES = 1024

# The dictionary is trained on prefixes of sampled records. Training is skipped if the sample is too small.
DICTIONARY_BYTES = 1 << 16
SAMPLE_PAGES = 1000
SAMPLE_PAGE_BYTES = 4096
MIN_SAMPLE_PAGES = 16

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to archives of about `archive_bytes` in a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: rows with the smallest id for that payload become
    response records, and the rest become revisit records that refer to it and contain only their HTTP headers. A null
    html becomes an empty payload, a null url becomes `about:blank`, and null ids sort last. Ids are stored in the
    Page-ID and Refers-To-Page-ID headers. Other columns are ignored, and empty input produces no archives.
    """
    payloads = pages.selectExpr(
        "page_id", "string(url) AS url", "binary(coalesce(string(html), '')) AS payload"
    )
    hashed = derive(payloads, size="length(payload)", digest="sha2(payload, 256)")
    groups = aggregate(
        hashed.where(f"size >= {min_revisit_bytes}"),
        ["digest"],
        first_id="min(page_id)",
        n="count(*)",
    )
    joined = Lookup.of(groups.where("n > 1").drop("n")).attach(
        hashed, ["digest"], spread="page_id"
    )
    records = derive(joined, first_id="nullif(first_id, page_id)")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    dictionary = _train_dictionary(hashed, date)

    def to_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatted = (
            _format_page(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive in _build_archives(formatted, dictionary, archive_bytes):
            yield pa.record_batch({"content": pa.array([archive], pa.binary())})

    limit_arrow_batch_size(pages.sparkSession)
    _write_files(records.mapInArrow(to_archives, "content binary"), output_dir)


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, task_bytes: int = 64 << 20
) -> DataFrame:
    """Read the `.warc.zst` files at `path` into a DataFrame with `RECORD_SCHEMA`, one row per record.

    `offset` is the byte offset of the record's frame. The payload is the body for HTTP records and the whole block
    otherwise. `payload_digest` is its SHA-256. Revisit records have no payload, only a declared length and digest.

    Headers, lengths, checksums and digests are validated. Corrupt data fails the job if `strict` is set. Otherwise it
    produces a row with only `path`, `offset` and `problem`, and reading resumes at the next frame if it can be located.

    Archives larger than `task_bytes` are split across tasks, which does not affect the result. They must be on a file
    system that PyArrow can also open.
    """

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        return _decode_archives(
            (
                (name.as_py(), memoryview(data.as_buffer()).cast("B"), 0)
                for name, data in rows
            ),
            strict,
        )

    def decode_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (ArchiveSplit(**row) for batch in batches for row in batch.to_pylist())
        return _decode_archives(
            ((split.path, *split.as_archive()) for split in splits), strict
        )

    limit_arrow_batch_size(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    small_files, large_files = (
        files.where(f"length {comparison} {task_bytes}L") for comparison in ("<=", ">")
    )
    records = small_files.select("path", "content").mapInArrow(
        decode_files, from_arrow_schema(RECORD_SCHEMA)
    )
    (n_tasks,) = large_files.selectExpr(f"sum(length DIV {task_bytes}L + 1)").first()
    if not n_tasks:
        return records
    return records.union(
        split_archives(large_files, task_bytes)
        .repartition(n_tasks)
        .mapInArrow(decode_splits, records.schema)
    )


def _format_page(
    date: str,
    page_id: object,
    url: str | None,
    payload: bytes,
    size: int,
    digest: str,
    first_id: object = None,
) -> bytes:
    def make_record_id(source_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {source_id} {digest}').urn}>"

    headers = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": None if page_id is None else quote(str(page_id)),
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if first_id is None:
        return warc_format.format_record(headers, http_head + payload)
    headers["WARC-Profile"] = REVISIT_PROFILE
    headers |= {
        "WARC-Refers-To": make_record_id(first_id),
        "Refers-To-Page-ID": quote(str(first_id)),
    }
    return warc_format.format_record(headers, http_head)


def _train_dictionary(df: DataFrame, date: str) -> bytes:
    truncated = derive(df, payload=f"substring(payload, 1, {SAMPLE_PAGE_BYTES})")
    pages = bounded_sample(truncated, SAMPLE_PAGES, "page_id").toArrow().to_pylist()
    if len(pages) < MIN_SAMPLE_PAGES:
        return b""
    samples = [_format_page(date, **page) for page in pages]
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()


def _build_archives(
    records: Iterable[bytes], dictionary: bytes, archive_bytes: int
) -> Iterator[bytearray]:
    zstd_dict, dictionary_frame = None, b""
    if dictionary:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        dictionary_frame = warc_format.skippable_frame(
            warc_format.DICTIONARY_MAGIC, zstandard.compress(dictionary)
        )
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
    archive = bytearray(dictionary_frame)
    for record in records:
        archive += compressor.compress(record)
        if len(archive) >= archive_bytes:
            yield archive
            archive = bytearray(dictionary_frame)
    if len(archive) > len(dictionary_frame):
        yield archive


def _write_files(archives: DataFrame, output_dir: str) -> None:
    """Write one file per row using Spark's commit protocol, so task retries don't leave duplicates.

    Spark's text writer leaves bytes unchanged but appends a newline. The newline becomes the content of a trailing
    extension frame, which keeps the archive valid.
    """
    trailer_header = warc_format.skippable_frame(warc_format.SKIPPABLE_MAGIC, b"\n")[
        :-1
    ]
    contents = archives.selectExpr(
        f"string(concat(content, X'{trailer_header.hex()}')) AS content"
    )
    contents.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\n"
    )
    spark = archives.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    file_names = [
        status.getPath().getName()
        for status in fs.globStatus(hadoop_path(output_dir, "part-*.txt"))
    ]

    def rename_files(shard: int) -> None:
        for name in file_names[shard::MAX_CONCURRENT_ACTIONS]:
            if not fs.rename(
                hadoop_path(output_dir, name),
                hadoop_path(output_dir, name.removesuffix(".txt") + SUFFIX),
            ):
                raise OSError(f"can't give {output_dir}/{name} its name")

    run_concurrently(
        spark,
        *[partial(rename_files, shard) for shard in range(MAX_CONCURRENT_ACTIONS)],
    )


def _decode_archives(
    archives: Iterable[tuple[str, memoryview, int]], strict: bool
) -> Iterator[pa.RecordBatch]:
    """Decode archives, given as (path, content, base offset) tuples, into record batches."""
    rows, n_bytes = [], 0
    for path, content, offset in archives:
        for row in _records(content, offset):
            if strict and "problem" in row:
                raise ValueError(f"{path}, offset {row['offset']}: {row['problem']}")
            rows.append({"path": path, **row})
            n_bytes += len(row.get("payload", b"")) + TYPICAL_HEADER_BYTES
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _records(archive: memoryview, offset: int) -> Iterator[dict]:
    decoder = zstandard.ZstdDecompressor()
    try:
        for magic, frame in warc_format.iter_frames(archive):
            if magic == warc_format.FRAME_MAGIC:
                yield {"offset": offset, **_decode_record(decoder, frame)}
            elif magic == warc_format.DICTIONARY_MAGIC:
                decoder = warc_format.create_decoder(frame)
            offset += len(frame)
    except (CorruptDataError, zstandard.ZstdError) as error:
        yield {"offset": offset, "problem": str(error)}


def _decode_record(decoder: zstandard.ZstdDecompressor, frame: memoryview) -> dict:
    try:
        headers, block = warc_format.parse_record(warc_format.expand(decoder, frame))
        is_http = headers.get("content-type", "").startswith("application/http")
        _, http_headers, payload = (
            warc_format.parse_message(block) if is_http else ("", {}, block)
        )
        row = {
            "record_type": headers["warc-type"],
            "url": headers.get("warc-target-uri"),
            "headers": headers,
        }
        declared_digest = headers.get("warc-payload-digest", "")
        if row["record_type"] == "revisit":
            digest = (
                declared_digest[-64:].lower()
                if declared_digest[:-64].lower() == "sha256:"
                else None
            )
            return row | {
                "payload_bytes": warc_format.declared_length(http_headers),
                "payload_digest": digest,
            }
        if "transfer-encoding" not in http_headers:
            warc_format.check_digest(declared_digest, payload, "payload")
        digest = hashlib.sha256(payload).hexdigest()
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    except (CorruptDataError, zstandard.ZstdError) as error:
        return {"problem": str(error)}
