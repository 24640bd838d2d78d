"""Tests for WARC archives: round trips, binary layout and corruption handling. Pages and corruption are synthetic."""

import base64
import hashlib
import random
import struct

import pytest
import zstandard

from quickhook.llm import queries
from quickhook.llm.definitions import ARCHIVED_PAGES_SQL
from quickhook.llm.warc import read_archives, write_archives
from quickhook.llm.warc_stretches import iter_splits
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset
from tests.support import assert_same_rows, column, create_dataframe

WARC_HEADER = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"


def to_pages(docs):
    return docs.selectExpr(
        "*",
        "doc_id AS page_id",
        "text AS html",
        "IF(doc_id > 0, 'http://a.test/é\r\nb', NULL) url",
    )


def make_compressed_record(block=b"hello", head=WARC_HEADER, length=None):
    content_length = len(block) if length is None else length
    return zstandard.compress(
        head
        + f"Content-Length: {content_length}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_raw_zstd_frame(content):
    """Build a Zstandard frame that stores `content` in a single uncompressed block."""
    return (
        zstandard.FRAME_HEADER
        + b"\x00\x58"
        + (len(content) << 3 | 1).to_bytes(3, "little")
        + content
    )


def read(spark, tmp_path, archive, **options):
    (tmp_path / "one.warc.zst").write_bytes(archive)
    return read_archives(spark, str(tmp_path), **options).orderBy("offset").collect()


def test_edge_case_pages_round_trip(spark, odd, tmp_path, any_plan):
    write_archives(to_pages(odd), f"{tmp_path}/archives", archive_bytes=20_000)
    expected = []
    for page_id, html in EDGE_CASE_ROWS:
        payload = (html or "").encode()
        canonical_id = min(
            (
                doc_id
                for doc_id, text in EDGE_CASE_ROWS
                if text == html and doc_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and canonical_id != page_id
        content = (
            ("revisit", None, canonical_id)
            if is_revisit
            else ("response", payload, None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *content)
        )
    records_df = read_archives(spark, f"{tmp_path}/archives")
    page_id, refers_to = (
        f"bigint(headers['{name}'])" for name in ("page-id", "refers-to-page-id")
    )
    actual_df = records_df.selectExpr(
        page_id, "payload_bytes", "payload_digest", "record_type", "payload", refers_to
    )
    assert to_multiset(actual_df) == to_multiset(expected)
    assert set(column(records_df, "url")) == {
        "about:blank",
        "http://a.test/%C3%A9%0D%0Ab",
    }
    header_maps = column(records_df, "headers")
    assert {headers.get("warc-refers-to") for headers in header_maps} - {
        headers["warc-record-id"] for headers in header_maps
    } == {None}


def test_archive_starts_with_dictionary_and_is_readable_by_standard_decoder(
    spark, tmp_path
):
    pages = [(page_id, None, "x" * (99 + page_id % 2)) for page_id in range(40)]
    write_archives(
        create_dataframe(
            spark, pages, page_id="bigint", url="string", html="string"
        ).coalesce(1),
        f"{tmp_path}/out",
    )
    (archive,) = [path.read_bytes() for path in tmp_path.glob("out/*.warc.zst")]
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    assert (
        magic == 0x184D2A5D
        and zstandard.get_frame_parameters(archive[8 + size :]).dict_id
        == dictionary.dict_id()
    )
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(archive, read_across_frames=True)
        .read()
    )
    assert (
        decompressed.count(b"WARC-Type: response"),
        decompressed.count(b"WARC-Type: revisit"),
    ) == (21, 19)


@pytest.mark.parametrize("n_pages", [0, 2])
def test_round_trip_with_too_few_pages_to_train_dictionary(
    spark, odd, tmp_path, n_pages
):
    write_archives(
        to_pages(odd.filter(f"doc_id BETWEEN 10 AND {9 + n_pages}")),
        f"{tmp_path}/archives",
    )
    assert read_archives(spark, f"{tmp_path}/archives").count() == n_pages


def test_reads_format_variations_from_other_writers(spark, tmp_path):
    digest_header = (
        b"warc-block-digest:\r\n sha1:"
        + base64.b32encode(hashlib.sha1(b"hello").digest())
        + b"\r\n"
    )
    extension_frame = struct.pack("<II", 0x184D2A51, 3) + b"abc"
    rows = read(
        spark,
        tmp_path,
        make_compressed_record(head=WARC_HEADER + digest_header)
        + extension_frame
        + make_compressed_record(bytes(500_000))
        + make_compressed_record(b""),
    )
    assert [row.payload for row in rows] == [b"hello", bytes(500_000), b""]


def test_non_strict_read_reports_corrupt_records_and_continues(spark, tmp_path):
    corrupt_records = {
        "Content-Length": make_compressed_record(length=4),
        "missing header warc-date": make_compressed_record(
            head=WARC_HEADER.replace(b"WARC-Date", b"Date")
        ),
        "version": make_compressed_record(
            head=WARC_HEADER.replace(b"WARC/1.0", b"WARC/9")
        ),
        "digest": make_compressed_record(
            head=WARC_HEADER + b"WARC-Block-Digest: sha256:00\r\n"
        ),
        "ends within a frame": make_compressed_record() + make_compressed_record()[:-5],
    }
    errors = [
        row.problem
        for row in read(
            spark, tmp_path, b"".join(corrupt_records.values()), strict=False
        )
    ]
    assert errors.pop(-2) is None
    assert all(
        expected in error
        for expected, error in zip(corrupt_records, errors, strict=True)
    )


def test_strict_read_raises_on_corrupt_data(spark, tmp_path):
    with pytest.raises(
        Exception,
        match=f"offset {len(make_compressed_record())}: not a zstandard frame",
    ):
        read(spark, tmp_path, make_compressed_record() + b"rubbish")


def test_splitting_large_archives_across_tasks_preserves_results(spark, tmp_path):
    rng = random.Random(8)
    archive_dir = f"{tmp_path}/100% of é"
    pages = [
        (page_id, None, rng.randbytes(20_000 if page_id == 7 else 300).hex())
        for page_id in range(60)
    ]
    write_archives(
        create_dataframe(
            spark, pages, page_id="bigint", url="string", html="string"
        ).coalesce(1),
        archive_dir,
    )
    (tmp_path / archive_dir / "small.warc.zst").write_bytes(make_compressed_record())
    unsplit_rows = read_archives(spark, archive_dir).orderBy("path", "offset").collect()
    split_df = read_archives(spark, archive_dir, task_bytes=8000).selectExpr(
        "struct(*) AS row", "spark_partition_id() task"
    )
    rows, partition_ids = zip(*sorted(split_df.collect()))
    assert len(unsplit_rows) == 61 and list(rows) == unsplit_rows
    assert len(set(partition_ids)) > 3


@pytest.mark.parametrize(
    "ending",
    [
        b"",
        b"rubbish" * 99 + make_compressed_record(),
        make_compressed_record()[:-5],
        make_compressed_record()[:5],
        b"(",
    ],
    ids=len,
)
def test_split_read_preserves_corrupt_records_and_frame_like_payloads(
    spark, tmp_path, ending
):
    outer_frame = make_raw_zstd_frame(
        zstandard.decompress(
            make_compressed_record(bytes(3000) + make_compressed_record())
        )
    )
    archive = (
        make_compressed_record()
        + outer_frame
        + make_compressed_record(length=4)
        + make_compressed_record()
        + ending
    )
    assert make_compressed_record() in outer_frame
    unsplit_rows = read(spark, tmp_path, archive, strict=False)
    assert len(unsplit_rows) == 4 + bool(ending)
    assert read(spark, tmp_path, archive, strict=False, task_bytes=1000) == unsplit_rows


def test_splits_of_any_size_cover_archive_and_end_on_frame_boundaries(tmp_path):
    frames = [make_compressed_record(bytes(range(size))) for size in range(0, 100, 9)]
    (tmp_path / "one").write_bytes(b"".join(frames))
    frame_ends = {len(b"".join(frames[: n + 1])) for n in range(len(frames))}
    for size in range(1, 600):
        splits = list(iter_splits(f"file:{tmp_path}/one", size))
        assert [split.start for split in splits] + [max(frame_ends)] == [0] + [
            split.start + split.size for split in splits
        ]
        assert all(
            split.start + split.size in frame_ends
            and split.size <= max(size, *map(len, frames))
            for split in splits
        )


def test_report_matches_sql(spark, corpus_folder, corpus_sql):
    assert_same_rows(
        queries.archived_pages(spark, corpus_folder), corpus_sql(ARCHIVED_PAGES_SQL)
    )
