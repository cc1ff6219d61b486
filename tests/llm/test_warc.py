"""Tests for WARC I/O. Pages and URLs are synthetic, and one archive is deliberately truncated."""

import io
import re
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from starlens.llm import warc
from starlens.llm.expected import ARCHIVED_PAGES_SQL
from starlens.llm.queries import archived_pages
from starlens.llm.tables import read_table
from tests.llm.support import (
    assert_matches_sql,
    sort_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_records, rows

PAGES = "page_id bigint, url string, html string"


def read_zstd_dictionary(archive: bytes) -> zstandard.ZstdCompressionDict:
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    return zstandard.ZstdCompressionDict(zstandard.decompress(archive[8 : 8 + size]))


def test_sample_pages_match_reference_sql(spark, sample_data):
    assert_matches_sql(
        archived_pages(spark, sample_data), ARCHIVED_PAGES_SQL, sample_data, "pages"
    )


def test_large_duplicate_payloads_become_revisit_records(
    spark, frame, data_folder, either_size
):
    payloads = ["é" * 500, "x" * 999, None, "", generate_text(1, 400)] * 3 + [
        "é" * 500
    ] * 30
    pages = [
        (7 * n % 47, f"http://example.com/{n}", html) for n, html in enumerate(payloads)
    ]
    data_dir = data_folder(pages=frame(PAGES, pages).repartition(3))
    result = archived_pages(spark, data_dir)
    assert_matches_sql(result, ARCHIVED_PAGES_SQL, data_dir, "pages")
    assert result.filter("record_type = 'revisit'").count() == 34


def test_writes_one_zstd_dictionary_per_file_and_one_frame_per_record(
    spark, medium_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 150_000)
    monkeypatch.setattr(warc, "FILE_CHUNKS", 2)
    warc.write_archives(read_table(spark, medium_data, "pages"), str(tmp_path / "out"))
    files = {
        file.name: file.read_bytes() for file in (tmp_path / "out").glob("*.warc.zst")
    }
    html = {
        page["page_id"]: page["html"].encode()
        for page in read_records(medium_data, "pages")
    }
    records = warc.read_archives(spark, str(tmp_path / "out")).collect()
    bytes_without_dict = 0
    assert len(files) > 2 and {row.page_id: row.payload for row in records} == html

    for row in records:
        archive = files[Path(row.archive).name]
        frame = archive[row.offset : row.offset + row.stored_bytes]
        record = zstandard.ZstdDecompressor(read_zstd_dictionary(archive)).decompress(
            frame
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )
        bytes_without_dict += len(zstandard.compress(record))
    assert sum(row.stored_bytes for row in records) < 0.8 * bytes_without_dict

    streams = (
        zstandard.ZstdDecompressor(read_zstd_dictionary(archive))
        .stream_reader(io.BytesIO(archive), read_across_frames=True)
        .read()
        for archive in files.values()
    )
    assert sum(len(re.findall(rb"WARC/1\.1\r\n", stream)) for stream in streams) == len(
        html
    )


def test_edge_case_pages_round_trip(spark, frame, tmp_path):
    large_payload = generate_text(1, 300)
    nested_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀"
    pages = [
        (None, None, large_payload),
        (1, "http://example.com/a b\r\nWARC-Type: x", nested_warc),
        (2, "http://example.com/ü", large_payload),
        (2, "http://example.com/ü", large_payload),
        (-(2**63), None, None),
        (3, "http://example.com/long", generate_text(2, 200_000) + " " * 300_000),
    ]
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(
        with_conflicting_columns(frame(PAGES, pages)).repartition(4), archive_dir
    )
    records = warc.resolve_revisits(warc.read_archives(spark, archive_dir), "payload")
    actual = rows(records.selectExpr("page_id", "url", "string(payload)", "refers_to"))
    pages[1] = (1, "http://example.com/a%20b%0D%0AWARC-Type:%20x", nested_warc)
    assert actual == sort_records(
        (n, url, html or "", None if n else 2) for n, url, html in pages
    )


def test_truncated_archive_raises_error(spark, frame, tmp_path):
    warc.write_archives(
        frame(PAGES, [(1, None, generate_text(1, 500))]), str(tmp_path / "whole")
    )
    (archive,) = (tmp_path / "whole").glob("*.warc.zst")
    (tmp_path / "cut").write_bytes(archive.read_bytes()[:-30])
    with pytest.raises(PythonException):
        warc.read_archives(spark, str(tmp_path / "cut")).collect()


def test_empty_input(spark, frame, data_folder):
    assert rows(archived_pages(spark, data_folder(pages=frame(PAGES, [])))) == []
