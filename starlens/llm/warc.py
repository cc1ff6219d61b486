"""Read and write web archives (WARC 1.1) compressed with a Zstandard dictionary.

Each file starts with a skippable frame containing a dictionary trained on the records being
archived. Each record is a separate frame, which allows random access by offset while the
dictionary still exploits redundancy across records.

Output goes through Spark's file writer, so archives can be written to any storage that Spark
supports, and failed or retried tasks leave no partial files.
"""

from __future__ import annotations

import re
import struct
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starlens.llm.workers import use_small_batches
from starlens.operators.joins import lookup_join
from starlens.sources.folders import glob_paths, rename, scratch_space

MIN_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 110 * 2**10
COMPRESSION_LEVEL = 3
# Target uncompressed size of a chunk of records, and the maximum number of chunks per file.
CHUNK_BYTES = 4 * 2**20
FILE_CHUNKS = 32

# A skippable frame header is a magic number and a length. One magic number marks the dictionary.
SKIPPABLE_HEADER = "<II"
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
# Spark's writer appends a separator to each chunk. Use an empty frame, which all readers skip.
CHUNK_SEPARATOR = struct.pack(SKIPPABLE_HEADER, SKIPPABLE_MAGICS[0], 0).decode("ascii")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
BLANK_LINE = b"\r\n\r\n"
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to the new directory ``path``.

    The payload is the untruncated UTF-8 HTML; null becomes empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a response and
    the rest as revisits of it. Rows tied for that id are all responses, and null ids sort lowest.
    Identical rows share a record id. Whitespace and control characters in URLs are
    percent-encoded. Other columns are ignored, and empty input produces an archive with no records.
    """
    use_small_batches(pages.sparkSession)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    digest_groups = pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = digest_groups.agg(
        F.expr("max(struct(page_id, url)) AS original"), F.expr("count(*) AS n")
    )
    with scratch_space(pages.sparkSession) as store:
        pages = lookup_join(
            pages, store(originals.where("n > 1").drop("n")), ["digest"]
        )
        compress = partial(
            _compress, date=date, chunk_bytes=CHUNK_BYTES, file_chunks=FILE_CHUNKS
        )
        chunks = pages.mapInArrow(compress, "chunk binary").select(
            F.col("chunk").cast("string")
        )
        writer = chunks.write.option("maxRecordsPerFile", FILE_CHUNKS)
        writer.text(path, compression="none", lineSep=CHUNK_SEPARATOR)
    for file in glob_paths(pages.sparkSession, f"{path}/part-*.txt"):
        rename(pages.sparkSession, file, f"{file.removesuffix('.txt')}.warc.zst")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives in a directory as one row per record, following ``RECORD_SCHEMA``.

    A revisit has an empty payload and references its response in ``refers_to_record``. ``archive``,
    ``offset`` and ``stored_bytes`` locate the record's frame. A corrupt file raises an error.
    Each task loads one whole file at a time; the writer limits files to 128 MiB of records.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_decompress, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add that page's id as ``refers_to``."""
    revisits = records.where("record_type = 'revisit'")
    responses = records.where("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("refers_to"),
        *(F.min(name).alias(name) for name in columns),
    )
    resolved = lookup_join(revisits.drop(*columns), originals, ["refers_to_record"])
    return responses.unionByName(resolved, allowMissingColumns=True)


def _record_id(page: dict, digest: bytes) -> str:
    name = repr((page["page_id"], page["url"], digest.hex()))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or NO_URL
    )


def _format_record(page: dict, date: str) -> bytes:
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    block = f"{http_prefix}{len(page['payload'])}".encode() + BLANK_LINE
    block += b"" if is_revisit else page["payload"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{b32encode(page['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, page["digest"])
        fields["WARC-Refers-To-Target-URI"] = _target(original)
        fields["WARC-Refers-To-Date"] = date
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    length = int(fields["content-length"])
    if not header.startswith(b"WARC/") or body[length:] != BLANK_LINE:
        raise ValueError("a frame does not hold exactly one WARC record")
    url = fields.get("warc-target-uri")
    digest = fields.get("warc-payload-digest", "")
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": None if url == NO_URL else url,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "stated_digest": (
            b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None
        ),
        "payload": body[:length].partition(BLANK_LINE)[2],
    }


def _chunk_by_size(
    sized_items: Iterable[tuple[int, object]], target_size: int
) -> Iterator[list]:
    """Group (size, item) pairs into lists of items, yielding each once it reaches ``target_size``."""
    chunk, total = [], 0
    for size, item in sized_items:
        chunk.append(item)
        total += size
        if total >= target_size:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary, repeating records if needed to reach the 12 required samples."""
    samples = [record[:DICTIONARY_BYTES] for record in records]
    size = max(1024, min(DICTIONARY_BYTES, sum(map(len, samples)) // 16))
    samples *= -(-12 // len(samples))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, f=18, level=COMPRESSION_LEVEL
    )


def _compress(
    batches: Iterable[pa.RecordBatch], date: str, chunk_bytes: int, file_chunks: int
) -> Iterator[pa.RecordBatch]:
    """Compress a partition with a dictionary trained on its first chunk and prepended to each file."""
    records = (
        _format_record(page, date) for batch in batches for page in batch.to_pylist()
    )
    for chunk_index, chunk in enumerate(
        _chunk_by_size(((len(r), r) for r in records), chunk_bytes)
    ):
        if chunk_index == 0:
            dictionary = _train_dictionary(chunk)
            compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
                dictionary.as_bytes()
            )
            dict_frame = (
                struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed_dict))
                + compressed_dict
            )
            compressor = zstandard.ZstdCompressor(
                COMPRESSION_LEVEL, dictionary, write_checksum=True
            )
        frames = b"".join(map(compressor.compress, chunk))
        yield pa.record_batch(
            {"chunk": [frames if chunk_index % file_chunks else dict_frame + frames]}
        )


def _frame_end(data: memoryview, start: int) -> int:
    """Return the end offset of a compressed frame by scanning its three-byte block headers."""
    offset = start + zstandard.frame_header_size(data[start:])
    is_last_block = False
    while not is_last_block:
        if offset + 3 > len(data):
            raise ValueError("the archive ends in the middle of a record")
        header = int.from_bytes(data[offset : offset + 3], "little")
        is_last_block = header & 1
        is_rle_block = (header >> 1) & 3 == 1
        offset += 3 + (1 if is_rle_block else header >> 3)
    return offset + 4 * zstandard.get_frame_parameters(data[start:]).has_checksum


def _iter_records(archive: str, data: memoryview) -> Iterator[dict]:
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(data):
        magic, size = struct.unpack_from(SKIPPABLE_HEADER, data, start)
        if magic in SKIPPABLE_MAGICS:
            end = start + struct.calcsize(SKIPPABLE_HEADER) + size
            if magic == DICTIONARY_MAGIC:
                content = bytes(data[end - size : end])
                if content.startswith(zstandard.FRAME_HEADER):
                    content = zstandard.decompress(content)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
        else:
            end = _frame_end(data, start)
            location = {
                "archive": archive,
                "offset": start,
                "stored_bytes": end - start,
            }
            yield _parse_record(decompressor.decompress(data[start:end])) | location
        start = end


def _decompress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            records = _iter_records(path.as_py(), memoryview(content.as_buffer()))
            sized_records = (
                (len(r["payload"]) + r["stored_bytes"], r) for r in records
            )
            for chunk in _chunk_by_size(sized_records, CHUNK_BYTES):
                yield pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)
