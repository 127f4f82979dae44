"""Read and write WARC 1.1 archives, deduplicating repeated payloads with revisit records.

Each record is written as a separate gzip member, so it can be read by offset. All I/O goes through Spark's own reader
and writer, so archives can live in any storage Spark supports and task retries leave no partial output.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    make_dt_interval,
    sha2,
    translate,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lossline.llm.corpus import deduplicate_by_id
from lossline.llm.words import block_slices
from lossline.operators.joins import salted_join
from lossline.runtime import files
from lossline.runtime.bounded import broadcast_if_small
from lossline.runtime.parallel import run_concurrently, ensure_parallelism
from lossline.runtime.scratch import stage

BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"
RECORDS_PER_ARCHIVE = 5000
COMPRESSION_LEVEL = 3
READ_BYTES, PIECE_BYTES = 1 << 14, 8 << 20
GZIP_MAGIC, RECORD_START = b"\x1f\x8b", b"WARC/"
# Spark's writer names the part files; they are renamed to *.warc.gz after the write.
PART_FILE_GLOB = "part-*.txt"
MAX_CONCURRENT_RENAMES = 32
CAPTURE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "timestamp": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when a file is not a WARC archive, is truncated, or has a record that does not match its headers."""


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_headers(start_line: str, headers: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + BLANK_LINE
    )


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _build_record(
    page_id: int, url: str | None, date: str, payload: bytes, refers_to: int | None
) -> bytes:
    block = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or UNKNOWN_URL
        ),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        original_id = f"<urn:page:{refers_to}>"
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Refers-To": original_id,
            "WARC-Profile": REVISIT_PROFILE,
        }
    return (
        _serialize_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + BLANK_LINE
    )


def _compress_without_trailing_zero(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the high byte of its uncompressed size. If that is nonzero, an empty member is appended.
    """
    member = zlib.compress(record, COMPRESSION_LEVEL, wbits=31)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _build_gzip_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in block_slices(batch["payload"]):
            members = [
                _compress_without_trailing_zero(_build_record(**page))
                for page in batch[block].to_pylist()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page's ``page_id`` to ``refers_to``, the smallest page ID with the same payload."""
    candidates = pages.where(length("payload") >= min_bytes)
    digests = stage(
        candidates.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), count("*").alias("n"))
        .where("n > 1")
    )
    return (
        salted_join(digests, originals, ["digest"])
        .where("page_id != refers_to")
        .select("page_id", "refers_to")
    )


def _rename_part_files(spark: SparkSession, path: str) -> None:
    """Rename part files to ``*.warc.gz`` concurrently, because object stores implement rename as a copy."""
    fs, _ = files.get_fs_and_path(spark, path)
    names = files.children(spark, path, PART_FILE_GLOB)

    def rename_shard(shard: int) -> None:
        for name in names[shard::MAX_CONCURRENT_RENAMES]:
            src, dst = (
                files.get_fs_and_path(spark, f"{path}/{n}")[1]
                for n in (name, f"{name[:-4]}.warc.gz")
            )
            if not fs.rename(src, dst):
                raise OSError(f"Could not give {path}/{name} its final name.")

    tasks = [
        partial(rename_shard, shard)
        for shard in range(min(len(names), MAX_CONCURRENT_RENAMES))
    ]
    run_concurrently(spark, *tasks, at_once=MAX_CONCURRENT_RENAMES)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``*.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as
    a response and the rest as revisits of it. A null ``html`` becomes an empty payload, a missing URL ``about:blank``,
    and a missing timestamp the Unix epoch. Rows with a null ``page_id`` are dropped, and for duplicate IDs the row
    with the greatest ``html`` is kept. Pages are never truncated. Other columns are ignored, and empty input produces
    a directory with no records.
    """
    timestamp = (
        col(time_column).cast("timestamp")
        if time_column
        else lit(None).cast("timestamp")
    )
    utc = lit(UNKNOWN_DATE).cast("timestamp_ntz") + make_dt_interval(
        secs=unix_seconds(timestamp)
    )
    date = coalesce(
        concat(translate(utc.cast("string"), " ", "T"), lit("Z")), lit(UNKNOWN_DATE)
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    columns = {
        "page_id": expr("bigint(page_id)"),
        "url": expr("string(url)"),
        "date": date,
        "payload": payload,
    }
    typed_df = pages.select(*[column.alias(name) for name, column in columns.items()])
    typed_df = ensure_parallelism(deduplicate_by_id(typed_df, "page_id", "payload"))

    records = typed_df.join(
        broadcast_if_small(_find_revisits(typed_df, min_revisit_bytes)),
        "page_id",
        "left",
    )
    members = records.mapInArrow(_build_gzip_members, "member binary").selectExpr(
        "string(member)"
    )
    members.write.option("maxRecordsPerFile", records_per_archive).text(
        path, compression="none", lineSep="\0"
    )
    _rename_part_files(pages.sparkSession, path)


def _decompress_members(
    archive: str, content: memoryview
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, read position and decompressed bytes of each gzip member, in chunks for large members."""
    position = 0
    while (offset := position) < len(content):
        decompressor = zlib.decompressobj(wbits=31)
        buffer = bytearray()
        while not decompressor.eof:
            chunk = content[position : position + READ_BYTES]
            if not chunk:
                raise CorruptArchiveError(
                    f"{archive} ends inside the record at offset {offset}."
                )
            try:
                buffer += decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"The record at offset {offset} of {archive} does not inflate."
                ) from error
            position += len(chunk) - len(decompressor.unused_data)
            if decompressor.eof or len(buffer) >= PIECE_BYTES:
                yield offset, position, bytes(buffer)
                buffer.clear()


def _pop_record(
    location: str, buffer: bytearray
) -> tuple[dict[str, str], bytes] | None:
    """Pop the first record from the buffer and return its headers and block, or None if it is incomplete."""
    if not RECORD_START.startswith(buffer[: len(RECORD_START)]):
        raise CorruptArchiveError(f"There is no WARC record at {location}.")
    if (header_end := buffer.find(BLANK_LINE)) < 0:
        return None
    headers = _parse_message(bytes(buffer[:header_end]))[0]
    start = header_end + len(BLANK_LINE)
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError(
            f"The record at {location} does not state its length."
        )
    end = start + int(headers["content-length"])
    if len(buffer) < end + len(BLANK_LINE):
        return None
    if not buffer.startswith(BLANK_LINE, end):
        raise CorruptArchiveError(
            f"The record at {location} does not match its headers."
        )
    block = bytes(buffer[start:end])
    del buffer[: end + len(BLANK_LINE)]
    return headers, block


def _iter_records(
    archive: str, content: memoryview
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Split an archive by ``Content-Length``, yielding each record's offset, stored size, headers and block.

    In a gzipped archive, the byte range starts at the member where the record begins and may include other records.
    """
    is_plain = bytes(content[: len(GZIP_MAGIC)]) != GZIP_MAGIC
    buffer = bytearray()
    ranges = pairwise([*range(0, len(content), PIECE_BYTES), len(content)])
    for start, end, chunk in (
        ((a, b, content[a:b]) for a, b in ranges)
        if is_plain
        else _decompress_members(archive, content)
    ):
        if not buffer:
            offset = start
        buffer += chunk
        while record := _pop_record(f"offset {offset} of {archive}", buffer):
            record_end = end - len(buffer) if is_plain else end
            yield offset, record_end - offset, *record
            offset = record_end if is_plain else start
    if buffer:
        raise CorruptArchiveError(
            f"{archive} ends inside the record at offset {offset}."
        )


def _parse_page_id(record_id: str) -> int | None:
    match = re.fullmatch(r"<urn:page:(-?\d+)>", record_id)
    return match and int(match[1])


def parse_archive(archive: str, content: memoryview) -> Iterator[dict]:
    """Yield an archive's responses and revisits with the ``CAPTURE_SCHEMA`` fields, plus ``payload`` for responses.

    A response's size and digest are computed from its bytes and validated. A revisit reports the size and digest of
    the full payload, as declared in its headers.
    """
    for offset, stored_bytes, headers, block in _iter_records(archive, content):
        if (record_type := headers.get("warc-type")) not in ("response", "revisit"):
            continue
        http_headers, payload = _parse_message(block)
        algorithm, _, declared_digest = headers.get(
            "warc-payload-digest", ""
        ).partition(":")
        digest = _digest(payload) if record_type == "response" else declared_digest
        if algorithm == "sha1" and digest != declared_digest:
            raise CorruptArchiveError(
                f"The record at offset {offset} of {archive} does not match its headers."
            )
        declared_size = (
            int(size)
            if (size := http_headers.get("content-length", "")).isdecimal()
            else None
        )
        yield {
            "url": headers.get("warc-target-uri", UNKNOWN_URL),
            "timestamp": headers.get("warc-date", UNKNOWN_DATE),
            "page_id": _parse_page_id(headers.get("warc-record-id", "")),
            "record_type": record_type,
            "refers_to": _parse_page_id(headers.get("warc-refers-to", "")),
            "payload_bytes": (
                len(payload) if record_type == "response" else declared_size
            ),
            "payload_digest": digest,
            "archive": archive,
            "offset": offset,
            "stored_bytes": stored_bytes,
            "payload": payload if record_type == "response" else None,
        }


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each file's name (``archive``) and ``content``. A task holds one file in memory at a time.

    Every file is treated as an archive regardless of extension, so none is silently skipped. As usual in Spark, names
    starting with a dot or an underscore are treated as hidden.
    """
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.selectExpr("_metadata.file_name AS archive", "content")


def parse_archive_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[dict]]:
    """Apply :func:`parse_archive` to each row returned by :func:`read_archive_files`."""
    for batch in batches:
        for archive, content in zip(batch["archive"], batch["content"]):
            yield parse_archive(archive.as_py(), memoryview(content.as_buffer()))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of archives into one row per response or revisit record, including its ``payload``.

    Archives may be uncompressed or gzipped per record, per file or in blocks. Corrupt or non-WARC files raise an error.
    """
    schema = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in parse_archive_batches(batches):
            while chunk := list(islice(records, 256)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    return read_archive_files(spark, path).mapInArrow(
        parse_partition, from_arrow_schema(schema)
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``page_id``, ``url``, ``timestamp`` and ``html`` of every page written by :func:`write_archives`.

    A revisit resolves to the payload of its response, or null if that is not in the directory. A null ``html`` is read
    back as an empty string. The join is salted to handle skew from responses with many revisits.
    """
    page_cols = ["page_id", "url", "timestamp"]
    records = stage(
        read_records(spark, path).select(
            *page_cols, "record_type", "refers_to", "payload"
        )
    )
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.selectExpr("page_id AS refers_to", "payload")
    resolved_revisits = salted_join(
        revisits.drop("payload"), originals, ["refers_to"], "left"
    )
    return responses.unionByName(resolved_revisits).selectExpr(
        *page_cols, "string(payload) AS html"
    )
