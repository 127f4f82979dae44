"""All pages in these tests are synthetic, and some archives are intentionally corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import expr

from lossline.llm import queries, warc
from lossline.llm.capture_index import build_capture_index, loser_tree_merge, url_key
from tests.helpers import as_dicts
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_by_id, make_corpus_table

RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_records(pages, min_bytes=0):
    first_id_by_payload, records = {}, []
    for page_id, html in sorted(pages):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return records


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=19))
@settings(deadline=None, database=None, derandomize=True)
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_url_key_canonicalises_urls():
    assert (
        url_key("HTTPS://me@www.Example.org:443/A?b=2&a=1#top")
        == "org,example)/a?a=1&b=2"
    )
    assert [url_key(url) for url in ("http://a.test:8080", "about:blank")] == [
        "test,a:8080)/",
        "about:blank",
    ]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    htmls = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"] * 2
    urls = [None, "", "http://a.test/x y\r\nWARC-Type: forged", "http://é.test/"]
    rows = [(n - 3, urls[n % 4], html) for n, html in enumerate(htmls)]
    pages_df = make_corpus_table(
        spark, "pages", [*rows, rows[-1], (None, "u", "no id")]
    )
    path = f"{tmp_path}/archives"
    warc.write_archives(pages_df, path, min_revisit_bytes=min_bytes)
    expected = expected_records([row[::2] for row in rows], min_bytes)
    assert (
        sorted(build_capture_index(spark, path)[RECORD_COLUMNS].collect()) == expected
    )
    for page_id, row in collect_by_id(
        warc.read_records(spark, path).where("record_type = 'response'"), "page_id"
    ).items():
        compressed = (tmp_path / "archives" / row["archive"]).read_bytes()[
            row["offset"] :
        ][: row["stored_bytes"]]
        record = gzip.decompress(compressed)
        payload = (htmls[page_id + 3] or "").encode()
        assert row["payload"] == payload
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            payload + b"\r\n\r\n"
        )


def test_reads_all_pages_after_interrupted_rename(spark, tmp_path):
    rows = [
        (n, f"http://a.test/{n}", "common" if n % 3 else EDGE_CASE_TEXTS[n % 5])
        for n in range(1200)
    ]
    warc.write_archives(
        make_corpus_table(spark, "pages", rows),
        f"{tmp_path}/archives",
        records_per_archive=300,
    )
    next((tmp_path / "archives").glob("part-*.warc.gz")).rename(
        tmp_path / "archives" / "part-99999.txt"
    )
    restored_df = warc.read_pages(spark, f"{tmp_path}/archives").drop("timestamp")
    assert sorted(restored_df.collect()) == [
        (n, url, html or "") for n, url, html in rows
    ]


def test_capture_index_is_globally_sorted_across_ranges(spark, tmp_path):
    rows = [
        (n, f"http://{'busy' if n % 2 else n % 14}.test/", f"version {n % 5}")
        for n in range(300)
    ]
    capture_time = expr("timestamp_seconds(1710032400 + page_id * 7 % 50)")
    pages_df = make_corpus_table(spark, "pages", rows).withColumn("seen", capture_time)
    warc.write_archives(
        pages_df, f"{tmp_path}/archives", time_column="seen", records_per_archive=40
    )
    index = as_dicts(
        build_capture_index(spark, f"{tmp_path}/archives", captures_per_range=25),
        "position",
    )
    keys = [(row["url_key"], row["timestamp"], row["page_id"]) for row in index]
    capture_counts = Counter()
    assert keys == sorted(keys) and [row["position"] for row in index] == list(
        range(300)
    )
    assert (
        index[0]["timestamp"] == "2024-03-10T01:00:00Z"
        and len({row["archive"] for row in index}) >= 8
    )
    for row in index:
        assert row["capture_no"] == capture_counts[row["url_key"]]
        capture_counts[row["url_key"]] += 1


def test_parses_large_records_and_rejects_corrupt_archives():
    record = warc._build_record(
        1, "http://a.test/", warc.UNKNOWN_DATE, b"a" * (1 << 24), None
    )
    archive = warc._compress_without_trailing_zero(record) + b"\0"
    assert [
        parsed["payload_bytes"]
        for parsed in warc.parse_archive("x", memoryview(archive * 2))
    ] == [1 << 24] * 2
    for corrupt_archive in (
        archive[:999],
        b"junk" + archive,
        gzip.compress(record.replace(b"aaaa", b"aaab", 1)),
    ):
        with pytest.raises(warc.CorruptArchiveError):
            list(warc.parse_archive("x", memoryview(corrupt_archive)))


def test_reads_plain_and_gzip_archives_and_rejects_non_warc_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "PIECE_BYTES", 97)
    payloads = [b"one", b"two\r\n\r\nWARC/1.1\r\n\r\n" * 40, b""]
    records = [
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    ]
    records += [
        warc._build_record(n, "http://a.test/", warc.UNKNOWN_DATE, payload, None)
        for n, payload in enumerate(payloads)
    ]
    uncompressed = b"".join(records)
    block_compressed = b"".join(
        gzip.compress(uncompressed[start : start + 300])
        for start in range(0, len(uncompressed), 300)
    )
    archives = {
        "plain.warc": uncompressed,
        "whole.warc.gz": gzip.compress(uncompressed),
        "blocks.WARC.GZ": block_compressed,
    }
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
    actual = as_dicts(warc.read_records(spark, str(tmp_path)), "archive", "page_id")
    assert [row["payload"] for row in actual] == payloads * 3 and build_capture_index(
        spark, str(tmp_path)
    ).count() == 9
    assert [
        uncompressed[row["offset"] :][: row["stored_bytes"]] for row in actual[3:6]
    ] == records[1:]

    (tmp_path / "notes.txt").write_text("not an archive")
    with pytest.raises(
        PythonException, match="no WARC record at offset 0 of notes.txt"
    ):
        warc.read_records(spark, str(tmp_path)).count()


def test_empty_input_produces_empty_index(spark, tmp_path):
    warc.write_archives(make_corpus_table(spark, "pages", []), f"{tmp_path}/archives")
    assert build_capture_index(spark, f"{tmp_path}/archives").collect() == []


def test_corpus_round_trip(spark, data_dir, corpus_db):
    expected = expected_records(
        corpus_db.sql("SELECT page_id, html FROM pages").fetchall()
    )
    assert (
        sorted(queries.archived_captures(spark, data_dir)[RECORD_COLUMNS].collect())
        == expected
    )
