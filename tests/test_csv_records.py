"""Tests for multiline CSV records. All addresses and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from lossline.jobs.scoring import score_files
from lossline.operators.transactions import deduplicate_and_renumber
from lossline.runtime.bounded import from_records
from lossline.sources import schemas
from lossline.sources.outputs import resolve_path
from lossline.sources.text_files import read_csv_lines
from tests.helpers import PURCHASE, as_dicts, session_settings

HEADER = [*schemas.LABELLED, "postal\naddress"]


def format_csv_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_purchase_record(address, **overrides):
    return format_csv_record(
        [*((PURCHASE | overrides)[name] for name in schemas.LABELLED), address]
    )


def write_and_read_records(spark, directory, contents):
    for name, content in contents.items():
        (directory / name).write_bytes(content.encode())
    records_by_file = {}
    for row in as_dicts(read_csv_lines(spark, str(directory)), "line_no"):
        assert row["line_no"] == len(records_by_file.setdefault(row["file_name"], []))
        records_by_file[row["file_name"]].append(row["line"])
    return records_by_file


def test_csv_records_round_trip_across_partition_boundaries(
    spark, tmp_path, either_size
):
    rng = random.Random(8)
    fragments = ["a", "é", " ", ",", '"', '"', "\n", "\n", "\r\n", "\r"]
    records_by_file = {
        name: [
            format_csv_record(
                "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3)
            )
            for _ in range(400)
        ]
        for name in ("one.csv", "two.csv")
    }
    records_by_file["two.csv"][200] = format_csv_record(
        ["a field longer than a block", "line\n" * 900]
    )
    contents = {
        name: "".join(row + rng.choice(["\n", "\r\n"]) for row in rows)
        for name, rows in records_by_file.items()
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert write_and_read_records(spark, tmp_path, contents) == records_by_file


@pytest.mark.parametrize("doubled", [0, 5])
def test_deduplicated_rows_are_renumbered_consecutively_for_any_row_seq(
    spark, either_size, doubled
):
    rng, row_seqs_by_key = random.Random(4), {}
    row_seqs = sorted([-(2**63), 2**63 - 1, *rng.sample(range(-5000, 9000), 9000)])
    rows = [
        {"row_seq": n, "trans_num": str(rng.randrange(20_000)) if n % 50 else None}
        for n in row_seqs
    ]
    rows += rows[:doubled]
    for row in filter(lambda row: row["trans_num"], rows):
        row_seqs_by_key.setdefault(row["trans_num"], []).append(row["row_seq"])
    deduplicated_df = deduplicate_and_renumber(
        from_records(spark, rows, "row_seq bigint, trans_num string"), 7
    )
    expected = [
        (key, new_seq, source_seqs[0], len(source_seqs))
        for new_seq, (key, source_seqs) in enumerate(row_seqs_by_key.items(), 7)
    ]
    assert deduplicated_df.orderBy("row_seq").collect() == expected
