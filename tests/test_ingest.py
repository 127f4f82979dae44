"""The malformed lines and request bodies in these tests are synthetic."""

from __future__ import annotations

import csv
import gzip
import io

import pytest
from lossline.jobs.scoring import score_files
from lossline.sources import schemas
from lossline.sources.masked import CSV_HEADERS, read_masked
from lossline.sources.outputs import resolve_path
from lossline.sources.requests import parse_requests
from lossline.sources.text_files import read_csv_lines
from tests.helpers import PURCHASE, as_dicts, make_request_body, session_settings, table

HEADER = list(schemas.LABELLED)


def line(header=HEADER, **overrides):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        [(PURCHASE | overrides).get(name, "") for name in header]
    )
    return buffer.getvalue()


@pytest.fixture
def uploads(tmp_path):
    reordered_header = ["", "Unnamed: 0", *reversed(HEADER), "note"]
    files = {
        "B+ e.csv": [
            ",".join(reordered_header),
            line(
                reordered_header,
                trans_num="a",
                merchant=' Ace, "the" \\shop ',
                note="hi",
            ),
        ],
        "a.csv": [
            ",".join(HEADER),
            line(trans_num="a", amt=1.0),
            line(trans_num="b", amt="", city_pop="12.0"),
            "",
            ",".join(HEADER),
            line(trans_num="c") + ",stray",
            line(trans_num=""),
            line(trans_num="d", amt="NaN", dob="2023-02-29", is_fraud=2),
            line(
                trans_num="e",
                amt="1f",
                trans_date_trans_time="2024-01-01",
                cc_num="1.5",
            ),
            line(trans_num="f").replace("Corner", '"Corner'),
        ],
        "c.csv": [
            ",".join(HEADER).replace("amt", "AMT").replace(",dob", ""),
            "anything",
            "at all",
        ],
        "d.csv": [",".join(HEADER)],
        "notes.txt": ["not an upload"],
    }
    (tmp_path / "uploads").mkdir()
    for name, lines in files.items():
        (tmp_path / "uploads" / name).write_text("\r\n".join(lines) + "\r\n")
    return str(tmp_path / "uploads")


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"{number}\n" for number in range(3000)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_csv_lines(spark, str(tmp_path / "long.csv"))
    assert [
        (row["line_no"], int(row["line"])) for row in as_dicts(lines_df, "line_no")
    ] == [(n, n) for n in range(3000)]


def test_masked_files_are_read_by_header_name(spark, tmp_path):
    header = list(reversed(CSV_HEADERS.values()))
    (tmp_path / "good.csv").write_text(
        "\n".join([",".join(header), '"1",' + "1e-3," * 28 + ",7"])
    )
    (row,) = as_dicts(read_masked(spark, str(tmp_path / "good.csv")))
    assert [
        row[name] for name in ("row_seq", "class_label", "amount", "v1", "time_s")
    ] == [0, 1, 0.001, None, 7.0]
    (tmp_path / "short.csv").write_text(",".join(header[1:-2]))
    with pytest.raises(schemas.MissingColumnsError, match="Time,V1,Class"):
        read_masked(spark, str(tmp_path))


BODIES = {
    "ok": [
        make_request_body(),
        " "
        + make_request_body(cc_num=str(PURCHASE["cc_num"]), amt="20", city_pop=1000.0)
        + "\n",
        make_request_body(AMT="x", device={"amt": None}),
    ],
    "malformed": [
        None,
        "",
        "null",
        make_request_body()[:-9],
        f"[{make_request_body()}]",
        make_request_body() + " and more",
        make_request_body() + ',"seal":1}',
        make_request_body().replace('"', "'"),
    ],
    "missing": [
        "{}",
        make_request_body(amt=None, state=5),
        make_request_body().replace('"amt"', '"Amt"'),
    ],
    "mistyped": [
        make_request_body(state=5),
        make_request_body(amt="Infinity"),
        make_request_body(amt=True),
        make_request_body(lat=[1.5]),
        make_request_body(city_pop=1.5),
        make_request_body(cc_num=2**63),
        make_request_body(dob="2023-02-29"),
        make_request_body(trans_date_trans_time="2024-01-01T00:00:00"),
    ],
}


def test_parse_requests_assigns_first_matching_status(spark):
    cases = [(status, body) for status, bodies in BODIES.items() for body in bodies]
    request_rows = [
        {"request_id": n, "body": body} for n, (_, body) in enumerate(cases)
    ]
    requests_df = table(spark, schemas.SCORE_REQUESTS, request_rows)
    for row, (status, body) in zip(
        as_dicts(parse_requests(requests_df), "request_id"), cases, strict=True
    ):
        assert (row["status"], row["reason"] is None) == (status, status == "ok"), body
        for name in schemas.REQUEST_BODY:
            assert row[name] == (PURCHASE[name] if status == "ok" else None)
