"""Read anonymized transactions: a time, 28 masked components, an amount and a label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossline.sources import schemas
from lossline.sources.headed_csv import ParsedFiles
from lossline.sources.tables import read_table
from lossline.sources.text_files import is_upload_source, read_csv_lines

# Maps each column name to its CSV header.
CSV_HEADERS = {
    "time_s": "Time",
    **{component: component.upper() for component in schemas.MASKED_COMPONENTS},
    "amount": "Amount",
    "class_label": "Class",
}


def read_masked_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files by header name, numbering the rows in file order. Non-numeric values become null.

    Raise an error for the whole input if any file is missing columns or any line has the wrong number of fields.
    """
    parsed = ParsedFiles.parse(
        read_csv_lines(spark, path), dict.fromkeys(CSV_HEADERS.values(), "string")
    )
    if bad_file := parsed.refused_files().first():
        raise schemas.MissingColumnsError(
            f"{bad_file.file_name} lacks required columns: {bad_file.missing_columns}"
        )
    if bad_line := parsed.rejected_lines().first():
        raise ValueError(
            f"Line {bad_line.line_no} of {bad_line.file_name} is malformed: {bad_line.reason}"
        )
    cast_exprs = [
        f"try_cast({header} AS DOUBLE) AS {name}"
        for name, header in CSV_HEADERS.items()
    ]
    return (
        parsed.sequenced_lines()
        .selectExpr("row_seq", *cast_exprs)
        .selectExpr(
            "* EXCEPT (class_label)", "try_cast(class_label AS INT) AS class_label"
        )
    )


def read_masked(spark: SparkSession, path: str) -> DataFrame:
    """Read anonymized transactions from CSV files or a Parquet table, validating that all 31 columns are present."""
    if is_upload_source(spark, path):
        return read_masked_csv(spark, path)
    return read_table(spark, path, schemas.MASKED_TRANSACTIONS)
