"""Strict parsing of strings into typed values.

Spark's casts are lenient: they accept ``2024`` as a date and ``1f`` as a number. These helpers validate the
format first and return null for malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_NUMBER = r"\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,4})?\s*"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = _DATE + r" \d\d:\d\d:[0-5]\d"
_CSV_FIELD = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def _if_matches_sql(text: str, pattern: str, value: str) -> str:
    return rf"IF({text} RLIKE r'\A{pattern}\z', {value}, NULL)"


def parse_as(text: str, type_name: str) -> Column:
    """Parse ``text`` as ``type_name``, returning null if it is invalid.

    Numbers must be finite and a ``bigint`` must be integral (``12`` or ``12.0``). Dates must be valid
    ``yyyy-MM-dd`` values and timestamps valid ``yyyy-MM-dd HH:mm:ss`` values.
    """
    cast_sql = f"try_cast({text} AS {type_name})"
    decimal_sql = f"try_cast({text} AS DECIMAL(38, 18))"
    integer_sql = _if_matches_sql(
        text,
        _NUMBER,
        f"IF({decimal_sql} % 1 = 0, try_cast({decimal_sql} AS BIGINT), NULL)",
    )
    sql_by_type = {
        "string": text,
        "bigint": f"coalesce({cast_sql}, {integer_sql})",
        "double": _if_matches_sql(
            text, _NUMBER, f"IF(abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
        ),
        "date": _if_matches_sql(text, _DATE, cast_sql),
        "timestamp_ntz": _if_matches_sql(text, _TIME, cast_sql),
    }
    return expr(sql_by_type[type_name])


def has_valid_quoting(line: str) -> str:
    """Build a SQL predicate checking that every quoted CSV field is closed and followed by a comma or end of line."""
    return rf"concat({line}, ',') RLIKE r'\A(?:{_CSV_FIELD})*+\z'"


def has_unclosed_quote(line: str) -> str:
    """Build a SQL predicate checking that an otherwise valid CSV line ends in an unterminated quoted field."""
    return rf"""{line} RLIKE r'\A(?:{_CSV_FIELD})*+"(?:[^"]++|"")*+\z'"""


def split_csv_line(line: str) -> Column:
    """Split a CSV line into a variable-length array of untrimmed fields, or return null if its quoting is malformed."""
    unquote_sql = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return expr(rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
             WHEN {has_valid_quoting(line)}
             THEN transform(regexp_extract_all(concat({line}, ','), r'{_CSV_FIELD}', 1), field -> {unquote_sql})
        END""")


def concat_matching_names(conditions: dict[str, str]) -> Column:
    """Return the comma-separated names whose SQL condition is true, or an empty string if none match."""
    name_args_sql = "".join(
        f", IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return expr(f"concat_ws(','{name_args_sql})")
