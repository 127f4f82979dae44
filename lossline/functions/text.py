"""Text expressions for policy search."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, from_json, lit, lower, regexp_extract_all

# All Unicode whitespace characters; the highest code point is the ideographic space, U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_TERM = r"[\p{L}\p{N}_]{2,}"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def terms(text: str) -> Column:
    """Tokenise text into lowercase terms of two or more Unicode letters, digits or underscores."""
    return regexp_extract_all(lower(text), lit(_TERM), 0)


def prepend_heading(heading: str = "heading", text: str = "text") -> Column:
    """Build a passage's searchable text by prepending its heading as the first sentence."""
    return expr(f"concat(coalesce({heading}, ''), '. ', coalesce({text}, ''))")


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant array of arbitrary strings, sent to the JVM as a single JSON literal."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def join_or_none(items: str) -> Column:
    """Join array elements with commas, or return 'none' if the array is null or empty."""
    return expr(
        f"IF(size({items}) > 0, array_join(CAST({items} AS ARRAY<STRING>), ', '), 'none')"
    )
