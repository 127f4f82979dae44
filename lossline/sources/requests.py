"""Parse the JSON bodies of scoring requests. Parsing is a pure projection, so it works in batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json

from lossline.functions.parsing import concat_matching_names, parse_as
from lossline.sources.schemas import REQUEST_BODY

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_body_in_envelope() -> Column:
    """Parse the body's fields as variants to preserve their JSON types.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped in an envelope
    whose last field is the body's hash. The parser only reaches that field if the body is exactly one value.
    """
    envelope = expr("""concat('{"fields":', body, ',"seal":', xxhash64(body), '}')""")
    fields_ddl = ", ".join(f"{name}: variant" for name in REQUEST_BODY)
    return from_json(
        envelope, f"fields struct<{fields_ddl}>, seal bigint", _STRICT_JSON_OPTIONS
    )


def _field_as_string(name: str, dtype: str) -> str:
    field = f"_envelope.fields.{name}"
    if dtype == "string":
        return f"IF(schema_of_variant({field}) = 'STRING', string({field}), NULL) AS _{name}"
    return f"string({field}) AS _{name}"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``status``, ``reason`` and the typed fields of ``body``. The fields are null unless the status is 'ok'.

    The status is 'malformed' if the body is not a single JSON object, 'missing' if a field is absent or null, and
    'mistyped' if a value has the wrong type. Numeric strings are accepted as numbers. ``body`` is retained only
    for rejected requests.
    """
    parsed = requests.withColumn("_envelope", _parse_body_in_envelope())
    typed = parsed.selectExpr(
        "*", *[_field_as_string(name, dtype) for name, dtype in REQUEST_BODY.items()]
    ).withColumns(
        {name: parse_as(f"_{name}", dtype) for name, dtype in REQUEST_BODY.items()}
    )
    is_missing_sql = (
        "_envelope.fields.{0} IS NULL OR is_variant_null(_envelope.fields.{0})"
    )
    validated = typed.withColumns(
        {
            "_missing": concat_matching_names(
                {name: is_missing_sql.format(name) for name in REQUEST_BODY}
            ),
            "_mistyped": concat_matching_names(
                {name: f"{name} IS NULL" for name in REQUEST_BODY}
            ),
        }
    ).selectExpr(
        "*",
        """CASE WHEN _envelope.fields IS NULL OR NOT _envelope.seal <=> xxhash64(body) THEN 'malformed'
                WHEN _missing <> '' THEN 'missing'
                WHEN _mistyped <> '' THEN 'mistyped'
                ELSE 'ok' END AS status""",
    )
    return validated.selectExpr(
        *requests.drop("body").columns,
        "IF(status = 'ok', NULL, body) AS body",
        "status",
        """CASE status WHEN 'malformed' THEN 'not one JSON object'
                       WHEN 'missing' THEN 'missing: ' || _missing
                       WHEN 'mistyped' THEN 'mistyped: ' || _mistyped END AS reason""",
        *[f"IF(status = 'ok', {name}, NULL) AS {name}" for name in REQUEST_BODY],
    )


def filter_valid_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where("status = 'ok'").drop("body", "reason")


def filter_rejected_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where("status <> 'ok'").select(
        "request_id", "received_at", "status", "reason", "body"
    )
