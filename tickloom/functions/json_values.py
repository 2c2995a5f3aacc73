"""Strict JSON parsing and serialization.

``from_json`` returns partial results for truncated input and cannot distinguish ``5`` from ``"5"``. Feed parsing
must detect both cases, so each JSON string is parsed once to a variant and then cast to a declared schema.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns
from tickloom.functions.times import parse_iso
from tickloom.schemas import Columns
from tickloom.session import ALLOW_DUPLICATE_JSON_KEYS_CONF, ensure_session_conf

# Randomized so that input data cannot spoof the sentinel.
_END_SENTINEL = uuid.uuid4().hex
_DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def with_parsed_json(df: DataFrame, json_column: str, schema: str) -> DataFrame:
    """Add a ``document`` column containing ``json_column`` parsed as the Spark type ``schema``.

    The result is null unless the input is exactly one well-formed JSON value of the expected top-level type.
    Missing or mismatched nested fields become null individually. For duplicate keys, the last value is kept;
    Spark supports this only through a session config, which this function enables.
    """
    ensure_session_conf(df.sparkSession, ALLOW_DUPLICATE_JSON_KEYS_CONF)
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    parsed_df = with_columns(
        df,
        _marked=f"""try_parse_json(concat('[', {json_column}, ', "{_END_SENTINEL}"]'))""",
    )
    document_expr = f"""CASE WHEN try_variant_get(_marked, '$[1]', 'string') = '{_END_SENTINEL}'
                   THEN try_variant_get(_marked, '$[0]', '{schema}') END"""
    # The generator blocks predicate pushdown, so downstream filters cannot trigger a second parse.
    return with_columns(parsed_df, document=f"explode(array({document_expr}))").drop(
        "_marked"
    )


def variant_as_string(variant: str) -> str:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return f"CASE WHEN schema_of_variant({variant}) = 'STRING' THEN CAST({variant} AS string) END"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"CASE WHEN abs({number}) < double('inf') THEN {number} END"


def parse_finite_number(text: str) -> str:
    """Parse a quoted or unquoted JSON number that was read as a string; null if invalid or not finite."""
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL_NUMBER}' THEN {finite_or_null(f'try_cast({text} AS double)')} END"


def record_schema(columns: Columns) -> str:
    """Return the schema for parsing a JSON object before applying :func:`extract_typed_fields`."""
    fields = (
        f"{name}: {'string' if dtype == 'timestamp' else 'variant'}"
        for name, dtype in columns.items()
    )
    return f"struct<{', '.join(fields)}>"


def extract_typed_fields(record: str, columns: Columns) -> dict[str, str]:
    """Extract each column from the field of the same name; missing or wrongly typed fields become null."""
    return {
        name: _cast_field(f"{record}.{name}", dtype) for name, dtype in columns.items()
    }


def _cast_field(field: str, dtype: str) -> str:
    if dtype == "timestamp":
        return parse_iso(field)
    if dtype == "string":
        return variant_as_string(field)
    # to_json keeps the quotes around strings, so only JSON numbers pass a numeric cast.
    return f"try_cast(to_json({field}) AS {dtype})"


def to_json_text(value: str, zone_suffix: str = "Z") -> str:
    """Serialize a struct or array to JSON, with explicit nulls and microsecond-precision UTC timestamps."""
    time_format = f"yyyy-MM-dd'T'HH:mm:ss.SSSSSS'{zone_suffix}'".replace("'", r"\'")
    return f"to_json({value}, map('timestampFormat', '{time_format}', 'timeZone', 'UTC', 'ignoreNullFields', 'false'))"


def to_json_object(fields: Iterable[str]) -> str:
    """Serialize the given columns as one JSON object."""
    return to_json_text(f"struct({', '.join(fields)})")
