"""Strict JSON parsing of response bodies."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    json_object_keys,
    lit,
    md5,
    regexp_replace,
    try_parse_json,
    when,
)

from ridelake.functions.values import evaluate_once

HTTP_OK = 200

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Group 1 is the text from the previous match to the next number outside a string literal.
# Group 2 is that number, unless it is used as an object key.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def parse_json_strict(json_text: Column, schema: str) -> Column:
    """Parse a single complete JSON value with the given schema; any other input yields null.

    By default, ``from_json`` ignores trailing text and accepts an object as a single-element array.
    Wrapping the input in an envelope prevents both, provided the envelope has exactly its own two
    keys. The trailing sentinel key is a hash of the input, so the input cannot inject it. A field
    of the wrong type becomes null without affecting the other fields.
    """

    def extract_value(parsed: Column) -> Column:
        is_well_formed = (
            parsed["flawed"].isNull() | try_parse_json(parsed["flawed"]).isNotNull()
        )
        return when(is_well_formed, parsed["value"])

    def parse_with_envelope(sentinel_key: Column) -> Column:
        envelope = concat(
            lit('{"value":'), json_text, lit(',"'), sentinel_key, lit('":0}')
        )
        has_expected_keys = json_object_keys(envelope) == array(
            lit("value"), sentinel_key
        )
        return when(
            has_expected_keys,
            evaluate_once(
                from_json(
                    envelope, f"value {schema}, flawed string", _STRICT_JSON_OPTIONS
                ),
                extract_value,
            ),
        )

    return evaluate_once(md5(json_text), parse_with_envelope)


def quote_numbers(json_text: Column, prefix: Column) -> Column:
    """Convert each JSON number to a string starting with ``prefix`` to avoid precision loss."""
    return regexp_replace(
        json_text, _NEXT_NUMBER_PATTERN, concat(lit('$1"'), prefix, lit('$2"'))
    )


def unquote_numbers(json_text: Column, prefix: Column) -> Column:
    """Restore the JSON numbers quoted by ``quote_numbers``."""
    return regexp_replace(json_text, concat(lit('"'), prefix, lit('([^"]+)"')), "$1")


def parse_payload(schema: str) -> Column:
    """Parse a response row's JSON ``body``, or return null if its ``status`` is not 200."""
    return parse_json_strict(when(col("status") == HTTP_OK, col("body")), schema)
