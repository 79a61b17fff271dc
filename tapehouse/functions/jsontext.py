"""Strict JSON parsing and byte-stable JSON serialisation."""

from __future__ import annotations

from tapehouse.functions.codes import lower_hex
from tapehouse.functions.sqltext import record

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_object(text: str, schema: str) -> str:
    """Parse exactly one JSON object using ``schema``, a struct or map type; null for any other input.

    ``from_json`` ignores trailing content after the first value. Wrapping the text as the first
    element of a two-element array forces a full parse, unless the text itself closes the array.
    That case is detected because the array has the same length without the second element.
    """
    parsed_array = f"from_json('[' || {text} || ',null]', 'array<{schema}>', {_STRICT_JSON_OPTIONS})"
    is_single_value = (
        f"(NOT contains({text}, ']') OR json_array_length('[' || {text} || ']') = 1)"
    )
    return f"transform(array({parsed_array}), pair -> IF(size(pair) = 2 AND {is_single_value}, get(pair, 0), NULL))[0]"


def variant_as_string(variant: str) -> str:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return f"IF(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS string), NULL)"


def variant_as_integer(variant: str) -> str:
    """Return the variant's value if it is a JSON integer, otherwise null."""
    return f"IF(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS bigint), NULL)"


def to_json_object(**fields: str) -> str:
    """Serialise fields as a compact JSON object, preserving nulls."""
    return f"to_json({record(**fields)}, map('ignoreNullFields', 'false'))"


def lower_case_escapes(json: str) -> str:
    """Lowercase Unicode escapes in Spark's JSON output, e.g. ``\\u001F`` to ``\\u001f``."""
    # Temporarily replace escaped backslashes with a raw NUL, which never occurs in JSON text, so
    # every remaining backslash starts an escape sequence.
    segments = rf"split(replace({json}, r'\\', chr(0)), r'(?=\\u00)|(?<=\\u00..)')"
    lowered_segment = rf"IF(startswith(piece, r'\u00'), {lower_hex('piece')}, piece)"
    lowered = f"array_join(transform({segments}, piece -> {lowered_segment}), '')"
    return rf"IF(contains({json}, r'\u00'), replace({lowered}, chr(0), r'\\'), {json})"
