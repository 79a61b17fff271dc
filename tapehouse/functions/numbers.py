"""Strict number parsing. Spark's built-in casts also accept padding, "NaN", "1d" and hexadecimal."""

from __future__ import annotations

_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def all_finite(*values: str) -> str:
    """Check that no value is infinite or NaN, relying on Spark ordering NaN above infinity."""
    return (
        "("
        + " AND ".join(f"abs({value}) < double('Infinity')" for value in values)
        + ")"
    )


def all_positive(*values: str) -> str:
    """Check that all values are finite and greater than zero."""
    return (
        "("
        + " AND ".join(
            f"{value} > 0 AND {value} < double('Infinity')" for value in values
        )
        + ")"
    )


def truncate_to_long(value: str) -> str:
    """Truncate a value to a 64-bit integer; null if it cannot be represented."""
    return f"try_cast({value} AS bigint)"


def parse_decimal(text: str) -> str:
    """Parse digits with an optional sign, fraction and exponent as a double."""
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"


def parse_integer(text: str) -> str:
    return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"


def parse_size(text: str) -> str:
    """Parse a size from the socket connector, treating null or an empty string as zero."""
    return f"IF(coalesce({text}, '') = '', 0D, {parse_decimal(text)})"


def parse_open_interest(text: str) -> str:
    """Parse open interest in whole thousands, e.g. ``260.4K`` as 260. Other suffixes yield null."""
    return truncate_to_long(parse_decimal(f"substring_index({text}, 'K', 1)"))
