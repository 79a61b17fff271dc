"""Helpers for building SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

LiteralValue = str | bool | int | float | date | None

# "$" is escaped because Spark substitutes ${name} in SQL text.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: LiteralValue) -> str:
    """Render a Python value as a SQL literal. Datetimes should be timezone-aware."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{float(value)}')"
    if isinstance(value, int):
        return f"({value})"
    raise TypeError(f"no SQL literal for {value!r}")


def listed(items: Iterable[str]) -> str:
    return ", ".join(items)


def array_literal(values: Iterable[LiteralValue]) -> str:
    return f"array({listed(map(literal, values))})"


def is_in(value: str, allowed: Iterable[LiteralValue]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``allowed`` is empty."""
    in_list = listed(map(literal, allowed))
    return f"({value} IN ({in_list}))" if in_list else "false"


def record(**fields: str) -> str:
    """Build a struct expression from named fields."""
    return f"struct({listed(f'{value} AS {name}' for name, value in fields.items())})"


def sort_key_expr(columns: Sequence[str]) -> str:
    """Build a sort key from ``columns``. A single column is not wrapped in a struct, to allow hash aggregation."""
    return f"struct({listed(columns)})" if len(columns) > 1 else columns[0]


def first_matching_reason(**conditions: str) -> str:
    """Return the name of the first matching condition; null if none match."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {when_clauses} END"


def all_matching_reasons(**conditions: str) -> str:
    """Return the names of all matching conditions as an array; null if none match."""
    names = listed(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"split(nullif(concat_ws(',', {names}), ''), ',')"


def over(partition: Sequence[str], order: Sequence[str] = (), frame: str = "") -> str:
    """Build the ``OVER`` clause for a window function."""
    order_clause = f" ORDER BY {listed(order)}" if order else ""
    return f"OVER (PARTITION BY {listed(partition)}{order_clause} {frame})"
