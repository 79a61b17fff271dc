"""Parse whole CSV documents stored in a column, where Spark's file reader cannot be used."""

from __future__ import annotations

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long cells.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_QUOTED_CELL = rf'(?s)^"({_INSIDE_QUOTES})"?(.*)'
_BYTE_ORDER_MARK = r"^\x{FEFF}"


def split_records(content: str) -> str:
    """Split a CSV document into records, dropping the byte-order mark and empty lines.

    Quoted cells may span lines. An unterminated quote consumes the rest of the document.
    """
    body = f"regexp_replace({content}, r'{_BYTE_ORDER_MARK}', '')"
    return f"array_remove(regexp_extract_all({body}, r'{_RECORD}', 1), '')"


def cells(record: str) -> str:
    """Split a CSV record into cells, unquoting them but leaving them otherwise unchanged."""
    content, suffix = (
        f"regexp_extract(cell, r'{_QUOTED_CELL}', {group})" for group in (1, 2)
    )
    unquoted = f"""IF(startswith(cell, '"'), replace({content}, '""', '"') || {suffix}, cell)"""
    return f"transform(regexp_extract_all(',' || {record}, r',({_CELL})', 1), cell -> {unquoted})"
