"""Reference DuckDB SQL queries over the raw tables, which the tests compare with each job's output.

A ``${name}`` placeholder in a SQL file expands to the query in ``name.sql``.
"""

from __future__ import annotations

import re
from importlib import resources


def has_statement(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"({load_statement(match[1])})", template
    )
