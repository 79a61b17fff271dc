"""SQL expressions for contract symbols, order book sides, units and event IDs."""

from __future__ import annotations

from tapehouse.categories import BASE_CATEGORIES, EventCategory
from tapehouse.functions.sqltext import first_matching_reason, listed, is_in

# Exchange contract month codes, January to December.
MONTH_LETTERS = "FGHJKMNQUVXZ"

ASK, BID = 0, 1

_UNIT_PATTERN = r"(?s)^[0-9]+(\.[0-9]+)?_."
_SAFE_NAME_PATTERN = r"^[a-z0-9][a-z0-9_-]{0,99}\z"


def month_year_code(expiry: str) -> str:
    """Convert an expiry such as ``20250320`` to ``H25``, omitting the letter for months outside 01 to 12."""
    month = f"try_cast(substring({expiry}, 5, 2) AS int)"
    return f"(IF({month} >= 1, substring('{MONTH_LETTERS}', {month}, 1), '') || substring({expiry}, 3, 2))"


def symbol_code(root: str, expiry: str) -> str:
    """Build a contract symbol from its root, month code and two-digit year."""
    return f"({root} || {month_year_code(expiry)})"


def side_name(side: str) -> str:
    """Map the socket connector's numeric side to ``ask`` or ``bid``; null if unknown."""
    return f"CASE {side} WHEN {ASK} THEN 'ask' WHEN {BID} THEN 'bid' END"


def resolve_scope_topic(scope: str) -> str:
    """Resolve a full or short indicator scope to its category topic; null if unknown."""
    return first_matching_reason(
        **{
            category.topic: is_in(scope, category.scopes)
            for category in BASE_CATEGORIES
        }
    )


def unit_amount(unit: str) -> str:
    """1000.0 for ``1000_barrels``; null if the unit is not of the form ``amount_name``."""
    return f"IF({unit} RLIKE r'{_UNIT_PATTERN}', try_cast(substring_index({unit}, '_', 1) AS double), NULL)"


def unit_name(unit: str) -> str:
    """``barrels`` for ``1000_barrels``; null if the unit is not of the form ``amount_name``."""
    return f"IF({unit} RLIKE r'{_UNIT_PATTERN}', substring({unit}, instr({unit}, '_') + 1), NULL)"


def event_ref(category: EventCategory) -> str:
    """Compute a deterministic event ID as the SHA-256 hash of the category's identity columns.

    Delivery metadata is excluded, so replica connectors and replays produce the same ID. Timestamps
    are hashed as epoch milliseconds, and nulls as empty strings to preserve field positions.
    """
    values = [
        f"unix_millis({name})" if name == category.time else name
        for name in category.identity
    ]
    hash_inputs = listed(f"coalesce(string({value}), '')" for value in values)
    return f"sha2(concat_ws(chr(1), {hash_inputs}), 256)"


def lower_hex(text: str) -> str:
    """Lowercase the hex digits A to F. Avoids ``lower``, which first spends seconds loading Unicode tables."""
    for digit in "ABCDEF":
        text = f"replace({text}, '{digit}', '{digit.lower()}')"
    return text


def safe_folder_name(text: str) -> str:
    """Sanitise a directory name, replacing it with a hash unless it is short and path-safe."""
    return f"IF({text} RLIKE r'{_SAFE_NAME_PATTERN}', {text}, 'x.' || md5({text}))"
