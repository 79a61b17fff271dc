"""Simple, unoptimized row-by-row reference implementations of logic that SQL cannot express."""

import hashlib
import io
import math
import re
import struct
from datetime import UTC, datetime, timedelta
from decimal import Decimal

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DECIMAL_PATTERN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def firsts(rows, key, order):
    """Sort rows by the `order` column and return the first row for each key."""
    first_by_key = {}
    for row in sorted(rows, key=lambda row: row[order]):
        first_by_key.setdefault(row[key], row)
    return list(first_by_key.values())


def format_java_number(number):
    if not math.isfinite(number):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[repr(number)]
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    mantissa, exponent = f"{Decimal(repr(number)).normalize():e}".split("e")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def identity(*parts):
    def format_part(part):
        if isinstance(part, float):
            return format_java_number(part)
        return (
            ""
            if part is None
            else str(millis(part) if isinstance(part, datetime) else part)
        )

    return hashlib.sha256("\x01".join(map(format_part, parts)).encode()).hexdigest()


def encode_varint(number):
    zigzag = (number << 1) ^ (number >> 63)
    encoded = b""
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([zigzag])


def to_wire(row, category, version=-1):
    schema_id, field_count = category.wire_versions[version]
    encoded = b"\0" + schema_id.to_bytes(4, "big")
    for field in category.schema[:field_count]:
        value = row.get(field.name)
        if field.nullable:
            encoded += encode_varint(int(value is not None))
        if isinstance(value, str):
            encoded += encode_varint(len(value.encode())) + value.encode()
        elif isinstance(value, float):
            encoded += struct.pack("<d", value if value == value else math.nan)
        elif value is not None:
            encoded += encode_varint(
                millis(value) if isinstance(value, datetime) else value
            )
    return encoded


def from_wire(payload, category):
    """Decode a wire-format payload into a row, or return None if it cannot be decoded."""
    stream = io.BytesIO(payload or b"")

    def read_bytes(length):
        chunk = stream.read(length)
        if len(chunk) != length:
            raise ValueError("cut short")
        return chunk

    def read_varint():
        zigzag = 0
        for byte_index in range(10):
            byte = read_bytes(1)[0]
            zigzag += byte % 128 * 128**byte_index
            if byte < 128:
                return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
        raise ValueError("endless number")

    readers = {
        "string": lambda: read_bytes(read_varint()).decode(),
        "double": lambda: struct.unpack("<d", read_bytes(8))[0],
        "timestamp": lambda: EPOCH + timedelta(milliseconds=read_varint()),
    }
    try:
        field_count = {
            b"\0" + schema_id.to_bytes(4, "big"): count
            for schema_id, count in category.wire_versions
        }[read_bytes(5)]
        row = dict.fromkeys(category.columns)
        for field in category.schema[:field_count]:
            if not field.nullable or {0: False, 1: True}[read_varint()]:
                row[field.name] = readers.get(field.dataType.typeName(), read_varint)()
        return row
    except (KeyError, ValueError, OverflowError):
        return None


def decode_buffer_records(records, category):
    """Decode the records in the category's topic, including redeliveries, and skip any that fail to decode."""
    decoded = [
        (record, from_wire(record["record_value"], category))
        for record in records
        if record["topic"] == category.topic
    ]
    return [{"record_id": record["record_id"]} | row for record, row in decoded if row]


def attach_feed_status(events, leg):
    """Yield each deduplicated data event for `leg` with its feed's current state and status."""
    status_by_symbol = {}
    for event in firsts(events, "event_id", "event_id"):
        if event["leg"] == leg and event["kind"] == "control":
            status_by_symbol[event["symbol_code"]] = (
                event["feed_state"],
                event["feed_status"],
            )
        elif event["leg"] == leg and event["kind"] == "data":
            yield event, status_by_symbol.get(event["symbol_code"])


def replay_books(events, depth=12):
    empty_level = (0.0, 0.0, 0)
    books = {}
    changes = []
    for event, feed_status in attach_feed_status(events, "depth"):
        if feed_status == ("VALID", "DROPPED"):
            books.pop(event["symbol_code"], None)
        operation, side, position, price = (
            event[name] for name in ("operation", "side", "book_position", "price")
        )
        size = event["size"] or "0"
        if (
            feed_status != ("VALID", "ON")
            or operation not in range(3)
            or side not in range(2)
            or position not in range(depth)
        ):
            continue
        if not DECIMAL_PATTERN.fullmatch(size) or (
            operation != 2
            and not (price is not None and price >= 0 and float(size) >= 0)
        ):
            continue
        levels = books.setdefault(
            event["symbol_code"], [[empty_level] * depth, [empty_level] * depth]
        )[side]
        if operation != 0:
            del levels[position]
        if operation != 2:
            levels.insert(position, (price, float(size), millis(event["received_at"])))
        levels[:] = [*levels, empty_level][:depth]
        prices = [level[0] for level in levels]
        sorted_prices = sorted(
            (price for price in prices if price > 0), reverse=side == 1
        )
        emitted_levels = (
            [position]
            if operation == 1
            else (
                range(position, depth)
                if prices[: len(sorted_prices)] == sorted_prices
                else []
            )
        )
        for level in emitted_levels:
            key_fields = {
                "event_id": event["event_id"],
                "level": level,
                "symbol_code": event["symbol_code"],
                "side": side,
            }
            changes.append(
                key_fields
                | dict(zip(("price", "size", "updated_ms"), levels[level], strict=True))
            )
    return changes


def black76(futures_price, strike, years, volatility, option_type):
    std_dev = volatility * math.sqrt(years)
    d1 = math.log(futures_price / strike) / std_dev + std_dev / 2
    sign = 1 if option_type == "call" else -1

    def cdf(x):
        return math.erfc(-sign * x / math.sqrt(2)) / 2

    return sign * (futures_price * cdf(d1) - strike * cdf(d1 - std_dev))


def implied_volatility(price, futures_price, strike, years, option_type):
    if (
        futures_price is None
        or price
        - max(
            futures_price - strike if option_type == "call" else strike - futures_price,
            0,
        )
        < 1e-6
    ):
        return None
    if black76(futures_price, strike, years, 5, option_type) < price:
        return None
    low, high = 0.0, 5.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (low, mid)
            if black76(futures_price, strike, years, mid, option_type) > price
            else (mid, high)
        )
    return mid
