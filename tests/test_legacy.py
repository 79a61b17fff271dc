import json
import math

from tapehouse.categories import BOOK_LEVELS, TICKS
from tapehouse.operators import legacy
from tests import models
from tests.builders import at, callback, control, record, table
from tests.support import values


def trade_messages(events):
    messages = []
    for event, feed_status in models.attach_feed_status(events, "trade"):
        if (
            feed_status == ("VALID", "ON")
            and event["price"] is not None
            and math.isfinite(event["price"])
        ):
            flags = event.get("attrib") or {}
            body = {
                "type": "tickLast",
                "trading_symbol": event["symbol_code"],
                "extraction_time": models.millis(event["received_at"]),
                "source_system": event["source_system_name"],
                "req_id": event["req_id"],
                "tick_type": event.get("tick_type"),
                "ib_time": event.get("trade_time"),
                "price": event["price"],
                "size": "0" if event.get("size") is None else event["size"],
                "attrib": {
                    "past_limit": bool(flags.get("past_limit")),
                    "last_was_above_tick": bool(flags.get("unreported")),
                },
                "exchange": event.get("exchange_code") or "",
                "special_conditions": event.get("special_conditions") or "",
            }
            payload = json.dumps(body, ensure_ascii=False, separators=(",", ":"))
            messages.append((event["event_id"], event["symbol_code"], payload))
    return messages


def create_buffer_records_df(spark, topic, bodies):
    payloads = [
        json.dumps(body).encode() if isinstance(body, dict) else body for body in bodies
    ]
    return table(
        spark,
        "buffer_records",
        [record(n, payload, topic) for n, payload in enumerate(payloads)] * 2,
    )


def test_trade_message_round_trip(spark):
    conditions = 'a "quote", a \\ and \x1f\t暂停'
    trade = {
        "leg": "trade",
        "price": 5.0,
        "special_conditions": conditions,
        "attrib": {"unreported": True},
    }
    events = [
        control(0),
        callback(1, **trade),
        control(2, leg="trade"),
        callback(3, **trade),
    ]
    events.append(callback(4, leg="trade", price=math.inf))
    messages = legacy.build_trade_messages(
        legacy.apply_trade_gate(table(spark, "socket_events", events))
    )
    serialized = values(messages, "record_id", "record_key", "record_value")
    assert serialized == trade_messages(events)

    validated = legacy.validate_trade_messages(
        create_buffer_records_df(spark, legacy.TRADE_TOPIC, [serialized[0][2].encode()])
    )
    columns = [
        "price",
        "size",
        "tick_time",
        "past_limit",
        "last_was_above_tick",
        "special_conditions",
        "reason",
    ]
    assert values(validated, *columns) == [
        (5.0, 0.0, at(3), False, True, conditions, None)
    ]


def test_missing_time_or_symbol_uses_fallback(spark):
    minimal_body = {"source_system": "socket", "price": 2, "req_id": 7}
    bodies = [minimal_body | {"trading_symbol": symbol} for symbol in ("?", "", None)]
    ticks = legacy.messages_to_category_rows(
        legacy.validate_trade_messages(
            create_buffer_records_df(spark, legacy.TRADE_TOPIC, bodies)
        ),
        TICKS,
    )
    expected_ref = models.identity(
        "socket", "", "req_7", "futures", at(0), 2.0, "1_USdollar", 0.0, "1_contract"
    )
    assert (
        values(ticks, "symbol_code", "tick_time", "event_ref")
        == [("req_7", at(0), expected_ref)] * 3
    )


def test_invalid_depth_messages_have_rejection_reasons(spark):
    valid_body = {
        "source_system": "socket",
        "price": 2.5,
        "side": 1,
        "position": 11,
        "update_time": 0,
    }
    # Synthetic, deliberately malformed messages.
    cases = [
        (valid_body, None),
        (b'{"source_system":"\xff","price":1}', "unreadable"),
        (None, "unreadable"),
        (valid_body | {"source_system": 5}, "no_source"),
        (valid_body | {"price": "2.5"}, "bad_price"),
        (valid_body | {"size": "n/a"}, "bad_size"),
        (valid_body | {"side": 2}, "bad_side"),
        (valid_body | {"position": 12}, "bad_position"),
    ]
    validated = legacy.validate_depth_messages(
        create_buffer_records_df(spark, legacy.DEPTH_TOPIC, [body for body, _ in cases])
    )
    assert values(validated, "record_id", "reason") == [
        (n, reason) for n, (_, reason) in enumerate(cases)
    ]
    assert values(
        legacy.messages_to_category_rows(validated, BOOK_LEVELS),
        "side",
        "level",
        "l2_time",
    ) == [("bid", 12, at(0))]
