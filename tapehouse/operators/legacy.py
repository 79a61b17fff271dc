"""Serialize socket connector events to legacy JSON messages and parse those into category rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapehouse.categories import (
    BOOK_DEPTH,
    BROKER_CONSTANTS,
    SOURCE_COLUMN,
    EventCategory,
)
from tapehouse.functions.clock import from_epoch_millis
from tapehouse.functions.codes import side_name
from tapehouse.functions.jsontext import (
    variant_as_integer,
    lower_case_escapes,
    parse_object,
    variant_as_string,
    to_json_object,
)
from tapehouse.functions.numbers import all_finite, parse_size
from tapehouse.functions.sqltext import first_matching_reason, listed, literal, record
from tapehouse.operators.book_replay import get_changed_levels
from tapehouse.operators.feed_gate import (
    GATE_COLUMNS,
    group_events_by_feed,
    apply_feed_gate,
    resume_from_states,
)
from tapehouse.operators.rows import (
    to_category_events,
    deduplicate_by_id,
    derive,
    evaluate_once,
    project,
)

TRADE_TOPIC = "ticklast"
DEPTH_TOPIC = "l2-data"
SOCKET_CONNECTOR = "socket_connector"

# A message's source event ID and its sequence number within that event.
LINEAGE_COLUMNS = ("event_id", "message_no")

# Event columns that a replay must retain to build depth messages.
DEPTH_MESSAGE_COLUMNS = (SOURCE_COLUMN, "req_id", "market_maker", "is_smart_depth")


def _encode_messages(
    events: DataFrame, record_id: str, message_no: str, message_type: str, **fields: str
) -> DataFrame:
    message = to_json_object(
        type=literal(message_type),
        trading_symbol="symbol_code",
        extraction_time="unix_millis(received_at)",
        source_system=SOURCE_COLUMN,
        req_id="req_id",
        **fields,
    )
    record_metadata = {
        "record_id": record_id,
        "appended_at": "received_at",
        "record_key": "symbol_code",
    }
    records = project(
        events, "event_id", message_no=message_no, **record_metadata, json=message
    )
    return derive(records, record_value=lower_case_escapes("json")).drop("json")


def apply_trade_gate(
    events: DataFrame, initial_states: DataFrame | None = None
) -> DataFrame:
    """Add the feed gate outcome to trade events, resuming from ``initial_states`` if provided."""
    fields = [
        SOURCE_COLUMN,
        "received_at",
        "req_id",
        "tick_type",
        "trade_time",
        "price",
        "size",
        "attrib",
    ]
    trades = project(
        events.filter("leg = 'trade'"),
        *GATE_COLUMNS,
        *fields,
        "exchange_code",
        "special_conditions",
    )
    return apply_feed_gate(
        resume_from_states(trades, initial_states), group_events_by_feed(trades)
    )


def build_trade_messages(gated: DataFrame) -> DataFrame:
    """Build a message, keyed by symbol, for each trade that passed the feed gate and has a finite price."""
    return _encode_messages(
        gated.filter(f"outcome = 'passed' AND {all_finite('price')}"),
        "event_id",
        "0",
        "tickLast",
        tick_type="tick_type",
        ib_time="trade_time",
        price="price",
        size="coalesce(size, '0')",
        attrib=record(
            past_limit="coalesce(attrib.past_limit, false)",
            last_was_above_tick="coalesce(attrib.unreported, false)",
        ),
        exchange="coalesce(exchange_code, '')",
        special_conditions="coalesce(special_conditions, '')",
    )


def build_depth_messages(replayed: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Build a message, keyed by symbol, for each order book level changed during replay."""
    # IDs are ordered by event and level, falling back to a hash on 64-bit overflow.
    record_id = f"coalesce(try_add(try_multiply(event_id, {depth}), level), xxhash64(event_id, level))"
    return _encode_messages(
        get_changed_levels(
            replayed, "received_at", "book_position", *DEPTH_MESSAGE_COLUMNS
        ),
        record_id,
        "level - book_position",
        "l2",
        position="level",
        market_maker="coalesce(market_maker, '')",
        update_time="updated_ms",
        side="side",
        price="price",
        size="string(size)",
        is_smart_depth="coalesce(is_smart_depth, false)",
    )


def _parse_topic_records(
    records: DataFrame, topic: str, fields: list[str], **columns: str
) -> DataFrame:
    """Deduplicate and parse a topic's records.

    A missing extraction time defaults to ``appended_at``, and a missing symbol to ``req_<req_id>``.
    """
    variant_fields = [
        "source_system",
        "trading_symbol",
        "extraction_time",
        "req_id",
        "size",
        *fields,
    ]
    schema = f"struct<price: double, {listed(f'{name}: variant' for name in variant_fields)}>"
    deduplicated = deduplicate_by_id(
        records.filter(f"topic = {literal(topic)}"), "record_id"
    )
    parsed = evaluate_once(
        deduplicated,
        body=parse_object("try_validate_utf8(string(record_value))", schema),
    )
    symbol = variant_as_string("body.trading_symbol")
    size_is_text = (
        "coalesce(schema_of_variant(body.size), 'VOID') IN ('STRING', 'VOID')"
    )
    return evaluate_once(
        parsed,
        readable="body IS NOT NULL",
        source_system_name=variant_as_string("body.source_system"),
        ingestion_time=f"coalesce({from_epoch_millis(variant_as_integer('body.extraction_time'))}, appended_at)",
        symbol_code=f"IF({symbol} NOT IN ('', '?'), {symbol}, concat_ws('', 'req_', try_cast(body.req_id AS string)))",
        price="body.price",
        size=f"IF({size_is_text}, {parse_size('try_cast(body.size AS string)')}, NULL)",
        **columns,
    ).drop("body")


def _with_rejection_reason(messages: DataFrame, **extra_checks: str) -> DataFrame:
    common_checks = {
        "unreadable": "NOT readable",
        "no_source": f"{SOURCE_COLUMN} IS NULL",
        "bad_price": "price IS NULL",
    }
    validated = derive(
        messages,
        reason=first_matching_reason(
            **common_checks, bad_size="size IS NULL", **extra_checks
        ),
    )
    return derive(validated, record_value="nvl2(reason, record_value, NULL)")


def validate_trade_messages(records: DataFrame) -> DataFrame:
    """Parse trade topic records into tick fields, adding a rejection ``reason`` for invalid records."""
    flags = {
        name: f"coalesce(try_variant_get(body.attrib, '$.{name}', 'boolean'), false)"
        for name in ("past_limit", "last_was_above_tick")
    }
    messages = _parse_topic_records(
        records,
        TRADE_TOPIC,
        ["ib_time", "attrib", "exchange", "special_conditions"],
        tick_time=from_epoch_millis(
            f"try_multiply({variant_as_integer('body.ib_time')}, 1000)"
        ),
        exchange_code=f"coalesce({variant_as_string('body.exchange')}, '')",
        special_conditions=variant_as_string("body.special_conditions"),
        **flags,
    )
    return _with_rejection_reason(
        derive(messages, tick_time="coalesce(tick_time, ingestion_time)")
    )


def validate_depth_messages(records: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Parse depth topic records into order book fields, adding a rejection ``reason`` for invalid records."""
    messages = _parse_topic_records(
        records,
        DEPTH_TOPIC,
        ["position", "update_time", "side"],
        side=side_name(variant_as_integer("body.side")),
        position=variant_as_integer("body.position"),
        updated_ms=variant_as_integer("body.update_time"),
    )
    levels = derive(
        messages,
        level=f"IF(position >= 0 AND position < {depth}, int(position + 1), NULL)",
        max_level=str(depth),
        l2_time=f"coalesce(IF(updated_ms > 0, {from_epoch_millis('updated_ms')}, NULL), ingestion_time)",
        exchange_code="string(NULL)",
    )
    return _with_rejection_reason(
        levels, bad_side="side IS NULL", bad_position="level IS NULL"
    )


def messages_to_category_rows(
    validated: DataFrame, category: EventCategory, *extra_columns: str
) -> DataFrame:
    """Convert valid messages to category rows, retaining ``record_id`` and ``extra_columns``."""
    constants = {"component_instance_name": SOCKET_CONNECTOR, **BROKER_CONSTANTS}
    return to_category_events(
        validated.filter("reason IS NULL"),
        category,
        "record_id",
        *extra_columns,
        **constants,
    )
