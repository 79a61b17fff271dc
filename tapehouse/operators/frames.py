"""Route web connector frames and parse them into ticks, order book rows and heartbeats."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapehouse.categories import BOOK_LEVELS, BROKER_CONSTANTS, SOURCE_COLUMN, TICKS
from tapehouse.functions.clock import from_epoch_millis
from tapehouse.functions.jsontext import parse_object, variant_as_string
from tapehouse.functions.numbers import (
    parse_decimal,
    parse_integer,
    parse_open_interest,
)
from tapehouse.functions.sqltext import first_matching_reason, listed, is_in, record
from tapehouse.operators.ordered import OrderedGroups
from tapehouse.operators.rows import (
    to_category_events,
    deduplicate_by_id,
    derive,
    evaluate_once,
    last_by,
    lookup_join,
    project,
)
from tapehouse.runtime import materialize

FRAME_COLUMNS = (
    "frame_id",
    SOURCE_COLUMN,
    "component_instance_name",
    "received_at",
    "frame",
)
CONTRACT_KEY = (SOURCE_COLUMN, "conid")
WEB_EXCHANGE = "CME"
OPEN_INTEREST_UNIT = "1000_contract"

# The broker's topic prefixes for quotes, depth ladders and heartbeats.
QUOTE, LADDER, SYSTEM = "smd", "sbd", "system"

# Maps column names to the broker's JSON keys in a quote frame.
QUOTE_FIELDS = {
    "price_text": "31",
    "root_text": "55",
    "data_type_text": "6509",
    "size_text": "7059",
    "interest_text": "7697",
    "time_text": "_updated",
}


def _parse_frames(frames: DataFrame, *fields: str, text: str = "frame") -> DataFrame:
    """Add the parsed JSON ``body`` and ``route`` (the topic prefix, or null if there is no string topic)."""
    parsed = evaluate_once(
        frames,
        body=parse_object(text, f"struct<{listed(['topic: variant', *fields])}>"),
    )
    return evaluate_once(
        parsed, route=f"substring_index({variant_as_string('body.topic')}, '+', 1)"
    )


def _route_prefilter(route: str) -> str:
    """Build a cheap predicate that avoids parsing most frames.

    Frames with Unicode escapes also match, since the topic may be escaped.
    """
    return rf"(contains(frame, '{route}') OR contains(frame, r'\u'))"


def classify_frames(frames: DataFrame) -> DataFrame:
    """Add each frame's ``kind``: one of the known topics, ``other`` or ``invalid``."""
    kind = f"IF({is_in('route', [QUOTE, LADDER, SYSTEM])}, route, nvl2(route, 'other', 'invalid'))"
    return project(_parse_frames(frames), *frames.columns, kind=kind)


def with_heartbeat(frames: DataFrame) -> DataFrame:
    """Add ``heartbeat``, the timestamp reported by a heartbeat frame; null for all other frames."""
    heartbeat_expr = (
        f"IF(route = '{SYSTEM}', {from_epoch_millis(parse_integer('body.hb'))}, NULL)"
    )
    parsed = _parse_frames(
        frames, "hb: string", text=f"IF({_route_prefilter(SYSTEM)}, frame, NULL)"
    )
    return project(parsed, *frames.columns, heartbeat=heartbeat_expr)


def _parse_quotes(frames: DataFrame) -> DataFrame:
    parsed = _parse_frames(
        frames, "conid: string", *[f"`{key}`: string" for key in QUOTE_FIELDS.values()]
    )
    fields = {name: f"body.`{key}`" for name, key in QUOTE_FIELDS.items()}
    return project(
        parsed.filter(f"route IS NULL OR route = '{QUOTE}'"),
        *FRAME_COLUMNS,
        readable="route IS NOT NULL",
        conid=f"nvl2(route, {parse_integer('body.conid')}, NULL)",
        **fields,
    )


def _group_quotes_by_contract(frames: DataFrame) -> tuple[DataFrame, OrderedGroups]:
    groups = OrderedGroups.fit(
        frames, CONTRACT_KEY, ["frame_id"], prepare=_parse_quotes
    )
    return _parse_quotes(deduplicate_by_id(frames, "frame_id")), groups


def forward_fill_quotes(frames: DataFrame) -> DataFrame:
    """Forward-fill missing quote fields per contract, in arrival order.

    Malformed frames are retained so they can be reported.
    """
    quotes, groups = _group_quotes_by_contract(frames)
    # Sliced groups scan their input twice, and materializing is cheaper than parsing again.
    return groups.running(
        materialize(quotes) if groups.cuts else quotes, last=QUOTE_FIELDS
    )


def forward_fill_quotes_incremental(
    frames: DataFrame, known: DataFrame | None
) -> DataFrame:
    """Forward-fill quote fields for one micro-batch, as in ``forward_fill_quotes``.

    ``known`` is the ``last_quotes`` state from previous batches, if any. It is used to fill fields
    not yet seen in this batch and to filter out redelivered frames.
    """
    quotes, groups = _group_quotes_by_contract(frames)
    if known is None:
        return groups.running(quotes, last=QUOTE_FIELDS)
    previous_state = project(
        known, *CONTRACT_KEY, known=f"struct(frame_id, {listed(QUOTE_FIELDS)})"
    )
    new_quotes = lookup_join(quotes, previous_state, CONTRACT_KEY, "left").filter(
        "known IS NULL OR frame_id > known.frame_id"
    )
    filled_quotes = groups.running(new_quotes, last=QUOTE_FIELDS)
    return derive(
        filled_quotes,
        **{name: f"coalesce({name}, known.{name})" for name in QUOTE_FIELDS},
    ).drop("known")


def quotes_behind(frames: DataFrame, known: DataFrame) -> DataFrame:
    """Return the late or redelivered frames that ``forward_fill_quotes_incremental`` filters out.

    Their IDs are at or below the contract's last seen frame ID in ``known``.
    """
    with_last_seen = lookup_join(
        _parse_quotes(frames),
        project(known, *CONTRACT_KEY, seen_until="frame_id"),
        CONTRACT_KEY,
    )
    return project(
        with_last_seen.filter("frame_id <= seen_until"), *FRAME_COLUMNS, "seen_until"
    )


def last_quotes(carried: DataFrame) -> DataFrame:
    """Return the latest forward-filled quote for each contract."""
    quotes = project(
        carried.filter("conid IS NOT NULL"), *CONTRACT_KEY, "frame_id", *QUOTE_FIELDS
    )
    return last_by(quotes, CONTRACT_KEY, ["frame_id"])


def validate_quotes(carried: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add the symbol code, parsed values and a rejection ``reason`` for invalid quotes."""
    parsed = evaluate_once(
        lookup_join(carried, symbols, ["conid"], "left"),
        price=parse_decimal("price_text"),
        size=parse_decimal("size_text"),
        millis=parse_decimal("time_text"),
        open_interest=parse_open_interest("interest_text"),
    )
    reason = first_matching_reason(
        unreadable="NOT readable",
        no_conid="conid IS NULL",
        unlisted="symbol_code IS NULL",
        incomplete=" OR ".join(
            f"{name} IS NULL" for name in QUOTE_FIELDS if name != "interest_text"
        ),
        bad_number="""price IS NULL OR size IS NULL OR tick_time IS NULL
            OR (open_interest IS NULL AND interest_text IS NOT NULL)""",
    )
    validated = derive(
        derive(parsed, tick_time=from_epoch_millis("millis")), reason=reason
    )
    return derive(validated, frame="nvl2(reason, frame, NULL)").drop(
        "millis", "readable"
    )


def quotes_to_ticks(
    validated: DataFrame, *extra_columns: str, exchange: str = WEB_EXCHANGE
) -> DataFrame:
    """Convert valid quotes to tick category rows, retaining ``frame_id`` and ``extra_columns``."""
    valid_quotes = derive(
        validated.filter("reason IS NULL"), ingestion_time="received_at"
    )
    constants = {
        "exchange_code": exchange,
        "open_interest_unit": OPEN_INTEREST_UNIT,
        **BROKER_CONSTANTS,
    }
    return to_category_events(
        valid_quotes, TICKS, "frame_id", *extra_columns, **constants
    )


def get_rejected_frames(validated: DataFrame) -> DataFrame:
    """Return rejected quote or ladder frames with their raw payload and rejection reason."""
    return project(
        validated.filter("reason IS NOT NULL"), *FRAME_COLUMNS, "conid", "reason"
    )


def parse_ladder_frames(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Parse and deduplicate depth frames, adding the symbol, entries (``steps``) and any rejection ``reason``."""
    steps_schema = (
        "data: array<struct<row: string, price: string, ask: string, bid: string>>"
    )
    parsed = _parse_frames(
        frames.filter(_route_prefilter(LADDER)), "conid: string", steps_schema
    )
    fields = {"conid": parse_integer("body.conid"), "steps": "body.data"}
    ladders = project(parsed.filter(f"route = '{LADDER}'"), *FRAME_COLUMNS, **fields)
    reason = first_matching_reason(
        no_conid="conid IS NULL",
        unlisted="symbol_code IS NULL",
        no_ladder="steps IS NULL",
    )
    return derive(
        lookup_join(deduplicate_by_id(ladders, "frame_id"), symbols, ["conid"], "left"),
        reason=reason,
    )


def validate_ladders(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Parse depth ladders into ``asks`` and ``bids``, best price first, with any rejection ``reason``.

    Each ladder is a full order book snapshot whose rows have a price and an ``ask`` or ``bid`` size.
    Rows with neither size are empty price levels.
    """

    def build_side_expr(side: str, ascending: bool) -> str:
        level = record(
            price=parse_decimal("step.price"),
            size=parse_decimal(f"replace(step.{side}, ',', '')"),
        )
        return f"sort_array(transform(filter(steps, step -> step.{side} != ''), step -> {level}), {ascending})"

    sides = evaluate_once(
        parse_ladder_frames(frames, symbols),
        asks=build_side_expr("ask", True),
        bids=build_side_expr("bid", False),
    )
    bad_number = first_matching_reason(
        bad_number="exists(asks || bids, level -> level.price IS NULL OR level.size IS NULL)"
    )
    return derive(sides, reason=f"coalesce(reason, {bad_number})").drop("steps")


def ladders_to_book_rows(
    validated: DataFrame, exchange: str = WEB_EXCHANGE
) -> DataFrame:
    """Explode valid ladders into one depth category row per side and level, retaining ``frame_id``.

    A stored level stays in effect until its next update, so each ladder is padded with empty levels
    to its contract's maximum depth so far. Ladders have no event time, so arrival time is used.
    """
    valid_ladders = validated.filter("reason IS NULL").drop("frame")
    ladders = derive(valid_ladders, max_level="greatest(size(asks), size(bids), 1)")
    ladders = OrderedGroups.fit(ladders, CONTRACT_KEY, ["frame_id"]).running(
        ladders, greatest=["max_level"]
    )
    sides = project(
        ladders, "*", "stack(2, 'ask', asks, 'bid', bids) AS (side, levels)"
    )
    levels = derive(
        derive(sides, level="explode(sequence(1, max_level))"),
        price="coalesce(try_element_at(levels, level).price, 0D)",
        size="coalesce(try_element_at(levels, level).size, 0D)",
        ingestion_time="received_at",
        l2_time="received_at",
    )
    return to_category_events(
        levels, BOOK_LEVELS, "frame_id", exchange_code=exchange, **BROKER_CONSTANTS
    )
