"""Reconstruct order books by replaying insert, update and delete operations.

Operations move levels by position, regardless of their contents. The net effect of a sequence of
operations can therefore be computed without the opening book: each slot ends up with either a
level written by the sequence or the contents of some opening slot. This allows a hot symbol to be
replayed in parallel slices. The first pass computes each slice's effect, the effects are composed
into opening books, and the second pass replays each slice from its opening book.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tapehouse.categories import (
    BOOK_DEPTH,
    BOOK_LEVELS,
    BROKER_CONSTANTS,
    SOURCE_COLUMN,
)
from tapehouse.functions.codes import ASK, BID, side_name
from tapehouse.functions.numbers import parse_size
from tapehouse.functions.sqltext import first_matching_reason, listed
from tapehouse.operators import book_steps
from tapehouse.operators.book_steps import (
    CLEAR,
    DELETE,
    INSERT,
    LEVELS_SCHEMA,
    SKIP,
    UPDATE,
)
from tapehouse.operators.feed_gate import (
    FEED_KEY,
    GATE_COLUMNS,
    closing_states,
    group_events_by_feed,
    apply_feed_gate,
    resume_from_states,
)
from tapehouse.operators.ordered import SLICE, OrderedGroups
from tapehouse.operators.rows import (
    to_category_events,
    deduplicate_by_id,
    derive,
    project,
    union_by_name,
)
from tapehouse.runtime import materialize

OPERATION_COLUMNS = (
    "received_at",
    "operation",
    "side",
    "book_position",
    "price",
    "size",
)


def invalid_operation_reason(depth: int = BOOK_DEPTH) -> str:
    """Return a SQL expression giving the reason an operation is invalid for any book, or null if it is valid."""
    return first_matching_reason(
        unreadable_size=f"{parse_size('size')} IS NULL",
        bad_operation=f"operation IS NULL OR operation NOT IN ({INSERT}, {UPDATE}, {DELETE})",
        bad_side=f"side IS NULL OR side NOT IN ({ASK}, {BID})",
        bad_position=f"book_position IS NULL OR book_position < 0 OR book_position >= {depth}",
        bad_price=f"operation != {DELETE} AND (price IS NULL OR isnan(price) OR price < 0)",
        negative_size=f"operation != {DELETE} AND try_cast(size AS double) < 0",
    )


def find_invalid_operations(events: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Return the depth operations that are invalid regardless of feed state."""
    operations = events.filter("leg = 'depth' AND kind = 'data'")
    validated = project(
        operations,
        "event_id",
        "symbol_code",
        *OPERATION_COLUMNS,
        reason=invalid_operation_reason(depth),
    )
    return deduplicate_by_id(validated.filter("reason IS NOT NULL"), "event_id")


def replay(
    events: DataFrame,
    *extra_columns: str,
    depth: int = BOOK_DEPTH,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Apply each symbol's depth events in order, returning one row per distinct event.

    Adds ``levels``, the levels an event changed starting at ``book_position``, and ``reason`` for
    operations that emit none. An insert or delete that leaves its side out of order or with a gap
    is not emitted, but is still applied to the book.

    Args:
        events: socket events.
        extra_columns: additional event columns to return.
        depth: levels per side.
        opening: the ``closing_books`` of earlier events to resume from. Events up to those ids
            are excluded; ``feed_gate.events_behind`` lists them.
    """
    events = project(
        events.filter("leg = 'depth'"),
        *GATE_COLUMNS,
        *OPERATION_COLUMNS,
        *extra_columns,
    )
    feeds = group_events_by_feed(events)
    events = resume_from_states(
        derive(events, book=f"CAST(NULL AS {LEVELS_SCHEMA})"), opening
    )
    steps = _events_to_steps(feeds.sliced(apply_feed_gate(events, feeds)), depth)
    if feeds.cuts:
        steps = materialize(steps)
        steps = union_by_name([steps, _build_opening_steps(steps, feeds, depth)])
    return _replay_steps(steps, feeds, depth)


def get_changed_levels(replayed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per emitted level. Levels are zero-based, and an empty level is all zeros."""
    columns = dict.fromkeys(
        ["event_id", "symbol_code", "side", "book_position", *extra_columns]
    )
    levels = project(replayed, *columns, "posexplode(levels) AS (deeper, written)")
    return project(
        levels,
        "event_id",
        "book_position + deeper AS level",
        "symbol_code",
        "side",
        "written.*",
        *extra_columns,
    )


def get_rejected_operations(replayed: DataFrame) -> DataFrame:
    """Return the operations that emitted no levels, with their rejection reason."""
    return replayed.filter("reason IS NOT NULL").drop("levels", "book")


def closing_books(replayed: DataFrame) -> DataFrame:
    """Return each symbol's final state as a control event containing the ``book``."""
    return closing_states(replayed.filter("book IS NOT NULL"), "book")


def book_rows(
    replayed: DataFrame, component: str, depth: int = BOOK_DEPTH
) -> DataFrame:
    """Convert changed levels to ``BOOK_LEVELS`` rows, timestamped by the event that changed them."""
    levels = derive(
        get_changed_levels(replayed, SOURCE_COLUMN, "received_at"),
        side=side_name("side"),
        level="level + 1",
        max_level=str(depth),
        l2_time="received_at",
        ingestion_time="received_at",
    )
    constants = {
        "component_instance_name": component,
        "exchange_code": None,
        **BROKER_CONSTANTS,
    }
    return to_category_events(levels, BOOK_LEVELS, "event_id", **constants)


def _events_to_steps(gated_events: DataFrame, depth: int) -> DataFrame:
    """Map each event to a book action. Timestamps become epoch values to avoid time zone conversion."""
    validated = derive(
        gated_events,
        reason=f"IF(outcome = 'passed', {invalid_operation_reason(depth)}, 'feed_' || outcome)",
    )
    return derive(
        validated,
        action=f"IF(outcome = 'passed' AND reason IS NULL, operation, IF(outcome = 'reset', {CLEAR}, {SKIP}))",
        quantity="coalesce(try_cast(size AS double), 0D)",
        millis="unix_millis(received_at)",
        received_at="unix_micros(received_at)",
    ).drop("outcome", "kind")


def _build_opening_steps(
    steps: DataFrame, feeds: OrderedGroups, depth: int
) -> DataFrame:
    """Build a synthetic step containing the opening book for each slice of a hot symbol."""
    book_schema = f"symbol_code string, leg string, {SLICE} int, book {LEVELS_SCHEMA}"

    def compute_effect(slice_steps: pa.Table) -> pa.Table:
        return book_steps.compute_slice_effect(slice_steps, [*FEED_KEY, SLICE], depth)

    def compose_effects(symbol_effects: pa.Table) -> pa.Table:
        return book_steps.compute_opening_books(symbol_effects.sort_by(SLICE))

    slices = project(
        feeds.of_cut_keys(steps), *feeds.parts, *book_steps.STEP_COLUMNS
    ).groupBy(*feeds.parts)
    effects = slices.applyInArrow(
        compute_effect, f"{book_schema}, origins array<bigint>"
    )
    return derive(
        effects.groupBy(*FEED_KEY).applyInArrow(compose_effects, book_schema),
        action=str(SKIP),
    )


def _replay_steps(steps: DataFrame, feeds: OrderedGroups, depth: int) -> DataFrame:
    passthrough_types = dict(
        steps.drop(SLICE, "action", "quantity", "millis", "book").dtypes
    )

    def replay_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return book_steps.apply_steps(
            pa.Table.from_batches(batches), list(passthrough_types), depth
        )

    output_types = passthrough_types | {
        "levels": LEVELS_SCHEMA,
        "breaks_order": "boolean",
        "book": LEVELS_SCHEMA,
    }
    replayed = steps.groupBy(*feeds.parts).applyInArrow(
        replay_slice, listed(" ".join(column) for column in output_types.items())
    )
    return derive(
        replayed.filter("event_id IS NOT NULL"),
        received_at="timestamp_micros(received_at)",
        reason="IF(breaks_order, 'breaks_order', reason)",
    ).drop("breaks_order")
