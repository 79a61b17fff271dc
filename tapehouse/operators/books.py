"""Queries over stored order books, where each row updates one level and is valid until that level's next row."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapehouse.categories import BOOK_LEVEL_KEY, INSTRUMENT_KEY
from tapehouse.functions.clock import parse_iso_datetime
from tapehouse.functions.numbers import all_finite
from tapehouse.functions.sqltext import listed, literal, over
from tapehouse.operators import book_levels
from tapehouse.operators.bars import OPEN_INTEREST_COLUMNS
from tapehouse.operators.ordered import IS_OVERLAP, SLICE, OrderedGroups, asof_join
from tapehouse.operators.rows import (
    aggregate,
    derive,
    deduplicate_events,
    last_by,
    lookup_join,
    project,
    union_by_name,
)
from tapehouse.operators.trades import TRUNCATED_QUOTE_COLUMNS, get_finite_trades
from tapehouse.runtime import materialize

SIDES = ("bid", "ask")
LEVEL_ORDER = ("l2_time", "arrival_id")
LEVEL_IN_RANGE = "(level >= 1 AND level <= max_level)"
IS_VALID_LEVEL = (
    f"{all_finite('price', 'size')} AND side IN ('bid', 'ask') AND {LEVEL_IN_RANGE}"
)


def get_valid_levels(levels: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate events and keep those with finite values, a known side and an in-range level."""
    columns = [
        "event_ref",
        *BOOK_LEVEL_KEY,
        "max_level",
        *LEVEL_ORDER,
        "price",
        "size",
        *extra_columns,
    ]
    return deduplicate_events(project(levels, *columns)).filter(IS_VALID_LEVEL)


def latest_levels(usable: DataFrame) -> DataFrame:
    """Return the latest row for each level by event time."""
    return last_by(usable, BOOK_LEVEL_KEY, LEVEL_ORDER)


def get_latest_levels(levels: DataFrame) -> DataFrame:
    """Return the latest valid levels in the store's output schema, with sizes truncated to integers."""
    valid_levels = get_valid_levels(
        levels, "ingestion_time", "price_unit", "size_unit", *OPEN_INTEREST_COLUMNS
    ).drop("event_ref")
    level_columns = [
        *INSTRUMENT_KEY,
        "side",
        "bigint(level) AS level",
        "bigint(max_level) AS max_level",
    ]
    return project(
        latest_levels(valid_levels),
        *level_columns,
        "ingestion_time",
        *LEVEL_ORDER,
        *TRUNCATED_QUOTE_COLUMNS,
        *OPEN_INTEREST_COLUMNS,
    )


def snapshot_at(levels: DataFrame, as_of: str | datetime) -> DataFrame:
    """Return the latest valid row for each level at or before ``as_of``."""
    return latest_levels(
        get_valid_levels(levels).filter(
            f"l2_time <= {literal(parse_iso_datetime(as_of))}"
        )
    )


def _with_opening_levels(usable: DataFrame, books: OrderedGroups) -> DataFrame:
    """Split books into slices and seed each slice with overlap rows for the levels in effect at its start."""
    if not books.cuts:
        return derive(usable, **{IS_OVERLAP: "false"})
    rows = materialize(books.sliced(usable))
    closing = last_by(books.of_cut_keys(rows), [*BOOK_LEVEL_KEY, SLICE], LEVEL_ORDER)
    closing = lookup_join(
        closing, aggregate(closing, books.keys, last_slice=f"max({SLICE})"), books.keys
    )
    overlap = derive(
        closing,
        reach=f"coalesce(lead({SLICE}) {over(BOOK_LEVEL_KEY, [SLICE])}, last_slice)",
    )
    overlap = derive(
        overlap.filter(f"reach > {SLICE}"),
        **{SLICE: f"explode(sequence({SLICE} + 1, reach))"},
    )
    return union_by_name(
        [
            derive(rows, **{IS_OVERLAP: "false"}),
            project(overlap, *rows.columns, **{IS_OVERLAP: "true"}),
        ]
    )


def _compute_book_metrics(
    levels: DataFrame, keys: Sequence[str], metrics_fn: Callable, metrics_schema: str
) -> DataFrame:
    """Return one row per key and ``l2_time`` with the output of ``metrics_fn`` for the book state at that time."""

    def compute_slice_metrics(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in LEVEL_ORDER])
        times = rows["l2_time"].cast(pa.int64()).to_numpy()
        emit_mask = (
            np.append(times[1:] != times[:-1], True) & ~rows[IS_OVERLAP].to_numpy()
        )
        key_columns = {name: rows[name] for name in keys} | {
            "l2_time": pa.array(times, pa.timestamp("us", "UTC"))
        }
        return pa.table(key_columns | metrics_fn(rows)).filter(emit_mask)

    books = OrderedGroups.fit(levels, keys, ["l2_time"])
    slices = _with_opening_levels(
        get_valid_levels(levels).drop("event_ref", "max_level"), books
    ).groupBy(*books.parts)
    return slices.applyInArrow(
        compute_slice_metrics,
        listed(
            [*[f"{key} string" for key in keys], "l2_time timestamp", metrics_schema]
        ),
    )


def features(levels: DataFrame) -> DataFrame:
    """Compute best prices, mid, spread, depth and imbalance after each book update.

    Only levels with a positive price and size are included. Depth weights each size by 1 / level.
    """
    metrics_schema = listed(
        f"best_{side} double, {side}_depth double" for side in SIDES
    )
    metrics = _compute_book_metrics(
        levels, INSTRUMENT_KEY, book_levels.quotes_and_depths, metrics_schema
    )
    return derive(
        derive(
            metrics, **{f"best_{side}": f"nullif(best_{side}, 0D)" for side in SIDES}
        ),
        mid="(best_bid + best_ask) / 2",
        spread="best_ask - best_bid",
        imbalance="try_divide(bid_depth, bid_depth + ask_depth)",
    )


def faulty_sides(levels: DataFrame) -> DataFrame:
    """Return the times at which a side had a price inversion (``out_of_order``) or a gap (``has_hole``)."""
    metrics_schema = "out_of_order boolean, has_hole boolean, filled_levels int"
    checks = _compute_book_metrics(
        levels, [*INSTRUMENT_KEY, "side"], book_levels.faults, metrics_schema
    )
    return checks.filter("out_of_order OR has_hole")


def join_best_quotes_to_trades(ticks: DataFrame, levels: DataFrame) -> DataFrame:
    """As-of join each trade to the prevailing level 1 bid and ask."""

    def build_quote_expr(side: str) -> str:
        return f"IF(side = '{side}', struct(price AS {side}_price, size AS {side}_size, l2_time AS {side}_time), NULL)"

    events = deduplicate_events(
        project(levels, "event_ref", *BOOK_LEVEL_KEY, *LEVEL_ORDER, "price", "size")
    )
    best_quotes = derive(
        events.filter(f"level = 1 AND {all_finite('price', 'size')}"),
        bid=build_quote_expr("bid"),
        ask=build_quote_expr("ask"),
    )
    joined = asof_join(
        get_finite_trades(ticks),
        best_quotes,
        INSTRUMENT_KEY,
        "tick_time",
        "l2_time",
        SIDES,
        like=(ticks, levels.filter("level = 1")),
    )
    return project(
        joined,
        "event_ref",
        *INSTRUMENT_KEY,
        "tick_time",
        "price",
        "size",
        "bid.*",
        "ask.*",
    )
