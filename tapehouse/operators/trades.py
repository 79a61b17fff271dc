"""Views of the tick store: valid trades, latest trades, time ranges, changes and merged histories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tapehouse.categories import INSTRUMENT_KEY, SOURCE_COLUMN, TICKS, EventCategory
from tapehouse.functions.clock import parse_iso_datetime
from tapehouse.functions.numbers import all_finite, truncate_to_long
from tapehouse.functions.sqltext import listed, literal, is_in
from tapehouse.operators.ordered import OrderedGroups
from tapehouse.operators.rows import (
    aggregate,
    deduplicate_by_id,
    deduplicate_events,
    first_by,
    last_by,
    project,
    union_by_name,
)

TRADE_ORDER = ("tick_time", "arrival_id")
STORED_TICK_COLUMNS = ("arrival_id", *TICKS.columns)
TRUNCATED_QUOTE_COLUMNS = (
    "price",
    "price_unit",
    f"{truncate_to_long('size')} AS size",
    "size_unit",
)


def get_finite_trades(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate events and keep those with a finite price and size.

    Returns ``event_ref``, the instrument key, the sort columns, price, size and ``extra_columns``.
    """
    columns = [
        "event_ref",
        *INSTRUMENT_KEY,
        *TRADE_ORDER,
        "price",
        "size",
        *extra_columns,
    ]
    return deduplicate_events(project(ticks, *columns)).filter(
        all_finite("price", "size")
    )


def group_trades_by_instrument(ticks: DataFrame) -> OrderedGroups:
    """Group trades by instrument, ordered by event time."""
    return OrderedGroups.fit(ticks, INSTRUMENT_KEY, TRADE_ORDER)


def latest_trades(trades: DataFrame) -> DataFrame:
    """Return each instrument's latest trade by event time, so late data never replaces a newer trade."""
    return last_by(trades, INSTRUMENT_KEY, TRADE_ORDER)


def build_latest_trades_view(ticks: DataFrame) -> DataFrame:
    """Build the store's view of the latest valid trades, with sizes truncated to integers."""
    valid_trades = get_finite_trades(
        ticks, "ingestion_time", "price_unit", "size_unit"
    ).drop("event_ref")
    return project(
        latest_trades(valid_trades),
        *INSTRUMENT_KEY,
        "ingestion_time",
        *TRADE_ORDER,
        *TRUNCATED_QUOTE_COLUMNS,
    )


def get_changed_trades(ticks: DataFrame) -> DataFrame:
    """Return trades whose price, size or open interest differs from the instrument's previous trade."""
    groups = group_trades_by_instrument(ticks)
    is_unchanged = " AND ".join(
        f"{name} <=> lag({name}) {groups.window()}"
        for name in ("price", "size", "open_interest")
    )
    return (
        groups.trailing(get_finite_trades(ticks, "open_interest"), 1, same=is_unchanged)
        .filter("NOT same")
        .drop("same")
    )


def get_most_recent_ticks(ticks: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` distinct rows with the latest tick times, ranked by ``recency`` starting at 1."""
    # These rows fall within the last `limit` seconds that have ticks. Finding those seconds reads one
    # column, and lets Parquet statistics skip nearly all of the table before deduplication.
    seconds = (
        project(ticks, second="unix_seconds(tick_time)")
        .distinct()
        .orderBy("second", ascending=False)
    )
    cutoff = min((row.second for row in seconds.limit(limit).collect()), default=0)
    recent_ticks = deduplicate_by_id(
        project(
            ticks.filter(f"tick_time >= timestamp_seconds({cutoff})"),
            *STORED_TICK_COLUMNS,
        )
    )
    top_ticks = recent_ticks.orderBy(*TRADE_ORDER, ascending=False).limit(limit)
    ranking = f"sort_array(collect_list(struct({listed(TRADE_ORDER)}, struct({listed(STORED_TICK_COLUMNS)}) AS tick)), false)"
    ranked = project(
        aggregate(top_ticks, [], ranking=ranking),
        "posexplode(ranking) AS (place, entry)",
    )
    return project(ranked, "place + 1 AS recency", "entry.tick.*")


def filter_by_symbols_and_time(
    rows: DataFrame,
    source: str,
    identifiers: str | Sequence[str],
    start: str | datetime,
    end: str | datetime,
    category: EventCategory = TICKS,
) -> DataFrame:
    """Filter to the given source and symbols between ``start`` and ``end``, inclusive.

    On a date-partitioned table, partitions outside the range are pruned.
    """
    start = parse_iso_datetime(start)
    end = parse_iso_datetime(end)
    conditions = [
        f"{SOURCE_COLUMN} = {literal(source)}",
        is_in(
            category.identifier,
            [identifiers] if isinstance(identifiers, str) else identifiers,
        ),
        f"{category.time} BETWEEN {literal(start)} AND {literal(end)}",
    ]
    if category.date in rows.columns:
        conditions.append(
            f"{category.date} BETWEEN {literal(start.date())} AND {literal(end.date())}"
        )
    return rows.filter(" AND ".join(conditions))


def deduplicate_with_counts(ticks: DataFrame) -> DataFrame:
    """Keep each event's earliest arrival, with its total number of occurrences in ``copies``."""
    weighted_ticks = project(
        ticks,
        *STORED_TICK_COLUMNS,
        stands_for="coalesce(copies, 1L)" if "copies" in ticks.columns else "1L",
    )
    return project(
        first_by(
            weighted_ticks, ["event_ref"], ["arrival_id"], copies="sum(stands_for)"
        ),
        *STORED_TICK_COLUMNS,
        "copies",
    )


def merge_historical_and_realtime(
    historical: DataFrame, realtime: DataFrame, category: EventCategory = TICKS
) -> DataFrame:
    """Merge both stores into one row per event, preferring the historical row, and add ``found_in``.

    Columns are matched by name, so either store may have extra columns or a different column order.
    """
    columns = ["arrival_id", *category.columns]
    combined = union_by_name(
        [
            project(historical, *columns, is_live="false"),
            project(realtime, *columns, is_live="true"),
        ]
    )
    found_in = "CASE WHEN every(is_live) THEN 'realtime' WHEN bool_or(is_live) THEN 'both' ELSE 'historical' END"
    return project(
        first_by(combined, ["event_ref"], ["is_live", "arrival_id"], found_in=found_in),
        *columns,
        "found_in",
    )
