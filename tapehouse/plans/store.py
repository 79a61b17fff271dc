"""Analyst-facing queries on the realtime store: bars, latest values, range scans, order books and indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapehouse.categories import BASE_CATEGORIES, BOOK_LEVEL_KEY, INSTRUMENT_KEY, TICKS
from tapehouse.functions.clock import HOUR, MINUTE
from tapehouse.operators import books, indicators, trades
from tapehouse.operators.bars import (
    BAR_TIME_COLUMNS,
    OHLCV_COLUMNS,
    OPEN_INTEREST_COLUMNS,
    bars,
    roll_up,
)
from tapehouse.operators.rows import deduplicate_by_id, project, union_by_name
from tapehouse.runtime import resolve_job_folder
from tapehouse.sources.inputs import read
from tapehouse.sources.table import BAR_LAYOUT, output_table, store_layout
from tapehouse.store import RealtimeStore
from tapehouse.streaming.replay import replay


def serve_realtime_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = "2025-03-06 15:00",
    end: str = "2025-03-06 16:00",
    loads: int = 2,
    poll_seconds: float = 0,
) -> DataFrame:
    """Ingest the buffer into the store, update its derived tables, and return a summary per instrument.

    The tables can then be queried by name with ``spark.sql``, and other jobs can use the store's path as ``data_dir``.
    """
    store = RealtimeStore(spark, resolve_job_folder(spark, out_dir, "realtime_store"))
    replay(store, data_dir, "buffer_records", loads=loads, poll_seconds=poll_seconds)
    return store.overview(start, end).drop("book_rows")


def _build_second_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars(
        trades.get_finite_trades(
            read(spark, data_dir, "ticks"), *OPEN_INTEREST_COLUMNS
        ),
        1,
    )


def bars_1s(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the table of one-second price bars per source and symbol."""
    table = output_table(spark, out_dir, "bars_1s", BAR_LAYOUT).replace(
        _build_second_bars(spark, data_dir)
    )
    return project(
        table.read(),
        *INSTRUMENT_KEY,
        *BAR_TIME_COLUMNS,
        *OHLCV_COLUMNS,
        *OPEN_INTEREST_COLUMNS,
    )


def rollup_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll up one-second bars into minute bars, then the stored minute bars into hour bars."""
    second_bars = _build_second_bars(spark, data_dir)
    minute_bars = (
        output_table(spark, out_dir, "bars_1m", BAR_LAYOUT)
        .replace(roll_up(second_bars, MINUTE))
        .read()
    )
    hour_bars = (
        output_table(spark, out_dir, "bars_1h", BAR_LAYOUT)
        .replace(roll_up(minute_bars, HOUR))
        .read()
    )
    columns = [
        *INSTRUMENT_KEY,
        "duration_seconds",
        *BAR_TIME_COLUMNS,
        *OHLCV_COLUMNS,
        *OPEN_INTEREST_COLUMNS,
        "finer_bars",
    ]
    return project(union_by_name([minute_bars, hour_bars]), *columns)


def market_trades_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trade for each source and symbol."""
    return trades.build_latest_trades_view(read(spark, data_dir, "ticks")).drop(
        "arrival_id"
    )


def latest_n_ticks(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` most recent ticks in the store."""
    return trades.get_most_recent_ticks(read(spark, data_dir, "ticks"), count)


def scan_symbol_time_range(
    spark: SparkSession,
    data_dir: str,
    source: str = "broker_web_stream",
    symbols: Sequence[str] = ("QZOH25",),
    start: str = "2025-02-27 15:00",
    end: str = "2025-03-03 15:30",
) -> DataFrame:
    """Return ticks for the given symbols within an inclusive UTC time range."""
    ticks = trades.filter_by_symbols_and_time(
        read(spark, data_dir, "ticks"), source, symbols, start, end
    )
    return deduplicate_by_id(project(ticks, *trades.STORED_TICK_COLUMNS))


def changed_only_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to ticks where price, size or open interest changed."""
    return trades.get_changed_trades(read(spark, data_dir, "ticks")).drop("arrival_id")


def book_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each order book level, including cleared levels."""
    return books.get_latest_levels(read(spark, data_dir, "book_levels")).drop(
        "arrival_id"
    )


def book_snapshot_at(
    spark: SparkSession, data_dir: str, moment: str = "2025-03-03 15:30"
) -> DataFrame:
    """Reconstruct every order book as of a UTC timestamp."""
    snapshot = books.snapshot_at(read(spark, data_dir, "book_levels"), moment)
    return project(snapshot, *BOOK_LEVEL_KEY, "price", "size", "l2_time")


def book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute best bid and ask, mid price, spread and depth imbalance after each order book update."""
    columns = [
        "best_bid",
        "best_ask",
        "mid",
        "spread",
        "bid_depth",
        "ask_depth",
        "imbalance",
    ]
    return project(
        books.features(read(spark, data_dir, "book_levels")),
        *INSTRUMENT_KEY,
        "l2_time",
        *columns,
    )


def asof_book_at_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the best bid and ask at trade time."""
    return books.join_best_quotes_to_trades(
        read(spark, data_dir, "ticks"), read(spark, data_dir, "book_levels")
    )


def tick_indicator_twin(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a denormalised table of ticks and their indicators to avoid a join at query time."""
    enriched_ticks = indicators.join_latest_indicators(
        read(spark, data_dir, "ticks"), read(spark, data_dir, "indicators")
    )
    table = output_table(
        spark, out_dir, f"{TICKS.topic}_indicators", store_layout(TICKS)
    )
    return table.replace(enriched_ticks).read().drop(TICKS.date)


def join_event_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each indicator to the tick, order book row or macro figure it was computed from."""
    base_events = {
        category.table: read(spark, data_dir, category.table)
        for category in BASE_CATEGORIES
    }
    joined = indicators.join_base_events(
        read(spark, data_dir, "indicators"), base_events
    )
    base_columns = [
        "base_table",
        "base_arrival_id",
        "base_identifier",
        "base_time",
        "base_value",
    ]
    return project(
        joined,
        "arrival_id",
        "category_schema_ref",
        "indicator_name",
        "indicator_value",
        *base_columns,
        "agrees",
    )
