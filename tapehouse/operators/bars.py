"""OHLCV bar aggregation. Each trade becomes a single-tick bar, and finer bars are merged into coarser ones."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapehouse.categories import INSTRUMENT_KEY
from tapehouse.functions.clock import bucket_start, micros_between, plus_seconds
from tapehouse.functions.numbers import truncate_to_long
from tapehouse.functions.sqltext import array_literal
from tapehouse.operators.rows import aggregate, derive, project

OPEN_INTEREST_COLUMNS = ("open_interest", "open_interest_unit")
OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")
BAR_TIME_COLUMNS = ("bar_start_time", "bar_end_time")

# Sort keys of the trades that set a bar's open, close and open interest.
_POSITION_AGGREGATES = {
    "opened_at": "min(opened_at)",
    "closed_at": "max(closed_at)",
    "interest_at": "max(interest_at)",
}

_BAR_AGGREGATES = {
    "open": "min_by(open, opened_at)",
    "high": "max(high)",
    "low": "min(low)",
    "close": "max_by(close, closed_at)",
    "volume": "try_sum(volume)",
    "open_interest": "max_by(open_interest, interest_at)",
    "open_interest_unit": "max_by(open_interest_unit, interest_at)",
    "tick_count": "sum(tick_count)",
}


def _with_positions(input_bars: DataFrame, sort_key: str) -> DataFrame:
    open_interest = "open_interest" if "open_interest" in input_bars.columns else "NULL"
    return derive(
        input_bars,
        opened_at=sort_key,
        closed_at=sort_key,
        interest_at=f"nvl2({open_interest}, {sort_key}, NULL)",
    )


def _to_single_tick_bars(trades: DataFrame, id_column: str = "arrival_id") -> DataFrame:
    prices = dict.fromkeys(("open", "high", "low", "close"), "price")
    ticks = project(
        trades,
        "*",
        **prices,
        bar_start_time="tick_time",
        volume=truncate_to_long("size"),
        tick_count="1L",
    )
    return _with_positions(ticks, f"struct(tick_time, {id_column} AS id)")


def _merge_bars(
    input_bars: DataFrame, durations: Sequence[int], **extra_aggs: str
) -> DataFrame:
    """Merge finer bars into bars of each duration in a single shuffle."""
    duration = (
        f"explode({array_literal(durations)})"
        if len(durations) > 1
        else str(durations[0])
    )
    start = bucket_start("bar_start_time", "duration_seconds")
    return _merge_aligned_bars(
        derive(derive(input_bars, duration_seconds=duration), bar_start_time=start),
        **extra_aggs,
    )


def _merge_aligned_bars(input_bars: DataFrame, **extra_aggs: str) -> DataFrame:
    input_columns = input_bars.columns
    aggs = {
        name: expr for name, expr in _BAR_AGGREGATES.items() if name in input_columns
    }
    # Put the time key first because the sort starts by comparing a prefix of the first key only.
    merged = aggregate(
        input_bars,
        ["bar_start_time", *INSTRUMENT_KEY, "duration_seconds"],
        **aggs,
        **extra_aggs,
    )
    end = f"{plus_seconds('bar_start_time', 'duration_seconds')} AS bar_end_time"
    return project(
        merged,
        *INSTRUMENT_KEY,
        "duration_seconds",
        "bar_start_time",
        end,
        *aggs,
        *extra_aggs,
    )


def bars(trades: DataFrame, seconds: int) -> DataFrame:
    """Aggregate trades into epoch-aligned bars per instrument (start inclusive, end exclusive).

    Bars include the last non-null open interest if the trades have that column.
    """
    return _merge_bars(_to_single_tick_bars(trades), [seconds])


def roll_up(input_bars: DataFrame, *durations: int) -> DataFrame:
    """Roll bars up to longer durations, counting the input bars of each in ``finer_bars``."""
    return _merge_bars(
        _with_positions(input_bars, "bar_start_time"), durations, finer_bars="count(*)"
    )


def candles(trades: DataFrame, durations: Sequence[int]) -> DataFrame:
    """Build bars of several durations, aggregating the trades once at the durations' greatest common divisor."""
    base_bars = bars(trades, math.gcd(*durations))
    return (
        roll_up(base_bars, *durations).drop("finer_bars")
        if len(durations) > 1
        else base_bars
    )


def build_partial_bars(
    trades: DataFrame, durations: Sequence[int], id_column: str = "arrival_id"
) -> DataFrame:
    """Aggregate a subset of trades into partial bars that ``combine_partial_bars`` can merge."""
    return _merge_bars(
        _to_single_tick_bars(trades, id_column), durations, **_POSITION_AGGREGATES
    )


def combine_partial_bars(partials: DataFrame) -> DataFrame:
    """Merge partial bars into one per instrument and interval, regardless of trade arrival order."""
    return _merge_aligned_bars(partials, **_POSITION_AGGREGATES)


def is_late(tolerance_seconds: float) -> str:
    """Return a SQL predicate for ticks whose ingestion delay exceeds the tolerance for live bars."""
    return f"({micros_between('tick_time', 'ingestion_time')} > {round(tolerance_seconds * 1e6)})"


def bars_with_lateness(
    trades: DataFrame, seconds: int, tolerance_seconds: float
) -> DataFrame:
    """Build bars with a ``late_ticks`` count, plus the volume and close excluding late ticks."""
    return _merge_bars(
        _to_single_tick_bars(derive(trades, late=is_late(tolerance_seconds))),
        [seconds],
        late_ticks="count_if(late)",
        volume_before="try_sum(volume) FILTER (WHERE NOT late)",
        close_before="max_by(close, closed_at) FILTER (WHERE NOT late)",
    )
