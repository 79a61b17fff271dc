"""Rolling-window models over each instrument's last N trades."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapehouse.categories import INSTRUMENT_KEY, TICKS
from tapehouse.functions.sqltext import listed, literal
from tapehouse.operators.indicators import build_indicator_rows
from tapehouse.operators.ordered import IS_OVERLAP, OrderedGroups
from tapehouse.operators.rows import project
from tapehouse.operators.trades import get_finite_trades, group_trades_by_instrument

_REGRESSION_COLUMNS = ("slope", "intercept", "r2")
_TRADE_COLUMNS = ("event_ref", *INSTRUMENT_KEY, "tick_time")


def bollinger_bands(
    ticks: DataFrame, length: int = 30, num_std: float = 2
) -> DataFrame:
    """Return indicator rows for the ``length``-trade moving average and bands at ``num_std`` standard deviations."""
    return compute_bands_from_trades(
        get_finite_trades(ticks, "price_unit"),
        group_trades_by_instrument(ticks),
        length,
        num_std,
    )


def compute_bands_from_trades(
    trades: DataFrame,
    groups: OrderedGroups,
    length: int,
    num_std: float,
    affected_by: str = "",
) -> DataFrame:
    """Compute Bollinger Bands from valid trades. If ``affected_by`` is set, keep only windows with a matching trade."""
    window = groups.window(f"ROWS {length - 1} PRECEDING")
    is_full_window = f"lag(price, {length - 1}) {groups.window()} IS NOT NULL"
    rolling_stats = groups.trailing(
        trades,
        length - 1,
        is_wanted=(
            f"{is_full_window} AND bool_or({affected_by}) {window}"
            if affected_by
            else is_full_window
        ),
        mean=f"avg(price) {window}",
        band=f"{literal(num_std)} * stddev_pop(price) {window}",
    )
    prefix = f"bollinger_bands_{length}_{num_std:g}"
    band_exprs = {
        f"{prefix}_middle": "mean",
        f"{prefix}_upper": "mean + band",
        f"{prefix}_lower": "mean - band",
    }
    return build_indicator_rows(
        rolling_stats.where("is_wanted"),
        TICKS,
        band_exprs,
        unit="price_unit",
        component="bollinger_bands",
    )


def compute_rolling_trends(ticks: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Fit an OLS regression of price on time in seconds over every full rolling window of each length.

    Time and price are measured relative to each window's last trade. Window aggregates cannot do this
    and would lose precision for trades only milliseconds apart. All lengths are computed in one pass.
    """
    lengths = sorted(set(lengths))
    groups = group_trades_by_instrument(ticks)
    trades = groups.with_history(get_finite_trades(ticks).drop("size"), lengths[-1] - 1)
    sorted_trades = trades.repartition(*groups.parts).sortWithinPartitions(
        *groups.parts, *groups.order
    )
    schema = "event_ref string, source_system_name string, symbol_code string, tick_time timestamp, seen bigint, "
    schema += listed(
        f"{name}_{length} double" for length in lengths for name in _REGRESSION_COLUMNS
    )
    fitted_df = sorted_trades.mapInArrow(
        partial(_fit_batches, groups.parts, lengths), schema
    )
    stack_args = listed(
        listed([str(length), *[f"{name}_{length}" for name in _REGRESSION_COLUMNS]])
        for length in lengths
    )
    unpivoted_df = project(
        fitted_df,
        *_TRADE_COLUMNS,
        "seen",
        f"stack({len(lengths)}, {stack_args}) AS (window_ticks, {listed(_REGRESSION_COLUMNS)})",
    )
    return project(
        unpivoted_df.where("seen >= window_ticks"),
        "event_ref",
        "window_ticks",
        *INSTRUMENT_KEY,
        "tick_time",
        *_REGRESSION_COLUMNS,
    )


def _fit_batches(
    parts: list[str], lengths: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit rolling regressions on batches of sorted trades, carrying lookback rows across batch boundaries."""
    lookback = []
    for batch in filter(len, batches):
        trades = pa.concat_batches([*lookback, batch])
        lookback = [trades[max(0, len(trades) - lengths[-1]) :]]
        is_group_start = np.zeros(len(trades), bool)
        for name in parts:
            is_group_start[1:] |= pc.not_equal(
                trades[name][1:], trades[name][:-1]
            ).to_numpy(zero_copy_only=False)
        row_indices = np.arange(len(trades))
        columns = {
            "seen": row_indices
            - np.maximum.accumulate(row_indices * is_group_start)
            + 1
        }
        columns |= _fit_rolling_ols(
            trades["tick_time"].cast(pa.int64()).to_numpy(),
            trades["price"].to_numpy(),
            lengths,
        )
        output_batch = trades.select(list(_TRADE_COLUMNS))
        for name, values in columns.items():
            output_batch = output_batch.append_column(
                name, pa.array(values, from_pandas=True)
            )
        yield output_batch[len(trades) - len(batch) :].filter(
            pc.invert(batch[IS_OVERLAP])
        )


def _fit_rolling_ols(
    timestamps_us: np.ndarray, prices: np.ndarray, lengths: list[int]
) -> dict[str, np.ndarray]:
    """Return the slope, intercept and r2 per row and window length, or NaN where the fit is undefined."""
    sx, sy, sxx, sxy, syy = np.zeros((5, len(prices)))
    fits = {}
    for lag in range(lengths[-1]):
        num_rows = max(0, len(prices) - lag)
        x = (timestamps_us[:num_rows] - timestamps_us[lag:]) / 1e6
        y = prices[:num_rows] - prices[lag:]
        for total, term in ((sx, x), (sy, y), (sxx, x * x), (sxy, x * y), (syy, y * y)):
            total[lag:] += term
        length = lag + 1
        if length in lengths:
            centered_sxy = sxy - sx * sy / length
            with np.errstate(invalid="ignore", divide="ignore"):
                slope = centered_sxy / (sxx - sx * sx / length)
                r2 = slope * centered_sxy / (syy - sy * sy / length)
            fit = (slope, prices + (sy - slope * sx) / length, r2)
            fits |= {
                f"{name}_{length}": values
                for name, values in zip(_REGRESSION_COLUMNS, fit, strict=True)
            }
    return fits
