"""Implied volatilities for options on futures, using the Black-76 model with a zero interest rate."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.categories import INSTRUMENT_KEY, OPTIONS, SOURCE_COLUMN
from tapehouse.functions.clock import DAY, seconds_between, utc_date, utc_midnight
from tapehouse.functions.numbers import all_positive
from tapehouse.functions.sqltext import first_matching_reason, literal
from tapehouse.operators.ordered import asof_join, exact_quantiles
from tapehouse.operators.rows import get_latest_versions, derive, lookup_join, project
from tapehouse.operators.trades import TRADE_ORDER
from tapehouse.quant.returns import get_valid_price_ticks

MIN_TIME_VALUE = 1e-6
MAX_VOLATILITY = 5.0

_CONTRACT_TERMS = (
    "underlying",
    "expiry_date",
    "future_symbol",
    "strike",
    "option_right",
)
_HAS_VALID_TERMS = f"{all_positive('strike')} AND option_right IN ('call', 'put') AND expiry_date IS NOT NULL"
_MAX_ITERATIONS = 100

# Outside this grid, the normal CDF is 0 or 1 in double precision.
_CDF_STEP, _CDF_TERMS = 1 / 128, 11
_CDF_POINTS = np.arange(-39, 9, _CDF_STEP)
_CDF_VALUES = np.array([math.erfc(point / -math.sqrt(2)) / 2 for point in _CDF_POINTS])


def compute_implied_vols(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each option trade with its contract terms, as-of futures price and ``implied_vol``.

    When ``implied_vol`` is null, ``reason`` gives the cause. ``priceable`` is false if the
    contract terms are missing or invalid, or the option had expired.
    """
    contract_terms = get_latest_versions(symbols, INSTRUMENT_KEY, *_CONTRACT_TERMS)

    def build_join_inputs(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
        options = lookup_join(
            trades.filter(f"symbol_type = '{OPTIONS}'"),
            contract_terms,
            INSTRUMENT_KEY,
            "left",
        )
        return options, project(
            trades, *TRADE_ORDER, future_symbol="symbol_code", future_price="price"
        )

    options, futures = build_join_inputs(get_valid_price_ticks(ticks))
    futures = lookup_join(
        futures,
        project(symbols, "future_symbol").distinct(),
        ["future_symbol"],
        "left_semi",
    )
    with_future_price = asof_join(
        options,
        futures,
        ["future_symbol"],
        "tick_time",
        "tick_time",
        ["future_price"],
        build_join_inputs(ticks),
    )
    pricing_inputs = derive(
        with_future_price,
        has_terms=f"coalesce({_HAS_VALID_TERMS}, false)",
        years=f"{seconds_between('tick_time', utc_midnight('expiry_date'))} / {365 * DAY}",
        time_value="price - greatest(IF(option_right = 'call', future_price - strike, strike - future_price), 0D)",
    )
    invalid_input_reason = first_matching_reason(
        no_terms="NOT has_terms",
        expired="years <= 0",
        no_future_price="future_price IS NULL",
        no_time_value=f"time_value < {literal(MIN_TIME_VALUE)}",
    )
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    implied_vol_udf = F.arrow_udf(
        _solve_implied_vol_batch, "double"
    ).asNondeterministic()
    with_implied_vol = derive(pricing_inputs, reason=invalid_input_reason).withColumn(
        "implied_vol",
        implied_vol_udf(
            F.expr("IF(reason IS NULL, time_value, NULL)"),
            "future_price",
            "strike",
            "years",
        ),
    )
    solver_failure_reason = first_matching_reason(
        volatility_too_high="implied_vol IS NULL", not_converged="isnan(implied_vol)"
    )
    return derive(
        with_implied_vol,
        priceable="has_terms AND years > 0",
        implied_vol="nanvl(implied_vol, NULL)",
        reason=f"coalesce(reason, {solver_failure_reason})",
    ).drop("symbol_type", "has_terms", "time_value")


def build_vol_surface(implied_vols: DataFrame, bucket_width: float = 0.05) -> DataFrame:
    """Compute median, min and max implied volatility per source, underlying, day, expiry and log-moneyness bucket."""
    grouping_exprs = {
        "tick_date": utc_date("tick_time"),
        "expiry_date": "expiry_date",
        "moneyness_bucket": f"int(round(ln(strike / future_price) / {literal(bucket_width)}))",
    }
    trades = project(
        implied_vols.filter("reason IS NULL"),
        SOURCE_COLUMN,
        "underlying",
        "implied_vol",
        **grouping_exprs,
    )
    aggregations = {"min_vol": "min(implied_vol)", "max_vol": "max(implied_vol)"}
    surface = exact_quantiles(
        trades,
        [SOURCE_COLUMN, "underlying", *grouping_exprs],
        "implied_vol",
        {"median_vol": 0.5},
        **aggregations,
    )
    return surface.withColumnRenamed("row_count", "trade_count")


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    """Evaluate the standard normal CDF using a Taylor series around the nearest precomputed grid point.

    Retains full relative precision, even far into the lower tail.
    """
    x = np.clip(np.nan_to_num(x), _CDF_POINTS[0], _CDF_POINTS[-1])
    grid_index = np.rint((x - _CDF_POINTS[0]) / _CDF_STEP).astype(int)
    point = _CDF_POINTS[grid_index]
    offset = x - _CDF_POINTS[grid_index]
    previous_term, term, integral = 0.0, 1.0, 1.0
    for power in range(1, _CDF_TERMS):
        previous_term, term = (
            term,
            -offset * (point * term + offset * previous_term) / power,
        )
        integral += term / (power + 1)
    return _CDF_VALUES[grid_index] + offset * integral * np.exp(
        -point * point / 2
    ) / math.sqrt(2 * math.pi)


def _compute_time_value_and_slope(
    total_vol: np.ndarray, min_price: np.ndarray, max_price: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an option's time value and its derivative with respect to total volatility, sigma * sqrt(T).

    Time value is the same for calls and puts, and is symmetric in the futures price and the
    strike. Every option is therefore priced as its out-of-the-money equivalent to avoid precision loss.
    """
    d1 = np.log(min_price / max_price) / total_vol + total_vol / 2
    time_value = min_price * _normal_cdf(d1) - max_price * _normal_cdf(d1 - total_vol)
    return time_value, min_price * np.exp(-d1 * d1 / 2) / math.sqrt(2 * math.pi)


def _solve_implied_vol_batch(
    time_value: pa.Array, future: pa.Array, strike: pa.Array, years: pa.Array
) -> pa.Array:
    """Solve for implied volatility using Newton's method on the log of the time value.

    Falls back to bisection when a step leaves the bracket. Returns null where no solution
    exists up to ``MAX_VOLATILITY``, and NaN where the solver does not converge.
    """
    target, future, strike, years = (
        array.to_numpy(zero_copy_only=False)
        for array in (time_value, future, strike, years)
    )
    min_price = np.minimum(future, strike)
    max_price = np.maximum(future, strike)
    with np.errstate(all="ignore"):
        low = np.zeros(len(target))
        high = MAX_VOLATILITY * np.sqrt(years)
        solvable = (
            _compute_time_value_and_slope(high, min_price, max_price)[0] >= target
        )
        total_vol = np.minimum(
            high,
            math.sqrt(2 * math.pi) * target / min_price
            + np.log(max_price / min_price) / 2,
        )
        active = np.flatnonzero(solvable)
        for _ in range(_MAX_ITERATIONS):
            if not active.size:
                break
            guess = total_vol[active]
            value, slope = _compute_time_value_and_slope(
                guess, min_price[active], max_price[active]
            )
            above_target = value > target[active]
            high[active], low[active] = np.where(
                above_target, guess, high[active]
            ), np.where(above_target, low[active], guess)
            newton_guess = guess - np.log(value / target[active]) * value / slope
            in_bracket = (
                (newton_guess >= low[active])
                & (newton_guess <= high[active])
                & (newton_guess > 0)
            )
            total_vol[active] = np.where(
                in_bracket, newton_guess, (low[active] + high[active]) / 2
            )
            active = active[np.abs(total_vol[active] - guess) > 1e-12 * guess]
        total_vol[active] = np.nan
        return pa.array(total_vol / np.sqrt(years), mask=~solvable)
