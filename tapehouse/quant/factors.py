"""Cross-sectional and factor models that explain a contract's return from peer returns in the same bar."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.categories import INSTRUMENT_KEY, SOURCE_COLUMN
from tapehouse.functions.clock import DAY, parse_iso_datetime, utc_date
from tapehouse.functions.numbers import all_positive
from tapehouse.functions.sqltext import listed, literal, over
from tapehouse.operators.ordered import OrderedGroups
from tapehouse.operators.releases import with_underlying
from tapehouse.operators.rows import (
    aggregate,
    get_latest_versions,
    derive,
    lookup_join,
    project,
)
from tapehouse.quant.returns import (
    BAR_SECONDS,
    CROSS_SECTION_KEY,
    LAST_PRICE,
    get_futures_ticks,
    with_peer_mean,
)
from tapehouse.runtime import materialize

MIN_FACTOR_RETURNS = 5
MAX_EXPOSURE_CORRELATION = 0.999
MIN_BETA_RETURNS = 10

_FACTORS = ("market_factor", "commodity_factor")


def with_cross_sectional_scores(bar_returns: DataFrame) -> DataFrame:
    """Add each return's z-score and percent rank within its source and bar."""
    returns = materialize(
        project(
            bar_returns,
            *INSTRUMENT_KEY,
            "bar_end_time",
            "log_return",
            compared="round(log_return, 12)",
        )
    )
    peer_groups = OrderedGroups.fit(returns, CROSS_SECTION_KEY, ["compared"])
    with_peer_stats = peer_groups.overall(
        peer_groups.count_below(returns, "smaller"),
        peer_count="count(*)",
        mean="avg(log_return)",
        deviation="stddev_samp(log_return)",
        lowest="min(log_return)",
        highest="max(log_return)",
    )
    return project(
        with_peer_stats,
        *INSTRUMENT_KEY,
        "bar_end_time",
        "log_return",
        "peer_count",
        z_score="IF(lowest < highest, try_divide(log_return - mean, deviation), NULL)",
        percent_rank="smaller / greatest(peer_count - 1, 1)",
    )


def compute_volume_weighted_index(ticks: DataFrame) -> DataFrame:
    """Compute a base-100 index per source and bar: the volume-weighted mean of prices relative to their daily open."""
    bars = aggregate(
        get_futures_ticks(ticks, "size").filter(all_positive("size")),
        [f"floor(unix_seconds(tick_time) / {BAR_SECONDS}) AS bar", *INSTRUMENT_KEY],
        open="min_by(price, struct(tick_time, arrival_id))",
        close=LAST_PRICE,
        volume="sum(size)",
    )
    bars_per_day = DAY // BAR_SECONDS
    daily_window = over([*INSTRUMENT_KEY, "day"], ["bar"])
    constituents = derive(
        derive(bars, day=f"floor(bar / {bars_per_day})"),
        weight=f"sum(volume) {daily_window}",
        relative=f"close / first(open) {daily_window}",
        next_bar=f"coalesce(lead(bar) {daily_window}, (day + 1) * {bars_per_day})",
    )
    # Forward-fill each constituent until its next trade or the end of the day. Pre-aggregate by span
    # before exploding into bars, so illiquid constituents do not each generate a row per bar.
    aggregations = {
        "members": "count(*)",
        "weight": "sum(weight)",
        "weighted": "sum(weight * relative)",
    }
    spans = aggregate(constituents, [SOURCE_COLUMN, "bar", "next_bar"], **aggregations)
    index_df = aggregate(
        derive(spans, covered="explode(sequence(bar, next_bar - 1))"),
        [
            SOURCE_COLUMN,
            f"timestamp_seconds((covered + 1) * {BAR_SECONDS}) AS bar_end_time",
        ],
        member_count="sum(members)",
        index_value="100 * sum(weighted) / sum(weight)",
        traded="bool_or(covered = bar)",
    )
    return index_df.filter("traded").drop("traded")


def factor_returns(bar_returns: DataFrame, symbols: DataFrame) -> DataFrame:
    """Regress returns (r) on years to expiry (m) and log tick count (q) for each source and bar.

    The factors are null when there are too few returns or the exposures are collinear.
    """
    expiries = get_latest_versions(symbols, INSTRUMENT_KEY, "expiry_date").filter(
        "expiry_date IS NOT NULL"
    )
    exposures = project(
        lookup_join(bar_returns, expiries, INSTRUMENT_KEY),
        *CROSS_SECTION_KEY,
        r="log_return",
        m=f"datediff(expiry_date, {utc_date('bar_end_time')}) / 365",
        q="ln(tick_count)",
    )
    moments = aggregate(
        exposures,
        CROSS_SECTION_KEY,
        return_count="count(*)",
        varied="min(m) < max(m) AND min(q) < max(q)",
        **{f"mean_{name}": f"avg({name})" for name in "rmq"},
        **{a + b: f"covar_pop({a}, {b})" for a, b in ("mm", "qq", "mq", "mr", "qr")},
    )
    not_collinear = f"varied AND abs(mq) <= {MAX_EXPOSURE_CORRELATION} * sqrt(mm * qq)"
    determinant_expr = f"IF(return_count >= {MIN_FACTOR_RETURNS} AND {not_collinear}, mm * qq - mq * mq, NULL)"
    slopes = derive(
        derive(moments, determinant=determinant_expr),
        maturity_factor="try_divide(mr * qq - qr * mq, determinant)",
        liquidity_factor="try_divide(qr * mm - mr * mq, determinant)",
    )
    intercept_expr = (
        "mean_r - maturity_factor * mean_m - liquidity_factor * mean_q AS level_factor"
    )
    return project(
        slopes,
        *CROSS_SECTION_KEY,
        "return_count",
        intercept_expr,
        "maturity_factor",
        "liquidity_factor",
    )


def with_peer_factors(bar_returns: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add leave-one-out mean market and commodity returns for the contracts found in ``symbols``."""
    with_market_factor = with_peer_mean(
        with_underlying(bar_returns, symbols), "market_factor"
    )
    with_factors = with_peer_mean(with_market_factor, "commodity_factor", "underlying")
    factor_exprs = {name: f"coalesce({name}, 0D)" for name in _FACTORS}
    return project(
        with_factors, *INSTRUMENT_KEY, "bar_end_time", "log_return", **factor_exprs
    )


def fit_predict_nonlinear(
    samples: DataFrame, train_before: str | datetime, shrinkage: float = 30.0
) -> DataFrame:
    """Fit returns on peer factors before ``train_before`` and return the remaining bars with ``predicted``.

    The model is linear in both factors, plus bounded tanh terms that capture nonlinearity,
    asymmetry and interaction. The tanh terms have a ridge penalty with the weight of
    ``shrinkage`` rows, so the fit tends to the linear model when data is scarce. The fit uses a
    single aggregation that collects only the Gram matrix to the driver.
    """
    is_training = f"bar_end_time < {literal(parse_iso_datetime(train_before))}"
    train_df = samples.filter(is_training)
    # Round the mean absolute return to two significant digits so that summation order cannot change the terms.
    scale = float(
        f"{aggregate(train_df, [], scale='avg(abs(log_return))').first().scale or 1:.1e}"
    )
    market, commodity, target = (
        f"({name} / {literal(scale)})" for name in (*_FACTORS, "log_return")
    )
    linear_terms = ["1D", market, commodity]
    tanh_terms = [f"tanh({market})", f"tanh({commodity})"]
    terms = [
        *linear_terms,
        *tanh_terms,
        *[f"{a} * {b}" for i, a in enumerate(tanh_terms) for b in tanh_terms[i:]],
    ]

    design_df = project(
        train_df, **{f"t{i}": term for i, term in enumerate([*terms, target])}
    )
    upper_indices = np.triu_indices(len(terms) + 1)
    sum_exprs = listed(
        f"coalesce(sum(t{i} * t{j}), 0D)" for i, j in zip(*upper_indices, strict=True)
    )
    gram = np.zeros((len(terms) + 1,) * 2)
    gram[upper_indices] = gram.T[upper_indices] = (
        aggregate(design_df, [], sums=f"array({sum_exprs})").first().sums
    )
    penalty = np.diag(
        [0.0] * len(linear_terms) + [shrinkage] * (len(terms) - len(linear_terms))
    )
    weights = (
        np.linalg.lstsq(gram[:-1, :-1] + penalty, gram[:-1, -1], rcond=1e-10)[0] * scale
    )
    prediction_expr = " + ".join(
        f"{weight:.7e} * {term}" for weight, term in zip(weights, terms, strict=True)
    )
    return derive(samples.filter(f"NOT {is_training}"), predicted=prediction_expr)


def estimate_robust_betas(
    bar_returns: DataFrame,
    clip: float = 0.001,
    tolerance: float = 1e-12,
    max_iterations: int = 20_000,
) -> DataFrame:
    """Estimate each contract's OLS and robust beta against the leave-one-out market return.

    The robust beta uses iteratively reweighted least squares (IRLS) with Huber weights, which
    downweight residuals beyond ``clip``. ``iterations`` and ``converged`` report convergence.
    Each contract's returns (at most one per bar) are collected into an array once and fitted
    locally to avoid a shuffle per iteration.
    """
    valid_returns = with_peer_mean(bar_returns, "market").filter("abs(market) >= 1e-12")
    series_df = aggregate(
        valid_returns,
        INSTRUMENT_KEY,
        return_count="count(*)",
        pairs="collect_list(struct(market, log_return))",
    )
    irls_udf = F.arrow_udf(
        lambda pairs: _fit_irls(pairs, clip, tolerance, max_iterations),
        "ols_beta double, robust_beta double, iterations bigint, converged boolean",
    )
    eligible_pairs = F.expr(
        f"IF(return_count >= {MIN_BETA_RETURNS}, sort_array(pairs), NULL)"
    )
    return project(
        series_df.withColumn("fit", irls_udf(eligible_pairs)),
        *INSTRUMENT_KEY,
        "return_count",
        "fit.*",
    )


def _fit_irls(
    series: pa.ListArray, clip: float, tolerance: float, max_iterations: int
) -> pa.StructArray:
    """Run vectorized IRLS on a batch of series, removing each from the active set once it converges."""
    lengths = series.value_lengths().fill_null(0).to_numpy()
    pairs = series.flatten()
    series_ids = np.repeat(np.arange(len(series)), lengths)
    market_returns, contract_returns = (
        pairs.field("market").to_numpy(),
        pairs.field("log_return").to_numpy(),
    )

    def fit_weighted_betas(
        weights: np.ndarray | float, active: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = (
            np.bincount(series_ids, weights * market_returns * returns, len(series))
            for returns in (contract_returns, market_returns)
        )
        return numerator[active] / denominator[active]

    active = lengths > 0
    beta = np.zeros(len(series))
    iterations = np.zeros(len(series), np.int64)
    beta[active] = fit_weighted_betas(1.0, active)
    ols_beta = beta.copy()
    for _ in range(max_iterations):
        if not active.any():
            break
        previous_beta = beta.copy()
        beta[active] = fit_weighted_betas(
            clip
            / np.maximum(
                np.abs(contract_returns - beta[series_ids] * market_returns), clip
            ),
            active,
        )
        iterations += active
        active = np.abs(beta - previous_beta) > tolerance * np.maximum(1, np.abs(beta))
        row_mask = active[series_ids]
        series_ids, market_returns, contract_returns = (
            series_ids[row_mask],
            market_returns[row_mask],
            contract_returns[row_mask],
        )
    fields = {
        "ols_beta": ols_beta,
        "robust_beta": beta,
        "iterations": iterations,
        "converged": ~active,
    }
    return pa.StructArray.from_arrays(
        [pa.array(values, mask=lengths == 0) for values in fields.values()],
        list(fields),
    )
