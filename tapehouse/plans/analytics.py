"""Quantitative analytics jobs: macro release impact, rolling and factor models, options and risk."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapehouse.categories import INDICATORS, INSTRUMENT_KEY, RELEASE_KEY, TICKS
from tapehouse.functions.clock import MINUTE
from tapehouse.operators import releases
from tapehouse.operators.rows import aggregate, project
from tapehouse.quant import comovement, factors, options, pca, risk, rolling
from tapehouse.quant.returns import compute_bar_closes, compute_bar_returns
from tapehouse.runtime import reused
from tapehouse.sources.inputs import read
from tapehouse.sources.table import output_table, replace_all, store_layout

logger = logging.getLogger(__name__)

_RELEASE_INPUTS = ("ticks", "derivative_symbols", "economic_data", "economic_releases")


def _read_ticks_and_symbols(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "ticks"), read(spark, data_dir, "derivative_symbols")


def asof_release_at_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the latest macro figures known for its commodity at trade time."""
    return releases.join_figures_to_trades(
        *[read(spark, data_dir, name) for name in _RELEASE_INPUTS]
    )


def release_window_reaction(
    spark: SparkSession, data_dir: str, minutes: int = 15
) -> DataFrame:
    """Measure trading activity in linked instruments in the windows before and after each macro release."""
    reactions = releases.compute_release_reactions(
        *[read(spark, data_dir, name) for name in _RELEASE_INPUTS], minutes * MINUTE
    )
    metric_columns = [
        f"{metric}_{period}"
        for metric in ("ticks", "volume", "price")
        for period in ("before", "after")
    ]
    return project(
        reactions,
        "release_source",
        *RELEASE_KEY[1:],
        "release_time",
        *INSTRUMENT_KEY,
        *metric_columns,
        "price_change",
    )


def rolling_bollinger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    length: int = 30,
    width: float = 2,
) -> DataFrame:
    """Write Bollinger bands as indicator rows that reference their source ticks."""
    bands = rolling.bollinger_bands(read(spark, data_dir, "ticks"), length, width)
    table = output_table(
        spark, out_dir, "bollinger_indicators", store_layout(INDICATORS)
    ).replace(bands)
    value_columns = [
        "market_event_time",
        "indicator_scope",
        "indicator_value",
        "indicator_value_unit",
    ]
    return project(
        table.read(),
        "category_schema_ref",
        "indicator_name",
        *INSTRUMENT_KEY,
        *value_columns,
    )


def rolling_regression(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (10, 30, 100)
) -> DataFrame:
    """Fit a rolling price trend at every tick for each window length."""
    return rolling.compute_rolling_trends(read(spark, data_dir, "ticks"), lengths)


def cross_sectional_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-sectional scores of futures returns for each five-minute bar."""
    return factors.with_cross_sectional_scores(
        compute_bar_returns(read(spark, data_dir, "ticks"))
    )


def cross_instrument_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the bars of each contract pair on the same commodity and compute the calendar spread."""
    ticks, symbols = _read_ticks_and_symbols(spark, data_dir)
    return comovement.align_contract_pairs(compute_bar_closes(ticks), symbols)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of contract returns for each commodity."""
    ticks, symbols = _read_ticks_and_symbols(spark, data_dir)
    return comovement.compute_correlations(compute_bar_returns(ticks), symbols)


def synthetic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a volume-weighted intraday futures index per source, forward-filling prices for bars without trades."""
    return factors.compute_volume_weighted_index(read(spark, data_dir, "ticks"))


def factor_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate level, maturity and liquidity factor returns for each five-minute bar."""
    ticks, symbols = _read_ticks_and_symbols(spark, data_dir)
    estimates = factors.factor_returns(compute_bar_returns(ticks), symbols)
    return output_table(spark, out_dir, "factor_returns").replace(estimates).read()


def nonlinear_factor_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = "2025-03-04",
) -> DataFrame:
    """Train a model on market and commodity factors, and predict contract returns from ``train_before`` onward."""
    ticks, symbols = _read_ticks_and_symbols(spark, data_dir)
    with reused(
        factors.with_peer_factors(compute_bar_returns(ticks), symbols)
    ) as samples:
        predictions = factors.fit_predict_nonlinear(samples, train_before)
        return (
            output_table(spark, out_dir, "return_predictions")
            .replace(predictions)
            .read()
        )


def pca_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, components: int = 3
) -> DataFrame:
    """Write loadings and per-bar scores for the leading principal components of each commodity's returns."""
    ticks, symbols = _read_ticks_and_symbols(spark, data_dir)
    loadings_table, features_table = (
        output_table(spark, out_dir, name) for name in ("pca_loadings", "pca_features")
    )
    with reused(
        pca.build_return_entries(compute_bar_closes(ticks), symbols)
    ) as return_entries:
        loadings_table.replace(
            pca.compute_principal_loadings(return_entries, components)
        )
        return features_table.replace(
            pca.compute_principal_scores(return_entries, loadings_table.read())
        ).read()


def fixed_point_beta(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_iterations: int = 20_000,
) -> DataFrame:
    """Estimate each contract's robust market beta by iteratively reweighting until convergence.

    The output table also includes ``iterations`` and ``converged`` columns for each estimate.
    """
    estimates = factors.estimate_robust_betas(
        compute_bar_returns(read(spark, data_dir, "ticks")),
        max_iterations=max_iterations,
    )
    betas = output_table(spark, out_dir, "market_betas").replace(estimates).read()
    iterations_used, unconverged_count = aggregate(
        betas, [], most="max(iterations)", unsettled="count_if(NOT converged)"
    ).first()
    log_level = logging.WARNING if unconverged_count else logging.INFO
    logger.log(
        log_level,
        "betas took up to %s iterations, and %d did not converge",
        iterations_used,
        unconverged_count,
    )
    return betas.drop("iterations", "converged")


def implied_volatility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each option trade's implied volatility using the last price of its underlying future."""
    table = output_table(spark, out_dir, "implied_volatilities", store_layout(TICKS))
    with reused(
        options.compute_implied_vols(*_read_ticks_and_symbols(spark, data_dir))
    ) as implied_vols:
        replace_all(
            (table, implied_vols.filter("priceable")),
            (table.unqualified(), implied_vols.filter("reason IS NOT NULL")),
        )
    value_columns = [
        "price",
        "strike",
        "option_right",
        "future_price",
        "years",
        "implied_vol",
    ]
    return project(
        table.read(), "event_ref", *INSTRUMENT_KEY, "tick_time", *value_columns
    )


def vol_surface(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bucket_width: float = 0.05,
) -> DataFrame:
    """Build each commodity's daily volatility surface over expiry and moneyness."""
    surface = options.build_vol_surface(
        options.compute_implied_vols(*_read_ticks_and_symbols(spark, data_dir)),
        bucket_width,
    )
    return output_table(spark, out_dir, "volatility_surface").replace(surface).read()


def monte_carlo_price_risk(
    spark: SparkSession,
    data_dir: str,
    paths: int = 10_000,
    steps: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Estimate each futures contract's price risk over ``steps`` five-minute bars by Monte Carlo simulation."""
    return risk.simulate_price_risk(
        compute_bar_closes(read(spark, data_dir, "ticks")), paths, steps, seed
    )
