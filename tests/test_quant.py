import itertools
import math
import statistics
from collections import defaultdict
from datetime import UTC, date, datetime, time

import numpy as np
import pyarrow as pa
import pytest

from tapehouse import runtime
from tapehouse.plans import analytics
from tapehouse.plans.sql import load_statement
from tapehouse.quant import comovement, factors, options, pca, rolling
from tapehouse.quant.returns import compute_bar_closes, compute_bar_returns
from tapehouse.sources.table import Table
from tests import models
from tests.builders import SECONDS_PER_DAY, at, table, terms, tick
from tests.support import assert_same_rows, query_duckdb, collect_rows, settings, values


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def get_instrument_key(row):
    return {name: row[name] for name in ("source_system_name", "symbol_code")}


def query_with_contract_terms(data_dir, statement_name):
    terms_sql = f"SELECT * EXCLUDE (arrival_id, symbol_type) FROM ({load_statement('upsert_symbol_reference')})"
    return query_duckdb(
        data_dir,
        f"FROM ({load_statement(statement_name)}) JOIN ({terms_sql}) USING (source_system_name, symbol_code)",
    )


def with_leave_one_out_mean(rows, output_column, *group_columns):
    for peers in group_rows(
        rows, "source_system_name", "bar_end_time", *group_columns
    ).values():
        for row in peers:
            peer_returns = [peer["log_return"] for peer in peers if peer is not row]
            row[output_column] = statistics.fmean(peer_returns) if peer_returns else 0.0
    return rows


def principal_components(rows):
    expected = []
    for (source, underlying), curve in group_rows(
        rows, "source_system_name", "underlying"
    ).items():
        bar_times, series = (
            sorted({row["bar_end_time"] for row in curve}),
            group_rows(curve, "symbol_code").values(),
        )
        matrix = np.zeros((len(bar_times), len(series)))
        for column, history in enumerate(series):
            for previous, row in itertools.pairwise(
                sorted(history, key=lambda row: row["bar_end_time"])
            ):
                matrix[bar_times.index(row["bar_end_time"]), column] = math.log(
                    row["close"] / previous["close"]
                )
        centred = matrix - matrix.mean(axis=0)
        _, singular_values, eigenvectors = np.linalg.svd(centred, full_matrices=False)
        for component, eigenvector in enumerate(
            eigenvectors[:3] if matrix.any() else []
        ):
            variance_share = float(
                singular_values[component] ** 2 / (singular_values**2).sum()
            )
            scores = (
                centred
                @ eigenvector
                * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            )
            component_key = {
                "source_system_name": source,
                "underlying": underlying,
                "component": component + 1,
            }
            expected += [
                component_key
                | {
                    "bar_end_time": bar_time,
                    "score": float(score),
                    "variance_share": variance_share,
                }
                for bar_time, score in zip(bar_times, scores, strict=True)
                if variance_share > 1e-9
            ]
    return expected


def test_pca_handles_more_contracts_than_bars(spark):
    rng = np.random.default_rng(6)
    names = [f"WIDE{n}" for n in range(40)] + ["NARROW0", "NARROW1"]
    ticks = [
        tick(n, n * 5, rng.uniform(9, 11), symbol_code=str(rng.choice(names)))
        for n in range(600)
    ]
    symbols = table(
        spark,
        "derivative_symbols",
        [terms(n, name, underlying=name[0]) for n, name in enumerate(names)],
    )
    bars = compute_bar_closes(table(spark, "ticks", ticks))
    expected = principal_components(
        [row | {"underlying": row["symbol_code"][0]} for row in collect_rows(bars)]
    )
    with settings(spark, {runtime.TILE_SYMBOLS.name: 8}), runtime.cached(
        pca.build_return_entries(bars, symbols)
    ) as entries:
        assert_same_rows(
            pca.compute_principal_scores(
                entries, pca.compute_principal_loadings(entries, 3)
            ),
            expected,
        )


def test_pca_matches_numpy_svd(spark, data_dir, tmp_path):
    expected = principal_components(
        query_with_contract_terms(data_dir, "futures_closes")
    )
    assert_same_rows(analytics.pca_features(spark, data_dir, tmp_path), expected)
    loadings = collect_rows(Table(spark, tmp_path / "pca_loadings").read())
    for vector in group_rows(
        loadings, "source_system_name", "underlying", "component"
    ).values():
        assert sum(row["loading"] ** 2 for row in vector) == pytest.approx(1)


def test_pca_handles_multiple_months_and_skips_flat_curves(spark):
    rng = np.random.default_rng(5)
    ticks = [
        tick(
            n,
            n * SECONDS_PER_DAY,
            float(rng.uniform(9, 11)),
            symbol_code="ABCD"[n % (2 + n // 60)],
        )
        for n in range(150)
    ]
    ticks += [tick(200 + n, n * 300, symbol_code="FLAT") for n in range(5)]
    symbols = [
        *[terms(n, name) for n, name in enumerate("ABCD")],
        terms(9, "FLAT", underlying="gas"),
    ]
    bars = compute_bar_closes(table(spark, "ticks", ticks))
    entries = pca.build_return_entries(
        bars, table(spark, "derivative_symbols", symbols)
    )
    non_flat_bars = collect_rows(bars.filter("symbol_code != 'FLAT'"))
    expected = principal_components(
        [row | {"underlying": "crude"} for row in non_flat_bars]
    )
    assert_same_rows(
        pca.compute_principal_scores(
            entries, pca.compute_principal_loadings(entries, 3)
        ),
        expected,
    )


def test_correlation_is_null_for_constant_returns(spark):
    price_paths = {
        "DOUBLING": [1, 2, 4, 8],
        "UP": [1, 2, 3, 5],
        "DOWN": [30, 15, 10, 6],
        "BRIEF": [1, 2, 5],
    }
    prices = [
        (name, bar, price)
        for name, path in price_paths.items()
        for bar, price in enumerate(path)
    ]
    ticks = [
        tick(n, bar * 300, float(price), symbol_code=name)
        for n, (name, bar, price) in enumerate(prices)
    ]
    symbols = table(
        spark,
        "derivative_symbols",
        [terms(n, name) for n, name in enumerate(price_paths)],
    )
    pairs = collect_rows(
        comovement.compute_correlations(
            compute_bar_returns(table(spark, "ticks", ticks)), symbols
        )
    )
    non_null_pairs = [
        pair
        for pair in values(pairs, "symbol_a", "symbol_b", "correlation")
        if pair[2] is not None
    ]
    assert len(pairs) == 6
    assert non_null_pairs == [("DOWN", "UP", pytest.approx(-1))]


def test_rolling_trends_handle_degenerate_windows_and_bursts(spark):
    points = [
        (0, 1.0),
        (0, 2.0),
        (0, 2.0),
        (1, 2.0),
        (9 * SECONDS_PER_DAY, 5.0),
        (9 * SECONDS_PER_DAY + 0.001, 6.0),
        (9 * SECONDS_PER_DAY + 0.002, 7.0),
    ]
    fits = rolling.compute_rolling_trends(
        table(spark, "ticks", [tick(n, *point) for n, point in enumerate(points)]),
        [3, 50],
    )
    fits = {
        ref: fit for ref, *fit in values(fits, "event_ref", "slope", "intercept", "r2")
    }
    assert len(fits) == 5
    assert fits["ref-2"] == [None, None, None]
    assert fits["ref-3"] == [0.0, 2.0, None]
    assert fits["ref-6"] == pytest.approx([1000, 7, 1], rel=1e-13)


def test_robust_betas_are_fixed_points(spark, data_dir, tmp_path):
    rows = with_leave_one_out_mean(
        query_duckdb(data_dir, load_statement("futures_returns")), "market"
    )
    expected = []
    for series in group_rows(
        [row for row in rows if abs(row["market"]) >= 1e-12],
        *get_instrument_key(rows[0]),
    ).values():
        market, returns = (
            np.array([row[name] for row in series]) for name in ("market", "log_return")
        )
        ols_beta = robust_beta = (
            float(market @ returns / (market @ market)) if len(series) >= 10 else None
        )
        for _ in range(2_000 if len(series) >= 10 else 0):
            weighted_market = (
                market
                * 0.001
                / np.maximum(np.abs(returns - robust_beta * market), 0.001)
            )
            robust_beta = float(weighted_market @ returns / (weighted_market @ market))
        betas = {
            "return_count": len(series),
            "ols_beta": ols_beta,
            "robust_beta": robust_beta,
        }
        expected.append(get_instrument_key(series[0]) | betas)
    assert_same_rows(
        analytics.fixed_point_beta(spark, data_dir, tmp_path), expected, tolerance=1e-8
    )
    assert set(values(Table(spark, tmp_path / "market_betas").read(), "converged")) <= {
        True,
        None,
    }


def test_unconverged_betas_are_reported(spark, data_dir, tmp_path, caplog):
    analytics.fixed_point_beta(spark, data_dir, tmp_path, max_iterations=2)
    assert (2, False) in values(
        Table(spark, tmp_path / "market_betas").read(), "iterations", "converged"
    )
    assert "did not converge" in caplog.text


def test_nonlinear_model_holdout_mse_is_comparable_to_linear_baseline(spark, data_dir):
    rows = with_leave_one_out_mean(
        query_with_contract_terms(data_dir, "futures_returns"), "market_factor"
    )
    rows = with_leave_one_out_mean(rows, "commodity_factor", "underlying")
    training_rows = [
        row for row in rows if row["bar_end_time"] < datetime(2025, 3, 4, tzinfo=UTC)
    ]
    scored = analytics.nonlinear_factor_model(spark, data_dir)
    input_columns = scored.columns[:-1]
    holdout_rows = [
        {name: row[name] for name in input_columns}
        for row in rows
        if row["bar_end_time"].date() >= date(2025, 3, 4)
    ]
    assert_same_rows(scored.select(input_columns), holdout_rows)

    def build_design_matrix(sample):
        return np.array(
            [[1, row["market_factor"], row["commodity_factor"]] for row in sample]
        )

    scored = collect_rows(scored)
    weights = np.linalg.lstsq(
        build_design_matrix(training_rows),
        [row["log_return"] for row in training_rows],
        rcond=None,
    )[0]
    actual, predicted = (
        np.array([row[name] for row in scored]) for name in ("log_return", "predicted")
    )
    assert np.mean((actual - predicted) ** 2) <= 1.15 * np.mean(
        (actual - build_design_matrix(scored) @ weights) ** 2
    )


def test_nonlinear_model_learns_nonlinearity_without_lookahead(spark):
    market, commodity = np.random.default_rng(1).normal(0, 0.002, (2, 4_000))
    true_returns = np.abs(commodity).clip(0, 0.002)
    times = [at(n - 3_000) for n in range(4_000)]
    columns = {
        "bar_end_time": times,
        "market_factor": market,
        "commodity_factor": commodity,
    }
    masked_returns = np.where(np.arange(4_000) < 3_000, true_returns, 99.0)
    scored = factors.fit_predict_nonlinear(
        spark.createDataFrame(pa.table(columns | {"log_return": masked_returns})), at(0)
    )
    predicted = np.array(
        [value for _, value in values(scored, "bar_end_time", "predicted")]
    )
    assert np.mean((predicted - true_returns[3_000:]) ** 2) < 0.1 * true_returns.var()


@pytest.fixture(scope="module")
def option_trades(data_dir):
    def get_sorted_valid_ticks(rows):
        valid_rows = [row for row in rows if 0 < row["price"] < math.inf]
        return sorted(valid_rows, key=lambda row: (row["tick_time"], row["arrival_id"]))

    ticks_by_symbol = group_rows(
        get_sorted_valid_ticks(query_duckdb(data_dir, load_statement("first_ticks"))),
        "symbol_code",
    )
    trades = []
    for row in get_sorted_valid_ticks(
        query_with_contract_terms(data_dir, "first_ticks")
    ):
        expiry = datetime.combine(row["expiry_date"] or date.min, time(), UTC)
        years = (expiry - row["tick_time"]).total_seconds() / (365 * SECONDS_PER_DAY)
        if (
            row["symbol_type"] == "options"
            and years > 0
            and row["strike"]
            and row["option_right"] in ("call", "put")
        ):
            prices = [
                trade["price"]
                for trade in ticks_by_symbol[row["future_symbol"],]
                if trade["tick_time"] <= row["tick_time"]
            ]
            future_price = prices[-1] if prices else None
            volatility = models.implied_volatility(
                row["price"], future_price, row["strike"], years, row["option_right"]
            )
            trades.append(
                row
                | {
                    "years": years,
                    "future_price": future_price,
                    "implied_vol": volatility,
                }
            )
    return trades


def test_implied_volatilities_match_bisection(spark, data_dir, option_trades):
    implied_vols = analytics.implied_volatility(spark, data_dir)
    assert_same_rows(
        implied_vols,
        [{name: row[name] for name in implied_vols.columns} for row in option_trades],
    )


def test_volatility_surface(spark, data_dir, option_trades, slicing):
    bucketed_trades = [
        row
        | {
            "day": row["tick_time"].date(),
            "bucket": round(math.log(row["strike"] / row["future_price"]) / 0.05),
        }
        for row in option_trades
        if row["implied_vol"]
    ]
    surface = analytics.vol_surface(spark, data_dir)
    expected = []
    for key, group in group_rows(
        bucketed_trades,
        "source_system_name",
        "underlying",
        "day",
        "expiry_date",
        "bucket",
    ).items():
        vols = [row["implied_vol"] for row in group]
        summary = [len(vols), statistics.median(vols), min(vols), max(vols)]
        expected.append(dict(zip(surface.columns, [*key, *summary], strict=True)))
    assert_same_rows(surface, expected)


def test_solver_recovers_wide_range_of_volatilities(spark):
    expiry = date(2025, 6, 20)
    ticks = [tick(0, -400 * SECONDS_PER_DAY, 100.0)]
    symbols = []
    expected = {}
    grid = itertools.product(
        [20.0, 95.0, 100.0, 130.0, 900.0],
        ["call", "put"],
        [0.002, 0.3, 4.99],
        [0.01, 30, 500],
    )
    for n, (strike, right, volatility, days) in enumerate(grid, 1):
        price = models.black76(100.0, strike, days / 365, volatility, right)
        if price - max(100 - strike if right == "call" else strike - 100, 0) > 2e-6:
            seconds = (
                datetime.combine(expiry, time(), UTC) - at(0)
            ).total_seconds() - days * SECONDS_PER_DAY
            ticks.append(
                tick(n, seconds, price, symbol_code=f"O{n}", symbol_type="options")
            )
            symbols.append(
                terms(
                    n, f"O{n}", future_symbol="AAH25", strike=strike, option_right=right
                )
            )
            expected[f"O{n}"] = volatility
    implied_vols = options.compute_implied_vols(
        table(spark, "ticks", ticks), table(spark, "derivative_symbols", symbols)
    )
    assert len(expected) > 40
    assert dict(values(implied_vols, "symbol_code", "implied_vol")) == pytest.approx(
        expected, rel=1e-7
    )


def test_null_implied_volatilities_report_a_reason(spark):
    cases = {
        "no_terms": (5.0, {"strike": None}),
        "expired": (5.0, {"expiry_date": date(2025, 3, 3)}),
        "no_future_price": (5.0, {"future_symbol": None}),
        "no_time_value": (2.0, {}),
        "volatility_too_high": (9.99, {}),
    }
    call_terms = {"future_symbol": "AAH25", "strike": 8.0, "option_right": "call"}
    ticks, symbols = [tick(9)], []
    for n, (reason, (price, overrides)) in enumerate(cases.items()):
        ticks.append(tick(n, 0, price, symbol_code=reason, symbol_type="options"))
        symbols.append(terms(n, reason, **call_terms | overrides))
    implied_vols = options.compute_implied_vols(
        table(spark, "ticks", ticks), table(spark, "derivative_symbols", symbols)
    )
    assert values(implied_vols, "symbol_code", "reason", "implied_vol") == [
        (name, name, None) for name in sorted(cases)
    ]


def test_monte_carlo_risk_matches_expected_distribution_regardless_of_partitioning(
    spark, data_dir
):
    risks = collect_rows(analytics.monte_carlo_price_risk(spark, data_dir))
    returns = group_rows(
        query_duckdb(data_dir, load_statement("futures_returns")),
        *get_instrument_key(risks[0]),
    )
    bars = group_rows(
        query_duckdb(data_dir, load_statement("futures_closes")),
        *get_instrument_key(risks[0]),
    )
    assert len(risks) == sum(len(series) >= 2 for series in returns.values())
    for row in risks:
        key, sigma = tuple(get_instrument_key(row).values()), row["sigma"]
        assert (
            row["last_price"]
            == max(bars[key], key=lambda bar: bar["bar_end_time"])["close"]
        )
        assert sigma**2 == pytest.approx(
            statistics.fmean(bar["log_return"] ** 2 for bar in returns[key])
        )
        quantiles = [
            math.log(row[name] / row["last_price"]) / math.sqrt(12)
            for name in ("price_p05", "price_p95")
        ]
        assert quantiles == pytest.approx([-1.645 * sigma, 1.645 * sigma], rel=0.07)
        assert row["mean_low"] == pytest.approx(-2.24 * sigma, rel=0.05)
    normalized_lows = [
        round(row["mean_low"] / row["sigma"], 9) for row in risks if row["sigma"]
    ]
    assert len(set(normalized_lows)) == len(normalized_lows)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
        },
    ):
        assert_same_rows(analytics.monte_carlo_price_risk(spark, data_dir), risks)


def test_normal_cdf_is_accurate_in_extreme_tails():
    points = np.linspace(-30, 10, 4001)
    expected = [math.erfc(-point / math.sqrt(2)) / 2 for point in points]
    assert np.allclose(options._normal_cdf(points), expected, rtol=1e-12, atol=0)
