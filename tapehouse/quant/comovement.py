"""Pairwise spreads and correlations between contracts on the same commodity.

Contracts are compared only within a curve (same source and underlying). Because the output has
one row per pair, contracts are hashed into blocks and each task processes one tile (a pair of
blocks). A typical curve fits in a single tile; a very large one is distributed across many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapehouse.categories import INSTRUMENT_KEY
from tapehouse.functions.clock import DAY
from tapehouse.functions.sqltext import listed, over
from tapehouse.operators.rows import (
    aggregate,
    get_latest_versions,
    derive,
    lookup_join,
    project,
)
from tapehouse.quant.curves import (
    CURVE_KEY,
    CURVE_SCHEMA,
    build_curve_table,
    build_return_matrix,
)
from tapehouse.runtime import TILE_SYMBOLS, is_small_input, materialize

MIN_COMMON_BARS = 3

_PERIOD_SECONDS = 7 * DAY
_PAIR_KEY = (*CURVE_KEY, "symbol_a", "symbol_b")
_MOMENTS = ("bars", "mean_a", "mean_b", "squares_a", "squares_b", "products")
_TILE_KEY = (*CURVE_KEY, "low_block", "high_block")


def _replicate_to_tiles(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Replicate the rows of instruments found in ``symbols`` to every tile that includes their ``block``.

    Only instruments present in ``df`` count towards the number of blocks.
    """
    block_size = TILE_SYMBOLS.get(df.sparkSession)
    df = materialize(
        lookup_join(
            df,
            get_latest_versions(symbols, INSTRUMENT_KEY, "underlying"),
            INSTRUMENT_KEY,
        )
    )
    if is_small_input(df):
        with_block_count = derive(
            df,
            blocks=f"ceil(size(collect_set(symbol_code) {over(CURVE_KEY)}) / {block_size})",
        )
    else:
        with_block_count = lookup_join(
            df,
            aggregate(
                df,
                CURVE_KEY,
                blocks=f"ceil(count(DISTINCT symbol_code) / {block_size})",
            ),
            CURVE_KEY,
        )
    with_block_id = derive(
        with_block_count, block="pmod(xxhash64(symbol_code), blocks)"
    )
    tiles = derive(with_block_id, other="explode(sequence(0, blocks - 1))")
    return derive(
        tiles, low_block="least(block, other)", high_block="greatest(block, other)"
    ).drop("blocks", "other")


def align_contract_pairs(bar_closes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the closes, spread and ratio of each contract pair in a curve, for every bar where both traded."""
    quotes_expr = "sort_array(collect_list(struct(symbol_code, close, block)))"
    bars = aggregate(
        _replicate_to_tiles(bar_closes, symbols),
        ["bar_end_time", *_TILE_KEY],
        quotes=quotes_expr,
    )
    first_legs = project(bars, "*", "posexplode(quotes) AS (place, a)")
    pairs = derive(first_legs, b="explode(slice(quotes, place + 2, size(quotes)))")
    return project(
        pairs.filter("low_block = high_block OR a.block != b.block"),
        *CURVE_KEY,
        symbol_a="a.symbol_code",
        symbol_b="b.symbol_code",
        bar_end_time="bar_end_time",
        close_a="a.close",
        close_b="b.close",
        spread="a.close - b.close",
        ratio="a.close / b.close",
    )


def compute_correlations(bar_returns: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each contract pair in a curve, over bars where both have a return.

    Moments are computed from one matrix per tile and week, which avoids materializing a row per
    pair and bar or holding a curve's full history in one task. Each pair's weekly moments are
    then merged, adjusting for differences between the weekly means.
    """
    tiles = _replicate_to_tiles(
        project(
            bar_returns,
            *INSTRUMENT_KEY,
            "unix_seconds(bar_end_time) AS bar",
            "log_return",
        ),
        symbols,
    )
    schema = listed(
        [
            CURVE_SCHEMA,
            "symbol_a string",
            "symbol_b string",
            *[f"{name} double" for name in _MOMENTS],
        ]
    )
    weekly_moments = (
        derive(tiles, week=f"floor(bar / {_PERIOD_SECONDS})")
        .groupBy(*_TILE_KEY, "week")
        .applyInArrow(_compute_tile_moments, schema)
    )
    # Subtract the smallest weekly mean so that identical means become exactly zero.
    shifted_moments = derive(
        weekly_moments,
        **{side: f"mean_{side} - min(mean_{side}) {over(_PAIR_KEY)}" for side in "ab"},
    )

    def build_comoment_expr(moment_column: str, x: str, y: str) -> str:
        return f"(sum({moment_column} + bars * {x} * {y}) - sum(bars * {x}) * sum(bars * {y}) / sum(bars))"

    denominator_expr = f"sqrt({build_comoment_expr('squares_a', 'a', 'a')} * {build_comoment_expr('squares_b', 'b', 'b')})"
    correlation_expr = (
        f"try_divide({build_comoment_expr('products', 'a', 'b')}, {denominator_expr})"
    )
    pairs = aggregate(
        shifted_moments,
        _PAIR_KEY,
        common_bars="bigint(sum(bars))",
        correlation=correlation_expr,
    )
    clipped_expr = "IF(abs(correlation) > 1, sign(correlation), correlation)"
    return derive(
        pairs, correlation=f"IF(common_bars >= {MIN_COMMON_BARS}, {clipped_expr}, NULL)"
    )


def _compute_tile_moments(cells: pa.Table) -> pa.Table:
    matrix, symbol_codes, row_indices = build_return_matrix(
        cells, "symbol_code", "bar", missing=np.nan
    )
    block_ids = np.zeros(len(symbol_codes), int)
    block_ids[row_indices] = cells["block"].to_numpy()
    pair_mask = np.triu(
        (block_ids[:, None] != block_ids)
        | (cells["low_block"][0] == cells["high_block"][0]),
        1,
    )
    moments = np.zeros((*pair_mask.shape, len(_MOMENTS)))
    for a in np.flatnonzero(pair_mask.any(axis=1)):
        has_return = ~np.isnan(matrix[a])
        moments[a, pair_mask[a]] = _compute_pairwise_moments(
            matrix[a, has_return], matrix[pair_mask[a]][:, has_return]
        )
    a, b = np.nonzero(moments[:, :, 0])
    return build_curve_table(
        cells,
        symbol_a=symbol_codes.take(a),
        symbol_b=symbol_codes.take(b),
        **dict(zip(_MOMENTS, moments[a, b].T)),
    )


def _compute_pairwise_moments(
    series: np.ndarray, other_series: np.ndarray
) -> np.ndarray:
    """Compute ``_MOMENTS`` between ``series`` and each row of ``other_series``, skipping that row's NaN positions."""
    valid_mask = ~np.isnan(other_series)
    counts = valid_mask.sum(axis=1)

    def demean(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Subtract the first valid value before averaging so that a constant series becomes exactly zero.
        offset = np.take_along_axis(values, valid_mask.argmax(axis=1)[:, None], axis=1)
        shifted = np.where(valid_mask, values - offset, 0)
        mean = shifted.sum(axis=1) / np.maximum(counts, 1)
        return offset[:, 0] + mean, np.where(valid_mask, shifted - mean[:, None], 0)

    (mean_x, x), (mean_y, y) = demean(
        np.broadcast_to(series, other_series.shape)
    ), demean(other_series)
    return np.column_stack(
        [
            counts,
            mean_x,
            mean_y,
            (x * x).sum(axis=1),
            (y * y).sum(axis=1),
            (x * y).sum(axis=1),
        ]
    )
