"""Monte Carlo simulation of price risk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.categories import INSTRUMENT_KEY
from tapehouse.functions.sqltext import listed, literal
from tapehouse.operators.rows import aggregate, project
from tapehouse.quant.returns import with_returns
from tapehouse.runtime import get_default_parallelism

MIN_RETURNS = 2


def simulate_price_risk(
    bar_closes: DataFrame, num_paths: int, num_steps: int, seed: int
) -> DataFrame:
    """Estimate each contract's 5th and 95th percentile final prices and mean path minimum.

    Paths are random walks scaled by the contract's volatility. The RNG is seeded from ``seed`` and
    the instrument key, so results are independent of partitioning and reproducible on task retries.
    """
    calibrated_df = aggregate(
        with_returns(bar_closes),
        INSTRUMENT_KEY,
        last_price="max_by(close, bar_end_time)",
        sigma="sqrt(avg(log_return * log_return))",
        return_count="count(log_return)",
    ).filter(f"return_count >= {MIN_RETURNS}")
    # Each row is tiny but takes a millisecond to simulate, so size-based partitioning would give too few partitions.
    repartitioned_df = calibrated_df.repartition(
        get_default_parallelism(bar_closes.sparkSession), "symbol_code"
    )
    simulate_udf = F.arrow_udf(
        lambda seeds: _simulate_standard_walks(seeds, num_paths, num_steps),
        "p05 double, p95 double, low double",
    )
    return project(
        repartitioned_df.withColumn(
            "walks",
            simulate_udf(
                F.expr(f"xxhash64({literal(seed)}, {listed(INSTRUMENT_KEY)})")
            ),
        ),
        *INSTRUMENT_KEY,
        "last_price",
        "sigma",
        price_p05="last_price * exp(sigma * walks.p05)",
        price_p95="last_price * exp(sigma * walks.p95)",
        mean_low="sigma * walks.low",
    )


def _simulate_standard_walks(
    seeds: pa.Array, num_paths: int, num_steps: int
) -> pa.StructArray:
    """Return the 5th and 95th percentile endpoints and mean minimum of standard normal random walks per seed."""
    summaries = np.empty((3, len(seeds)))
    for i, seed in enumerate(seeds.to_numpy().view(np.uint64)):
        rng = np.random.default_rng(seed)
        position, running_min = np.zeros((2, num_paths))
        for _ in range(num_steps):
            position += rng.standard_normal(num_paths)
            np.minimum(running_min, position, out=running_min)
        summaries[:, i] = [*np.quantile(position, [0.05, 0.95]), running_min.mean()]
    return pa.StructArray.from_arrays(list(summaries), ["p05", "p95", "low"])
