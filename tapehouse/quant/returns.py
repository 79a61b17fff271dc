"""Five-minute closing prices and log returns for futures, shared by the factor and risk models.

After aggregation, each instrument has at most one row per bar (about 105,000 a year) regardless
of trade volume. Windows partitioned by instrument are therefore not affected by data skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapehouse.categories import FUTURES, INSTRUMENT_KEY, SOURCE_COLUMN
from tapehouse.functions.clock import bucket_end, plus_seconds
from tapehouse.functions.numbers import all_positive
from tapehouse.functions.sqltext import over
from tapehouse.operators.ordered import OrderedGroups
from tapehouse.operators.rows import aggregate, derive, deduplicate_events, project
from tapehouse.operators.trades import TRADE_ORDER
from tapehouse.runtime import materialize

BAR_SECONDS = 300
BAR_END = f"{bucket_end('tick_time', BAR_SECONDS)} AS bar_end_time"
LAST_PRICE = "max_by(price, struct(tick_time, arrival_id))"
CROSS_SECTION_KEY = (SOURCE_COLUMN, "bar_end_time")


def get_valid_price_ticks(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate ticks and keep those with a finite, positive price."""
    columns = [
        "event_ref",
        *INSTRUMENT_KEY,
        "symbol_type",
        *TRADE_ORDER,
        "price",
        *extra_columns,
    ]
    return deduplicate_events(project(ticks, *columns)).filter(all_positive("price"))


def get_futures_ticks(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    return get_valid_price_ticks(ticks, *extra_columns).filter(
        f"symbol_type = '{FUTURES}'"
    )


def compute_bar_closes(ticks: DataFrame) -> DataFrame:
    """Compute the closing price and tick count per futures contract and bar, omitting bars with no ticks."""
    return aggregate(
        get_futures_ticks(ticks),
        [BAR_END, *INSTRUMENT_KEY],
        close=LAST_PRICE,
        tick_count="count(*)",
    )


def with_returns(bar_closes: DataFrame) -> DataFrame:
    """Add ``log_return`` relative to the immediately preceding bar, or null if that bar has no close."""
    window = over(INSTRUMENT_KEY, ["bar_end_time"])
    is_consecutive = (
        f"lag(bar_end_time) {window} = {plus_seconds('bar_end_time', -BAR_SECONDS)}"
    )
    return derive(
        bar_closes,
        log_return=f"IF({is_consecutive}, ln(close / lag(close) {window}), NULL)",
    )


def compute_bar_returns(ticks: DataFrame) -> DataFrame:
    """Compute bar closes with their ``log_return``, dropping bars whose preceding bar has no close."""
    return with_returns(compute_bar_closes(ticks)).filter("log_return IS NOT NULL")


def with_peer_mean(
    bar_returns: DataFrame, output_column: str, *group_columns: str
) -> DataFrame:
    """Add the leave-one-out mean return per source, bar and ``group_columns``, or null if there are no peers."""
    bar_returns = materialize(bar_returns)
    peer_groups = OrderedGroups.fit(
        bar_returns, [*CROSS_SECTION_KEY, *group_columns], ["symbol_code"]
    )
    totals = peer_groups.overall(bar_returns, _sum="sum(log_return)", _count="count(*)")
    return derive(
        totals, **{output_column: "try_divide(_sum - log_return, _count - 1)"}
    ).drop("_sum", "_count")
