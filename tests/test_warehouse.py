import math
from pathlib import Path

import pytest

from tapehouse.operators import dimensions
from tapehouse.plans import warehouse as loads
from tapehouse.plans.sql import load_statement
from tapehouse.sources.table import Table
from tapehouse.warehouse import LOAD_COLUMNS
from tests.builders import (
    SECONDS_PER_DAY,
    append_input_files,
    domain,
    table,
    terms,
    tick,
)
from tests.support import assert_same_rows, query_duckdb, fail_before_publish, values

FEBRUARY_OFFSET = -10 * SECONDS_PER_DAY
GLOSSARY = [
    domain(1, "exchange_code", "CME"),
    domain(2, "exchange_code", None),
    domain(3, "exchange_code", "CME"),
]


def test_silver_load_deduplicates_and_quarantines_invalid_rows(spark, tmp_path):
    ticks = [
        tick(1, price=math.nan, exchange_code="cme"),
        tick(2, event_ref="ref-1"),
        tick(3, event_ref="ref-1"),
        tick(4, price=-1.0, size=0.0),
        tick(5, symbol_code="AAH25 "),
    ]
    append_input_files(
        tmp_path,
        ticks=ticks * 2,
        derivative_symbols=[terms(1), terms(2)],
        data_dictionary=GLOSSARY,
    )
    assert values(loads.load_silver_ticks(spark, tmp_path, tmp_path), "arrival_id") == [
        2,
        4,
    ]
    quarantined_df = Table(
        spark, tmp_path / "silver/derivatives_tick_market_data_unqualified"
    ).read()
    assert values(quarantined_df, "arrival_id", "reasons") == [
        (1, ["not_finite", "outside_domain"]),
        (5, ["unlisted"]),
    ]


def test_silver_load_overwrites_affected_months_in_main_and_quarantine_tables(
    spark, tmp_path
):
    def run_load(name, ticks, symbols):
        input_dir = append_input_files(
            tmp_path / name, ticks=ticks, derivative_symbols=symbols, data_dictionary=[]
        )
        return values(loads.load_silver_ticks(spark, input_dir, tmp_path), "arrival_id")

    assert run_load(
        "first",
        [tick(1, FEBRUARY_OFFSET), tick(2), tick(3, symbol_code="NEW")],
        [terms(1)],
    ) == [1, 2]
    assert run_load("second", [tick(3, symbol_code="NEW")], [terms(2, "NEW")]) == [1, 3]
    assert (
        Table(spark, tmp_path / "silver/derivatives_tick_market_data_unqualified")
        .read()
        .isEmpty()
    )


def test_incremental_load_preserves_surrogate_keys_and_candles_from_other_months(
    spark, tmp_path
):
    last_second_of_february = -2 * SECONDS_PER_DAY - 15 * 3600 - 1
    for i, (symbol, offset_seconds) in enumerate(
        [("ZZ", 0), ("AA", last_second_of_february)]
    ):
        inputs = {
            "ticks": [tick(i, offset_seconds, symbol_code=symbol)],
            "derivative_symbols": [terms(i, symbol)],
        }
        input_dir = append_input_files(tmp_path / symbol, data_dictionary=[], **inputs)
        candles_df = loads.load_fact_candles(
            spark, input_dir, tmp_path, intervals=[(2 - i, "minute")]
        )
    assert values(
        candles_df,
        "symbol_code",
        "instrument_key",
        "duration_seconds",
        "interval_key",
        "date_key",
    ) == [
        ("AA", 2, 60, 2, 20250301),
        ("AA", 2, 120, 1, 20250301),
        ("ZZ", 1, 120, 1, 20250303),
    ]
    candle_dimensions = (
        dimensions.DIM_DATE,
        dimensions.DIM_INSTRUMENT,
        dimensions.DIM_SOURCE_SYSTEM,
        dimensions.DIM_INTERVAL,
    )
    dimension_dfs = {
        dimension: Table(spark, tmp_path / "gold" / dimension.table).read()
        for dimension in candle_dimensions
    }
    assert values(
        dimensions.census(candles_df, dimension_dfs), "row_count", "orphan_rows"
    ) == [(3, 0)]


def test_detects_facts_with_missing_dimension_members(spark):
    dimension_dfs = {
        dimensions.DIM_SOURCE_SYSTEM: spark.sql(
            "SELECT 1 AS source_system_key, 'socket' AS source_system_name"
        )
    }
    with pytest.raises(Exception, match="dim_source_system has no member"):
        dimensions.with_dimension_keys(
            table(spark, "ticks", [tick(1)]), dimension_dfs
        ).collect()
    facts_df = spark.range(3).selectExpr("int(id) AS source_system_key")
    assert values(
        dimensions.census(facts_df, dimension_dfs), "row_count", "orphan_rows"
    ) == [(3, 2)]


def test_interrupted_rebuild_completes_on_restart(spark, tiny_dir, tmp_path):
    with fail_before_publish("/dim_release"), pytest.raises(InterruptedError):
        loads.rebuild_warehouse(spark, tiny_dir, tmp_path)
    report_df = loads.rebuild_warehouse(spark, tiny_dir, tmp_path)
    assert_same_rows(
        report_df, query_duckdb(tiny_dir, load_statement("rebuild_warehouse"))
    )
    table_paths = list(Path(tmp_path).glob("*/*"))
    assert len(table_paths) == 20
    assert all(
        set(LOAD_COLUMNS) <= set(Table(spark, path).read().columns)
        for path in table_paths
    )
