from functools import partial
from pathlib import Path

import pytest

from tapehouse import maintenance
from tapehouse.categories import INSTRUMENT_KEY, TICKS
from tapehouse.operators.bars import bars
from tapehouse.operators.trades import (
    merge_historical_and_realtime,
    deduplicate_with_counts,
)
from tapehouse.sources.table import BAR_LAYOUT, Table, store_layout
from tests.builders import SECONDS_PER_DAY, at, table, terms, tick
from tests.support import assert_same_rows, fail_before_publish, values


def list_partition_files(target_table, partition_date):
    return {file for file in target_table.read().inputFiles() if partition_date in file}


def test_expire_rewrites_only_cutoff_partition(spark, tmp_path):
    ticks = table(
        spark,
        "ticks",
        [
            tick(1, -SECONDS_PER_DAY),
            tick(2, -0.001),
            tick(3),
            tick(3),
            tick(4, SECONDS_PER_DAY),
        ],
    )
    ticks_table = Table(spark, tmp_path, store_layout(TICKS)).replace(ticks)
    unaffected_files = list_partition_files(ticks_table, "2025-03-04")
    maintenance.expire(ticks_table, TICKS.date, TICKS.time, at(0))
    assert values(ticks_table.read(), "arrival_id") == [3, 3, 4]
    assert list_partition_files(ticks_table, "2025-03-04") == unaffected_files
    assert len(list(Path(tmp_path).rglob("*.parquet"))) == 2

    files_after_first_run = list_partition_files(ticks_table, "2025")
    maintenance.expire(ticks_table, TICKS.date, TICKS.time, at(0))
    assert list_partition_files(ticks_table, "2025") == files_after_first_run


def test_backfill_overwrites_only_partitions_with_late_ticks(spark, tmp_path):
    trades = table(spark, "ticks", [tick(1), tick(2, SECONDS_PER_DAY), tick(3, 1)])
    build_bars = partial(bars, seconds=60)
    bars_table = Table(spark, tmp_path / "bars", BAR_LAYOUT).replace(
        build_bars(trades.filter("arrival_id < 3"))
    )
    late_ticks_table = Table(spark, tmp_path / "late", store_layout(TICKS)).replace(
        trades.filter("arrival_id = 3")
    )
    unaffected_files = list_partition_files(bars_table, "2025-03-04")
    for _ in range(2):
        maintenance.backfill_bars(bars_table, late_ticks_table, trades, build_bars)
        assert values(bars_table.read(), "bar_start_time", "volume") == [
            (at(0), 2),
            (at(SECONDS_PER_DAY), 1),
        ]
    assert list_partition_files(bars_table, "2025-03-04") == unaffected_files


def test_upsert_replaces_entire_row_with_latest_version(spark, tmp_path):
    terms_table = Table(spark, tmp_path / "terms")

    def upsert(*versions):
        maintenance.upsert_versions(
            terms_table,
            table(spark, "derivative_symbols", list(versions)),
            INSTRUMENT_KEY,
        )
        return values(terms_table.read(), "arrival_id", "strike")

    assert upsert(terms(1, strike=5.0), terms(2, "B")) == [(1, 5.0), (2, None)]
    for _ in range(2):
        assert upsert(terms(3), terms(4, "B", -9 * SECONDS_PER_DAY)) == [
            (2, None),
            (3, None),
        ]
    with fail_before_publish("/terms"), pytest.raises(InterruptedError):
        upsert(terms(5))
    assert values(terms_table.read(), "arrival_id") == [2, 3]


def test_deduplication_is_idempotent(spark):
    ticks = [tick(1), tick(1), tick(2, event_ref="ref-1"), tick(3, event_ref="REF-1")]
    deduplicated = deduplicate_with_counts(table(spark, "ticks", ticks))
    assert values(deduplicated, "arrival_id", "copies") == [(1, 3), (3, 1)]
    assert_same_rows(deduplicate_with_counts(deduplicated), deduplicated)


def test_merge_prefers_historical_over_realtime_rows(spark):
    historical = table(
        spark, "ticks", [tick(1), tick(5, event_ref="ref-2")]
    ).selectExpr("*", "1 AS added")
    realtime = table(spark, "ticks", [tick(2), tick(3), tick(3)])
    merged = merge_historical_and_realtime(
        historical, realtime.select(realtime.columns[::-1])
    )
    assert values(merged, "arrival_id", "found_in") == [
        (1, "historical"),
        (3, "realtime"),
        (5, "both"),
    ]
