"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from tapehouse import runtime
from tapehouse.categories import TICKS
from tapehouse.operators import book_replay, indicators, trades
from tapehouse.operators.rows import aggregate, deduplicate_events, lookup_join
from tapehouse.plans import analytics, monitoring, store
from tapehouse.quant import comovement
from tapehouse.sources.inputs import read
from tapehouse.sources.table import Table, store_layout
from tests.builders import SECONDS_PER_DAY, at, record, table, terms, tick
from tests.support import settings, values


def get_physical_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 2_000}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_range_scan_uses_partition_pruning_and_predicate_pushdown(spark, tmp_path):
    ticks = table(
        spark, "ticks", [tick(day, day * SECONDS_PER_DAY) for day in range(4)]
    )
    stored_ticks = Table(spark, tmp_path, store_layout(TICKS)).replace(ticks).read()
    for file in tmp_path.glob("*/tick_date=2025-03-0[36]/*.parquet"):
        file.write_bytes(b"must not be read")
    scan = trades.filter_by_symbols_and_time(
        stored_ticks, "web", "AAH25", at(SECONDS_PER_DAY), at(2 * SECONDS_PER_DAY)
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(symbol_code,AAH25\).*GreaterThanOrEqual\(tick_time",
        get_physical_plan(scan),
    )
    assert values(scan, "arrival_id") == [1, 2]


def test_scans_prune_unused_columns(spark, tiny_dir):
    expected_schema = "source_system_name:string,symbol_code:string,tick_time:timestamp"
    assert f"ReadSchema: struct<{expected_schema}>" in get_physical_plan(
        monitoring.feed_gap_report(spark, tiny_dir)
    )
    assert "price_unit" not in get_physical_plan(
        store.changed_only_ticks(spark, tiny_dir)
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    plan = get_physical_plan(
        deduplicate_events(table(spark, "ticks", [tick(1), tick(2)]))
    )
    assert plan.index("Exchange") < plan.index("partial_min_by")


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [(analytics.rolling_regression, 2), (monitoring.out_of_order_stats, 2)],
)
def test_successive_windows_share_a_shuffle(spark, tiny_dir, job, shuffles):
    assert get_physical_plan(job(spark, tiny_dir)).count("Exchange") == shuffles


def test_non_broadcast_lookup_uses_aqe_skew_join(spark):
    facts = spark.range(0, 300_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    dimension = aggregate(spark.range(300_000), ["id AS key"], versions="count(*)")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k",
    }
    with settings(spark, skew_join_conf):
        hot_keys = aggregate(
            lookup_join(facts, dimension, ["key"]),
            ["key"],
            uses="count(*)",
            last="max(payload)",
        )
        hot_keys = hot_keys.filter("uses > 1")
        assert len(hot_keys.collect()) == 1
    assert "skew=true" in get_physical_plan(hot_keys)


@pytest.fixture
def as_if_large(spark):
    with settings(
        spark,
        {runtime.SMALL_INPUT_BYTES.name: 0, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        yield


def test_indicator_joins_shuffle_each_input_once(spark, tiny_dir, as_if_large):
    enriched_ticks = indicators.join_latest_indicators(
        read(spark, tiny_dir, "ticks"), read(spark, tiny_dir, "indicators")
    )
    assert [
        get_physical_plan(df).count("Exchange")
        for df in (enriched_ticks, store.join_event_indicators(spark, tiny_dir))
    ] == [2, 2]


def test_hot_symbol_replay_evaluates_feed_status_once(spark, tiny_dir, as_if_large):
    with settings(spark, {runtime.MAX_SLICE_ROWS.name: 20}):
        plan = get_physical_plan(
            book_replay.replay(read(spark, tiny_dir, "socket_events"))
        )
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        "socket_events" in plan,
    ) == (2, 3, False)


def test_untraded_contracts_do_not_increase_tile_replication(spark):
    symbols = table(
        spark, "derivative_symbols", [terms(n, f"S{n}") for n in range(1000)]
    )
    closes = table(spark, "ticks", [tick(n, symbol_code=f"S{n}") for n in range(2)])
    assert comovement._replicate_to_tiles(closes, symbols).count() == 2
