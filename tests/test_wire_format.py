import json
import math
import random
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tapehouse.categories import TICKS
from tapehouse.plans import monitoring, streams, upkeep
from tapehouse.sources.inputs import read
from tapehouse.sources.table import Table
from tests import models
from tests.builders import record, table, tick
from tests.support import assert_same_rows, read_raw_rows, values

EDGE_CASE_TICKS = [
    tick(1),
    tick(
        2,
        price=math.nan,
        size=-math.inf,
        symbol_code="",
        open_interest=-(2**63),
        open_interest_unit="",
    ),
    tick(
        3,
        -2e9,
        price=-0.0,
        symbol_code="暂停" * 300,
        open_interest=2**63 - 1,
        open_interest_unit="1_contract",
    ),
    tick(4, open_interest=64),
]


def fields(row, category=TICKS):
    return {name: row.get(name) for name in category.columns}


@pytest.fixture(scope="module")
def buffer_ticks(data_dir):
    return models.decode_buffer_records(
        read_raw_rows(data_dir, "buffer_records"), TICKS
    )


def test_tick_topic_ingest(spark, data_dir, buffer_ticks):
    assert_same_rows(
        streams.ingest_tick_topic(spark, data_dir),
        models.firsts(buffer_ticks, "record_id", "record_id"),
    )


def test_buffer_to_bars(spark, data_dir, buffer_ticks, tmp_path):
    unique_ticks = models.firsts(buffer_ticks, "event_ref", "record_id")
    ticks_by_bar = defaultdict(list)
    for row in sorted(unique_ticks, key=lambda row: row["tick_time"]):
        if math.isfinite(row["price"]) and math.isfinite(row["size"]):
            start = row["tick_time"].replace(second=0, microsecond=0)
            ticks_by_bar[
                row["source_system_name"],
                row["symbol_code"],
                start,
                start + timedelta(minutes=1),
            ].append(row)
    expected = []
    for key, rows in ticks_by_bar.items():
        prices = [row["price"] for row in rows]
        volume = sum(int(row["size"]) for row in rows)
        expected.append(
            (*key, prices[0], max(prices), min(prices), prices[-1], volume, len(rows))
        )
    bars_df = streams.stream_buffer_to_bars(spark, data_dir, tmp_path)
    assert values(bars_df, *bars_df.columns) == sorted(expected)
    assert_same_rows(
        Table(spark, tmp_path / "buffer_to_bars/ticks").read().drop("tick_date"),
        unique_ticks,
    )


def test_backfill_inserts_only_missing_events(spark, data_dir, buffer_ticks, tmp_path):
    expected = {}
    sources = [
        ("store", read_raw_rows(data_dir, "ticks"), "arrival_id"),
        ("buffer", buffer_ticks, "record_id"),
    ]
    for origin, rows, order_column in sources:
        for row in models.firsts(rows, "event_ref", order_column):
            expected.setdefault(row["event_ref"], fields(row) | {"origin": origin})
    first_run_df = upkeep.backfill_store_from_buffer(spark, data_dir, tmp_path)
    assert_same_rows(first_run_df, expected.values())
    assert set(
        upkeep.backfill_store_from_buffer(spark, data_dir, tmp_path).inputFiles()
    ) == set(first_run_df.inputFiles())


def test_buffer_store_diff_reports_count_mismatches(spark, data_dir, buffer_ticks):
    counts_by_payload = {}
    for count_column, rows in [
        ("buffer_copies", buffer_ticks),
        ("store_copies", read_raw_rows(data_dir, "ticks")),
    ]:
        for row in rows:
            counts = counts_by_payload.setdefault(
                models.to_wire(row, TICKS),
                fields(row) | {"buffer_copies": 0, "store_copies": 0},
            )
            counts[count_column] += 1
    expected = [
        row
        for row in counts_by_payload.values()
        if row["buffer_copies"] != row["store_copies"]
    ]
    assert len(expected) < len(counts_by_payload)
    assert_same_rows(monitoring.diff_buffer_and_store(spark, data_dir), expected)
