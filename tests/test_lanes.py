"""End-to-end pipeline tests: connector input to topics, topics to the store, and on to the warehouse."""

import random
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tapehouse.categories import (
    BOOK_LEVELS,
    CATEGORIES,
    INDICATORS,
    INSTRUMENT_KEY,
    RELEASE_KEY,
    TICKS,
)
from tapehouse.operators.macro import FIGURE_KEY
from tapehouse.plans import quality, store, streams, upkeep, warehouse
from tapehouse.plans.sql import load_statement
from tapehouse.sources.inputs import table_path
from tapehouse.sources.table import Table
from tapehouse.store import RealtimeStore
from tapehouse.warehouse import LOAD_COLUMNS, Warehouse
from tests import models
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    book_level,
    append_input_files,
    indicator,
    record,
    terms,
    tick,
)
from tests.support import (
    assert_same_rows,
    query_duckdb,
    read_raw_rows,
    collect_rows,
    fail_before_publish,
    values,
)


def split_overlapping_batches(rows):
    """Sort rows by ID and split them into two batches, with the second repeating the end of the first."""
    rows = sorted(rows, key=lambda row: next(iter(row.values())))
    return rows[: len(rows) // 2], rows[len(rows) // 2 - 20 :]


def test_late_ticks_update_only_affected_bollinger_bands(spark, tmp_path, slicing):
    rng = random.Random(6)
    on_time_ticks = [
        tick(n, n * 1500, rng.uniform(9, 11), symbol_code="AAB"[n % 3])
        for n in range(200)
    ]
    late_ticks = [
        tick(200, 20 * 1500, 50.0, symbol_code="A"),
        tick(201, event_ref="ref-1"),
        tick(202, price=float("nan")),
    ]

    def run_bollinger_stream(ticks):
        records = [
            record(row["arrival_id"], models.to_wire(row, TICKS)) for row in ticks
        ]
        input_dir = append_input_files(
            tmp_path, buffer_records=[*records, record(999, b"cut")], ticks=ticks
        )
        return streams.stream_bollinger_indicators(spark, input_dir, tmp_path)

    run_bollinger_stream(on_time_ticks[:120])
    with fail_before_publish("/indicators"), pytest.raises(StreamingQueryException):
        run_bollinger_stream(on_time_ticks[110:])
    with mock.patch.object(Table, "compact"):
        assert_same_rows(
            run_bollinger_stream(late_ticks),
            query_duckdb(tmp_path, load_statement("rolling_bollinger")),
        )
    assert (
        Table(spark, tmp_path / "buffer_to_bands/indicators")
        .read("revision = 2")
        .count()
        == 3 * 15
    )
    assert values(
        Table(spark, tmp_path / "buffer_to_bands/ticks_unqualified").read(), "record_id"
    ) == [999]


def test_store_derived_tables_match_full_recomputation(spark, data_dir, tmp_path):
    records = {
        row["record_id"]: row for row in read_raw_rows(data_dir, "buffer_records")
    }.values()
    decoded = {
        category.table: models.decode_buffer_records(records, category)
        for category in CATEGORIES
    }
    append_input_files(
        tmp_path,
        **{
            name: [row | {"arrival_id": row["record_id"]} for row in decoded[name]]
            for name in decoded
        },
    )
    session = spark.newSession()
    with fail_before_publish("/bars_1m"), pytest.raises(StreamingQueryException):
        store.serve_realtime_store(session, data_dir, tmp_path, loads=3)
    overview = collect_rows(store.serve_realtime_store(session, data_dir, tmp_path))

    views = {
        name: name
        for name in (
            "market_trades_latest",
            "book_latest",
            "bars_1s",
            "tick_indicator_twin",
        )
    }
    for name, view in (
        views | {"rollup_bars": "(TABLE bars_1m UNION ALL TABLE bars_1h)"}
    ).items():
        expected = query_duckdb(tmp_path, load_statement(name))
        assert_same_rows(
            session.sql(f"SELECT {', '.join(expected[0])} FROM {view}"), expected
        )
    instruments = {*values(decoded["ticks"] + decoded["book_levels"], *INSTRUMENT_KEY)}
    assert values(overview, *INSTRUMENT_KEY) == sorted(instruments)
    ticks_in_range = [
        row
        for row in decoded["ticks"]
        if at(3 * SECONDS_PER_DAY) <= row["tick_time"] <= at(3 * SECONDS_PER_DAY + 3600)
    ]
    totals = [
        sum(values(overview, name)) for name in ("tick_rows", "range_rows", "volume")
    ]
    assert totals == [
        len(decoded["ticks"]),
        len(ticks_in_range),
        sum(values(session.table("bars_1s"), "volume")),
    ]


def test_downstream_jobs_read_from_realtime_store(spark, tmp_path):
    old_tick = tick(1, -4 * SECONDS_PER_DAY, symbol_code="OLD")
    new_tick = tick(2)
    rows = [
        (old_tick, TICKS),
        (new_tick, TICKS),
        (tick(3, -4 * SECONDS_PER_DAY), TICKS),
        (indicator(4, tick(3, -4 * SECONDS_PER_DAY)), INDICATORS),
    ]
    rows += [
        (indicator(5, new_tick), INDICATORS),
        (book_level(6, 0, "bid", 1, 9.0, symbol_code="OLD"), BOOK_LEVELS),
    ]
    records = [
        record(row["arrival_id"], models.to_wire(row, category), category.topic)
        for row, category in rows
    ]
    input_dir = append_input_files(
        tmp_path,
        buffer_records=records,
        derivative_symbols=[terms(1)],
        data_dictionary=[],
    )
    session = spark.newSession()
    store_root = f"{tmp_path}/realtime_store"
    overview = store.serve_realtime_store(session, input_dir, tmp_path, at(0), at(0))
    columns = [
        "symbol_code",
        "tick_rows",
        "range_rows",
        "last_time",
        "best_bid",
        "best_ask",
        "hour_bars",
        "twin_rows",
    ]
    assert values(overview, *columns) == [
        ("AAH25", 2, 1, at(0), None, None, 2, 2),
        ("OLD", 1, 0, at(-4 * SECONDS_PER_DAY), 9.0, None, 1, 0),
    ]

    assert values(store.latest_n_ticks(spark, store_root, 1), "arrival_id") == [2]
    assert (
        store.bars_1s(spark, store_root).count()
        == upkeep.compact_tick_store(spark, store_root).count()
        == 3
    )
    assert values(
        warehouse.load_silver_ticks(spark, [store_root, input_dir]), "arrival_id"
    ) == [2, 3]
    assert values(
        upkeep.prune_expired(spark, [store_root, input_dir]).filter(
            "table_name = 'ticks'"
        ),
        "rows_kept",
    ) == [0, 1]

    for file in tmp_path.glob(
        f"realtime_store/{TICKS.topic}/load=*/tick_date=2025-02-27/*.parquet"
    ):
        file.write_bytes(b"must not be read")
    assert values(
        store.scan_symbol_time_range(
            spark, store_root, "web", ["AAH25"], at(-SECONDS_PER_DAY), at(0)
        ),
        "arrival_id",
    ) == [2]
    RealtimeStore(spark, store_root).expire(at(-SECONDS_PER_DAY))
    assert (
        RealtimeStore(session, store_root)
        .create_views()
        .spark.table(TICKS.topic)
        .count()
        == 1
    )
    orphans = quality.check_derived_references(
        spark, input_dir, since="2000-01-01", store=store_root
    )
    assert values(
        orphans, "symbol_code", "child_table", "child_rows", "orphan_rows"
    ) == [
        ("AAH25", "tick_indicator_twin", 2, 1),
        *[
            ("OLD", name, 1, 1)
            for name in (
                "bars_1h",
                "bars_1m",
                "bars_1s",
                "book_latest",
                "market_trades_latest",
            )
        ],
    ]


def test_history_retains_expired_ticks_and_upserts_late_duplicate_with_lower_arrival_id(
    spark, tmp_path
):
    ticks = [
        *[tick(5, -9 * SECONDS_PER_DAY, size=2.9)] * 2,
        tick(6, -9 * SECONDS_PER_DAY),
        tick(1, size=7.0, event_ref="ref-6"),
        tick(7, -9 * SECONDS_PER_DAY, ingestion_time=at(3 * SECONDS_PER_DAY)),
        tick(8, 3 * SECONDS_PER_DAY, event_ref="ref-5"),
        tick(9, 3 * SECONDS_PER_DAY, symbol_code="unlisted"),
    ]
    empty_inputs = dict.fromkeys(
        [
            "data_dictionary",
            "book_levels",
            "indicators",
            "economic_data",
            "economic_releases",
        ],
        [],
    )
    append_input_files(
        tmp_path, ticks=ticks, derivative_symbols=[terms(1)], **empty_inputs
    )
    for table in ("/lake/ticks", f"/silver/{TICKS.topic}", "/tick_rounds"):
        with fail_before_publish(table), pytest.raises(InterruptedError):
            warehouse.land_tick_history(spark, tmp_path, tmp_path)
    for _ in range(2):
        report = warehouse.land_tick_history(spark, tmp_path, tmp_path)
        assert_same_rows(
            report, query_duckdb(tmp_path, load_statement("land_tick_history"))
        )
    history = Warehouse(spark, str(tmp_path), "test").silver_table(TICKS)
    assert values(history.read(), "arrival_id") == [1, 5, 7]
    assert values(history.unqualified().read(), "arrival_id") == [9]
    append_input_files(tmp_path, ticks=[tick(10), ticks[0]])
    next_day_report = warehouse.land_tick_history(
        spark, tmp_path, tmp_path, ["2025-03-08"]
    )
    assert values(history.read(), "arrival_id") == [1, 5, 7, 10]
    assert sum(values(next_day_report, "lake_rows")) == len(ticks) + 2


def test_release_fact_prefers_valid_file_records_regardless_of_batching(
    spark, data_dir, tmp_path
):
    known_releases = set(
        values(read_raw_rows(data_dir, "economic_releases"), *RELEASE_KEY)
    )
    entries = [
        row
        for row in read_raw_rows(data_dir, "data_dictionary")
        if row["kind"] == "domain"
    ]
    domains = values(entries, "category_field", "term")

    def is_valid(row):
        in_domain = all(
            (field, row[field]) in domains for field, _ in domains if field in row
        )
        return in_domain and tuple(row[name] for name in RELEASE_KEY) in known_releases

    stream_rows = query_duckdb(data_dir, load_statement("load_fact_releases"))
    stream_rows = [row | {"origin": "stream", "file_id": None} for row in stream_rows]
    file_rows = [
        row | {"origin": "file"}
        for row in collect_rows(warehouse.load_macro_silver(spark, data_dir))
    ]
    expected = {
        tuple(row[name] for name in FIGURE_KEY): row
        for row in [*stream_rows, *filter(is_valid, file_rows)]
    }.values()

    with fail_before_publish("/fact_economic_release"), pytest.raises(InterruptedError):
        warehouse.run_macro_batch_lane(spark, data_dir, tmp_path, runs=3)
    fact = warehouse.run_macro_batch_lane(spark, data_dir, tmp_path)
    assert set(values(fact, "origin")) == {"file", "stream"}
    assert values(fact, *fact.columns[3:]) == values(expected, *fact.columns[3:])
    key_pairs = set(values(fact, "release_key", *RELEASE_KEY))
    assert (
        len(key_pairs)
        == len({pair[0] for pair in key_pairs})
        == len({pair[1:] for pair in key_pairs})
    )
    lake = Table(spark, tmp_path / "lake/macro_files").read()
    assert_same_rows(lake.drop("source"), read_raw_rows(data_dir, "macro_files"))
    assert set(LOAD_COLUMNS) <= set(
        Table(spark, tmp_path / "silver/macro_figures").read().columns
    )
