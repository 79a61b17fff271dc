"""Table maintenance jobs: compaction, backfill, retention, late data handling and reference data upserts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapehouse import maintenance
from tapehouse.categories import INSTRUMENT_KEY, RELEASE_KEY, TICKS
from tapehouse.functions.clock import MINUTE, parse_iso_datetime
from tapehouse.functions.sqltext import literal
from tapehouse.operators.bars import OHLCV_COLUMNS, bars_with_lateness, is_late
from tapehouse.operators.ordered import build_id_range_predicates
from tapehouse.operators.rows import (
    aggregate,
    deduplicate_by_id,
    derive,
    deduplicate_events,
    project,
    union_by_name,
)
from tapehouse.operators.trades import (
    STORED_TICK_COLUMNS,
    get_finite_trades,
    deduplicate_with_counts,
)
from tapehouse.runtime import concurrently, reused
from tapehouse.sources import avro
from tapehouse.sources.inputs import read
from tapehouse.sources.table import (
    BAR_LAYOUT,
    Layout,
    Table,
    date_layout,
    output_table,
    replace_all,
    store_layout,
)
from tapehouse.streaming.ingest import REJECTED_RECORDS_LAYOUT
from tapehouse.streaming.repeats import DeduplicatingTable


def compact_tick_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and rewrite ticks, partitioned by date and sorted by source, symbol and time."""
    table = output_table(spark, out_dir, "compacted_ticks", store_layout(TICKS))
    table.replace(deduplicate_with_counts(read(spark, data_dir, "ticks")))
    return project(table.read(), *STORED_TICK_COLUMNS, TICKS.date, "copies")


def backfill_store_from_buffer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the buffer into a tick table initialised from the store, inserting only missing events."""
    table = output_table(spark, out_dir, "backfilled_ticks", store_layout(TICKS))
    rejected_table = DeduplicatingTable(
        spark, table.unqualified().path, REJECTED_RECORDS_LAYOUT, "record_id"
    )
    if not table.exists():
        stored_ticks = deduplicate_events(
            project(read(spark, data_dir, "ticks"), *STORED_TICK_COLUMNS)
        )
        table.replace(project(stored_ticks, *TICKS.columns, origin="'store'"))
    with reused(
        avro.decode(
            avro.of_topic(read(spark, data_dir, "buffer_records"), TICKS.topic), TICKS
        )
    ) as decoded:
        buffer_ticks = deduplicate_events(avro.decodable(decoded, TICKS), "record_id")
        concurrently(
            spark,
            partial(
                maintenance.insert_missing,
                table,
                project(buffer_ticks, *TICKS.columns, origin="'buffer'"),
            ),
            partial(
                rejected_table.append,
                deduplicate_by_id(avro.undecodable(decoded), "record_id"),
            ),
        )
    return table.read().drop(TICKS.date)


def prune_expired(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buffer_clock: str = "2025-03-07 15:00",
    buffer_hours: float = 24,
    store_clock: str = "2025-03-06",
    store_days: int = 3,
) -> DataFrame:
    """Enforce retention on the job's own copies of the buffer and the store, and report row counts per date."""

    def prune_table(table_name: str, time_column: str, cutoff: datetime) -> DataFrame:
        table = output_table(
            spark,
            out_dir,
            f"retained_{table_name}",
            date_layout("data_date", time_column),
        )
        table.append(
            maintenance.find_missing_rows(read(spark, data_dir, table_name), table)
        )
        # Collect the counts (one row per date) now, before the underlying files are deleted.
        counts_before = aggregate(
            table.read(), ["data_date"], rows_before="count(*)"
        ).toArrow()
        maintenance.expire(table, "data_date", time_column, cutoff)
        counts = union_by_name(
            [
                spark.createDataFrame(counts_before),
                project(table.read(), "data_date", kept="1"),
            ]
        )
        report = aggregate(
            counts,
            ["data_date"],
            rows_before="sum(rows_before)",
            rows_kept="count(kept)",
        )
        return project(report, f"{literal(table_name)} AS table_name", "*")

    store_midnight = parse_iso_datetime(store_clock).replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    prune_buffer = partial(
        prune_table,
        "buffer_records",
        "appended_at",
        parse_iso_datetime(buffer_clock) - timedelta(hours=buffer_hours),
    )
    prune_store = partial(
        prune_table, "ticks", "tick_time", store_midnight - timedelta(days=store_days)
    )
    return union_by_name(concurrently(spark, prune_buffer, prune_store))


def heal_late_ticks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance_seconds: float = 4,
) -> DataFrame:
    """Write minute bars from on-time ticks, store late ticks separately, and backfill the affected dates."""
    bars_table = output_table(spark, out_dir, "healed_bars_1m", BAR_LAYOUT)
    late_ticks_table = output_table(spark, out_dir, "late_ticks", store_layout(TICKS))
    build_minute_bars = partial(
        bars_with_lateness, seconds=MINUTE, tolerance_seconds=tolerance_seconds
    )
    with reused(
        get_finite_trades(read(spark, data_dir, "ticks"), "ingestion_time")
    ) as trades:
        late_predicate = is_late(tolerance_seconds)
        replace_all(
            (bars_table, build_minute_bars(trades.filter(f"NOT {late_predicate}"))),
            (late_ticks_table, trades.filter(late_predicate)),
        )
        maintenance.backfill_bars(
            bars_table, late_ticks_table, trades, build_minute_bars
        )
    return project(
        bars_table.read(),
        *INSTRUMENT_KEY,
        "bar_end_time",
        *OHLCV_COLUMNS,
        "late_ticks",
        "volume_before",
        "close_before",
    )


def _upsert_in_batches(
    versions: DataFrame, table: Table, keys: Sequence[str], num_batches: int
) -> DataFrame:
    for batch_predicate in build_id_range_predicates(
        versions, "arrival_id", num_batches
    ):
        maintenance.upsert_versions(table, versions.filter(batch_predicate), keys)
    return table.read()


def upsert_symbol_reference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert versioned contract terms into ``current_symbols``, in batches ordered by arrival."""
    table = output_table(
        spark, out_dir, "current_symbols", Layout(order=INSTRUMENT_KEY)
    )
    return _upsert_in_batches(
        read(spark, data_dir, "derivative_symbols"), table, INSTRUMENT_KEY, loads
    )


def upsert_release_reference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert versioned release descriptions into ``current_releases``."""
    table = output_table(spark, out_dir, "current_releases", Layout(order=RELEASE_KEY))
    current_releases = _upsert_in_batches(
        read(spark, data_dir, "economic_releases"), table, RELEASE_KEY, loads
    )
    return derive(current_releases, underlyings="array_join(underlyings, ',')")
