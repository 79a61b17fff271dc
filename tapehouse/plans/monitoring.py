"""Platform monitoring reports: latency, throughput, event ordering, feed gaps and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.categories import INSTRUMENT_KEY, TICKS
from tapehouse.functions.clock import HOUR
from tapehouse.functions.sqltext import literal
from tapehouse.operators import frames, monitoring
from tapehouse.operators.listings import symbols_by_conid
from tapehouse.operators.rows import project, union_by_name
from tapehouse.sources import avro
from tapehouse.sources.inputs import read


def latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact latency percentiles from event to connector to store, against the platform's targets."""
    return monitoring.compute_latency_stats(read(spark, data_dir, "ticks"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate connector-to-store latency percentiles per source in a single pass over the full history."""
    table_names = ("ticks", "book_levels")
    reports = {
        name: monitoring.estimate_store_latencies(read(spark, data_dir, name))
        for name in table_names
    }
    return union_by_name(
        project(report, f"{literal(name)} AS table_name", "*")
        for name, report in reports.items()
    )


def throughput_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topic's throughput per minute, including its peak per-second rate and partition skew."""
    return monitoring.compute_throughput(read(spark, data_dir, "buffer_records"))


def out_of_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-order arrival per symbol, and how often one-second batches overlap in event time."""
    return monitoring.compute_out_of_order_stats(read(spark, data_dir, "ticks"))


def feed_gap_report(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = 60
) -> DataFrame:
    """List gaps longer than ``tolerance_seconds`` in each symbol's tick feed."""
    return monitoring.find_time_gaps(
        read(spark, data_dir, "ticks"), INSTRUMENT_KEY, "tick_time", tolerance_seconds
    )


def release_timeliness(
    spark: SparkSession, data_dir: str, target_seconds: int = HOUR
) -> DataFrame:
    """Report how many macro releases arrive within the target latency, per publisher and month."""
    return monitoring.compute_release_timeliness(
        read(spark, data_dir, "economic_data"), target_seconds
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, extra and duplicate events between raw frames, the buffer and the store."""
    symbols = symbols_by_conid(read(spark, data_dir, "contract_listings"))
    raw_ticks = frames.quotes_to_ticks(
        frames.validate_quotes(
            frames.forward_fill_quotes(read(spark, data_dir, "raw_frames")), symbols
        )
    )
    buffer_ticks = avro.category_rows(read(spark, data_dir, "buffer_records"), TICKS)
    return monitoring.reconcile(raw_ticks, buffer_ticks, read(spark, data_dir, "ticks"))


def diff_buffer_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ticks whose occurrence counts differ between the buffer and the store, comparing full rows."""
    buffer_ticks = avro.category_rows(read(spark, data_dir, "buffer_records"), TICKS)
    return monitoring.find_row_count_mismatches(
        buffer_ticks, read(spark, data_dir, "ticks")
    )
